"""Tests for skew handling: sliced windows match native windows, and hot keys are split across tasks."""

import re
from collections import Counter
from unittest.mock import patch

import pytest

from matchloom.operators import graphs
from matchloom.operators.members import resident_pairs, win_streaks
from matchloom.operators.skew import (
    SLICE_BITS_SETTING,
    explode_range,
    join_lookup,
    number_rows,
    rank_rows,
    with_running_totals,
)
from matchloom.plans import careers, careers_sql, standings
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_tuples

# Simulate a large workload by disabling automatic broadcast joins and targeting very small partitions.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    SLICE_BITS_SETTING: 9,
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame with half of its rows in group 0."""
    return spark.range(-30_000, 30_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, pmod(hash(id), 999)) AS grp",
        "id",
        "pmod(hash(id, 1), 5) AS score",
    )


def get_max_partition_share(df):
    partition_sizes = Counter(
        row[-1] for row in collect_tuples(df.selectExpr("*", "spark_partition_id()"))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_sliced_windows_match_native_windows_without_partition_skew(configured, skewed):
    window = "OVER (PARTITION BY grp ORDER BY score DESC, id)"
    with configured(LARGE_DATA_SETTINGS):
        numbered_df = number_rows(skewed, ["grp"], "id", "n", ["-score"])
        assert_rows_equal(
            numbered_df,
            collect_tuples(skewed.selectExpr("*", f"row_number() {window}")),
        )
        assert get_max_partition_share(numbered_df) < 0.1

        sparse = "nullif(id % 700 DIV 690 * hash(id), 0)"
        totals_df = with_running_totals(
            skewed,
            ["grp"],
            ["-score", "id >> 9"],
            ["id"],
            low=("min", sparse),
            high=("max", sparse),
        )
        assert_rows_equal(
            totals_df,
            collect_tuples(
                skewed.selectExpr(
                    "*", f"min({sparse}) {window}", f"max({sparse}) {window}"
                )
            ),
        )

        ranked_df = rank_rows(skewed, ["grp"], ["score"], "r")
        assert_rows_equal(
            ranked_df,
            collect_tuples(
                skewed.selectExpr(
                    "*", "rank() OVER (PARTITION BY grp ORDER BY score DESC)"
                )
            ),
        )


def test_ids_spanning_64_bits_use_multilevel_slicing(configured, skewed):
    hashed_df = skewed.selectExpr("grp", "xxhash64(id) AS id", "score")
    with configured(LARGE_DATA_SETTINGS):
        numbered_df = number_rows(hashed_df, ["grp"], "id", "n", ["score"])
        assert "_slice3_1" in get_physical_plan(numbered_df)
        expected_df = hashed_df.selectExpr(
            "*", "row_number() OVER (PARTITION BY grp ORDER BY score, id)"
        )
        assert_rows_equal(numbered_df, collect_tuples(expected_df))


def test_join_lookup_splits_hot_key_unlike_regular_join(configured, skewed):
    lookup_df = skewed.groupBy("grp").count()
    with configured(LARGE_DATA_SETTINGS):
        assert get_max_partition_share(skewed.join(lookup_df, "grp", "left")) >= 0.5
        assert get_max_partition_share(join_lookup(skewed, lookup_df, ["grp"])) < 0.1
        assert (
            get_max_partition_share(
                join_lookup(skewed, lookup_df, ["grp"])
                .groupBy("grp", "id")
                .max("count")
            )
            < 0.1
        )


def test_explode_range_returns_all_values_across_slices(spark, tiny_slices):
    ranges_df = spark.createDataFrame(
        [(-3, 9), (5, 5), (2, 1)], "low bigint, high bigint"
    )
    assert_rows_equal(
        explode_range(ranges_df, "low", "high", "n"),
        [(-3, 9, n) for n in range(-3, 10)] + [(5, 5, 5)],
    )


def test_win_streaks_are_merged_across_slices(spark, configured, awkward):
    games_df = spark.range(6400).selectExpr(
        "1L AS tournament_id",
        "id AS match_id",
        "timestamp_seconds(0) AS played_at",
        "1L AS member_lo",
        "2L AS member_hi",
        "id NOT IN (700, 5000) AS lo_won",
        "id = 700 AS hi_won",
    )
    with configured(LARGE_DATA_SETTINGS):
        assert_rows_equal(
            win_streaks(games_df).drop("streak_started_at"),
            [(1, 6400, 4299, 1399), (2, 6400, 1, 0)],
        )
        assert_matches_sql(
            careers.win_streaks(spark, awkward), careers_sql.WIN_STREAKS, awkward
        )


def build_matches(df, winner_expr, loser_expr):
    return df.selectExpr(
        "1L AS tournament_id",
        f"{winner_expr} AS winner_id",
        f"{loser_expr} AS loser_id",
        "false AS is_draw",
    )


def test_cycle_detection_is_not_quadratic_for_high_degree_player(spark):
    opponents_df = spark.range(1, 200_001)
    matches_df = build_matches(opponents_df, "0L", "id").union(
        build_matches(opponents_df, "-id", "0L")
    )
    cycles_df = graphs.circular_wins(
        matches_df.union(build_matches(spark.range(7, 8), "id", "-id"))
    )
    assert_rows_equal(cycles_df, [(1, -7, 0, 7)])


def test_graph_operators_handle_chain_too_long_for_one_task(spark, configured):
    length = 3001
    permuted_id_exprs = f"id * 1237 % {length}", f"(id + 1) * 1237 % {length}"
    players_df = spark.range(length).selectExpr(
        "1L AS tournament_id", "id AS player_id"
    )
    matches_df = build_matches(
        spark.range(length - 1).union(spark.range(1)), *permuted_id_exprs
    )
    with configured({SLICE_BITS_SETTING: 5}), patch.object(
        graphs, "_look_ahead", wraps=graphs._look_ahead
    ) as look_ahead_spy:
        assert_rows_equal(
            graphs.meeting_components(players_df, matches_df),
            [(1, player, 0, length) for player in range(length)],
        )
        assert_rows_equal(
            graphs.victory_chains(players_df, matches_df),
            [(1, n * 1237 % length, n, 0) for n in range(length)],
        )
    assert 1 < look_ahead_spy.call_count <= 16


@pytest.mark.parametrize(("n_members", "is_broadcast"), [(9000, False), (8000, True)])
def test_resident_pairs_are_not_shuffled_when_joining_member_values(
    spark, configured, n_members, is_broadcast
):
    pairs_df = spark.range(1, n_members).selectExpr(
        "if(id % 2 = 0, 0, id - 1) AS member_lo", "id AS member_hi"
    )
    with configured(LARGE_DATA_SETTINGS), resident_pairs(
        pairs_df, n_members
    ) as join_member_values:
        joined_df = join_member_values(
            spark.range(n_members).selectExpr("id AS member_id", "-id AS skill"),
            "skill",
        )
        rows = joined_df.collect()
        assert (
            sum(
                row.skill_lo == -row.member_lo and row.skill_hi == -row.member_hi
                for row in rows
            )
            == n_members - 1
        )
        assert ("BroadcastExchange" in get_physical_plan(joined_df)) == is_broadcast
        assert not re.search(
            r"Exchange hashpartitioning\([^)]*member_(lo|hi)",
            get_physical_plan(joined_df),
        )


def test_scans_push_down_filters_and_prune_columns(spark, sample):
    plan = get_physical_plan(standings.win_counts(spark, sample))
    assert "IsNotNull(winner_id)" in plan
    assert not any(
        column in plan for column in ("loser_id", "played_at", "name#", "member_id")
    )


def test_leaderboards_apply_partial_limit_before_final_shuffle(spark, sample):
    assert "row_number(), 10, Partial" in get_physical_plan(
        careers.season_leaderboards(spark, sample)
    )
