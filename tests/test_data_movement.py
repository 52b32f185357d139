"""Test that jobs avoid redundant shuffles and writes. All names and results are synthetic."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter

from matchloom.operators import strengths
from matchloom.operators.pairing.fields import Fields
from matchloom.operators.skew import SLICE_BITS_SETTING, number_rows
from matchloom.operators.tiles import Grid, build_tiles
from matchloom.plans import cycles, models
from matchloom.plans.league import League
from matchloom.sources import buckets, catalog
from matchloom.sources.store import Append, Replace, Store
from matchloom.streaming import play, results_sql
from tests import by_hand
from tests.awkward import START_TIME, add_file, write_source
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_tuples

NO_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def get_physical_plan(df):
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of each intermediate table written to Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def fields_of_four(tmp_path):
    """Write five four-player tournaments: the first is ready for round two, the rest are midway through round one."""
    return write_source(
        tmp_path,
        players=[
            (tournament_id, player, f"P{player}", False)
            for tournament_id in range(5)
            for player in range(1, 5)
        ],
        match_records=[
            (0, 2, 3, 4),
            *((tournament_id, 1, 1, 2) for tournament_id in range(5)),
        ],
    )


def test_fit_avoids_per_iteration_writes_and_is_unaffected_by_checkpointing(
    spark, written, monkeypatch
):
    games_df = spark.range(1, 12, numPartitions=1).selectExpr(
        "id DIV 3 AS member_lo",
        "id AS member_hi",
        "id % 4 > 0 AS lo_won",
        "id % 4 = 0 AS hi_won",
        "0 AS played_at",
    )
    baseline = collect_tuples(strengths.fit_strengths(games_df))
    assert len(baseline) == 12 and len(written) == 3
    monkeypatch.setattr(strengths, "_PASSES_PER_SAVE", 5)
    assert_rows_equal(strengths.fit_strengths(games_df), baseline)
    assert len(written) > 6
    assert strengths.fit_strengths(games_df.limit(0)).isEmpty()


def test_skewed_member_scores_are_partitioned_across_tiles(spark, configured):
    scores_df = spark.range(1, 9001).selectExpr(
        "0L AS member_lo", "id AS member_hi", "1L AS n_games", "0L AS lo_wins"
    )
    with configured({SLICE_BITS_SETTING: 6}):
        tiles_rdd = build_tiles(scores_df, Grid.for_scores(scores_df, 9000))
    partition_sizes = (
        tiles_rdd.glom()
        .map(lambda records: sum(len(chunk["lo"]) for chunk in records[1:]))
        .collect()
    )
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 3000


def test_predictions_are_not_rejoined_after_scoring(spark, tmp_path):
    source = write_source(
        tmp_path,
        players=[(1, player, None, False, player) for player in (1, 2)],
        match_records=[
            (1, day, 1, 2, False, START_TIME + timedelta(days=day)) for day in (0, 1)
        ],
    )
    predictions_df = models.match_outcome_model(spark, source)
    assert "Join" not in get_physical_plan(predictions_df)
    assert_rows_equal(
        predictions_df.selectExpr("match_id", "p_lo_wins > 0.5"), [(1, True)]
    )


def test_overview_reuses_cached_match_counts_without_leaving_views_stale(
    spark, fields_of_four, store, written
):
    table_store = Store(spark, store, fields_of_four)
    table_store.write(
        **{table: Replace(table_store.read(table)) for table in catalog.TABLES}
    )
    catalog.create_database(table_store, "shared_count")
    assert_rows_equal(
        cycles._build_stage_overview(spark, "shared_count", "now").filter(
            "tournament_id = 0"
        ),
        [("now", 0, 4, 2, 2, 4, 1)],
    )
    assert written[-1].count("InMemoryRelation") == len(catalog.VIEWS)
    table_store.write(match_records=Append(table_store.read("match_records")))
    assert_rows_equal(
        spark.table("shared_count.num_wins").selectExpr("sum(wins)"), [(12,)]
    )


@pytest.mark.parametrize(("bits", "is_shuffled"), [(5, False), (6, True)])
def test_bucketing_shuffles_only_for_large_bucket_counts(spark, bits, is_shuffled):
    assert (
        "Exchange" in get_physical_plan(buckets.assign_buckets(spark.range(9), bits))
    ) == is_shuffled


def test_player_positions_exclude_names_from_intermediate_tables(
    spark, fields_of_four, written
):
    positions_df = cycles._get_player_positions(
        League.open(spark, fields_of_four), 1
    ).filter("tournament_id = 0")
    assert written and not any("name:string" in plan for plan in written)
    expected = [("P1", 1, 3), ("P3", 2, 1), ("P2", 3, 4), ("P4", 4, 2)]
    assert_rows_equal(positions_df.select("name", "place", "opponent_id"), expected)


def test_small_key_lookup_does_not_shuffle_large_table(
    spark, fields_of_four, store, configured
):
    with configured(NO_AUTO_BROADCAST | {buckets.BUCKET_BYTES_SETTING: 4096}):
        keys_df = spark.range(2).selectExpr("3L AS tournament_id", "2L AS player_id")
        matched_df = Store(spark, store, fields_of_four).read("players", among=keys_df)
        assert "hashpartitioning" not in get_physical_plan(matched_df)
        assert_rows_equal(matched_df, [(3, 2, "P2", False, None)])


def test_splitting_large_and_small_groups_avoids_sort_merge_join(
    spark, configured, written
):
    df = spark.range(12).selectExpr("id DIV 10 AS grp", "id")
    with configured(NO_AUTO_BROADCAST | {SLICE_BITS_SETTING: 2}):
        assert_rows_equal(
            number_rows(df, ["grp"], "id", "place"),
            [(n // 10, n, n % 10 + 1) for n in range(12)],
        )
    assert not any("SortMergeJoin" in plan for plan in written)


def test_pairing_filters_out_mid_round_tournaments_before_any_shuffle(
    spark, fields_of_four, configured
):
    league = League.open(spark, fields_of_four)
    fields = Fields.from_matches(league.players, league.matches)
    with configured(NO_AUTO_BROADCAST):
        assert "hashpartitioning" not in get_physical_plan(fields.pools())
        for df, n_rows in (
            (fields.for_pools(league.matches), 2),
            (fields.for_sheets(league.players), 4),
        ):
            assert "hashpartitioning" not in get_physical_plan(df)
            assert_rows_equal(df.select("tournament_id"), [(0,)] * n_rows)


def test_round_records_are_rewritten_for_backlog_and_updated_incrementally_for_small_batch(
    spark, tmp_path, fields_of_four, store
):
    backlog = [(tournament_id, 2, 3, 4) for tournament_id in (1, 2)] + [
        (2, 3, 1, 3),
        (2, 4, 2, 4),
        (3, 2, 1, 99),
        (9, 1, 1, 2),
    ]
    for batch, n_parts in ((backlog, 1), ([(4, 2, 4, 3)], 2)):
        add_file(tmp_path, "match_records", batch)
        expected = [
            seat
            for t in by_hand.load_tournaments(fields_of_four).values()
            for seat in t.seats()
        ]
        assert_rows_equal(
            play.stream_next_rounds(spark, fields_of_four, store), expected
        )
        assert len(Store(spark, store).paths("round_records")) == n_parts


def test_live_standings_are_rewritten_for_backlog_and_updated_incrementally_for_small_batch(
    spark, tmp_path, fields_of_four, store
):
    backlog = [(tournament_id, 4, 2, 3) for tournament_id in range(6)]
    for batch, n_parts in (([], 1), ([(4, 2, 4, 99)], 2), (backlog, 1)):
        add_file(tmp_path, "match_records", batch)
        standings_df = play.stream_standings(spark, fields_of_four, store)
        assert_matches_sql(standings_df, results_sql.LIVE_STANDINGS, fields_of_four)
        assert len(Store(spark, store).paths("live_standings")) == n_parts
