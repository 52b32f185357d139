"""Test league operations on a small tournament and the state that jobs persist to the store."""

import csv
import shutil
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from matchloom.operators.standings import compute_standings_with_draws
from matchloom.plans import menus, offsite, recording, standings, upkeep
from matchloom.plans.league import League
from matchloom.plans.shared_sql import VALIDATED_REPORTS_CTE, build_records_cte
from matchloom.sources.store import Append, Store
from matchloom.sources.tables import SCHEMAS
from tests.awkward import write_source
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_tuples


class LeagueClient:
    """Test client that sends requests for tournament 1 to an initially empty league."""

    def __init__(self, spark, store):
        self.spark = spark
        self.league = League(Store(spark, store))
        self.sent = 0

    def feed(self, table, requests):
        n_columns = len(SCHEMAS[table].split(","))
        rows = [
            ((1, seq, *request) + (None,) * n_columns)[:n_columns]
            for seq, request in enumerate(requests, self.sent)
        ]
        self.sent += len(rows)
        return self.spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1)

    def register(self, *names):
        self.league.register(self.feed("entries", [(name,) for name in names]))

    def report(self, *results):
        self.league.report(self.feed("result_reports", results))

    def wipe(self, *tables):
        self.league.reset(self.feed("reset_requests", [(table,) for table in tables]))

    def records(self):
        return collect_tuples(
            self.league.standings().select("player_id", "wins", "matches")
        )


@pytest.fixture
def desk(spark, store):
    return LeagueClient(spark, store)


def test_empty_league_can_be_reset_and_counted(desk):
    desk.wipe("matches", "players")
    assert desk.league.players.count() == 0


def test_players_are_listed_before_they_play_and_can_be_deleted(desk):
    desk.register("Tam O'Dree")
    assert desk.league.players.count() == 1
    desk.register("Lis Ey-Orn", "Tam O'Dree", None)
    names = ["Tam O'Dree", "Lis Ey-Orn", "Tam O'Dree", None]
    assert collect_tuples(desk.league.standings()) == [
        (1, n, name, 0, 0, n) for n, name in enumerate(names, 1)
    ]
    desk.wipe("players")
    assert desk.league.players.count() == 0


def test_winners_rank_first_and_are_paired_together(desk):
    desk.register("A", "B", "C", "D")
    desk.report((1, 2), (3, 4))
    assert desk.records() == [(1, 1, 1), (3, 1, 1), (2, 0, 1), (4, 0, 1)]
    assert_rows_equal(
        desk.league.pairings().boards,
        [(1, 1, 2, "B", 4, "D", False), (1, 2, 1, "A", 3, "C", False)],
    )


def test_draw_awards_half_point_to_each_player(desk):
    desk.register("A", "B", "C", "D")
    desk.report((1, 2, True), (3, 4, True))
    points = compute_standings_with_draws(
        desk.league.players, desk.league.matches
    ).select("matches", "points")
    assert collect_tuples(points) == [(1, 0.5)] * 4


def test_bye_flag_persists_after_match_reset_and_matches_block_player_deletion(desk):
    desk.register("A", "B")
    desk.report((1,), (1,), (1, 99))
    desk.wipe("players")
    assert desk.records() == [(1, 1, 1), (2, 0, 0)]
    desk.wipe("matches")
    desk.report((1,))
    assert desk.records() == [(1, 0, 0), (2, 0, 0)]
    reasons = desk.league.store.read("refused_reports").orderBy("seq").select("reason")
    assert collect_tuples(reasons) == [
        ("ALREADY_HAD_BYE",),
        ("UNKNOWN_PLAYER",),
        ("ALREADY_HAD_BYE",),
    ]


def read_store_contents(spark, store):
    tables = Store(spark, store)
    return {
        table: sorted(collect_tuples(tables.read(table)), key=repr) for table in tables
    }


@pytest.mark.parametrize(
    "job",
    [
        recording.advance_round,
        recording.report_byes,
        recording.refresh_standings,
        recording.settle_round,
        upkeep.delete_matches,
        upkeep.reset_tournaments,
        upkeep.archive_decided,
        offsite.load_tables,
        offsite.import_tournaments,
        menus.insert_rows,
        menus.apply_menu_requests,
        standings.publish_crosstables,
    ],
)
def test_job_is_atomic_and_idempotent(spark, awkward, store, side_by_side, job):
    def check(job):
        clean_store = f"{store}/{job.__name__}"
        interrupted_store = f"{store}/{job.__name__}-stopped"
        expected = collect_tuples(job(spark, awkward, clean_store))
        # Simulate a failure just before commit: everything is written except the version file.
        last_version = Store(spark, clean_store).version
        shutil.copytree(
            clean_store,
            interrupted_store,
            ignore=shutil.ignore_patterns(f"*{last_version}.json*"),
        )
        assert Store(spark, interrupted_store).version == last_version - 1 <= 1
        for _ in range(2):
            assert_rows_equal(job(spark, awkward, interrupted_store), expected)
        assert read_store_contents(spark, interrupted_store) == read_store_contents(
            spark, clean_store
        )

    side_by_side(check)


def test_incremental_standings_match_full_recompute(spark, awkward, store):
    recording.refresh_standings(spark, awkward, store)
    sql = f"""WITH {VALIDATED_REPORTS_CTE}, {build_records_cte("players", "all_matches", "merged")}
              SELECT tournament_id, player_id, wins, matches,
                     rank() OVER (PARTITION BY tournament_id ORDER BY wins DESC) AS win_rank FROM merged"""
    assert_matches_sql(
        Store(spark, store).read("ranked_standings").drop("had_bye"), sql, awkward
    )


def test_bye_flag_reconciliation_is_idempotent(spark, awkward, store):
    upkeep.reconcile_bye_flags(spark, awkward, store)
    assert collect_tuples(
        upkeep.reconcile_bye_flags(spark, awkward, store).select("finding").distinct()
    ) == [("FLAG_ONLY",)]
    other_columns = Store(spark, store).read("players").drop("had_bye")
    assert_matches_sql(
        other_columns, "SELECT * EXCLUDE (had_bye) FROM players", awkward
    )


def test_crosstable_files_have_headers_and_are_sorted(spark, sample, store):
    standings.publish_crosstables(spark, sample, store)
    [output_dir] = Store(spark, store).paths("crosstables")
    files = sorted(Path(output_dir).glob("*.csv"))
    keys = []
    for file in files:
        with file.open(newline="", encoding="utf-8") as csv_file:
            keys += [
                (int(row["tournament_id"]), int(row["place"]))
                for row in csv.DictReader(csv_file)
            ]
    assert keys and keys == sorted(keys)


def test_sql_tables_are_replaced_and_views_reflect_writes(spark, tmp_path, store):
    source = write_source(tmp_path, players=[(1, 1, "A", True)])
    initial_counts = collect_tuples(
        upkeep.create_tables(spark, source, database="club")
    )
    assert_rows_equal(
        upkeep.create_tables(spark, source, store, database="club"), initial_counts
    )
    tables = Store(spark, store)
    with tables.transaction():
        tables.write(
            players=Append(spark.sql("SELECT 1 AS tournament_id, 2 AS player_id"))
        )
        assert spark.table("club.players").count() == 1
        tables.write(
            match_records=Append(
                spark.createDataFrame(
                    [(1, 1, 2, 1, None, None)], SCHEMAS["match_records"]
                )
            )
        )
    assert_rows_equal(
        spark.sql("SELECT player_id, had_bye FROM club.players"),
        [(1, True), (2, False)],
    )
    assert_rows_equal(
        spark.table("club.num_matches_wins"), [(1, 1, 0, 1), (1, 2, 1, 1)]
    )
    assert (
        "Join" not in spark.sql("EXPLAIN SELECT * FROM club.match_records").first().plan
    )


def test_unrelated_managed_table_is_not_dropped(spark, tmp_path):
    spark.sql("CREATE DATABASE occupied")
    spark.range(3).write.saveAsTable("occupied.players")
    with pytest.raises(AnalysisException, match="occupied"):
        upkeep.create_tables(spark, write_source(tmp_path), database="occupied")
    assert spark.table("occupied.players").count() == 3
