"""Check that consecutive jobs sharing a store see earlier writes. All names are fictional."""

from datetime import datetime, timezone
from itertools import count

import pyarrow.parquet as pq
import pytest

from matchloom.plans import (
    cycles,
    menus,
    offsite,
    pairing,
    recording,
    standings,
    upkeep,
)
from matchloom.plans.league import League
from matchloom.sources.buckets import BUCKET_BYTES_SETTING
from matchloom.sources.store import Store
from matchloom.streaming import desks
from tests import by_hand
from tests.awkward import add_file, write_source
from tests.comparing import assert_rows_equal, collect_tuples


@pytest.fixture
def only(tmp_path):
    """Return a factory that writes a new source containing only the given tables."""
    source_ids = count()

    def write_tables(**tables):
        source_dir = tmp_path / f"source-{next(source_ids)}"
        for table, rows in tables.items():
            add_file(source_dir, table, rows)
        return str(source_dir)

    return write_tables


def test_read_jobs_and_views_reflect_writes_until_store_is_recreated(
    spark, tmp_path, store
):
    entries = [(1, seq, name) for seq, name in enumerate("ABCD")]
    source = write_source(
        tmp_path, entries=entries, result_reports=[(1, 1, 2, 1), (1, 2, 3, 4)]
    )
    upkeep.create_tables(spark, source, store, "desk")
    desks.stream_register_players(spark, source, store)
    assert_rows_equal(standings.count_players(spark, source, store), [(1, 4)])
    assert recording.rejected_reports(spark, source, store).isEmpty()

    recording.report_matches(spark, source, store)
    records = [(1, 1, 0, 1), (1, 2, 1, 1), (1, 3, 1, 1), (1, 4, 0, 1)]
    assert_rows_equal(
        standings.player_standings(spark, source, store).drop("name", "place"), records
    )
    assert_rows_equal(spark.table("desk.num_matches_wins"), records)
    assert_rows_equal(
        pairing.swiss_pairings(spark, source, store).select("id1", "id2"),
        [(1, 4), (2, 3)],
    )
    reopened_league = League(Store(spark, store))
    assert (
        reopened_league.counts().first().n_players,
        reopened_league.statuses().first().status,
    ) == (4, "READY")

    upkeep.create_tables(spark, source, store, "desk")
    assert spark.table("desk.num_wins").isEmpty()
    assert desks.stream_register_players(spark, source, store).count() == 4


def test_store_opened_without_source_resolves_unmodified_tables(spark, store, only):
    source = only(players=[(1, 1)], match_records=[(1, 1, 1)], entries=[(1, 1)])
    recording.register_players(spark, source, store)
    assert_rows_equal(
        standings.player_records(spark, None, store), [(1, 1, 1, 1), (1, 2, 0, 0)]
    )


def test_only_current_batch_rows_are_flagged_new(spark, store, only):
    recording.register_players(spark, only(players=[], entries=[(1, 1, "A")]), store)
    players = recording.register_players(spark, only(entries=[(1, 2, "B")]), store)
    assert_rows_equal(
        players.select("player_id", "name", "is_new"), [(1, "A", False), (2, "B", True)]
    )

    recording.report_matches(
        spark, only(match_records=[], result_reports=[(1, 7, 1, 2)]), store
    )
    matches = recording.report_matches(
        spark, only(result_reports=[(1, 3, 2, 1)]), store
    )
    assert_rows_equal(
        matches.select("match_id", "winner_id", "is_new"), [(1, 1, False), (2, 2, True)]
    )

    for requests, refused in (([(1, 1, "players")], True), ([], False)):
        remaining = upkeep.delete_players(spark, only(reset_requests=requests), store)
        assert_rows_equal(
            remaining.select("player_id", "delete_refused"),
            [(1, refused), (2, refused)],
        )

    upkeep.delete_matches(spark, only(reset_requests=[(1, 2, "matches")]), store)
    assert_rows_equal(
        recording.report_matches(
            spark, only(result_reports=[(1, 8, 1, 2)]), store
        ).select("match_id"),
        [(1,)],
    )


@pytest.mark.parametrize(
    ("job", "mark"), [(menus.update_rows, 9), (menus.apply_menu_requests, "REPRICED")]
)
def test_late_request_does_not_overwrite_newer_price(spark, store, only, job, mark):
    def make_price_request(seq, item_id):
        return (seq, "set_price", item_id, *[None] * 5, f"${seq}")

    items = [(1, "Soup"), (2, "Tea")]
    job(
        spark,
        only(
            restaurants=[],
            menu_items=items,
            menu_requests=[make_price_request(9, 1), make_price_request(3, 2)],
        ),
        store,
    )
    result = job(
        spark,
        only(
            restaurants=[],
            menu_requests=[make_price_request(5, 1), make_price_request(6, 2)],
        ),
        store,
    )
    assert_rows_equal(
        result.filter("item_id = 1").select("price", result.columns[-1]), [("$9", mark)]
    )
    assert_rows_equal(
        Store(spark, store).read("menu_items").select("item_id", "price"),
        [(1, "$9"), (2, "$6")],
    )


@pytest.mark.parametrize(
    ("job", "table", "feed"),
    [
        (upkeep.delete_matches, "match_records", "reset_requests"),
        (menus.update_rows, "menu_items", "menu_requests"),
        (menus.delete_rows, "menu_items", "menu_requests"),
    ],
)
def test_job_requires_one_table_and_writes_it_once(
    spark, tmp_path, store, only, awkward_rows, job, table, feed
):
    assert (
        job(
            spark, only(**{table: awkward_rows[table], feed: awkward_rows[feed]}), store
        ).count()
        > 0
    )
    assert len(list((tmp_path / "store" / table).iterdir())) == 1


def test_single_tournament_batch_prunes_unrelated_buckets(
    spark, tmp_path, store, configured
):
    source = write_source(
        tmp_path,
        players=[
            (tournament_id, player, None, False)
            for tournament_id in range(200)
            for player in (1, 2)
        ],
        match_records=[(tournament_id, 5, 1, 2) for tournament_id in range(200)],
        result_reports=[(tournament_id, 1, 1) for tournament_id in range(200)],
    )
    with configured({BUCKET_BYTES_SETTING: 256}):
        desks.stream_report_matches(spark, source, store)
        files = set((tmp_path / "store").glob("*/*/*/*.parquet"))
        required_dirs = {
            file.parent
            for file in files
            if 7 in pq.read_table(file)["tournament_id"].to_pylist()
        }
        unrelated_files = [file for file in files if file.parent not in required_dirs]
        assert len(unrelated_files) > 0.8 * len(files)
        # Corrupt the unrelated files so the batch fails if it opens any of them.
        for file in unrelated_files:
            file.write_bytes(bytes(file.stat().st_size))
        add_file(tmp_path, "result_reports", [(7, 1, 1), (7, 2, 1), (7, 3, 2)])
        desks.stream_report_matches(spark, source, store)
    matches = Store(spark, store).read(
        "match_records", among=spark.sql("SELECT 7 AS tournament_id")
    )
    assert_rows_equal(
        matches.select("match_id", "winner_id", "loser_id"),
        [(5, 1, 2), (6, 1, None), (7, 2, None)],
    )


def test_boards_are_settled_once_and_late_reports_fill_missing_results(
    spark, tmp_path, store
):
    results = [(3, 2, True), (2, 3, True), (1, None, True), (4, 5), (5, 4), (9,)]
    source = write_source(
        tmp_path,
        players=[(1, player, None, False) for player in range(1, 10)],
        match_records=[(1, 40, 1, 9)],
        proposed_pairs=[
            (1, 1, 1, 1),
            (1, 2, 2, 3),
            (1, 3, 4, 5),
            (1, 4, 6, 7),
            (1, 5, 8, 99),
        ],
        result_reports=[(1, seq, *result) for seq, result in enumerate(results, 1)],
    )
    expected = [
        (1, 1, "RECORDED", 1, 41, 1, None, False),
        (1, 2, "RECORDED", 2, 42, 3, 2, True),
        (1, 3, "DISPUTED", 2, None, None, None, None),
        (1, 5, "BAD_BOARD", 0, None, None, None, None),
    ]
    assert_rows_equal(
        recording.settle_round(spark, source, store),
        [*expected, (1, 4, "MISSING", 0, None, None, None, None)],
    )
    add_file(tmp_path, "result_reports", [(1, 7, 7, 6)])
    assert_rows_equal(
        recording.settle_round(spark, source, store),
        [*expected, (1, 4, "RECORDED", 1, 43, 7, 6, False)],
    )

    tables = Store(spark, store)
    assert_rows_equal(
        tables.read("match_records").select("match_id"), [(40,), (41,), (42,), (43,)]
    )
    assert_rows_equal(
        tables.read("players").filter("had_bye").select("player_id"), [(1,)]
    )
    held_reports = tables.read("held_reports").select("seq", "reason")
    assert_rows_equal(
        held_reports, [(4, "DISPUTED"), (5, "DISPUTED"), (6, "NO_OPEN_BOARD")]
    )


def test_exports_round_trip_and_skipped_tournaments_record_reasons(spark, store, only):
    players = [(1, 7, 'Vik, "Ola"\n', True), (1, 10, " ", None), (2, -1), (3, 1)]
    source = only(
        players=players, match_records=[(1, 3, 7), (3, 1, 1, 2, True), (4, 1)]
    )
    lines = offsite.export_tournaments(spark, source, store)
    reasons = [(2, ["ID_OUT_OF_RANGE"]), (3, ["DRAW", "UNKNOWN_PLAYER"])]
    assert_rows_equal(Store(spark, store).read("unexported_tournaments"), reasons)

    import_source = only(players=[], match_records=[], dump_lines=collect_tuples(lines))
    outcomes = offsite.import_tournaments(spark, import_source, f"{store}-elsewhere")
    assert_rows_equal(outcomes, [(1, "ADMITTED", 2, 1), (4, "ADMITTED", 0, 1)])
    assert_rows_equal(
        Store(spark, f"{store}-elsewhere").read("players").drop("member_id"),
        players[:2],
    )


def test_views_reflect_each_maintenance_stage(spark, store, only):
    source = only(
        players=[
            (1, 1, "A", False),
            (1, 2, "B", False),
            (2, 5, "C", False),
            (3, 1, "D", False),
        ],
        match_records=[(2, 1, 5, 6), (3, 1, 1)],
        dump_lines=[(3, "players", 2, "8,E,f"), (3, "players", 3, "9,F,f")],
        entries=[(3, 1, "G"), (3, 1, "G")],
        result_reports=[(1, 1, 2, 1), (3, 1, 10)],
        reset_requests=[(2, 1, "players"), (2, 2, "matches")],
    )
    changes_by_stage = {
        "filled": {1: (2, 0, 0, 0, 1), 2: (1, 1, 1, 1, 5), 3: (1, 1, 1, 1, 1)},
        "imported": {3: (2, 0, 0, 0, 8)},
        "registered": {3: (3, 0, 0, 0, 8)},
        "reported": {1: (2, 1, 1, 2, 2), 3: (3, 1, 1, 1, 10)},
        "reset": {2: (1, 0, 0, 0, 5)},
        "archived": {1: None},
    }
    state, expected = {}, []
    for stage, changes in changes_by_stage.items():
        state |= changes
        expected += [
            (stage, tournament_id, *row) for tournament_id, row in state.items() if row
        ]
    upkeep.reset_tournaments(spark, source, store)
    assert_rows_equal(cycles.maintain_store(spark, source, store), expected)


def test_results_are_read_back_after_each_batch(spark, sample):
    tournaments = by_hand.load_tournaments(sample)
    expected = []
    cutoff = datetime(2025, 7, 1, tzinfo=timezone.utc)
    for batch in (1, 2):
        for tournament_id, _, winner, loser, is_draw, _, received_at in by_hand.feed(
            sample, "result_reports"
        ):
            if tournament_id in tournaments and (
                received_at.replace(tzinfo=timezone.utc) < cutoff
            ) == (batch == 1):
                tournaments[tournament_id].report(winner, loser, is_draw)
        for t in tournaments.values():
            outcome, ranked = t.sheet()[0], sorted(
                t.seats(), key=lambda seat: (-seat[2], seat[1])
            )
            expected += [
                (
                    batch,
                    t.number,
                    p,
                    t.names[p],
                    t.had_bye[p],
                    wins,
                    played,
                    place,
                    len(ranked),
                    outcome,
                    *seat,
                )
                for place, (_, p, wins, played, _, *seat) in enumerate(ranked, 1)
            ]
    assert_rows_equal(cycles.read_back_results(spark, sample), expected)
