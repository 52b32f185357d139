"""Tests for job side outputs: rejected records and tables updated alongside the main result."""

from matchloom.plans import menus, offsite, recording, recording_sql, upkeep
from matchloom.plans.shared_sql import FIELDS_CTE
from matchloom.sources.store import Store
from tests.awkward import add_file, write_source
from tests.comparing import assert_matches_sql, assert_rows_equal

# Synthetic test data. Export 1 is valid, 2 has a malformed line, and 3 references an unknown player.
EXPORTS = [
    (1, "players", 2, '7,"Vik, Ola",t'),
    (1, "matches", 2, "5,7,"),
    (2, "players", 2, "seven,Tam,f"),
    (3, "matches", 2, "1,9,"),
]


def test_report_matches_sets_bye_flags_and_quarantines_rejected_reports(
    spark, awkward, store
):
    recording.report_matches(spark, awkward, store)
    tables = Store(spark, store)
    rejected_df = tables.read("refused_reports").drop("is_draw", "played_at")
    assert_matches_sql(rejected_df, recording_sql.REJECTED_REPORTS, awkward)
    expected_sql = f"""SELECT p.* REPLACE (byes.had_bye AS had_bye)
                  FROM players p JOIN ({recording_sql.GRANTED_BYES}) byes USING (tournament_id, player_id)"""
    assert_matches_sql(tables.read("players"), expected_sql, awkward)


def test_delete_matches_leaves_players_unchanged(spark, awkward, store):
    upkeep.create_tables(spark, awkward, store)
    upkeep.delete_matches(spark, awkward, store)
    assert_matches_sql(Store(spark, store).read("players"), "FROM players", awkward)


def test_every_row_is_either_live_or_archived(spark, awkward, store):
    upkeep.archive_decided(spark, awkward, store)
    tables = Store(spark, store)
    for live_table, archive_table in (
        ("players", "archived_players"),
        ("match_records", "archived_matches"),
    ):
        for table, join_type in ((live_table, "ANTI"), (archive_table, "SEMI")):
            sql = f"WITH {FIELDS_CTE} FROM {live_table} {join_type} JOIN champions USING (tournament_id)"
            assert_matches_sql(tables.read(table), sql, awkward)


def test_load_tables_parses_valid_lines_and_preserves_malformed_text(
    spark, tmp_path, store
):
    offsite.load_tables(spark, write_source(tmp_path, dump_lines=EXPORTS), store)
    tables = Store(spark, store)
    assert_rows_equal(tables.read("exported_players"), [(1, 7, "Vik, Ola", True, None)])
    assert_rows_equal(
        tables.read("exported_matches"),
        [(1, 5, 7, None, False, None), (3, 1, 9, None, False, None)],
    )
    assert_rows_equal(tables.read("malformed_lines"), [EXPORTS[2]])


def test_import_replaces_tournament_only_when_export_is_valid(spark, tmp_path, store):
    existing_players = [(tournament_id, 1, "Lis", False, 4) for tournament_id in (1, 2)]
    offsite.import_tournaments(
        spark,
        write_source(tmp_path, dump_lines=EXPORTS, players=existing_players),
        store,
    )
    tables = Store(spark, store)
    assert_rows_equal(
        tables.read("players"), [(1, 7, "Vik, Ola", True, None), existing_players[1]]
    )
    rejected_df = tables.read("refused_exports").select("line_text", "reasons")
    assert_rows_equal(
        rejected_df, [("seven,Tam,f", ["MALFORMED_LINE"]), ("1,9,", ["UNKNOWN_WINNER"])]
    )


def test_menu_requests_are_applied_incrementally(spark, tmp_path, store):
    first_batch = [
        (1, "add", None, None, "Corner", "Soup", "hot", "starter", "$3"),
        (2, "set_price", 9),
        (3, "ADD"),
    ]
    source = write_source(tmp_path, menu_requests=first_batch)
    menus.apply_menu_requests(spark, source, store)
    second_batch = [
        (4, "add", None, 1, None, "Tea"),
        (5, "set_price", 1, *[None] * 5, "$4"),
        (6, "delete"),
    ]
    add_file(tmp_path, "menu_requests", first_batch + second_batch)
    menus.apply_menu_requests(spark, source, store)

    tables = Store(spark, store)
    assert_rows_equal(tables.read("restaurants"), [(1, "Corner")])
    assert_rows_equal(
        tables.read("menu_items"),
        [(1, "Soup", "hot", "starter", "$4", 1), (2, "Tea", None, None, None, 1)],
    )
    rejected_df = tables.read("refused_menu_requests").select("seq", "reason")
    assert_rows_equal(
        rejected_df, [(2, "UNKNOWN_ITEM"), (3, "UNKNOWN_VERB"), (6, "NO_MATCH")]
    )
