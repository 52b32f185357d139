"""Test the CLI and run every job against empty tables."""

import pytest

from matchloom.cli import discover_jobs, main
from tests.awkward import add_file, write_source
from tests.comparing import assert_rows_equal

# Jobs grouped by their required input tables. Unlisted jobs require players and match_records.
JOBS_BY_INPUT_TABLE = {
    "call_log": "answer_logged_calls replay_call_log stream_parse_calls",
    "dump_lines": "check_integrity load_tables",
    "dump_lines entries match_records players reset_requests result_reports": "maintain_store",
    "dump_lines match_records players": "import_tournaments",
    "entries match_records players result_reports": "advance_round",
    "entries players": "register_players stream_register_players",
    "match_records": "appearances circular_wins pairing_quality stream_playing_sessions",
    "match_records players proposed_pairs": "validate_pairing_sheets compare_pairing_sheets",
    "match_records players proposed_pairs result_reports": "settle_round",
    "match_records players reset_requests": "delete_players reset_tournaments",
    "match_records players result_reports": """
        missing_results read_back_results refresh_standings report_byes report_matches stream_report_matches
    """,
    "match_records players tournaments": """
        approx_active_members round_status rounds_to_winner_model season_leaderboards
    """,
    "match_records proposed_pairs": "approx_rematch_screen flag_rematches",
    "match_records reset_requests": "delete_matches",
    "match_records result_reports": "stream_rematch_alerts",
    "match_records tournaments": "season_rollup",
    "menu_items menu_requests": "delete_rows update_rows",
    "menu_items menu_requests restaurants": "apply_menu_requests find_rows insert_rows",
    "menu_items restaurants": "compare_dish_prices list_menu_items",
    "players": "approx_busiest_members bye_eligible duplicate_registrations first_round_pairings",
    "players proposed_pairs": "player_names",
    "players result_reports": "rejected_reports",
    "players tournaments": "count_players",
    "proposed_pairs result_reports": "stream_board_results",
    "result_reports": "disputed_reports stream_report_rates",
    "result_reports tournaments": "approx_report_delays",
}


def test_job_accepts_options_and_writes_output(spark, tmp_path):
    source = write_source(
        tmp_path, players=[(1, 1, "Ola"), (1, 2, "Tam")], match_records=[(1, 1, 1, 2)]
    )
    main(["players_with_wins", source, "--wins", "0", "--output", f"{tmp_path}/out"])
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out"), [(1, 2, "Tam")])


def test_streaming_job_accepts_store_and_files_per_batch_options(
    spark, tmp_path, store, capsys
):
    source = write_source(tmp_path, entries=[(1, 1, "Ola")])
    main(
        ["stream_register_players", source, "--store", store, "--files-per-batch", "1"]
    )
    assert "Ola" in capsys.readouterr().out


def test_locate_prints_paths_of_current_table_version(spark, tmp_path, store, capsys):
    source = write_source(tmp_path, players=[(1, 1, "Ola")])
    for version in ("first", "second"):
        main(
            [
                "publish_crosstables",
                source,
                "--store",
                store,
                "--output",
                f"{tmp_path}/{version}",
            ]
        )
    main(["locate", store, "crosstables"])
    assert spark.read.csv(capsys.readouterr().out.split(), header=True).count() == 1


@pytest.mark.parametrize("name", discover_jobs())
def test_job_handles_empty_input_and_reads_only_required_tables(
    spark, tmp_path, side_by_side, name
):
    def check_job(name):
        input_tables = next(
            (
                tables
                for tables, jobs in JOBS_BY_INPUT_TABLE.items()
                if name in jobs.split()
            ),
            "players match_records",
        )
        for table in input_tables.split():
            add_file(tmp_path / name, table, [])
        rows = discover_jobs()[name](spark.newSession(), str(tmp_path / name)).collect()
        assert len(rows) == (10 if name == "create_tables" else 0)

    side_by_side(check_job)
