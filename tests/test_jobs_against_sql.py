"""Check each batch job that can be expressed in SQL against its reference query."""

import pytest

from matchloom.operators.skew import SLICE_BITS_SETTING
from matchloom.plans import (
    audits,
    audits_sql,
    careers,
    careers_sql,
    graphs,
    graphs_sql,
    menus,
    menus_sql,
    offsite,
    offsite_sql,
    pairing,
    pairing_sql,
    recording,
    recording_sql,
    standings,
    standings_sql,
    upkeep,
    upkeep_sql,
)
from tests.awkward import TINY_SLICE_BITS
from tests.comparing import assert_matches_sql

JOBS = [
    (standings.player_standings, standings_sql.PLAYER_STANDINGS),
    (standings.standings_with_draws, standings_sql.STANDINGS_WITH_DRAWS),
    (standings.tiebreak_standings, standings_sql.TIEBREAK_STANDINGS),
    (standings.standings_by_round, standings_sql.STANDINGS_BY_ROUND),
    (standings.podium_places, standings_sql.PODIUM_PLACES),
    (standings.publish_crosstables, standings_sql.CROSSTABLES),
    (standings.appearances, standings_sql.APPEARANCES),
    (standings.win_counts, standings_sql.WIN_COUNTS),
    (standings.match_counts, standings_sql.MATCH_COUNTS),
    (standings.player_records, standings_sql.PLAYER_RECORDS),
    (standings.players_with_wins, standings_sql.PLAYERS_WITH_WINS),
    (standings.win_groups, standings_sql.WIN_GROUPS),
    (standings.count_players, standings_sql.COUNT_PLAYERS),
    (standings.round_status, standings_sql.ROUND_STATUS),
    (standings.outright_winners, standings_sql.OUTRIGHT_WINNERS),
    (pairing.first_round_pairings, pairing_sql.FIRST_ROUND_PAIRINGS),
    (pairing.bye_eligible, pairing_sql.BYE_ELIGIBLE),
    (pairing.select_byes, pairing_sql.SELECT_BYES),
    (pairing.balance_brackets, pairing_sql.BALANCE_BRACKETS),
    (pairing.open_opponents, pairing_sql.OPEN_OPPONENTS),
    (pairing.pairing_quality, pairing_sql.PAIRING_QUALITY),
    (recording.register_players, recording_sql.REGISTERED_PLAYERS),
    (recording.report_matches, recording_sql.RECORDED_MATCHES),
    (recording.report_byes, recording_sql.GRANTED_BYES),
    (recording.rejected_reports, recording_sql.REJECTED_REPORTS),
    (recording.refresh_standings, recording_sql.RANK_MOVES),
    (recording.settle_round, recording_sql.SETTLED_BOARDS),
    (upkeep.create_tables, upkeep_sql.RELATION_COUNTS),
    (upkeep.delete_matches, upkeep_sql.REMAINING_MATCHES),
    (upkeep.delete_players, upkeep_sql.REMAINING_PLAYERS),
    (upkeep.reset_tournaments, upkeep_sql.RESET_OUTCOMES),
    (upkeep.reconcile_bye_flags, upkeep_sql.BYE_FLAG_FINDINGS),
    (upkeep.archive_decided, upkeep_sql.ARCHIVE_WHEREABOUTS),
    (offsite.load_tables, offsite_sql.PARSED_LINES),
    (offsite.check_integrity, offsite_sql.KEY_VIOLATIONS),
    (offsite.import_tournaments, offsite_sql.IMPORT_OUTCOMES),
    (offsite.export_tournaments, offsite_sql.EXPORTED_LINES),
    (audits.player_names, audits_sql.PLAYER_NAMES),
    (audits.flag_rematches, audits_sql.FLAG_REMATCHES),
    (audits.validate_pairing_sheets, audits_sql.SHEET_FAULTS),
    (audits.audit_byes, audits_sql.BYE_VERDICTS),
    (audits.audit_matches, audits_sql.MATCH_FINDINGS),
    (audits.missing_results, audits_sql.MISSING_RESULTS),
    (audits.disputed_reports, audits_sql.DISPUTED_REPORTS),
    (audits.duplicate_registrations, audits_sql.DUPLICATE_REGISTRATIONS),
    (careers.season_rollup, careers_sql.SEASON_ROLLUP),
    (careers.season_leaderboards, careers_sql.SEASON_LEADERBOARDS),
    (careers.career_records, careers_sql.CAREER_RECORDS),
    (careers.head_to_head_records, careers_sql.HEAD_TO_HEAD_RECORDS),
    (careers.win_streaks, careers_sql.WIN_STREAKS),
    (graphs.circular_wins, graphs_sql.CIRCULAR_WINS),
    (graphs.meeting_components, graphs_sql.MEETING_COMPONENTS),
    (graphs.victory_chains, graphs_sql.VICTORY_CHAINS),
    (menus.list_menu_items, menus_sql.LISTED_ITEMS),
    (menus.find_rows, menus_sql.FOUND_ITEMS),
    (menus.compare_dish_prices, menus_sql.DISH_PRICES),
    (menus.insert_rows, menus_sql.ADDITION_OUTCOMES),
    (menus.update_rows, menus_sql.REPRICED_ITEMS),
    (menus.delete_rows, menus_sql.REMAINING_ITEMS),
    (menus.apply_menu_requests, menus_sql.MERGED_ITEMS),
]


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS])
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_job_matches_reference_sql(
    spark, sample, awkward, side_by_side, tables, job, sql
):
    def check(tables, job, sql):
        session = spark.newSession()
        source = {"sample": sample, "awkward": awkward}[tables]
        if tables == "awkward":
            session.conf.set(SLICE_BITS_SETTING, TINY_SLICE_BITS)
        options = {"database": tables} if job is upkeep.create_tables else {}
        assert_matches_sql(job(session, source, **options), sql, source)

    side_by_side(check)
