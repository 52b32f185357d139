"""Reconciliation of a round against its posted sheet: match reports to boards and detect conflicting results."""

from pyspark.sql import DataFrame

from matchloom.functions.expressions import (
    BOARD_KEY,
    PAIR_KEY,
    PLAYER_KEY,
    REQUEST_KEY,
    exprs,
    unordered_pair,
)
from matchloom.operators.meetings import join_player_column
from matchloom.operators.proposals import get_proposed_pairs
from matchloom.operators.skew import join_lookup

_OUTCOME_EXPR = """
    CASE WHEN NOT is_sound THEN 'BAD_BOARD'
         WHEN n_reports IS NULL THEN 'MISSING'
         WHEN NOT all_agree THEN 'DISPUTED'
         ELSE 'RECORDED' END
"""


def validate_boards(players: DataFrame, boards: DataFrame) -> DataFrame:
    """Deduplicate boards and flag the valid ones with ``is_sound``.

    A valid board's players are registered and appear on no other board. A bye must be the player's first.
    """
    pairs = get_proposed_pairs(boards.drop("posted_at"))
    assignments = pairs.selectExpr(
        "tournament_id", "explode(array_distinct(array(id1, id2))) AS player_id"
    )
    single_board_players = players.join(
        assignments.groupBy(PLAYER_KEY).count().filter("count = 1"),
        PLAYER_KEY,
        "left_semi",
    )
    return join_player_column(
        pairs, single_board_players, "had_bye IS TRUE", "left", bye1="id1", bye2="id2"
    ).selectExpr(
        *BOARD_KEY,
        "id_lo",
        "id_hi",
        "bye1 IS NOT NULL AND bye2 IS NOT NULL AND NOT (id1 = id2 AND bye1) AS is_sound",
    )


def match_reports_to_boards(boards: DataFrame, reports: DataFrame) -> DataFrame:
    """Deduplicate reports and add the matching ``board``, or null. ``boards`` must be unique on the pair key."""
    is_eligible = "winner_id IS NOT NULL AND winner_id IS DISTINCT FROM loser_id"
    keyed_reports = reports.dropDuplicates(REQUEST_KEY).selectExpr(
        "*", *unordered_pair("winner_id", "loser_id")
    )
    return join_lookup(
        keyed_reports, boards.select(*PAIR_KEY, "board"), PAIR_KEY
    ).selectExpr(*reports.columns, f"if({is_eligible}, board, NULL) AS board")


def get_board_outcomes(boards: DataFrame, matched_reports: DataFrame) -> DataFrame:
    """Return each validated board's ``outcome`` and ``n_reports``, plus the first report's result if ``RECORDED``."""
    report_stats = (
        matched_reports.filter("board IS NOT NULL")
        .selectExpr(
            "* EXCEPT (is_draw)", "is_draw IS TRUE AND loser_id IS NOT NULL AS is_draw"
        )
        .groupBy(BOARD_KEY)
        .agg(
            *exprs(
                "count(*) AS n_reports",
                "every(is_draw) OR NOT any(is_draw) AND min(winner_id) = max(winner_id) AS all_agree",
                "min_by(struct(winner_id, loser_id, is_draw, played_at), seq) AS first",
            )
        )
    )
    return (
        boards.join(report_stats, BOARD_KEY, "left")
        .selectExpr(
            "*",
            f"{_OUTCOME_EXPR} AS outcome",
            "if(outcome = 'RECORDED', first, NULL) AS result",
        )
        .selectExpr(
            *BOARD_KEY, "outcome", "coalesce(n_reports, 0) AS n_reports", "result.*"
        )
    )
