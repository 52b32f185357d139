"""Validation of reported results. A report without a loser is a bye request."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from matchloom.functions.expressions import (
    IS_BYE,
    PLAYER_KEY,
    REQUEST_KEY,
    TOURNAMENT_KEY,
    exprs,
)
from matchloom.operators.meetings import join_player_column

# Each ``_had_bye`` column is null if and only if the corresponding id is not registered.
_REJECTION_REASON_EXPR = """
    CASE WHEN coalesce(winner_id, loser_id) IS NULL
           OR winner_id IS NOT NULL AND winner_had_bye IS NULL
           OR loser_id IS NOT NULL AND loser_had_bye IS NULL THEN 'UNKNOWN_PLAYER'
         WHEN loser_id IS NULL AND (winner_had_bye OR NOT is_first_bye) THEN 'ALREADY_HAD_BYE' END
"""


def mark_first_byes(reports: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``is_first_bye``: whether the report is its player's earliest bye among ``requests``."""
    first_byes = (
        requests.filter(IS_BYE)
        .groupBy(*TOURNAMENT_KEY, "winner_id")
        .agg(*exprs("min(seq) AS seq"))
    )
    flagged_reports = reports.join(
        first_byes.selectExpr(*REQUEST_KEY, "true AS is_first_bye"), REQUEST_KEY, "left"
    )
    return flagged_reports.fillna(False, ["is_first_bye"])


def get_referenced_player_ids(reports: DataFrame) -> DataFrame:
    """Return the distinct player ids referenced by ``reports``.

    A batch references few players, so filtering to these ids avoids shuffling the rest.
    """
    return (
        reports.selectExpr(
            "tournament_id", "explode(array(winner_id, loser_id)) AS player_id"
        )
        .dropna()
        .distinct()
    )


def validate_reports(players: DataFrame, reports: DataFrame) -> DataFrame:
    """Deduplicate reports and add a rejection ``reason``, which is null for accepted reports.

    Only unknown players and repeat byes are rejected. Rematches, self-matches and results without a
    winner are recorded as is and left for the audits to detect.
    """
    deduplicated = mark_first_byes(reports.dropDuplicates(REQUEST_KEY), reports)
    flagged_reports = join_player_column(
        deduplicated,
        players,
        "had_bye IS TRUE",
        "left",
        winner_had_bye="winner_id",
        loser_had_bye="loser_id",
    )
    return flagged_reports.selectExpr(
        *reports.columns, f"{_REJECTION_REASON_EXPR} AS reason"
    )


def get_accepted_results(validated_reports: DataFrame) -> DataFrame:
    """Return the accepted reports, normalizing ``is_draw`` so that a bye is never a draw."""
    return validated_reports.filter("reason IS NULL").withColumn(
        "is_draw", expr("is_draw IS TRUE AND loser_id IS NOT NULL")
    )


def count_byes(matches: DataFrame) -> DataFrame:
    """Count ``recorded_byes`` for each player id with at least one bye."""
    byes = matches.filter(IS_BYE).withColumnRenamed("winner_id", "player_id")
    return byes.groupBy(PLAYER_KEY).agg(*exprs("count(*) AS recorded_byes"))


def flag_byes(players: DataFrame, accepted_results: DataFrame) -> DataFrame:
    """Set ``had_bye`` for players with a bye in the accepted results."""
    return (
        players.join(count_byes(accepted_results), PLAYER_KEY, "left")
        .withColumn("had_bye", expr("recorded_byes IS NOT NULL OR had_bye"))
        .drop("recorded_byes")
    )


def summarize_bye_requests(
    players: DataFrame, matches: DataFrame, validated_reports: DataFrame
) -> DataFrame:
    """Return each player's bye flag, recorded bye count and bye request outcomes."""
    request_stats = (
        validated_reports.filter(IS_BYE)
        .withColumnRenamed("winner_id", "player_id")
        .groupBy(PLAYER_KEY)
        .agg(
            *exprs(
                "min(seq) FILTER (WHERE reason IS NULL) AS granted_seq",
                "count(reason) AS refused_requests",
            )
        )
    )
    return (
        players.select(*PLAYER_KEY, "had_bye")
        .join(request_stats, PLAYER_KEY, "left")
        .join(count_byes(matches), PLAYER_KEY, "left")
        .fillna(0, ["refused_requests", "recorded_byes"])
    )
