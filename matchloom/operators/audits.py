"""Data quality checks for the stored tables and pending reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from matchloom.functions.expressions import (
    IS_DECISIVE,
    MATCH_KEY,
    PAIR_KEY,
    PLAYER_KEY,
    REQUEST_KEY,
    TOURNAMENT_KEY,
    exprs,
    unordered_pair,
)
from matchloom.functions.text import normalize_name
from matchloom.operators.meetings import get_played_pairs
from matchloom.operators.results import count_byes
from matchloom.operators.skew import join_lookup
from matchloom.operators.standings import explode_appearances, with_records
from matchloom.scratch import materialize


def find_duplicates(
    df: DataFrame, key: list[str], order_column: str, output_column: str
) -> DataFrame:
    """Return rows that repeat an earlier row's key, with the key's minimum ``order_column`` as ``output_column``.

    Each row is compared only with the first in its group, so the cost per row does not grow with group size.
    """
    groups = df.groupBy(key).agg(
        *exprs(f"min({order_column}) AS {output_column}", "count(*) AS copies")
    )
    first_occurrences = materialize(groups.filter("copies > 1").drop("copies").dropna())
    return join_lookup(df, first_occurrences, key, "inner").filter(
        f"{order_column} > {output_column}"
    )


def audit_matches(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per stored match and rule violation. Rematches and repeated byes reference their first occurrence."""
    id_columns = ["winner_id", "loser_id"]
    unknown_players = join_lookup(
        explode_appearances(matches, *id_columns), players, PLAYER_KEY, "left_anti"
    ).selectExpr(
        *MATCH_KEY,
        "if(side = 'winner', 'UNKNOWN_WINNER', 'UNKNOWN_LOSER') AS finding",
        *id_columns,
    )
    invalid_matches = matches.filter(
        "winner_id IS NULL OR winner_id = loser_id"
    ).selectExpr(
        *MATCH_KEY,
        "if(winner_id IS NULL, 'NO_WINNER', 'SELF_MATCH') AS finding",
        *id_columns,
    )
    games_and_byes = matches.filter(
        "winner_id IS NOT NULL AND winner_id IS DISTINCT FROM loser_id"
    ).selectExpr(*MATCH_KEY, *id_columns, *unordered_pair(*id_columns))
    duplicates = find_duplicates(
        games_and_byes, PAIR_KEY, "match_id", "first_match_id"
    ).selectExpr(
        *MATCH_KEY,
        "if(loser_id IS NULL, 'SECOND_BYE', 'REMATCH') AS finding",
        *id_columns,
        "first_match_id",
    )
    return duplicates.unionByName(
        unknown_players.union(invalid_matches), allowMissingColumns=True
    )


def bye_flag_findings(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Return players whose ``had_bye`` flag is null or inconsistent with their recorded byes, with the correct value.

    A flag without a bye (``FLAG_ONLY``) stays set, because flags persist after matches are deleted.
    """
    finding_expr = """
        CASE WHEN recorded_byes > 0 THEN if(had_bye, NULL, 'MISSING_FLAG')
             WHEN had_bye IS NULL THEN 'NULL_FLAG'
             WHEN had_bye THEN 'FLAG_ONLY' END
    """
    return (
        players.join(count_byes(matches), PLAYER_KEY, "left")
        .fillna(0, ["recorded_byes"])
        .selectExpr("*", f"{finding_expr} AS finding")
        .filter("finding IS NOT NULL")
        .withColumnRenamed("had_bye", "old_had_bye")
        .selectExpr("*", "finding <> 'NULL_FLAG' AS new_had_bye")
    )


def missing_results(
    players: DataFrame, matches: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return players with fewer matches than their tournament's maximum, with their pending report counts."""
    records = materialize(
        with_records(players, matches).select(*PLAYER_KEY, "name", "matches")
    )
    match_count_bounds = records.groupBy(TOURNAMENT_KEY).agg(
        *exprs("max(matches) AS most", "min(matches) AS fewest")
    )
    pending_counts = (
        reports.dropDuplicates(REQUEST_KEY)
        .selectExpr(
            "tournament_id",
            "explode(array_distinct(array(winner_id, loser_id))) AS player_id",
        )
        .groupBy(PLAYER_KEY)
        .agg(*exprs("count(*) AS waiting"))
    )
    return (
        join_lookup(
            records, match_count_bounds.filter("fewest < most"), TOURNAMENT_KEY, "inner"
        )
        .filter("matches < most")
        .join(pending_counts, PLAYER_KEY, "left")
        .selectExpr(
            *PLAYER_KEY,
            "name",
            "matches",
            "most - matches AS behind",
            "coalesce(waiting, 0) AS waiting_reports",
        )
    )


def disputed_reports(reports: DataFrame) -> DataFrame:
    """Return player pairs with multiple reports, flagging those with conflicting results."""
    return (
        get_played_pairs(
            reports.dropDuplicates(REQUEST_KEY), "seq", "winner_id", "is_draw"
        )
        .groupBy(PAIR_KEY)
        .agg(
            *exprs(
                f"count_if({IS_DECISIVE} AND winner_id = id_lo) AS lo_wins",
                f"count_if({IS_DECISIVE} AND winner_id = id_hi) AS hi_wins",
                "count_if(is_draw) AS draws",
                "min(seq) AS first_seq",
                "max(seq) AS last_seq",
            )
        )
        .filter("first_seq < last_seq")
        .selectExpr(
            *PAIR_KEY,
            "lo_wins",
            "hi_wins",
            "draws",
            "greatest(lo_wins, hi_wins, draws) < lo_wins + hi_wins + draws AS is_conflict",
            "first_seq",
            "last_seq",
        )
    )


def duplicate_registrations(players: DataFrame) -> DataFrame:
    """Return players who share a member id or normalized name with an earlier player in the same tournament."""

    def find_duplicates_by(identity: Column, output_column: str) -> DataFrame:
        keyed = players.select(*PLAYER_KEY, "name", identity.alias("identity"))
        return find_duplicates(
            keyed, [*TOURNAMENT_KEY, "identity"], "player_id", output_column
        ).select(*PLAYER_KEY, "name", output_column)

    return (
        find_duplicates_by(col("member_id"), "same_member_as")
        .unionByName(
            find_duplicates_by(normalize_name("name"), "same_name_as"),
            allowMissingColumns=True,
        )
        .groupBy(*PLAYER_KEY, "name")
        .agg(
            *exprs(
                "min(same_member_as) AS same_member_as",
                "min(same_name_as) AS same_name_as",
            )
        )
    )
