"""Primary and foreign key checks for exported tournaments, since Parquet cannot enforce constraints."""

from pyspark.sql import DataFrame

from matchloom.functions.expressions import PLAYER_KEY, TOURNAMENT_KEY, exprs
from matchloom.operators.results import get_referenced_player_ids
from matchloom.operators.skew import join_lookup
from matchloom.sources.exports import MAX_ID_DIGITS, LINE_KEY, exported_players


def key_violations(lines: DataFrame) -> DataFrame:
    """Return one row per well-formed line and key violation: a null id, a duplicate id or an unknown player."""
    well_formed_lines = lines.filter("well_formed")
    null_keys = well_formed_lines.filter("row_id IS NULL").selectExpr(
        *LINE_KEY, "'NULL_KEY' AS violation", "row_id"
    )

    primary_key = [*TOURNAMENT_KEY, "source_table", "row_id"]
    duplicate_keys = well_formed_lines.groupBy(primary_key).count().filter("count > 1")
    duplicates = join_lookup(
        well_formed_lines, duplicate_keys, primary_key, "left_semi"
    ).selectExpr(*LINE_KEY, "'DUPLICATE_KEY' AS violation", "row_id")

    player_refs = well_formed_lines.selectExpr(
        *LINE_KEY,
        "stack(2, 'UNKNOWN_WINNER', winner_id, 'UNKNOWN_LOSER', loser_id) AS (violation, player_id)",
        "row_id",
    ).filter("player_id IS NOT NULL")
    unknown_players = join_lookup(
        player_refs,
        exported_players(lines).select(PLAYER_KEY).distinct(),
        PLAYER_KEY,
        "left_anti",
    )
    return null_keys.unionByName(duplicates).unionByName(
        unknown_players.drop("player_id")
    )


def validate_exports(dump_lines: DataFrame, lines: DataFrame) -> DataFrame:
    """Mark each export as ``ADMITTED`` or ``REFUSED``, listing any validation failures in ``reasons``."""
    malformed = lines.filter("NOT well_formed").selectExpr(
        "tournament_id", "'MALFORMED_LINE' AS violation"
    )
    exports = dump_lines.selectExpr("tournament_id", "NULL AS violation")
    return (
        exports.union(malformed)
        .union(key_violations(lines).select("tournament_id", "violation"))
        .groupBy(TOURNAMENT_KEY)
        .agg(*exprs("sort_array(collect_set(violation)) AS reasons"))
        .selectExpr(
            "tournament_id",
            "if(size(reasons) = 0, 'ADMITTED', 'REFUSED') AS outcome",
            "reasons",
        )
    )


def find_export_blockers(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the ``reasons`` each stored tournament cannot be exported, or an empty array if it can."""
    range_check_template = (
        f"if({{}} BETWEEN 0 AND {10**MAX_ID_DIGITS - 1}, NULL, 'ID_OUT_OF_RANGE')"
    )
    unknown_players = get_referenced_player_ids(matches).join(
        players, PLAYER_KEY, "left_anti"
    )
    return (
        players.selectExpr(
            "tournament_id", f"{range_check_template.format('player_id')} AS reason"
        )
        .union(
            matches.selectExpr(
                "tournament_id",
                f"stack(2, {range_check_template.format('match_id')}, if(is_draw, 'DRAW', NULL))",
            )
        )
        .union(unknown_players.selectExpr("tournament_id", "'UNKNOWN_PLAYER'"))
        .groupBy(TOURNAMENT_KEY)
        .agg(*exprs("sort_array(collect_set(reason)) AS reasons"))
    )
