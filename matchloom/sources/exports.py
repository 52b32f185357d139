"""CSV exports of stand-alone tournaments, delivered as one row per line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, when

from matchloom.functions.expressions import TOURNAMENT_KEY
from matchloom.functions.text import (
    CSV_FIELD_PATTERN,
    build_csv_field_pattern,
    quote_csv_field,
    unquote_csv_field,
)
from matchloom.operators.skew import number_rows

LINE_KEY = ["tournament_id", "source_table", "line_no"]
MAX_ID_DIGITS = 18

_HEADERS_EXPR = "stack(2, 'players', 'id,name,had_bye', 'matches', 'id,winner_id,loser_id') AS (source_table, line_text)"
_ID_PATTERN = build_csv_field_pattern(f"[0-9]{{1,{MAX_ID_DIGITS}}}")
_PLAYER_LINE_PATTERN = (
    rf"\A{_ID_PATTERN},{CSV_FIELD_PATTERN},{build_csv_field_pattern('[tf]')}\z"
)
_MATCH_LINE_PATTERN = rf"\A{_ID_PATTERN},{_ID_PATTERN},{_ID_PATTERN}\z"


def parse_lines(dump_lines: DataFrame) -> DataFrame:
    """Type every line but the headers, as ``id,name,had_bye`` or as ``id,winner_id,loser_id``.

    A line that is anything else has ``well_formed`` false and null values. Spark's CSV reader forgives
    stray quotes, signs and padding, which here are signs of a bad edit, so the grammar is a pattern.
    """
    text = col("line_text")
    table = col("source_table")
    is_well_formed = when(table == "players", text.rlike(_PLAYER_LINE_PATTERN)).when(
        table == "matches", text.rlike(_MATCH_LINE_PATTERN)
    )
    return (
        dump_lines.filter("line_no <> 1")
        .withColumn("record", when(is_well_formed, text))
        # Only the middle field of a well-formed line can contain a comma.
        .selectExpr(
            "*",
            "substring_index(record, ',', 1) AS head",
            "substring_index(record, ',', -1) AS tail",
        )
        .selectExpr(
            "*",
            "substring(record, length(head) + 2, length(record) - length(head) - length(tail) - 2) AS middle",
        )
        .withColumns(
            {field: unquote_csv_field(field) for field in ("head", "middle", "tail")}
        )
        .selectExpr(
            *LINE_KEY,
            "record IS NOT NULL AS well_formed",
            "bigint(head) AS row_id",
            "if(source_table = 'players', middle, NULL) AS name",
            "if(source_table = 'players', tail = 't', NULL) AS had_bye",
            "bigint(if(source_table = 'matches', middle, NULL)) AS winner_id",
            "bigint(if(source_table = 'matches', tail, NULL)) AS loser_id",
            "line_text",
        )
    )


def format_lines(
    tournaments: DataFrame, players: DataFrame, matches: DataFrame
) -> DataFrame:
    """Serialize tournaments to the CSV lines that ``parse_lines`` reads: two headers each, then rows ordered by id."""

    def format_id(column: str) -> Column:
        return coalesce(col(column).cast("string"), lit(""))

    def format_table(
        df: DataFrame, table: str, id_col: str, *fields: Column
    ) -> DataFrame:
        lines = df.select(
            "tournament_id",
            id_col,
            concat_ws(",", format_id(id_col), *fields).alias("line_text"),
        )
        return number_rows(lines, TOURNAMENT_KEY, id_col, "position").selectExpr(
            "tournament_id",
            f"'{table}' AS source_table",
            "position + 1 AS line_no",
            "line_text",
        )

    bye_flag = expr("CASE had_bye WHEN true THEN 't' WHEN false THEN 'f' ELSE '' END")
    return (
        format_table(players, "players", "player_id", quote_csv_field("name"), bye_flag)
        .union(
            format_table(
                matches,
                "matches",
                "match_id",
                format_id("winner_id"),
                format_id("loser_id"),
            )
        )
        .unionByName(
            tournaments.selectExpr("tournament_id", "1L AS line_no", _HEADERS_EXPR)
        )
    )


def exported_players(lines: DataFrame) -> DataFrame:
    """Convert well-formed player lines to the ``players`` schema. Exports do not include member ids."""
    return lines.filter("well_formed AND source_table = 'players'").selectExpr(
        "tournament_id",
        "row_id AS player_id",
        "name",
        "had_bye",
        "bigint(NULL) AS member_id",
    )


def exported_matches(lines: DataFrame) -> DataFrame:
    """Convert well-formed match lines to the ``match_records`` schema. Exports do not include draws or timestamps."""
    return lines.filter("well_formed AND source_table = 'matches'").selectExpr(
        "tournament_id",
        "row_id AS match_id",
        "winner_id",
        "loser_id",
        "false AS is_draw",
        "timestamp(NULL) AS played_at",
    )
