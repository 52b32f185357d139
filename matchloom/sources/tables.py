"""Schemas and readers for the input tables.

A *source* is a folder that holds each table as ``<name>.parquet``, either a single file or a folder of files.
Feeds (entries, reports, pairing sheets, requests and the call log) have at-least-once delivery, so the
operators that read them deduplicate their rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit

SCHEMAS = {
    "tournaments": "tournament_id bigint, title string, discipline string, opened_at timestamp",
    "players": "tournament_id bigint, player_id bigint, name string, had_bye boolean, member_id bigint",
    "match_records": (
        "tournament_id bigint, match_id bigint, winner_id bigint, loser_id bigint, is_draw boolean, "
        "played_at timestamp"
    ),
    "entries": "tournament_id bigint, seq bigint, name string, member_id bigint, sent_at timestamp",
    "result_reports": (
        "tournament_id bigint, seq bigint, winner_id bigint, loser_id bigint, is_draw boolean, "
        "played_at timestamp, received_at timestamp"
    ),
    "proposed_pairs": "tournament_id bigint, board bigint, id1 bigint, id2 bigint, posted_at timestamp",
    "reset_requests": "tournament_id bigint, seq bigint, wipe string, sent_at timestamp",
    "call_log": "tournament_id bigint, seq bigint, body string, logged_at timestamp",
    "dump_lines": "tournament_id bigint, source_table string, line_no bigint, line_text string",
    "restaurants": "restaurant_id bigint, name string",
    "menu_items": (
        "item_id bigint, name string, description string, course string, price string, restaurant_id bigint"
    ),
    "menu_requests": (
        "seq bigint, verb string, item_id bigint, restaurant_id bigint, restaurant_name string, "
        "name string, description string, course string, price string"
    ),
}

# Default values, as SQL expressions, for columns omitted from a write.
COLUMN_DEFAULTS = {"players": {"had_bye": "false"}}

# Tables that are only appended to or fully replaced, so reading them needs no merge-on-read join.
APPEND_ONLY_TABLES = {"match_records"}


def create_empty_table(spark: SparkSession, table: str) -> DataFrame:
    """Create an empty DataFrame with the schema of an input table."""
    return (
        spark.range(0)
        .select(from_json(lit("{}"), SCHEMAS[table]).alias("row"))
        .select("row.*")
    )


def with_defaults(df: DataFrame, table: str) -> DataFrame:
    """Add any missing columns for which the table defines a default value."""
    default_exprs = [
        f"{value} AS {name}"
        for name, value in COLUMN_DEFAULTS.get(table, {}).items()
        if name not in df.columns
    ]
    return df.selectExpr("*", *default_exprs) if default_exprs else df


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{source}/{table}.parquet")


def read_tables(spark: SparkSession, source: str, *tables: str) -> list[DataFrame]:
    """Read multiple source tables."""
    return [read_table(spark, source, table) for table in tables]


def read_players_and_matches(spark: SparkSession, source: str) -> list[DataFrame]:
    """Read ``players`` and ``match_records``, the inputs to most operators."""
    return read_tables(spark, source, "players", "match_records")


def read_stream(
    spark: SparkSession,
    source: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a source table as a stream, picking up new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A plain path has to be a folder, while a glob may match a single file as well.
    return reader.parquet(f"{source}/{{{table}}}.parquet")
