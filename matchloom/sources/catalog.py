"""SQL access to a store's two competition tables and three derived views through the session catalog.

Each query resolves the store's latest version, so it sees every job's committed changes and no partial writes.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from matchloom.sources.store import Store
from matchloom.sources.tables import APPEND_ONLY_TABLES, SCHEMAS

TABLES = ["players", "match_records"]

VIEWS = {
    "num_matches_wins": """
        SELECT tournament_id, player_id, coalesce(wins, 0) AS wins, coalesce(matches, 0) AS matches
        FROM {database}.players
        LEFT JOIN (
            SELECT tournament_id, if(is_winner, winner_id, loser_id) AS player_id,
                   count_if(is_winner AND is_draw IS NOT TRUE) AS wins, count(*) AS matches
            FROM {database}.match_records LATERAL VIEW explode(array(true, false)) AS is_winner
            GROUP BY ALL
        ) USING (tournament_id, player_id)
    """,
    "num_wins": "SELECT tournament_id, player_id, wins FROM {database}.num_matches_wins",
    "num_matches": "SELECT tournament_id, player_id, matches FROM {database}.num_matches_wins",
}

# Spark evaluates the subquery first and prunes the scan to the parts it returns.
_SCAN_PARTS_SQL = """(
    SELECT * FROM parquet.`{folder}/{table}`
    WHERE array_contains((
        SELECT {parts} FROM (
            SELECT from_json(
                max_by(value, int(substring_index(_metadata.file_name, '.', 1))),
                'tables map<string, struct<parts map<string, bigint>, upserts array<string>>>'
            ).tables['{table}'] AS entry
            FROM text.`{folder}/_versions/*.json`
        )
    ), part)
)"""

# Only one branch of the union returns rows, so a table without upserts is not shuffled.
_MERGE_ON_READ_SQL = """
    SELECT {columns} FROM {plain}
    UNION ALL
    SELECT {columns} FROM {amended}
    LEFT JOIN (SELECT {key}, max(part) AS newest_part FROM {upserts} GROUP BY ALL) USING ({key})
    WHERE newest_part IS NULL OR part >= newest_part
"""


def create_database(store: Store, database: str) -> None:
    """Create or replace views for the two competition tables, which must be in the store, and the derived views.

    All five views are read-only. Spark raises an error rather than replace an existing table with a view.
    """
    if not database.isidentifier():
        raise ValueError(f"Not a plain database name: {database!r}")
    location = f"{store.folder}/_catalog".replace("\\", "\\\\").replace("'", "\\'")
    store.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    queries = {table: _current_rows(store.folder, table) for table in TABLES}
    queries |= {view: query.format(database=database) for view, query in VIEWS.items()}
    for name, query in queries.items():
        store.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")


@contextmanager
def counted_once(spark: SparkSession, database: str) -> Iterator[None]:
    """Cache the match counts shared by the three derived views. The store must not change during the block."""
    match_counts = spark.table(f"{database}.num_matches_wins").persist()
    try:
        yield
    finally:
        match_counts.unpersist()


def _current_rows(folder: str, table: str) -> str:
    def build_scan_sql(parts_expr: str) -> str:
        return _SCAN_PARTS_SQL.format(
            folder=folder.replace("`", "``"), table=table, parts=parts_expr
        )

    columns = StructType.fromDDL(SCHEMAS[table]).fieldNames()
    if table in APPEND_ONLY_TABLES:
        return f"SELECT {', '.join(columns)} FROM {build_scan_sql('map_keys(entry.parts)')}"
    return _MERGE_ON_READ_SQL.format(
        columns=", ".join(columns),
        key=", ".join(columns[:2]),
        plain=build_scan_sql(
            "if(size(entry.upserts) = 0, map_keys(entry.parts), array())"
        ),
        amended=build_scan_sql(
            "if(size(entry.upserts) > 0, map_keys(entry.parts), array())"
        ),
        upserts=build_scan_sql("entry.upserts"),
    )
