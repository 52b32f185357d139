"""Maintenance jobs that create, reset, repair and archive the stored tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from matchloom.functions.expressions import PLAYER_KEY, REQUEST_KEY, TOURNAMENT_KEY
from matchloom.operators.audits import bye_flag_findings
from matchloom.operators.progress import find_champions, count_players_and_matches
from matchloom.operators.skew import (
    join_lookup,
    filter_tournaments,
    exclude_tournaments,
)
from matchloom.operators.standings import with_records
from matchloom.plans.league import League
from matchloom.scratch import materialize, materialize_with_metrics
from matchloom.sources import catalog
from matchloom.sources.store import Append, Replace, Store, Upsert
from matchloom.sources.tables import create_empty_table, read_table


def create_tables(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    database: str = "matchloom",
) -> DataFrame:
    """Reinitialize the store with empty tables, load them, and return each relation's counts before and after.

    The SQL ``database`` exposes the store's ``players`` and ``match_records``, and the views ``num_wins``,
    ``num_matches`` and ``num_matches_wins``. All five reflect subsequent writes to the store.
    """
    table_store = Store(spark, store)
    with table_store.transaction():
        table_store.start_anew()
        table_store.write(
            **{
                table: Replace(create_empty_table(spark, table))
                for table in catalog.TABLES
            }
        )
    catalog.create_database(table_store, database)
    initial_counts = _count_relations(spark, database, "created")
    table_store.write(
        **{table: Replace(read_table(spark, source, table)) for table in catalog.TABLES}
    )
    with catalog.counted_once(spark, database):
        loaded_counts = _count_relations(spark, database, "filled")
    return spark.createDataFrame(pa.Table.from_pylist(initial_counts + loaded_counts))


def delete_matches(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Delete the matches of the requested tournaments and return the remaining matches. Bye flags stay set."""
    league = League.open(spark, source, store)
    league.wipe_matches(read_table(spark, source, "reset_requests"))
    return league.matches


def delete_players(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Delete the players of each requested tournament, unless a match references one of them.

    Returns the remaining players. To preserve referential integrity, a tournament whose request is rejected keeps
    all its players, flagged ``delete_refused``.
    """
    league = League.open(spark, source, store)
    requests = read_table(spark, source, "reset_requests").filter("wipe = 'players'")
    league.reset(requests)
    rejected = league.store.read(
        "reset_outcomes", among=requests.select(REQUEST_KEY)
    ).filter("outcome = 'REFUSED'")
    rejection_flags = rejected.selectExpr(
        "tournament_id", "true AS delete_refused"
    ).distinct()
    return join_lookup(league.players, rejection_flags, TOURNAMENT_KEY).fillna(
        False, ["delete_refused"]
    )


def reset_tournaments(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Apply all requests to delete matches or players in order, and return the outcome of each.

    The outcome is ``DONE``, ``REFUSED`` (players are still referenced by a match) or ``INVALID``. Each result
    includes the number of rows the request deleted and the number remaining immediately after it.
    """
    league = League.open(spark, source, store)
    requests = read_table(spark, source, "reset_requests")
    league.reset(requests)
    return league.store.read("reset_outcomes", among=requests.select(REQUEST_KEY))


def reconcile_bye_flags(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Correct bye flags that are null or unset despite a recorded bye, and return all discrepancies.

    A ``MISSING_FLAG`` would allow a second bye and is set to true. A ``NULL_FLAG`` would exclude the player from
    bye selection and is set to false. ``FLAG_ONLY`` is only reported, since flags persist after matches are deleted.
    """
    league = League.open(spark, source, store)
    findings = materialize(bye_flag_findings(league.players, league.matches))
    corrected = findings.filter("finding <> 'FLAG_ONLY'").withColumnRenamed(
        "new_had_bye", "had_bye"
    )
    league.store.write(
        players=Upsert(corrected.select(league.players.columns), PLAYER_KEY)
    )
    return findings.select(
        *PLAYER_KEY, "finding", "recorded_byes", "old_had_bye", "new_had_bye"
    )


def archive_decided(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Archive the tournaments that have a winner and return each tournament's storage location.

    This keeps the live tables small. Rows are appended to the store's ``archived_players``, ``archived_matches``
    and ``champions`` tables.
    """
    league = League.open(spark, source, store)
    table_store = league.store
    champions, metrics = materialize_with_metrics(
        find_champions(with_records(league.players, league.matches)), n="count(*)"
    )
    if metrics["n"] or "champions" not in table_store:
        league.rewrite(
            champions=Append(champions),
            archived_players=Append(filter_tournaments(league.players, champions)),
            archived_matches=Append(filter_tournaments(league.matches, champions)),
            players=Replace(exclude_tournaments(league.players, champions)),
            match_records=Replace(exclude_tournaments(league.matches, champions)),
        )
    return _get_storage_locations(table_store)


def _get_storage_locations(tables: Store) -> DataFrame:
    count_columns = ["n_players", "n_matches"]
    archived = (
        count_players_and_matches(
            tables.read("archived_players"), tables.read("archived_matches")
        )
        .join(tables.read("champions"), TOURNAMENT_KEY)
        .selectExpr(
            "tournament_id",
            "'archive' AS kept_in",
            *count_columns,
            "player_id AS champion_id",
        )
    )
    live = count_players_and_matches(
        tables.read("players"), tables.read("match_records")
    )
    return archived.unionByName(
        live.selectExpr("*", "'live' AS kept_in"), allowMissingColumns=True
    )


def _count_relations(spark: SparkSession, database: str, stage: str) -> list[dict]:
    """Return one row of totals per relation. Five small concurrent queries are planned faster than their union."""

    def compute_totals(relation_name: str) -> dict:
        relation = spark.table(f"{database}.{relation_name}")
        total_exprs = [
            f"{f'coalesce(sum({column}), 0)' if column in relation.columns else '0L'} AS total_{column}"
            for column in ("wins", "matches")
        ]
        row = relation.selectExpr("count(*) AS n_rows", *total_exprs).first()
        return {"stage": stage, "relation_name": relation_name} | row.asDict()

    relation_names = [*catalog.TABLES, *catalog.VIEWS]
    with ThreadPoolExecutor(len(relation_names)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(compute_totals), name)
            for name in relation_names
        ]
    return [future.result() for future in futures]
