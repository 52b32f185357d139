"""Streaming ingestion of entries, results and call logs from tournament desks."""

from pyspark.sql import DataFrame, SparkSession

from matchloom.functions.expressions import PLAYER_KEY, REQUEST_KEY
from matchloom.operators.standings import with_records
from matchloom.plans.league import League
from matchloom.session import LENIENT_JSON, configured
from matchloom.sources.calls import parse_calls
from matchloom.sources.store import Append, Store
from matchloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    deduplicate_batch,
    run_stream,
)


def stream_register_players(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Register players as entries arrive, and return each entry with its assigned permanent id.

    Ids are assigned in micro-batch order, then by ``seq`` within each batch.
    """
    league = League.open(spark, source, store)
    run_stream(
        "entries",
        pace.read(spark, source, "entries"),
        league.store,
        league.register,
        pace,
    )
    return league.store.read("entry_ledger")


def stream_report_matches(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Record results as they arrive, rejecting second byes, and return each player's bye flag, wins and match count."""
    league = League.open(spark, source, store)
    run_stream(
        "reports",
        pace.read(spark, source, "result_reports"),
        league.store,
        league.report,
        pace,
    )
    return with_records(league.players, league.matches).select(
        *PLAYER_KEY, "had_bye", "wins", "matches"
    )


def stream_parse_calls(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Parse logged calls into a typed table, quarantine invalid ones, and return all calls with their status.

    ``OK`` calls are appended to the store's ``calls`` table. ``MALFORMED``, ``UNKNOWN_CALL`` and ``BAD_FIELD``
    calls are appended to ``unreadable_calls`` with their raw body.
    """
    table_store = Store(spark, store)

    def process_batch(batch_df: DataFrame) -> None:
        with configured(spark, LENIENT_JSON):
            calls = deduplicate_batch(
                table_store, parse_calls(batch_df), "parsed_calls", REQUEST_KEY
            )
        table_store.write(
            calls=Append(calls.filter("status = 'OK'").drop("body")),
            unreadable_calls=Append(
                calls.filter("status <> 'OK'").select(*REQUEST_KEY, "status", "body")
            ),
        )

    run_stream(
        "calls", pace.read(spark, source, "call_log"), table_store, process_batch, pace
    )
    return table_store.read("calls").unionByName(
        table_store.read("unreadable_calls").drop("body"), allowMissingColumns=True
    )
