"""Approximate jobs that accept a small, bounded error to greatly reduce shuffle or storage size."""

from pyspark.sql import DataFrame, SparkSession

from matchloom.operators import sketches
from matchloom.sources.store import Replace, Store, read_current_tables
from matchloom.sources.tables import read_table, read_tables


def approx_active_members(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Estimate the number of distinct members who played, by discipline and month.

    The month ``all`` merges a discipline's monthly sketches, counting each member once. Estimates are typically
    within 1%, and ``n_appearances`` is exact.
    """
    return sketches.estimate_active_members(
        *read_current_tables(
            spark, source, store, "tournaments", "players", "match_records"
        )
    )


def approx_report_delays(spark: SparkSession, source: str) -> DataFrame:
    """Estimate percentiles of the delay between the end of a match and its report.

    Results are per discipline, in microseconds. Clock skew at the sender can make a delay negative.
    """
    return sketches.estimate_report_delays(
        *read_tables(spark, source, "tournaments", "result_reports")
    )


def approx_busiest_members(
    spark: SparkSession, source: str, share: float = 0.001, store: str | None = None
) -> DataFrame:
    """Find the members who account for a large share of all registrations (heavy hitters).

    Every member with at least ``share`` of the registrations is included. Counts are never overestimated, and are
    underestimated by at most a quarter of that share.
    """
    return sketches.find_frequent_members(
        *read_current_tables(spark, source, store, "players"), share
    )


def approx_rematch_screen(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Persist a probabilistic filter of past pairings, and check proposed boards against that filter alone.

    The filter takes about two bytes per match. ``maybe_rematch`` has no false negatives and a false positive rate
    of about 0.1%; use ``flag_rematches`` for exact results.
    """
    table_store = Store(spark, store)
    screen = sketches.RematchScreen.build(
        *read_current_tables(spark, source, store, "match_records")
    )
    table_store.write(rematch_screen=Replace(screen.to_table()))
    stored_screen = sketches.RematchScreen.from_table(
        table_store.read("rematch_screen")
    )
    return stored_screen.test(read_table(spark, source, "proposed_pairs"))
