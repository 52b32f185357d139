"""Streaming jobs that monitor result reports without recording them as matches.

Each job tracks processed reports in its own table, so duplicates are dropped no matter how late they arrive.
"""

from pyspark.sql import DataFrame, SparkSession

from matchloom.functions.calendar import HOUR_MICROS, utc_hour
from matchloom.functions.expressions import (
    BOARD_KEY,
    IS_BYE,
    PAIR_KEY,
    REQUEST_KEY,
    exprs,
)
from matchloom.operators.meetings import get_played_pairs
from matchloom.operators.proposals import (
    aggregate_board_results,
    get_proposed_pairs,
    get_reported_pairs,
)
from matchloom.scratch import materialize
from matchloom.sources.store import Append, Replace, Store, Upsert
from matchloom.sources.tables import read_table
from matchloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    deduplicate_batch,
    run_stream,
)


def stream_rematch_alerts(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one alert for each player pair that has met more than once across reports and stored matches."""
    table_store = Store(spark, store)
    if "pair_meetings" not in table_store:
        matches_by_pair = get_played_pairs(
            read_table(spark, source, "match_records")
        ).groupBy(PAIR_KEY)
        initial_aggs = exprs(
            "count(*) AS stored_meetings",
            "0L AS reported_meetings",
            "bigint(NULL) AS last_seq",
        )
        table_store.write(pair_meetings=Replace(matches_by_pair.agg(*initial_aggs)))
    merge_aggs = exprs(
        "sum(stored_meetings) AS stored_meetings",
        "sum(reported_meetings) AS reported_meetings",
        "max(last_seq) AS last_seq",
    )

    def process_batch(batch_df: DataFrame) -> None:
        reports = deduplicate_batch(
            table_store, batch_df, "alerted_reports", REQUEST_KEY
        )
        reported_pairs = get_played_pairs(
            reports,
            "0L AS stored_meetings",
            "1L AS reported_meetings",
            "seq AS last_seq",
        )
        existing_counts = table_store.read(
            "pair_meetings", among=reported_pairs.select(PAIR_KEY)
        )
        counts = materialize(
            reported_pairs.unionByName(existing_counts)
            .groupBy(PAIR_KEY)
            .agg(*merge_aggs)
        )
        alerts = counts.filter("stored_meetings + reported_meetings > 1")
        table_store.write(
            pair_meetings=Upsert(counts, PAIR_KEY),
            rematch_alerts=Upsert(alerts, PAIR_KEY),
        )

    run_stream(
        "rematch_alerts",
        pace.read(spark, source, "result_reports"),
        table_store,
        process_batch,
        pace,
    )
    return table_store.read("rematch_alerts")


def stream_board_results(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    hours: int = 6,
) -> DataFrame:
    """Track which posted boards received a result on time. Boards and reports may arrive in either order.

    A report matches a board if it has the same players and is received within ``hours`` of the posting. A posted
    board is flagged ``is_overdue`` until it has a matching report.
    """
    table_store = Store(spark, store)

    def process_batch(batch_df: DataFrame) -> None:
        boards = get_proposed_pairs(
            deduplicate_batch(
                table_store,
                batch_df.filter("board IS NOT NULL"),
                "watched_boards",
                BOARD_KEY,
            )
        )
        reports = get_reported_pairs(
            deduplicate_batch(
                table_store,
                batch_df.filter("board IS NULL"),
                "watched_reports",
                REQUEST_KEY,
            )
        )
        new_events = boards.select(*PAIR_KEY, "board", "posted_at").unionByName(
            reports, allowMissingColumns=True
        )
        table_store.write(board_events=Append(new_events))
        # A board with a null player id never matches on the join key, so its result is finalized in this batch.
        null_key_events = new_events.filter("id_lo IS NULL OR id_hi IS NULL")
        events = materialize(
            table_store.read(
                "board_events", among=new_events.select(PAIR_KEY)
            ).unionByName(null_key_events)
        )
        results = aggregate_board_results(
            events.filter("board IS NOT NULL"), events.filter("board IS NULL"), hours
        )
        table_store.write(board_results=Upsert(results, BOARD_KEY))

    board_stream, report_stream = (
        pace.read(spark, source, table)
        for table in ("proposed_pairs", "result_reports")
    )
    run_stream(
        "board_results",
        board_stream.unionByName(report_stream, allowMissingColumns=True),
        table_store,
        process_batch,
        pace,
    )
    return table_store.read("board_results")


def stream_report_rates(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count reports per UTC hour of ``played_at``, updating earlier hours as late data arrives.

    Falls back to ``received_at`` if ``played_at`` is null. ``n_late`` counts reports received over an hour after play.
    """
    table_store = Store(spark, store)
    count_conditions = {
        "n_reports": "true",
        "n_byes": IS_BYE,
        "n_draws": "is_draw",
        "n_late": f"unix_micros(received_at) - unix_micros(played_at) > {HOUR_MICROS}",
    }

    def process_batch(batch_df: DataFrame) -> None:
        counts = (
            deduplicate_batch(table_store, batch_df, "rated_reports", REQUEST_KEY)
            .groupBy(utc_hour("coalesce(played_at, received_at)").alias("hour_start"))
            .agg(
                *exprs(
                    *(
                        f"count_if({condition}) AS {name}"
                        for name, condition in count_conditions.items()
                    )
                )
            )
        )
        if "report_rates" in table_store:
            existing_counts = table_store.read(
                "report_rates", among=counts.select("hour_start")
            )
            counts = (
                counts.union(existing_counts)
                .groupBy("hour_start")
                .sum(*count_conditions)
                .toDF(*counts.columns)
            )
        table_store.write(report_rates=Upsert(counts, ["hour_start"]))

    run_stream(
        "report_rates",
        pace.read(spark, source, "result_reports"),
        table_store,
        process_batch,
        pace,
    )
    return table_store.read("report_rates")
