"""Run streaming queries that write to a store with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from matchloom.scratch import materialize, temporary_tables
from matchloom.session import configured
from matchloom.sources.store import Append, Store
from matchloom.sources.tables import read_stream

_STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Pace:
    """Stream read and trigger options. Set ``every`` to an interval such as ``1 minute`` to run until stopped."""

    files_per_batch: int | None = None
    every: str | None = None

    def read(self, spark: SparkSession, source: str, table: str) -> DataFrame:
        return read_stream(spark, source, table, self.files_per_batch)

    def trigger(self) -> dict:
        return {"processingTime": self.every} if self.every else {"availableNow": True}


AVAILABLE_NOW = Pace()


def deduplicate_batch(
    tables: Store, batch_df: DataFrame, seen_keys_table: str, key_columns: list[str]
) -> DataFrame:
    """Return one row per key not already in ``seen_keys_table``, and append those keys to that table."""
    new_rows = materialize(
        tables.unseen(batch_df, seen_keys_table, key_columns).dropDuplicates(
            key_columns
        )
    )
    tables.write(**{seen_keys_table: Append(new_rows.select(key_columns))})
    return new_rows


def run_stream(
    name: str,
    stream_df: DataFrame,
    tables: Store,
    process_batch: Callable[[DataFrame], None],
    options: Pace,
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows, in one store transaction per batch.

    The batch ID is committed together with the batch's writes. If Spark replays a batch after a restart,
    it is still consumed so that stateful operators catch up, but it is not applied again.
    """
    spark = tables.spark

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(), tables.transaction():
            # The stream's own session may disable adaptive query execution, which skewed joins depend on.
            materialized_df = materialize(batch_df, session=spark)
            if batch_id > tables.last_batch(name):
                process_batch(materialized_df)
                tables.mark_batch(name, batch_id)

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**options.trigger())
    )
    # Default to RocksDB to keep unbounded state off the heap. A user-configured provider takes precedence.
    with configured(
        spark,
        {
            _STATE_PROVIDER_SETTING: spark.conf.get(_STATE_PROVIDER_SETTING, None)
            or _ROCKSDB_STATE_PROVIDER
        },
    ):
        query = writer.start(checkpointLocation=tables.checkpoint_folder(name))
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if tables.last_batch(name) < 0:
        # No data has arrived yet. Process an empty batch to create the output tables so they can be read.
        process_batch(spark.createDataFrame([], stream_df.schema))
