"""Materialize intermediate tables in the cluster's shared directory.

A result reused by several branches of a plan, or by the next iteration of a loop, is written once as Parquet.
This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics for
choosing join strategies.
"""

import functools
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any

from pyspark import SparkFiles
from pyspark.sql import DataFrame, Observation, SparkSession

from matchloom.functions.expressions import exprs
from matchloom.session import configured
from matchloom.sources.files import Files

# Have Spark delete a write's shuffle files on completion instead of waiting for garbage collection.
_SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Maps each table of the innermost ``temporary_tables`` block to the ExitStack that deletes its directory.
_temp_table_registry: ContextVar[dict[DataFrame, ExitStack] | None] = ContextVar(
    "temporary_tables", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without one. It uses the session's own files folder, which Spark removes.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return Path(SparkFiles.getRootDirectory()).as_uri()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new unique path in the shared directory."""
    return f"{_get_application_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame,
    partition_by: str | None = None,
    session: SparkSession | None = None,
) -> DataFrame:
    """Write ``rows`` to Parquet and return a DataFrame that reads them back, using ``session`` if given."""
    spark = session or rows.sparkSession
    registry = _temp_table_registry.get()
    with ExitStack() as cleanup_stack:
        if registry is None:
            path = new_scratch_path(spark, "table")
        else:
            path = (
                cleanup_stack.enter_context(
                    Files(spark, _get_application_folder(spark)).temporary_subfolder()
                )
                + "/rows"
            )
        with configured(rows.sparkSession, _SHUFFLE_CLEANUP):
            rows.write.parquet(path, partitionBy=partition_by)
        table = spark.read.schema(rows.schema).parquet(path)
        if registry is not None:
            registry[table] = cleanup_stack.pop_all()
    return table


def materialize_with_metrics(
    rows: DataFrame, partition_by: str | None = None, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and evaluate SQL aggregates over them in the same pass."""
    observation = Observation()
    metrics = exprs(
        *(f"{aggregate} AS {name}" for name, aggregate in aggregates.items())
    )
    return (
        materialize(rows.observe(observation, *metrics), partition_by),
        observation.get,
    )


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Track the tables materialized in the block and drop them on exit.

    A streaming query or a long model fit would otherwise leak tables on every batch or iteration.
    """
    registry = {}
    token = _temp_table_registry.set(registry)
    try:
        yield
    finally:
        _temp_table_registry.reset(token)
        for cleanup_stack in registry.values():
            cleanup_stack.close()


def drop_temporary_table(table: DataFrame) -> None:
    """Drop a table of the current ``temporary_tables`` block before the block exits. No-op for other tables."""
    if cleanup_stack := (_temp_table_registry.get() or {}).pop(table, None):
        cleanup_stack.close()


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and drop its intermediate tables."""

    @functools.wraps(operator)
    def wrapper(*args: Any, **kwargs: Any) -> DataFrame:
        outer_registry = _temp_table_registry.get()
        with temporary_tables():
            result = operator(*args, **kwargs)
            _temp_table_registry.set(outer_registry)
            return materialize(result)

    return wrapper


def _get_application_folder(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/matchloom-{spark.sparkContext.applicationId}"
