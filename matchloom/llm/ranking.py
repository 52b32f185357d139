"""Global row numbering in sorted order, without moving all rows to a single partition."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, monotonically_increasing_id

from matchloom.functions.expressions import exprs
from matchloom.scratch import materialize

# ``monotonically_increasing_id`` stores the per-partition row number in its low bits and the partition id above them.
_ROW_BITS = 33


def with_positions(df: DataFrame, *order_by: str) -> DataFrame:
    """Add a zero-based ``position`` in ascending order of the given SQL expressions, which must produce no ties."""
    sorted_df = df.repartitionByRange(*exprs(*order_by)).sortWithinPartitions(
        *exprs(*order_by)
    )
    indexed_df = materialize(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    indexed_df = indexed_df.selectExpr("*", f"shiftright(_place, {_ROW_BITS}) AS _part")
    # The offsets table has only one row per shuffle partition.
    partition_offsets = (
        indexed_df.groupBy("_part")
        .count()
        .selectExpr("_part", "sum(count) OVER (ORDER BY _part) - count AS _before")
    )
    return indexed_df.join(broadcast(partition_offsets), "_part").selectExpr(
        *df.columns, f"_before + _place % {1 << _ROW_BITS} AS position"
    )
