"""Hash partitioning of large tables on their first column, so that a small batch scans only the relevant files.

Each part's bucket count is a power of two that depends on its size. Buckets are numbered like the nodes of a binary
tree: 1 holds all rows, 2 and 3 hold half each, and so on. A single filter can therefore prune parts of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructField

BUCKET_BYTES_SETTING = "spark.matchloom.bucketBytes"
DEFAULT_BUCKET_BYTES = 256 << 20
ROOT_BUCKET = 1

_MAX_BUCKET_BITS = 16

# Up to 32 buckets, each task writes one file per bucket. Beyond that, this would produce too many small files.
_MAX_UNSHUFFLED_BITS = 5


def estimate_bucket_bits(df: DataFrame) -> int:
    """Estimate log2 of the bucket count from the size of the DataFrame's input files."""
    return min(int(_estimate_bucket_count(df)).bit_length(), _MAX_BUCKET_BITS)


def is_large_input(df: DataFrame) -> bool:
    """Return whether the input files are large enough to justify an extra Spark job to avoid a shuffle."""
    return _estimate_bucket_count(df) > 1 / 16


def assign_buckets(df: DataFrame, bits: int) -> DataFrame:
    """Add a ``bucket`` column, then distribute and sort the rows for writing.

    Rows are shuffled only for high bucket counts; Spark then splits a bucket skewed by an open event across tasks.
    Each file is sorted by the first two columns, so Parquet statistics also let readers skip most of a skewed bucket.
    """
    bucketed = df.selectExpr(
        "*",
        f"shiftright({_leaf_bucket_expr(df.columns[0])}, {_MAX_BUCKET_BITS - bits}) AS bucket",
    )
    distributed = (
        bucketed.hint("rebalance", "bucket")
        if bits > _MAX_UNSHUFFLED_BITS
        else bucketed
    )
    return distributed.sortWithinPartitions("bucket", *df.columns[:2])


def build_pruning_filter(keys: DataFrame, bucket_field: StructField) -> Column:
    """Build a pushdown predicate on buckets and min/max ranges that never excludes a row matching ``keys``."""
    min_max_exprs = (f"array(min({column}), max({column}))" for column in keys.columns)
    cast_expr = f"CAST({bucket_field.name} AS {bucket_field.dataType.simpleString()})"
    leaf_buckets, *ranges = keys.selectExpr(
        f"collect_set({_leaf_bucket_expr(cast_expr)})", *min_max_exprs
    ).first()
    buckets = {
        leaf >> level for leaf in leaf_buckets for level in range(_MAX_BUCKET_BITS + 1)
    }
    condition = expr(f"bucket IN ({', '.join(map(str, buckets)) or 'NULL'})")
    for column, (min_value, max_value) in zip(keys.columns, ranges):
        if isinstance(min_value, int):
            condition &= col(column).between(min_value, max_value)
    return condition


def _estimate_bucket_count(df: DataFrame) -> float:
    bucket_bytes = int(
        df.sparkSession.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
    )
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    return (
        max((scan.relation().sizeInBytes() for scan in scans), default=0) / bucket_bytes
    )


def _leaf_bucket_expr(column: str) -> str:
    return f"int({1 << _MAX_BUCKET_BITS} + shiftrightunsigned(xxhash64({column}), {64 - _MAX_BUCKET_BITS}))"
