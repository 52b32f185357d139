"""Arrow UDF helpers for running small searches over bounded-length array columns."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def array_udf(func: Callable[..., tuple], return_schema: str) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that returns its result tuple as a struct with the DDL ``return_schema``.

    Input columns must contain integers or integer arrays, without nulls. Arrays are passed to ``func`` as Python lists.
    """
    spark_type = DataType.fromDDL(return_schema)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*row) for row in zip(*map(_iter_values, columns))], arrow_type
        )

    return arrow_udf(apply_to_batch, spark_type)


def _iter_values(column: pa.Array):
    """Iterate over a column's values, converting flat lists lazily to avoid holding the batch as Python objects."""
    if not pa.types.is_list(column.type) or pa.types.is_list(column.type.value_type):
        return column.to_pylist()
    values = column.values.to_numpy()
    bounds = column.offsets.to_numpy().tolist()
    return (values[start:end].tolist() for start, end in zip(bounds, bounds[1:]))
