"""Helpers for comparing job output with reference SQL or expected rows computed in Python."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_sql(sql: str, source: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(source).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_source_rows(source: str, table: str) -> list[tuple]:
    return collect_tuples(pq.read_table(f"{source}/{table}.parquet"))


def assert_rows_equal(
    actual: DataFrame | pa.Table | list, expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal, ignoring order. Floats are compared with a relative ``tolerance``."""

    def sort_key(row: tuple) -> list:
        return [(value is None, value) for value in row]

    def values_equal(left, right) -> bool:
        return (
            math.isclose(left, right, rel_tol=tolerance)
            if isinstance(left, float)
            else left == right
        )

    actual_rows = sorted(
        actual if isinstance(actual, list) else collect_tuples(actual), key=sort_key
    )
    expected_rows = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, sql: str, source: str) -> None:
    actual = result.toArrow()
    expected = run_sql(sql, source)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, collect_tuples(expected))
