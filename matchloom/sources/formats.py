"""Readers and writers configured to round-trip any string losslessly."""

import uuid

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

# RFC 4180 with a header. Null is an empty field and the empty string is a pair of quotes.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A store retains every version of a table, so use stronger compression than the default.
_WRITE_OPTIONS = {"csv": _CSV_OPTIONS, "parquet": {"compression": "zstd"}}


def create_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    """Create a writer that fails if the output path already exists."""
    writer = df.write.format(file_format).mode("errorifexists")
    return writer.options(**_WRITE_OPTIONS.get(file_format, {}))


def create_reader(spark: SparkSession, file_format: str) -> DataFrameReader:
    """Create a reader for files written with ``create_writer``."""
    reader = spark.read.format(file_format)
    if file_format != "csv":
        return reader
    # Spark also reads a quoted empty string as null, unless nullValue is a sentinel that never occurs in the data.
    return reader.options(
        **_CSV_OPTIONS, multiLine="true", mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
