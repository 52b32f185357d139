"""Expected schemas and a reader for the corpus tables in a source directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_corpus(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet. It may have extra columns or wider numeric types than its expected schema."""
    return spark.read.parquet(f"{source}/{table}.parquet")
