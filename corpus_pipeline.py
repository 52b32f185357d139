"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the output of the previous one. ``run`` materializes every stage's result in the cluster's
shared storage and reads it back for the next, so losing an executor recomputes at most part of one stage.

Every stage processes full texts of any length, treats null text as empty, passes extra columns through regardless of
their names or nulls, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from matchloom.llm.exact import drop_exact_duplicates
from matchloom.llm.jaccard import drop_near_duplicates
from matchloom.llm.jobs import tokenize_and_verify
from matchloom.llm.mixing import mix_documents
from matchloom.llm.quality import drop_low_quality
from matchloom.llm.tables import read_corpus
from matchloom.scratch import drop_temporary_table, keeps_only_result, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, using the examples labelled good as the target distribution.

    Blank texts are dropped, and ties are broken by smallest id. Duplicate rows are kept or dropped together, and rows
    with a null id are kept.
    """
    return drop_low_quality(docs, read_corpus(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, ignoring ASCII case and keeping the largest id.

    Null and empty texts compare equal. Duplicate rows collapse to one, and all rows with a null id are kept.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 0.8 on five-word shingles), keeping the smallest id per cluster.

    Blank texts and rows with a null id never match and are kept. Duplicate rows are kept or dropped together.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by downsampling large ones and upsampling small ones. Upsampled copies keep their id.

    A null source counts as a separate source. Blank texts and rows with a null id are dropped. Sampling is keyed on
    id, so duplicate rows are each sampled the same way.
    """
    return mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with sampled token ids and verify that they decode back to it.

    Adds ``token_ids``, ``lossless`` and ``n_tokens``, overwriting existing columns with those names. Null text yields
    null token ids and empty text yields an empty array. Duplicate rows get the same token ids.
    """
    return tokenize_and_verify(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


@keeps_only_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the source directory ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        drop_temporary_table(previous_docs)
    return STAGES[-1][1](spark, docs, sf_dir)
