"""Exact deduplication in stages: compare by length, then by prefix hash, then by full-text hash.

Each stage keeps only the documents that still share a key with another, so only the candidates left after the first
two are fully normalised and hashed. No text is shuffled. Groups are counted, not collected, so large groups are cheap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    xxhash64,
)

from matchloom.functions.expressions import exprs
from matchloom.llm.selection import split_by_id_bitmap
from matchloom.llm.words import ascii_lower
from matchloom.operators.skew import join_lookup
from matchloom.scratch import keeps_only_result, materialize

PREFIX_CHARS = 64
PREFILTER_KEY = ["n_bytes", "prefix_hash"]


def compute_fingerprints(docs: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Return ``doc_id`` and the three dedup keys for each row with a non-null id. Spark prunes unselected keys."""
    text = coalesce(docs["text"], lit(""))
    return docs.filter("doc_id IS NOT NULL").select(
        "doc_id",
        octet_length(text).alias("n_bytes"),
        xxhash64(_normalize_text(substring(text, 1, PREFIX_CHARS), ignore_case)).alias(
            "prefix_hash"
        ),
        _digest(docs, ignore_case).alias("text_sha256"),
    )


@keeps_only_result
def exact_duplicates(docs: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Group documents with identical text and mark the one with the largest id in each group as ``kept``.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``n_rows`` (the document's input row count) and the keys
    from ``compute_fingerprints``. ``text_sha256`` is null when the cheaper keys already show the document is unique.

    ``ignore_case`` folds A-Z only. Null and empty texts are equal. Rows with a null id are excluded. Rows with the
    same id count as one document if their texts are equal, and are otherwise evaluated separately.
    """
    fingerprints = compute_fingerprints(docs, ignore_case)
    prefilter_keys = materialize(fingerprints.drop("text_sha256"))
    same_length = join_lookup(
        prefilter_keys,
        _find_duplicate_keys(prefilter_keys, ["n_bytes"]),
        ["n_bytes"],
        "left_semi",
    )
    duplicate_keys = _find_duplicate_keys(same_length, PREFILTER_KEY).withColumn(
        "survives", lit(True)
    )
    flagged = materialize(join_lookup(prefilter_keys, duplicate_keys, PREFILTER_KEY))

    candidates = flagged.filter("survives").drop("survives")
    hashed = compute_fingerprints(
        split_by_id_bitmap(docs.select("doc_id", "text"), candidates)[0], ignore_case
    )
    hashed = hashed.join(candidates, candidates.columns, "left_semi")
    hashed = materialize(
        hashed.groupBy(hashed.columns).agg(*exprs("count(*) AS n_rows"))
    )
    groups = hashed.groupBy("text_sha256").agg(
        *exprs("max(doc_id) AS keep_id", "count(*) AS group_size")
    )

    singletons = flagged.filter("survives IS NULL").selectExpr(
        *prefilter_keys.columns,
        "doc_id AS keep_id",
        "1L AS group_size",
        "1L AS n_rows",
        "string(NULL) AS text_sha256"
    )
    return singletons.unionByName(
        join_lookup(hashed, groups, ["text_sha256"])
    ).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id = keep_id AS kept",
        "n_rows",
        *PREFILTER_KEY,
        "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Keep one row per ``exact_duplicates`` group, with all its columns. Rows with a null id are retained."""
    duplicates = exact_duplicates(docs, ignore_case).filter("NOT kept OR n_rows > 1")
    candidates, unaffected = split_by_id_bitmap(docs, duplicates)
    # Pack each row into a struct so that input column names cannot collide with the helper columns.
    packed = candidates.select(
        "doc_id",
        _digest(candidates, ignore_case).alias("text_sha256"),
        struct("*").alias("row"),
    )
    deduplicated = (
        packed.filter("doc_id IS NOT NULL")
        .dropDuplicates(["doc_id", "text_sha256"])
        .join(duplicates.filter("NOT kept"), ["doc_id", "text_sha256"], "left_anti")
    )
    return (
        deduplicated.select("row.*")
        .union(candidates.filter("doc_id IS NULL"))
        .union(unaffected)
    )


def _find_duplicate_keys(df: DataFrame, key_cols: list[str]) -> DataFrame:
    return df.groupBy(key_cols).count().filter("count > 1").select(key_cols)


def _normalize_text(text: Column, ignore_case: bool) -> Column:
    return ascii_lower(text) if ignore_case else text


def _digest(docs: DataFrame, ignore_case: bool) -> Column:
    return sha2(_normalize_text(coalesce(docs["text"], lit("")), ignore_case), 256)
