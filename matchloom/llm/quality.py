"""Quality selection by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two generative bag-of-n-grams models are fitted on hashed unigrams and bigrams: one to the *target* (the documents
labelled good) and one to the whole *raw* corpus. A document's importance weight is its likelihood ratio under the
two models. Adding Gumbel noise to the log weights and taking the top k samples k documents without replacement,
in proportion to their weights.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, xxhash64

from matchloom.functions.expressions import exprs
from matchloom.llm.arrays import Strings, combine_hashes, row_indices, split_batches
from matchloom.llm.ranking import with_positions
from matchloom.llm.selection import exclude_documents
from matchloom.llm.words import PUNCTUATION_BYTE_CLASSES, split_words
from matchloom.scratch import keeps_only_result, materialize, materialize_with_metrics

N_BUCKETS = 1 << 16

# Shrink each target count by up to this many standard deviations toward the raw model's expected count. Otherwise
# sampling noise in a small target would penalize every long document outside it.
_NOISE_DEVIATIONS = 3

# Sentinel hashes for the start of a text, and for a token that repeats the previous token.
_START = 0x51ED270B7A1C3F95
_DITTO = 0xD1770D1770D1770D


def fit_log_ratios(
    docs: DataFrame, labels: DataFrame, max_target_docs: int = 200_000
) -> np.ndarray:
    """Return the target-to-raw log probability ratio of each n-gram bucket, or all zeros if the target is empty.

    The raw model counts every row. The target is the documents with ``quality = 1`` in ``labels``, downsampled by
    id hash to at most ``max_target_docs``. The target ids are broadcast.
    """
    good_ids = (
        labels.filter("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    )
    target = (
        good_ids.orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_target_docs)
        .withColumn("is_target", lit(True))
    )
    counts = (
        docs.select("doc_id", "text")
        .join(broadcast(target), "doc_id", "left")
        .selectExpr("text", "is_target IS NOT NULL AS is_target")
        .mapInArrow(_count_buckets, "bucket bigint, raw bigint, target bigint")
        .groupBy("bucket")
        .agg(*exprs("sum(raw) AS raw", "sum(target) AS target"))
        .toArrow()
    )
    raw, target = (
        np.bincount(counts["bucket"], counts[model], N_BUCKETS)
        for model in ("raw", "target")
    )
    raw_probs = (raw + 1) / (raw.sum() + N_BUCKETS)
    if not target.any():
        return np.zeros(N_BUCKETS)
    expected = target.sum() * raw_probs
    max_shrinkage = _NOISE_DEVIATIONS * np.sqrt(expected)
    smoothed = target + np.clip(expected - target, -max_shrinkage, max_shrinkage)
    return np.log(smoothed / smoothed.sum() / raw_probs)


def importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``log_weight`` for each row. Null or empty texts have a log weight of 0."""
    compute_weights = partial(_compute_log_weights, log_ratios)
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    return texts.mapInArrow(
        compute_weights, "doc_id bigint, n_tokens bigint, log_weight double"
    )


@keeps_only_result
def importance_sample(
    docs: DataFrame,
    labels: DataFrame,
    share: float | None = None,
    seed: int = 0,
    max_target_docs: int = 200_000,
) -> DataFrame:
    """Select exactly the given ``share`` of the documents, rounded, by Gumbel top-k on their importance weights.

    If ``share`` is None, the sample size is the number of documents above the weight threshold that best separates
    label 1 from label 0; if none is labelled 0, all are selected. Returns ``doc_id``, ``n_tokens``, ``log_weight``,
    the noisy ``score``, its one-based ``rank``, and ``kept``. The noise depends only on ``seed`` and the id, and ties
    go to the smaller id.

    Weights are computed over the full text. Documents with no tokens have a null score and are never kept. Rows with
    a null id are dropped. Rows are deduplicated by id, keeping the highest weight.
    """
    if share is not None and not 0 <= share <= 1:
        raise ValueError("share must be between 0 and 1")
    weights = materialize(
        importance_weights(docs, fit_log_ratios(docs, labels, max_target_docs))
    )
    uniform_expr = (
        f"(shiftrightunsigned(xxhash64({seed}, doc_id), 12) + 0.5D) / {2**52}"
    )
    scored, metrics = materialize_with_metrics(
        weights.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(*exprs("max(struct(log_weight, n_tokens)) AS best"))
        .select("doc_id", "best.n_tokens", "best.log_weight")
        .selectExpr(
            "*",
            f"if(n_tokens > 0, log_weight - ln(-ln({uniform_expr})), NULL) AS score",
        ),
        n="count(score)",
    )
    n_selected = (
        _estimate_good_count(scored, labels)
        if share is None
        else round(share * metrics["n"])
    )
    return with_positions(scored, "score IS NULL", "-score", "doc_id").selectExpr(
        *scored.columns, "position + 1 AS rank", f"position < {n_selected} AS kept"
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, **options: float) -> DataFrame:
    """Keep the rows selected by ``importance_sample`` and those with a null id, preserving all columns."""
    return exclude_documents(
        docs, importance_sample(docs, labels, **options).filter("NOT kept")
    )


def _estimate_good_count(scored: DataFrame, labels: DataFrame) -> int:
    """Count documents above the lowest weight threshold that best fits the labels, using a few hundred bins."""
    votes = labels.groupBy("doc_id").agg(
        *exprs("sign(count_if(quality = 1) - count_if(quality = 0)) AS vote")
    )
    bins = (
        scored.filter("score IS NOT NULL")
        .join(votes, "doc_id", "left")
        .groupBy(*exprs("floor(4 * asinh(log_weight)) AS bin"))
        .agg(*exprs("count(*) AS n", "coalesce(sum(vote), 0) AS votes"))
        .toArrow()
        .sort_by("bin")
    )
    threshold_index = np.argmin(np.cumsum([0, *bins["votes"].to_pylist()]))
    return sum(bins["n"].to_pylist()[threshold_index:])


def _hashed_ngrams(texts: Strings) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the unigram and bigram ending at each token, and each text's token bounds."""
    words = split_words(texts, PUNCTUATION_BYTE_CLASSES)
    tokens = words.hashes()
    text_starts = words.bounds[:-1][np.diff(words.bounds) > 0]

    def lag(hashes: np.ndarray) -> np.ndarray:
        shifted = np.roll(hashes, 1)
        shifted[text_starts] = _START
        return shifted

    # Map consecutive repeats to one sentinel, so the models learn repetition as a feature regardless of the word.
    tokens[tokens == lag(tokens)] = _DITTO
    hashes = np.stack((tokens, combine_hashes(lag(tokens), tokens)))
    return ((hashes >> 32) * N_BUCKETS >> 32).view(np.int64), words.bounds


def _count_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros((2, N_BUCKETS), np.int64)
    for batch in split_batches(batches, "text"):
        buckets, bounds = _hashed_ngrams(batch["text"])
        in_target = np.repeat(
            batch["is_target"].to_numpy(zero_copy_only=False), np.diff(bounds)
        )
        raw += np.bincount(buckets.ravel(), minlength=N_BUCKETS)
        target += np.bincount(
            buckets.compress(in_target, axis=1).ravel(), minlength=N_BUCKETS
        )
    nonempty_buckets = np.flatnonzero(raw)
    yield pa.record_batch(
        {
            "bucket": nonempty_buckets,
            "raw": raw[nonempty_buckets],
            "target": target[nonempty_buckets],
        }
    )


def _compute_log_weights(
    log_ratios: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        buckets, bounds = _hashed_ngrams(batch["text"])
        log_weights = np.bincount(
            row_indices(bounds), log_ratios[buckets].sum(axis=0), len(batch)
        ).astype(float)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(bounds),
                "log_weight": log_weights,
            }
        )
