"""Temperature mixing: sample each source in proportion to a power of its share of all tokens.

An exponent of 1 keeps the natural proportions, and 0 weights all sources equally. The implementation uses only
built-in Spark functions and scales to as many sources as there are documents.
"""

import math

from pyspark.sql import DataFrame

from matchloom.functions.expressions import exprs
from matchloom.llm.words import WORD_PATTERN
from matchloom.operators.skew import (
    join_lookup,
    over_clause,
    with_running_totals,
    get_slice_width,
)
from matchloom.scratch import keeps_only_result, materialize, materialize_with_metrics

WORD_COUNT = f"regexp_count(text, {WORD_PATTERN})"

# Number of bisection steps whose midpoints are evaluated in a single pass over the sources.
_STEPS_PER_PASS = 7
_PASSES = 3

# Null-safe join key for the source.
_SOURCE_KEY = "coalesce(concat('+', source), '') AS source_key"


def source_weights(
    totals: DataFrame, target_entropy: float, max_epochs: float, budget: float
) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``token_budget``, given one row per source with positive ``source_tokens``.

    The exponent is lowered from 1 until the entropy of the weights reaches ``target_entropy`` times that of uniform
    weights, or until the smallest source would exceed ``max_epochs`` epochs. Both increase as the exponent decreases,
    so the limit is found by bisection, to a tolerance of 1e-6.
    """
    n_sources, n_tokens = totals.selectExpr(
        "count(*)", "coalesce(sum(source_tokens), 0)"
    ).first()
    token_budget = budget * n_tokens
    entropy_limit = target_entropy * math.log(max(n_sources, 1))

    exponent = 1.0
    step = 1.0
    norm = float(max(n_tokens, 1))
    for _ in range(_PASSES if n_sources > 1 else 0):
        step /= 2**_STEPS_PER_PASS
        min_feasible = (
            totals.selectExpr(
                "source_tokens", f"explode(sequence(1, {2**_STEPS_PER_PASS})) AS steps"
            )
            .selectExpr(
                "*",
                f"{exponent!r}D - steps * {step!r}D AS exponent",
                "pow(source_tokens, exponent) AS mass",
            )
            .groupBy("exponent")
            .agg(
                *exprs(
                    "sum(mass) AS norm",
                    "ln(sum(mass)) - sum(mass * ln(mass)) / sum(mass) AS entropy",
                    f"max(mass / source_tokens) / sum(mass) * {token_budget!r}D AS epochs",
                )
            )
            .filter(
                f"exponent >= 0 AND entropy <= {entropy_limit!r}D + 1e-12 AND epochs <= {max_epochs!r}D"
            )
            .selectExpr("min(exponent)", "min_by(norm, exponent)")
            .first()
        )
        if min_feasible[0] is not None:
            exponent, norm = min_feasible
    return totals.selectExpr(
        "*",
        f"{exponent!r}D AS exponent",
        f"pow(source_tokens, exponent) / {norm!r}D AS weight",
        f"least(bigint(round(weight * {token_budget!r}D)), floor(source_tokens * {max_epochs!r}D)) AS token_budget",
    )


@keeps_only_result
def mixture(
    docs: DataFrame,
    target_entropy: float = 0.99,
    max_epochs: float = 4.0,
    budget: float = 1.0,
    block_size: int = 256,
    seed: int = 0,
    tokens: str = WORD_COUNT,
) -> DataFrame:
    """Sample ``budget`` times the corpus's tokens using ``source_weights``, with a row each time a document is sampled.

    Each source is hash-partitioned into blocks of at most about ``block_size`` documents. Every epoch reads the blocks
    in a new seeded order, until the source's budget is met to within half a document. Sample counts within a source
    therefore differ by at most one. Returns ``doc_id``, ``source``, ``epoch`` (zero-based), ``n_tokens``, the source's
    ``weight``, ``exponent``, ``n_blocks`` and ``progress`` (0 to 1). Sorting by ``progress`` interleaves the sources
    by weight.

    ``tokens`` is a SQL expression for a document's length. Documents with no tokens or a null id are never sampled.
    A null source is treated as a separate source. Rows are deduplicated by id, keeping the longest.
    """
    if not (
        0 <= target_entropy <= 1
        and 0 < budget <= max_epochs < math.inf
        and block_size >= 1
    ):
        raise ValueError(
            "Needs 0 <= target_entropy <= 1, 0 < budget <= max_epochs and block_size >= 1"
        )
    token_counts = materialize(
        docs.selectExpr(
            "doc_id", "string(source) AS source", f"bigint({tokens}) AS n_tokens"
        )
    )
    unique_docs, metrics = materialize_with_metrics(
        token_counts.filter("doc_id IS NOT NULL AND n_tokens > 0")
        .groupBy("doc_id")
        .agg(*exprs("max(struct(n_tokens, source)) AS longest"))
        .select("doc_id", "longest.*"),
        n="count(*)",
    )
    n_blocks = metrics["n"] // block_size + 1
    unique_docs = unique_docs.selectExpr(
        "*",
        _SOURCE_KEY,
        f"{n_blocks}L AS n_blocks",
        f"{_block_id(seed, 'doc_id')} AS block",
    )
    blocks = materialize(
        unique_docs.groupBy("source_key", "block").agg(
            *exprs("sum(n_tokens) AS block_tokens")
        )
    )
    totals = materialize(
        blocks.groupBy("source_key").agg(*exprs("sum(block_tokens) AS source_tokens"))
    )
    weights = source_weights(totals, target_entropy, float(max_epochs), float(budget))

    block_window = over_clause(
        ["source_key", "block", "epoch"], [_document_sort_key(seed, "doc_id"), "doc_id"]
    )
    return (
        unique_docs.join(
            _permute_blocks(blocks, weights, n_blocks, seed), ["source_key", "block"]
        )
        .selectExpr(
            "*",
            f"(tokens_before + sum(n_tokens) {block_window} - n_tokens / 2) / token_budget AS progress",
        )
        .filter("progress < 1")
        .select(
            "doc_id",
            "source",
            "epoch",
            "n_tokens",
            "weight",
            "exponent",
            "n_blocks",
            "progress",
        )
    )


def mix_documents(
    docs: DataFrame, seed: int = 0, tokens: str = WORD_COUNT, **options: float
) -> DataFrame:
    """Repeat each row of ``docs`` as many times as ``mixture`` samples its id, preserving all columns.

    A document is sampled in every epoch of its source, but in the final epoch only if it sorts at or before the
    source's last sample. The texts are therefore joined with one row per source, which avoids a shuffle unless there
    are very many sources.
    """
    last_samples = materialize(
        mixture(docs, seed=seed, tokens=tokens, **options)
        .groupBy(*exprs(_SOURCE_KEY))
        .agg(
            *exprs(
                "max_by(struct(epoch, n_blocks, doc_id AS last_id), progress) AS last"
            )
        )
        .select("source_key", "last.*")
    )

    def build_sort_key(id_column: str) -> str:
        block_expr = _block_id(seed, id_column)
        return f"array({_block_sort_key(seed, block_expr)}, {block_expr}, {_document_sort_key(seed, id_column)}, {id_column})"

    # Pack each row into a struct to avoid column name collisions.
    packed_docs = docs.filter(
        f"doc_id IS NOT NULL AND bigint({tokens}) > 0"
    ).selectExpr("doc_id", _SOURCE_KEY, "struct(*) row")
    return (
        join_lookup(packed_docs, last_samples, ["source_key"], "inner")
        .selectExpr(
            "row",
            f"explode(array_repeat(true, int(epoch) + int({build_sort_key('doc_id')} <= {build_sort_key('last_id')})))",
        )
        .select("row.*")
    )


def _block_id(seed: int, id_column: str) -> str:
    return f"pmod(xxhash64({seed}, {id_column}), n_blocks)"


def _block_sort_key(seed: int, block_expr: str) -> str:
    return f"shiftrightunsigned(xxhash64({seed}, source_key, epoch, {block_expr}), 1)"


def _document_sort_key(seed: int, id_column: str) -> str:
    return f"xxhash64({seed}, epoch, {id_column})"


def _permute_blocks(
    blocks: DataFrame, weights: DataFrame, n_blocks: int, seed: int
) -> DataFrame:
    """Return each (block, epoch) that starts within its source's budget, with its token offset as ``tokens_before``."""
    block_epochs = (
        join_lookup(blocks, weights.filter("token_budget > 0"), ["source_key"], "inner")
        .selectExpr(
            "*", "explode(sequence(0, (token_budget - 1) DIV source_tokens)) AS epoch"
        )
        .selectExpr("*", f"{_block_sort_key(seed, 'block')} AS lot")
    )
    # The ``lot`` sort key is uniform, so its leading bits partition an epoch of a large source into bounded slices.
    leading_bits = (n_blocks // get_slice_width(blocks)).bit_length()
    slice_exprs = [f"shiftright(lot, {63 - leading_bits})"] if leading_bits else []
    return (
        with_running_totals(
            block_epochs,
            ["source_key", "epoch"],
            slice_exprs,
            ["lot", "block"],
            so_far=("sum", "block_tokens"),
        )
        .selectExpr(
            "*", "epoch * source_tokens + so_far - block_tokens AS tokens_before"
        )
        .filter("tokens_before < token_budget")
    )
