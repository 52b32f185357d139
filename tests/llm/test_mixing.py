import math
import random
from collections import Counter

import pytest

from matchloom.llm.mixing import mix_documents, mixture, source_weights
from tests.comparing import assert_rows_equal, collect_tuples
from tests.llm.corpus import create_df

SCHEMA = "doc_id bigint, text string, source string"
TOTALS = [900_000, 90_000, 9_000, 1_000]


def collect_source_weights(
    spark, target_entropy: float, max_epochs: float
) -> list[tuple]:
    totals_df = create_df(
        spark, [(total,) for total in TOTALS], "source_tokens bigint"
    ).select("source_tokens")
    return collect_tuples(
        source_weights(totals_df, target_entropy, max_epochs, budget=1.0)
    )


def test_exponent_meets_the_target_entropy(spark):
    rows = collect_source_weights(spark, target_entropy=0.8, max_epochs=1000.0)
    for tokens, exponent, weight, _ in rows:
        assert weight == pytest.approx(
            tokens**exponent / sum(total**exponent for total in TOTALS)
        )
    assert -sum(
        weight * math.log(weight, 4) for _, _, weight, _ in rows
    ) == pytest.approx(0.8, abs=1e-5)


def test_exponent_is_limited_by_max_epochs(spark):
    rows = collect_source_weights(spark, target_entropy=1.0, max_epochs=5.0)
    assert max(budget / tokens for tokens, _, _, budget in rows) == 5
    assert sum(budget for *_, budget in rows) == pytest.approx(sum(TOTALS), abs=2)


@pytest.mark.parametrize("target_entropy, exponent", [(0.0, 1.0), (1.0, 0.0)])
def test_exponent_is_bounded_by_proportional_and_uniform_weighting(
    spark, target_entropy, exponent
):
    assert {
        row[1]
        for row in collect_source_weights(spark, target_entropy, max_epochs=1000.0)
    } == {exponent}


def test_sampling_fills_token_budgets_evenly_regardless_of_partitioning(spark, request):
    rng = random.Random(0)
    rows = [
        (i, "w " * rng.randint(1, 20), source)
        for i, source in enumerate(["hot"] * 900 + [""] * 90 + [None] * 30)
    ]
    samples = collect_tuples(
        mixture(
            create_df(spark, rows, SCHEMA),
            target_entropy=0.9,
            max_epochs=3.5,
            block_size=8,
        )
    )
    n_tokens = sum(len(text.split()) for _, text, _ in rows)
    for source in ("hot", "", None):
        source_samples = [row for row in samples if row[1] == source]
        assert sum(row[3] for row in source_samples) == pytest.approx(
            source_samples[0][4] * n_tokens, abs=11
        )
        counts_by_doc = Counter(row[0] for row in source_samples)
        counts = [
            counts_by_doc[doc_id]
            for doc_id, _, doc_source in rows
            if doc_source == source
        ]
        assert max(counts) - min(counts) == 1 and max(counts) <= 4
    sorted_samples = sorted(
        (row for row in samples if row[1] is None), key=lambda row: row[-1]
    )
    first_epoch_ids, second_epoch_ids = (
        [row[0] for row in sorted_samples if row[2] == epoch] for epoch in (0, 1)
    )
    assert first_epoch_ids != second_epoch_ids and sorted(first_epoch_ids) == sorted(
        second_epoch_ids
    )

    mixed_df = mix_documents(
        create_df(spark, rows, SCHEMA), target_entropy=0.9, max_epochs=3.5, block_size=8
    )
    assert Counter(
        collect_tuples(mixed_df.select("doc_id", "text", "source"))
    ) == Counter(rows[row[0]] for row in samples)
    assert (
        "Exchange hashpartitioning"
        not in mixed_df._jdf.queryExecution().executedPlan().toString()
    )

    request.getfixturevalue("tiny_slices")
    repartitioned_df = create_df(spark, rows + rows[:5], SCHEMA).repartition(3)
    assert_rows_equal(
        mixture(repartitioned_df, target_entropy=0.9, max_epochs=3.5, block_size=8),
        samples,
    )


def test_documents_without_tokens_or_id_are_not_sampled(spark):
    docs_df = create_df(
        spark,
        [(1, None, "a"), (2, " ", "b"), (None, "x", "b"), (3, "long " * 200_000, "b")],
        SCHEMA,
    )
    mixed_df = mix_documents(docs_df, budget=2)
    assert mixed_df.columns == docs_df.columns
    assert_rows_equal(mixed_df.select("doc_id"), [(3,), (3,)])


def test_empty_table(spark):
    assert mixture(create_df(spark, [], SCHEMA)).count() == 0
