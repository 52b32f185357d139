import math

import pytest

from matchloom.llm.quality import drop_low_quality, importance_sample
from matchloom.llm.tables import read_corpus
from tests.comparing import assert_rows_equal, collect_tuples
from tests.llm.corpus import create_df

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_held_out_documents_are_filtered_by_quality(spark, sample):
    labels_df = read_corpus(spark, sample, "labels")
    scored_df = importance_sample(
        read_corpus(spark, sample, "documents"), labels_df.filter("doc_id % 3 > 0")
    )
    held_out_df = scored_df.join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    ).selectExpr("quality", "int(kept) AS kept")
    retention_rates = dict(collect_tuples(held_out_df.groupBy("quality").avg("kept")))
    assert retention_rates[1] >= 0.98 and retention_rates[0] <= 0.1


def test_documents_are_sampled_in_proportion_to_their_weights(spark):
    docs_df = spark.range(40_000, numPartitions=2).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'fine', 'poor') AS text"
    )
    labels_df = docs_df.filter("doc_id % 4 < 3").selectExpr("doc_id", "1 AS quality")
    scored_df = importance_sample(docs_df, labels_df, share=0.05)
    sample_counts = collect_tuples(
        scored_df.filter("kept").groupBy("log_weight").count().orderBy("log_weight")
    )
    (poor_log_weight, n_poor), (fine_log_weight, n_fine) = sample_counts
    # Each of the two n-grams in the "fine" text is twice as frequent in the target distribution.
    assert math.exp(fine_log_weight - poor_log_weight) == pytest.approx(4, rel=0.15)
    assert n_fine / n_poor == pytest.approx(
        math.exp(fine_log_weight - poor_log_weight), rel=0.15
    )
    assert n_fine + n_poor == 2000
    assert_rows_equal(
        importance_sample(docs_df.repartition(3), labels_df, share=0.05),
        collect_tuples(scored_df),
    )


def test_drops_only_blank_texts_when_no_labels_are_usable(spark):
    docs_df = create_df(
        spark,
        [
            (1, None),
            (2, " "),
            (3, "tie"),
            (3, "tie"),
            (4, "tie"),
            (None, "x"),
            (5, "ab, " * 400_000),
        ],
    )
    filtered_df = drop_low_quality(
        docs_df, create_df(spark, [(None, 1), (3, None), (99, 0)], LABEL_SCHEMA)
    )
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df.select("doc_id"), [(3,), (3,), (4,), (5,), (None,)])


def test_empty_tables(spark):
    assert (
        drop_low_quality(
            create_df(spark, []), create_df(spark, [], LABEL_SCHEMA)
        ).count()
        == 0
    )
