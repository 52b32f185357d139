from collections import defaultdict

from matchloom.llm.exact import PREFIX_CHARS, drop_exact_duplicates, exact_duplicates
from tests.comparing import assert_rows_equal
from tests.llm.corpus import ascii_lower, create_df, generate_edge_case_corpus


def test_duplicate_groups_match_brute_force(spark):
    rows = generate_edge_case_corpus(1)
    ids_by_text = defaultdict(set)
    for doc_id, text in rows:
        if doc_id is not None:
            ids_by_text[ascii_lower(text)].add(doc_id)
    docs = create_df(spark, rows)
    expected = [
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in ids_by_text.values()
        for doc_id in ids
    ]
    assert_rows_equal(
        exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept"),
        expected,
    )

    deduplicated_docs = drop_exact_duplicates(docs)
    assert deduplicated_docs.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated_docs.select("doc_id"),
        [(max(ids),) for ids in ids_by_text.values()] + [(None,), (None,)],
    )


def test_computes_full_hash_only_when_length_and_prefix_match(spark):
    prefix = "p" * PREFIX_CHARS
    rows = list(
        enumerate(["short", "q" + prefix, prefix + "a", prefix + "A", prefix + "a"])
    )
    result = exact_duplicates(create_df(spark, rows), ignore_case=False)
    assert_rows_equal(
        result.selectExpr("doc_id", "keep_id", "text_sha256 IS NOT NULL"),
        [(0, 0, False), (1, 1, False), (2, 4, True), (3, 3, True), (4, 4, True)],
    )


def test_empty_table(spark):
    assert drop_exact_duplicates(create_df(spark, [])).count() == 0
