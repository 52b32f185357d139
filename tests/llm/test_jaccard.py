import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchloom.llm import jaccard
from matchloom.llm.arrays import lengths_to_bounds
from matchloom.llm.jaccard import drop_near_duplicates, jaccard_groups
from matchloom.llm.skipping import BlockIndex, TokenSets, find_similar_sets
from matchloom.operators.skew import SLICE_BITS_SETTING
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    ascii_lower,
    get_texts_by_id,
    apply_random_edits,
    create_df,
    generate_text,
    generate_edge_case_corpus,
    words_of,
)


def compute_brute_force_groups(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in get_texts_by_id(rows).items():
        words = words_of(ascii_lower(text))
        shingles[doc_id] = {
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    n_links = Counter()
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            n_links.update((left_id, right_id))
            if right_id not in components[left_id]:
                merged = components[left_id] | components[right_id]
                components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), n_links[doc_id])
        for doc_id in shingles
    ]


# With 9 slice bits, a grid cell holds 32 sets, so large groups are partitioned across multiple cells.
@pytest.mark.parametrize(
    ("length", "percent", "slice_bits", "count_links"),
    [(3, 90, 9, True), (5, 80, 9, False), (1, 50, 14, True)],
)
def test_groups_match_brute_force(
    spark, configured, length, percent, slice_bits, count_links
):
    rows = generate_edge_case_corpus(percent)
    with configured({SLICE_BITS_SETTING: slice_bits}):
        groups_df = jaccard_groups(
            create_df(spark, rows), length, percent / 100, count_links
        )
    assert_rows_equal(
        groups_df,
        [
            row[: 3 + count_links]
            for row in compute_brute_force_groups(rows, length, percent)
        ],
    )


def test_threshold_is_inclusive_and_one_document_per_component_is_kept(spark):
    chain = [(4, "a b c d"), (3, "a b c d e"), (2, "b c d e")]
    docs_df = create_df(spark, [*chain, (1, "a b c"), (5, None), (6, ""), (None, "a")])
    deduplicated_df = drop_near_duplicates(docs_df, shingle_words=1)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [(1,), (2,), (5,), (6,), (None,)]
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_pages_sharing_only_a_template_are_not_compared(
    spark, configured, seats_of, count_links
):
    rng = random.Random(3)
    template = generate_text(rng, 100)
    rows = [
        (doc_id, f"{template} {generate_text(rng, rng.randint(16, 28))}")
        for doc_id in range(400)
    ]
    rows += [(400, template), (401, f"{template} {generate_text(rng, 8)}")]
    assignment_counts = seats_of(jaccard)
    with configured({SLICE_BITS_SETTING: 9}):
        groups_df = jaccard_groups(create_df(spark, rows), count_links=count_links)
    assert_rows_equal(
        groups_df,
        [row[: 3 + count_links] for row in compute_brute_force_groups(rows, 5, 80)],
    )
    assert max(assignment_counts) < len(rows)


def test_dense_cluster_links_are_counted_without_pairwise_comparison(
    spark, configured, seats_of
):
    rng = random.Random(4)
    original = generate_text(rng, 200)
    rows = list(
        enumerate(
            apply_random_edits(rng, original, n_edits)
            for n_edits in [1] * 800 + [3, 4, 5, 6] * 5
        )
    )
    assignment_counts = seats_of(jaccard)
    with configured({SLICE_BITS_SETTING: 9}):
        groups_df = jaccard_groups(create_df(spark, rows), 3, 0.9)
    assert_rows_equal(groups_df, compute_brute_force_groups(rows, 3, 90))
    assert sum(assignment_counts) < 6 * len(rows)


def test_empty_table(spark):
    assert jaccard_groups(create_df(spark, [])).count() == 0


def build_sorted_sets(token_sets: list[set[int]]) -> TokenSets:
    sizes = np.array([len(tokens) for tokens in token_sets])
    return TokenSets(
        np.concatenate([sorted(tokens) for tokens in token_sets]),
        lengths_to_bounds(sizes),
        sizes,
    )


def test_positional_filter_skips_candidates_with_late_shared_token():
    query = {5, *range(10, 19)}
    early_match = {5, *range(20, 29)}
    late_match = {1, 2, 5, *range(20, 27)}
    index = BlockIndex(
        build_sorted_sets([query, early_match, late_match]),
        np.array([1, 2]),
        Fraction(4, 5),
    )
    assert index.candidates(0).tolist() == [1]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sets(st.integers(0, 19), max_size=8), min_size=1, max_size=12),
    st.integers(1, 10),
)
def test_find_similar_sets_matches_brute_force(differences, threshold_tenths):
    sets = [set(range(3, 17)) ^ difference for difference in differences]
    set_ids = np.arange(len(sets))
    results = find_similar_sets(
        build_sorted_sets(sets),
        set_ids,
        set_ids,
        0 * set_ids,
        Fraction(threshold_tenths, 10),
    )
    for query, matches in zip(sets, results, strict=True):
        assert list(matches) == [
            i
            for i, candidate in enumerate(sets)
            if 10 * len(query & candidate) >= threshold_tenths * len(query | candidate)
        ]
