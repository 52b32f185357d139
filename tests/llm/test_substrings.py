import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchloom.llm.factors import ReferenceBlock, duplicate_spans, greedy_factors
from matchloom.llm.substrings import remove_repeated_passages
from tests.comparing import collect_tuples
from tests.llm.corpus import (
    get_texts_by_id,
    create_df,
    generate_text,
    generate_edge_case_corpus,
    words_of,
)


def find_duplicate_word_positions(
    texts: list[list[str]], window: int
) -> list[set[int]]:
    doc_ngrams = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in texts
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    return [
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(window)
        }
        for ngrams in doc_ngrams
    ]


@pytest.mark.parametrize("window", [35, 3])
def test_passage_deduplication_matches_brute_force(spark, window):
    rows = generate_edge_case_corpus(window)
    docs = {doc_id: words_of(text) for doc_id, text in get_texts_by_id(rows).items()}
    duplicate_positions = dict(
        zip(docs, find_duplicate_word_positions(list(docs.values()), window))
    )
    result = collect_tuples(remove_repeated_passages(create_df(spark, rows), window))
    assert sorted(row[0] for row in result) == sorted(docs)
    for doc_id, text, n_words, spans in result:
        assert n_words == len(docs[doc_id])
        assert [
            i for span in spans for i in range(span["start"], span["end"])
        ] == sorted(duplicate_positions[doc_id])
        assert words_of(text) == [
            word
            for i, word in enumerate(docs[doc_id])
            if i not in duplicate_positions[doc_id]
        ]


def test_preserves_whitespace_in_text_without_repeated_passages(spark):
    text = f" {generate_text(random.Random(0), 50)}\n\n\tend "
    assert collect_tuples(
        remove_repeated_passages(create_df(spark, [(1, text), (1, text)]))
    ) == [(1, text, 51, [])]


def test_empty_table(spark):
    assert remove_repeated_passages(create_df(spark, [])).count() == 0


def test_finds_duplicate_window_spanning_a_greedy_factor_boundary():
    block = ReferenceBlock(
        pa.array(["a b c d e f", "a b c x y", "z b c d e"]), np.zeros(3, bool), 4
    )
    starts, lengths = greedy_factors(block, 4)
    assert lengths[block.passage_of[starts] == 0].tolist() == [3]
    assert np.column_stack(duplicate_spans(block, 4)).tolist() == [[0, 1, 5], [2, 1, 5]]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text("abc", min_size=5, max_size=40), min_size=1, max_size=5, unique=True
    ),
    st.integers(1, 5),
)
def test_duplicate_spans_cover_exactly_the_repeated_windows(passages, window):
    block = ReferenceBlock(
        pa.array(map(" ".join, passages)), np.zeros(len(passages), bool), window
    )
    duplicate_positions = [set() for _ in passages]
    for passage_idx, start, end in zip(*duplicate_spans(block, window)):
        duplicate_positions[passage_idx].update(range(start, end))
    assert duplicate_positions == find_duplicate_word_positions(passages, window)
