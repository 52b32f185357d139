import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchloom.llm.anchors import HOT_KEY_THRESHOLD, find_fragments, salted_shuffle_keys
from matchloom.llm.exchange import deal, with_global_counts
from matchloom.llm.words import split_words
from matchloom.operators.skew import SLICE_BITS_SETTING
from tests.comparing import assert_rows_equal, collect_tuples
from tests.llm.corpus import words_of


@pytest.mark.parametrize("slice_bits", [14, 2], ids=["direct", "relayed"])
def test_each_shard_receives_global_key_counts(spark, configured, slice_bits):
    df = spark.range(6000).selectExpr("id", "if(id % 3 = 0, 0, id DIV 4) AS token")
    counts = Counter(token for _, token in collect_tuples(df))
    with configured({SLICE_BITS_SETTING: slice_bits}):
        counts_df = with_global_counts(
            deal(df, "id", 6000, per_shard=200),
            lambda shard: (shard["token"].to_numpy(), shard),
            lambda shard, get_counts: pa.table(
                {"id": shard["id"], "n": get_counts(shard["token"].to_numpy())}
            ),
            "id bigint, n bigint",
        )
    assert_rows_equal(
        counts_df, [(row_id, counts[token]) for row_id, token in collect_tuples(df)]
    )


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aaaaaab\x00é \t\n", max_size=60), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in words_of(text)]
    assert np.diff(words.bounds).tolist() == [len(words_of(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_each_window_is_in_one_fragment_and_equal_windows_share_an_anchor():
    rng, window_size = random.Random(0), 12
    texts = [
        rng.choices("ab", weights=[4, 1], k=length)
        for length in (0, 11, 12, 40_000, 13, 30_000)
    ] + [["a"] * 5000]
    words = split_words(pa.array(map(" ".join, texts)))
    letters = "".join(map("".join, texts))
    anchors = defaultdict(set)
    window_counts = Counter()
    for row, start, n_windows, anchor, may_repeat in zip(
        *find_fragments(words.hashes(), words.bounds, window_size, 5)
    ):
        windows = [
            letters[offset : offset + window_size]
            for offset in range(start, start + n_windows)
        ]
        assert may_repeat or len(set(windows)) == len(windows)
        window_counts[row] += n_windows
        for window in windows:
            anchors[window].add(anchor)
    assert [window_counts[row] for row in range(len(texts))] == [
        max(len(text) - window_size + 1, 0) for text in texts
    ]
    assert all(len(window_anchors) == 1 for window_anchors in anchors.values())


def test_hot_anchor_is_salted_into_groups_of_bounded_size():
    n = 100_000
    sizes = Counter(
        salted_shuffle_keys(
            np.ones(n, np.uint64), np.full(n, n), np.arange(n) % 7, np.arange(n)
        ).tolist()
    )
    assert (
        HOT_KEY_THRESHOLD / 2 < min(sizes.values())
        and max(sizes.values()) < 2 * HOT_KEY_THRESHOLD
    )
