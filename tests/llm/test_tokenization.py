import math
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from matchloom.llm.jobs import PIECE_MODEL
from matchloom.llm.tokenization import decode, encode
from matchloom.llm.vocabulary import Vocabulary
from tests.comparing import assert_rows_equal, collect_tuples
from tests.llm.corpus import create_df, generate_edge_case_corpus

EDGE_CASE_TEXTS = [
    "▁literal ▁ marks▁",
    "  two spaces  ",
    "<s></s><unk><0x41>",
    "🦜\x00\r\n﻿",
    "語" * 3000,
    " " * 2000,
]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return Vocabulary.load(model_file)


def test_encode_decode_round_trip(spark, vocabulary, model_file):
    docs_df = create_df(
        spark, generate_edge_case_corpus(2) + list(enumerate(EDGE_CASE_TEXTS))
    ).selectExpr("*", "text AS original")
    decoded_df = decode(encode(docs_df, vocabulary), vocabulary)
    assert sorted(decoded_df.columns) == sorted([*docs_df.columns, "token_ids"])
    rows = collect_tuples(decoded_df.select("original", "text", "token_ids"))
    model = SentencePieceProcessor(model_file)
    assert len(rows) == docs_df.count()
    for original, text, ids in rows:
        assert text == original
        assert ids is None if original is None else model.decode(ids) == original


def test_sampling_depends_only_on_seed_key_and_text(spark, vocabulary):
    rows = [
        (i, "Segmentations of internationalisation vary considerably")
        for i in range(40)
    ]

    def sample_token_ids(df, seed=0):
        return dict(
            collect_tuples(
                encode(df, vocabulary, seed=seed)
                .filter("doc_id >= 0")
                .select("doc_id", "token_ids")
            )
        )

    baseline = sample_token_ids(create_df(spark, rows))
    assert (
        sample_token_ids(
            create_df(spark, [(-1, "other company"), *rows[::-1]]).repartition(3)
        )
        == baseline
    )
    assert sample_token_ids(create_df(spark, rows), seed=1) != baseline
    assert len(set(map(tuple, baseline.values()))) > 10


@pytest.mark.parametrize("alpha", [0, 0.5, 40])
def test_segmentation_frequencies_match_exact_probabilities(spark, alpha):
    probs = {"a": 0.3, "é": 0.2, "aé": 0.25, "éa": 0.05, "aéa": 0.2}
    pieces = dict(enumerate(probs, 256))
    small_vocab = Vocabulary.build(
        pieces,
        np.log([1] * 256 + list(probs.values())),
        list(range(256)),
        adds_space=False,
    )

    def list_segmentations(text):
        suffixes = {
            i: text.removeprefix(piece)
            for i, piece in pieces.items()
            if text.startswith(piece)
        }
        return (
            [
                (i, *seg)
                for i, suffix in suffixes.items()
                for seg in list_segmentations(suffix)
            ]
            if text
            else [()]
        )

    weights = {
        seg: math.prod(probs[pieces[i]] for i in seg) ** alpha
        for seg in list_segmentations("aéaéa")
    }
    docs_df = spark.range(20_000, numPartitions=2).selectExpr(
        "id AS doc_id", "'aéaéa!' AS text"
    )
    counts = Counter(
        tuple(ids)
        for ids, in collect_tuples(
            encode(docs_df, small_vocab, alpha).select("token_ids")
        )
    )
    assert set(counts) <= {(*seg, ord("!")) for seg in weights}
    for seg, weight in weights.items():
        assert counts[(*seg, ord("!"))] / 20_000 == pytest.approx(
            weight / sum(weights.values()), abs=0.012
        )


def test_long_unbroken_run_gets_most_likely_segmentation(spark):
    small_vocab = Vocabulary.build(
        {256: "a", 257: "aaa"}, np.full(258, -1.0), list(range(256)), adds_space=False
    )
    encoded_df = encode(create_df(spark, [(1, "aaa" * 23_000)]), small_vocab, alpha=40)
    assert Counter(encoded_df.first().token_ids) == {257: 23_000}


def test_token_boundaries_are_uniform_within_a_long_run(spark):
    small_vocab = Vocabulary.build(
        {256: "a", 257: "aa"}, np.full(258, -1.0), list(range(256)), adds_space=False
    )
    docs_df = spark.range(2000, numPartitions=2).selectExpr(
        "id AS doc_id", "repeat('a', 600) AS text"
    )
    ends = [
        np.cumsum(np.array(ids) - 255)
        for ids, in collect_tuples(
            encode(docs_df, small_vocab, alpha=0).select("token_ids")
        )
    ]
    # The number of segmentations of a run follows the Fibonacci sequence.
    expected = (1 + math.sqrt(5)) / 2 / math.sqrt(5)
    assert np.bincount(np.concatenate(ends))[20:580] / 2000 == pytest.approx(
        expected, abs=0.05
    )


def test_handles_empty_table_and_null_or_empty_text(spark, vocabulary):
    assert decode(encode(create_df(spark, []), vocabulary), vocabulary).collect() == []
    encoded_df = encode(create_df(spark, [(1, None), (2, "")]), vocabulary, verify=True)
    assert_rows_equal(
        encoded_df.select("doc_id", "token_ids", "lossless"),
        [(1, None, True), (2, [], True)],
    )


def test_verification_flags_invalid_utf8(spark, vocabulary):
    docs_df = spark.sql(
        "SELECT * FROM VALUES (1, string(x'61ff')), (2, 'a') AS docs(doc_id, text)"
    )
    assert_rows_equal(
        encode(docs_df, vocabulary, verify=True).select("doc_id", "lossless"),
        [(1, False), (2, True)],
    )


def test_invalid_token_ids_decode_without_error(spark, vocabulary):
    encoded_df = create_df(
        spark, [([1, None, -5, 10**6, 3 + ord("a"), 3 + 0xFF],)], "token_ids array<int>"
    )
    assert decode(encoded_df, vocabulary).first().text == "a�"
