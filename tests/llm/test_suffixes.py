import hashlib
import random
import re

import pytest

from matchloom.llm import jobs
from matchloom.llm.suffixes import remove_repeated_bytes
from matchloom.operators.skew import SLICE_BITS_SETTING
from tests.comparing import assert_rows_equal, read_source_rows
from tests.llm.corpus import (
    get_texts_by_id,
    create_df,
    generate_text,
    generate_edge_case_corpus,
)


def compute_brute_force_result(rows: list[tuple], length: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(get_texts_by_id(rows).items()):
        data = text.encode()
        windows, drop_mask = [
            data[i : i + length] for i in range(len(data) - length + 1)
        ], bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                drop_mask[i : i + length] = b"x" * length
        seen.update(windows)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", drop_mask)
        ]
        result.append(
            (
                doc_id,
                bytes(byte for byte, dropped in zip(data, drop_mask) if not dropped),
                len(data),
                spans,
            )
        )
    return result


# Tiny slices force pairs through the relay shuffle stage, as in a very large corpus.
@pytest.mark.parametrize(("length", "slice_bits"), [(50, 14), (5, 14), (21, 0)])
def test_byte_deduplication_matches_brute_force(spark, configured, length, slice_bits):
    rows = generate_edge_case_corpus(length)
    with configured({SLICE_BITS_SETTING: slice_bits}):
        assert_rows_equal(
            remove_repeated_bytes(create_df(spark, rows), length),
            compute_brute_force_result(rows, length),
        )


def test_job_returns_expected_counts_and_hashes_for_sample(spark, sample):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, deduped, n_bytes, spans in compute_brute_force_result(
            [row[:2] for row in read_source_rows(sample, "documents")], 50
        )
    ]
    assert_rows_equal(jobs.repeated_bytes(spark, sample), expected)


def test_preserves_short_matches_and_repeats_within_a_document(spark):
    text = generate_text(random.Random(0), 30).encode("ascii", "ignore").decode()
    rows = [(1, text * 2), (2, text[:49]), (3, text[49:60])]
    assert_rows_equal(
        remove_repeated_bytes(create_df(spark, rows)),
        [(i, text.encode(), len(text), []) for i, text in rows],
    )


def test_empty_table(spark):
    assert remove_repeated_bytes(create_df(spark, [])).count() == 0
