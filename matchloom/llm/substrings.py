"""Substring deduplication: remove long repeated word sequences using relative Lempel-Ziv parsing.

The corpus serves as its own reference. It is split into overlapping passages, one per fragment (see ``anchors``),
which are partitioned into reference blocks by anchor. Each document is factorized against every block it shares an
anchor with; no other block can supply a factor as long as a window. A passage whose anchor occurs only once has no
such factor and is never shuffled.

Hot anchors are salted, which spreads their passages over several blocks. A second pass finds duplicates across
those blocks by treating each of their windows as a separate passage, with the whole window as its anchor.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchloom.llm import arrays
from matchloom.llm.anchors import HOT_KEY_THRESHOLD, find_fragments, salted_shuffle_keys
from matchloom.llm.exchange import (
    CountLookup,
    Shards,
    deal,
    shard_documents,
    edit_documents,
    deduplicate_by_id,
    with_global_counts,
)
from matchloom.llm.factors import ReferenceBlock, duplicate_spans
from matchloom.llm.words import split_words
from matchloom.scratch import keeps_only_result, materialize, materialize_with_metrics

_PASSAGES_SCHEMA = (
    "doc_id bigint, start bigint, home bigint, is_crowded boolean, text string"
)
_SPANS_SCHEMA = "doc_id bigint, start bigint, end bigint"
_RESULT_SCHEMA = "doc_id bigint, text string, n_words bigint, spans array<struct<start bigint, end bigint>>"


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs at another position in the corpus.

    Returns ``doc_id``, the remaining ``text``, the input's ``n_words``, and the maximal removed ``spans`` as word
    offsets from ``start`` to ``end`` (exclusive). Whitespace outside the spans is preserved.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the original input, and all
    occurrences are removed, including the first and those within a single document. Null, empty and short texts have
    nothing removed. Rows with a null id are dropped. Rows are deduplicated by id, keeping the text that sorts last.
    Each text is processed whole, so task memory grows with the longest text.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    shards = shard_documents(docs)
    return edit_documents(
        shards, _find_repeated_spans(shards, window), _remove_spans, _RESULT_SCHEMA
    )


@keeps_only_result
def _find_repeated_spans(docs: Shards, window: int) -> DataFrame:
    def factor_blocks(blocks: Shards) -> DataFrame:
        return blocks.rows.groupBy("shard").applyInArrow(
            lambda block: _factor_block(window, block), _SPANS_SCHEMA
        )

    extract_passages = partial(_extract_candidate_passages, window)
    passages, metrics = materialize_with_metrics(
        with_global_counts(
            docs, partial(_list_anchors, window), extract_passages, _PASSAGES_SCHEMA
        ),
        n_bytes="sum(octet_length(text))",
        n_crowded_bytes="sum(if(is_crowded, octet_length(text), 0))",
    )
    spans = factor_blocks(deal(passages, "home", metrics["n_bytes"]))
    if not metrics["n_crowded_bytes"]:
        return spans

    spans = materialize(spans)
    hot_shards = deal(passages.filter("is_crowded"), "home", metrics["n_crowded_bytes"])
    windows = with_global_counts(
        hot_shards,
        partial(_list_windows, window),
        extract_passages,
        _PASSAGES_SCHEMA,
        exact=True,
    )
    windows, metrics = materialize_with_metrics(
        windows, n_bytes="sum(octet_length(text))"
    )
    return spans.unionByName(factor_blocks(deal(windows, "home", metrics["n_bytes"])))


def _list_anchors(window: int, shard: pa.Table) -> tuple[np.ndarray, tuple]:
    docs = deduplicate_by_id(shard)
    words = split_words(docs["text"])
    fragments = find_fragments(
        words.hashes(), words.bounds, window, anchor_length=(window + 3) // 4
    )
    return fragments.anchors, (
        docs.append_column("start", pa.repeat(0, len(docs))),
        words,
        fragments,
    )


def _list_windows(window: int, passages: pa.Table) -> tuple[np.ndarray, tuple]:
    """List the distinct windows per shuffle key (``home``). The first pass already found duplicates within a key.

    A window that occurs under more than ``HOT_KEY_THRESHOLD`` keys is salted again. Each salt then gets over a hundred
    copies on average, so a copy ending up alone in its salt is far less likely than a hash collision.
    """
    passages = passages.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    words = split_words(passages["text"])
    windows = find_fragments(words.hashes(), words.bounds, window, anchor_length=window)
    shuffle_keys = passages["home"].to_numpy().view(np.uint64)[windows.rows]
    windows = windows.take(
        np.unique(
            arrays.combine_hashes(shuffle_keys, windows.anchors), return_index=True
        )[1]
    )
    return windows.anchors, (passages, words, windows)


def _extract_candidate_passages(
    window: int, listed: tuple, count_of: CountLookup
) -> pa.Table:
    """Return the text and reference block key of each fragment that may contain a duplicate window."""
    texts, words, fragments = listed
    counts = count_of(fragments.anchors)
    is_candidate = (counts > 1) | fragments.echoes
    candidates = fragments.take(is_candidate)
    counts = counts[is_candidate]
    doc_ids = texts["doc_id"].to_numpy()[candidates.rows]
    starts = (
        candidates.starts
        + (texts["start"].to_numpy() - words.bounds[:-1])[candidates.rows]
    )
    last_words = candidates.starts + candidates.n_windows + window - 2
    return pa.table(
        {
            "doc_id": doc_ids,
            "start": starts,
            "home": salted_shuffle_keys(candidates.anchors, counts, doc_ids, starts),
            "is_crowded": counts > HOT_KEY_THRESHOLD,
            "text": arrays.extract_slices(
                words.data, words.starts[candidates.starts], words.ends[last_words]
            ).view(pa.string()),
        }
    )


def _factor_block(window: int, passages: pa.Table) -> pa.Table:
    """Factorize each distinct passage in a block once and map its duplicate spans back to every occurrence."""
    encoded = passages["text"].combine_chunks().dictionary_encode()
    passage_ids = encoded.indices.to_numpy()
    block = ReferenceBlock(encoded.dictionary, np.bincount(passage_ids) > 1, window)
    span_passage_ids, starts, ends = duplicate_spans(block, window)

    first = np.searchsorted(span_passage_ids, passage_ids)
    last = np.searchsorted(span_passage_ids, passage_ids, "right")
    rows = np.repeat(np.arange(len(passage_ids)), last - first)
    span_indices = arrays.concat_ranges(first, last - first)
    doc_ids = passages["doc_id"].to_numpy()[rows]
    offsets = passages["start"].to_numpy()[rows]
    return pa.table(
        {
            "doc_id": doc_ids,
            "start": starts[span_indices] + offsets,
            "end": ends[span_indices] + offsets,
        }
    )


def _remove_spans(docs: pa.Table, spans: pa.Table) -> pa.Table:
    words = split_words(docs["text"])
    rows, starts, ends, doc_spans = arrays.spans_by_document(docs, spans)
    first_words = words.bounds[rows] + starts
    last_words = words.bounds[rows] + ends - 1
    remaining = arrays.drop_spans(
        words.data, words.byte_bounds, words.starts[first_words], words.ends[last_words]
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "text": remaining.view(pa.string()),
            "n_words": np.diff(words.bounds),
            "spans": doc_spans,
        }
    )
