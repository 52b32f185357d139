"""Suffix-array deduplication: remove long byte sequences that also occur in an earlier document.

Suffixes are ranked by prefix doubling with discarding (Manber and Myers, 1993; Dementiev, Kärkkäinen, Mehnert
and Sanders, 2008). A position's initial rank is its next eight bytes. Each round pairs that rank with the rank at a
growing offset, then shuffles and sorts the pairs to rank prefixes of twice the length. Positions with a unique rank
are discarded. At the length threshold, equal ranks mean equal substrings, and all occurrences outside the earliest
document are removed. Only equality matters, so pairs are sorted by hash, which distributes them evenly.

Ranking every byte would shuffle over fifty times the corpus size. Two lossless prefilter passes first reduce it to
the *pieces* whose anchors occur in another document, and identical pieces within a shard are ranked only once.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from matchloom.llm import arrays
from matchloom.llm.anchors import find_fragments, salted_shuffle_keys
from matchloom.llm.exchange import (
    CountLookup,
    LookupRequest,
    Shards,
    deal,
    shard_documents,
    edit_documents,
    deduplicate_by_id,
    exchange_lookups,
    with_global_counts,
)
from matchloom.llm.words import leading_bytes
from matchloom.scratch import (
    drop_temporary_table,
    keeps_only_result,
    materialize,
    materialize_with_metrics,
)

# A piece is a document's byte range from ``start`` to ``end``. Null ``data`` marks a confirmed duplicate.
_PIECES_SCHEMA = "doc_id bigint, start bigint, end bigint, home bigint, data binary"
_RANKED_PIECES_SCHEMA = "shard bigint, doc_id bigint, start bigint, ranks binary"
_SPANS_SCHEMA = "doc_id bigint, start bigint, end bigint"
_RESULT_SCHEMA = "doc_id bigint, kept binary, n_bytes bigint, spans array<struct<start bigint, end bigint>>"

# One entry per pass: (anchor length as a fraction of ``min_length``, average fragments per piece).
# Short pieces let the unchanged parts of near-duplicates match exactly; long pieces overlap less.
_PREFILTER_PASSES = [(0.64, 8), (0.8, 64)]
_POSITIONS_PER_SHARD = 1 << 20
_UNIQUE_RANK = 0


def remove_repeated_bytes(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs in a document with a smaller id.

    Returns ``doc_id``, the ``kept`` bytes, the text's ``n_bytes`` in UTF-8, and the maximal removed ``spans`` as
    byte offsets from ``start`` to ``end`` (exclusive). ``kept`` is binary because a span may split a character.

    Duplicates are detected on the original input and never cross document boundaries. Duplicates confined to one
    document are retained, as are null, empty and short texts. Rows with a null id are dropped. Rows are deduplicated
    by id, keeping the text that sorts last. Each text is processed whole, so task memory grows with the longest text.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    shards = shard_documents(docs)
    return edit_documents(
        shards, _find_repeated_spans(shards, min_length), _remove_spans, _RESULT_SCHEMA
    )


@keeps_only_result
def _find_repeated_spans(shards: Shards, min_length: int) -> DataFrame:
    spans, table = [], None
    for anchor_fraction, fragments_per_piece in _PREFILTER_PASSES:
        list_anchors = partial(
            _list_anchors, min_length, int(anchor_fraction * min_length)
        )
        candidates = with_global_counts(
            shards,
            list_anchors,
            partial(_extract_candidate_pieces, min_length, fragments_per_piece),
            _PIECES_SCHEMA,
        )
        previous_table, (table, metrics) = table, materialize_with_metrics(
            candidates, n_bytes="sum(length(data))"
        )
        drop_temporary_table(previous_table)
        spans.append(
            materialize(table.filter("data IS NULL").select("doc_id", "start", "end"))
        )
        pieces = table.filter("data IS NOT NULL").drop("end")
        shards = deal(pieces, "home", metrics["n_bytes"])

    shards = deal(pieces, "home", metrics["n_bytes"], _POSITIONS_PER_SHARD)
    seed_length = min(8, min_length - 1)
    offsets = list(arrays.doubling_steps(seed_length, min_length))
    for round_index in range(len(offsets) - 1):
        build_request = partial(_request_ranks, seed_length, offsets[round_index:])
        reranked = exchange_lookups(
            shards, build_request, _assign_ranks, _store_ranks, _RANKED_PIECES_SCHEMA
        )
        previous_table, (table, round_metrics) = table, materialize_with_metrics(
            reranked, n="count(*)"
        )
        drop_temporary_table(previous_table)
        shards = Shards(table.repartition("shard"), shards.count)
        if not round_metrics["n"]:
            break
    else:
        build_request = partial(_request_first_documents, seed_length, offsets[-1:])
        spans.append(
            exchange_lookups(
                shards,
                build_request,
                _find_first_documents,
                partial(_build_duplicate_spans, min_length),
                _SPANS_SCHEMA,
            )
        )
    return reduce(DataFrame.unionByName, spans)


def _list_anchors(
    min_length: int, anchor_length: int, shard: pa.Table
) -> tuple[np.ndarray, tuple]:
    """Split off pieces that duplicate an earlier document's, and list the remaining anchors once per document."""
    if "text" in shard.column_names:
        docs = deduplicate_by_id(shard)
        shard = pa.table(
            {
                "doc_id": docs["doc_id"],
                "start": np.zeros(len(docs), np.int64),
                "data": docs["text"],
            }
        )
    doc_ids = shard["doc_id"].to_numpy()
    content_ids = shard["data"].combine_chunks().dictionary_encode().indices.to_numpy()
    is_duplicate = doc_ids > _min_by_group(doc_ids, content_ids)[content_ids]
    is_duplicate &= pc.binary_length(shard["data"]).to_numpy() >= min_length
    pieces = shard.filter(~is_duplicate)

    data, bounds = arrays.unpack_binary(pieces["data"])
    prefix_length = min(8, anchor_length)
    fragments = find_fragments(
        leading_bytes(data, prefix_length),
        bounds,
        min_length,
        anchor_length,
        prefix_length,
    )
    doc_hashes = arrays.mix_hash(doc_ids[~is_duplicate])[fragments.rows]
    order, runs, _ = _sort_pairs(np.column_stack((doc_hashes, fragments.anchors)))
    return fragments.anchors[order[runs[:-1]]], (
        pieces,
        fragments,
        shard.filter(is_duplicate),
    )


def _extract_candidate_pieces(
    min_length: int, fragments_per_piece: int, listed: tuple, count_of: CountLookup
) -> pa.Table:
    """Merge consecutive fragments with shared anchors into candidate pieces, and append the confirmed duplicates.

    Piece boundaries are content-defined by the anchors, so duplicate text is split the same way.
    """
    pieces, fragments, duplicates = listed
    counts = count_of(fragments.anchors)
    shared = fragments.take(counts > 1)
    counts = counts[counts > 1]
    ends = shared.starts + shared.n_windows
    is_boundary = (arrays.mix_hash(shared.anchors) % fragments_per_piece == 0) | (
        shared.n_windows > min_length
    )
    is_boundary[1:] |= shared.starts[1:] != ends[:-1]
    runs = arrays.run_bounds(np.cumsum(is_boundary))
    starts = shared.starts[runs[:-1]]
    ends = ends[runs[1:] - 1] + min_length - 1
    rows = shared.rows[runs[:-1]]

    # Similar pieces tend to share their minimum anchor. Co-locating them means their common pairs are shuffled once.
    min_anchor_indices = np.lexsort((shared.anchors, arrays.row_indices(runs)))[
        runs[:-1]
    ]
    data, bounds = arrays.unpack_binary(pieces["data"])
    doc_ids = pieces["doc_id"].to_numpy()[rows]
    shift = (pieces["start"].to_numpy() - bounds[:-1])[rows]
    candidates = {
        "doc_id": doc_ids,
        "start": starts + shift,
        "end": ends + shift,
        "home": salted_shuffle_keys(
            shared.anchors[min_anchor_indices],
            counts[min_anchor_indices],
            doc_ids,
            starts + shift,
        ),
        "data": arrays.extract_slices(data, starts, ends),
    }
    duplicate_ends = (
        duplicates["start"].to_numpy() + pc.binary_length(duplicates["data"]).to_numpy()
    )
    duplicate_spans = pa.table(
        {
            "doc_id": duplicates["doc_id"],
            "start": duplicates["start"],
            "end": duplicate_ends,
        }
    )
    return pa.concat_tables(
        [pa.table(candidates).sort_by("home"), duplicate_spans],
        promote_options="default",
    )


def _pair_ranks(
    seed_length: int, offsets: list[int], pieces: pa.Table
) -> tuple[np.ndarray, ...]:
    """Pair each rank with the rank ``offsets[0]`` positions ahead, keeping only the pairs that later rounds need.

    Returns the pairs, their piece indices, their positions within those pieces, and the number of positions in each
    piece that can be paired.
    """
    offset, *later_offsets = offsets
    if "ranks" in pieces.column_names:
        ranks, bounds = arrays.unpack_binary(pieces["ranks"], np.uint64)
        lengths = np.diff(bounds) - offset
        is_shared = ranks != _UNIQUE_RANK
    else:
        data, bounds = arrays.unpack_binary(pieces["data"])
        ranks = leading_bytes(data, seed_length)
        lengths = np.diff(bounds) - seed_length + 1 - offset
        is_shared = np.ones(len(ranks), bool)

    # A full-length substring can be a duplicate only if all its parts are, so only keep the parts of such substrings.
    substring_starts = arrays.concat_ranges(bounds[:-1], lengths - sum(later_offsets))
    for step in offsets:
        is_shared = is_shared[:-step] & is_shared[step:]
    is_needed = np.zeros(len(ranks), bool)
    is_needed[substring_starts] = is_shared[substring_starts]
    for step in later_offsets:
        is_needed[step:] |= is_needed[:-step]
    positions = np.flatnonzero(is_needed)
    rows = arrays.row_indices(np.searchsorted(positions, bounds))
    return (
        np.column_stack((ranks[positions], ranks[positions + offset])),
        rows,
        positions - bounds[rows],
        lengths,
    )


def _sort_pairs(pairs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the indices that sort the pairs by hash, the bounds of each run of equal pairs, and each run's hash."""
    hashes = arrays.mix_hash(arrays.mix_hash(pairs[:, 0]) + pairs[:, 1])
    order = np.argsort(hashes)
    runs = arrays.run_bounds(*pairs.take(order, axis=0).T)
    if not np.diff(hashes[order[runs[:-1]]]).all():
        # Hash collision: distinct pairs may be interleaved, so break ties on the pair values.
        order = np.lexsort((*pairs.T, hashes))
        runs = arrays.run_bounds(*pairs.take(order, axis=0).T)
    return order, runs, hashes[order[runs[:-1]]]


def _group_pairs(pairs: np.ndarray) -> tuple[LookupRequest, np.ndarray]:
    """Return a lookup request with the sorted distinct pairs and their counts, and each input pair's group index."""
    order, runs, hashes = _sort_pairs(pairs)
    groups = np.empty(len(pairs), np.int64)
    groups[order] = arrays.row_indices(runs)
    return (
        LookupRequest(hashes, pairs.take(order[runs[:-1]], axis=0), np.diff(runs)),
        groups,
    )


def _min_by_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    min_values = np.full(groups.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_values, groups, values)
    return min_values


def _request_ranks(
    seed_length: int, offsets: list[int], pieces: pa.Table
) -> tuple[LookupRequest, tuple]:
    if "home" in pieces.column_names:
        # Similar pieces share rank sequences, which compress better when stored next to each other.
        pieces = pieces.sort_by("home")
    pairs, rows, positions, lengths = _pair_ranks(seed_length, offsets, pieces)
    request, groups = _group_pairs(pairs)
    return request._replace(values=np.minimum(request.values, 2)), (
        pieces,
        groups,
        rows,
        positions,
        lengths,
    )


def _assign_ranks(bucket: int, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Rank each duplicate pair by its bucket and its sort position within it. Unique pairs get ``_UNIQUE_RANK``."""
    _, groups = _group_pairs(pairs.view(np.uint64).reshape(-1, 2))
    is_shared = np.bincount(groups, counts) > 1
    return np.where(is_shared, (bucket << 32) + np.cumsum(is_shared), _UNIQUE_RANK)[
        groups
    ]


def _store_ranks(asked: tuple, new_ranks: np.ndarray) -> pa.Table:
    pieces, groups, rows, positions, lengths = asked
    bounds = arrays.lengths_to_bounds(lengths)
    ranks = np.full(bounds[-1], _UNIQUE_RANK)
    ranks[bounds[rows] + positions] = new_ranks[groups]
    ranked = pieces.select(["shard", "doc_id", "start"]).append_column(
        "ranks", arrays.pack_binary(ranks, bounds)
    )
    return ranked.filter(np.logical_or.reduceat(ranks != _UNIQUE_RANK, bounds[:-1]))


def _request_first_documents(
    seed_length: int, offsets: list[int], pieces: pa.Table
) -> tuple[LookupRequest, tuple]:
    pairs, rows, positions, _ = _pair_ranks(seed_length, offsets, pieces)
    request, groups = _group_pairs(pairs)
    first_documents = _min_by_group(pieces["doc_id"].to_numpy()[rows], groups)
    return request._replace(values=first_documents), (pieces, groups, rows, positions)


def _find_first_documents(_: int, pairs: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    _, groups = _group_pairs(pairs.view(np.uint64).reshape(-1, 2))
    return _min_by_group(doc_ids, groups)[groups]


def _build_duplicate_spans(
    min_length: int, asked: tuple, first_documents: np.ndarray
) -> pa.Table:
    pieces, groups, rows, positions = asked
    doc_ids = pieces["doc_id"].to_numpy()
    piece_starts = pieces["start"].to_numpy()
    is_duplicate = doc_ids[rows] > first_documents[groups]
    rows, starts, ends = arrays.merge_spans(
        rows[is_duplicate],
        positions[is_duplicate],
        positions[is_duplicate] + min_length,
    )
    return pa.table(
        {
            "doc_id": doc_ids[rows],
            "start": starts + piece_starts[rows],
            "end": ends + piece_starts[rows],
        }
    )


def _remove_spans(docs: pa.Table, spans: pa.Table) -> pa.Table:
    data, bounds = arrays.unpack_binary(docs["text"])
    rows, starts, ends, doc_spans = arrays.spans_by_document(docs, spans)
    remaining = arrays.drop_spans(
        data, bounds, bounds[rows] + starts, bounds[rows] + ends
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "kept": remaining,
            "n_bytes": np.diff(bounds),
            "spans": doc_spans,
        }
    )
