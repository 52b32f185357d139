"""Forward-filtering backward-sampling over subword lattices (Kudo, "Subword Regularization", 2018).

Processing is vectorized across all chunks in a batch, with one array operation per byte of the longest chunk.
"""

from itertools import pairwise

import numpy as np

from matchloom.llm.arrays import lengths_to_bounds, mix_hash, concat_ranges, run_bounds
from matchloom.llm.vocabulary import NO_PIECE, Vocabulary


def is_utf8_char_start(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


class Lattice:
    """All segmentations of a batch of chunks into pieces, each weighted by its probability to the power ``alpha``.

    An *edge* is a piece at a given position. Edges are grouped by their end byte, longest first.
    """

    def __init__(
        self, vocabulary: Vocabulary, data: np.ndarray, bounds: np.ndarray, alpha: float
    ):
        self._bounds = bounds
        offsets = concat_ranges(np.zeros_like(bounds[1:]), np.diff(bounds))
        matches = _matches(vocabulary, data, offsets)
        # A node is a byte where edges end. Numbering nodes by offset makes each forward step a contiguous range.
        in_degree = np.bincount(np.concatenate([ends for _, ends, _ in matches]))
        by_offset = np.flatnonzero(in_degree)
        offset_dtype = np.min_scalar_type(offsets.max(initial=0))
        by_offset = by_offset[
            np.argsort(offsets[by_offset].astype(offset_dtype), kind="stable")
        ]
        self._node_of = np.empty(len(data), np.int32)
        self._node_of[by_offset] = np.arange(len(by_offset))
        self._origin = len(by_offset)

        self._first_edges = lengths_to_bounds(in_degree[by_offset])
        self._pieces, self._sources = np.empty((2, self._first_edges[-1]), np.int32)
        next_free_edge = self._first_edges[:-1].copy()
        for length, ends, pieces in reversed(matches):
            nodes = self._node_of[ends]
            edges = next_free_edge[nodes]
            next_free_edge[nodes] += 1
            self._pieces[edges] = pieces
            self._sources[edges] = np.where(
                offsets[ends] < length, self._origin, self._node_of[ends - length]
            )
        self._chances = self._filter_forward(
            alpha * vocabulary.log_probs[self._pieces], run_bounds(offsets[by_offset])
        )

    def sample(
        self, chunk_indices: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path backward from the end of each given chunk. Return the piece ids and their bounds."""
        active = np.arange(len(chunk_indices))
        nodes = self._node_of[self._bounds[1:] - 1][chunk_indices]
        # Allocate one slot per byte of each chunk, and fill the slots from the end.
        buffer_bounds = lengths_to_bounds(np.diff(self._bounds)[chunk_indices])
        piece_buffer = np.empty(buffer_bounds[-1], np.int32)
        ends = buffer_bounds[1:]
        step = 0
        n_pieces = np.zeros(len(chunk_indices), np.int64)
        while len(active):
            uniforms = (mix_hash(seeds[active] + step) >> 11) * 2.0**-53
            edges = self._first_edges[nodes]
            pending = np.flatnonzero(uniforms >= self._chances[edges])
            while len(pending):
                uniforms[pending] -= self._chances[edges[pending]]
                edges[pending] += 1
                pending = pending[uniforms[pending] >= self._chances[edges[pending]]]
            step += 1
            piece_buffer[ends[active] - step] = self._pieces[edges]
            n_pieces[active] = step
            nodes = self._sources[edges]
            unfinished = np.flatnonzero(nodes != self._origin)
            active = active[unfinished]
            nodes = nodes[unfinished]
        return piece_buffer[
            concat_ranges(ends - n_pieces, n_pieces)
        ], lengths_to_bounds(n_pieces)

    def _filter_forward(
        self, weights: np.ndarray, step_bounds: np.ndarray
    ) -> np.ndarray:
        """Run the forward pass on log weights. Return each edge's probability given the path visits its end node."""
        forward = np.zeros(self._origin + 1)
        for start, stop in pairwise(step_bounds.tolist()):
            bounds = self._first_edges[start : stop + 1]
            edges = slice(bounds[0], bounds[-1])
            group_starts = bounds[:-1] - bounds[0]
            in_degree = np.diff(bounds)
            scores = forward[self._sources[edges]] + weights[edges]
            max_scores = np.maximum.reduceat(scores, group_starts)
            exp_scores = np.exp(scores - np.repeat(max_scores, in_degree))
            totals = np.add.reduceat(exp_scores, group_starts)
            forward[start:stop] = max_scores + np.log(totals)
            weights[edges] = exp_scores / np.repeat(totals, in_degree)
        # Each node's last edge absorbs any probability mass lost to rounding.
        weights[self._first_edges[1:] - 1] = np.inf
        return weights


def _matches(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Return end positions and ids of matching pieces by increasing length. Unknown characters use byte fallback."""
    matches = []
    is_covered = np.zeros(len(data), bool)
    char_indices = np.cumsum(is_utf8_char_start(data))
    has_next = np.append(offsets[1:] > 0, False)
    ends = np.arange(len(data))
    nodes = np.zeros(len(data), np.int32)
    while len(ends):
        transition_keys = 256 * nodes + data[ends]
        positions = vocabulary.steps.searchsorted(transition_keys).astype(np.int32)
        found = np.flatnonzero(
            vocabulary.steps.take(positions, mode="clip") == transition_keys
        )
        ends = ends[found]
        nodes = positions[found] + 1
        length = len(matches) + 1
        terminal = np.flatnonzero(vocabulary.piece_at[nodes] != NO_PIECE)
        matches.append((length, ends[terminal], vocabulary.piece_at[nodes[terminal]]))
        single_char_ends = ends[terminal][
            char_indices[ends[terminal]] == char_indices[ends[terminal] - length + 1]
        ]
        is_covered[single_char_ends[:, None] - np.arange(length)] = True
        ends, nodes = ends[has_next[ends]] + 1, nodes[has_next[ends]]
    unknown = np.flatnonzero(~is_covered)
    return [(1, unknown, vocabulary.byte_pieces[data[unknown]]), *matches]
