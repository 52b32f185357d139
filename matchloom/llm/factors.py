"""Relative Lempel-Ziv parsing of passages against one reference block (Kuruppu, Puglisi and Zobel, 2010)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchloom.llm.arrays import (
    lengths_to_bounds,
    merge_spans,
    concat_ranges,
    row_indices,
)


class ReferenceBlock:
    """The concatenated words of distinct passages, indexed by a suffix array.

    Suffixes are sorted by at least their first ``depth`` words, which limits the length of a factor. ``has_duplicate``
    flags passages that occur more than once in the corpus, so each of their suffixes matches to the passage's end.
    """

    def __init__(self, passages: pa.Array, has_duplicate: np.ndarray, depth: int):
        tokenized = pc.ascii_split_whitespace(passages)
        words = tokenized.flatten().dictionary_encode()
        lengths = pc.list_value_length(tokenized).to_numpy()
        # End each passage with a unique separator so that matches cannot cross passage boundaries.
        separators = len(words.dictionary) + np.arange(len(passages))
        ranks = np.insert(words.indices.to_numpy(), np.cumsum(lengths), separators)
        self.bounds = lengths_to_bounds(lengths + 1)
        self.passage_of = row_indices(self.bounds)
        self._has_twin = has_duplicate

        # Prefix doubling: suffixes with equal ``_ranks[level]`` share their first ``2 ** level`` words.
        self._ranks = [ranks]
        for level in range((depth - 1).bit_length()):
            rank_pairs = (ranks.astype(np.int64) << 32) + np.roll(ranks, -(1 << level))
            ranks = np.unique(rank_pairs, return_inverse=True)[1].astype(np.int32)
            self._ranks.append(ranks)
        self._suffixes = np.argsort(ranks)
        self._places = np.empty_like(self._suffixes)
        self._places[self._suffixes] = np.arange(len(ranks))

    def words_left(self, positions: np.ndarray) -> np.ndarray:
        return self.bounds[self.passage_of[positions] + 1] - 1 - positions

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the word length of each position's longest match elsewhere, using its suffix array neighbours."""
        n_suffixes = len(self._suffixes)
        neighbours = self._suffixes[
            (self._places[positions] + [[-1], [1]]) % n_suffixes
        ]
        lengths = np.zeros_like(neighbours)
        for level, ranks in reversed(list(enumerate(self._ranks))):
            lengths += (ranks[positions + lengths] == ranks[neighbours + lengths]) * (
                1 << level
            )
        duplicate_match_lengths = self._has_twin[
            self.passage_of[positions]
        ] * self.words_left(positions)
        return np.maximum(lengths.max(axis=0), duplicate_match_lengths)


def greedy_factors(block: ReferenceBlock, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the factor starts and lengths of all passages, parsing each until fewer than ``window`` words remain.

    A factor is the longest match elsewhere in the block, or a single unmatched word, reported with length 0.
    """
    starts, lengths = [], []
    cursors = block.bounds[:-1]
    while len(cursors):
        starts.append(cursors)
        lengths.append(block.longest_match(cursors))
        cursors = cursors + np.maximum(lengths[-1], 1)
        cursors = cursors[block.words_left(cursors) >= window]
    return np.concatenate(starts), np.concatenate(lengths)


def duplicate_spans(block: ReferenceBlock, window: int) -> tuple[np.ndarray, ...]:
    """Return the passage, start and end of each maximal span of words covered by windows that also occur elsewhere.

    Any factor of at least ``window`` words is a duplicate span. The greedy parse may split a repeated window, though,
    so windows that start inside a factor and cross its boundary are checked individually.
    """
    starts, lengths = greedy_factors(block, window)
    n_crossing = np.clip(lengths - 1, 0, window - 1)
    crossing_starts = concat_ranges(starts + lengths - n_crossing, n_crossing)
    crossing_starts = crossing_starts[block.words_left(crossing_starts) >= window]
    starts = np.append(starts, crossing_starts)
    lengths = np.append(lengths, block.longest_match(crossing_starts))

    starts = starts[lengths >= window]
    lengths = lengths[lengths >= window]
    passage_indices = block.passage_of[starts]
    starts = starts - block.bounds[passage_indices]
    return merge_spans(passage_indices, starts, starts + lengths)
