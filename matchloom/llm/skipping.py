"""Task-local set similarity join, using the index-level and answer-level skipping of Wang, Qin, Lin, Zhang and Chang,
"Leveraging Set Relations in Exact Set Similarity Join" (2017). ``hosts`` are the ids of the indexed (build-side) sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from matchloom.llm.arrays import lengths_to_bounds, concat_ranges, run_bounds

_UNKNOWN = -1


@dataclass(frozen=True)
class TokenSets:
    """Sets of small integer token ids, each sorted by the same global order, rarest token first.

    Tokens unique to one set come first in that order and are not stored; they are only counted in ``sizes``.
    """

    tokens: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray

    def __getitem__(self, set_id: int) -> np.ndarray:
        return self.tokens[self.bounds[set_id] : self.bounds[set_id + 1]]

    def n_listed(self, set_ids: np.ndarray) -> np.ndarray:
        return self.bounds[set_ids + 1] - self.bounds[set_ids]


def min_similar_size(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum number of tokens a set of each size must share with any similar set."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def min_required_overlap(size_sums: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum overlap two sets need to reach the Jaccard threshold, given the sum of their sizes."""
    return -(
        -size_sums
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


class BlockIndex:
    """Inverted index over the prefixes of the sets in ``hosts``.

    Each token's posting list has one *block* per set size, sorted by the token's position in the set. Starting at
    their first common token, two similar sets must both have enough tokens left to reach the required overlap. Once
    an entry fails this check, all later entries in its block fail too and are skipped.
    """

    def __init__(self, sets: TokenSets, hosts: np.ndarray, threshold: Fraction):
        self._sets, self._threshold = sets, threshold
        prefix_lengths = (
            sets.n_listed(hosts) - min_similar_size(sets.sizes[hosts], threshold) + 1
        )
        token_indices = concat_ranges(sets.bounds[hosts], prefix_lengths)
        set_ids = np.repeat(hosts, prefix_lengths)
        sizes = sets.sizes[set_ids]
        positions = sizes - (sets.bounds[set_ids + 1] - token_indices)
        token_and_size = (sets.tokens[token_indices] << 32) + sizes

        order = np.lexsort((positions, token_and_size))
        block_bounds = run_bounds(token_and_size[order])
        self._owners = set_ids[order]
        self._block_starts = block_bounds[:-1]
        self._block_keys = token_and_size[order[block_bounds[:-1]]]
        self._block_sizes = sizes[order[block_bounds[:-1]]]
        self._entry_keys = (
            np.repeat(np.arange(len(block_bounds) - 1) << 32, np.diff(block_bounds))
            + positions[order]
        )

    def candidates(self, probe_id: int) -> np.ndarray:
        """Return the ids of the indexed sets that pass the size, prefix and position filters."""
        tokens = self._sets[probe_id]
        size = int(self._sets.sizes[probe_id])
        threshold = self._threshold
        min_size = min_similar_size(size, threshold)
        n_remaining = np.arange(len(tokens), min_size - 1, -1)
        max_sizes = (
            n_remaining
            * (threshold.numerator + threshold.denominator)
            // threshold.numerator
            - size
        )
        token_keys = tokens[: len(n_remaining)] << 32
        first = self._block_keys.searchsorted(token_keys + min_size)
        last = self._block_keys.searchsorted(
            token_keys + np.minimum(max_sizes, 2**32 - 1), "right"
        )
        blocks = concat_ranges(first, np.maximum(last - first, 0))

        sizes = self._block_sizes[blocks]
        starts = self._block_starts[blocks]
        max_positions = sizes - min_required_overlap(size + sizes, threshold)
        ends = self._entry_keys.searchsorted((blocks << 32) + max_positions, "right")
        return np.flatnonzero(
            np.bincount(self._owners[concat_ranges(starts, ends - starts)])
        )


class OverlapCalculator:
    """Computes exact overlaps with the indexed sets, reusing those of a similar set (the *pivot*) where possible.

    A probe's overlap with an indexed set is the pivot's overlap, plus matches on the tokens the probe adds, minus
    matches on those it removes. A near-duplicate of the pivot only scans the posting lists of the tokens that differ.
    """

    def __init__(self, sets: TokenSets, hosts: np.ndarray):
        self._sets = sets
        n_tokens = int(sets.tokens.max()) + 1
        tokens = sets.tokens[concat_ranges(sets.bounds[hosts], sets.n_listed(hosts))]
        self._holders = np.repeat(hosts, sets.n_listed(hosts))[np.argsort(tokens)]
        self._lists = lengths_to_bounds(np.bincount(tokens, minlength=n_tokens))
        self._pivot = sets.tokens[:0]
        self._in_pivot = np.zeros(n_tokens, bool)
        self._with_pivot = np.full(len(sets.sizes), _UNKNOWN)

    def of(self, probe_id: int, hosts: np.ndarray) -> np.ndarray:
        tokens = self._sets[probe_id]
        added = tokens[~self._in_pivot[tokens]]
        n_removed = len(self._pivot) - (len(tokens) - len(added))
        if 2 * (len(added) + n_removed) > len(tokens):
            self._adopt(tokens)
            return self._pivot_overlaps(hosts)
        removed = np.setdiff1d(self._pivot, tokens, assume_unique=True)
        return (
            self._pivot_overlaps(hosts)
            + (self._held(added) - self._held(removed))[hosts]
        )

    def _adopt(self, pivot: np.ndarray) -> None:
        self._in_pivot[self._pivot] = False
        self._in_pivot[pivot] = True
        self._pivot = pivot
        self._with_pivot[:] = _UNKNOWN

    def _pivot_overlaps(self, hosts: np.ndarray) -> np.ndarray:
        uncached = hosts[self._with_pivot[hosts] == _UNKNOWN]
        if len(uncached):
            lengths = self._sets.n_listed(uncached)
            is_common = self._in_pivot[
                self._sets.tokens[concat_ranges(self._sets.bounds[uncached], lengths)]
            ]
            self._with_pivot[uncached] = np.add.reduceat(
                is_common, lengths_to_bounds(lengths)[:-1], dtype=np.int64
            )
        return self._with_pivot[hosts]

    def _held(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of the given tokens each indexed set contains."""
        entries = concat_ranges(
            self._lists[tokens], self._lists[tokens + 1] - self._lists[tokens]
        )
        return np.bincount(self._holders[entries], minlength=len(self._sets.sizes))


def find_similar_sets(
    sets: TokenSets,
    hosts: np.ndarray,
    probe_ids: np.ndarray,
    min_match_ids: np.ndarray,
    threshold: Fraction,
) -> Iterator[np.ndarray]:
    """For each probe, yield the ids of similar indexed sets, skipping ids below its entry in ``min_match_ids``.

    Similar probes should be adjacent so that cached overlaps can be reused.
    """
    index = BlockIndex(sets, hosts, threshold)
    overlaps = OverlapCalculator(sets, hosts)
    for probe_id, min_match_id in zip(probe_ids.tolist(), min_match_ids.tolist()):
        matches = index.candidates(probe_id)
        matches = matches[matches >= min_match_id]
        if len(matches):
            matches = matches[
                overlaps.of(probe_id, matches)
                >= min_required_overlap(
                    sets.sizes[probe_id] + sets.sizes[matches], threshold
                )
            ]
        yield matches
