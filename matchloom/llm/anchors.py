"""Winnowing fingerprints (anchors) that find candidate duplicate text windows with no false negatives.

A window's *anchor* is the minimum hash over its n-grams of a fixed, shorter length (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003). Identical windows have identical anchors. Adjacent windows usually share an anchor
too, and such a run of windows is a *fragment*. Counting anchors therefore needs a tenth of the records that
counting windows would.
"""

from typing import NamedTuple

import numpy as np

from matchloom.llm.arrays import combine_hashes, doubling_steps, mix_hash
from matchloom.llm.words import ngram_hashes

# Approximate maximum number of fragments per shuffle key. More frequent anchors are salted.
HOT_KEY_THRESHOLD = 256

# Number of windows hashed per chunk, sized to fit in the CPU cache.
_STRIDE = 1 << 15

# The anchor never changes in repetitive text, so its fragments are split at roughly this interval.
_LONG_FRAGMENT = 1 << 10


class Fragments(NamedTuple):
    """Runs of consecutive windows: the ``n_windows[i]`` windows from position ``starts[i]`` share ``anchors[i]``.

    ``rows[i]`` is the row index of their text. A fragment can contain duplicate windows only if ``echoes[i]`` is true.
    """

    rows: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray
    echoes: np.ndarray

    def take(self, indexer: np.ndarray) -> "Fragments":
        return self._make(column[indexer] for column in self)


def find_fragments(
    hashes: np.ndarray,
    bounds: np.ndarray,
    window: int,
    anchor_length: int,
    hash_span: int = 1,
) -> Fragments:
    """Assign each text window to one fragment. ``hashes[i]`` covers ``hash_span`` units starting at position ``i``."""
    total_windows = max(int(bounds[-1]) - window + 1, 0)
    ngrams_per_window = window - anchor_length + 1
    chunks = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool))]
    for start in range(0, total_windows, _STRIDE):
        end = min(start + _STRIDE, total_windows)
        minima = ngrams = ngram_hashes(
            hashes[start : end + window - hash_span].copy(), anchor_length, hash_span
        )
        for step in doubling_steps(1, ngrams_per_window):
            minima = np.minimum(minima[:-step], minima[step:])

        is_boundary = np.append(True, minima[1:] != minima[:-1])
        is_boundary[
            bounds[np.searchsorted(bounds, start) : np.searchsorted(bounds, end)]
            - start
        ] = True
        sampled_minima = minima[::_LONG_FRAGMENT]
        is_boundary[_LONG_FRAGMENT::_LONG_FRAGMENT] |= (
            sampled_minima[1:] == sampled_minima[:-1]
        )
        boundaries = np.flatnonzero(is_boundary)
        is_repeated_anchor = (ngrams[ngrams_per_window - 1 :] == minima) & ~is_boundary
        chunks.append(
            (
                start + boundaries,
                minima[boundaries],
                np.logical_or.reduceat(is_repeated_anchor, boundaries),
            )
        )

    starts, anchors, has_repeated_anchor = map(np.concatenate, zip(*chunks))
    rows = np.searchsorted(bounds, starts, "right") - 1
    n_windows = (
        np.minimum(np.append(starts, total_windows)[1:], bounds[rows + 1] - window + 1)
        - starts
    )
    return Fragments(rows, starts, n_windows, anchors, has_repeated_anchor).take(
        n_windows > 0
    )


def salted_shuffle_keys(
    anchors: np.ndarray, counts: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return shuffle keys that group occurrences by anchor, salting anchors with counts above ``HOT_KEY_THRESHOLD``."""
    n_salts = ((counts + HOT_KEY_THRESHOLD - 1) // HOT_KEY_THRESHOLD).astype(np.uint64)
    return combine_hashes(
        anchors, mix_hash(combine_hashes(mix_hash(doc_ids), mix_hash(starts))) % n_salts
    ).view(np.int64)
