"""Vectorized word splitting and hashing over batches of texts."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import translate

from matchloom.llm.arrays import (
    Strings,
    lengths_to_bounds,
    combine_hashes,
    doubling_steps,
    mix_hash,
    concat_ranges,
    unpack_binary,
)

# SQL regex literal that matches a word: a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"

# Byte class lookup tables for ``split_words``. Class 0 is a separator, and a change of class starts a new word.
WHITESPACE_BYTE_CLASSES = bytes(not bytes([byte]).isspace() for byte in range(256))
PUNCTUATION_BYTE_CLASSES = bytes(
    WHITESPACE_BYTE_CLASSES[byte] * (1 if byte > 127 or bytes([byte]).isalnum() else 2)
    for byte in range(256)
)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``. Text offsets are in ``bounds`` (words) and ``byte_bounds`` (bytes)."""

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        packed = leading_bytes(self.data)
        lengths = self.ends - self.starts
        hashes = combine_hashes(
            lengths.astype(np.uint64),
            packed[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
        )
        long_words = np.flatnonzero(lengths > 8)
        n_chunks = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, n_chunks)
        offsets = 8 * concat_ranges(np.ones_like(long_words), n_chunks)
        chunks = (
            packed[self.starts[word_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix_hash(chunks + mix_hash(offsets)), lengths_to_bounds(n_chunks)[:-1]
        )
        return mix_hash(hashes)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def split_words(texts: Strings, byte_classes: bytes = WHITESPACE_BYTE_CLASSES) -> Words:
    """Split each text into words. Null texts produce no words."""
    data, byte_bounds = unpack_binary(texts)
    class_ids = np.frombuffer(data.tobytes().translate(byte_classes), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[byte_bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(class_ids[boundaries[:-1]])
    starts = boundaries[word_runs]
    return Words(
        data,
        byte_bounds,
        starts,
        boundaries[word_runs + 1],
        np.searchsorted(starts, byte_bounds),
    )


def leading_bytes(data: np.ndarray, n_bytes: int = 8) -> np.ndarray:
    """Pack the ``n_bytes`` bytes (at most eight) starting at each position into one integer."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    packed = np.ndarray(len(data), "<u8", padded, strides=(1,))
    return packed if n_bytes == 8 else packed & _LOW_BYTE_MASKS[n_bytes]


def ngram_hashes(hashes: np.ndarray, length: int, prefix_length: int = 1) -> np.ndarray:
    """Hash the n-gram of ``length`` units at each position, given the hash of its first ``prefix_length`` units."""
    for step in doubling_steps(prefix_length, length):
        hashes = combine_hashes(hashes[:-step], hashes[step:])
    return hashes
