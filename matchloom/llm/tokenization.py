"""SentencePiece encoding with reproducible subword sampling, and lossless decoding.

A piece cannot span two bytes that are never adjacent in the vocabulary, so a text's lattice splits at those
positions into independent *chunks*, usually words. Forward filtering runs once per distinct chunk in a batch, and
each occurrence samples its own path from that lattice.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from matchloom.llm.arrays import (
    lengths_to_bounds,
    mix_hash,
    pack_binary,
    split_batches,
    unpack_binary,
)
from matchloom.llm.lattice import Lattice, is_utf8_char_start
from matchloom.llm.vocabulary import Vocabulary


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    alpha: float = 0.5,
    seed: int = 0,
    key: str | Column = "doc_id",
    verify: bool = False,
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, sampling segmentations in proportion to ``probability ** alpha``.

    A large ``alpha`` gives the most likely segmentation, and 0 samples uniformly. Sampling depends only on the text,
    the ``seed`` and the row's ``key``, which may be null; duplicate rows get the same ids. Texts are not normalised,
    and special token names are treated as plain text. Empty text gives an empty array and null text gives null. Other
    columns are passed through, except an existing ``token_ids``. Task memory grows with the longest text.

    With ``verify``, the ids are decoded in the same task, and ``lossless`` reports whether the text round-trips.
    """
    new_fields = StructType.fromDDL(
        "token_ids array<int>" + ", lossless boolean" * verify
    )
    passthrough = _pack_columns(docs.drop("text", *new_fields.names))
    packed = docs.select("text", xxhash64(lit(seed), key).alias("key"), passthrough)
    schema = StructType([packed.schema["others"], *new_fields])
    return packed.mapInArrow(
        partial(_encode_batches, vocabulary, alpha, verify), schema
    ).select("others.*", *new_fields.names)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` back to the original ``text``, replacing any existing ``text`` column.

    A null array gives null text. Special, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    packed = encoded.select(
        "token_ids", _pack_columns(encoded.drop("text", "token_ids"))
    )
    schema = StructType([*packed.schema, StructField("text", StringType())])
    return packed.mapInArrow(partial(_decode_batches, vocabulary), schema).select(
        "others.*", "token_ids", "text"
    )


def _pack_columns(df: DataFrame) -> Column:
    """Pack all columns into one struct so their names cannot collide with internal columns."""
    return struct(*(col(f"`{name.replace('`', '``')}`") for name in df.columns)).alias(
        "others"
    )


def _encode_batches(
    vocabulary: Vocabulary,
    alpha: float,
    verify: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        ids = _sample_ids(vocabulary, alpha, batch["text"], batch["key"].to_numpy())
        columns = {"others": batch["others"], "token_ids": ids}
        if verify:
            columns["lossless"] = pc.fill_null(
                pc.equal(_decode_ids(vocabulary, ids), batch["text"]), True
            )
        yield pa.record_batch(columns)


def _decode_batches(
    vocabulary: Vocabulary, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "token_ids"):
        yield batch.append_column("text", _decode_ids(vocabulary, batch["token_ids"]))


def _sample_ids(
    vocabulary: Vocabulary, alpha: float, texts: pa.Array, keys: np.ndarray
) -> pa.Array:
    data, bounds = unpack_binary(texts)
    if vocabulary.adds_space:
        is_nonempty = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][is_nonempty], ord(" "))
        bounds = bounds + lengths_to_bounds(is_nonempty)
    chunk_bounds = _chunk_bounds(vocabulary, data, bounds)
    chunks = pack_binary(data, chunk_bounds).dictionary_encode()
    # Seed each chunk from its row key and its offset in the text, so results do not depend on batching.
    first_chunks = np.searchsorted(chunk_bounds, bounds)
    row_seeds = mix_hash(keys) - bounds[:-1].astype(np.uint64)
    seeds = mix_hash(
        np.repeat(row_seeds, np.diff(first_chunks))
        + chunk_bounds[:-1].astype(np.uint64)
    )

    lattice = Lattice(vocabulary, *unpack_binary(chunks.dictionary), alpha)
    pieces, piece_bounds = lattice.sample(chunks.indices.to_numpy(), seeds)
    return pa.ListArray.from_arrays(
        piece_bounds[first_chunks], pieces, mask=texts.is_null()
    )


def _chunk_bounds(
    vocabulary: Vocabulary, data: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    is_boundary = np.append(is_utf8_char_start(data), True)
    is_boundary[1:-1] &= ~vocabulary.adjacent.ravel().take(
        data[:-1] * np.uint16(256) + data[1:]
    )
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


def _decode_ids(vocabulary: Vocabulary, token_ids: pa.Array) -> pa.Array:
    piece_bytes = pack_binary(
        vocabulary.spellings, np.append(vocabulary.bounds, vocabulary.bounds[-1])
    )
    empty_id = len(piece_bytes) - 1
    ids = pc.fill_null(token_ids.flatten(), empty_id).to_numpy()
    data, bounds = unpack_binary(
        piece_bytes.take(np.where((ids >= 0) & (ids < empty_id), ids, empty_id))
    )
    raw_texts = pack_binary(
        data,
        bounds[
            lengths_to_bounds(
                pc.fill_null(pc.list_value_length(token_ids), 0).to_numpy()
            )
        ],
    ).to_pylist()
    texts = [
        text.removeprefix(b" " * vocabulary.adds_space).decode(errors="replace")
        for text in raw_texts
    ]
    return pa.array(
        texts, pa.string(), mask=token_ids.is_null().to_numpy(zero_copy_only=False)
    )
