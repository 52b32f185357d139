"""Fit the block labeller on a bounded sample of pages and apply it to the full dataset."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import compress, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, octet_length

from matchloom.llm.arrays import lengths_to_bounds, row_indices, split_batches
from matchloom.llm.extraction import network
from matchloom.llm.extraction.blocks import (
    HAS_MAIN,
    MARKED_ARTICLE,
    MARKED_MAIN,
    PATH_BITS,
    Block,
    split_blocks,
)
from matchloom.llm.extraction.layouts import generate_page
from matchloom.llm.words import split_words

_VALID_HTML_EXPR = "make_valid_utf8(html) AS html"
_WORD_BUCKETS = 32
_BLOCKS_PER_EXAMPLE = 48

# Input scale of a path's role flags relative to its hashed bits, which are noisy.
_ROLE_GAIN = 4


def fit_labeller(
    pages: DataFrame,
    max_pages: int = 200,
    max_page_bytes: int = 200_000,
    n_layouts: int = 2400,
    seed: int = 0,
) -> network.Weights:
    """Train the network on up to ``max_pages`` pages of at most ``max_page_bytes`` each, sampled by hash.

    No manual labels are needed. Pages that explicitly mark their article are labelled from their markup, and their
    paragraphs also fill ``n_layouts`` synthetic pages. If there are no such pages, the synthetic ones use random words.
    """
    eligible = pages.filter(octet_length("html") <= max_page_bytes).selectExpr(
        "xxhash64(html) AS lot", _VALID_HTML_EXPR
    )
    sampled_hashes = eligible.select("lot").distinct().orderBy("lot").limit(max_pages)
    sample = (
        eligible.join(broadcast(sampled_hashes), "lot")
        .dropDuplicates(["lot"])
        .toArrow()
        .sort_by("lot")
    )

    examples, paragraphs = [], []
    for blocks in map(split_blocks, sample["html"].to_pylist()):
        labels = [bool(block.path & MARKED_MAIN) for block in blocks]
        if any(labels) and all(
            block.path & MARKED_ARTICLE for block in compress(blocks, labels)
        ):
            paragraphs += [block.text for block in compress(blocks, labels)]
            chunk_bounds = range(
                0, len(blocks) + _BLOCKS_PER_EXAMPLE, _BLOCKS_PER_EXAMPLE
            )
            examples += [
                (blocks[start:end], labels[start:end])
                for start, end in pairwise(chunk_bounds)
            ]
    rng = Random(seed)
    examples = rng.sample(examples, min(len(examples), max_pages))
    examples += [generate_page(paragraphs, rng) for _ in range(n_layouts)]
    sequences, labels = zip(*examples)
    return network.train(
        *block_features(sequences), np.concatenate(labels).astype(np.float32), seed
    )


def extract_main_text(
    pages: DataFrame, labeller: network.Weights | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, the ``text`` of the blocks labelled as the article, and its ``n_chars``.

    The whole page is parsed, and the network labels each block with all the others as context. Within a block, HTML
    entities are decoded and whitespace is collapsed to one space; blocks are joined with a newline. A null or empty
    page, or one without an article, yields empty text. Every row is processed, including duplicates and rows with a
    null id. If no ``labeller`` is given, one is fitted on ``pages``.
    """
    extract = partial(_extract_batches, labeller or fit_labeller(pages))
    input_df = pages.selectExpr("bigint(page_id) AS page_id", "url", _VALID_HTML_EXPR)
    texts = input_df.mapInArrow(extract, "page_id bigint, url string, text string")
    return texts.selectExpr("*", "bigint(length(text)) AS n_chars")


def block_features(pages: Iterable[list[Block]]) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per block (tag path, hashed words, length, link density) and each page's row bounds."""
    blocks = [block for page in pages for block in page]
    packed = b"".join(block.path.to_bytes(PATH_BITS // 8, "little") for block in blocks)
    paths = np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little").reshape(
        -1, PATH_BITS
    )
    paths[:, : HAS_MAIN.bit_length()] *= _ROLE_GAIN

    words = split_words(
        pc.ascii_lower(pa.array([block.text for block in blocks], pa.string()))
    )
    flat_indices = row_indices(words.bounds) * _WORD_BUCKETS + (
        words.hashes() % _WORD_BUCKETS
    ).astype(np.int64)
    counts = np.bincount(flat_indices, minlength=len(blocks) * _WORD_BUCKETS).reshape(
        -1, _WORD_BUCKETS
    )
    n_words = np.diff(words.bounds)
    link_densities = np.array([block.link_share for block in blocks])
    columns = (
        paths,
        counts / (n_words[:, None] + 1),
        np.log1p(n_words) - 2.5,
        2 * link_densities,
        np.ones(len(blocks)),
    )
    return np.column_stack(
        [column.astype(np.float32) for column in columns]
    ), lengths_to_bounds([len(page) for page in pages])


def _extract_batches(
    labeller: network.Weights, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html"):
        pages = [split_blocks(html) for html in batch["html"].to_pylist()]
        features, bounds = block_features(pages)
        predictions = np.split(
            network.predict_logits(labeller, features, bounds) > 0, bounds[1:-1]
        )
        texts = [
            "\n".join(block.text for block in compress(*labelled))
            for labelled in zip(pages, predictions)
        ]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
