"""Embedding near-deduplication using sorted random-hyperplane LSH (Charikar, 2002).

Each pass computes an LSH key of concatenated random-hyperplane bits per vector, sorts by it, and compares each vector
with the next few in a sliding window. Similar vectors share long key prefixes, so each pass has a fair chance of
sorting them close together. The verified pairs (links) from all passes are merged into connected components.

Recall depends on comparing all pairs in a *run*: an LSH bucket of vectors that share the first *depth* key bits. When
many vectors point in a similar direction, the prefix becomes a *hot key* and its run is too long for that. Hot-key
vectors (``crowd``) get separate passes, at a depth chosen from their key prefix counts, in which runs of any length
are compared in tiles.

A large cluster of near-duplicates does not fit in a window, so the links within each component are then counted
exactly: by one aggregation for its dense core, and in tiles for its fringe. Identical vectors are deduplicated first.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from matchloom.functions.expressions import exprs
from matchloom.llm.arrays import run_bounds, split_batches
from matchloom.llm.components import merge_stars, label_components
from matchloom.llm.cores import COMPONENT_KEY, count_core_links, vector_cores
from matchloom.llm.exchange import deal
from matchloom.llm.ranking import with_positions
from matchloom.operators.skew import join_lookup
from matchloom.scratch import (
    drop_temporary_table,
    keeps_only_result,
    materialize,
    materialize_with_metrics,
)

_IS_USABLE = (
    "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
)
_KEY_BITS = 64

# Maximum vectors per side of a tile. Medium-sized components use smaller tiles to spread across several tasks.
_TILE_SIZE = 1024
_SMALL_TILE_SIZE = 128

# Each pass shuffles all vectors, so limit how many run at a time.
_PASSES_PER_BATCH = 3

# A run longer than this many windows is treated as a hot key.
_WINDOWS_PER_RUN = 4

_RUN_KEY = f"xxhash64(pass, length, if(depth = 0, 0, shiftrightunsigned(key, {_KEY_BITS} - depth)))"
_STARS_SCHEMA = "id bigint, root bigint"


def passes_for_recall(
    n_vectors: int, threshold: float, window: int, recall: float
) -> int:
    """Return the number of passes needed to compare a pair exactly at the threshold with probability ``recall``.

    The pair must share a key prefix long enough to split uniformly distributed vectors into window-sized runs.
    """
    return _passes_at_depth(math.log2(max(n_vectors / window, 1)), threshold, recall)


def _passes_at_depth(depth: float, threshold: float, recall: float) -> int:
    collision_prob = (1 - math.acos(threshold) / math.pi) ** depth
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
    )


@keeps_only_result
def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.9,
    window: int = 256,
    recall: float = 0.99,
    seed: int = 0,
    count_links: bool = True,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold``, with no false positives.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the connected component) and ``kept`` (true
    for the vector with that id). A pair exactly at the threshold is linked with probability at least ``recall``,
    regardless of the vector distribution. Runtime grows as more vectors point in a similar direction.
    Counting links takes linear time in a dense cluster of near-duplicates, and needs distributed pairwise comparison
    in a sparse one. If ``count_links`` is false, counting is skipped and ``n_links`` is omitted.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked. Vectors of
    different dimensions are not compared. Rows with a null id are dropped. Rows are deduplicated by id, keeping the
    embedding that sorts last.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and window >= 1):
        raise ValueError(
            "threshold must be in (0, 1], recall in (0, 1), and window at least 1"
        )
    hashed_rows = materialize(
        embeddings.select("vec_id", "embedding")
        .filter("vec_id IS NOT NULL")
        .groupBy(*exprs("bigint(vec_id) AS id"))
        .agg(*exprs("max(embedding) AS embedding"))
        .selectExpr(
            "*",
            f"if({_IS_USABLE}, struct(xxhash64(embedding), xxhash64(1, embedding)), NULL) AS digest",
        )
    )
    valid_rows = hashed_rows.filter("digest IS NOT NULL")
    vectors, metrics = materialize_with_metrics(
        valid_rows.join(
            valid_rows.groupBy("digest")
            .agg(*exprs("min(id) AS id", "count(*) AS copies"))
            .drop("digest"),
            "id",
        ),
        n="count(*)",
    )
    id_digests = materialize(hashed_rows.drop("embedding"))
    drop_temporary_table(hashed_rows)
    components = _find_components(
        vectors, metrics["n"], threshold, window, recall, seed
    )

    digest_lookup = (
        vectors.join(components, "id", "left")
        .join(
            _count_links(
                vectors, components if count_links else components.limit(0), threshold
            ),
            "id",
            "left",
        )
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, id) AS root",
        )
    )
    labelled_rows = join_lookup(
        id_digests.filter("digest IS NOT NULL"), digest_lookup, ["digest"]
    )
    invalid_rows = id_digests.filter("digest IS NULL").selectExpr(
        "id", "0L AS n_links", "id AS root"
    )
    groups = invalid_rows.unionByName(
        labelled_rows.select(invalid_rows.columns)
    ).selectExpr("id AS vec_id", "n_links", "root AS component_id", "id = root AS kept")
    return groups if count_links else groups.drop("n_links")


@keeps_only_result
def _find_components(
    vectors: DataFrame,
    n_vectors: int,
    threshold: float,
    window: int,
    recall: float,
    seed: int,
) -> DataFrame:
    """Return the ``component_id`` of each linked vector."""
    # Split the false-negative budget evenly between the main passes and the hot-key passes.
    recall = min((1 + recall) / 2, math.nextafter(1, 0))
    depth = math.ceil(math.log2(max(n_vectors / window, 1)))
    passes = range(passes_for_recall(window << depth, threshold, window, recall))
    pass_results = reduce(
        DataFrame.union,
        [
            _run_passes(vectors, batch, depth, threshold, window, seed)
            for batch in _batch_passes(passes)
        ],
    )
    components = merge_stars(pass_results.filter("root IS NOT NULL"))
    hot_key_ids = pass_results.filter("root IS NULL").select("id")
    if hot_key_ids.isEmpty():
        return components

    components = materialize(components)
    hot_key_vectors = materialize(
        vectors.join(hot_key_ids, "id", "left_semi")
        .join(components, "id", "left")
        .selectExpr("id", "embedding", "copies", "coalesce(component_id, id) AS root")
    )
    trial_passes = range(passes.stop, passes.stop + _PASSES_PER_BATCH)
    depth = _cheapest_depth(hot_key_vectors, trial_passes, threshold, recall, seed)
    if depth is None:
        return components
    passes = range(
        trial_passes.stop,
        trial_passes.stop + _passes_at_depth(depth, threshold, recall),
    )
    stars = [
        _run_hot_key_passes(hot_key_vectors, batch, depth, threshold, seed)
        for batch in _batch_passes(passes)
    ]
    return merge_stars(reduce(DataFrame.union, stars, components.toDF("id", "root")))


def _batch_passes(passes: range) -> list[range]:
    return [
        passes[start : start + _PASSES_PER_BATCH]
        for start in range(0, len(passes), _PASSES_PER_BATCH)
    ]


def _compute_lsh_keys(vectors: DataFrame, passes: range, seed: int) -> DataFrame:
    schema = "id bigint, pass bigint, length bigint, key bigint"
    return vectors.select("id", "embedding").mapInArrow(
        partial(_project, passes, seed), schema
    )


@keeps_only_result
def _run_passes(
    vectors: DataFrame,
    passes: range,
    depth: int,
    threshold: float,
    window: int,
    seed: int,
) -> DataFrame:
    """Run the given passes and return their links as stars, plus a row with a null ``root`` per hot-key vector.

    Only the keys are sorted; the vectors are joined back afterwards.
    """
    keys = materialize(_compute_lsh_keys(vectors, passes, seed))
    ranked_keys = with_positions(
        keys, "pass", "length", "key", "xxhash64(pass, id)", "id"
    )
    # Adjacent blocks overlap, so a run either fits entirely in one block or is detected as a hot key.
    overlap = _WINDOWS_PER_RUN * window
    block_size = max(4 * _TILE_SIZE, overlap)
    blocks_expr = f"sequence(greatest(position - {overlap}, 0) DIV {block_size}, position DIV {block_size})"
    return (
        ranked_keys.join(vectors, "id")
        .selectExpr(
            "id",
            "embedding",
            "pass",
            "length",
            "key",
            "position",
            f"explode({blocks_expr}) AS block",
        )
        .groupBy("pass", "length", "block")
        .applyInArrow(
            lambda block: _compare_neighbours(depth, threshold, window, block),
            _STARS_SCHEMA,
        )
    )


def _cheapest_depth(
    crowd: DataFrame, trial_passes: range, threshold: float, recall: float, seed: int
) -> int | None:
    """Return the depth at which the hot-key passes shuffle the fewest vectors, or None if no components need merging.

    A greater depth gives shorter runs but needs more passes. At depth 0 a single pass compares all pairs.
    """
    keys = _compute_lsh_keys(crowd, trial_passes, seed).join(
        crowd.select("id", "root"), "id"
    )
    members = keys.selectExpr(
        "*", f"explode(sequence(0, {_KEY_BITS}, 4)) AS depth"
    ).selectExpr("*", f"{_RUN_KEY} AS run")
    tile_rows_expr = f"(n_core + n_fringe) * ceil(n_fringe / {_TILE_SIZE}) + n_fringe * ceil(n_core / {_TILE_SIZE})"
    costs = (
        _summarize_runs(members)
        .groupBy("depth")
        .agg(*exprs("sum(n_core + n_fringe)", f"sum({tile_rows_expr})"))
        .collect()
    )
    if not any(n_tile_rows for _, _, n_tile_rows in costs):
        return None
    return min(
        (_passes_at_depth(depth, threshold, recall) * (n + n_tile_rows), depth)
        for depth, n, n_tile_rows in costs
    )[1]


def _summarize_runs(members: DataFrame) -> DataFrame:
    """Return the core and fringe sizes of each run.

    A run's largest component needs no internal comparisons, so it is used as the core if it fills the run or is large
    enough to save work.
    """
    return (
        members.groupBy("depth", "run", "root")
        .count()
        .groupBy("depth", "run")
        .agg(
            *exprs(
                "sum(count) AS n",
                "max(count) AS most",
                "max(struct(count, root)).root AS largest",
            )
        )
        .selectExpr(
            "*", f"if(most = n OR most > {_SMALL_TILE_SIZE}, most, 0) AS n_core"
        )
        .selectExpr("depth", "run", "largest", "n_core", "n - n_core AS n_fringe")
    )


@keeps_only_result
def _run_hot_key_passes(
    crowd: DataFrame, passes: range, depth: int, threshold: float, seed: int
) -> DataFrame:
    """Find the links within each run of the given passes, regardless of run length, and return them as stars."""
    keys = (
        _compute_lsh_keys(crowd, passes, seed)
        .join(crowd.select("id", "root"), "id")
        .selectExpr("*", f"{depth} AS depth")
    )
    members = materialize(keys.selectExpr("id", "root", "depth", f"{_RUN_KEY} AS run"))
    members = join_lookup(
        members,
        _summarize_runs(members).filter("n_fringe > 0"),
        ["depth", "run"],
        "inner",
    )
    members = materialize(
        members.selectExpr("id", "run", "n_core > 0 AND root = largest AS in_core")
    )
    return _build_tiles(crowd, members, "run", _TILE_SIZE).applyInArrow(
        lambda shard: _link_in_tiles(threshold, shard), _STARS_SCHEMA
    )


def _count_links(
    vectors: DataFrame, components: DataFrame, threshold: float
) -> DataFrame:
    """Return each vector's ``n_links`` within its component, excluding its own exact duplicates."""
    large_components = (
        components.groupBy(COMPONENT_KEY).count().filter(f"count > {_SMALL_TILE_SIZE}")
    )
    core_candidates = vectors.join(
        join_lookup(components, large_components, COMPONENT_KEY, "left_semi"), "id"
    )
    cores = (
        core_candidates.limit(0)
        if large_components.isEmpty()
        else vector_cores(core_candidates, threshold)
    )
    members = components.join(
        cores.selectExpr("id", "true AS in_core"), "id", "left"
    ).fillna(False, ["in_core"])
    tiles = _build_tiles(vectors, members, "component_id", _SMALL_TILE_SIZE)
    counts = tiles.applyInArrow(
        lambda shard: _count_in_tiles(threshold, shard), "id bigint, n_links bigint"
    )
    counts = counts.union(count_core_links(cores).drop("root"))
    return counts.groupBy("id").agg(*exprs("sum(n_links) AS n_links"))


def _build_tiles(
    vectors: DataFrame, members: DataFrame, group_col: str, small_tile_size: int
) -> GroupedData:
    """Build tiles grouped by shard. Each group is hashed into parts, and a tile pairs a fringe part with any part."""
    n_parts_expr = f"greatest(ceil({{0}} / {_TILE_SIZE}), least(ceil({{0}} / {small_tile_size}), {_TILE_SIZE // small_tile_size}))".format
    group_sizes, metrics = materialize_with_metrics(
        members.groupBy(group_col)
        .agg(*exprs("count_if(in_core) AS n_core", "count_if(NOT in_core) AS n_fringe"))
        .filter("n_fringe > 0")
        .selectExpr(
            "*",
            f"{n_parts_expr('n_core')} AS core_parts",
            f"{n_parts_expr('n_fringe')} AS fringe_parts",
        ),
        n_seats="sum(n_core * fringe_parts + n_fringe * (fringe_parts + core_parts))",
    )
    tile_rows = (
        vectors.join(join_lookup(members, group_sizes, [group_col], "inner"), "id")
        .selectExpr(
            "*",
            "pmod(xxhash64(id), if(in_core, core_parts, fringe_parts)) + if(in_core, fringe_parts, 0) AS own",
            "explode(sequence(0, fringe_parts + if(in_core, 0, core_parts) - 1)) AS other",
        )
        .selectExpr(
            "id",
            "embedding",
            "copies",
            f"xxhash64({group_col}, least(own, other), greatest(own, other)) AS tile",
            "own <= other AS is_row",
            "own >= other AS is_column",
        )
    )
    return deal(tile_rows, "tile", metrics["n_seats"], _TILE_SIZE // 2).rows.groupBy(
        "shard"
    )


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled losslessly by powers of two so that their squares stay in range."""
    matrix = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_similarities(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return (
        rows
        @ columns.T
        / np.sqrt(np.outer((rows**2).sum(axis=1), (columns**2).sum(axis=1)))
    )


def _project(
    passes: range, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "embedding"):
        lengths = pc.list_value_length(batch["embedding"]).to_numpy()
        for length in np.unique(lengths).tolist():
            same_length_batch = batch.filter(lengths == length)
            matrix = _to_scaled_matrix(same_length_batch["embedding"])
            for pass_id in passes:
                hyperplanes = np.random.default_rng([seed, pass_id]).standard_normal(
                    (length, _KEY_BITS)
                )
                keys = (
                    np.packbits(matrix @ hyperplanes > 0, axis=1)
                    .view(">i8")[:, 0]
                    .astype(np.int64)
                )
                constant_columns = {
                    "pass": np.full(len(keys), pass_id),
                    "length": np.full(len(keys), length),
                }
                yield pa.record_batch(
                    {"id": same_length_batch["id"], **constant_columns, "key": keys}
                )


def _links_to_stars(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Convert links, given as pairs of indices into ``ids``, to ``(id, root)`` stars."""
    ids, nodes = np.unique(ids, return_inverse=True)
    roots = label_components(len(ids), nodes[src], nodes[dst])
    is_linked = np.bincount(roots)[roots] > 1
    return pa.table({"id": ids[is_linked], "root": ids[roots[is_linked]]})


def _compare_neighbours(
    depth: int, threshold: float, window: int, block: pa.Table
) -> pa.Table:
    """Compare each vector with at least the next ``window`` vectors, and the rest of its run unless it is a hot key."""
    block = block.sort_by("position")
    ids = block["id"].to_numpy()
    matrix = _to_scaled_matrix(block["embedding"])
    bounds = run_bounds(block["key"].to_numpy().view(np.uint64) >> (_KEY_BITS - depth))
    run_lengths = np.diff(bounds)
    is_hot_key = np.repeat(run_lengths > _WINDOWS_PER_RUN * window, run_lengths)
    ends = np.maximum(
        np.arange(len(ids)) + window + 1,
        np.where(is_hot_key, 0, np.repeat(bounds[1:], run_lengths)),
    )
    links, step = [], _TILE_SIZE // 4
    for start in range(0, len(matrix), step):
        rows = slice(start, start + step)
        is_similar = (
            _cosine_similarities(matrix[rows], matrix[start : ends[rows].max()])
            >= threshold
        )
        links.append(start + np.argwhere(np.triu(is_similar, 1)))
    hot_key_rows = pa.table(
        {"id": ids[is_hot_key], "root": pa.nulls(is_hot_key.sum(), pa.int64())}
    )
    return pa.concat_tables(
        [_links_to_stars(ids, *np.concatenate(links).T), hot_key_rows]
    )


def _compare_tiles(
    threshold: float, shard: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tile with its row indices, column indices and a boolean matrix of the linked pairs."""
    shard = shard.sort_by([("tile", "ascending"), ("id", "ascending")])
    for start, end in pairwise(run_bounds(shard["tile"].to_numpy()).tolist()):
        tile = shard[start:end]
        matrix = _to_scaled_matrix(tile["embedding"])
        rows, columns = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("is_row", "is_column")
        )
        is_similar = _cosine_similarities(matrix[rows], matrix[columns]) >= threshold
        yield tile, rows, columns, (
            np.triu(is_similar, 1) if np.array_equal(rows, columns) else is_similar
        )


def _link_in_tiles(threshold: float, shard: pa.Table) -> pa.Table:
    stars = []
    for tile, rows, columns, is_similar in _compare_tiles(threshold, shard):
        src, dst = np.nonzero(is_similar)
        stars.append(_links_to_stars(tile["id"].to_numpy(), rows[src], columns[dst]))
    return pa.concat_tables(stars)


def _count_in_tiles(threshold: float, shard: pa.Table) -> pa.Table:
    counts = []
    for tile, rows, columns, is_similar in _compare_tiles(threshold, shard):
        copies = tile["copies"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        n_links[rows] += is_similar @ copies[columns]
        n_links[columns] += copies[rows] @ is_similar
        counts.append(pa.table({"id": tile["id"], "n_links": n_links}))
    return pa.concat_tables(counts)
