"""Corpus-wide aggregation over keys too numerous to store one per Spark row, such as all shingles.

Rows are hash-partitioned into *shards* of bounded size. Each shard pre-aggregates its keys, and Spark shuffles them
as packed arrays to *buckets*, each of which owns a range of key hashes. A bucket computes the final aggregate and
sends every shard the results for its keys. A hot key is therefore shuffled once per shard, however often it occurs.

With very many shards, each shard-to-bucket message (a *parcel*) would hold only a few keys. Messages are then routed
through a square grid of *relays*, which reduces the fan-out to the square root of the shard count.

Each shard is read twice: once to build its request and once to apply the responses. A request lists the shard's
distinct keys in sorted order, so both passes agree, even when a task is retried.
"""

import math
from collections.abc import Callable
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from matchloom.llm.arrays import mix_hash, pack_binary, run_bounds, unpack_binary
from matchloom.operators.skew import get_slice_width

# Average text size per shard. A shard's temporary arrays take up to thirty times as much memory.
SHARD_BYTES = 4 << 20

# Relays shuffle every key twice, which only pays off above this multiple of the slice width (65,536 shards by default).
_DIRECT_SHARDS_PER_ROW = 4

_REQUEST_SCHEMA = "shard bigint, bucket bigint, keys binary, values binary"
_RESPONSE_SCHEMA = "shard bigint, bucket bigint, values binary"

Context = TypeVar("Context")
CountLookup = Callable[[np.ndarray], np.ndarray]


class Shards(NamedTuple):
    """Rows with a ``shard`` column ranging from 0 to ``count - 1``."""

    rows: DataFrame
    count: int


class LookupRequest(NamedTuple):
    """A shard's distinct ``keys`` in ascending order of their ``hashes``, each with a 64-bit integer value.

    Each key is a row of 32-bit or 64-bit integers.
    """

    hashes: np.ndarray
    keys: np.ndarray
    values: np.ndarray


def deal(
    df: DataFrame, key_expr: str, total_size: int | None, per_shard: int = SHARD_BYTES
) -> Shards:
    """Hash-partition rows by a SQL expression into ``total_size / per_shard`` shards, with at least one per core."""
    n_shards = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil((total_size or 0) / per_shard),
    )
    return Shards(_with_shard(df, key_expr, n_shards).repartition("shard"), n_shards)


def shard_documents(docs: DataFrame) -> Shards:
    """Shard the ``doc_id`` and ``text`` columns by id, dropping documents with a null id."""
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    ).filter("doc_id IS NOT NULL")
    return deal(
        texts, "doc_id", texts.selectExpr("sum(octet_length(text) + 64L)").first()[0]
    )


def deduplicate_by_id(shard: pa.Table) -> pa.Table:
    """Return one row per ``doc_id``, sorted by id. If an id has several texts, keep the one that sorts last."""
    order = pc.sort_indices(
        shard, [("doc_id", "ascending"), ("text", "descending")]
    ).to_numpy()
    return shard.take(order[run_bounds(shard["doc_id"].to_numpy()[order])[:-1]])


def edit_documents(
    docs: Shards,
    edits: DataFrame,
    apply_edits: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``apply_edits`` with each deduplicated shard and the rows of ``edits`` assigned to it by ``doc_id``."""
    edits = _with_shard(edits, "doc_id", docs.count)
    cogrouped = docs.rows.groupBy("shard").cogroup(edits.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda shard, shard_edits: apply_edits(deduplicate_by_id(shard), shard_edits),
        schema,
    )


def exchange_lookups(
    shards: Shards,
    build_request: Callable[[pa.Table], tuple[LookupRequest, Context]],
    aggregate: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
    finalize: Callable[[Context, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Build a lookup request for each shard, aggregate by bucket, and apply ``finalize`` to each shard's results.

    ``aggregate`` receives a bucket id, the raw bytes of the keys sent to that bucket, and their values. It returns
    a 64-bit integer for each key, which must not depend on the input order.
    """

    def handle_requests(parcels: pa.Table) -> pa.Table:
        values, bounds = unpack_binary(parcels["values"], np.int64)
        answers = aggregate(
            parcels["bucket"][0].as_py(), unpack_binary(parcels["keys"])[0], values
        )
        return parcels.select(["shard", "bucket"]).append_column(
            "values", pack_binary(answers.astype(np.int64), bounds)
        )

    def route_to_buckets(parcels: DataFrame) -> DataFrame:
        return parcels.groupBy("bucket").applyInArrow(handle_requests, _RESPONSE_SCHEMA)

    if shards.count <= _DIRECT_SHARDS_PER_ROW * get_slice_width(shards.rows):
        return _send_requests(
            shards.rows, shards.count, build_request, route_to_buckets, finalize, schema
        )
    grid_width = math.isqrt(shards.count) + 1

    def build_relay_request(shard: pa.Table) -> tuple[LookupRequest, Context]:
        request, context = build_request(shard)
        prefixed_keys = np.column_stack(
            ((request.hashes >> 32).astype(np.uint32), request.keys.view(np.uint32))
        )
        return request._replace(keys=prefixed_keys), context

    def route_via_relays(parcels: DataFrame) -> DataFrame:
        relayed = parcels.withColumns(
            {
                "origin": parcels.shard,
                "shard": expr(f"shard DIV {grid_width} * {grid_width} + bucket"),
            }
        )
        return _send_requests(
            relayed.repartition("shard"),
            shards.count,
            _relay_requests,
            route_to_buckets,
            _relay_responses,
            _RESPONSE_SCHEMA,
        )

    return _send_requests(
        shards.rows, grid_width, build_relay_request, route_via_relays, finalize, schema
    )


def with_global_counts(
    shards: Shards,
    extract_keys: Callable[[pa.Table], tuple[np.ndarray, Context]],
    finalize: Callable[[Context, CountLookup], pa.Table],
    schema: str,
    exact: bool = False,
) -> DataFrame:
    """Count 64-bit keys across all shards, then call ``finalize`` per shard with a lookup for its keys' counts.

    Unless ``exact`` is set, a key is identified by its bucket and only 32 more bits. About one key in 5,000 collides
    with another, and both get the sum of their counts. Counts are thus never too low, and are the same in every shard.
    """
    key_dtype = np.uint64 if exact else np.uint32

    def build_request(shard: pa.Table) -> tuple[LookupRequest, tuple]:
        keys, context = extract_keys(shard)
        hashes, counts = np.unique(mix_hash(keys), return_counts=True)
        return LookupRequest(hashes, hashes.astype(key_dtype)[:, None], counts), (
            hashes,
            context,
        )

    def sum_counts(_: int, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        group_ids = np.unique(keys.view(key_dtype), return_inverse=True)[1]
        return np.bincount(group_ids, counts)[group_ids]

    def finalize_with_counts(asked: tuple, global_counts: np.ndarray) -> pa.Table:
        hashes, context = asked

        def get_counts(keys: np.ndarray) -> np.ndarray:
            query_hashes, inverse = np.unique(mix_hash(keys), return_inverse=True)
            return global_counts[np.searchsorted(hashes, query_hashes)][inverse]

        return finalize(context, get_counts)

    return exchange_lookups(
        shards, build_request, sum_counts, finalize_with_counts, schema
    )


def _send_requests(
    df: DataFrame,
    n_buckets: int,
    build_request: Callable,
    route: Callable,
    finalize: Callable,
    schema: str,
) -> DataFrame:
    """Split each shard's request into one message per bucket, then ``finalize`` with the responses from ``route``."""

    def partition_request(shard: pa.Table) -> pa.Table:
        request, _ = build_request(shard)
        buckets = ((request.hashes >> 32) * n_buckets >> 32).astype(np.int64)
        bounds = run_bounds(buckets)
        return pa.table(
            {
                "shard": pa.repeat(shard["shard"][0], len(bounds) - 1),
                "bucket": buckets[bounds[:-1]],
                "keys": pack_binary(request.keys, bounds),
                "values": pack_binary(request.values.astype(np.int64), bounds),
            }
        )

    def apply_responses(shard: pa.Table, responses: pa.Table) -> pa.Table:
        return finalize(
            build_request(shard)[1],
            unpack_binary(responses.sort_by("bucket")["values"], np.int64)[0],
        )

    responses = route(
        df.groupBy("shard").applyInArrow(partition_request, _REQUEST_SCHEMA)
    )
    return (
        df.groupBy("shard")
        .cogroup(responses.groupBy("shard"))
        .applyInArrow(apply_responses, schema)
    )


def _relay_requests(parcels: pa.Table) -> tuple[LookupRequest, tuple]:
    """Merge a relay's incoming messages into one request, sorted by the routing hash that prefixes each key."""
    parcels = parcels.sort_by("origin")
    values, bounds = unpack_binary(parcels["values"], np.int64)
    prefixed_keys = unpack_binary(parcels["keys"], np.uint32)[0].reshape(
        len(values), -1
    )
    order = np.argsort(prefixed_keys[:, 0], kind="stable")
    request = LookupRequest(
        prefixed_keys[order, 0].astype(np.uint64) << 32,
        prefixed_keys[order, 1:],
        values[order],
    )
    return request, (parcels, bounds, order)


def _relay_responses(asked: tuple, answers: np.ndarray) -> pa.Table:
    parcels, bounds, order = asked
    values = np.empty_like(answers)
    values[order] = answers
    return pa.table(
        {
            "shard": parcels["origin"],
            "bucket": parcels["bucket"],
            "values": pack_binary(values, bounds),
        }
    )


def _with_shard(df: DataFrame, key_expr: str, n_shards: int) -> DataFrame:
    return df.selectExpr("*", f"pmod(xxhash64({key_expr}), {n_shards}) AS shard")
