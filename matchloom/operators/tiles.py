"""Block partitioning of head-to-head scores for iterative algorithms.

Members are hashed into *shards*, and shards are assigned round-robin to a few *bands*. A *tile* holds the scores between
two bands, so a very active member's scores are spread across several tiles. Each shard and each tile is one partition of
arrays that is not reshuffled between passes. Both order their shared members by id, so a pass shuffles only values,
without keys: one per member and tile in which that member appears, which is at most two per score.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from matchloom.operators.members import MEMBER_PAIR
from matchloom.operators.skew import get_slice_width

# Target sizes in slices: by default, about 17 million scores per tile and one shard per million scores.
_TILE_SLICES = 1024
_SHARD_SLICES = 64

# All but small tables get at least this many bands, which gives ten tiles to process in parallel.
_DEFAULT_BANDS = 4

_SCORES_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class Grid:
    """Partitioning scheme that maps each member to a shard and each member pair to a tile."""

    n_bands: int
    n_shards: int

    @classmethod
    def for_scores(cls, scores: DataFrame, n_scores: int) -> "Grid":
        n_slices = n_scores // get_slice_width(scores) + 1
        n_bands = max(
            min(math.ceil(n_slices / 4), _DEFAULT_BANDS),
            math.ceil(math.sqrt(2 * n_slices / _TILE_SLICES)),
        )
        return cls(n_bands, n_bands * math.ceil(n_slices / _SHARD_SLICES / n_bands))

    @property
    def n_tiles(self) -> int:
        return self.n_bands * (self.n_bands + 1) // 2

    def shard_of(self, ids: np.ndarray) -> np.ndarray:
        return (pd.util.hash_array(ids) % self.n_shards).astype(np.int64)

    def tile_of(self, lo_ids: np.ndarray, hi_ids: np.ndarray) -> np.ndarray:
        bands = [self.shard_of(ids) % self.n_bands for ids in (lo_ids, hi_ids)]
        max_band = np.maximum(*bands)
        return max_band * (max_band + 1) // 2 + np.minimum(*bands)


def build_tiles(scores: DataFrame, grid: Grid) -> RDD:
    """Partition the scores into tiles, each a header record followed by chunks of scores.

    The header holds the ``tile`` id, the member ``ids``, and the index range of each shard's members (``spans``).
    A chunk holds ``n_games``, ``lo_wins``, and ``lo`` and ``hi``, the two members' indices into ``ids``.
    """

    def pack_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = np.column_stack([column.to_numpy() for column in batch.columns])
            order, spans = _group_indices_by_key(grid.tile_of(rows[:, 0], rows[:, 1]))
            payloads = [rows[order[span]].tobytes() for span in spans.values()]
            yield pa.record_batch({"tile": list(spans), "rows": payloads})

    def build_tile(payloads: Iterable[tuple[int, bytes]]) -> Iterator[dict]:
        tile_id, buffer = None, bytearray()
        for tile_id, payload in payloads:
            buffer += payload
        if tile_id is None:
            return
        rows = np.frombuffer(buffer, np.int64).reshape(-1, 4)
        ids = np.sort(
            pd.unique(np.concatenate([pd.unique(rows[:, side]) for side in (0, 1)]))
        )
        order, spans = _group_indices_by_key(grid.shard_of(ids))
        member_index = pd.Index(ids[order])
        yield {"tile": tile_id, "ids": member_index.to_numpy(), "spans": spans}
        for start in range(0, len(rows), _SCORES_PER_CHUNK):
            lo_ids, hi_ids, *counts = rows[start : start + _SCORES_PER_CHUNK].T
            columns = map(
                _downcast_counts,
                (
                    member_index.get_indexer(lo_ids),
                    member_index.get_indexer(hi_ids),
                    *counts,
                ),
            )
            yield dict(zip(("lo", "hi", "n_games", "lo_wins"), columns))

    payloads = scores.select(*MEMBER_PAIR, "n_games", "lo_wins").mapInArrow(
        pack_by_tile, "tile bigint, rows binary"
    )
    return payloads.rdd.partitionBy(grid.n_tiles).mapPartitions(
        build_tile, preservesPartitioning=True
    )


def route_messages(
    messages: RDD, recipients: RDD, handler: Callable[[list[dict], dict], Iterable]
) -> RDD:
    """Route each ``(recipient, (sender, payload))`` message to its shard or tile without shuffling ``recipients``.

    ``handler`` is called with one recipient's records and a dict of its payloads keyed by sender.
    """

    def process_partition(records: Iterable) -> Iterable:
        local_records, payloads = [], {}
        for record in records:
            if isinstance(record, dict):
                local_records.append(record)
            else:
                _, (sender, payload) = record
                payloads[sender] = payload
        return handler(local_records, payloads) if local_records or payloads else ()

    # A union of two RDDs with the same partitioner merges their partitions one to one.
    partitioned_messages = messages.map(tuple).partitionBy(
        recipients.getNumPartitions()
    )
    return recipients.union(partitioned_messages).mapPartitions(
        process_partition, preservesPartitioning=True
    )


def _group_indices_by_key(keys: np.ndarray) -> tuple[np.ndarray, dict[int, slice]]:
    """Return the indices that stably sort ``keys``, and the slice of those indices for each key."""
    unique_keys, counts = np.unique(keys, return_counts=True)
    ends = np.cumsum(counts).tolist()
    return np.argsort(keys, kind="stable"), dict(
        zip(unique_keys.tolist(), map(slice, [0, *ends], ends))
    )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max()))
