"""Approximate queries using compact sketches that can be merged across tasks."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit

from matchloom.functions.calendar import month_label, utc_month
from matchloom.functions.expressions import BOARD_KEY, PLAYER_KEY, REQUEST_KEY, exprs
from matchloom.operators.proposals import get_played_pairs, get_proposed_pairs
from matchloom.operators.seasons import SEASON_KEY, with_discipline
from matchloom.operators.skew import join_lookup
from matchloom.operators.standings import explode_appearances

# 2 ** 14 registers give a standard error of about 0.8%.
_HLL_BITS = 14

# The rank error of an approximate quantile is at most 1 / 10,000 of the row count.
_QUANTILE_ACCURACY = 10_000

# 32 pairs in 8 words give 16 bits per pair, for a false positive rate of about 0.1%.
_SCREEN_WORDS = 8
_PAIRS_PER_CELL = 32


def estimate_active_members(
    tournaments: DataFrame, players: DataFrame, matches: DataFrame
) -> DataFrame:
    """Estimate distinct active members per discipline, by month and across all months, using HyperLogLog."""
    dated_matches = matches.filter("played_at IS NOT NULL").withColumn(
        "month", utc_month("played_at")
    )
    appearance_counts = (
        explode_appearances(dated_matches, "month")
        .groupBy(*PLAYER_KEY, "month")
        .count()
    )
    monthly_sketches = (
        with_discipline(
            appearance_counts.join(players.filter("member_id IS NOT NULL"), PLAYER_KEY),
            tournaments,
        )
        .groupBy("discipline", "month")
        .agg(
            *exprs(
                "sum(count) AS n", f"hll_sketch_agg(member_id, {_HLL_BITS}) AS sketch"
            )
        )
    )
    return (
        monthly_sketches.withColumn(
            "play_month", explode(array(month_label("month"), lit("all")))
        )
        .groupBy(SEASON_KEY)
        .agg(
            *exprs(
                "sum(n) AS n_appearances",
                "hll_sketch_estimate(hll_union_agg(sketch)) AS approx_members",
            )
        )
    )


def estimate_report_delays(tournaments: DataFrame, reports: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 delay between the end of a match and its report, by discipline."""
    delays = (
        reports.filter("played_at IS NOT NULL")
        .selectExpr(
            *REQUEST_KEY, "unix_micros(received_at) - unix_micros(played_at) AS delay"
        )
        .dropDuplicates(REQUEST_KEY)
    )
    quantiles_expr = (
        f"approx_percentile(delay, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        with_discipline(delays, tournaments)
        .groupBy("discipline")
        .agg(*exprs("count(*) AS n_reports", f"{quantiles_expr} AS q"))
        .selectExpr(
            "discipline",
            "n_reports",
            "q[0] AS p50_micros",
            "q[1] AS p90_micros",
            "q[2] AS p99_micros",
        )
    )


def find_frequent_members(players: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return all members with at least ``min_share`` of registrations, and none below 75% of that threshold.

    Each task keeps a fixed number of counters (Misra and Gries, 1982), so the shuffle does not grow
    with the number of members. Merged counts underestimate a member's share by at most ``min_share / 4``.
    """
    max_counters = math.ceil(4 / min_share)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ids = np.empty(0, np.int64)
        counts = np.empty(0, np.int64)
        for batch in batches:
            ids, inverse_indices = np.unique(
                np.concatenate([ids, batch[0].to_numpy()]), return_inverse=True
            )
            counts = np.bincount(
                inverse_indices, np.concatenate([counts, np.ones(len(batch))])
            ).astype(np.int64)
            if len(ids) > max_counters:
                counts -= np.partition(counts, -max_counters - 1)[-max_counters - 1]
                ids, counts = ids[counts > 0], counts[counts > 0]
        yield pa.record_batch([ids, counts], ["member_id", "n"])

    members = players.select("member_id").filter("member_id IS NOT NULL")
    return (
        members.mapInArrow(summarize_partition, "member_id bigint, n bigint")
        .groupBy("member_id")
        .agg(*exprs("sum(n) AS approx_registrations"))
        .withColumn("total_registrations", members.selectExpr("count(*)").scalar())
        .filter(f"approx_registrations >= {0.75 * min_share} * total_registrations")
        .select("member_id", "total_registrations", "approx_registrations")
    )


@dataclass(frozen=True)
class RematchScreen:
    """A Bloom filter of played pairs, stored as a table so that it never has to fit on one machine.

    Each pair sets one bit in each word of the row it hashes to. A membership test is a join on that row.
    """

    cells: DataFrame
    n_cells: int

    @classmethod
    def build(cls, matches: DataFrame) -> "RematchScreen":
        pairs = get_played_pairs(matches)
        n_cells = pairs.count() // _PAIRS_PER_CELL + 1
        word_aggs = exprs(
            *(
                f"bit_or({cls._bit(word_index)}) AS word{word_index}"
                for word_index in range(_SCREEN_WORDS)
            )
        )
        return cls(cls._hashed(pairs, n_cells).groupBy("cell").agg(*word_aggs), n_cells)

    @classmethod
    def from_table(cls, table: DataFrame) -> "RematchScreen":
        first_row = table.select("n_cells").first()
        return cls(table.drop("n_cells"), first_row.n_cells if first_row else 1)

    def to_table(self) -> DataFrame:
        return self.cells.selectExpr("*", f"{self.n_cells}L AS n_cells")

    def test(self, boards: DataFrame) -> DataFrame:
        """Return ``maybe_rematch`` for each board, with no false negatives and few false positives."""
        all_bits_set = " AND ".join(
            f"word{word_index} & {self._bit(word_index)} <> 0"
            for word_index in range(_SCREEN_WORDS)
        )
        return join_lookup(
            self._hashed(get_proposed_pairs(boards), self.n_cells), self.cells, ["cell"]
        ).selectExpr(
            *BOARD_KEY,
            "id1",
            "id2",
            f"(id1 IS NOT NULL AND id2 IS NOT NULL AND {all_bits_set}) IS TRUE AS maybe_rematch",
        )

    @staticmethod
    def _hashed(pairs: DataFrame, n_cells: int) -> DataFrame:
        hashed = pairs.selectExpr(
            "*", "xxhash64(tournament_id, id_lo, id_hi) AS digest"
        )
        return hashed.selectExpr("*", f"pmod(xxhash64(digest), {n_cells}) AS cell")

    @staticmethod
    def _bit(word_index: int) -> str:
        return f"shiftleft(1L, int(shiftright(digest, {6 * word_index}) & 63))"
