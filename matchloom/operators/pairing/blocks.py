"""Partition pools into blocks, the input rows of the matching algorithm.

A block is a contiguous range of one pool in pairing order (ascending wins, then id), with its players'
previous pairings. Most pools fit in a single block. A large pool is split about once per slice width,
always at an even offset and well inside a win group. No bracket starts, ends or needs widening there,
so the only state that crosses a boundary is a small queue of unpaired players.

Block size depends on the slice width and the matches per player, never on the size of the field.
"""

from pyspark.sql import DataFrame

from matchloom.functions.expressions import PLAYER_KEY, TOURNAMENT_KEY, exprs
from matchloom.operators.meetings import join_player_column, get_played_pairs
from matchloom.operators.pairing.fields import Fields
from matchloom.operators.skew import (
    PRECEDING_FRAME,
    join_lookup,
    number_rows,
    over_clause,
    get_slice_width,
)
from matchloom.scratch import materialize

BLOCK_KEY = ["tournament_id", "block"]


def pack_blocks(fields: Fields, matches: DataFrame) -> DataFrame:
    """Return one row per block. ``block`` is the zero-based offset of its first player within the pool."""
    pools = fields.pools()
    slice_width = get_slice_width(matches)
    assigned = pools.filter(f"pool_size <= {slice_width}").selectExpr(
        "*", "0L AS block"
    )
    if fields.has_large_pools:
        large_pools = materialize(pools.filter(f"pool_size > {slice_width}"))
        assigned = assigned.unionByName(
            materialize(_assign_blocks(large_pools, slice_width))
        )
    return _aggregate_blocks(assigned, fields.for_pools(matches))


def _assign_blocks(pools: DataFrame, slice_width: int) -> DataFrame:
    """Add ``block`` by splitting each win group at even offsets, leaving a margin at both ends."""
    group_keys = [*TOURNAMENT_KEY, "wins"]
    # Twice the size at which a bracket is guaranteed to have a perfect matching.
    margin_expr = "(4 * played + 4)"
    last_boundary_expr = "if(n_cuts > 0, origin + n_cuts * step, 0)"
    boundaries = (
        pools.groupBy(*group_keys, "played")
        .count()
        .selectExpr(
            "*",
            f"sum(count) {over_clause(TOURNAMENT_KEY, ['wins'])} AS end",
            f"{slice_width // 2 * 2} + {margin_expr} AS step",
        )
        .selectExpr("*", "(end - count + 1) DIV 2 * 2 AS origin")
        .selectExpr("*", f"(end - {margin_expr} - origin) DIV step AS n_cuts")
        .selectExpr(
            "*",
            f"coalesce(max({last_boundary_expr}) {over_clause(TOURNAMENT_KEY, ['wins'], PRECEDING_FRAME)}, 0) AS earlier_cut",
        )
    )
    return (
        join_lookup(
            number_rows(pools, TOURNAMENT_KEY, "player_id", "pos", ["wins"]),
            boundaries.drop("played"),
            group_keys,
        )
        .selectExpr("*", "least((pos - 1 - origin) DIV step, n_cuts) AS cuts_passed")
        .selectExpr(
            *pools.columns,
            "if(cuts_passed > 0, origin + cuts_passed * step, earlier_cut) AS block",
        )
    )


def _aggregate_blocks(pools: DataFrame, matches: DataFrame) -> DataFrame:
    """Collect each block's ``ids`` and ``wins`` in pairing order, and distinct played pairs as ``lows``, ``highs``.

    A played pair is assigned to the block of its higher id. Within a win group that is the later player,
    so a block also has its match history against unpaired players carried over from the previous block.
    """
    played_pairs = join_player_column(
        get_played_pairs(matches), pools, "block", block="id_hi"
    )
    combined = pools.select(
        *PLAYER_KEY, "block", "wins", "played", "pool_size"
    ).unionByName(played_pairs, True)
    aggregated = combined.groupBy(BLOCK_KEY).agg(
        *exprs(
            "max(played) AS played",
            "max(pool_size) AS pool_size",
            "sort_array(collect_list(struct(wins, player_id)) FILTER (WHERE wins IS NOT NULL)) AS seats",
            "collect_set(struct(id_lo, id_hi)) FILTER (WHERE wins IS NULL) AS met",
        )
    )
    return aggregated.selectExpr(
        *BLOCK_KEY,
        "played",
        "pool_size",
        "seats.player_id AS ids",
        "seats.wins AS wins",
        "met.id_lo AS lows",
        "met.id_hi AS highs",
    )
