"""Pair players with similar records while avoiding rematches.

A *bracket* is a win group, padded to an even size with the first player of the next higher group.
``pos`` is a player's 1-based position in the pool, ordered by ascending wins and then id.
"""

from functools import partial

from pyspark.sql import DataFrame

from matchloom.functions.arrays import array_udf
from matchloom.functions.expressions import PLAYER_KEY, TOURNAMENT_KEY
from matchloom.operators.pairing.blocks import pack_blocks
from matchloom.operators.pairing.fields import Fields
from matchloom.operators.pairing.matching import (
    find_closest_matching,
    pair_brackets_bottom_up,
    build_opponent_map,
)
from matchloom.operators.pairing.seams import with_block_boundaries
from matchloom.operators.skew import join_lookup, number_rows, over_clause
from matchloom.scratch import materialize

_BLOCK_DATA_COLUMNS = ["ids", "wins", "lows", "highs"]


def balance_brackets(fields: Fields) -> DataFrame:
    """Return the position and bracket of every player in a pool.

    Balancing the groups preserves the order, so each consecutive pair's bracket is its lower win count.
    """
    ranked = number_rows(
        fields.pools().select(*PLAYER_KEY, "wins"),
        TOURNAMENT_KEY,
        "player_id",
        "pos",
        ["wins"],
    )
    return ranked.selectExpr(
        "*", f"min(wins) {over_clause([*TOURNAMENT_KEY, '(pos + 1) DIV 2'])} AS bracket"
    )


def pair_pools(fields: Fields, matches: DataFrame, widen: bool) -> DataFrame:
    """Return one row per pair, plus a row with ``feasible`` false for each bracket that cannot be paired.

    If all of a tournament's brackets are feasible, ``pair_no`` numbers its pairs from 1 by their earlier player.
    """
    pair_block_udf = array_udf(
        partial(_pair_block, widen=widen),
        "pairs array<struct<seat bigint, bracket bigint, id1 bigint, id2 bigint>>",
    )
    return (
        with_block_boundaries(fields, pack_blocks(fields, matches), widen)
        .withColumn(
            "paired", pair_block_udf(*_BLOCK_DATA_COLUMNS, "taken", "hosts", "guests")
        )
        .selectExpr(
            "tournament_id",
            "block",
            "(block + size(taken)) DIV 2 AS earlier_pairs",
            "posexplode(paired.pairs) AS (number, pair)",
        )
        .selectExpr(
            "tournament_id",
            "block + pair.seat + 1 AS pos",
            "pair.bracket",
            "pair.id1",
            "pair.id2",
            "pair.id1 IS NOT NULL AS feasible",
            "earlier_pairs + number + 1 AS pair_no",
        )
    )


def pair_brackets(fields: Fields, matches: DataFrame) -> DataFrame:
    """Pair each bracket independently, flagging those that are infeasible."""
    return pair_pools(fields, matches, widen=False).drop("pair_no")


def widen_brackets(fields: Fields, matches: DataFrame) -> DataFrame:
    """Pair brackets bottom-up, widening infeasible ones with players from higher brackets.

    If widening exhausts the pool, only the infeasible bracket's row is returned for that tournament.
    """
    pairs = materialize(pair_pools(fields, matches, widen=True).drop("pair_no"))
    infeasible = pairs.filter("NOT feasible")
    return join_lookup(
        pairs, infeasible.select(TOURNAMENT_KEY), TOURNAMENT_KEY, "left_anti"
    ).unionByName(infeasible)


def find_unpairable_tournaments(fields: Fields, matches: DataFrame) -> DataFrame:
    """Return the tournaments where widening exhausts the pool, which can only happen in the last block."""
    last_blocks = pack_blocks(fields, matches).filter("block + size(ids) = pool_size")
    is_exhausted_udf = array_udf(_is_widening_exhausted, "runs_out boolean")
    return last_blocks.filter(
        is_exhausted_udf(*_BLOCK_DATA_COLUMNS)["runs_out"]
    ).select(TOURNAMENT_KEY)


def whole_field_pairings(fields: Fields, matches: DataFrame) -> DataFrame:
    """Pair as many players in each pool as possible, ignoring brackets but preferring similar win counts.

    Blocks can safely be paired independently: each block of a split pool is large enough to have a
    perfect matching, and two blocks share at most one win count, so no cross-block swap improves the result.
    """
    assign_opponents_udf = array_udf(
        _assign_opponents, "opponents array<bigint>, unpaired bigint"
    )
    return (
        pack_blocks(fields, matches)
        .withColumn("chosen", assign_opponents_udf(*_BLOCK_DATA_COLUMNS))
        .selectExpr(
            "tournament_id",
            "(pool_size - chosen.unpaired) DIV 2 AS n_pairs",
            "inline(arrays_zip(ids, wins, chosen.opponents)) AS (player_id, wins, opponent_id)",
        )
        .select(*PLAYER_KEY, "wins", "n_pairs", "opponent_id")
    )


def _pair_block(
    ids: list,
    wins: list,
    lows: list,
    highs: list,
    taken: list,
    hosts: list,
    guests: list,
    widen: bool,
) -> tuple:
    """Return the pairs whose earlier player is in this block, sorted by that player's position."""
    positions = {player: index for index, player in enumerate(ids)}
    boundary_players = {*taken, *hosts}
    players = [player for player in ids if player not in boundary_players]
    player_wins = [wins[positions[player]] for player in players]
    rows = [
        (positions[player], wins[-1], player, opponent)
        for player, opponent in zip(hosts, guests)
    ]
    for start, pairs in pair_brackets_bottom_up(
        players, player_wins, build_opponent_map(zip(lows, highs)), widen
    ):
        if pairs is None:
            rows.append((positions[players[start]], player_wins[start], None, None))
        else:
            rows += [
                (positions[player], player_wins[start], player, opponent)
                for player, opponent in pairs
            ]
    return (sorted(rows),)


def _is_widening_exhausted(ids: list, wins: list, lows: list, highs: list) -> tuple:
    brackets = pair_brackets_bottom_up(
        ids, wins, build_opponent_map(zip(lows, highs)), widen=True
    )
    return (any(pairs is None for _, pairs in brackets),)


def _assign_opponents(ids: list, wins: list, lows: list, highs: list) -> tuple:
    pairs = find_closest_matching(ids, wins, build_opponent_map(zip(lows, highs)))
    opponents = dict(pairs) | {opponent: player for player, opponent in pairs}
    return [opponents.get(player) for player in ids], len(ids) - len(opponents)
