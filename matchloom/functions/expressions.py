"""Shared table keys, SQL predicates and expression helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Player ids, match ids, boards and feed positions are sequence numbers scoped to a tournament.
TOURNAMENT_KEY = ["tournament_id"]
PLAYER_KEY = ["tournament_id", "player_id"]
MATCH_KEY = ["tournament_id", "match_id"]
BOARD_KEY = ["tournament_id", "board"]
REQUEST_KEY = ["tournament_id", "seq"]
PAIR_KEY = ["tournament_id", "id_lo", "id_hi"]

# Predicates on a stored match or a reported result.
HAS_DISTINCT_PLAYERS = "winner_id <> loser_id"
IS_BYE = "winner_id IS NOT NULL AND loser_id IS NULL"
IS_DECISIVE = "is_draw IS NOT TRUE"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for use with ``agg``."""
    return [expr(expression) for expression in expressions]


def unordered_pair(left_col: str, right_col: str) -> list[str]:
    """Return SQL expressions for ``id_lo`` and ``id_hi``, an order-independent equi-join key for two players.

    Null ids are skipped, so a bye yields the player paired with themselves.
    """
    return [
        f"least({left_col}, {right_col}) AS id_lo",
        f"greatest({left_col}, {right_col}) AS id_hi",
    ]
