"""First-round pairing by a deterministic pseudorandom draw."""

from pyspark.sql import DataFrame

from matchloom.functions.expressions import TOURNAMENT_KEY, exprs
from matchloom.operators.skew import join_lookup, over_clause, get_slice_width

DEFAULT_SEED = 42


def draw_boards(
    players: DataFrame,
    player_counts: DataFrame,
    seed: int = DEFAULT_SEED,
    event: str = "tournament_id",
) -> DataFrame:
    """Pair consecutive players in hash order, giving the first player a bye if the player count is odd.

    The sort key ``lot`` is the MD5 digest of ``<seed>:<event>:<player_id>``, so the draw is verifiable and
    independent of row order and partitioning. Hashes are uniformly distributed, so a tournament with a
    large ``n_players`` in ``player_counts`` is split into equal hash ranges. The boards include player
    names if ``players`` has a ``name`` column.
    """
    slice_width = get_slice_width(players)
    slice_keys = [*TOURNAMENT_KEY, "slice"]
    column_aliases = (
        {"player_id": "id", "name": "name"}
        if "name" in players.columns
        else {"player_id": "id"}
    )
    hashed_players = (
        join_lookup(
            players,
            player_counts.filter(f"n_players > {slice_width}").select(
                *TOURNAMENT_KEY, "n_players"
            ),
            TOURNAMENT_KEY,
        )
        .selectExpr("*", f"md5(concat_ws(':', {seed:d}, {event}, player_id)) AS lot")
        .selectExpr(
            "*",
            f"struct({', '.join(column_aliases)}) AS host",
            f"coalesce(bigint(conv(left(lot, 7), 16, 10)) * (n_players DIV {slice_width} + 1) >> 28, 0) AS slice",
        )
    )
    slice_window = over_clause(TOURNAMENT_KEY, ["slice"])
    hash_window = over_clause(slice_keys, ["lot", "player_id"])
    slice_boundaries = (
        hashed_players.filter("n_players IS NOT NULL")
        .groupBy(slice_keys)
        .agg(*exprs("count(*) AS n", "min(struct(lot, host)).host AS first"))
        .selectExpr(
            *slice_keys,
            f"sum(n) {slice_window} - n AS ahead",
            f"lead(first) {slice_window} AS next_first",
        )
    )
    return (
        hashed_players.selectExpr(
            *slice_keys,
            "host",
            f"row_number() {hash_window} AS drawn",
            f"lead(host) {hash_window} AS next_drawn",
            f"coalesce(n_players, count(*) {over_clause(slice_keys)}) % 2 AS odd",
        )
        .join(slice_boundaries, slice_keys, "left")
        .selectExpr("*", "coalesce(ahead, 0) + drawn AS pos")
        .filter("pos = 1 OR pos % 2 <> odd")
        .selectExpr(
            "*", "if(pos = odd, host, coalesce(next_drawn, next_first)) AS guest"
        )
        .selectExpr(
            "tournament_id",
            "pos DIV 2 + 1 AS board",
            *(f"host.{column} AS {alias}1" for column, alias in column_aliases.items()),
            *(
                f"guest.{column} AS {alias}2"
                for column, alias in column_aliases.items()
            ),
        )
    )
