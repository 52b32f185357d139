"""Determine which tournaments are ready for a round and which of their players need an opponent."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from matchloom.functions.expressions import PLAYER_KEY, TOURNAMENT_KEY
from matchloom.operators.progress import summarize_tournaments
from matchloom.operators.skew import (
    broadcast_if_small,
    join_lookup,
    get_slice_width,
    prefilter_tournaments,
)
from matchloom.operators.standings import with_records
from matchloom.scratch import materialize, materialize_with_metrics

_HAS_POOL = "pool_size > 0"
_IS_FIRST_ROUND = "status = 'FIRST_ROUND'"


@dataclass(frozen=True)
class Fields:
    """Player records and per-tournament summaries, materialized once and shared by all pairing steps.

    The *pool* of a tournament that is ready for another round is all of its players except the one who
    gets the bye. A tournament with an odd player count and no bye-eligible player has no pool.
    """

    records: DataFrame
    summary: DataFrame
    has_large_pools: bool
    n_pools: int
    n_starting: int

    @classmethod
    def from_matches(cls, players: DataFrame, matches: DataFrame) -> "Fields":
        return cls.from_records(with_records(players, matches))

    @classmethod
    def from_records(cls, records: DataFrame, *extra_columns: str) -> "Fields":
        records = materialize(
            records.select(*PLAYER_KEY, "had_bye", "wins", "matches", *extra_columns)
        )
        summary = summarize_tournaments(records).selectExpr(
            "tournament_id",
            "status",
            "n_players",
            "max_matches AS played",
            "if(n_players % 2 = 1, bye_id, NULL) AS bye_id",
            """if(status = 'READY' AND (n_players % 2 = 0 OR n_candidates > 0), n_players DIV 2 * 2, 0)
               AS pool_size""",
        )
        conditions = {
            "large": f"pool_size > {get_slice_width(records)}",
            "pools": _HAS_POOL,
            "starting": _IS_FIRST_ROUND,
        }
        summary, metrics = materialize_with_metrics(
            summary,
            **{
                name: f"count_if({condition})" for name, condition in conditions.items()
            },
        )
        return cls(
            records,
            summary,
            metrics["large"] > 0,
            metrics["pools"],
            metrics["starting"],
        )

    def starting(self) -> DataFrame:
        """Return the summary rows of tournaments with no matches played."""
        return broadcast_if_small(self.summary.filter(_IS_FIRST_ROUND), self.n_starting)

    def for_pools(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` to tournaments that have a pool. Rows of other tournaments may remain."""
        return prefilter_tournaments(df, self.summary.filter(_HAS_POOL), self.n_pools)

    def for_sheets(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` to tournaments that may get boards. Rows of other tournaments may remain."""
        return prefilter_tournaments(
            df,
            self.summary.filter(f"{_HAS_POOL} OR {_IS_FIRST_ROUND}"),
            self.n_pools + self.n_starting,
        )

    def pools(self) -> DataFrame:
        """Return the players who need an opponent, with each player's match count as ``played``."""
        return (
            join_lookup(
                self.records,
                broadcast_if_small(self.summary.filter(_HAS_POOL), self.n_pools),
                TOURNAMENT_KEY,
                "inner",
            )
            .filter("player_id IS DISTINCT FROM bye_id")
            .select(*PLAYER_KEY, "wins", "played", "pool_size")
        )
