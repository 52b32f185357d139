"""Jobs that analyze the match and win graphs within each tournament."""

from pyspark.sql import DataFrame, SparkSession

from matchloom.operators import graphs
from matchloom.sources.store import (
    read_current_tables,
    read_current_players_and_matches,
)


def circular_wins(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Find three-player cycles in the win graph, which head-to-head results cannot rank."""
    return graphs.circular_wins(
        *read_current_tables(spark, source, store, "match_records")
    )


def meeting_components(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Find the connected components of each tournament's match graph.

    Returns one row per player. Each component is identified by its lowest player id. Player records are not
    comparable across components.
    """
    return graphs.meeting_components(
        *read_current_players_and_matches(spark, source, store)
    )


def victory_chains(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Find the shortest path in the win graph from a tournament's leaders to each of its players.

    ``hops`` is 0 for a leader, 1 for a player a leader beat, and so on. ``leader_id`` is the lowest id among the
    nearest leaders. Both are null for unreachable players.
    """
    return graphs.victory_chains(
        *read_current_players_and_matches(spark, source, store)
    )
