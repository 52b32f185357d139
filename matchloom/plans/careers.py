"""Jobs that aggregate results across tournaments, by season and by member."""

from pyspark.sql import DataFrame, SparkSession

from matchloom.operators import members, ratings, seasons
from matchloom.sources.store import (
    read_current_tables,
    read_current_players_and_matches,
)
from matchloom.sources.tables import read_table


def season_rollup(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Aggregate activity by discipline and month, with subtotals and a grand total.

    ``grain`` is ``both``, ``discipline``, ``month`` or ``total``, and rolled-up dimensions are labelled ``all``.
    A missing discipline or timestamp is labelled ``unknown``.
    """
    return seasons.season_rollup(
        *read_current_tables(spark, source, store, "tournaments", "match_records")
    )


def season_leaderboards(
    spark: SparkSession, source: str, places: int = 10, store: str | None = None
) -> DataFrame:
    """Return the members with the most wins in each discipline and month."""
    tournaments = read_table(spark, source, "tournaments")
    return seasons.build_season_leaderboards(
        tournaments, *read_current_players_and_matches(spark, source, store), places
    )


def career_records(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Aggregate each member's results and titles across all tournaments.

    A title is an outright tournament win. Guests, who have no member id, are excluded.
    """
    return members.career_records(
        *read_current_players_and_matches(spark, source, store)
    )


def head_to_head_records(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Compute the all-time head-to-head record for every pair of members who have played each other."""
    return members.head_to_head(
        members.member_games(*read_current_players_and_matches(spark, source, store))
    )


def win_streaks(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Compute each member's longest and current win streak.

    Only timestamped games against other members count, so a bye neither extends nor ends a streak. A draw ends one.
    If several streaks tie for longest, ``streak_started_at`` refers to the earliest.
    """
    return members.win_streaks(
        members.member_games(*read_current_players_and_matches(spark, source, store))
    )


def elo_ratings(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Compute monthly Elo ratings.

    Returns one row per member and month in which they played another member, with the month-end rating. Every
    member starts at 1500, and all disciplines share one rating.
    """
    return ratings.elo_ratings(
        members.member_games(*read_current_players_and_matches(spark, source, store))
    )


def win_graph_rank(
    spark: SparkSession, source: str, updates: int = 20, store: str | None = None
) -> DataFrame:
    """Compute each member's PageRank score over the graph of decisive games between members.

    A member's score rises with the scores of the opponents they beat. The mean score is 1.
    """
    return ratings.win_graph_rank(
        members.member_games(*read_current_players_and_matches(spark, source, store)),
        updates,
    )
