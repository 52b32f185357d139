"""Jobs that report player standings and tournament status."""

from pyspark.sql import DataFrame, SparkSession

from matchloom.functions.expressions import PLAYER_KEY, TOURNAMENT_KEY
from matchloom.operators import history, progress, standings
from matchloom.scratch import materialize
from matchloom.sources.store import (
    Replace,
    Store,
    read_current_tables,
    read_current_players_and_matches,
)


def player_standings(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return each registered player's name, wins, matches and place.

    A bye counts as a win, and a draw as a match without a win. ``place`` starts at 1 in each tournament, ordered
    by wins descending, then id ascending. Players with no matches are included with zero counts.
    """
    return standings.compute_player_standings(
        *read_current_players_and_matches(spark, source, store)
    )


def standings_with_draws(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return standings ranked by points, with half a point for a draw.

    Intended for events where draws are common. Pairing and tournament completion still depend only on wins.
    """
    return standings.compute_standings_with_draws(
        *read_current_players_and_matches(spark, source, store)
    )


def tiebreak_standings(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return standings with ties on wins broken by opponent strength.

    Tiebreakers apply in this order: ``opponent_wins`` (total wins of all opponents), ``beaten_wins`` (total wins
    of defeated opponents) and ``direct_wins`` (head-to-head wins against tied players).
    """
    return history.tiebreak_standings(
        *read_current_players_and_matches(spark, source, store)
    )


def standings_by_round(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return each player's cumulative wins and rank after each of their rounds.

    Rounds are not stored, so a player's nth match is treated as their round n to allow charting progress.
    Players with equal wins share a ``win_rank``.
    """
    return history.standings_by_round(
        *read_current_players_and_matches(spark, source, store)
    )


def podium_places(
    spark: SparkSession, source: str, ranks: int = 3, store: str | None = None
) -> DataFrame:
    """Return the top-ranked players of each tournament, including ties.

    Used to award prizes: ``n_tied`` is the number of players sharing a rank. Players with no wins are excluded.
    """
    return standings.get_podium_places(
        *read_current_players_and_matches(spark, source, store), ranks
    )


def publish_crosstables(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Publish the crosstables as CSV, replacing the previous version, and return the published rows.

    Each row has the player's place, wins and ``results``, such as ``W4 B L1``: a win against the player now in
    place 4, a bye, and a loss to the leader. The store's table is ``crosstables``. Earlier versions remain on disk;
    use ``Store.paths`` or the ``locate`` command to find the current version's directory.
    """
    # Materialize first: a global sort reads its input twice, once to sample the range partition boundaries.
    crosstables = materialize(
        history.crosstables(*read_current_players_and_matches(spark, source, store))
    ).orderBy(*TOURNAMENT_KEY, "place")
    table_store = Store(spark, store)
    table_store.write(crosstables=Replace(crosstables, "csv"))
    return table_store.read("crosstables")


def appearances(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Explode matches into one row per player per match.

    This long format simplifies per-player queries. A bye produces one row with a null opponent.
    """
    return standings.explode_appearances(
        *read_current_tables(spark, source, store, "match_records")
    )


def win_counts(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """Return each registered player's win count, including byes."""
    return standings.with_wins(
        *read_current_players_and_matches(spark, source, store)
    ).select(*PLAYER_KEY, "wins")


def match_counts(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return each registered player's match count.

    A bye counts once, and a self-match counts twice.
    """
    return standings.with_records(
        *read_current_players_and_matches(spark, source, store)
    ).select(*PLAYER_KEY, "matches")


def player_records(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return each registered player's win and match counts."""
    return standings.with_records(
        *read_current_players_and_matches(spark, source, store)
    ).select(*PLAYER_KEY, "wins", "matches")


def players_with_wins(
    spark: SparkSession, source: str, wins: int = 2, store: str | None = None
) -> DataFrame:
    """Return the players with exactly the given number of wins."""
    return standings.players_with_wins(
        *read_current_players_and_matches(spark, source, store), wins
    )


def win_groups(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """Group each tournament's players by win count, including empty groups.

    These groups are the starting point for pairing. ``place`` numbers a group's players in id order. An empty
    group is a single row with place 0 and a null player.
    """
    return standings.group_players_by_wins(
        *read_current_players_and_matches(spark, source, store)
    )


def count_players(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Count the registered players in each tournament.

    A listed tournament with no players has a count of 0.
    """
    return progress.count_players(
        *read_current_tables(spark, source, store, "tournaments", "players")
    )


def round_status(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Classify each tournament as not started, mid-round, decided or ready for another round.

    The status is ``FIRST_ROUND``, ``INCOMPLETE``, ``DECIDED`` or ``READY``. A round is complete only when all
    players have the same match count, so a late entry or a withdrawal leaves it ``INCOMPLETE``.
    """
    return progress.get_round_status(
        *read_current_tables(
            spark, source, store, "tournaments", "players", "match_records"
        )
    )


def outright_winners(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return the sole leader after a complete round, for each tournament that has one."""
    return progress.get_outright_winners(
        *read_current_players_and_matches(spark, source, store)
    )
