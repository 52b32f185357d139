"""Tournament progress aggregations: player counts, round status, winners and byes."""

from pyspark.sql import DataFrame

from matchloom.functions.expressions import PLAYER_KEY, TOURNAMENT_KEY, exprs
from matchloom.operators.standings import with_records

_STATUS_EXPR = """
    CASE WHEN max_matches = 0 THEN 'FIRST_ROUND'
         WHEN min_matches < max_matches THEN 'INCOMPLETE'
         WHEN n_leaders = 1 THEN 'DECIDED'
         ELSE 'READY' END
"""


def count_rows_by_tournament(df: DataFrame, count_column: str) -> DataFrame:
    """Return the row count of each tournament present in ``df``."""
    return df.groupBy(TOURNAMENT_KEY).agg(*exprs(f"count(*) AS {count_column}"))


def count_players_and_matches(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``n_players`` and ``n_matches`` for each tournament present in either input."""
    return (
        count_rows_by_tournament(players, "n_players")
        .join(count_rows_by_tournament(matches, "n_matches"), TOURNAMENT_KEY, "full")
        .fillna(0)
    )


def count_players(tournaments: DataFrame, players: DataFrame) -> DataFrame:
    """Return the player count per tournament, with 0 for those in ``tournaments`` that have no players."""
    tournament_rows = tournaments.selectExpr("tournament_id", "0 AS entered")
    player_rows = players.selectExpr("tournament_id", "1 AS entered")
    return (
        tournament_rows.union(player_rows)
        .groupBy(TOURNAMENT_KEY)
        .agg(*exprs("sum(entered) AS n_players"))
    )


def summarize_tournaments(records: DataFrame) -> DataFrame:
    """Aggregate the players' ``had_bye``, ``wins`` and ``matches`` into one row per tournament.

    No round number is stored: a round is complete when all players have the same number of matches,
    and a tournament is decided when a complete round leaves a sole leader. ``leader_id`` is the player
    with the most wins and ``bye_id`` the bye-eligible player with the fewest. Ties are broken by lowest id.
    """
    win_groups = records.groupBy(*TOURNAMENT_KEY, "wins").agg(
        *exprs(
            "count(*) AS n",
            "min(matches) AS fewest",
            "max(matches) AS most",
            "min(player_id) AS first_id",
            "count_if(NOT had_bye) AS candidates",
            "min(player_id) FILTER (WHERE NOT had_bye) AS first_candidate",
        )
    )
    summary = win_groups.groupBy(TOURNAMENT_KEY).agg(
        *exprs(
            "sum(n) AS n_players",
            "min(fewest) AS min_matches",
            "max(most) AS max_matches",
            "max(wins) AS max_wins",
            "max_by(n, wins) AS n_leaders",
            "max_by(first_id, wins) AS leader_id",
            "sum(candidates) AS n_candidates",
            "min_by(first_candidate, wins) FILTER (WHERE candidates > 0) AS bye_id",
            "min(wins) FILTER (WHERE candidates > 0) AS bye_wins",
        )
    )
    return summary.selectExpr("*", f"{_STATUS_EXPR} AS status")


def get_round_status(
    tournaments: DataFrame, players: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return each tournament's counts and status: ``FIRST_ROUND``, ``INCOMPLETE``, ``DECIDED`` or ``READY``."""
    count_columns = ["n_players", "min_matches", "max_matches", "max_wins", "n_leaders"]
    return (
        summarize_tournaments(with_records(players, matches))
        .join(tournaments, TOURNAMENT_KEY, "full")
        .selectExpr(
            "tournament_id", "coalesce(status, 'FIRST_ROUND') AS status", *count_columns
        )
        .fillna(0, count_columns)
    )


def find_champions(records: DataFrame) -> DataFrame:
    """Return the sole leader of each decided tournament, with their win and match counts."""
    decided = summarize_tournaments(records).filter("status = 'DECIDED'")
    return decided.selectExpr(
        "tournament_id",
        "leader_id AS player_id",
        "max_wins AS wins",
        "max_matches AS matches",
    )


def get_outright_winners(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the champion of each decided tournament, including their name."""
    champions = find_champions(with_records(players, matches)).join(players, PLAYER_KEY)
    return champions.select(*PLAYER_KEY, "name", "wins", "matches")


def filter_bye_eligible(players: DataFrame) -> DataFrame:
    """Return the players who have not had a bye. Rows with a null ``had_bye`` are excluded."""
    return players.filter("NOT had_bye").select(*PLAYER_KEY, "name")


def select_byes(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Select the bye for each tournament with an odd player count.

    The eligible player with the fewest wins is chosen so that a bye does not decide the title.
    """
    return (
        summarize_tournaments(with_records(players, matches))
        .filter("n_players % 2 = 1")
        .selectExpr(
            "tournament_id", "bye_id AS player_id", "bye_wins AS wins", "n_candidates"
        )
        .join(players, PLAYER_KEY, "left")
        .select(*PLAYER_KEY, "name", "wins", "n_candidates")
    )
