"""Player records and the standings derived from them.

A bye counts as a win, a draw as a match but not a win, and a self-match counts on both sides. Unregistered
ids get no record, but their matches still count for their opponents.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from matchloom.functions.expressions import (
    IS_DECISIVE,
    PLAYER_KEY,
    TOURNAMENT_KEY,
    exprs,
)
from matchloom.operators.skew import (
    explode_range,
    join_lookup,
    number_rows,
    over_clause,
    rank_rows,
    compute_score_ranks,
)
from matchloom.scratch import materialize


def explode_appearances(matches: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each match into one row per player, keeping the match columns listed in ``extra_cols``."""
    return (
        matches.selectExpr("*", "explode(array(true, false)) AS is_winner")
        .selectExpr(
            "tournament_id",
            "match_id",
            "if(is_winner, 'winner', 'loser') AS side",
            "if(is_winner, winner_id, loser_id) AS player_id",
            "if(is_winner, loser_id, winner_id) AS opponent_id",
            f"is_winner AND {IS_DECISIVE} AS won",
            "is_draw IS TRUE AS is_draw",
            *extra_cols,
        )
        .filter("player_id IS NOT NULL")
    )


def aggregate_records(matches: DataFrame) -> DataFrame:
    """Count ``wins``, ``draws`` and ``matches`` for every player id in a batch or streaming DataFrame of matches."""
    count_exprs = exprs(
        "count_if(won) AS wins", "count_if(is_draw) AS draws", "count(*) AS matches"
    )
    return explode_appearances(matches).groupBy(PLAYER_KEY).agg(*count_exprs)


def with_records(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``wins``, ``draws`` and ``matches`` to every player. Matches are aggregated before the join."""
    return players.join(aggregate_records(matches), PLAYER_KEY, "left").fillna(
        0, ["wins", "draws", "matches"]
    )


def with_wins(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Add only ``wins``, which avoids processing the loser side of each match."""
    winners = matches.filter(
        f"winner_id IS NOT NULL AND {IS_DECISIVE}"
    ).withColumnRenamed("winner_id", "player_id")
    wins = winners.groupBy(PLAYER_KEY).agg(*exprs("count(*) AS wins"))
    return players.join(wins, PLAYER_KEY, "left").fillna(0, ["wins"])


def add_results(records: DataFrame, matches: DataFrame) -> DataFrame:
    """Update existing records with new matches, keeping the previous counts as ``old_wins`` and ``old_matches``."""
    old_records = records.withColumnsRenamed(
        {"wins": "old_wins", "matches": "old_matches"}
    )
    totals = {
        column: expr(f"old_{column} + {column}") for column in ("wins", "matches")
    }
    return with_records(old_records, matches).drop("draws").withColumns(totals)


def with_places(
    records: DataFrame, score_expr: str = "wins", census: DataFrame | None = None
) -> DataFrame:
    """Add a 1-based ``place`` per tournament, ordered by descending score with ties going to the lower id."""
    return number_rows(
        records, TOURNAMENT_KEY, "player_id", "place", [f"-{score_expr}"], census
    )


def compute_player_standings(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Return every player's name, wins, matches and place."""
    return with_places(
        with_records(players, matches).select(*PLAYER_KEY, "name", "wins", "matches"),
        census=players,
    )


def compute_standings_with_draws(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute standings by points: 1 for a win and 0.5 for a draw."""
    records = with_records(players, matches).selectExpr(
        *PLAYER_KEY, "name", "wins", "draws", "matches", "wins + draws / 2 AS points"
    )
    return with_places(records, "(2 * wins + draws)", players)


def players_with_wins(players: DataFrame, matches: DataFrame, wins: int) -> DataFrame:
    """Return the players who have won exactly ``wins`` matches."""
    return (
        with_wins(players, matches)
        .filter(col("wins") == wins)
        .select(*PLAYER_KEY, "name")
    )


def group_players_by_wins(players: DataFrame, matches: DataFrame) -> DataFrame:
    """List the players at each win count up to the tournament's maximum. An empty group gets one row with place 0."""
    group_cols = [*TOURNAMENT_KEY, "wins"]
    records = materialize(with_wins(players.select(PLAYER_KEY), matches))
    group_sizes = records.groupBy(group_cols).agg(*exprs("count(*) AS n_players"))
    nonempty_groups = join_lookup(
        number_rows(records, group_cols, "player_id", "place"), group_sizes, group_cols
    )
    gaps = group_sizes.selectExpr(
        "tournament_id",
        f"lag(wins, 1, -1) {over_clause(TOURNAMENT_KEY, ['wins'])} + 1 AS low",
        "wins - 1 AS high",
    )
    empty_groups = explode_range(gaps, "low", "high", "wins").selectExpr(
        *group_cols, "0L AS place", "bigint(NULL) AS player_id", "0L AS n_players"
    )
    return empty_groups.unionByName(nonempty_groups)


def get_podium_places(
    players: DataFrame, matches: DataFrame, max_rank: int = 3
) -> DataFrame:
    """Return players with at least one win who rank ``max_rank`` or better. Tied players share a rank and are all kept."""
    winners = materialize(
        with_wins(players.select(*PLAYER_KEY, "name"), matches).filter("wins > 0")
    )
    podium_ranks = compute_score_ranks(
        winners, TOURNAMENT_KEY, ["wins"], "win_rank"
    ).filter(col("win_rank") <= max_rank)
    podium_players = join_lookup(
        winners, podium_ranks, [*TOURNAMENT_KEY, "wins"], "inner"
    )
    return podium_players.select(*PLAYER_KEY, "name", "wins", "win_rank", "n_tied")


def with_win_ranks(records: DataFrame) -> DataFrame:
    """Add ``win_rank``: 1 plus the number of players in the tournament with more wins."""
    return rank_rows(records, TOURNAMENT_KEY, ["wins"], "win_rank")


def compute_rank_changes(standings: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the rows of the ranked standings that new matches change, with their old and new values.

    Only tournaments with a new match are re-ranked.
    """
    affected = join_lookup(
        standings,
        matches.select(TOURNAMENT_KEY).distinct(),
        TOURNAMENT_KEY,
        "left_semi",
    )
    updated = materialize(
        add_results(affected.withColumnRenamed("win_rank", "old_win_rank"), matches)
    )
    return with_win_ranks(updated).filter(
        "matches <> old_matches OR win_rank <> old_win_rank"
    )
