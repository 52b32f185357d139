"""Played pairs, player lookups and remaining opponent counts."""

from pyspark.sql import DataFrame

from matchloom.functions.expressions import (
    PLAYER_KEY,
    TOURNAMENT_KEY,
    HAS_DISTINCT_PLAYERS,
    exprs,
    unordered_pair,
)
from matchloom.operators.skew import join_lookup, over_clause
from matchloom.operators.standings import with_wins
from matchloom.scratch import materialize


def get_played_pairs(matches: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``id_lo`` and ``id_hi`` for every match between two different players. Rematches are not deduplicated."""
    pair_exprs = unordered_pair("winner_id", "loser_id")
    return matches.filter(HAS_DISTINCT_PLAYERS).selectExpr(
        "tournament_id", *pair_exprs, *extra_columns
    )


def filter_registered(df: DataFrame, players: DataFrame, *id_columns: str) -> DataFrame:
    """Keep rows in which every id column references a player registered in the tournament."""
    for id_column in id_columns:
        player_ids = players.selectExpr("tournament_id", f"player_id AS {id_column}")
        df = join_lookup(df, player_ids, [*TOURNAMENT_KEY, id_column], "left_semi")
    return df


def join_player_column(
    df: DataFrame,
    players: DataFrame,
    value_expr: str,
    how: str = "inner",
    **id_columns: str,
) -> DataFrame:
    """Look up a ``players`` value for each id column, e.g. ``join_player_column(boards, players, "name", name1="id1")``."""
    for output_column, id_column in id_columns.items():
        lookup = players.selectExpr(
            "tournament_id",
            f"player_id AS {id_column}",
            f"{value_expr} AS {output_column}",
        )
        df = join_lookup(df, lookup, [*TOURNAMENT_KEY, id_column], how)
    return df


def open_opponents(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Count each player's past opponents, and the unplayed ones both overall and among players with equal wins.

    Unplayed counts are derived by subtraction to avoid enumerating unplayed pairs.
    """
    score_group_key = [*TOURNAMENT_KEY, "wins"]
    records = materialize(with_wins(players.select(PLAYER_KEY), matches))
    opponent_counts = (
        join_player_column(
            get_played_pairs(matches).distinct(),
            records,
            "wins",
            wins_lo="id_lo",
            wins_hi="id_hi",
        )
        .selectExpr(
            "tournament_id",
            "explode(array(id_lo, id_hi)) AS player_id",
            "wins_lo = wins_hi AS level",
        )
        .groupBy(PLAYER_KEY)
        .agg(*exprs("count(*) AS met", "count_if(level) AS met_in_group"))
    )
    group_sizes = (
        records.groupBy(score_group_key)
        .agg(*exprs("count(*) AS group_size"))
        .selectExpr("*", f"sum(group_size) {over_clause(TOURNAMENT_KEY)} AS field_size")
    )
    return join_lookup(
        records.join(opponent_counts, PLAYER_KEY, "left").fillna(
            0, ["met", "met_in_group"]
        ),
        group_sizes,
        score_group_key,
    ).selectExpr(
        *PLAYER_KEY,
        "wins",
        "met",
        "field_size - 1 - met AS open_in_field",
        "group_size - 1 - met_in_group AS open_in_group",
    )
