"""Aggregations across all tournaments by discipline and calendar month (UTC)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from matchloom.functions.calendar import month_label, utc_month
from matchloom.functions.expressions import (
    IS_BYE,
    IS_DECISIVE,
    PLAYER_KEY,
    TOURNAMENT_KEY,
    exprs,
)
from matchloom.operators.skew import join_lookup, over_clause

SEASON_KEY = ["discipline", "play_month"]


def with_discipline(df: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Add the tournament's ``discipline``, defaulting to ``unknown`` if it is null or the tournament is missing."""
    joined = join_lookup(
        df, tournaments.select(*TOURNAMENT_KEY, "discipline"), TOURNAMENT_KEY
    )
    return joined.fillna("unknown", ["discipline"])


def season_rollup(tournaments: DataFrame, matches: DataFrame) -> DataFrame:
    """Count matches, byes, draws and tournaments by discipline and month, with subtotals and a grand total.

    Matches are pre-aggregated to one row per tournament and month before the cube multiplies the rows.
    """
    aggregations = {
        "n_matches": "count(*)",
        "n_byes": f"count_if({IS_BYE})",
        "n_draws": "count_if(is_draw)",
    }
    monthly_counts = (
        matches.groupBy(*TOURNAMENT_KEY, utc_month("played_at").alias("month"))
        .agg(
            *exprs(
                *(f"{agg_expr} AS {name}" for name, agg_expr in aggregations.items())
            )
        )
        .withColumn("play_month", coalesce(month_label("month"), lit("unknown")))
    )
    return (
        with_discipline(monthly_counts, tournaments)
        .cube(SEASON_KEY)
        .agg(
            *exprs(
                "array('both', 'discipline', 'month', 'total')[int(grouping_id())] AS grain",
                *(f"sum({name}) AS {name}" for name in aggregations),
                "count(DISTINCT tournament_id) AS n_tournaments",
            )
        )
        .fillna("all", SEASON_KEY)
        .select("grain", *SEASON_KEY, *aggregations, "n_tournaments")
    )


def build_season_leaderboards(
    tournaments: DataFrame, players: DataFrame, matches: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` members by wins in each discipline and month.

    Spark applies the limit on ``place`` before the final shuffle, so each task emits only its local top N.
    """
    wins = (
        matches.filter(f"played_at IS NOT NULL AND {IS_DECISIVE}")
        .groupBy(
            *TOURNAMENT_KEY,
            col("winner_id").alias("player_id"),
            utc_month("played_at").alias("month"),
        )
        .count()
        .join(players.filter("member_id IS NOT NULL"), PLAYER_KEY)
    )
    return (
        with_discipline(wins, tournaments)
        .groupBy("discipline", "month", "member_id")
        .agg(*exprs("sum(count) AS wins"))
        .selectExpr(
            "*",
            f"row_number() {over_clause(['discipline', 'month'], ['wins DESC', 'member_id'])} AS place",
        )
        .filter(col("place") <= top_n)
        .withColumn("play_month", month_label("month"))
        .selectExpr(*SEASON_KEY, "bigint(place) AS place", "member_id", "wins")
    )
