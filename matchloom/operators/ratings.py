"""Member ratings computed from the output of ``member_games`` in a fixed number of iterations.

Games are aggregated once per member pair. Each iteration is then a join and an aggregation whose result
is materialized as a table, so the member list is never collected on a single node.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from matchloom.functions.calendar import month_label, utc_month
from matchloom.functions.expressions import exprs
from matchloom.operators.members import head_to_head, with_member_values
from matchloom.operators.skew import join_lookup, choose_num_partitions, get_slice_width
from matchloom.scratch import (
    drop_temporary_table,
    keeps_only_result,
    materialize,
    materialize_with_metrics,
)

# Elo parameters: the starting rating, and the rating difference that corresponds to 10:1 odds.
INITIAL_RATING = 1500.0
ELO_SCALE = 400

# A rating changes by at most 20 points per game and 700 points per month.
K_FACTOR = 20
MAX_MONTHLY_K = 700

_SHARD_KEY = ["member_id", "shard"]


@keeps_only_result
def elo_ratings(games: DataFrame) -> DataFrame:
    """Compute each member's Elo rating at the end of every month (UTC) in which they played.

    Expected scores use the ratings at the start of the month, so only months are processed sequentially.
    """
    dated_games = games.filter("played_at IS NOT NULL").withColumn(
        "month", utc_month("played_at")
    )
    scores = head_to_head(dated_games, "month").selectExpr(
        "member_lo", "member_hi", "n_games", "lo_wins + draws / 2 AS lo_score", "month"
    )
    scores, metrics = materialize_with_metrics(
        scores, partition_by="month", months="collect_set(month)"
    )

    ratings = scores.limit(0).selectExpr(
        "member_lo AS member_id", "n_games", "lo_score AS rating", "month"
    )
    monthly_ratings = [ratings]
    expected_score_expr = f"1 / (1 + power(10, (rating_hi - rating_lo) / {ELO_SCALE}))"
    rating_delta_expr = f"coalesce(least({K_FACTOR}, {MAX_MONTHLY_K} / sum(n_games)) * sum(surprise), 0)"
    for month in sorted(metrics["months"]):
        residuals = (
            with_member_values(scores.filter(col("month") == month), ratings, "rating")
            .fillna(INITIAL_RATING, ["rating_lo", "rating_hi"])
            .selectExpr(
                "*", f"lo_score - n_games * {expected_score_expr} AS lo_surprise"
            )
            .selectExpr(
                "stack(2, member_lo, lo_surprise, member_hi, -lo_surprise) AS (member_id, surprise)",
                "n_games",
            )
        )
        ratings = materialize(
            residuals.unionByName(
                ratings.select("member_id", "rating"), allowMissingColumns=True
            )
            .groupBy("member_id")
            .agg(
                *exprs(
                    "sum(n_games) AS n_games",
                    f"coalesce(max(rating), {INITIAL_RATING}) + {rating_delta_expr} AS rating",
                )
            )
        )
        monthly_ratings.append(
            ratings.filter("n_games > 0").withColumn("month", lit(month))
        )
    return reduce(DataFrame.unionByName, monthly_ratings).select(
        "member_id", month_label("month").alias("play_month"), "n_games", "rating"
    )


@keeps_only_result
def win_graph_rank(
    games: DataFrame, updates: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over loser-to-winner edges. Scores have a mean of 1.

    Undefeated members are dangling nodes, whose score is redistributed evenly to all members. Their mass
    is whatever was not propagated along an edge, so a single total per iteration accounts for it.
    """
    edge_cols = exprs(
        "if(lo_won, member_hi, member_lo) AS member_id",
        "if(lo_won, member_lo, member_hi) AS winner",
    )
    edges, edge_metrics = materialize_with_metrics(
        games.filter("lo_won OR hi_won").groupBy(*edge_cols).count(), links="count(*)"
    )
    members, member_metrics = materialize_with_metrics(
        edges.selectExpr("stack(2, member_id, count, winner, 0L) AS (member_id, lost)")
        .groupBy("member_id")
        .agg(
            *exprs(
                "sum(lost) AS losses",
                f"count_if(lost > 0) DIV {get_slice_width(games)} AS last_shard",
            )
        ),
        n="count(*)",
    )
    links = _build_sharded_links(edges, members, edge_metrics["links"]).persist()
    scores = members.selectExpr("member_id", "last_shard", "1D AS score")
    previous_contributions = None
    try:
        for _ in range(updates if member_metrics["n"] else 0):
            scored_links = links.join(
                scores.selectExpr("*", "explode(sequence(0, last_shard)) AS shard"),
                _SHARD_KEY,
            )
            contributions, contribution_metrics = materialize_with_metrics(
                scored_links.selectExpr(
                    "winner AS member_id", "0L AS last_shard", "score * share AS credit"
                )
                .union(scores.selectExpr("member_id", "last_shard", "0D AS credit"))
                .groupBy("member_id")
                .agg(*exprs("max(last_shard) AS last_shard", "sum(credit) AS credit")),
                total="sum(credit)",
            )
            base_score = (
                1 - damping * contribution_metrics["total"] / member_metrics["n"]
            )
            drop_temporary_table(previous_contributions)
            scores, previous_contributions = (
                contributions.withColumn("score", base_score + damping * col("credit")),
                contributions,
            )
    finally:
        links.unpersist()
    return scores.select("member_id", "score")


def _build_sharded_links(
    edges: DataFrame, members: DataFrame, n_links: int
) -> DataFrame:
    """Compute each winner's ``share`` of a loser's score, partitioned and sorted once for all iterations.

    The links of a member who lost to many opponents are split across shards to limit skew.
    """
    return (
        join_lookup(edges, members, ["member_id"])
        .selectExpr(
            "member_id",
            "pmod(xxhash64(winner), last_shard + 1) AS shard",
            "winner",
            "count / losses AS share",
        )
        .repartition(choose_num_partitions(edges, n_links), *_SHARD_KEY)
        .sortWithinPartitions(*_SHARD_KEY)
    )
