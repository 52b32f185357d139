"""Member statistics. A ``member_id`` is stable across tournaments and is null for guests."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from matchloom.functions.expressions import (
    IS_DECISIVE,
    MATCH_KEY,
    PLAYER_KEY,
    HAS_DISTINCT_PLAYERS,
    exprs,
)
from matchloom.operators.meetings import join_player_column
from matchloom.operators.progress import find_champions
from matchloom.operators.skew import (
    join_lookup,
    over_clause,
    choose_num_partitions,
    get_slice_width,
)
from matchloom.operators.standings import with_records
from matchloom.scratch import materialize, materialize_with_metrics
from matchloom.session import configured

MEMBER_PAIR = ["member_lo", "member_hi"]

# Allows tables that are co-partitioned on a subset of their join keys to be joined without a shuffle.
_COPARTITION_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Broadcast threshold for member values, in slices: by default 262,144 id-value pairs, or 4 MiB.
_BROADCAST_SLICES = 16


def member_games(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Return matches between two different members, with ``lo_won`` and ``hi_won`` flags. Both are false for a draw."""
    members = players.filter("member_id IS NOT NULL")
    return (
        join_player_column(
            matches.filter(HAS_DISTINCT_PLAYERS),
            members,
            "member_id",
            winner="winner_id",
            loser="loser_id",
        )
        .filter("winner <> loser")
        .selectExpr(
            *MATCH_KEY,
            "played_at",
            "least(winner, loser) AS member_lo",
            "greatest(winner, loser) AS member_hi",
            f"{IS_DECISIVE} AND winner < loser AS lo_won",
            f"{IS_DECISIVE} AND winner > loser AS hi_won",
        )
    )


def head_to_head(games: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate the head-to-head record of each member pair that has played, grouped by ``group_columns``."""
    return games.groupBy(*group_columns, *MEMBER_PAIR).agg(
        *exprs(
            "count(*) AS n_games",
            "count_if(lo_won) AS lo_wins",
            "count_if(hi_won) AS hi_wins",
            "count_if(lo_won = hi_won) AS draws",
            "max(played_at) AS last_played_at",
        )
    )


def with_member_values(df: DataFrame, members: DataFrame, column: str) -> DataFrame:
    """Add a column of ``members`` for both sides, as ``<column>_lo`` and ``<column>_hi``."""
    for side in ("lo", "hi"):
        lookup = members.selectExpr(
            f"member_id AS member_{side}", f"{column} AS {column}_{side}"
        )
        df = join_lookup(df, lookup, [f"member_{side}"])
    return df


@contextmanager
def resident_pairs(
    pairs: DataFrame, n_pairs: int
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Yield a variant of ``with_member_values`` that joins to the materialized ``pairs`` without reshuffling them.

    Small member tables are broadcast. Otherwise the pairs are shuffled once, each to the bucket (``cell``) of its
    lower-degree member, to avoid skew from very active members. Each value is then sent once to every bucket that needs it.
    """
    member_ids_expr = "explode(array(member_lo, member_hi)) AS member_id"
    n_partitions = choose_num_partitions(pairs, n_pairs)
    degrees, metrics = materialize_with_metrics(
        pairs.selectExpr(member_ids_expr).groupBy("member_id").count(),
        n_members="count(*)",
    )
    if metrics["n_members"] <= _BROADCAST_SLICES * get_slice_width(pairs):
        yield lambda members, column: with_member_values(
            pairs, broadcast(members), column
        )
        return

    bucket_expr = f"pmod(xxhash64(if(count_lo <= count_hi, member_lo, member_hi)), {4 * n_partitions}) AS cell"
    with_degrees = with_member_values(pairs, degrees, "count")
    cached_pairs = (
        materialize(with_degrees.selectExpr(*pairs.columns, bucket_expr))
        .repartition(n_partitions, "cell")
        .persist()
    )
    routing_table = (
        cached_pairs.selectExpr("cell", member_ids_expr)
        .distinct()
        .repartition(n_partitions, "member_id")
        .persist()
    )

    def with_values(members: DataFrame, column: str) -> DataFrame:
        df = cached_pairs
        routed_values = (
            routing_table.join(members, "member_id")
            .select("cell", "member_id", column)
            .repartition(n_partitions, "cell")
        )
        for side in ("lo", "hi"):
            join_key = ["cell", f"member_{side}"]
            df = df.join(
                routed_values.toDF(*join_key, f"{column}_{side}"), join_key, "left"
            )
        return df

    try:
        with configured(pairs.sparkSession, _COPARTITION_JOIN_CONF):
            yield with_values
    finally:
        routing_table.unpersist()
        cached_pairs.unpersist()


def career_records(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Count each member's tournaments, wins, draws, matches and titles."""
    records = materialize(with_records(players.drop("name"), matches))
    titles = find_champions(records).selectExpr(*PLAYER_KEY, "true AS title")
    return (
        records.filter("member_id IS NOT NULL")
        .join(titles, PLAYER_KEY, "left")
        .groupBy("member_id")
        .agg(
            *exprs(
                "count(DISTINCT tournament_id) AS n_tournaments",
                "sum(wins) AS wins",
                "sum(draws) AS draws",
                "sum(matches) AS matches",
                "count(title) AS titles",
            )
        )
    )


def win_streaks(games: DataFrame) -> DataFrame:
    """Compute each member's longest and current win streak, in chronological order across all tournaments.

    Range partitioning splits game histories into similarly sized segments, even for very active members. Only three
    streaks per segment are needed: the longest, plus the first and last, which may continue in adjacent partitions.
    """
    order_columns = ["played_at", *MATCH_KEY]
    segment_key = ["member_id", "stretch"]
    partial_streaks = (
        games.filter("played_at IS NOT NULL")
        .selectExpr(
            *order_columns,
            "stack(2, member_lo, lo_won, member_hi, hi_won) AS (member_id, won)",
        )
        .repartitionByRange("member_id", *order_columns)
        .selectExpr("*", "spark_partition_id() AS stretch")
        .selectExpr(
            "*",
            f"count_if(NOT won) {over_clause(segment_key, order_columns, 'ROWS UNBOUNDED PRECEDING')} AS run",
        )
        .groupBy(*segment_key, "run")
        .agg(
            *exprs(
                "count(*) AS n",
                "count_if(won) AS wins",
                "min(played_at) FILTER (WHERE won) AS started_at",
            )
        )
        .selectExpr("*", "struct(run, wins, started_at) AS piece")
    )
    segments = partial_streaks.groupBy(segment_key).agg(
        *exprs(
            "sum(n) AS n",
            "max(run) AS breaks",
            "array_distinct(array(min(piece), max(piece), max_by(piece, struct(wins, -run)))) AS pieces",
        )
    )
    merged_streaks = (
        segments.selectExpr(
            "member_id",
            "pieces",
            f"sum(n) {over_clause(['member_id'])} AS n_games",
            f"sum(breaks) {over_clause(['member_id'], ['stretch'])} - breaks AS earlier_breaks",
        )
        .selectExpr("member_id", "n_games", "earlier_breaks", "inline(pieces)")
        .selectExpr(
            "member_id", "n_games", "earlier_breaks + run AS run", "wins", "started_at"
        )
        .groupBy("member_id", "n_games", "run")
        .agg(*exprs("sum(wins) AS wins", "min(started_at) AS started_at"))
    )
    return merged_streaks.groupBy("member_id", "n_games").agg(
        *exprs(
            "max(wins) AS longest_streak",
            "max_by(started_at, struct(wins, -run)) AS streak_started_at",
            "max_by(wins, run) AS current_streak",
        )
    )
