"""Tournament resets. Players can only be deleted when no match references any of them."""

from pyspark.sql import DataFrame

from matchloom.functions.expressions import (
    PLAYER_KEY,
    REQUEST_KEY,
    TOURNAMENT_KEY,
    exprs,
)
from matchloom.operators.progress import count_rows_by_tournament
from matchloom.operators.skew import join_lookup, filter_tournaments
from matchloom.operators.standings import with_records
from matchloom.scratch import materialize


def evaluate_resets(
    players: DataFrame, matches: DataFrame, requests: DataFrame
) -> DataFrame:
    """Compute the outcome of each distinct reset request, applying each tournament's requests in order.

    A table can only be emptied once, so all outcomes follow from two sequence numbers: the first reset
    of the matches, and the first reset of the players that is not blocked by existing matches.
    """
    affected_players = filter_tournaments(players.select(PLAYER_KEY), requests)
    affected_matches = filter_tournaments(matches, requests)
    player_stats = (
        with_records(affected_players, affected_matches)
        .groupBy(TOURNAMENT_KEY)
        .agg(*exprs("count(*) AS n_players", "max(matches) > 0 AS in_use"))
    )
    tournament_stats = (
        requests.groupBy(TOURNAMENT_KEY)
        .agg(*exprs("min(seq) FILTER (WHERE wipe = 'matches') AS matches_wiped"))
        .join(player_stats, TOURNAMENT_KEY, "left")
        .join(
            count_rows_by_tournament(affected_matches, "n_matches"),
            TOURNAMENT_KEY,
            "left",
        )
        .fillna(0, ["n_players", "n_matches"])
    )
    evaluated_requests = materialize(
        join_lookup(
            requests.select(*REQUEST_KEY, "wipe").distinct(),
            tournament_stats,
            TOURNAMENT_KEY,
        ).selectExpr(
            "*",
            """CASE WHEN wipe IS NULL OR wipe NOT IN ('matches', 'players') THEN 'INVALID'
                    WHEN wipe = 'players' AND in_use AND (seq > matches_wiped) IS NOT TRUE THEN 'REFUSED'
                    ELSE 'DONE' END AS outcome""",
        )
    )
    first_player_resets = (
        filter_applied_resets(evaluated_requests, "players")
        .groupBy(TOURNAMENT_KEY)
        .agg(*exprs("min(seq) AS players_wiped"))
    )
    return join_lookup(
        evaluated_requests, first_player_resets, TOURNAMENT_KEY
    ).selectExpr(
        *REQUEST_KEY,
        "wipe",
        "outcome",
        "CASE seq WHEN matches_wiped THEN n_matches WHEN players_wiped THEN n_players ELSE 0 END AS rows_removed",
        "if(seq >= players_wiped, 0, n_players) AS players_left",
        "if(seq >= matches_wiped, 0, n_matches) AS matches_left",
    )


def filter_applied_resets(evaluated_requests: DataFrame, table_name: str) -> DataFrame:
    """Return the successful reset requests for ``table_name``, either ``matches`` or ``players``."""
    return evaluated_requests.filter(
        (evaluated_requests.wipe == table_name) & (evaluated_requests.outcome == "DONE")
    )
