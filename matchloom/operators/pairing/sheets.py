"""Build each tournament's next-round pairing sheet, or report why it cannot be paired."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from matchloom.functions.expressions import BOARD_KEY, PLAYER_KEY, TOURNAMENT_KEY
from matchloom.operators.meetings import join_player_column
from matchloom.operators.pairing.brackets import pair_pools, find_unpairable_tournaments
from matchloom.operators.pairing.draw import DEFAULT_SEED, draw_boards
from matchloom.operators.pairing.fields import Fields
from matchloom.operators.progress import count_rows_by_tournament
from matchloom.operators.skew import join_lookup, get_slice_width
from matchloom.scratch import materialize

# Shown in place of the opponent's name when a player has a bye.
BYE_LABEL = "Give a Bye"

_OUTCOME_EXPR = """
    CASE WHEN status <> 'READY' THEN status
         WHEN pool_size = 0 THEN 'NO_BYE_CANDIDATE'
         WHEN failed THEN 'NO_VALID_PAIRING'
         ELSE 'PAIRED' END
"""


@dataclass(frozen=True)
class NextRound:
    """The result of pairing the next round.

    ``boards`` has ``board``, ``id1`` and ``id2``, with equal ids for a bye. ``outcomes`` has one row per tournament.
    """

    boards: DataFrame
    outcomes: DataFrame


def next_round(
    fields: Fields,
    matches: DataFrame,
    seed: int = DEFAULT_SEED,
    event: str = "tournament_id",
) -> NextRound:
    """Draw the first round of tournaments that have not started, and pair those that are ready.

    The bye, if any, is board 1 and the pairs follow in ascending order of wins. The round is not recorded.
    """
    pairs = materialize(pair_pools(fields, matches, widen=True).drop("pos", "bracket"))
    outcomes = _derive_outcomes(fields, pairs.filter("NOT feasible"))
    paired_tournaments = outcomes.filter("outcome = 'PAIRED'")
    bye_boards = paired_tournaments.filter("bye_id IS NOT NULL").selectExpr(
        "*", "1L AS board", "bye_id AS id1", "bye_id AS id2"
    )
    paired_boards = join_lookup(
        pairs, paired_tournaments, TOURNAMENT_KEY, "inner"
    ).selectExpr("*", "pair_no + n_players % 2 AS board")

    new_tournaments = fields.starting()
    first_round_boards = draw_boards(
        join_lookup(
            fields.records.select(PLAYER_KEY),
            new_tournaments,
            TOURNAMENT_KEY,
            "left_semi",
        ),
        new_tournaments,
        seed,
        event,
    )
    boards = first_round_boards.union(
        bye_boards.select(first_round_boards.columns)
    ).union(paired_boards.select(first_round_boards.columns))
    return NextRound(boards, outcomes.drop("bye_id"))


def pairing_outcomes(fields: Fields, matches: DataFrame) -> DataFrame:
    """Return the same outcomes as ``next_round`` without computing the boards."""
    return _derive_outcomes(fields, find_unpairable_tournaments(fields, matches)).drop(
        "bye_id"
    )


def first_round_pairings(players: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return first-round pairings for every tournament, regardless of match history."""
    large_tournaments = materialize(
        count_rows_by_tournament(players, "n_players").filter(
            f"n_players > {get_slice_width(players)}"
        )
    )
    return _format_boards(draw_boards(players, large_tournaments, seed))


def with_player_names(boards: DataFrame, players: DataFrame) -> DataFrame:
    """Add both players' names to each board and format it for display."""
    return _format_boards(
        join_player_column(boards, players, "name", name1="id1", name2="id2")
    )


def seats(boards: DataFrame) -> DataFrame:
    """Explode boards into per-player ``board`` and ``opponent_id``. A player with a bye is their own opponent."""
    return boards.selectExpr(
        "*", "explode(array_distinct(array(id1, id2))) AS player_id"
    ).selectExpr(*PLAYER_KEY, "board", "if(player_id = id1, id2, id1) AS opponent_id")


def build_player_assignments(
    records: DataFrame, statuses: DataFrame, boards: DataFrame
) -> DataFrame:
    """Return each player's record, tournament status, board and opponent."""
    assignments = join_lookup(
        records.join(seats(boards), PLAYER_KEY, "left"),
        statuses.select(*TOURNAMENT_KEY, "status"),
        TOURNAMENT_KEY,
    )
    return assignments.select(
        *PLAYER_KEY, "wins", "matches", "status", "board", "opponent_id"
    )


def _format_boards(boards: DataFrame) -> DataFrame:
    return boards.selectExpr(
        *BOARD_KEY,
        "id1",
        "name1",
        "id2",
        f"if(id1 = id2, '{BYE_LABEL}', name2) AS name2",
        "id1 = id2 AS is_bye",
    )


def _derive_outcomes(fields: Fields, unpairable: DataFrame) -> DataFrame:
    return (
        fields.summary.join(
            unpairable.selectExpr("tournament_id", "true AS failed"),
            TOURNAMENT_KEY,
            "left",
        )
        .selectExpr(
            "tournament_id",
            "status",
            f"{_OUTCOME_EXPR} AS outcome",
            "n_players",
            "played",
            "bye_id",
        )
        .selectExpr(
            "*",
            "if(outcome IN ('FIRST_ROUND', 'PAIRED'), (n_players + 1) DIV 2, 0) AS n_boards",
        )
    )
