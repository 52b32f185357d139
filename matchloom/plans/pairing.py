"""Jobs that generate next-round pairings and expose the intermediate pairing steps."""

from pyspark.sql import DataFrame, SparkSession

from matchloom.operators import history, meetings, progress
from matchloom.operators.pairing import brackets, sheets
from matchloom.operators.pairing.draw import DEFAULT_SEED
from matchloom.operators.pairing.fields import Fields
from matchloom.sources.store import (
    Replace,
    Store,
    read_current_tables,
    read_current_players_and_matches,
)


def swiss_pairings(
    spark: SparkSession, source: str, store: str | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate Swiss pairings for the next round of each tournament.

    Players with similar records are paired without rematches, and a bye is assigned if the player count is odd.
    Tournaments with no boards are written to the store's ``unpaired_tournaments`` table with the reason.
    """
    players, matches = read_current_players_and_matches(spark, source, store)
    pairing_result = sheets.next_round(
        Fields.from_matches(players, matches), matches, seed
    )
    unpaired = pairing_result.outcomes.filter("n_boards = 0").select(
        "tournament_id", "outcome", "n_players"
    )
    Store(spark, store).write(unpaired_tournaments=Replace(unpaired))
    return sheets.with_player_names(pairing_result.boards, players)


def pairing_outcomes(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return the pairing status of each tournament's next round.

    ``FIRST_ROUND`` and ``PAIRED`` produce boards. ``INCOMPLETE``, ``DECIDED``, ``NO_BYE_CANDIDATE`` and
    ``NO_VALID_PAIRING`` do not. This is cheaper than generating the pairing sheets.
    """
    players, matches = read_current_players_and_matches(spark, source, store)
    outcomes = sheets.pairing_outcomes(Fields.from_matches(players, matches), matches)
    return outcomes.selectExpr(
        "tournament_id", "outcome AS status", "n_players", "n_boards"
    )


def first_round_pairings(
    spark: SparkSession, source: str, seed: int = DEFAULT_SEED, store: str | None = None
) -> DataFrame:
    """Generate random first-round pairings for each tournament, deterministic for a given seed.

    Existing matches are ignored. If the player count is odd, board 1 is the bye, with the same id on both sides.
    """
    return sheets.first_round_pairings(
        *read_current_tables(spark, source, store, "players"), seed
    )


def bye_eligible(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return the players who are still eligible for a bye."""
    return progress.filter_bye_eligible(
        *read_current_tables(spark, source, store, "players")
    )


def select_byes(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Select the bye recipient for each tournament with an odd player count.

    The recipient is the player with the fewest wins among the ``n_candidates`` without a previous bye, or null
    if there are no candidates. The bye is only proposed here; ``report_byes`` records it.
    """
    return progress.select_byes(*read_current_players_and_matches(spark, source, store))


def balance_brackets(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Assign players to even-sized brackets in tournaments that are ready for another round.

    Returns one row per player to be paired. ``pos`` is the position by ascending wins. ``bracket`` is the win
    count of the assigned group, which is lower than the player's own if they move down to fill an odd-sized group.
    """
    return brackets.balance_brackets(
        Fields.from_matches(*read_current_players_and_matches(spark, source, store))
    )


def pair_brackets(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return the first rematch-free pairing of each bracket, or one row marking the bracket infeasible.

    Shows where rematches block pairing before any bracket is widened. ``pos`` is the position of ``id1``, or
    of the first player of a bracket that is not ``feasible``.
    """
    players, matches = read_current_players_and_matches(spark, source, store)
    return brackets.pair_brackets(Fields.from_matches(players, matches), matches)


def widen_brackets(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Return each bracket's pairs after widening infeasible brackets with players from higher ones.

    The pairs match those of ``swiss_pairings``. A tournament that runs out of players to add returns a single
    row, for the bracket that is not ``feasible``.
    """
    players, matches = read_current_players_and_matches(spark, source, store)
    return brackets.widen_brackets(Fields.from_matches(players, matches), matches)


def whole_field_pairings(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Compute a maximum matching of each tournament's players, even where bracket pairing fails.

    Returns one row per player to be paired, with a null ``opponent_id`` for unmatched players. The result is
    locally optimal: no two pairs can swap opponents to reduce their win gaps without a rematch.
    """
    players, matches = read_current_players_and_matches(spark, source, store)
    return brackets.whole_field_pairings(Fields.from_matches(players, matches), matches)


def open_opponents(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Count each player's remaining opponents to detect tournaments that are running out of valid pairings.

    ``met`` counts distinct past opponents. ``open_in_field`` and ``open_in_group`` count unplayed opponents in
    the tournament and in the player's win group, respectively.
    """
    return meetings.open_opponents(
        *read_current_players_and_matches(spark, source, store)
    )


def pairing_quality(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Measure how evenly matched each tournament's past pairings were.

    A game's gap is the difference between its players' prior win counts. ``level_games`` counts games with a
    zero gap, and ``upsets`` counts games won by the player with fewer prior wins.
    """
    return history.pairing_quality(
        *read_current_tables(spark, source, store, "match_records")
    )
