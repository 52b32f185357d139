"""Jobs that audit manual pairing sheets, stored matches, registrations and pending reports."""

from pyspark.sql import DataFrame, SparkSession

from matchloom.operators import audits, history, proposals
from matchloom.operators.pairing.draw import DEFAULT_SEED
from matchloom.sources.store import (
    read_current_tables,
    read_current_players_and_matches,
)
from matchloom.sources.tables import read_table


def player_names(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Look up the player name for every id on the proposed sheets.

    Unregistered ids have a null name, but so may registered players; ``is_registered`` distinguishes them.
    """
    return proposals.player_names(
        *read_current_tables(spark, source, store, "players", "proposed_pairs")
    )


def flag_rematches(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Flag the proposed boards whose two players have already played each other.

    Any match between them in the same tournament counts, regardless of the winner and including draws.
    """
    return proposals.flag_rematches(
        *read_current_tables(spark, source, store, "proposed_pairs", "match_records")
    )


def validate_pairing_sheets(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Count the rule violations on each proposed sheet and report whether it is valid to post.

    Violations are boards with a null or unknown id, rematches, repeat byes, and players assigned to multiple
    boards or to none. A valid sheet has no violations, and has one bye if the player count is odd and none otherwise.
    """
    return proposals.validate_sheets(
        *read_current_tables(
            spark, source, store, "players", "match_records", "proposed_pairs"
        )
    )


def compare_pairing_sheets(
    spark: SparkSession, source: str, seed: int = DEFAULT_SEED, store: str | None = None
) -> DataFrame:
    """Compare each proposed sheet with the sheet generated by the pairing rules.

    A valid sheet can still pair players unevenly. This counts the pairs on each sheet and on both, and sums
    each sheet's win differences. ``outcome`` indicates whether a sheet was due at all.
    """
    return proposals.compare_sheets(
        *read_current_tables(
            spark, source, store, "players", "match_records", "proposed_pairs"
        ),
        seed
    )


def audit_byes(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """Check whether each recorded bye went to one of the eligible players with the fewest wins.

    A bye is a free win, so giving one to a strong player can decide a tournament. The verdict is ``FAIR``,
    ``NOT_WEAKEST``, ``SECOND_BYE`` or, for an unregistered id, ``UNKNOWN_PLAYER``.
    """
    return history.audit_byes(*read_current_players_and_matches(spark, source, store))


def audit_matches(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Find stored matches that reference unknown players or violate the rules of play.

    The findings are ``UNKNOWN_WINNER``, ``UNKNOWN_LOSER``, ``NO_WINNER``, ``SELF_MATCH``, ``REMATCH`` and
    ``SECOND_BYE``. For the last two, ``first_match_id`` identifies the original match.
    """
    return audits.audit_matches(*read_current_players_and_matches(spark, source, store))


def missing_results(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Find players whose missing results block a round, and count their pending reports.

    ``behind`` is the tournament's highest match count minus the player's own. If no report is pending, the
    result has to be requested from the player.
    """
    return audits.missing_results(
        *read_current_tables(
            spark, source, store, "players", "match_records", "result_reports"
        )
    )


def disputed_reports(spark: SparkSession, source: str) -> DataFrame:
    """Find results that were reported more than once, and flag those whose reports conflict."""
    return audits.disputed_reports(read_table(spark, source, "result_reports"))


def duplicate_registrations(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Find possible duplicate registrations within each tournament.

    ``same_member_as`` and ``same_name_as`` reference the first player with the same member id, or with the same name
    ignoring case and whitespace. Different players may share a name, so no registration is removed.
    """
    return audits.duplicate_registrations(
        *read_current_tables(spark, source, store, "players")
    )
