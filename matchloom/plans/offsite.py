"""Jobs that exchange tournaments with other sites through CSV exports or call logs."""

from pyspark.sql import DataFrame, SparkSession

from matchloom.functions.expressions import PLAYER_KEY, REQUEST_KEY, TOURNAMENT_KEY
from matchloom.operators import replay
from matchloom.operators.integrity import (
    find_export_blockers,
    validate_exports,
    key_violations,
)
from matchloom.operators.pairing.draw import DEFAULT_SEED
from matchloom.operators.progress import count_players_and_matches
from matchloom.operators.skew import (
    join_lookup,
    filter_tournaments,
    exclude_tournaments,
)
from matchloom.operators.standings import with_records
from matchloom.plans.league import League
from matchloom.scratch import keeps_only_result, materialize
from matchloom.session import LENIENT_JSON, configured
from matchloom.sources.calls import parse_calls
from matchloom.sources.exports import (
    LINE_KEY,
    exported_matches,
    exported_players,
    format_lines,
    parse_lines,
)
from matchloom.sources.store import Replace, Store
from matchloom.sources.tables import read_table


def load_tables(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Load the exports into typed tables, quarantine malformed lines, and return every parsed line.

    Each run overwrites the store's ``exported_players``, ``exported_matches`` and ``malformed_lines`` tables.
    Only the line format is validated here; ``check_integrity`` validates the keys.
    """
    lines = materialize(parse_lines(read_table(spark, source, "dump_lines")))
    Store(spark, store).write(
        exported_players=Replace(exported_players(lines)),
        exported_matches=Replace(exported_matches(lines)),
        malformed_lines=Replace(
            lines.filter("NOT well_formed").select(*LINE_KEY, "line_text")
        ),
    )
    return lines.drop("line_text")


def check_integrity(spark: SparkSession, source: str) -> DataFrame:
    """Find exported lines that have a null or duplicate id, or that reference an unknown player.

    Returns one row per line and violation: ``NULL_KEY``, ``DUPLICATE_KEY``, ``UNKNOWN_WINNER`` or ``UNKNOWN_LOSER``.
    Malformed lines are skipped.
    """
    lines = parse_lines(read_table(spark, source, "dump_lines"))
    return key_violations(materialize(lines.drop("line_text")))


def import_tournaments(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Overwrite tournaments from valid exports, quarantine invalid exports, and return the stored row counts.

    Each export is ``ADMITTED`` or ``REFUSED`` as a whole. A single malformed line or key violation rejects it, and
    it is copied to ``refused_exports``. Tournaments with ``NO_EXPORT`` are left unchanged.
    """
    league = League.open(spark, source, store)
    dump_lines = read_table(spark, source, "dump_lines")
    lines = materialize(parse_lines(dump_lines).drop("line_text"))
    outcomes = materialize(validate_exports(dump_lines, lines))
    accepted = outcomes.filter("outcome = 'ADMITTED'")
    valid_lines = filter_tournaments(lines, accepted)
    league.rewrite(
        players=Replace(
            exclude_tournaments(league.players, accepted).unionByName(
                exported_players(valid_lines)
            )
        ),
        match_records=Replace(
            exclude_tournaments(league.matches, accepted).unionByName(
                exported_matches(valid_lines)
            )
        ),
        refused_exports=Replace(
            join_lookup(
                dump_lines,
                outcomes.filter("outcome = 'REFUSED'"),
                TOURNAMENT_KEY,
                "inner",
            )
        ),
    )
    summary = outcomes.drop("reasons").join(
        count_players_and_matches(league.players, league.matches),
        TOURNAMENT_KEY,
        "full",
    )
    return summary.fillna({"outcome": "NO_EXPORT", "n_players": 0, "n_matches": 0})


def export_tournaments(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Export tournaments as CSV lines that ``import_tournaments`` accepts, and return the lines.

    Each tournament is exported in full or skipped. The store's ``exported_lines`` has the same schema as
    ``dump_lines``. ``unexported_tournaments`` lists those that the format cannot represent, because of a ``DRAW``,
    an ``UNKNOWN_PLAYER`` or an ``ID_OUT_OF_RANGE``.
    """
    league = League.open(spark, source, store)
    validated = materialize(find_export_blockers(league.players, league.matches))
    exportable = validated.filter("size(reasons) = 0")
    lines = format_lines(
        exportable,
        filter_tournaments(league.players, exportable),
        filter_tournaments(league.matches, exportable),
    )
    league.store.write(
        exported_lines=Replace(lines),
        unexported_tournaments=Replace(validated.filter("size(reasons) > 0")),
    )
    return league.store.read("exported_lines")


def replay_call_log(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Rebuild players and matches from the call log, quarantine rejected calls, and return the player records.

    The nth registration in a log gets player id n, even after deletions. Writes ``replayed_players``,
    ``replayed_matches`` and ``refused_calls`` to the store.
    """
    validated_calls = _load_validated_calls(spark, source)
    players, matches = replay.build_final_tables(validated_calls)
    table_store = Store(spark, store)
    table_store.write(
        replayed_players=Replace(players),
        replayed_matches=Replace(matches),
        refused_calls=Replace(
            validated_calls.filter("reason IS NOT NULL").select(
                *REQUEST_KEY, "body", "reason"
            )
        ),
    )
    records = with_records(
        table_store.read("replayed_players"), table_store.read("replayed_matches")
    )
    return records.select(*PLAYER_KEY, "name", "had_bye", "wins", "matches")


def answer_logged_calls(
    spark: SparkSession, source: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the expected point-in-time response to each logged query, to audit what clients received.

    Line 0 of a response has the player count and, for pairings, the outcome. Lines from 1 hold the standings or the
    pairing boards. Queries with the same response share one copy of these lines, listed under the ``answer_seq``
    that line 0 references.
    """
    return replay.build_call_responses(
        _load_validated_calls(spark, source, "body"), seed
    )


@keeps_only_result
def _load_validated_calls(
    spark: SparkSession, source: str, *unneeded: str
) -> DataFrame:
    with configured(spark, LENIENT_JSON):
        return replay.validate_calls(
            parse_calls(read_table(spark, source, "call_log")).drop(*unneeded)
        )
