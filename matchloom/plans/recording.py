"""Jobs that register entrants and record results."""

from pyspark.sql import DataFrame, SparkSession

from matchloom.functions.expressions import (
    BOARD_KEY,
    MATCH_KEY,
    PLAYER_KEY,
    REQUEST_KEY,
    TOURNAMENT_KEY,
)
from matchloom.operators import results, standings
from matchloom.operators.pairing.draw import DEFAULT_SEED
from matchloom.operators.pairing.fields import Fields
from matchloom.operators.pairing.sheets import (
    next_round,
    build_player_assignments,
    with_player_names,
)
from matchloom.plans.league import League
from matchloom.scratch import materialize, materialize_with_metrics, temporary_tables
from matchloom.sources.store import (
    Append,
    Replace,
    Store,
    Upsert,
    read_current_players_and_matches,
)
from matchloom.sources.tables import read_table, read_tables


def register_players(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Register pending entries and return all players, with the entrants flagged ``is_new``.

    All entries are accepted and names are stored verbatim. Ids continue from the tournament's maximum in ``seq``
    order, and the store's ``entry_ledger`` maps each entry to its assigned id.
    """
    league = League.open(spark, source, store)
    entries = read_table(spark, source, "entries")
    league.register(entries)
    return _mark_new(
        league.players,
        league.store.read("entry_ledger", among=entries.select(REQUEST_KEY)),
        PLAYER_KEY,
    )


def report_matches(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Record valid reports and return all matches, with the reported ones flagged ``is_new``.

    Reports that reference an unknown player or request a second bye go to the store's ``refused_reports``. For an
    accepted bye, the player's flag and the match are committed in the same store version.
    """
    league = League.open(spark, source, store)
    reports = read_table(spark, source, "result_reports")
    league.report(reports)
    return _mark_new(
        league.matches,
        league.store.read("report_ledger", among=reports.select(REQUEST_KEY)),
        MATCH_KEY,
    )


def report_byes(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Grant requested byes, at most one per player across all runs, and summarize each player's requests.

    Other reports remain pending. Eligibility depends only on the bye flag, not on byes in the match history.
    ``granted_seq`` identifies the granted request, which is included in ``recorded_byes``.
    """
    league = League.open(spark, source, store)
    bye_requests = read_table(spark, source, "result_reports").filter(
        "loser_id IS NULL"
    )
    league.report(bye_requests)
    processed_requests = league.store.read(
        "report_ledger", among=bye_requests.select(REQUEST_KEY)
    )
    return results.summarize_bye_requests(
        league.players, league.matches, processed_requests
    )


def rejected_reports(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Publish the reports that would be rejected, with reasons, so that submitters can correct them in time.

    The reason is ``UNKNOWN_PLAYER`` or ``ALREADY_HAD_BYE``. No results are recorded, and reports that the store
    has already processed are excluded.
    """
    table_store = Store(spark, store, source)
    reports = read_table(spark, source, "result_reports")
    referenced_players = table_store.read(
        "players", among=results.get_referenced_player_ids(reports)
    )
    validated = results.validate_reports(
        referenced_players, table_store.unseen(reports, "report_ledger", REQUEST_KEY)
    )
    table_store.write(rejected_reports=Replace(validated.filter("reason IS NOT NULL")))
    return table_store.read("rejected_reports").select(
        *REQUEST_KEY, "winner_id", "loser_id", "received_at", "reason"
    )


def settle_round(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Reconcile reports with the published pairings, record one agreed result per board, and return the boards.

    A board's outcome is ``RECORDED``, ``DISPUTED`` (conflicting reports), ``MISSING`` (no reports) or ``BAD_BOARD``
    (a player is unknown, assigned twice or given a second bye). Reports that are disputed or match no valid open
    board are quarantined in the store's ``held_reports``. Later runs process only the boards that are still open.
    """
    league = League.open(spark, source, store)
    proposed_pairs, reports = read_tables(
        spark, source, "proposed_pairs", "result_reports"
    )
    league.settle(proposed_pairs, reports)
    settled_boards = league.store.read(
        "settled_boards", among=proposed_pairs.select(BOARD_KEY)
    )
    boards = settled_boards.unionByName(
        league.store.read("open_boards"), allowMissingColumns=True
    )
    return boards.select(
        *BOARD_KEY,
        "outcome",
        "n_reports",
        "match_id",
        "winner_id",
        "loser_id",
        "is_draw",
    )


def advance_round(
    spark: SparkSession, source: str, store: str | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Register entrants, record results, and publish standings and next-round pairings in one transaction.

    Schedule this job between rounds. It writes ``standings``, ``pairings`` and ``pairing_outcomes`` to the
    store, and returns each player's record, board and opponent. A player with a bye is their own opponent.
    """
    league = League.open(spark, source, store)
    table_store = league.store
    with temporary_tables(), table_store.transaction():
        league.register(read_table(spark, source, "entries"))
        league.report(read_table(spark, source, "result_reports"))
        fields = Fields.from_records(
            standings.with_records(league.players, league.matches), "name"
        )
        pairing_result = next_round(fields, league.matches, seed)
        table_store.write(
            standings=Replace(standings.with_places(fields.records.drop("had_bye"))),
            pairings=Replace(
                with_player_names(
                    pairing_result.boards, fields.for_sheets(fields.records)
                )
            ),
            pairing_outcomes=Replace(pairing_result.outcomes),
        )
    return build_player_assignments(
        table_store.read("standings"),
        table_store.read("pairing_outcomes"),
        table_store.read("pairings"),
    )


def refresh_standings(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Merge new reports into stored standings and return players whose record or rank changed in the latest batch.

    Matches are aggregated once, when the table is initialized. Later runs update it incrementally from reports.
    """
    record_columns = [*PLAYER_KEY, "had_bye", "wins", "matches"]
    table_store = Store(spark, store)
    if "ranked_standings" not in table_store:
        records = materialize(
            standings.with_records(
                *read_current_players_and_matches(spark, source, store)
            ).select(record_columns)
        )
        initial_writes = {
            "ranked_standings": Replace(standings.with_win_ranks(records))
        }
        if "report_ledger" in table_store:
            # The stored matches already reflect these reports, so mark them as merged.
            initial_writes["merged_reports"] = Replace(
                table_store.read("report_ledger").select(REQUEST_KEY)
            )
        table_store.write(**initial_writes)

    new_reports = materialize(
        table_store.unseen(
            read_table(spark, source, "result_reports"), "merged_reports", REQUEST_KEY
        )
    )
    referenced_players = table_store.read(
        "ranked_standings", among=results.get_referenced_player_ids(new_reports)
    )
    validated, metrics = materialize_with_metrics(
        results.validate_reports(referenced_players, new_reports), reports="count(*)"
    )
    if metrics["reports"] or "rank_moves" not in table_store:
        accepted = results.get_accepted_results(validated).withColumnRenamed(
            "seq", "match_id"
        )
        current_standings = table_store.read(
            "ranked_standings", among=accepted.select(TOURNAMENT_KEY)
        )
        rank_changes = materialize(
            results.flag_byes(
                standings.compute_rank_changes(current_standings, accepted), accepted
            )
        )
        table_store.write(
            ranked_standings=Upsert(
                rank_changes.select(*record_columns, "win_rank"), PLAYER_KEY
            ),
            rank_moves=Replace(rank_changes),
            merged_reports=Append(validated.select(REQUEST_KEY)),
        )
    stat_columns = ["wins", "matches", "win_rank"]
    return table_store.read("rank_moves").select(
        *PLAYER_KEY, *(f"old_{column}" for column in stat_columns), *stat_columns
    )


def _mark_new(rows: DataFrame, ledger: DataFrame, key: list[str]) -> DataFrame:
    # Deduplicate the keys: an id appears in the ledger twice if it was reassigned after a reset.
    new_keys = ledger.selectExpr(*key, "true AS is_new").distinct()
    return rows.join(new_keys, key, "left").fillna(False, ["is_new"])
