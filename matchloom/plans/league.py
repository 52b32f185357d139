"""Read and write operations on the players and matches of the tournaments in a store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from matchloom.functions.expressions import (
    BOARD_KEY,
    IS_BYE,
    PLAYER_KEY,
    REQUEST_KEY,
    TOURNAMENT_KEY,
)
from matchloom.operators import settlement
from matchloom.operators.pairing.draw import DEFAULT_SEED
from matchloom.operators.pairing.fields import Fields
from matchloom.operators.pairing.sheets import NextRound, next_round, with_player_names
from matchloom.operators.progress import count_players, get_round_status
from matchloom.operators.registration import assign_ids, build_new_players
from matchloom.operators.resets import filter_applied_resets, evaluate_resets
from matchloom.operators.results import (
    get_accepted_results,
    validate_reports,
    get_referenced_player_ids,
)
from matchloom.operators.skew import join_lookup, exclude_tournaments
from matchloom.operators.standings import compute_player_standings
from matchloom.scratch import materialize, materialize_with_metrics, temporary_tables
from matchloom.sources.store import Append, Change, Replace, Store, Upsert
from matchloom.sources.tables import create_empty_table

# Maps each table to its sequential id column and the table that tracks that id's high-water mark per tournament.
_ID_SEQUENCES = {
    "players": ("player_id", "last_player_ids"),
    "match_records": ("match_id", "last_match_ids"),
}


class League:
    """Query and update the tournaments in a store.

    Each update applies a whole batch atomically and reads only the tournaments that the batch references.

    Updates are idempotent: every processed request is recorded in a ledger that is committed together with its
    changes, so a redelivered request is skipped, whether it arrives in the same batch or a later one.
    """

    def __init__(self, store: Store):
        self.store = store

    @classmethod
    def open(
        cls, spark: SparkSession, source: str | None, store: str | None = None
    ) -> "League":
        """Open the league in ``store``, using ``source``, if given, for the initial players and matches."""
        return cls(Store(spark, store, source))

    @property
    def players(self) -> DataFrame:
        return self.store.read("players")

    @property
    def matches(self) -> DataFrame:
        return self.store.read("match_records")

    def counts(self) -> DataFrame:
        """Return the current player count of every tournament that has players."""
        return count_players(
            create_empty_table(self.store.spark, "tournaments"), self.players
        )

    def statuses(self) -> DataFrame:
        """Return the current round status of every tournament that has players."""
        return get_round_status(
            create_empty_table(self.store.spark, "tournaments"),
            self.players,
            self.matches,
        )

    def standings(self) -> DataFrame:
        """Return the current standings of every tournament, most wins first."""
        return compute_player_standings(self.players, self.matches).orderBy(
            *TOURNAMENT_KEY, "place"
        )

    def pairings(self, seed: int = DEFAULT_SEED) -> NextRound:
        """Return the next round's pairings for every tournament, with player names."""
        upcoming_round = next_round(
            Fields.from_matches(self.players, self.matches), self.matches, seed
        )
        return NextRound(
            with_player_names(upcoming_round.boards, self.players),
            upcoming_round.outcomes,
        )

    @temporary_tables()
    def register(self, entries: DataFrame) -> None:
        """Add a player for each new entry and record the assigned id in ``entry_ledger``."""
        new_entries = self.store.unseen(entries, "entry_ledger", REQUEST_KEY)
        new_players = materialize(
            build_new_players(self._highest_ids("players", entries), new_entries)
        )
        self.store.write(
            **self._additions("players", new_players), entry_ledger=Append(new_players)
        )

    @temporary_tables()
    def report(self, reports: DataFrame) -> None:
        """Record new results and byes, logging each report's match id or rejection reason in ``report_ledger``."""
        players = self.store.read("players", among=get_referenced_player_ids(reports))
        validated = materialize(
            validate_reports(
                players, self.store.unseen(reports, "report_ledger", REQUEST_KEY)
            )
        )
        max_ids = self._highest_ids("match_records", validated)
        accepted = materialize(
            assign_ids(
                get_accepted_results(validated), max_ids, "match_id", TOURNAMENT_KEY
            )
        )
        rejected = validated.filter("reason IS NOT NULL")
        self._record(
            accepted,
            accepted.unionByName(rejected, allowMissingColumns=True),
            refused_reports=Append(rejected),
        )

    @temporary_tables()
    def settle(self, sheets: DataFrame, reports: DataFrame) -> None:
        """Record one match for each valid board whose new reports agree, and add it to ``settled_boards``.

        The remaining boards and reports are written to ``open_boards`` and ``held_reports`` with a reason, and are
        re-evaluated on the next run.
        """
        boards = settlement.validate_boards(
            self.store.read("players", among=sheets.select(TOURNAMENT_KEY)), sheets
        )
        boards = materialize(self.store.unseen(boards, "settled_boards", BOARD_KEY))
        new_reports = self.store.unseen(reports, "report_ledger", REQUEST_KEY)
        board_reports = materialize(
            settlement.match_reports_to_boards(boards.filter("is_sound"), new_reports)
        )
        outcomes = materialize(settlement.get_board_outcomes(boards, board_reports))

        settled_boards = outcomes.filter("outcome = 'RECORDED'")
        max_ids = self._highest_ids("match_records", boards)
        new_matches = materialize(
            assign_ids(
                settled_boards, max_ids, "match_id", TOURNAMENT_KEY, order="board"
            )
        )
        report_outcomes = join_lookup(
            board_reports, new_matches.select(*BOARD_KEY, "match_id"), BOARD_KEY
        ).selectExpr(
            *board_reports.columns,
            "match_id",
            "CASE WHEN board IS NULL THEN 'NO_OPEN_BOARD' WHEN match_id IS NULL THEN 'DISPUTED' END AS reason",
        )
        self._record(
            new_matches,
            report_outcomes.filter("reason IS NULL"),
            settled_boards=Append(new_matches),
            open_boards=Replace(
                outcomes.filter("outcome <> 'RECORDED'").select(
                    *BOARD_KEY, "outcome", "n_reports"
                )
            ),
            held_reports=Replace(
                report_outcomes.filter("reason IS NOT NULL").drop("match_id")
            ),
        )

    @temporary_tables()
    def reset(self, requests: DataFrame) -> None:
        """Apply new requests to delete ``matches`` or ``players``, logging each outcome in ``reset_outcomes``."""
        outcomes, applied_counts = materialize_with_metrics(
            evaluate_resets(
                self.players,
                self.matches,
                self.store.unseen(requests, "reset_ledger", REQUEST_KEY),
            ),
            matches="count_if(wipe = 'matches' AND outcome = 'DONE')",
            players="count_if(wipe = 'players' AND outcome = 'DONE')",
        )
        overwrites = {
            table: Replace(
                exclude_tournaments(
                    self.store.read(table), filter_applied_resets(outcomes, reset_type)
                )
            )
            for reset_type, table in (
                ("matches", "match_records"),
                ("players", "players"),
            )
            if applied_counts[reset_type]
        }
        self.rewrite(
            reset_ledger=Append(outcomes.select(REQUEST_KEY)),
            reset_outcomes=Append(outcomes),
            **overwrites,
        )

    def wipe_matches(self, requests: DataFrame) -> None:
        """Apply only the new requests to delete ``matches``. These cannot be rejected, so validation is skipped."""
        resets = self.store.unseen(
            requests.filter("wipe = 'matches'").select(REQUEST_KEY),
            "reset_ledger",
            REQUEST_KEY,
        )
        if "match_records" not in self.store or not resets.isEmpty():
            self.rewrite(
                match_records=Replace(exclude_tournaments(self.matches, resets)),
                reset_ledger=Append(resets),
            )

    def rewrite(self, **changes: Change) -> None:
        """Write the changes and invalidate the id high-water marks of the affected tables."""
        with self.store.transaction():
            self.store.write(**changes)
            self.store.forget(
                *(
                    id_table
                    for table, (_, id_table) in _ID_SEQUENCES.items()
                    if table in changes
                )
            )

    def _record(
        self, matches: DataFrame, processed_reports: DataFrame, **extra_changes: Change
    ) -> None:
        bye_players = self.store.read(
            "players", among=get_referenced_player_ids(matches.filter(IS_BYE))
        )
        self.store.write(
            **self._additions("match_records", matches),
            players=Upsert(bye_players.withColumn("had_bye", lit(True)), PLAYER_KEY),
            report_ledger=Append(
                processed_reports.select(
                    *REQUEST_KEY, "winner_id", "loser_id", "match_id", "reason"
                )
            ),
            **extra_changes,
        )

    def _additions(self, table: str, new_rows: DataFrame) -> dict[str, Change]:
        id_column, id_table = _ID_SEQUENCES[table]
        max_ids = new_rows.groupBy(TOURNAMENT_KEY).agg(
            F.max(id_column).alias(id_column)
        )
        return {table: Append(new_rows), id_table: Upsert(max_ids, TOURNAMENT_KEY)}

    def _highest_ids(self, table: str, requests: DataFrame) -> DataFrame:
        """Return rows that include the maximum id of each tournament in ``requests``.

        Falls back to reading ``table`` only for tournaments without a stored high-water mark.
        """
        tournaments, (_, id_table) = (
            requests.select(TOURNAMENT_KEY),
            _ID_SEQUENCES[table],
        )
        if id_table not in self.store:
            return self.store.read(table, among=tournaments, exact=False)
        tracked_ids = self.store.read(id_table, among=tournaments)
        fallback_rows = self.store.read(
            table, among=exclude_tournaments(tournaments, tracked_ids), exact=False
        )
        return tracked_ids.union(fallback_rows.select(tracked_ids.columns))
