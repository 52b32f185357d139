"""Streaming jobs that consume match records."""

from pyspark.sql import DataFrame, SparkSession

from matchloom.functions.expressions import PLAYER_KEY, TOURNAMENT_KEY, exprs
from matchloom.operators.history import playing_sessions
from matchloom.operators.pairing.draw import DEFAULT_SEED, draw_boards
from matchloom.operators.pairing.fields import Fields
from matchloom.operators.pairing.sheets import next_round, build_player_assignments
from matchloom.operators.progress import count_rows_by_tournament
from matchloom.operators.results import get_referenced_player_ids
from matchloom.operators.skew import join_lookup
from matchloom.operators.standings import add_results, aggregate_records
from matchloom.scratch import materialize, materialize_with_metrics
from matchloom.sources.store import Append, Replace, Store, Upsert
from matchloom.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_ZERO_RECORD_EXPRS = ["0L AS wins", "0L AS matches"]

# A pairing sheet is keyed by its tournament and the number of rounds played before it.
_SHEET_KEY = ["tournament_id", "played"]

# A batch with at least this many rows per player triggers a full table rewrite. That costs about as much as looking
# up the affected players, and leaves no superseded rows for later reads to filter out with a join.
_BULK_THRESHOLD_RATIO = 0.5


def stream_standings(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each player's win and match counts by upserting the players changed in each batch.

    A small batch writes only the changed rows. A bulk batch is merged into the full table with a single join.
    """
    tables = Store(spark, store, source)
    if "live_standings" not in tables:
        tables.write(
            live_standings=Replace(
                tables.read("players").selectExpr(
                    *PLAYER_KEY, "name", *_ZERO_RECORD_EXPRS
                )
            )
        )
    bulk_threshold = _BULK_THRESHOLD_RATIO * tables.read("players").count()

    def process_batch(totals: DataFrame) -> None:
        if totals.count() >= bulk_threshold:
            tables.write(
                live_standings=Replace(
                    _upsert_standings(tables.read("live_standings"), totals)
                )
            )
        else:
            player_names = tables.read(
                "live_standings", among=totals.select(PLAYER_KEY)
            ).select(*PLAYER_KEY, "name")
            tables.write(
                live_standings=Upsert(player_names.join(totals, PLAYER_KEY), PLAYER_KEY)
            )

    totals = aggregate_records(pace.read(spark, source, "match_records")).drop("draws")
    run_stream("live_standings", totals, tables, process_batch, pace)
    return tables.read("live_standings")


def stream_next_rounds(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish each tournament's next round once the current one is complete, and return all player assignments.

    ``round_sheets`` retains every published pairing sheet. The tournament's row in ``round_statuses`` marks
    a sheet as active, and the next incoming match invalidates it by updating that row. Mid-round, a small
    batch reads only the players it references; all of a tournament's players are read when its round completes.
    """
    tables = Store(spark, store, source)
    if "round_statuses" not in tables:
        _publish_first_rounds(tables, tables.read("players"), seed)
    bulk_threshold = _BULK_THRESHOLD_RATIO * tables.read("players").count()

    def process_batch(matches: DataFrame) -> None:
        progress_aggs = exprs("max(matches) AS played", "count(*) = 1 AS is_complete")
        progress = (
            _ingest_matches(tables, matches, matches.count() >= bulk_threshold)
            .groupBy(TOURNAMENT_KEY)
            .agg(*progress_aggs)
        )
        progress, metrics = materialize_with_metrics(
            progress, complete="count_if(is_complete)"
        )
        statuses = progress.filter("NOT is_complete").selectExpr(
            *_SHEET_KEY,
            "'INCOMPLETE' AS status",
            "'INCOMPLETE' AS outcome",
            "false AS sheet_stands"
        )
        if metrics["complete"]:
            statuses = statuses.union(
                _publish_sheets(
                    tables, progress.filter("is_complete").select(TOURNAMENT_KEY), seed
                )
            )
        tables.write(round_statuses=Upsert(statuses, TOURNAMENT_KEY))

    run_stream(
        "next_rounds",
        pace.read(spark, source, "match_records"),
        tables,
        process_batch,
        pace,
    )
    statuses = tables.read("round_statuses")
    active_sheets = join_lookup(
        tables.read("round_sheets"),
        statuses.filter("sheet_stands"),
        _SHEET_KEY,
        "left_semi",
    )
    return build_player_assignments(
        tables.read("round_records"), statuses, active_sheets
    )


def stream_playing_sessions(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    gap_hours: int = 2,
) -> DataFrame:
    """Incrementally sessionize each tournament's matches. A late-arriving match may merge two sessions.

    A session ends after an inactivity gap longer than ``gap_hours``. Matches with a null timestamp are ignored.
    """
    tables = Store(spark, store)

    def process_batch(matches: DataFrame) -> None:
        existing_sessions = (
            tables.read("sessions", among=matches.select(TOURNAMENT_KEY))
            if "sessions" in tables
            else None
        )
        tables.write(
            sessions=Upsert(
                playing_sessions(matches, gap_hours, existing_sessions), TOURNAMENT_KEY
            )
        )

    match_times = pace.read(spark, source, "match_records").select(
        *TOURNAMENT_KEY, "played_at"
    )
    run_stream("sessions", match_times, tables, process_batch, pace)
    return tables.read("sessions")


def _upsert_standings(standings: DataFrame, totals: DataFrame) -> DataFrame:
    """Return all standings, with updated counts for the players present in ``totals``."""
    updates = totals.selectExpr(
        *PLAYER_KEY, "wins AS new_wins", "matches AS new_matches"
    )
    return standings.join(updates, PLAYER_KEY, "left").selectExpr(
        *PLAYER_KEY,
        "name",
        "coalesce(new_wins, wins) AS wins",
        "coalesce(new_matches, matches) AS matches"
    )


def _ingest_matches(tables: Store, matches: DataFrame, is_bulk: bool) -> DataFrame:
    """Store a batch of matches and return player counts by matches played for each affected tournament."""
    existing_records = tables.read(
        "round_records", among=None if is_bulk else get_referenced_player_ids(matches)
    )
    records = materialize(add_results(existing_records, matches))
    changed_records = records.filter("matches <> old_matches")
    count_deltas = changed_records.selectExpr(
        "tournament_id",
        "stack(2, old_matches, -1L, matches, 1L) AS (matches, n_players)",
    )
    counts = materialize(
        count_deltas.union(
            tables.read("round_counts", among=changed_records.select(TOURNAMENT_KEY))
        )
        .groupBy(*TOURNAMENT_KEY, "matches")
        .agg(*exprs("sum(n_players) AS n_players"))
        .filter("n_players > 0")
    )
    tables.write(
        round_matches=Append(matches),
        round_records=(
            Replace(records.select(existing_records.columns))
            if is_bulk
            else Upsert(changed_records, PLAYER_KEY)
        ),
        round_counts=Upsert(counts, TOURNAMENT_KEY),
    )
    return counts


def _publish_sheets(tables: Store, tournaments: DataFrame, seed: int) -> DataFrame:
    """Write pairing sheets for tournaments whose round is complete, and return their new statuses."""
    fields = Fields.from_records(tables.read("round_records", among=tournaments))
    ready_tournaments = fields.summary.filter("pool_size > 0").select(TOURNAMENT_KEY)
    pairings = next_round(
        fields, tables.read("round_matches", among=ready_tournaments), seed
    )
    tables.write(
        round_sheets=Upsert(
            join_lookup(
                pairings.boards, fields.summary.select(_SHEET_KEY), TOURNAMENT_KEY
            ),
            _SHEET_KEY,
        )
    )
    return pairings.outcomes.selectExpr(
        *_SHEET_KEY, "status", "outcome", "n_boards > 0 AS sheet_stands"
    )


def _publish_first_rounds(tables: Store, players: DataFrame, seed: int) -> None:
    """Initialize the round tables with each tournament's first-round pairings, before any match is processed."""
    player_counts = count_rows_by_tournament(players, "n_players")
    initial_status_exprs = [
        "0L AS played",
        "'FIRST_ROUND' AS status",
        "'FIRST_ROUND' AS outcome",
        "true AS sheet_stands",
    ]
    tables.write(
        round_records=Replace(
            players.selectExpr(*PLAYER_KEY, "had_bye", *_ZERO_RECORD_EXPRS)
        ),
        round_counts=Replace(
            player_counts.selectExpr("tournament_id", "0L AS matches", "n_players")
        ),
        round_statuses=Replace(
            player_counts.selectExpr("tournament_id", *initial_status_exprs)
        ),
        round_sheets=Replace(
            draw_boards(players.select(PLAYER_KEY), player_counts, seed).selectExpr(
                "*", "0L AS played"
            )
        ),
    )
