"""Multi-stage jobs that run against one store and snapshot its state after each stage."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from matchloom.functions.calendar import is_before
from matchloom.functions.expressions import PLAYER_KEY, TOURNAMENT_KEY, exprs
from matchloom.operators.pairing.draw import DEFAULT_SEED
from matchloom.operators.pairing.fields import Fields
from matchloom.operators.pairing.sheets import next_round, seats
from matchloom.operators.progress import count_players_and_matches
from matchloom.operators.skew import join_lookup
from matchloom.operators.standings import with_places, with_records
from matchloom.plans import offsite, recording, upkeep
from matchloom.plans.league import League
from matchloom.scratch import materialize, temporary_tables
from matchloom.sources import catalog
from matchloom.sources.store import Store
from matchloom.sources.tables import read_table

_LATER_STAGES = {
    "imported": offsite.import_tournaments,
    "registered": recording.register_players,
    "reported": recording.report_matches,
    "reset": upkeep.reset_tournaments,
    "archived": upkeep.archive_decided,
}


def maintain_store(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    database: str = "matchloom_maintained",
) -> DataFrame:
    """Reinitialize a store and run the import, registration, reporting, reset and archive stages.

    Each stage can also run as a standalone job. The result summarizes each active tournament after each
    ``stage``, using the SQL tables and views in ``database``: row counts, total wins and matches, and the
    player with the most wins (ties go to the lowest id).
    """
    store = Store(spark, store).folder
    with temporary_tables():
        upkeep.create_tables(spark, source, store, database)
    overviews = [_build_stage_overview(spark, database, "filled")]
    for stage, job in _LATER_STAGES.items():
        with temporary_tables():
            job(spark, source, store)
        overviews.append(_build_stage_overview(spark, database, stage))
    return reduce(DataFrame.union, overviews)


def read_back_results(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    cutoff: str = "2025-07-01",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Reinitialize a store, record the reports in two batches, and return every player's position after each.

    Batch 1 holds the reports received before the ``cutoff`` date (UTC), and batch 2 the rest. After each batch, the
    player's bye flag, record, place, pairing outcome (``status``) and next board are derived from the store alone.
    """
    league = League.open(spark, source, store)
    reports = read_table(spark, source, "result_reports")
    league.store.start_anew()
    is_before_cutoff = is_before("received_at", cutoff).eqNullSafe(True)
    positions = []
    for batch_no, batch in enumerate(
        (reports.filter(is_before_cutoff), reports.filter(~is_before_cutoff)), 1
    ):
        league.report(batch)
        reloaded_league = League(Store(spark, league.store.folder))
        positions.append(
            _get_player_positions(reloaded_league, seed).selectExpr(
                f"{batch_no}L AS batch_no", "*"
            )
        )
    return reduce(DataFrame.union, positions)


def _build_stage_overview(spark: SparkSession, database: str, stage: str) -> DataFrame:
    def read_relation(name: str) -> DataFrame:
        return spark.table(f"{database}.{name}")

    view_columns = {
        "num_wins": "wins",
        "num_matches": "matches",
        "num_matches_wins": "wins AS score",
    }
    aggregations = exprs(
        "sum(wins) AS total_wins",
        "sum(matches) AS total_matches",
        "min_by(player_id, struct(-score, player_id)) FILTER (WHERE score IS NOT NULL) AS leader_id",
    )
    with catalog.counted_once(spark, database):
        views = (
            read_relation(view).selectExpr(*PLAYER_KEY, column)
            for view, column in view_columns.items()
        )
        records = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), views
        )
        row_counts = count_players_and_matches(
            read_relation("players"), read_relation("match_records")
        )
        overview = row_counts.join(
            records.groupBy(TOURNAMENT_KEY).agg(*aggregations), TOURNAMENT_KEY, "left"
        )
        return materialize(
            overview.fillna(0, ["total_wins", "total_matches"]).selectExpr(
                f"'{stage}' AS stage", "*"
            )
        )


def _get_player_positions(league: League, seed: int) -> DataFrame:
    """Return each player's record, place and next pairing.

    Names are larger than all other columns combined, so they are joined last and shuffled only once.
    """
    players, matches = league.players, league.matches
    fields = Fields.from_records(with_records(players, matches))
    upcoming_round = next_round(fields, matches, seed)
    standings = join_lookup(
        with_places(fields.records), upcoming_round.outcomes, TOURNAMENT_KEY
    )
    names = players.select(*PLAYER_KEY, "name").repartition(*PLAYER_KEY).distinct()
    positions = standings.join(seats(upcoming_round.boards), PLAYER_KEY, "left").join(
        names, PLAYER_KEY, "left"
    )
    return positions.selectExpr(
        *PLAYER_KEY,
        "name",
        "had_bye",
        "wins",
        "matches",
        "place",
        "n_players",
        "outcome AS status",
        "board",
        "opponent_id",
    )
