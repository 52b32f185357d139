"""Replay of call logs without row-by-row processing.

A tournament's state at any call is determined by three running values:

``registered``  the number of registrations so far, which is also the highest player id
``removed``     the highest player id deleted so far
``era``         the number of match deletions so far; only accepted reports from the current era apply
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from matchloom.functions.arrays import array_udf
from matchloom.functions.expressions import (
    IS_BYE,
    PAIR_KEY,
    PLAYER_KEY,
    REQUEST_KEY,
    TOURNAMENT_KEY,
    exprs,
)
from matchloom.operators.meetings import get_played_pairs
from matchloom.operators.pairing.draw import DEFAULT_SEED
from matchloom.operators.pairing.fields import Fields
from matchloom.operators.pairing.sheets import next_round, with_player_names
from matchloom.operators.results import get_accepted_results, flag_byes, mark_first_byes
from matchloom.operators.skew import (
    explode_range,
    join_lookup,
    filter_tournaments,
    over_clause,
    with_running_totals,
    slice_expr,
    get_slice_width,
)
from matchloom.operators.standings import explode_appearances, with_places
from matchloom.scratch import materialize, materialize_with_metrics

_EVER_REGISTERED = (
    "least(winner_id, loser_id) >= 1 AND greatest(winner_id, loser_id) <= registered"
)

_REJECTION_REASON_EXPR = f"""
    CASE WHEN status <> 'OK' THEN status
         WHEN call_name = 'delete_players' AND blocked_era = era THEN 'MATCHES_EXIST'
         WHEN call_name <> 'report' THEN NULL
         WHEN ({_EVER_REGISTERED} AND least(winner_id, loser_id) > removed) IS NOT TRUE THEN 'UNKNOWN_PLAYER'
         WHEN loser_id IS NULL AND NOT is_first_bye THEN 'ALREADY_HAD_BYE' END
"""

# This composite key lets each logged query be processed as a separate tournament.
_SNAPSHOT_KEY_EXPR = "struct(tournament_id, seq) AS tournament_id"


def validate_calls(calls: DataFrame) -> DataFrame:
    """Add the state after each parsed call, and a ``reason`` if the call was rejected and had no effect."""
    running_totals = with_running_totals(
        materialize(calls),
        TOURNAMENT_KEY,
        [slice_expr(calls, "seq")],
        ["seq"],
        registered=("sum", "int(call_name <=> 'register')"),
        era=("sum", "int(call_name <=> 'delete_matches')"),
        attempt=("sum", "int(call_name <=> 'delete_players')"),
    )
    running_totals, metrics = materialize_with_metrics(
        running_totals, attempts="max(attempt)"
    )
    flagged_calls = mark_first_byes(
        running_totals, running_totals.filter(_EVER_REGISTERED)
    )
    delete_states = _resolve_player_deletes(flagged_calls, metrics["attempts"] or 0)
    return (
        join_lookup(flagged_calls, delete_states, [*TOURNAMENT_KEY, "attempt"])
        .fillna(0, ["removed"])
        .selectExpr(
            *calls.columns,
            "registered",
            "removed",
            "era",
            f"{_REJECTION_REASON_EXPR} AS reason",
        )
    )


def build_final_tables(validated_calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the players and matches remaining at the end of each log. A match's id is its call's ``seq``."""
    final_states = validated_calls.groupBy(TOURNAMENT_KEY).agg(
        *exprs("max(era) AS last_era", "max(removed) AS last_removed")
    )
    remaining_players = join_lookup(
        _get_registrations(validated_calls), final_states, TOURNAMENT_KEY
    ).filter("player_id > last_removed")
    players = flag_byes(
        remaining_players.selectExpr(*PLAYER_KEY, "name", "false AS had_bye"),
        _matches(validated_calls),
    )
    matches = join_lookup(
        _matches(validated_calls), final_states, TOURNAMENT_KEY
    ).filter("era = last_era")
    return players, matches.drop("era", "last_era", "last_removed")


def build_call_responses(
    validated_calls: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build the expected response to each ``count``, ``standings`` and ``pairings`` call.

    Line 0 of every response is a header with ``n_players`` and, for pairings, the ``outcome``. Later lines
    hold the standings or the boards. A query repeated with no state change in between is computed only
    once: its header's ``answer_seq`` references the query that has the detail lines.
    """
    queries = materialize(_get_queries(validated_calls))
    records = materialize(
        _get_records_as_of(
            queries.filter("call_name <> 'count' AND seq = answer_seq"), validated_calls
        )
    )
    snapshots = records.selectExpr(_SNAPSHOT_KEY_EXPR, "* EXCEPT (tournament_id, seq)")
    standings = with_places(snapshots.filter("call_name = 'standings'")).selectExpr(
        "tournament_id.*",
        "call_name",
        "place AS line_no",
        "player_id",
        "name",
        "wins",
        "matches",
    )

    entrants = snapshots.filter("call_name = 'pairings'")
    fields = Fields.from_records(entrants, "era")
    expected_round = next_round(
        fields,
        _get_played_pairs_as_of(fields, validated_calls),
        seed,
        event="tournament_id.tournament_id",
    )
    boards = with_player_names(expected_round.boards, entrants).selectExpr(
        "tournament_id.*",
        "'pairings' AS call_name",
        "board AS line_no",
        "id1 AS player_id",
        "name1 AS name",
        "id2 AS opponent_id",
        "name2 AS opponent_name",
    )
    outcomes = expected_round.outcomes.select(
        "tournament_id.*", "outcome"
    ).withColumnRenamed("seq", "answer_seq")
    headers = join_lookup(
        queries, outcomes, [*TOURNAMENT_KEY, "answer_seq"]
    ).selectExpr(
        *REQUEST_KEY,
        "call_name",
        "0L AS line_no",
        "answer_seq",
        "registered - removed AS n_players",
        "if(call_name = 'pairings', coalesce(outcome, 'FIRST_ROUND'), NULL) AS outcome",
    )
    return headers.unionByName(standings, allowMissingColumns=True).unionByName(
        boards, allowMissingColumns=True
    )


def _get_queries(validated_calls: DataFrame) -> DataFrame:
    """Return each query with ``answer_seq``: the first query of its type since the tournament last changed."""
    is_query = "call_name IN ('count', 'standings', 'pairings')"
    response_key = [*TOURNAMENT_KEY, "changes", "call_name"]
    calls = validated_calls.filter("reason IS NULL").select(
        *REQUEST_KEY, "call_name", "era", "removed", "registered"
    )
    versioned_calls = with_running_totals(
        calls,
        TOURNAMENT_KEY,
        [slice_expr(calls, "seq")],
        ["seq"],
        changes=("sum", f"int(NOT {is_query})"),
    )
    queries = versioned_calls.filter(is_query)
    return join_lookup(
        queries,
        queries.groupBy(response_key).agg(*exprs("min(seq) AS answer_seq")),
        response_key,
    )


def _get_registrations(validated_calls: DataFrame) -> DataFrame:
    return validated_calls.filter("call_name = 'register'").selectExpr(
        "tournament_id", "registered AS player_id", "name"
    )


def _matches(validated_calls: DataFrame) -> DataFrame:
    return get_accepted_results(
        validated_calls.filter("call_name = 'report'")
    ).selectExpr(
        "tournament_id", "seq AS match_id", "winner_id", "loser_id", "is_draw", "era"
    )


def _get_records_as_of(queries: DataFrame, validated_calls: DataFrame) -> DataFrame:
    """Return every registered player's name, bye flag, wins and match count as of each query."""
    query_states = queries.select(
        *REQUEST_KEY, "call_name", "era", "removed", "registered"
    )
    query_players = explode_range(
        query_states, "removed + 1", "registered", "player_id"
    ).drop("removed", "registered")
    matches = _matches(validated_calls)
    results = explode_appearances(matches, "era").selectExpr(
        *PLAYER_KEY, "era", "match_id AS seq", "won"
    )
    records = with_running_totals(
        query_players.unionByName(results, allowMissingColumns=True),
        [*PLAYER_KEY, "era"],
        [slice_expr(validated_calls, "seq")],
        ["seq"],
        wins=("sum", "int(won IS TRUE)"),
        matches=("sum", "int(won IS NOT NULL)"),
    )
    byes = matches.filter(IS_BYE).selectExpr(
        "tournament_id", "winner_id AS player_id", "match_id AS bye_seq"
    )
    players = _get_registrations(validated_calls).join(byes, PLAYER_KEY, "left")
    return join_lookup(
        records.filter("call_name IS NOT NULL"), players, PLAYER_KEY
    ).selectExpr(
        *REQUEST_KEY,
        "call_name",
        "era",
        "player_id",
        "name",
        "(bye_seq < seq) IS TRUE AS had_bye",
        "wins",
        "matches",
    )


def _get_played_pairs_as_of(fields: Fields, validated_calls: DataFrame) -> DataFrame:
    """Return the pairs already played as of each query, limited to queries that need a pairing search."""
    grouped_pairs = get_played_pairs(
        _matches(validated_calls), "era", "match_id"
    ).groupBy(*PAIR_KEY, "era")
    first_matches = grouped_pairs.agg(
        *exprs("min(match_id) AS met_at")
    ).withColumnRenamed("id_hi", "player_id")
    return (
        filter_tournaments(fields.records, fields.summary.filter("pool_size > 0"))
        .select("tournament_id.*", "player_id", "era")
        .join(first_matches, [*PLAYER_KEY, "era"])
        .filter("met_at < seq")
        .selectExpr(_SNAPSHOT_KEY_EXPR, "player_id AS winner_id", "id_lo AS loser_id")
    )


def _resolve_player_deletes(calls: DataFrame, max_attempts: int) -> DataFrame:
    """Compute ``removed`` after each ``delete_players`` attempt, and the era of the latest failed attempt.

    An attempt fails if a report was accepted in its era, and whether that report was accepted depends
    on earlier attempts. This is the only sequential part of a replay. Slices of attempts are resolved
    in parallel, each starting from the previous slice's end state, until the states converge.
    """
    # The report with the highest minimum player id is the last to be invalidated by a deletion.
    reports = (
        calls.filter(f"{_EVER_REGISTERED} AND (loser_id IS NOT NULL OR is_first_bye)")
        .groupBy(*TOURNAMENT_KEY, "era", expr("attempt + 1 AS attempt"))
        .agg(*exprs("max(least(winner_id, loser_id)) AS newest"))
    )
    slices = (
        calls.filter("call_name = 'delete_players'")
        .join(reports, [*TOURNAMENT_KEY, "era", "attempt"], "left")
        .fillna(0, ["newest"])
        .groupBy(*TOURNAMENT_KEY, expr(f"{slice_expr(calls, 'attempt')} AS slice"))
        .agg(
            *exprs(
                "sort_array(collect_list(struct(attempt, era, registered, newest))) AS attempts"
            )
        )
        .selectExpr("*", "array(0L, -1L) AS start")
    )
    fold_udf = array_udf(
        _fold_delete_attempts, "removed array<bigint>, blocked_era array<bigint>"
    )
    states = fold_udf("start", "attempts.era", "attempts.registered", "attempts.newest")

    needs_iteration = max_attempts >= get_slice_width(calls)
    while needs_iteration:
        end_state_expr = (
            "array(element_at(states.removed, -1), element_at(states.blocked_era, -1))"
        )
        folded = materialize(
            slices.withColumn("states", states).selectExpr(
                "* EXCEPT (states)", f"{end_state_expr} AS end"
            )
        )
        start_state_expr = (
            f"coalesce(lag(end) {over_clause(TOURNAMENT_KEY, ['slice'])}, start)"
        )
        start_states = folded.selectExpr(
            *TOURNAMENT_KEY, "slice", "start AS assumed", f"{start_state_expr} AS start"
        )
        start_states, metrics = materialize_with_metrics(
            start_states, changed="count_if(start <> assumed)"
        )
        slices = folded.drop("start", "end").join(
            start_states.drop("assumed"), [*TOURNAMENT_KEY, "slice"]
        )
        needs_iteration = metrics["changed"] > 0
    return slices.withColumn("states", states).selectExpr(
        "tournament_id",
        "inline(arrays_zip(attempts.attempt, states.removed, states.blocked_era)) AS (attempt, removed, blocked_era)",
    )


def _fold_delete_attempts(
    start: list, eras: list, registered: list, newest: list
) -> tuple:
    max_removed_id, blocked_era = start
    states = []
    for era, max_registered_id, newest_reported_id in zip(eras, registered, newest):
        if blocked_era == era or newest_reported_id > max_removed_id:
            blocked_era = era
        else:
            max_removed_id = max_registered_id
        states.append((max_removed_id, blocked_era))
    return tuple(zip(*states))
