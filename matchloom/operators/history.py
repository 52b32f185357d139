"""Tournament history reports. Matches are ordered by ``match_id``."""

from pyspark.sql import DataFrame

from matchloom.functions.calendar import HOUR_MICROS
from matchloom.functions.expressions import (
    MATCH_KEY,
    PLAYER_KEY,
    TOURNAMENT_KEY,
    HAS_DISTINCT_PLAYERS,
    exprs,
)
from matchloom.operators.meetings import join_player_column
from matchloom.operators.results import count_byes
from matchloom.operators.skew import (
    PRECEDING_FRAME,
    join_lookup,
    number_rows,
    over_clause,
    rank_rows,
    with_running_totals,
    compute_score_ranks,
    slice_large_groups,
    slice_expr,
)
from matchloom.operators.standings import (
    explode_appearances,
    with_places,
    with_records,
    with_wins,
)
from matchloom.scratch import materialize

# In a self-match, the winner's row sorts first.
_PLAY_ORDER = ["match_id", "side = 'loser'"]

_IS_BYE_COLUMN = "loser_id IS NULL AS is_bye"


def running_records(matches: DataFrame) -> DataFrame:
    """Return each appearance with the player's ``round_no`` and cumulative ``wins`` and ``byes``, including that match."""
    aggregations = {
        "round_no": ("sum", "1"),
        "wins": ("sum", "int(won)"),
        "byes": ("sum", "int(is_bye)"),
    }
    return with_running_totals(
        explode_appearances(matches, _IS_BYE_COLUMN),
        PLAYER_KEY,
        [slice_expr(matches, "match_id")],
        _PLAY_ORDER,
        **aggregations,
    )


def standings_by_round(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each player's wins after their nth match, ranked among the players with at least n matches."""
    scores = running_records(matches).select(
        *PLAYER_KEY, "round_no", "match_id", "wins"
    )
    registered = materialize(join_lookup(scores, players, PLAYER_KEY, "left_semi"))
    return rank_rows(registered, [*TOURNAMENT_KEY, "round_no"], ["wins"], "win_rank")


def pairing_quality(matches: DataFrame) -> DataFrame:
    """Summarize the pre-match win gap between opponents and the number of upsets for each tournament."""
    games = (
        running_records(matches)
        .filter("player_id <> opponent_id")
        .groupBy(*MATCH_KEY, "is_draw")
        .agg(
            *exprs("sum(if(side = 'winner', 1, -1) * (wins - int(won))) AS winner_lead")
        )
    )
    return games.groupBy(TOURNAMENT_KEY).agg(
        *exprs(
            "count(*) AS n_games",
            "count_if(winner_lead = 0) AS level_games",
            "max(abs(winner_lead)) AS max_gap",
            "avg(abs(winner_lead)) AS mean_gap",
            "count_if(winner_lead < 0 AND NOT is_draw) AS upsets",
        )
    )


def audit_byes(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Check that each recorded bye went to a player with the fewest wins among those without a previous bye.

    Players are compared on their records before the same ``round_no``, including those yet to play that round.
    ``fewest_wins`` is the minimum among registered players still eligible at that point. The verdict is
    ``UNKNOWN_PLAYER``, ``SECOND_BYE``, ``NOT_WEAKEST`` or ``FAIR``.
    """
    round_key = [*TOURNAMENT_KEY, "round_no"]
    prior_records = running_records(matches).selectExpr(
        *PLAYER_KEY,
        "match_id",
        "round_no",
        "is_bye",
        "wins - int(won) AS wins_before",
        "byes = int(is_bye) AS eligible",
    )
    prior_records = materialize(
        join_lookup(
            prior_records,
            players.selectExpr(*PLAYER_KEY, "true AS registered"),
            PLAYER_KEY,
        )
    )
    players_without_bye = with_records(
        players.join(count_byes(matches), PLAYER_KEY, "left_anti"), matches
    )
    min_wins = (
        players_without_bye.selectExpr(
            "tournament_id", "matches + 1 AS round_no", "wins AS wins_before"
        )
        .union(
            prior_records.filter("registered AND eligible").select(
                *round_key, "wins_before"
            )
        )
        .groupBy(round_key)
        .agg(*exprs("min(wins_before) AS fewest_wins"))
    )
    return join_lookup(prior_records.filter("is_bye"), min_wins, round_key).selectExpr(
        *MATCH_KEY,
        "player_id",
        "round_no",
        "wins_before",
        "fewest_wins",
        """CASE WHEN registered IS NULL THEN 'UNKNOWN_PLAYER'
                WHEN NOT eligible THEN 'SECOND_BYE'
                WHEN wins_before > fewest_wins THEN 'NOT_WEAKEST'
                ELSE 'FAIR' END AS verdict""",
    )


def tiebreak_standings(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute standings, breaking ties by opponents' wins, then defeated opponents' wins, then head-to-head wins."""
    tiebreak_columns = ["opponent_wins", "beaten_wins", "direct_wins"]
    records = materialize(with_wins(players.select(PLAYER_KEY), matches))
    games = join_player_column(
        matches.filter(HAS_DISTINCT_PLAYERS),
        records,
        "wins",
        winner_wins="winner_id",
        loser_wins="loser_id",
    )
    tiebreak_scores = (
        explode_appearances(games, "winner_wins", "loser_wins")
        .groupBy(PLAYER_KEY)
        .agg(
            *exprs(
                "sum(if(side = 'winner', loser_wins, winner_wins)) AS opponent_wins",
                "sum(if(won, loser_wins, 0)) AS beaten_wins",
                "count_if(won AND winner_wins = loser_wins) AS direct_wins",
            )
        )
    )
    scored = materialize(
        records.join(tiebreak_scores, PLAYER_KEY, "left").fillna(0, tiebreak_columns)
    )
    # Score cardinality is too high to enumerate every (score, slice) pair, so tied rows are numbered separately.
    score_columns = ["wins", *tiebreak_columns]
    tie_key = [*TOURNAMENT_KEY, *score_columns]
    ranks = compute_score_ranks(scored, TOURNAMENT_KEY, score_columns, "shared_rank")
    ranked = join_lookup(
        number_rows(scored, tie_key, "player_id", "among_tied"), ranks, tie_key
    )
    return ranked.selectExpr(
        *PLAYER_KEY, *score_columns, "shared_rank + among_tied - 1 AS place"
    )


def crosstables(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Build each player's crosstable row, with ``results`` such as ``W4 B L1 D7``.

    The letter denotes a win, bye, loss or draw, and the number is the opponent's place. For players with many
    matches, results are concatenated per slice first, so no aggregation collects more than the final string.
    """
    standings = materialize(
        with_places(
            with_wins(players.select(*PLAYER_KEY, "name"), matches), census=players
        )
    )
    appearances, slice_exprs = slice_large_groups(
        explode_appearances(matches, _IS_BYE_COLUMN), PLAYER_KEY, "match_id"
    )
    result_code_expr = (
        "CASE WHEN is_draw THEN 'D' WHEN is_bye THEN 'B' WHEN won THEN 'W' ELSE 'L' END"
    )
    tokens = join_player_column(
        appearances, standings, "place", "left", opponent_place="opponent_id"
    ).selectExpr(
        "*",
        f"struct({', '.join(_PLAY_ORDER)}, concat_ws('', {result_code_expr}, opponent_place) AS text) AS token",
    )
    concat_expr = "array_join(sort_array(collect_list(token)).text, ' ')"
    if slice_exprs:
        per_slice = tokens.groupBy(*exprs(*PLAYER_KEY, *slice_exprs))
        tokens = per_slice.agg(
            *exprs(f"struct(min(match_id), {concat_expr} AS text) AS token")
        )
    return (
        standings.join(tokens.select(*PLAYER_KEY, "token"), PLAYER_KEY, "left")
        .groupBy(*PLAYER_KEY, "name", "place", "wins")
        .agg(*exprs(f"{concat_expr} AS results"))
        .replace("", None, ["results"])
    )


def playing_sessions(
    matches: DataFrame, gap_hours: int, existing_sessions: DataFrame | None = None
) -> DataFrame:
    """Sessionize each tournament's timestamped matches, starting a new session after a gap longer than ``gap_hours``.

    Matches can extend or merge ``existing_sessions``. They are pre-aggregated to one interval per tumbling window of
    ``gap_hours``, which cannot contain a longer gap, so the sort size is bounded by the time range, not the match count.
    """
    gap_micros = gap_hours * HOUR_MICROS
    session_aggs = exprs(
        "min(started_at) AS started_at",
        "max(ended_at) AS ended_at",
        "sum(n_matches) AS n_matches",
    )
    intervals = (
        matches.filter("played_at IS NOT NULL")
        .selectExpr(
            "tournament_id",
            "played_at AS started_at",
            "played_at AS ended_at",
            "1 AS n_matches",
            f"unix_micros(played_at) - pmod(unix_micros(played_at), {gap_micros}) AS period",
        )
        .groupBy(*TOURNAMENT_KEY, "period")
        .agg(*session_aggs)
        .drop("period")
    )
    if existing_sessions is not None:
        intervals = intervals.unionByName(existing_sessions)
    preceding_window = over_clause(TOURNAMENT_KEY, ["started_at"], PRECEDING_FRAME)
    return (
        intervals.selectExpr(
            "*",
            f"unix_micros(started_at) - unix_micros(max(ended_at) {preceding_window}) AS pause",
        )
        .selectExpr(
            "*",
            f"count_if(pause > {gap_micros}) {over_clause(TOURNAMENT_KEY, ['started_at'])} AS session",
        )
        .groupBy(*TOURNAMENT_KEY, "session")
        .agg(*session_aggs)
        .drop("session")
    )
