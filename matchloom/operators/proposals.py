"""Validation of manually proposed pairing sheets. A board with equal ids is a bye."""

from pyspark.sql import DataFrame

from matchloom.functions.calendar import HOUR_MICROS, MINUTE_MICROS
from matchloom.functions.expressions import (
    BOARD_KEY,
    PAIR_KEY,
    PLAYER_KEY,
    TOURNAMENT_KEY,
    exprs,
    unordered_pair,
)
from matchloom.operators.meetings import join_player_column
from matchloom.operators.pairing.fields import Fields
from matchloom.operators.pairing.sheets import next_round
from matchloom.operators.skew import (
    join_lookup,
    filter_tournaments,
    with_running_totals,
)


def player_names(players: DataFrame, boards: DataFrame) -> DataFrame:
    """Look up the name and registration status of each distinct player id in ``boards``."""
    player_ids = (
        boards.selectExpr("tournament_id", "explode(array(id1, id2)) AS player_id")
        .dropna()
        .distinct()
    )
    resolved = player_ids.join(
        players.selectExpr(*PLAYER_KEY, "name", "true AS is_registered"),
        PLAYER_KEY,
        "left",
    )
    return resolved.fillna(False, ["is_registered"])


def get_played_pairs(matches: DataFrame) -> DataFrame:
    """Return the pair key of every match with two non-null player ids, including self-matches."""
    paired_matches = matches.filter("winner_id IS NOT NULL AND loser_id IS NOT NULL")
    return paired_matches.selectExpr(
        "tournament_id", *unordered_pair("winner_id", "loser_id")
    )


def get_proposed_pairs(boards: DataFrame) -> DataFrame:
    """Deduplicate boards and add ``id_lo`` and ``id_hi``. Null ids are preserved, so they never match in a join."""
    return boards.dropDuplicates(BOARD_KEY).selectExpr(
        "*", "if(id1 < id2, id1, id2) AS id_lo", "if(id1 < id2, id2, id1) AS id_hi"
    )


def flag_rematches(boards: DataFrame, matches: DataFrame) -> DataFrame:
    """Flag boards whose players have already played each other, regardless of the result."""
    played_pairs = get_played_pairs(matches).distinct().selectExpr("*", "true AS met")
    return join_lookup(get_proposed_pairs(boards), played_pairs, PAIR_KEY).selectExpr(
        *BOARD_KEY, "id1", "id2", "met IS TRUE AS is_rematch"
    )


def validate_sheets(
    players: DataFrame, matches: DataFrame, boards: DataFrame
) -> DataFrame:
    """Count violations per sheet. A valid sheet assigns every player once, with no rematches or unnecessary byes."""
    flagged_boards = join_player_column(
        flag_rematches(boards, matches),
        players,
        "had_bye IS TRUE",
        "left",
        bye1="id1",
        bye2="id2",
    )
    board_stats = flagged_boards.groupBy(TOURNAMENT_KEY).agg(
        *exprs(
            "count(*) AS n_boards",
            "count_if(bye1 IS NULL OR bye2 IS NULL) AS bad_boards",
            "count_if(is_rematch AND id1 <> id2) AS rematch_boards",
            "count_if(id1 = id2) AS bye_boards",
            "count_if(id1 = id2 AND bye1) AS repeat_byes",
        )
    )
    # Comparing the min and max board detects players on multiple boards and is unaffected by duplicate rows.
    assignments = (
        boards.selectExpr(*BOARD_KEY, "explode(array(id1, id2)) AS player_id")
        .groupBy(PLAYER_KEY)
        .agg(*exprs("min(board) < max(board) AS twice"))
    )
    player_stats = (
        players.join(assignments, PLAYER_KEY, "left")
        .groupBy(TOURNAMENT_KEY)
        .agg(
            *exprs(
                "count_if(twice IS NULL) AS unseated",
                "count_if(twice) AS double_seated",
                "count(*) AS n",
            )
        )
    )
    return (
        board_stats.join(player_stats, TOURNAMENT_KEY, "left")
        .fillna(0)
        .selectExpr(
            "* EXCEPT (n)",
            """bad_boards + rematch_boards + repeat_byes + unseated + double_seated = 0
               AND bye_boards = n % 2 AS is_valid""",
        )
    )


def compare_sheets(
    players: DataFrame, matches: DataFrame, boards: DataFrame, seed: int
) -> DataFrame:
    """Compare each proposed sheet with the one generated by the pairing rules.

    Boards are counted as distinct unordered pairs of registered players. A sheet's gap is the sum of the
    absolute win differences over its pairs, so a larger gap means less evenly matched pairings.
    """
    fields = Fields.from_matches(filter_tournaments(players, boards), matches)
    expected_round = next_round(fields, matches, seed)
    pair_exprs = ["tournament_id", *unordered_pair("id1", "id2")]
    pairs = (
        boards.dropna(subset=["id1", "id2"])
        .selectExpr(*pair_exprs, "true AS by_hand")
        .union(expected_round.boards.selectExpr(*pair_exprs, "false AS by_hand"))
        .groupBy(PAIR_KEY)
        .agg(*exprs("any(by_hand) AS proposed", "any(NOT by_hand) AS due"))
    )
    aggregations = {
        "proposed_pairs": "count_if(proposed)",
        "due_pairs": "count_if(due)",
        "shared_pairs": "count_if(proposed AND due)",
        "proposed_gap": "sum(if(proposed, abs(wins_lo - wins_hi), 0))",
        "due_gap": "sum(if(due, abs(wins_lo - wins_hi), 0))",
    }
    comparison = (
        join_player_column(
            pairs, fields.records, "wins", wins_lo="id_lo", wins_hi="id_hi"
        )
        .groupBy(TOURNAMENT_KEY)
        .agg(
            *exprs(
                *(f"{agg_expr} AS {name}" for name, agg_expr in aggregations.items())
            )
        )
    )
    return (
        expected_round.outcomes.select("tournament_id", "outcome")
        .join(comparison, TOURNAMENT_KEY, "left")
        .fillna(0, list(aggregations))
    )


def get_reported_pairs(reports: DataFrame) -> DataFrame:
    """Return the pair key and ``received_at`` of reports that can match a board: two-player results and byes."""
    eligible_reports = reports.filter(
        "winner_id IS NOT NULL AND winner_id IS DISTINCT FROM loser_id"
    )
    return eligible_reports.selectExpr(
        "tournament_id", *unordered_pair("winner_id", "loser_id"), "received_at"
    )


def aggregate_board_results(
    boards: DataFrame, reports: DataFrame, hours: int
) -> DataFrame:
    """Return each board's report count and earliest report time within ``hours`` of its posting.

    Takes the output of ``get_proposed_pairs`` and ``get_reported_pairs``. Joining boards to reports would
    be quadratic for a frequently repeated pair. Instead, a running count of each pair's reports is
    computed in reverse time order, and each board takes the difference between its window boundaries.
    """
    report_windows = boards.select(*PAIR_KEY, "posted_at").dropna().distinct()
    # On timestamp ties, sort the window end before reports and the start after them, so both bounds are inclusive.
    boundaries = report_windows.selectExpr(
        "*",
        f"""stack(2, 0, unix_micros(posted_at) + {hours * HOUR_MICROS}, 2, unix_micros(posted_at))
            AS (step, instant)""",
        "0L AS n",
    )
    report_counts = reports.groupBy(*PAIR_KEY, "received_at").agg(
        *exprs("count(*) AS n")
    )
    events = boundaries.unionByName(
        report_counts.selectExpr(
            "*", "1 AS step", "unix_micros(received_at) AS instant"
        ),
        allowMissingColumns=True,
    )
    running_totals = with_running_totals(
        events,
        PAIR_KEY,
        [f"-instant DIV {MINUTE_MICROS}"],
        ["-instant", "step"],
        later=("sum", "n"),
        next_report=("min", "received_at"),
    )
    window_stats = (
        running_totals.filter("step <> 1")
        .groupBy(*PAIR_KEY, "posted_at")
        .agg(
            *exprs(
                "max(later) - min(later) AS n_reports",
                "min(next_report) AS first_received_at",
            )
        )
        .filter("n_reports > 0")
    )
    return join_lookup(boards, window_stats, [*PAIR_KEY, "posted_at"]).selectExpr(
        *BOARD_KEY,
        "coalesce(n_reports, 0) AS n_reports",
        "first_received_at",
        "posted_at IS NOT NULL AND n_reports IS NULL AS is_overdue",
    )
