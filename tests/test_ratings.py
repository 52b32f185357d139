"""Check ratings and forecasts against single-machine reference calculations."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from matchloom.operators.skew import SLICE_BITS_SETTING
from matchloom.plans import careers, models
from matchloom.plans.shared_sql import FIELDS_CTE, GAMES_CTE, PLAY_MONTH_EXPR
from matchloom.sources.store import Store
from tests.awkward import START_TIME, write_source
from tests.comparing import assert_rows_equal, run_sql, collect_tuples

CUTOFF = "TIMESTAMPTZ '2025-10-01 00:00:00+00'"


def query_games(source, columns="winner, loser", where="is_draw IS NOT TRUE"):
    return collect_tuples(
        run_sql(f"WITH {GAMES_CTE} SELECT {columns} FROM games WHERE {where}", source)
    )


def test_elo_ratings(spark, source):
    games_by_month = defaultdict(list)
    for month, *game in query_games(
        source, f"{PLAY_MONTH_EXPR}, winner, loser, is_draw", "played_at IS NOT NULL"
    ):
        games_by_month[month].append(game)
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for month in sorted(games_by_month):
        residuals = defaultdict(list)
        for winner, loser, is_draw in games_by_month[month]:
            for member, opponent, score in ((winner, loser, 1), (loser, winner, 0)):
                expected_score = 1 / (
                    1 + 10 ** ((ratings[opponent] - ratings[member]) / 400)
                )
                residuals[member].append((0.5 if is_draw else score) - expected_score)
        for member, values in residuals.items():
            ratings[member] += min(20, 700 / len(values)) * sum(values)
            expected.append((member, month, len(values), ratings[member]))
    assert_rows_equal(careers.elo_ratings(spark, source), expected)


def test_win_graph_rank(spark, source):
    decisive_games = query_games(source)
    losses = Counter(loser for _, loser in decisive_games)
    scores = {member: 1.0 for game in decisive_games for member in game}
    for _ in range(20):
        contributions = dict.fromkeys(
            scores,
            sum(scores[member] for member in scores if not losses[member])
            / len(scores),
        )
        for winner, loser in decisive_games:
            contributions[winner] += scores[loser] / losses[loser]
        scores = {
            member: 0.15 + 0.85 * value for member, value in contributions.items()
        }
    assert_rows_equal(careers.win_graph_rank(spark, source), list(scores.items()))


def assert_strengths_are_optimal(spark, source):
    decisive_games = query_games(source)
    members, index = np.unique(decisive_games, return_inverse=True)
    winners, losers = index.reshape(-1, 2).T
    log_strengths = np.zeros(len(members))
    for _ in range(15):
        loser_win_prob = 1 / (
            1 + np.exp(log_strengths[winners] - log_strengths[losers])
        )
        gradient = log_strengths.copy()
        hessian = np.eye(len(members))
        for member_idx, opponent_idx, sign in (
            (winners, losers, -1),
            (losers, winners, 1),
        ):
            np.add.at(gradient, member_idx, sign * loser_win_prob)
            np.add.at(
                hessian, (member_idx, member_idx), loser_win_prob * (1 - loser_win_prob)
            )
            np.add.at(
                hessian,
                (member_idx, opponent_idx),
                -loser_win_prob * (1 - loser_win_prob),
            )
        log_strengths -= np.linalg.solve(hessian, gradient)
    assert np.abs(gradient).max() < 1e-7
    n_wins, n_losses = (
        np.bincount(side, minlength=len(members)) for side in (winners, losers)
    )
    expected = zip(
        members.tolist(),
        (n_wins + n_losses).tolist(),
        n_wins.tolist(),
        np.exp(log_strengths).tolist(),
    )
    assert_rows_equal(
        models.member_strengths(spark, source), list(expected), tolerance=1e-6
    )


def test_member_strengths(spark, source):
    assert_strengths_are_optimal(spark, source)


def test_strengths_with_too_many_members_to_broadcast(spark, awkward, configured):
    with configured({SLICE_BITS_SETTING: 1}):
        assert_strengths_are_optimal(spark, awkward)


def test_strengths_converge_with_skewed_game_counts(spark, tmp_path):
    results = (
        [(1, 2)] * 20_000 + [(2, 1)] * 9_000 + [(3, 1)] * 300 + [(2, 4), (4, 5), (5, 3)]
    )
    players = [(1, player, None, False, player) for player in range(1, 6)]
    matches = [(1, match_id, *result) for match_id, result in enumerate(results)]
    assert_strengths_are_optimal(
        spark, write_source(tmp_path, players=players, match_records=matches)
    )


def test_outcome_forecasts_outperform_win_rate_baseline(spark, sample, store):
    forecasts = collect_tuples(models.match_outcome_model(spark, sample, store))
    columns = "tournament_id, match_id, least(winner, loser), greatest(winner, loser), winner < loser"
    holdout_games = query_games(
        sample, columns, f"is_draw IS NOT TRUE AND played_at >= {CUTOFF}"
    )
    assert_rows_equal([row[:5] for row in forecasts], holdout_games)

    training_games = query_games(
        sample, where=f"is_draw IS NOT TRUE AND played_at < {CUTOFF}"
    )
    wins = Counter(game[0] for game in training_games)
    played = Counter(member for game in training_games for member in game)
    model_loss = baseline_loss = 0
    for *_, member_lo, member_hi, lo_won, p_lo_wins in forecasts:
        rate_lo, rate_hi = (
            (wins[member] + 1) / (played[member] + 2)
            for member in (member_lo, member_hi)
        )
        assert 0 < p_lo_wins < 1
        model_loss -= math.log(p_lo_wins if lo_won else 1 - p_lo_wins) / len(forecasts)
        baseline_loss -= math.log(
            (rate_lo if lo_won else rate_hi) / (rate_lo + rate_hi)
        ) / len(forecasts)
    assert model_loss < baseline_loss
    assert_rows_equal(
        Store(spark, store).read("outcome_model_scores"),
        [(len(forecasts), model_loss, baseline_loss)],
    )


def test_outcome_forecasts_learn_from_members_with_a_single_game(
    spark, tmp_path, store
):
    holdout_time = START_TIME + timedelta(days=1)
    players = [
        (pair, player, None, False, 2 * pair + player)
        for pair in range(2500)
        for player in (1, 2)
    ]
    matches = [(pair, 1, 1, 2, False, START_TIME) for pair in range(2500)]
    matches += [
        (pair, 2, *((1, 2) if pair % 5 < 3 else (2, 1)), False, holdout_time)
        for pair in range(2500)
    ]
    models.match_outcome_model(
        spark, write_source(tmp_path, players=players, match_records=matches), store
    )
    scores = Store(spark, store).read("outcome_model_scores").first()
    assert scores.model_log_loss < scores.baseline_log_loss


def test_outcome_forecasts_have_no_holdout_leakage(spark, tmp_path):
    holdout_time = START_TIME + timedelta(hours=4)
    results = [(1, 2, False, holdout_time - timedelta(microseconds=1))] * 3
    results += [(2, 1, False, holdout_time)] * 50 + [(3, 4, False, holdout_time)]
    players = [(1, player, None, False, player) for player in range(1, 5)]
    source = write_source(
        tmp_path,
        players=players,
        match_records=[(1, n, *row) for n, row in enumerate(results)],
    )
    win_probs = dict(
        collect_tuples(
            models.match_outcome_model(spark, source).select("member_lo", "p_lo_wins")
        )
    )
    assert win_probs[1] > 0.5 == win_probs[3]


def test_round_forecasts_outperform_mean_baseline(spark, sample, store):
    sql = f"""WITH {FIELDS_CTE} SELECT tournament_id, n_players, max_matches, opened_at < {CUTOFF}
              FROM fields JOIN tournaments USING (tournament_id) WHERE status = 'DECIDED'"""
    decided = collect_tuples(run_sql(sql, sample))
    forecasts = collect_tuples(models.rounds_to_winner_model(spark, sample, store))
    assert_rows_equal(
        [row[:3] for row in forecasts], [row[:3] for row in decided if not row[3]]
    )

    rounds, predicted = np.array([row[2:] for row in forecasts]).T
    training_mean = np.mean([row[2] for row in decided if row[3]])
    scores = Store(spark, store).read("rounds_model_scores").first()
    assert predicted.min() >= 1
    assert scores.model_error == pytest.approx(np.abs(predicted - rounds).mean())
    assert scores.baseline_error == pytest.approx(np.abs(training_mean - rounds).mean())
    assert scores.model_error <= 0.9 * scores.baseline_error


@pytest.mark.parametrize("n_early", [0, 1])
def test_round_forecasts_with_little_or_no_training_data(spark, tmp_path, n_early):
    open_times = [START_TIME] * n_early + [START_TIME + timedelta(days=9)]
    source = write_source(
        tmp_path,
        tournaments=[
            (tournament_id, None, None, opened_at)
            for tournament_id, opened_at in enumerate(open_times)
        ],
        players=[(tournament_id, 1) for tournament_id in range(len(open_times))],
        match_records=[
            (tournament_id, 1, 1) for tournament_id in range(len(open_times))
        ],
    )
    assert_rows_equal(
        models.rounds_to_winner_model(spark, source), [(n_early, 1, 1, 1.0)]
    )
