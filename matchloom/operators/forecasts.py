"""Forecasting models that are trained on earlier results and evaluated on later ones."""

from pyspark.sql import DataFrame

from matchloom.functions.expressions import MATCH_KEY, TOURNAMENT_KEY, exprs
from matchloom.operators.members import MEMBER_PAIR, with_member_values
from matchloom.operators.progress import summarize_tournaments
from matchloom.operators.skew import join_lookup
from matchloom.operators.standings import with_records
from matchloom.operators.strengths import fit_strengths

# Clip predicted probabilities so that they are never exactly 0 or 1.
_MIN_PROBABILITY = 1e-9

# Player counts are bucketed on a log scale, with this many size classes per doubling.
_CLASSES_PER_DOUBLING = 8
_SIZE_CLASS = f"int(round({_CLASSES_PER_DOUBLING} * log2(n_players))) AS size_class"


def fit_outcome_model(games: DataFrame) -> DataFrame:
    """Fit the game outcome model and return it as a table of member strengths."""
    return fit_strengths(games)


def forecast_outcomes(model: DataFrame, games: DataFrame) -> DataFrame:
    """Predict ``p_lo_wins`` for each game, with ``p_baseline`` from win rates. Unseen members are treated as average."""
    member_features = model.selectExpr(
        "member_id", "struct(strength, (n_wins + 1) / (n_games + 2) AS rate) AS form"
    )

    def win_probability_expr(field: str, default: float) -> str:
        lo_expr, hi_expr = (
            f"coalesce(form_{side}.{field}, {default})" for side in ("lo", "hi")
        )
        return f"{lo_expr} / ({lo_expr} + {hi_expr})"

    return with_member_values(games, member_features, "form").selectExpr(
        *MATCH_KEY,
        *MEMBER_PAIR,
        "lo_won",
        f"least(greatest({win_probability_expr('strength', 1)}, {_MIN_PROBABILITY}), 1 - {_MIN_PROBABILITY}) AS p_lo_wins",
        f"{win_probability_expr('rate', 0.5)} AS p_baseline",
    )


def score_outcomes(forecasts: DataFrame) -> DataFrame:
    """Compute the mean log loss of the model and the baseline."""
    return forecasts.selectExpr(
        "count(*) AS n_games",
        "avg(-ln(if(lo_won, p_lo_wins, 1 - p_lo_wins))) AS model_log_loss",
        "avg(-ln(if(lo_won, p_baseline, 1 - p_baseline))) AS baseline_log_loss",
    )


def decided_tournaments(
    tournaments: DataFrame, players: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return pre-tournament features and the ``n_rounds`` label for the given tournaments that have a winner."""
    decided = summarize_tournaments(with_records(players, matches)).filter(
        "status = 'DECIDED'"
    )
    return decided.join(tournaments, TOURNAMENT_KEY).selectExpr(
        "tournament_id", "opened_at", "n_players", "max_matches AS n_rounds"
    )


def fit_rounds_model(train_df: DataFrame) -> DataFrame:
    """Fit the tournament length model and return it as a table of ``typical_rounds`` by size class.

    Uses a weighted median, because round counts are tightly clustered apart from a few long outliers. It covers
    tournaments from half to twice the size, and the weight halves with each size class of distance.
    """
    radius = _CLASSES_PER_DOUBLING
    return (
        train_df.groupBy(*exprs(_SIZE_CLASS, "n_rounds"))
        .count()
        .selectExpr("*", f"explode(sequence(-{radius}, {radius})) AS distance")
        .groupBy(*exprs("size_class + distance AS size_class"))
        .agg(
            *exprs(
                f"percentile(n_rounds, 0.5, shiftleft(count, {radius} - abs(distance))) AS typical_rounds"
            )
        )
    )


def forecast_rounds(model: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Add ``predicted_rounds``. For sizes the model does not cover, assume each round halves the number of unbeaten players."""
    return join_lookup(
        tournaments.selectExpr("*", _SIZE_CLASS), model, ["size_class"]
    ).selectExpr(
        *tournaments.columns,
        "coalesce(typical_rounds, greatest(log2(n_players), 1)) AS predicted_rounds",
    )


def score_rounds(forecasts: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and of a baseline that always predicts the training mean."""
    return forecasts.withColumn(
        "baseline", train_df.selectExpr("avg(n_rounds)").scalar()
    ).selectExpr(
        "count(*) AS n_tournaments",
        "avg(abs(predicted_rounds - n_rounds)) AS model_error",
        "avg(abs(baseline - n_rounds)) AS baseline_error",
    )
