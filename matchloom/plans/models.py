"""Jobs that fit models, persist them to a store and generate predictions from the persisted models."""

from pyspark.sql import DataFrame, SparkSession

from matchloom.functions.calendar import is_before
from matchloom.operators import forecasts
from matchloom.operators.members import member_games
from matchloom.operators.strengths import fit_strengths
from matchloom.scratch import materialize, temporary_tables
from matchloom.sources.store import Replace, Store, read_current_players_and_matches
from matchloom.sources.tables import read_table

# Train/test split date (UTC): train on earlier data, and predict from this date onward.
DEFAULT_CUTOFF = "2025-10-01"


def member_strengths(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Estimate each member's playing strength, adjusted for opponent strength.

    The odds that one member beats another are the ratio of their strengths (Bradley-Terry model). Members with
    few games stay close to the average of 1.
    """
    table_store = Store(spark, store)
    with temporary_tables():
        table_store.write(
            member_strengths=Replace(
                fit_strengths(
                    member_games(
                        *read_current_players_and_matches(spark, source, store)
                    )
                )
            )
        )
    return table_store.read("member_strengths")


def match_outcome_model(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Fit strengths on the games before the cutoff, and predict the winner of each later game.

    The store's ``outcome_model_scores`` table compares the model's log loss with a win-rate baseline.
    """
    games = materialize(
        member_games(*read_current_players_and_matches(spark, source, store)).filter(
            "lo_won OR hi_won"
        )
    )
    is_train = is_before("played_at", cutoff)
    table_store = Store(spark, store)
    with table_store.transaction():
        with temporary_tables():
            table_store.write(
                outcome_model=Replace(
                    forecasts.fit_outcome_model(games.filter(is_train))
                )
            )
        predictions = materialize(
            forecasts.forecast_outcomes(
                table_store.read("outcome_model"), games.filter(~is_train)
            )
        )
        table_store.write(
            outcome_model_scores=Replace(forecasts.score_outcomes(predictions))
        )
    return predictions.drop("p_baseline")


def rounds_to_winner_model(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict how many rounds it takes to decide a tournament's winner.

    The model is trained on decided tournaments opened before the cutoff and evaluated on the later ones. The store's
    ``rounds_model_scores`` table compares its error with a baseline that always predicts the mean.
    """
    tournaments = read_table(spark, source, "tournaments")
    dataset = materialize(
        forecasts.decided_tournaments(
            tournaments, *read_current_players_and_matches(spark, source, store)
        )
    )
    is_train = is_before("opened_at", cutoff)
    table_store = Store(spark, store)
    with table_store.transaction():
        table_store.write(
            rounds_model=Replace(forecasts.fit_rounds_model(dataset.filter(is_train)))
        )
        predictions = forecasts.forecast_rounds(
            table_store.read("rounds_model"), dataset.filter(~is_train)
        )
        table_store.write(
            rounds_model_scores=Replace(
                forecasts.score_rounds(predictions, dataset.filter(is_train))
            )
        )
    return predictions.select(
        "tournament_id", "n_players", "n_rounds", "predicted_rounds"
    )
