"""Backtest several models per product, select the best, refit it and forecast.

Each product's series is one row, so the whole tournament runs in a single stage without joins.

The tree model has two quirks that the published forecasts depend on. First, its backtest score is
optimistic because of data leakage: it predicts each holdout week from that week's actual features,
including same-week customers, while the other models forecast eight weeks ahead without holdout
data. Second, its forecast repeats the prediction for the last observed week. Use
``evaluation.recursive_tree_backtest`` for a leakage-free score.
"""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.forecasting.models import (
    ALL_MODELS,
    MOVING_AVERAGE,
    Model,
    ForecastProblem,
)
from stockcast.functions.numbers import EPSILON, published_quantity, round_half_even
from stockcast.functions.series import drop_last, mean_squared_error, take_last
from stockcast.functions.weeks import add_weeks
from stockcast.operators.features import with_feature_rows
from stockcast.operators.panel import (
    partition_by_length,
    holdout_split,
    require_history,
    series_weeks,
)
from stockcast.settings import DEFAULTS, Settings
from stockcast.storage import materialize

logger = logging.getLogger(__name__)


def prepare_series(
    series: DataFrame, models: Sequence[Model], settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the holdout split and any features ``models`` need to series with enough history."""
    if any(model.uses_features for model in models):
        series = with_feature_rows(series)
    return holdout_split(series, settings)


def backtest_problem(settings: Settings = DEFAULTS) -> ForecastProblem:
    """Build the inputs for predicting a prepared series' holdout from its training weeks."""
    features = F.col("features")
    weeks = settings.holdout_weeks
    return ForecastProblem(
        F.col("train"), drop_last(features, weeks), take_last(features, weeks), weeks
    )


def forecast_problem(
    settings: Settings = DEFAULTS, condition: Column | None = None
) -> ForecastProblem:
    """Build forecast inputs from a full prepared series; rows failing ``condition`` get nulls."""
    units, features = (
        F.col(name) if condition is None else F.when(condition, F.col(name))
        for name in ("units", "features")
    )
    future_features = F.array_repeat(F.element_at(features, -1), settings.horizon)
    return ForecastProblem(units, features, future_features, settings.horizon)


def backtest(
    series: DataFrame,
    models: Sequence[Model] = ALL_MODELS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add ``scores``, one (model, predictions, mse) struct per model, and the ``best`` of them.

    Scoring uses raw predictions. A failed fit gets infinite MSE, and ties go to the earlier model.
    """
    return score_models(prepare_series(series, models, settings), models, settings)


def score_models(
    prepared: DataFrame,
    models: Sequence[Model] = ALL_MODELS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backtest series already processed by ``prepare_series``. See ``backtest``."""
    problem = backtest_problem(settings)
    candidates = [
        F.struct(
            F.lit(model.name).alias("model"),
            model.predict(problem, settings).alias("predictions"),
        )
        for model in models
    ]
    min_mse = F.array_min("scores.mse")
    best = F.filter("scores", lambda score: score.mse <= min_mse * (1 + EPSILON))[0]
    scored = prepared.withColumn("scores", F.transform(F.array(*candidates), _with_mse))
    return scored.withColumn("best", best)


def backtest_scores(
    series: DataFrame,
    models: Sequence[Model] = ALL_MODELS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one backtest row per product and model, flagging the best model with ``is_best``."""
    return (
        backtest(series, models, settings)
        .select("product_id", "cls", "holdout", "best", F.inline_outer("scores"))
        .withColumn("is_best", F.col("model") == F.col("best.model"))
        .drop("best")
    )


def refit_winners(
    scored: DataFrame,
    models: Sequence[Model] = ALL_MODELS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refit the best model on the full series, adding raw ``forecasts`` and ``used_fallback``."""
    refit = F.coalesce(*[_refit_if_winner(model, settings) for model in models])
    fallback = F.array_repeat("tail_mean", settings.horizon)
    return scored.withColumn("refit", refit).withColumns(
        {"forecasts": F.coalesce("refit", fallback), "used_fallback": F.isnull("refit")}
    )


def forecast_demand(
    series: DataFrame,
    models: Sequence[Model] = ALL_MODELS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one row per product and future week, using the best model refitted on all history.

    A failed refit falls back to the recent mean. The row then keeps the best model's name and MSE
    and has ``used_fallback`` set.
    """
    refitted = refit_winners(backtest(series, models, settings), models, settings)
    return future_weeks(refitted, F.col("forecasts")).select(
        "product_id",
        "week_start",
        series_weeks().alias("history_weeks"),
        published_quantity(F.col("prediction")).alias("forecast"),
        "best.model",
        round_half_even(F.col("best.mse"), 2).alias("mse"),
        "used_fallback",
    )


def materialize_forecast(series: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Materialize ``forecast_demand`` with all models and log the number of products forecast."""
    forecast = materialize(forecast_demand(series, ALL_MODELS, settings))
    logger.info("Forecast %d products", forecast.count() // settings.horizon)
    return forecast


def forecast_any_length(
    series: DataFrame,
    models: Sequence[Model] = ALL_MODELS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run ``forecast_demand``, with an unscored moving average for series too short to backtest."""
    short_series = series.filter(series_weeks() < settings.min_series_weeks)
    moving_average = MOVING_AVERAGE.predict(forecast_problem(settings), settings)
    unscored = future_weeks(short_series, moving_average).select(
        "product_id",
        "week_start",
        series_weeks().alias("history_weeks"),
        published_quantity(F.col("prediction")).alias("forecast"),
        F.lit(MOVING_AVERAGE.name).alias("model"),
        F.lit(True).alias("used_fallback"),
    )
    long_series = partition_by_length(
        require_history(series, settings.min_series_weeks)
    )
    return forecast_demand(long_series, models, settings).unionByName(
        unscored, allowMissingColumns=True
    )


def future_weeks(series: DataFrame, predictions: Column) -> DataFrame:
    """Explode ``predictions`` into one ``prediction`` row per week after the end of the series."""
    exploded = series.select(
        "*", F.posexplode_outer(predictions).alias("step", "prediction")
    )
    return exploded.withColumn("week_start", add_weeks("last_week", F.col("step") + 1))


def _with_mse(attempt: Column) -> Column:
    mse = mean_squared_error(attempt.predictions, F.col("holdout"))
    # ``least`` skips nulls and orders NaN above infinity, so both failure modes map to infinity.
    return attempt.withField("mse", F.least(mse, F.lit(math.inf)))


def _refit_if_winner(model: Model, settings: Settings) -> Column:
    # Spark evaluates a solver on every row, even inside ``when``, so unselected models get nulls.
    is_best = F.col("best.model") == model.name
    predictions = model.predict(forecast_problem(settings, is_best), settings)
    return F.when(is_best, model.floored(predictions, F.col("tail_mean")))
