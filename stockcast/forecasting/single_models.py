"""Run a single model over all series, exposing the fitted parameters that the tournament omits."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.forecasting.arima import (
    arima,
    differencing_order,
    kpss_lags,
    kpss_statistic,
)
from stockcast.forecasting.batches import fit_per_series
from stockcast.forecasting.boosted_trees import boosted_trees
from stockcast.forecasting.holt_winters import holt_winters
from stockcast.forecasting.models import BOOSTED_TREES, Model
from stockcast.forecasting.tournament import (
    backtest,
    forecast_problem,
    future_weeks,
    prepare_series,
)
from stockcast.functions.numbers import published_quantity, zero_if_negligible
from stockcast.operators.panel import require_history
from stockcast.settings import DEFAULTS, Settings

SMOOTHING_WEIGHTS = tuple(step / 100 for step in range(1, 100))


def forecast_with(
    series: DataFrame, model: Model, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one model's raw and published forecasts per product and week, with backtest MSE."""
    predictions = model.predict(forecast_problem(settings), settings)
    return future_weeks(backtest(series, [model], settings), predictions).select(
        "product_id",
        "week_start",
        "prediction",
        published_quantity(F.col("prediction")).alias("forecast"),
        "best.mse",
    )


def forecast_holt_winters(
    series: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return fitted weights, initial state and predictions for series with at least two seasons."""
    fit = holt_winters(F.col("units"), settings.horizon, settings.season_weeks)
    return (
        require_history(series, 2 * settings.season_weeks)
        .withColumn("fit", fit)
        .select("product_id", "last_week", "fit.*")
    )


def differencing_orders(series: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each series' KPSS test result and the ARIMA differencing order it implies."""
    units = F.col("units")
    return (
        require_history(series, settings.min_series_weeks)
        .select(
            "product_id",
            kpss_lags(units).alias("lags"),
            kpss_statistic(units).alias("statistic"),
        )
        .withColumn("d", differencing_order(F.col("statistic")))
    )


def forecast_arima(series: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the selected ARIMA orders, coefficients and predictions for each series."""
    return (
        require_history(series, settings.min_series_weeks)
        .withColumn("fit", arima(F.col("units"), settings.horizon))
        .select("product_id", "fit.*")
    )


def forecast_boosted_trees(
    series: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the tree model's raw and floored forecasts per product and week, with training MSE."""
    problem = forecast_problem(settings)
    fitted = prepare_series(series, [BOOSTED_TREES], settings).withColumn(
        "fit", boosted_trees(problem.units, problem.features, problem.ahead)
    )
    floor = BOOSTED_TREES.safety_floor * F.col("tail_mean")
    return future_weeks(fitted, F.col("fit.predictions")).select(
        "product_id",
        "week_start",
        "prediction",
        published_quantity(F.greatest("prediction", floor)).alias("forecast"),
        "fit.train_mse",
    )


def fit_smoothing_weight(series: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Grid-search each series' smoothing weight and report its SSE alongside the default's."""
    result_schema = dict.fromkeys(
        ("alpha", "sse", "prediction", "default_sse"), "double"
    )
    solver = partial(_search_weights, default=settings.smoothing_weight)
    return (
        require_history(series, settings.min_series_weeks)
        .withColumn("fit", fit_per_series(solver, result_schema, F.col("units")))
        .select(
            "product_id",
            "fit.alpha",
            zero_if_negligible(F.col("fit.sse")).alias("sse"),
            "fit.prediction",
            zero_if_negligible(F.col("fit.default_sse")).alias("default_sse"),
        )
    )


def _search_weights(series: np.ndarray, default: float) -> dict[str, np.ndarray]:
    weights = np.array([*SMOOTHING_WEIGHTS, default])
    weekly_units = series.T[..., None]
    level = weekly_units[0]
    sse = np.zeros((len(series), len(weights)))
    for units in weekly_units:
        sse += (units - level) ** 2
        level = level + weights * (units - level)
    best_idx = (np.arange(len(series)), sse.argmin(axis=1))
    return {
        "alpha": weights[best_idx[1]],
        "sse": sse[best_idx],
        "prediction": level[best_idx],
        "default_sse": sse[:, -1],
    }
