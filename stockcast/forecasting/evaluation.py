"""Forecast accuracy evaluation: model leaderboard, backtests and comparison with actual sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.forecasting.boosted_trees import recursive_boosted_trees
from stockcast.forecasting.models import CHEAP_MODELS, MOVING_AVERAGE, SMOOTHING
from stockcast.forecasting.tournament import backtest_problem, forecast_demand
from stockcast.functions.numbers import published_quantity
from stockcast.functions.series import (
    array_sum,
    mean_absolute_error,
    mean_squared_error,
    moving_averages,
    one_step_errors,
    smoothed_levels,
)
from stockcast.functions.weeks import add_weeks
from stockcast.operators import sales
from stockcast.operators.features import KNOWN_IN_ADVANCE_FEATURES, with_feature_rows
from stockcast.operators.panel import collect_series, holdout_split, require_history
from stockcast.settings import DEFAULTS, Settings


def model_leaderboard(scores: DataFrame) -> DataFrame:
    """Aggregate ``tournament.backtest_scores`` by class and model. Errors exclude failed fits."""
    is_failed = F.col("mse") == float("inf")
    absolute_error = mean_absolute_error(F.col("predictions"), F.col("holdout"))
    return scores.groupBy("cls", "model").agg(
        F.count("*").alias("products"),
        F.sum(array_sum(F.col("holdout"))).alias("holdout_units"),
        F.count_if("is_best").alias("wins"),
        F.count_if(is_failed).alias("failures"),
        F.avg(F.when(~is_failed, F.col("mse"))).alias("mean_mse"),
        F.avg(F.when(~is_failed, absolute_error)).alias("mae"),
    )


def rolling_origin_backtest(
    series: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the two cheap models over rolling origins, per product and horizon step.

    An origin is any week with enough training history up to it and a full horizon after it.
    """
    units = F.col("units")
    first_origin = settings.min_training_weeks
    num_origins = F.size(units) - (first_origin - 1) - settings.horizon
    averages = F.slice(
        moving_averages(units, settings.average_weeks), first_origin, num_origins
    )
    levels = F.slice(
        smoothed_levels(units, settings.smoothing_weight), first_origin, num_origins
    )
    by_model = F.create_map(
        F.lit(MOVING_AVERAGE.name), averages, F.lit(SMOOTHING.name), levels
    )
    predicted = F.col("predicted")
    actual = F.slice(units, F.col("step") + first_origin, num_origins)
    return (
        require_history(
            series, max(settings.min_series_weeks, first_origin + settings.horizon)
        )
        .select("product_id", units, F.explode(by_model).alias("model", "predicted"))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(settings.horizon))))
        .select(
            "product_id",
            "model",
            "step",
            num_origins.alias("origins"),
            mean_squared_error(predicted, actual).alias("mse"),
            mean_absolute_error(predicted, actual).alias("mae"),
        )
    )


def forecast_intervals(
    series: DataFrame, coverage_percent: int = 80, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return next week's exponential smoothing forecast with a prediction interval.

    The bounds use empirical quantiles of each product's historical one-step errors.
    """
    levels = F.col("levels")
    errors = F.col("past_errors")
    past_errors = one_step_errors(F.col("units"), levels, settings.min_training_weeks)
    level = F.element_at(levels, -1)

    def compute_bound(sign: int) -> Column:
        position = F.ceil(F.size(errors) * (100 + sign * coverage_percent) / 200).cast(
            "int"
        )
        return published_quantity(
            level + F.element_at(errors, F.greatest(position, F.lit(1)))
        )

    return (
        require_history(series, settings.min_series_weeks)
        .withColumn(
            "levels", smoothed_levels(F.col("units"), settings.smoothing_weight)
        )
        .withColumn("past_errors", F.sort_array(past_errors))
        .select(
            "product_id",
            add_weeks("last_week", 1).alias("week_start"),
            F.size(errors).alias("errors"),
            published_quantity(level).alias("forecast"),
            compute_bound(-1).alias("lower_bound"),
            compute_bound(1).alias("upper_bound"),
        )
    )


def recursive_tree_backtest(
    series: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the holdout recursively with per-product boosted trees, without data leakage."""
    problem = backtest_problem(settings)
    fit = recursive_boosted_trees(problem.units, problem.features, problem.ahead)
    series_with_features = with_feature_rows(series, KNOWN_IN_ADVANCE_FEATURES)
    weeks = F.arrays_zip(F.col("holdout").alias("units"), "prediction")
    empty_predictions = F.array().cast("array<double>")
    return (
        holdout_split(series_with_features, settings)
        .withColumn("prediction", F.coalesce(fit.predictions, empty_predictions))
        .select(
            "product_id",
            "holdout_week",
            F.posexplode_outer(weeks).alias("step", "week"),
        )
        .withColumn("week_start", add_weeks("holdout_week", F.col("step")))
        .select("product_id", "week_start", "week.*")
    )


def forecast_vs_actual(
    movements: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rerun the cheap models on movements as of one horizon ago and compare with actual sales."""
    history, actual_sales = sales.previous_and_current_sales(
        movements, settings.horizon - 1, settings
    )
    forecast = forecast_demand(
        collect_series(history, settings=settings), CHEAP_MODELS, settings
    )
    actual = F.coalesce("units", F.lit(0.0))
    return forecast.join(actual_sales, list(sales.WEEK_KEY), "left").select(
        *sales.WEEK_KEY,
        "model",
        "forecast",
        actual.alias("actual"),
        (F.col("forecast") - actual).alias("error"),
    )
