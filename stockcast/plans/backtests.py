"""Jobs that backtest and evaluate the forecasting models."""

from pyspark.sql import DataFrame, SparkSession

from stockcast.forecasting import evaluation, hindsight, pooled_trees, tournament
from stockcast.operators.panel import UNITS_AND_CUSTOMERS
from stockcast.plans.inputs import Inputs
from stockcast.settings import DEFAULTS, Settings


def backtest_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score all five models on the last eight weeks of each fast-moving product."""
    return _compute_scores(Inputs(spark, data_dir, settings)).drop("cls", "holdout")


def model_leaderboard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the five models across the catalogue by wins, failures and holdout error."""
    return evaluation.model_leaderboard(
        _compute_scores(Inputs(spark, data_dir, settings))
    )


def rolling_origin_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the two baseline models by forecast horizon, using each past week as an origin."""
    return evaluation.rolling_origin_backtest(
        Inputs(spark, data_dir, settings).series(), settings
    )


def forecast_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate 80% prediction intervals for next week's smoothed forecast.

    Each product's interval is based on its own past forecast errors.
    """
    series = Inputs(spark, data_dir, settings).series()
    return evaluation.forecast_intervals(series, settings=settings)


def forecast_vs_actual(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the baseline forecast as of four weeks ago with actual sales."""
    return evaluation.forecast_vs_actual(
        Inputs(spark, data_dir).table("movements"), settings
    )


def forecast_bias(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find fast-moving products whose baseline forecast is consistently too high or too low."""
    return hindsight.forecast_bias(
        Inputs(spark, data_dir, settings).series(), settings=settings
    )


def backtest_replenishment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Simulate weekly forecast-based ordering and report the demand served and stock required."""
    inputs = Inputs(spark, data_dir, settings)
    return hindsight.replenishment_backtest(inputs.master(), inputs.series(), settings)


def backtest_boosted_trees_blind(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the per-product tree model without holdout leakage, like the other four models."""
    return evaluation.recursive_tree_backtest(
        Inputs(spark, data_dir, settings).series(), settings
    )


def backtest_pooled_trees(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train one tree model on all fast-moving products; test it one week ahead on the holdout."""
    return pooled_trees.pooled_tree_backtest(
        Inputs(spark, data_dir, settings).series(), settings
    )


def _compute_scores(inputs: Inputs) -> DataFrame:
    return tournament.backtest_scores(
        inputs.series(UNITS_AND_CUSTOMERS), settings=inputs.settings
    )
