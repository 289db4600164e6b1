"""Demand forecasting jobs that use backtest-based model selection or a single model."""

from pyspark.sql import DataFrame, SparkSession

from stockcast.concurrency import together
from stockcast.forecasting import (
    arma_likelihood,
    hierarchy,
    intermittent,
    last_level,
    models,
    repaired,
    single_models,
    tournament,
)
from stockcast.forecasting.resumable import save_forecasts
from stockcast.operators.demand_repair import demand_outliers, lost_sales
from stockcast.operators.panel import (
    UNITS_AND_CUSTOMERS,
    collect_series,
    select_new_products,
)
from stockcast.operators.sales import consolidate_order_lines, weekly_sales
from stockcast.plans.inputs import Inputs
from stockcast.settings import DEFAULTS, Settings
from stockcast.storage import materialize_table


def forecast_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest five models for every fast mover, refit the best and forecast four weeks."""
    series = Inputs(spark, data_dir, settings).series(UNITS_AND_CUSTOMERS)
    return tournament.materialize_forecast(series, settings).drop("history_weeks")


def forecast_demand_fast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast four weeks with the better of the two baseline models, without Python workers."""
    series = Inputs(spark, data_dir, settings).series()
    forecast = tournament.forecast_demand(series, models.CHEAP_MODELS, settings)
    return forecast.drop("history_weeks", "used_fallback")


def forecast_demand_resumable(
    spark: SparkSession, data_dir: str, out_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the five-model forecast incrementally, skipping completed fits on restart."""
    series = Inputs(spark, data_dir, settings).series(UNITS_AND_CUSTOMERS)
    return save_forecasts(series, f"{out_dir}/forecast", settings=settings)


def forecast_repaired_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast from both raw sales and demand with outliers capped and lost sales imputed."""
    inputs = Inputs(spark, data_dir, settings)
    movements = inputs.table("movements")
    history = inputs.table("inventory_history")
    lines = materialize_table(
        consolidate_order_lines(movements, settings).drop("mov_id", "wh_id")
    )
    series, outliers, lost_demand = together(
        lambda: collect_series(weekly_sales(lines), UNITS_AND_CUSTOMERS, settings),
        lambda: demand_outliers(lines, settings=settings),
        lambda: lost_sales(lines, history, settings),
    )
    return repaired.forecast_both_ways(
        repaired.repair_series(series, outliers, lost_demand), settings
    )


def forecast_from_last_level(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast from both the full history and only the weeks since the last level shift."""
    series = Inputs(spark, data_dir, settings).series(UNITS_AND_CUSTOMERS)
    return last_level.forecast_from_last_level(series, settings)


def forecast_vendor_hierarchy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast weekly demand at product, vendor and total level, then reconcile the hierarchy."""
    inputs = Inputs(spark, data_dir, settings)
    return hierarchy.reconcile_forecasts(
        hierarchy.base_forecasts(inputs.master(), inputs.series(), settings)
    )


def forecast_young_products(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast recently launched fast movers, excluding the zero-filled weeks before launch."""
    series = Inputs(spark, data_dir, settings).series(UNITS_AND_CUSTOMERS)
    return tournament.forecast_any_length(
        select_new_products(series), models.ALL_MODELS, settings
    )


def forecast_slow_movers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate a weekly demand rate for the class C and D products that model selection skips."""
    weekly = Inputs(spark, data_dir, settings).weekly()
    return intermittent.forecast_slow_movers(weekly, settings=settings)


def forecast_moving_average(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the four-week moving average forecast and backtest error for each fast mover."""
    series = Inputs(spark, data_dir, settings).series()
    return single_models.forecast_with(series, models.MOVING_AVERAGE, settings)


def forecast_ewma(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the exponential smoothing forecast and backtest error for each fast mover."""
    series = Inputs(spark, data_dir, settings).series()
    return single_models.forecast_with(series, models.SMOOTHING, settings)


def forecast_holt_winters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each fast mover using Holt-Winters with trend and 13-week seasonality."""
    return single_models.forecast_holt_winters(
        Inputs(spark, data_dir, settings).series(), settings
    )


def forecast_arima(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each fast mover using ARIMA with automatic order selection."""
    return single_models.forecast_arima(
        Inputs(spark, data_dir, settings).series(), settings
    )


def arima_order_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit all candidate ARIMA orders per fast mover by maximum likelihood and rank them by AIC."""
    return arma_likelihood.order_scores(
        Inputs(spark, data_dir, settings).series(), settings
    )


def forecast_boosted_trees(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each fast mover using a separate boosted-tree model."""
    series = Inputs(spark, data_dir, settings).series(UNITS_AND_CUSTOMERS)
    return single_models.forecast_boosted_trees(series, settings)


def fit_smoothing_weight(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Tune the smoothing weight for each fast mover instead of using the fixed span."""
    return single_models.fit_smoothing_weight(
        Inputs(spark, data_dir, settings).series(), settings
    )
