"""Jobs that use fixed-size sketches to compute estimates with a small, bounded error."""

from pyspark.sql import DataFrame, SparkSession

from stockcast.operators import sketches
from stockcast.plans.inputs import Inputs
from stockcast.settings import DEFAULTS, Settings
from stockcast.sources.tables import replace_table
from stockcast.storage import resolve_output_dir


def approx_customer_reach(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write ``customer_sketches``; estimate customers over chart, rotation and forecast windows."""
    weekly_sketches = sketches.weekly_customer_sketches(
        Inputs(spark, data_dir, settings).lines()
    )
    stored_sketches = replace_table(
        weekly_sketches, resolve_output_dir(spark, out_dir), "customer_sketches"
    )
    lookbacks = (
        settings.chart_lookback,
        settings.rotation_lookback,
        settings.forecast_lookback,
    )
    return sketches.customer_reach_from_sketches(
        stored_sketches, [weeks + 1 for weeks in lookbacks]
    )


def approx_order_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order size for each product."""
    return sketches.order_size_quantiles(Inputs(spark, data_dir).lines())


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently picked products in each warehouse."""
    return sketches.frequent_products(Inputs(spark, data_dir).table("movements"))


def approx_input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three input tables to detect truncated or misaligned exports."""
    inputs = Inputs(spark, data_dir)
    table_names = ("products", "movements", "inventory")
    return sketches.profile_columns({name: inputs.table(name) for name in table_names})
