"""Jobs that analyse product demand: time series, features, seasonality and dormancy."""

from pyspark.sql import DataFrame, SparkSession

from stockcast.forecasting import dormancy, level_shifts, seasonality, single_models
from stockcast.operators import demand_repair, features, panel
from stockcast.plans.inputs import Inputs
from stockcast.settings import DEFAULTS, Settings


def demand_panel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return gap-filled weekly demand for all fast-moving products."""
    series = Inputs(spark, data_dir, settings).series(panel.UNITS_AND_CUSTOMERS)
    return panel.to_panel(series).select(
        "product_id", "week_start", "units", "customers"
    )


def demand_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the tree model's eight training features per product and week."""
    series = Inputs(spark, data_dir, settings).series(panel.UNITS_AND_CUSTOMERS)
    features_df = features.demand_features(panel.to_panel(series))
    return features_df.select(
        "product_id", "week_start", "units", *features.ALL_FEATURES
    )


def demand_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return training and holdout vectors per fast-moving product for fitting other models."""
    return panel.holdout_split(
        Inputs(spark, data_dir, settings).series(), settings
    ).select(
        "product_id",
        "first_week",
        "holdout_week",
        "last_week",
        "train",
        "holdout",
        "tail_mean",
    )


def demand_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find weeks distorted by bulk orders or returns, with the source order and a capped value."""
    lines = Inputs(spark, data_dir, settings).lines()
    return demand_repair.demand_outliers(lines, settings=settings)


def lost_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate fast-moving products' demand lost to stockouts, to add back before forecasting."""
    inputs = Inputs(spark, data_dir, settings)
    return demand_repair.lost_sales(
        inputs.lines(), inputs.table("inventory_history"), settings
    )


def demand_level_shifts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Segment each fast-moving product's demand at level shifts. The last segment is current."""
    return level_shifts.detect_level_shifts(
        Inputs(spark, data_dir, settings).series(), settings=settings
    )


def differencing_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the KPSS level stationarity test on each fast-moving product's demand."""
    return single_models.differencing_orders(
        Inputs(spark, data_dir, settings).series(), settings
    )


def seasonal_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the 13-week seasonal profile of each fast-moving product."""
    return seasonality.seasonal_profiles(
        Inputs(spark, data_dir, settings).series(), settings
    )


def cluster_demand_shapes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group fast-moving products into six clusters with similar seasonal peaks."""
    series = Inputs(spark, data_dir, settings).series()
    return seasonality.cluster_demand_shapes(series, settings=settings)


def dormancy_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each active product's predicted probability of dormancy and the actual outcome."""
    return dormancy.dormancy_risk(
        Inputs(spark, data_dir, settings).weekly(), settings=settings
    )
