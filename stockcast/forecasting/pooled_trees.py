"""A global boosted-tree model trained on all products, used to benchmark the per-product models."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.numbers import EPSILON, clamp_non_negative
from stockcast.functions.weeks import add_weeks
from stockcast.operators.features import (
    CALENDAR_FEATURES,
    LAG_FEATURES,
    WARMUP_WEEKS,
    add_features,
)
from stockcast.operators.ordering import repartition_deterministically
from stockcast.operators.panel import SERIES_ID, require_history, to_panel
from stockcast.settings import DEFAULTS, Settings
from stockcast.storage import materialize

# The model predicts each week's deviation from this slow-moving mean.
_BASELINE_FEATURE = "ewm_16"
# Scaled values are clipped to this magnitude because GBTRegressor rejects infinity and NaN.
_MAX_SCALED_VALUE = 1e6
_GBT_PARAMS = {
    "maxIter": 6,
    "maxDepth": 3,
    "maxBins": 64,
    "stepSize": 0.3,
    "minInstancesPerNode": 300,
    "seed": 42,
}


def pooled_tree_backtest(series: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Train on all products' pre-holdout weeks, then make one-step-ahead holdout predictions.

    Quantities are scaled by each product's standard deviation over the training weeks, so high-
    and low-volume products are comparable. ``baseline`` is the four-week moving average.
    """
    dataset = materialize(_build_scaled_features(series, settings)).withColumn(
        "features", array_to_vector("features")
    )
    training = dataset.filter(F.col("is_training") & (F.col("scale") > 0))
    holdout = dataset.filter(~F.col("is_training"))
    if training.isEmpty():
        scored = holdout.withColumn("prediction", F.lit(0.0))
    else:
        model = GBTRegressor(**_GBT_PARAMS).fit(
            repartition_deterministically(training, "product_id", "week_start")
        )
        scored = model.transform(holdout)
    prediction = clamp_non_negative(
        F.col(_BASELINE_FEATURE) + F.col("scale") * F.col("prediction")
    )
    return scored.select(
        "product_id", "week_start", "units", "baseline", prediction.alias("prediction")
    )


def _build_scaled_features(series: DataFrame, settings: Settings) -> DataFrame:
    """Build the scaled features and label for each product and week.

    A series with zero training variance gets a scale of 0, so it is excluded from training and
    its prediction falls back to ``_BASELINE_FEATURE``.
    """
    scale = F.col("scale")
    baseline_feature = F.col(_BASELINE_FEATURE)
    is_training = F.col("week_start") <= add_weeks("last_week", -settings.holdout_weeks)
    stddev = F.stddev_pop(F.when(is_training, F.col("units"))).over(
        Window.partitionBy(*SERIES_ID)
    )
    deviations = [
        F.col(name) - baseline_feature
        for name in ("units", *LAG_FEATURES)
        if name != _BASELINE_FEATURE
    ]
    label, *scaled = (
        _scale_and_clip(scale, value) for value in (*deviations, baseline_feature)
    )
    return (
        add_features(to_panel(require_history(series, settings.min_series_weeks)))
        .withColumn("scale", clamp_non_negative(stddev))
        .filter(F.col("week_no") > WARMUP_WEEKS)
        .select(
            "product_id",
            "week_start",
            "units",
            F.col("rolling_4").alias("baseline"),
            baseline_feature,
            scale,
            is_training.alias("is_training"),
            F.array(*scaled, *CALENDAR_FEATURES).alias("features"),
            label.alias("label"),
        )
    )


def _scale_and_clip(scale: Column, value: Column) -> Column:
    scaled = value / F.greatest(scale, F.lit(EPSILON))
    return F.least(
        F.greatest(scaled, F.lit(-_MAX_SCALED_VALUE)), F.lit(_MAX_SCALED_VALUE)
    )
