"""Feature engineering for the tree-based demand models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from stockcast.functions.series import drop_first
from stockcast.operators.panel import SERIES_ID, UNITS_AND_CUSTOMERS, to_panel

EWM_SPANS = (4, 8, 16)
ROLLING_WEEKS = (4, 8)
WARMUP_WEEKS = max(ROLLING_WEEKS)

LAG_FEATURES = (
    *[f"ewm_{span}" for span in EWM_SPANS],
    *[f"rolling_{weeks}" for weeks in ROLLING_WEEKS],
)
CALENDAR_FEATURES = ("iso_week", "month")
ALL_FEATURES = (*LAG_FEATURES, "customers", *CALENDAR_FEATURES)
# Features available before a week starts. The customer count is known only after it ends.
KNOWN_IN_ADVANCE_FEATURES = (*LAG_FEATURES, *CALENDAR_FEATURES)


def decay_factor(span: int) -> float:
    """Return the EWMA decay factor: a week's weight relative to the following week."""
    return (span - 1) / (span + 1)


def lagged_ewma(span: int, window: WindowSpec) -> Column:
    """Return the exponentially weighted mean of ``units`` over all of a product's earlier weeks."""
    # Weights that grow with the week number have the same ratios as weights that decay with age,
    # so the mean can be computed from two running sums.
    weight = F.pow(F.lit(decay_factor(span)), -F.col("week_no"))
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.sum(F.col("units") * weight).over(preceding_rows) / F.sum(weight).over(
        preceding_rows
    )


def lagged_rolling_mean(weeks: int, window: WindowSpec) -> Column:
    """Return the mean of ``units`` over the previous ``weeks`` weeks, or null if there are fewer."""
    mean = F.avg("units").over(window.rowsBetween(-weeks, -1))
    return F.when(F.col("week_no") > weeks, mean)


def add_features(panel: DataFrame) -> DataFrame:
    """Add ``week_no`` (1-based per product) and the lag and calendar features."""
    window = Window.partitionBy(*SERIES_ID).orderBy("week_start")
    lags = [
        *[lagged_ewma(span, window) for span in EWM_SPANS],
        *[lagged_rolling_mean(weeks, window) for weeks in ROLLING_WEEKS],
    ]
    return panel.withColumn("week_no", F.row_number().over(window)).withColumns(
        {
            **dict(zip(LAG_FEATURES, lags, strict=True)),
            "iso_week": F.weekofyear("week_start"),
            "month": F.month("week_start"),
        }
    )


def demand_features(panel: DataFrame) -> DataFrame:
    """Add features and drop each product's warm-up weeks, where some features are missing."""
    return add_features(panel).filter(F.col("week_no") > WARMUP_WEEKS)


def with_feature_rows(
    series: DataFrame, feature_names: Sequence[str] = ALL_FEATURES
) -> DataFrame:
    """Add ``features`` to a series table: one feature vector per week after the warm-up.

    No shuffle is needed if the table is already partitioned by product. Other columns pass through.
    Nested columns are kept only on the first week's row to avoid duplicating them for every week.
    """
    other_cols = [name for name in series.columns if name not in UNITS_AND_CUSTOMERS]
    keys = [
        name
        for name in other_cols
        if isinstance(series.schema[name].dataType, AtomicType)
    ]
    is_first_week = F.col("week_start") == F.col("first_week")
    nested_cols = {
        name: F.when(is_first_week, F.col(name))
        for name in other_cols
        if name not in keys
    }
    week_struct = F.struct(
        "week_start", "units", F.array(*feature_names).alias("features")
    )
    return (
        add_features(to_panel(series).withColumns(nested_cols))
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(week_struct)).alias("weeks"),
            *(F.first(name, ignorenulls=True).alias(name) for name in nested_cols),
        )
        .select(
            *other_cols,
            "weeks.units",
            drop_first(F.col("weeks.features"), WARMUP_WEEKS).alias("features"),
        )
    )
