"""Rotation class history and transitions.

A class can change only in a week when a sale enters or leaves the lookback window. Both operators
process only those weeks, which avoids a cross join of all products and all weeks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.weeks import add_weeks, weeks_between
from stockcast.operators.rotation import classify_rotation
from stockcast.settings import DEFAULTS, Settings


def rotation_history(
    weekly_sales: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each product's periods of constant class, from its first sale to the latest week.

    ``weekly_sales`` must include a ``weeks_ago`` column.
    """

    def make_event(offset_weeks: int, delta: int) -> Column:
        week = add_weeks("week_start", offset_weeks)
        return F.struct(week.alias("from_week"), F.lit(delta).alias("change"))

    window = Window.partitionBy("product_id").orderBy("from_week")
    events = weekly_sales.select(
        "product_id",
        add_weeks("week_start", F.col("weeks_ago")).alias("latest_week"),
        F.inline(
            F.array(make_event(0, 1), make_event(settings.rotation_lookback + 1, -1))
        ),
    ).filter(F.col("from_week") <= F.col("latest_week"))
    # The default frame includes all events in the current week, so offsetting events have no effect.
    rotation_class = classify_rotation(F.sum("change").over(window), settings)
    to_week = F.coalesce(add_weeks(F.lead("from_week").over(window), -1), "latest_week")
    return (
        events.withColumn("cls", rotation_class)
        .withColumn("is_change", ~F.lag("cls").over(window).eqNullSafe(F.col("cls")))
        .filter("is_change")
        .withColumn("to_week", to_week)
        .select(
            "product_id",
            "from_week",
            "to_week",
            (weeks_between("from_week", "to_week") + 1).alias("weeks"),
            "cls",
        )
    )


def class_transitions(
    periods: DataFrame, horizons: Sequence[int] = (1, 4, 13)
) -> DataFrame:
    """Compute class transition counts and rates per horizon in weeks, from ``rotation_history``."""
    weeks_ahead = F.col("weeks_ahead")
    # Each period lasts at least a week, so only the next max(horizons) periods can be relevant.
    lookahead = (
        Window.partitionBy("product_id")
        .orderBy("from_week")
        .rowsBetween(0, max(horizons))
    )
    candidate_periods = F.collect_list(F.struct("from_week", "to_week", "cls")).over(
        lookahead
    )
    overlap = 1 + weeks_between(
        F.greatest(add_weeks("from_week", weeks_ahead), "later.from_week"),
        F.least(add_weeks("to_week", weeks_ahead), "later.to_week"),
    )
    class_window = Window.partitionBy("weeks_ahead", "from_cls")
    return (
        periods.withColumn("later", candidate_periods)
        .withColumn("later", F.explode("later"))
        .withColumn("weeks_ahead", F.explode(F.lit(list(horizons))))
        .filter(overlap > 0)
        .groupBy(
            weeks_ahead,
            F.col("cls").alias("from_cls"),
            F.col("later.cls").alias("to_cls"),
        )
        .agg(F.sum(overlap).alias("product_weeks"))
        .withColumn(
            "share", F.col("product_weeks") / F.sum("product_weeks").over(class_window)
        )
    )
