"""Intermittent demand forecasting for slow movers using Croston's method (Croston, 1972)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.functions.weeks import add_weeks, weeks_between
from stockcast.operators.panel import UNITS, sales_by_week
from stockcast.operators.rotation import is_fast_mover
from stockcast.settings import DEFAULTS, Settings
from stockcast.storage import materialize


def forecast_slow_movers(
    weekly_sales: DataFrame, weight: float = 0.1, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate weekly demand for recently sold slow movers from smoothed demand size and interval.

    Only weeks with positive units count as demand. ``weekly_sales`` must include ``weeks_ago``.
    """
    products = materialize(
        sales_by_week(weekly_sales, UNITS, settings.forecast_lookback, settings)
    )
    latest = F.max("last_sale_week")
    history_start = F.greatest(
        F.min("first_sale_week"), add_weeks(latest, -settings.forecast_lookback)
    )
    rotation_start = add_weeks(latest, -settings.rotation_lookback)
    cutoffs = products.agg(
        F.struct(history_start.alias("history"), rotation_start.alias("rotation"))
    ).scalar()

    def build_state(week: Column, size: Column, interval: Column) -> Column:
        return F.struct(
            week.alias("week"), size.alias("size"), interval.alias("interval")
        )

    def smooth(estimate: Column, observed: Column) -> Column:
        return F.coalesce(estimate + weight * (observed - estimate), observed)

    def update_state(state: Column, demand: Column) -> Column:
        gap = weeks_between(state.week, demand.week_start)
        size = smooth(state.size, demand.units)
        interval = smooth(state.interval, gap)
        return build_state(demand.week_start, size, interval)

    null_double = F.lit(None).cast("double")
    initial_state = build_state(
        add_weeks("since.history", -1), null_double, null_double
    )
    demands = F.filter("sales", lambda week: week.units > 0)
    return (
        products.withColumn("since", cutoffs)
        .filter(~is_fast_mover() & (F.col("last_sale_week") >= F.col("since.rotation")))
        .withColumn("demands", demands)
        .withColumn("fit", F.aggregate("demands", initial_state, update_state))
        .select(
            "product_id",
            "cls",
            F.size("demands").cast("bigint").alias("demand_weeks"),
            F.col("fit.size").alias("demand_size"),
            F.col("fit.interval").alias("demand_interval"),
            F.coalesce(F.col("fit.size") / F.col("fit.interval"), F.lit(0.0)).alias(
                "weekly_rate"
            ),
        )
    )
