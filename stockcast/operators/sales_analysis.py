"""Sales aggregations by week, product, warehouse and customer.

``lines`` are order lines and ``weekly`` is weekly sales. Both include a ``weeks_ago`` column.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.weeks import count_recent_weeks, week_calendar, weeks_between
from stockcast.operators.sales import trailing_weeks
from stockcast.settings import DEFAULTS, Settings
from stockcast.storage import materialize


def sales_calendar(lines: DataFrame) -> DataFrame:
    """Return company-wide weekly sales from the first sale to the last, zero-filling gaps."""
    weekly_totals = materialize(
        lines.groupBy("week_start").agg(
            F.count("*").alias("order_count"),
            F.count_distinct("so").alias("sales_orders"),
            F.count_distinct("product_id").alias("products"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("product_qty").alias("units"),
        )
    )
    calendar = (
        weekly_totals.agg(
            F.min("week_start").alias("first"), F.max("week_start").alias("last")
        )
        .select(
            F.explode(week_calendar(F.col("first"), F.col("last"))).alias("week_start")
        )
        .withColumns(
            {"iso_week": F.weekofyear("week_start"), "month": F.month("week_start")}
        )
    )
    return calendar.join(weekly_totals, "week_start", "left").fillna(0)


def product_sales_span(weekly: DataFrame) -> DataFrame:
    """Return each product's first and last sale week, weeks since last sale, and longest gap."""
    previous_sale_week = F.lag("week_start").over(
        Window.partitionBy("product_id").orderBy("week_start")
    )
    return (
        weekly.withColumn(
            "gap",
            F.coalesce(weeks_between(previous_sale_week, "week_start") - 1, F.lit(0)),
        )
        .groupBy("product_id")
        .agg(
            F.min("week_start").alias("first_sale_week"),
            F.max("week_start").alias("last_sale_week"),
            F.count("*").alias("sale_weeks"),
            F.min("weeks_ago").alias("idle_weeks"),
            F.max("gap").alias("longest_gap"),
        )
    )


def top_products_per_warehouse(
    lines: DataFrame, top_n: int = 20, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each warehouse's top products by recent order count, with their share of its lines."""
    counts = (
        trailing_weeks(lines, settings.rotation_lookback)
        .filter(F.isnotnull("wh_id"))
        .groupingSets([["wh_id", "product_id"], ["wh_id"]], "wh_id", "product_id")
        .agg(
            F.count("*").alias("order_count"), F.sum("product_qty").alias("total_units")
        )
    )
    # The warehouse subtotal ranks first, so it passes the top-N filter. Spark applies the rank
    # limit before the shuffle, so no task has to sort an entire warehouse.
    warehouse_window = Window.partitionBy("wh_id")
    rank_window = warehouse_window.orderBy(
        F.isnotnull("product_id"),
        F.desc("order_count"),
        F.desc("total_units"),
        "product_id",
    )
    return (
        counts.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n + 1)
        .select(
            "wh_id",
            (F.col("rank") - 1).alias("place"),
            "product_id",
            "order_count",
            "total_units",
            (F.col("order_count") / F.max("order_count").over(warehouse_window)).alias(
                "order_share"
            ),
        )
        .filter(F.col("place") > 0)
    )


def customer_reach(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each product's exact count of recent customers and its top customer's line share."""
    per_customer = (
        trailing_weeks(lines, settings.rotation_lookback)
        .groupBy("product_id", "customer_id")
        .agg(
            F.count("*").alias("lines"),
            count_recent_weeks("weeks_ago", settings.rotation_lookback).alias("weeks"),
        )
    )
    return per_customer.groupBy("product_id").agg(
        F.count("*").alias("customers"),
        F.sum("weeks").alias("customer_weeks"),
        F.count_if(F.col("weeks") > 1).alias("repeat_customers"),
        F.min_by("customer_id", F.struct(-F.col("lines"), "customer_id")).alias(
            "top_customer_id"
        ),
        (F.max("lines") / F.sum("lines")).alias("top_share"),
    )
