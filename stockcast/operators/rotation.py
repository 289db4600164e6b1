"""Classify products by sales frequency (rotation) and combine the classes with stock levels.

Classes are based on the number of weeks with a sale, not revenue. A week counts even if returns
cancel out its sales. ``sales`` is either weekly sales with ``weeks_ago`` or ``line_sales``, which
avoids a shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.numbers import round_half_even
from stockcast.functions.rules import first_match
from stockcast.functions.weeks import count_recent_weeks
from stockcast.operators.sales import trailing_weeks
from stockcast.operators.stock import (
    POSITION_KEY,
    consolidate_stock,
    is_stocked,
    stock_positions,
)
from stockcast.settings import DEFAULTS, Settings

FAST_CLASSES = ("A", "B")
DEAD_CLASS = "D"


def classify_rotation(active_weeks: Column, settings: Settings = DEFAULTS) -> Column:
    """Map the number of weeks with a sale to a class from A to D. Null is treated as no sales."""
    return (
        F.when(active_weeks >= settings.class_a_weeks, "A")
        .when(active_weeks >= settings.class_b_weeks, "B")
        .when(active_weeks >= settings.class_c_weeks, "C")
        .otherwise(DEAD_CLASS)
    )


def is_fast_mover() -> Column:
    """Return whether ``cls`` is one of the fast-moving classes included in forecasts."""
    return F.col("cls").isin(*FAST_CLASSES)


def is_dead_stock(settings: Settings = DEFAULTS) -> Column:
    """Return whether a product is in stock but rarely or never sells (class D)."""
    return (F.col("cls") == DEAD_CLASS) & is_stocked(settings)


def is_stockout(settings: Settings = DEFAULTS) -> Column:
    """Return whether a product is a fast mover that is out of stock."""
    return is_fast_mover() & ~is_stocked(settings)


def rotation_stats(
    sales: DataFrame, settings: Settings = DEFAULTS, *extra_aggs: Column
) -> DataFrame:
    """Compute the class, recent sales, last sale week and order count of each product in ``sales``.

    ``total_units`` is null for a product without a sale in the window. For consistency with
    existing reports, ``avg_weekly`` divides by the lookback, which is one less than the number of
    weeks in the window. ``extra_aggs`` are additional aggregates to compute per product.
    """
    lookback = settings.rotation_lookback
    totals = sales.groupBy("product_id").agg(
        count_recent_weeks("weeks_ago", lookback).alias("active_weeks"),
        F.sum(F.when(F.col("weeks_ago") <= lookback, F.col("units"))).alias(
            "total_units"
        ),
        F.max("week_start").alias("last_sale_week"),
        F.min("weeks_ago").alias("idle_weeks"),
        F.sum("order_count").alias("order_count"),
        *extra_aggs,
    )
    return totals.withColumns(
        {
            "avg_weekly": round_half_even(F.col("total_units") / lookback, 1),
            "cls": classify_rotation(F.col("active_weeks"), settings),
        }
    )


def recent_rotation(
    sales: DataFrame, settings: Settings = DEFAULTS, *extra_aggs: Column
) -> DataFrame:
    """Compute ``rotation_stats`` over the rotation window only, omitting products not sold in it."""
    return rotation_stats(
        trailing_weeks(sales, settings.rotation_lookback), settings, *extra_aggs
    )


def join_stock_rotation(rotation: DataFrame, inventory: DataFrame) -> DataFrame:
    """Full outer join stock and rotation stats by product. Products without sales get class D."""
    return (
        consolidate_stock(inventory)
        .join(rotation, "product_id", "full")
        .fillna(0.0, ["stock", "reserved_quantity", "available", "avg_weekly"])
        .fillna({"active_weeks": 0, "order_count": 0, "cls": DEAD_CLASS})
    )


def stocked_or_fast_movers(
    sales: DataFrame, inventory: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all products in stock, plus fast movers regardless of stock level."""
    products = join_stock_rotation(rotation_stats(sales, settings), inventory)
    return products.filter(is_stocked(settings) | is_fast_mover())


def stockouts(
    sales: DataFrame, inventory: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the fast movers that are out of stock."""
    return (
        join_stock_rotation(recent_rotation(sales, settings), inventory)
        .filter(is_stockout(settings))
        .select(
            "product_id", "cls", "active_weeks", "avg_weekly", "stock", "last_sale_week"
        )
    )


def warehouse_rotation(
    lines: DataFrame, inventory: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each product both per warehouse and across all warehouses.

    ``lines`` are order lines with ``weeks_ago``.
    """
    recent_sales = (
        trailing_weeks(lines, settings.rotation_lookback)
        .groupingSets([POSITION_KEY, ["product_id"]], *POSITION_KEY)
        .agg(
            count_recent_weeks("weeks_ago", settings.rotation_lookback).alias(
                "active_weeks"
            ),
            F.sum("product_qty").alias("total_units"),
        )
    )
    # The product-level subtotal row always has the maximum number of active weeks.
    overall_weeks = F.max("active_weeks").over(Window.partitionBy("product_id"))
    return (
        stock_positions(inventory)
        .join(recent_sales, list(POSITION_KEY), "full")
        .fillna(0, ["stock", "reserved_quantity", "active_weeks", "total_units"])
        .select(
            *POSITION_KEY,
            "stock",
            "reserved_quantity",
            "active_weeks",
            "total_units",
            classify_rotation(F.col("active_weeks"), settings).alias("cls"),
            classify_rotation(overall_weeks, settings).alias("overall_cls"),
        )
        .filter(F.isnotnull("wh_id") & (is_stocked(settings) | is_fast_mover()))
    )


def rotation_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return products added, removed or reclassified between two ``stocked_or_fast_movers`` results."""
    before, after = (
        report.selectExpr(
            "product_id", f"cls AS {prefix}_cls", f"stock AS {prefix}_stock"
        )
        for prefix, report in (("old", old), ("new", new))
    )
    change_type = first_match(
        {
            "added": F.isnull("old_cls"),
            "removed": F.isnull("new_cls"),
            "reclassed": F.col("old_cls") != F.col("new_cls"),
        }
    )
    return (
        before.join(after, "product_id", "full")
        .withColumn("change_type", change_type)
        .filter(F.isnotnull("change_type"))
        .select(
            "product_id", "change_type", "old_cls", "new_cls", "old_stock", "new_stock"
        )
    )
