"""Jobs that read only stock movements: order lines, weekly sales, classes and customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.operators import (
    baskets,
    class_history,
    returns,
    rotation,
    sales_analysis,
)
from stockcast.operators.sales import FIRST_VALUES, LINE_KEY, consolidate_order_lines
from stockcast.plans.inputs import Inputs
from stockcast.settings import DEFAULTS, Settings
from stockcast.storage import materialize_table


def order_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per sales order and product, with date columns."""
    lines = Inputs(spark, data_dir, settings).lines()
    return lines.select(
        *LINE_KEY,
        *FIRST_VALUES,
        "product_qty",
        "move_date",
        F.year("move_date").alias("calendar_year"),
        F.weekofyear("move_date").alias("iso_week"),
        "week_start",
    )


def weekly_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate units, customers and order lines by product and week."""
    return Inputs(spark, data_dir, settings).weekly().drop("weeks_ago")


def sales_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate company-wide sales by calendar week, including weeks with no sales."""
    return sales_analysis.sales_calendar(Inputs(spark, data_dir, settings).lines())


def product_sales_span(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each product's first sale, last sale and longest gap between sales."""
    return sales_analysis.product_sales_span(Inputs(spark, data_dir, settings).weekly())


def top_products_per_warehouse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 20 most frequently ordered products for each warehouse."""
    lines = Inputs(spark, data_dir, settings).lines()
    return sales_analysis.top_products_per_warehouse(lines, settings=settings)


def customer_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each product's recent distinct customer count and top-customer concentration."""
    return sales_analysis.customer_reach(
        Inputs(spark, data_dir, settings).lines(), settings
    )


def match_returns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match returns to their original sales to identify weeks with overstated demand."""
    movements = Inputs(spark, data_dir).table("movements")
    return returns.match_returns(consolidate_order_lines(movements, settings))


def net_weekly_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute weekly sales net of returns, attributing each return to its original sale week."""
    movements = Inputs(spark, data_dir).table("movements")
    lines = materialize_table(
        consolidate_order_lines(movements, settings).drop("mov_id", "wh_id")
    )
    return returns.net_weekly_sales(lines, returns.match_returns(lines))


def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 co-purchased products for each product."""
    movements = Inputs(spark, data_dir).table("movements")
    return baskets.top_copurchased_products(consolidate_order_lines(movements))


def rotation_classes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign a rotation class from A to D to each recently sold product."""
    classes = rotation.recent_rotation(
        Inputs(spark, data_dir, settings).sales(), settings
    )
    return classes.select(
        "product_id", "active_weeks", "total_units", "avg_weekly", "cls"
    )


def rotation_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each product's class history, merging consecutive weeks with the same class."""
    return class_history.rotation_history(
        Inputs(spark, data_dir, settings).weekly(), settings
    )


def class_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute class transition probabilities over 1, 4 and 13 weeks."""
    return class_history.class_transitions(rotation_history(spark, data_dir, settings))
