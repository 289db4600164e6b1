"""Aggregate stock movements into order lines and weekly sales.

Every step uses partial aggregation before the shuffle, so hot keys such as best-selling products
or placeholder order numbers do not cause skewed tasks.

Time windows are relative to the data rather than the current date. The ``*_with_age`` functions
add ``weeks_ago``, the offset from the latest week with a sale, for downstream operators to filter.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.functions.numbers import total
from stockcast.functions.weeks import (
    add_weeks,
    legacy_week_start,
    week_start,
    weeks_between,
)
from stockcast.settings import DEFAULTS, Settings
from stockcast.storage import materialize_table_with_metrics, materialize_table
from stockcast.task_sizes import small_tasks

LINE_KEY = ("so", "product_id")
WEEK_KEY = ("product_id", "week_start")

# Columns for which an order line takes the first non-null value among its movements.
FIRST_VALUES = ("mov_id", "wh_id", "customer_id")


def is_sale() -> Column:
    """Match movements with an order, customer and product, excluding receipts and transfers."""
    return F.expr(
        "so IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL"
    )


def to_line_parts(movements: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert each sales movement to a partial order line for ``combine_line_parts``.

    Each column in ``FIRST_VALUES`` gets a ``<name>_row`` column holding its source row number.
    """
    source_row_exprs = [
        f"IF({name} IS NOT NULL, src_row, NULL) AS {name}_row" for name in FIRST_VALUES
    ]
    return movements.filter(is_sale()).selectExpr(
        *LINE_KEY,
        *FIRST_VALUES,
        *source_row_exprs,
        "product_qty",
        "move_date",
        "1 AS moves",
        *passthrough_cols,
    )


def combine_line_parts(
    parts: DataFrame, *extra_aggs: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate partial order lines to their first non-null values, total quantity and latest date.

    The output can be re-aggregated, so stored lines and new movements can be merged in any order.
    ``extra_aggs`` are additional aggregates, and ``within`` lists additional grouping columns.
    """
    agg_exprs = [
        *[f"min_by({name}, {name}_row) AS {name}" for name in FIRST_VALUES],
        *[f"min({name}_row) AS {name}_row" for name in FIRST_VALUES],
        "coalesce(sum(product_qty), 0) AS product_qty",
        "max(move_date) AS move_date",
        "sum(moves) AS moves",
    ]
    return parts.groupBy(*LINE_KEY, *within).agg(*map(F.expr, agg_exprs), *extra_aggs)


def line_week(settings: Settings = DEFAULTS) -> Column:
    """Return the week an order line is assigned to, based on its last delivery date."""
    week_start_fn = legacy_week_start if settings.legacy else week_start
    return week_start_fn(F.col("move_date"))


def consolidate_order_lines(
    movements: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one dated line per sales order and product. Supports batch and streaming input."""
    return (
        combine_line_parts(to_line_parts(movements))
        .filter(F.isnotnull("move_date"))
        .select(
            *LINE_KEY,
            *FIRST_VALUES,
            "product_qty",
            "move_date",
            line_week(settings).alias("week_start"),
            "moves",
        )
    )


def weekly_sales(lines: DataFrame) -> DataFrame:
    """Aggregate units, distinct customers and line counts per product and week with sales."""
    return lines.groupBy(*WEEK_KEY).agg(
        F.sum("product_qty").alias("units"),
        F.count_distinct("customer_id").alias("customers"),
        F.count("product_qty").alias("order_count"),
    )


def latest_sales_week(movements: DataFrame, settings: Settings = DEFAULTS) -> Column:
    """Return the latest week across all order lines as a scalar subquery."""
    return _sales_extent(movements, settings).select("latest").scalar()


def latest_week(df: DataFrame) -> Column:
    """Return the maximum ``week_start`` as a scalar subquery."""
    return df.agg(F.max("week_start")).scalar()


def with_weeks_ago(df: DataFrame, reference_week: Column) -> DataFrame:
    """Add ``weeks_ago``, the number of weeks from ``week_start`` to ``reference_week``."""
    return df.withColumn("weeks_ago", weeks_between("week_start", reference_week))


def order_lines_with_age(
    movements: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return order lines with a ``weeks_ago`` column."""
    return _with_sales_age(
        consolidate_order_lines(movements, settings), movements, settings
    )


def line_sales(lines: DataFrame) -> DataFrame:
    """Add ``units`` and ``order_count`` so operators that only sum weekly sales can use lines."""
    return lines.selectExpr("*", "product_qty AS units", "1 AS order_count")


def materialize_line_sales(
    movements: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute ``line_sales`` with ``weeks_ago`` in one scan by materializing three columns."""
    lines = consolidate_order_lines(movements, settings)
    return line_sales(
        materialize_with_weeks_ago(lines.select(*WEEK_KEY, "product_qty"))
    )


def weekly_sales_with_age(
    movements: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return weekly sales with ``weeks_ago``, intended for a single downstream consumer."""
    return _with_sales_age(
        weekly_sales(consolidate_order_lines(movements, settings)), movements, settings
    )


def materialize_weekly_sales(
    movements: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Materialize weekly sales and add ``weeks_ago``, so consumers share one scan of movements."""
    return materialize_with_weeks_ago(
        weekly_sales(consolidate_order_lines(movements, settings))
    )


def materialize_with_weeks_ago(sales: DataFrame) -> DataFrame:
    """Materialize sales and add ``weeks_ago``, computing the latest week once for all consumers."""
    materialized, metrics = materialize_table_with_metrics(
        sales, latest=F.max("week_start")
    )
    return with_weeks_ago(materialized, F.lit(metrics["latest"]).cast("date"))


def trailing_weeks(df: DataFrame, lookback: int) -> DataFrame:
    """Filter to the latest week and the ``lookback`` weeks before it."""
    return df.filter(F.col("weeks_ago") <= lookback)


def previous_and_current_sales(
    movements: DataFrame, weeks_back: int, settings: Settings = DEFAULTS
) -> tuple[DataFrame, DataFrame]:
    """Return previous and current snapshots of weekly ``units`` and ``order_count``.

    The previous snapshot includes only movements dated before the cutoff, which is the Monday
    ``weeks_back`` weeks before the latest week. Both snapshots share one shuffle of the order
    lines, and each has ``weeks_ago`` relative to its own latest week.
    """
    max_week, row_count = _sales_extent(movements, settings).first()
    cutoff = add_weeks(F.lit(max_week).cast("date"), -weeks_back).cast("timestamp_ntz")

    def build_line_snapshot(run: str, is_included: Column) -> Column:
        return F.struct(
            F.lit(run).alias("run"),
            total(F.when(is_included, F.col("product_qty"))).alias("units"),
            F.max(F.when(is_included, F.col("move_date"))).alias("move_date"),
        )

    versions = F.array(
        build_line_snapshot("then", F.col("move_date") < cutoff),
        build_line_snapshot("now", F.lit(True)),
    )
    sales_by_run = (
        movements.filter(is_sale())
        .groupBy(*LINE_KEY)
        .agg(versions.alias("versions"))
        .select("product_id", F.inline_outer("versions"))
        .filter(F.isnotnull("move_date"))
        .groupBy("run", "product_id", line_week(settings).alias("week_start"))
        .agg(F.sum("units").alias("units"), F.count("*").alias("order_count"))
    )
    with small_tasks(movements.sparkSession, row_count):
        weekly = materialize_table(sales_by_run)
    previous, current = (
        weekly.filter(F.col("run") == run).drop("run") for run in ("then", "now")
    )
    return with_weeks_ago(previous, latest_week(previous)), with_weeks_ago(
        current, latest_week(current)
    )


def _sales_extent(movements: DataFrame, settings: Settings) -> DataFrame:
    """Return one row with the ``latest`` sales week and the approximate line count in ``rows``."""
    if settings.legacy:
        sales = consolidate_order_lines(movements, settings)
        max_week = F.max("week_start")
    else:
        # Calendar weeks are monotonic in the date, so using the max date avoids shuffling lines.
        sales = movements.filter(is_sale())
        max_week = week_start(F.max("move_date"))
    return sales.agg(max_week.alias("latest"), F.count("*").alias("rows"))


def _with_sales_age(
    sales: DataFrame, movements: DataFrame, settings: Settings
) -> DataFrame:
    if settings.legacy:
        # The latest legacy week depends on the order lines; materialize to avoid recomputing them.
        return materialize_with_weeks_ago(sales)
    return with_weeks_ago(sales, latest_sales_week(movements, settings))
