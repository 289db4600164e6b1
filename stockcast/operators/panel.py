"""Zero-filled weekly demand series for fast movers, used as input to every forecast.

The data has two layouts. A *series* table has one row per product, with ``first_week``,
``last_week`` and one array per measure. A *panel* has one row per product and week. The forecast
lookback bounds array length, so cost scales with the number of products rather than sales volume.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.functions.series import drop_first, drop_last, tail_mean, take_last
from stockcast.functions.weeks import add_weeks, week_calendar, weeks_between
from stockcast.operators.rotation import classify_rotation, is_fast_mover
from stockcast.settings import DEFAULTS, Settings
from stockcast.storage import materialize_with_metrics

SERIES_ID = ("first_week", "product_id")
UNITS = ("units",)
UNITS_AND_CUSTOMERS = ("units", "customers")
# Bounds Python worker memory, since each task sends its series as a single batch.
SERIES_PER_TASK = 2_400

_SERIES_KEYS = ("product_id", "cls", "first_sale_week", "first_week", "last_week")


def sales_by_week(
    weekly_sales: DataFrame,
    measures: Sequence[str],
    lookback: int,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one row per product with its class, first and last sale weeks, and weekly ``sales``.

    ``sales`` holds ``week_start`` and the measures for each week with a sale, oldest first, going
    back ``lookback`` weeks. ``weekly_sales`` must include ``weeks_ago``.
    """
    weeks_ago = F.col("weeks_ago")
    sale = F.when(weeks_ago <= lookback, F.struct("week_start", *measures))
    return weekly_sales.groupBy("product_id").agg(
        classify_rotation(
            F.count_if(weeks_ago <= settings.rotation_lookback), settings
        ).alias("cls"),
        F.min("week_start").alias("first_sale_week"),
        F.max("week_start").alias("last_sale_week"),
        F.sort_array(F.collect_list(sale)).alias("sales"),
    )


def collect_series(
    weekly_sales: DataFrame,
    measures: Sequence[str] = UNITS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the series table for all fast movers, zero-filling weeks without a sale.

    All series share one date range. It ends at the latest sale of any fast mover and starts at
    their earliest sale or the start of the forecast lookback, whichever is later. Request
    ``customers`` only when needed, because counting them requires a shuffle of the order lines.

    The result is partitioned by product, with partitions sized for model fitting.
    """
    fast_movers = _materialize_fast_movers(weekly_sales, measures, settings)
    end = F.max("last_sale_week")
    start = F.greatest(
        F.min("first_sale_week"), add_weeks(end, -settings.forecast_lookback)
    )
    num_series, *bounds = fast_movers.agg(F.count("*"), start, end).first()
    first_week, last_week = (F.lit(week).cast("date") for week in bounds)
    return (
        fast_movers.repartition(
            fitting_task_count(fast_movers.sparkSession, num_series), "product_id"
        )
        .withColumns({"first_week": first_week, "last_week": last_week})
        .withColumn(
            "sold", F.expr("filter(sales, sale -> sale.week_start >= first_week)")
        )
        .select(*_SERIES_KEYS, *map(_zero_fill, measures))
    )


def fitting_task_count(spark: SparkSession, num_series: int) -> int:
    """Return the number of tasks to use for fitting ``num_series`` series.

    Spark's size-based coalescing would put these small but expensive rows into too few tasks.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(num_series / (cores * SERIES_PER_TASK)))


def partition_by_length(series: DataFrame) -> DataFrame:
    """Colocate series of equal length so that the solvers can fit them as a batch."""
    return series.repartitionByRange(
        fitting_task_count(series.sparkSession, series.count()), *SERIES_ID
    )


def to_panel(series: DataFrame) -> DataFrame:
    """Explode a series table into one row per product and week; other columns pass through."""
    measures = _measure_columns(series)
    weeks = week_calendar(F.col("first_week"), F.col("last_week")).alias("week_start")
    other_columns = [name for name in series.columns if name not in measures]
    return series.select(*other_columns, F.inline(F.arrays_zip(weeks, *measures)))


def series_weeks() -> Column:
    """Return the length of a series in weeks."""
    return weeks_between("first_week", "last_week") + 1


def require_history(series: DataFrame, min_weeks: int) -> DataFrame:
    """Keep the series that are at least ``min_weeks`` long."""
    return series.filter(series_weeks() >= min_weeks)


def align_series_start(series: DataFrame, start_week: Column) -> DataFrame:
    """Truncate each series or left-pad it with zeros so that it begins at ``start_week``."""
    offset = weeks_between("first_week", start_week)
    padding = F.array_repeat(F.lit(0), -offset)
    trim = F.greatest(offset, F.lit(0))
    aligned = {
        name: F.concat(padding, drop_first(F.col(name), trim))
        for name in _measure_columns(series)
    }
    return series.withColumns({**aligned, "first_week": start_week})


def select_new_products(series: DataFrame) -> DataFrame:
    """Select products launched after their series begins and trim the pre-launch zeros."""
    launch_week = F.col("first_sale_week")
    return align_series_start(
        series.filter(launch_week > F.col("first_week")), launch_week
    )


def holdout_split(series: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep the series that are long enough to backtest and add ``train`` and ``holdout`` splits."""
    units = F.col("units")
    return require_history(series, settings.min_series_weeks).withColumns(
        {
            "holdout_week": add_weeks("last_week", 1 - settings.holdout_weeks),
            "train": drop_last(units, settings.holdout_weeks),
            "holdout": take_last(units, settings.holdout_weeks),
            "tail_mean": tail_mean(units, settings.average_weeks),
        }
    )


def _materialize_fast_movers(
    weekly_sales: DataFrame, measures: Sequence[str], settings: Settings
) -> DataFrame:
    """Aggregate like ``sales_by_week``, materialize the result and filter to fast movers.

    The latest week is collected as a metric during the write. This avoids the extra scan of the
    stock moves that computing ``weeks_ago`` would require.
    """

    def classify_as_of(week: Column) -> Column:
        window_start = add_weeks(week, -settings.rotation_lookback)
        recent_sales = F.filter(
            "sales", lambda sale: sale["week_start"] >= window_start
        )
        return classify_rotation(F.array_size(recent_sales), settings)

    # Every series ends within the rotation window, so sales beyond this limit are never needed.
    max_weeks = settings.rotation_lookback + settings.forecast_lookback + 1
    sales = F.sort_array(F.collect_list(F.struct("week_start", *measures)))
    # A product that was not a fast mover as of its last sale cannot have become one since.
    products, metrics = materialize_with_metrics(
        weekly_sales.groupBy("product_id")
        .agg(
            F.min("week_start").alias("first_sale_week"),
            F.max("week_start").alias("last_sale_week"),
            sales.alias("sales"),
        )
        .withColumn("cls", classify_as_of(F.col("last_sale_week")))
        .withColumn(
            "sales", F.when(is_fast_mover(), take_last(F.col("sales"), max_weeks))
        ),
        latest=F.max("last_sale_week"),
    )
    latest_week = F.lit(metrics["latest"]).cast("date")
    return products.withColumn("cls", classify_as_of(latest_week)).filter(
        is_fast_mover()
    )


def _zero_fill(measure: str) -> Column:
    """Build a dense weekly array of ``measure``, with zeros for the weeks missing from ``sold``."""
    return F.expr(f"""
        concat(
            flatten(transform(sold, (sale, i) -> array_append(
                array_repeat(0, int(datediff(
                    sale.week_start, coalesce(get(sold, i - 1).week_start + 7, first_week)) / 7)),
                sale.{measure}))),
            array_repeat(0, int(datediff(last_week, greatest(last_sale_week, first_week - 7)) / 7))
        ) AS {measure}
    """)


def _measure_columns(series: DataFrame) -> list[str]:
    return [name for name in UNITS_AND_CUSTOMERS if name in series.columns]
