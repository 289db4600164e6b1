"""Streaming jobs that ingest new files and update the tables under ``out_dir``.

Without an ``interval``, a job processes the files added since its last run, stops and returns its
table. With a trigger interval such as ``"5 minutes"``, it runs until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from stockcast.operators.sales_store import SalesStore
from stockcast.settings import DEFAULTS, Settings
from stockcast.sources.tables import read_table, stream_table
from stockcast.streaming import sales, stock
from stockcast.streaming.workbooks import WorkbookLoader


def stream_order_lines(
    spark: SparkSession, data_dir: str, out_dir: str, interval: str | None = None
) -> DataFrame:
    """Update the order lines table as movement files arrive."""
    movements = stream_table(spark, data_dir, "movements")
    sales.follow_order_lines(movements, out_dir, interval).awaitTermination()
    return sales.get_order_lines_table(spark, out_dir).read()


def stream_weekly_sales(
    spark: SparkSession, data_dir: str, out_dir: str, interval: str | None = None
) -> DataFrame:
    """Update the weekly sales table as movement files arrive."""
    movements = stream_table(spark, data_dir, "movements")
    sales.follow_weekly_sales(movements, out_dir, interval).awaitTermination()
    return SalesStore(spark, out_dir).weekly_sales()


def stream_stockout_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    interval: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update the list of out-of-stock fast movers as movement files arrive."""
    movements = stream_table(spark, data_dir, "movements")
    inventory = read_table(spark, data_dir, "inventory")
    sales.start_stockout_stream(
        movements, inventory, out_dir, interval, settings
    ).awaitTermination()
    return sales.read_current_stockouts(spark, out_dir)


def stream_current_stock(
    spark: SparkSession, data_dir: str, out_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain the latest stock per position from snapshots, which may arrive out of order."""
    snapshots = stream_table(spark, data_dir, "inventory_history")
    stock.follow_current_stock(snapshots, out_dir, interval).awaitTermination()
    return stock.get_current_stock_table(spark, out_dir).read()


def stream_workbook_ingest(
    spark: SparkSession, folder: str, out_dir: str, interval: str | None = None
) -> DataFrame:
    """Load workbooks into the three input tables as they arrive; return one row per file."""
    loader = WorkbookLoader(spark, out_dir)
    loader.follow(folder, interval).awaitTermination()
    return loader.summary()
