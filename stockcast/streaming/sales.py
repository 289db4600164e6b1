"""Streaming jobs that derive order lines, weekly sales and stock-out alerts from movements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockcast.operators.rotation import stockouts
from stockcast.operators.sales import LINE_KEY, consolidate_order_lines
from stockcast.operators.sales_store import ORDER_LINE_SCHEMA, SalesStore
from stockcast.settings import DEFAULTS, Settings
from stockcast.sources.batch_tables import BatchTable, PartitionedUpsertTable
from stockcast.streaming.runner import start

ALERT_SCHEMA = {
    "product_id": "bigint",
    "cls": "string",
    "active_weeks": "bigint",
    "avg_weekly": "double",
    "stock": "double",
    "last_sale_week": "date",
}


def get_order_lines_table(spark: SparkSession, path: str) -> PartitionedUpsertTable:
    """Return the table that ``follow_order_lines`` maintains under ``path``."""
    return PartitionedUpsertTable(
        spark, f"{path}/order_lines", ORDER_LINE_SCHEMA, LINE_KEY
    )


def follow_order_lines(
    movements: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts an order line whenever a new movement arrives for it.

    Returns can arrive at any time, so Spark's state store holds one small record per line. The
    cost of a batch therefore depends only on the movements it contains.
    """
    table = get_order_lines_table(movements.sparkSession, path)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            # A replayed batch must still be computed, or the state store would not advance.
            updates_df.write.format("noop").mode("append").save()
        table.upsert(updates_df, batch_id)

    return start(consolidate_order_lines(movements), upsert_batch, path, interval)


def follow_weekly_sales(
    movements: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that merges movements into the ``SalesStore`` under ``path``."""
    return start(
        movements, SalesStore(movements.sparkSession, path).merge, path, interval
    )


def start_stockout_stream(
    movements: DataFrame,
    inventory_df: DataFrame,
    path: str,
    interval: str | None = None,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """After each micro-batch, publish the fast movers that are out of stock in ``inventory_df``.

    Alerts are recomputed from the recent weeks of stored sales, because the sliding window can
    also downgrade products that do not appear in the batch.

    Raises:
        ValueError: If ``settings`` enables legacy weeks, which the store does not support.
    """
    if settings.legacy:
        raise ValueError("Stock-out alerts cannot use legacy weeks")
    store = SalesStore(movements.sparkSession, path)
    alerts_table = _get_alerts_table(movements.sparkSession, path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.merge(batch_df, batch_id)
        recent_sales_df = store.recent_weeks(settings.rotation_lookback)
        alerts_table.append(
            stockouts(recent_sales_df, inventory_df, settings), batch_id
        )

    return start(movements, process_batch, path, interval)


def read_current_stockouts(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest batch of alerts published by ``start_stockout_stream``."""
    alerts_table = _get_alerts_table(spark, path)
    return alerts_table.read(alerts_table.batches()[-1:])


def _get_alerts_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, f"{path}/stockout_alerts", ALERT_SCHEMA)
