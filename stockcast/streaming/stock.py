"""Streaming job that maintains the last known stock per position from stock exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockcast.operators.stock import POSITION_KEY
from stockcast.operators.stock_history import export_parts, last_known_stock
from stockcast.sources.batch_tables import PartitionedUpsertTable
from stockcast.streaming.runner import start

POSITION_SCHEMA = {
    "product_id": "bigint",
    "wh_id": "bigint",
    "exported_at": "timestamp_ntz",
    "on_hand": "double",
    "reserved_quantity": "double",
    "row_count": "bigint",
}


def get_current_stock_table(spark: SparkSession, path: str) -> PartitionedUpsertTable:
    """Return the table that ``follow_current_stock`` maintains under ``path``."""
    return PartitionedUpsertTable(
        spark, f"{path}/current_stock", POSITION_SCHEMA, POSITION_KEY
    )


def follow_current_stock(
    exports: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest export per position, even if exports arrive out of order or in parts."""
    table = get_current_stock_table(exports.sparkSession, path)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = export_parts(batch_df)
        existing_df = table.read(matching=incoming_df.select(*POSITION_KEY))
        table.upsert(last_known_stock(incoming_df.unionByName(existing_df)), batch_id)

    return start(exports, upsert_batch, path, interval)
