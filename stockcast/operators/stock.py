"""Stock aggregations by product and warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.functions.numbers import total
from stockcast.settings import DEFAULTS, Settings

POSITION_KEY = ("product_id", "wh_id")


def consolidate_stock(inventory: DataFrame) -> DataFrame:
    """Sum stock and reservations per product. Negative quantities offset positive ones."""
    stock = total("on_hand")
    reserved = total("reserved_quantity")
    return (
        inventory.filter(F.isnotnull("product_id"))
        .groupBy("product_id")
        .agg(
            stock.alias("stock"),
            reserved.alias("reserved_quantity"),
            (stock - reserved).alias("available"),
            F.count_distinct("wh_id").alias("warehouses"),
        )
    )


def stock_positions(inventory: DataFrame) -> DataFrame:
    """Sum inventory lots per product and warehouse. A null warehouse is its own position."""
    return (
        inventory.filter(F.isnotnull("product_id"))
        .groupBy(*POSITION_KEY)
        .agg(
            total("on_hand").alias("stock"),
            total("reserved_quantity").alias("reserved_quantity"),
        )
    )


def latest_export(inventory_history: DataFrame) -> DataFrame:
    """Return the rows of the most recent stock export."""
    max_exported_at = inventory_history.agg(F.max("exported_at")).scalar()
    return inventory_history.filter(F.col("exported_at") == max_exported_at).drop(
        "exported_at"
    )


def is_stocked(settings: Settings = DEFAULTS) -> Column:
    """Check whether ``stock`` exceeds ``settings.min_stock``. Reservations are not subtracted."""
    return F.col("stock") > settings.min_stock
