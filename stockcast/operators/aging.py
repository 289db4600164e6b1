"""Inventory aging per warehouse, assuming first-in, first-out (FIFO) consumption."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.numbers import EPSILON, clamp_non_negative
from stockcast.functions.rules import first_match
from stockcast.operators.stock import POSITION_KEY, is_stocked, stock_positions
from stockcast.settings import DEFAULTS, Settings

UNKNOWN_AGE = "unknown"


def stock_aging(
    movements: DataFrame,
    inventory: DataFrame,
    band_ends: Sequence[int] = (30, 90, 180, 365),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return ``units`` and their mean age per stocked position and age band (days since receipt).

    A receipt is a dated inbound movement with no sales order. Stock is allocated to the most recent
    receipts first, and any remainder has unknown age. Ages are measured as of the latest movement.
    Receipts are pre-aggregated by day, which bounds the rows per position by the number of days.
    """
    as_of_date = movements.agg(F.max("move_date").cast("date")).scalar()
    receipts = (
        movements.filter("so IS NULL AND product_qty > 0 AND move_date IS NOT NULL")
        .groupBy(*POSITION_KEY, F.col("move_date").cast("date").alias("day"))
        .agg(F.sum("product_qty").alias("received"))
    )
    # Each position row acts as a sentinel receipt of unlimited size, older than all known receipts.
    stocked = stock_positions(inventory).filter(is_stocked(settings))
    fifo_layers = receipts.unionByName(
        stocked.withColumn("received", F.lit(math.inf)), True
    )

    window = Window.partitionBy(*POSITION_KEY)
    newer_rows = window.orderBy(F.desc_nulls_last("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining = F.max("stock").over(window) - F.coalesce(
        F.sum("received").over(newer_rows), F.lit(0.0)
    )
    age, units = F.col("age"), F.col("units")
    mean_age = F.sum(units * age) / F.sum(units)
    bands = {
        f"{low + 1}-{high}": age <= high for low, high in pairwise([-1, *band_ends])
    }
    band = first_match(
        {**bands, f"{band_ends[-1] + 1}+": F.isnotnull(age)}, UNKNOWN_AGE
    )
    return (
        fifo_layers.dropna(subset=POSITION_KEY)
        .withColumn("left", remaining)
        .withColumn("units", F.least("received", clamp_non_negative(F.col("left"))))
        .filter(units > 0)
        .withColumn("age", F.datediff(as_of_date, "day"))
        .groupBy(*POSITION_KEY, band.alias("age_band"))
        .agg(F.sum(units).alias("units"), mean_age.alias("mean_age_days"))
        .filter(units > EPSILON)
    )
