"""Operations that depend on global row order but avoid moving the table to a single partition."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from stockcast.storage import materialize

_BINS = 4096
_MAX_BROADCAST_MARKERS = 500_000
_MIN_PARTITIONS = 8
_ROWS_PER_PARTITION = 500_000


def attach_latest_marker(
    df: DataFrame, order_col: str, markers: DataFrame
) -> DataFrame:
    """As-of join each row to the latest marker whose ``since`` is at or before ``order_col``.

    Markers are calendar events, such as one per week or per export, with distinct ``since``
    values. ``order_col`` holds numbers or timestamps. Rows before the first marker get nulls.

    The value range is binned and each marker is exploded over the bins its validity interval
    overlaps. This turns the range join into an equi-join, which needs no shuffle of ``df`` when
    the markers are broadcast.
    """
    is_numeric = isinstance(df.schema[order_col].dataType, NumericType)

    def to_numeric(name: str) -> Column:
        return (
            F.col(name) if is_numeric else F.unix_date(F.col(name).cast("date"))
        ).cast("double")

    intervals = materialize(
        markers.withColumn("until", F.lead("since").over(Window.orderBy("since")))
    )
    start = to_numeric("since")
    n_markers, low, high = intervals.agg(
        F.count("*"), F.min(start), F.max(start)
    ).first()
    bounds = (F.lit(low or 0.0), F.lit(math.nextafter((high or 0.0) + 1, math.inf)))

    def to_bin(name: str) -> Column:
        return F.width_bucket(to_numeric(name), *bounds, _BINS)

    last_bin = F.coalesce(to_bin("until"), F.lit(_BINS + 1))
    binned = intervals.withColumn(
        "bin", F.explode(F.sequence(to_bin("since"), last_bin))
    )
    if n_markers <= _MAX_BROADCAST_MARKERS:
        binned = F.broadcast(binned)
    in_interval = (F.col(order_col) >= F.col("since")) & (
        F.isnull("until") | (F.col(order_col) < F.col("until"))
    )
    return df.join(
        binned, (to_bin(order_col) == F.col("bin")) & in_interval, "left"
    ).drop("bin")


def slice_by_range(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition by ``order_by`` into roughly equal partitions and add their id as ``slice``.

    Partitioning a window by both its key and the slice keeps it small even under extreme key skew.
    The result is materialized because the range boundaries are sampled and must not change between
    reads.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("slice", F.spark_partition_id())
    )


def running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum of each of ``totals`` per ``group_by`` key, ordered by ``order_by``.

    The table is range-partitioned into slices that are summed in parallel. Only one key can span
    each slice boundary, so the carry-over totals have at most one row per slice.
    ``group_by`` keys must not be null.
    """
    sliced = slice_by_range(df, *group_by, *order_by)
    keys = ["slice", *group_by]
    prior_slices = (
        Window.partitionBy(*group_by)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    carry_over = (
        sliced.groupBy(*keys)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            *keys,
            F.count("*").over(prior_slices).alias("earlier_slices"),
            F.struct(
                *(F.sum(name).over(prior_slices).alias(name) for name in totals)
            ).alias("carried"),
        )
        .filter(F.col("earlier_slices") > 0)
    )
    running_sums = [
        (
            F.sum(value).over(slice_window)
            + F.coalesce(F.col("carried")[name], F.lit(0))
        ).alias(name)
        for name, value in totals.items()
    ]
    return sliced.join(F.broadcast(carry_over), keys, "left").select(
        *df.columns, *running_sums
    )


def repartition_deterministically(df: DataFrame, *key_cols: str) -> DataFrame:
    """Materialize ``df`` with partitioning and row order determined by the unique key ``key_cols``.

    Spark ML estimators sample by partition and row position, so this layout yields the same model
    regardless of the number of cores. ``df`` is read twice and should already be materialized.
    """
    n_partitions = max(_MIN_PARTITIONS, math.ceil(df.count() / _ROWS_PER_PARTITION))
    return materialize(
        df.repartition(n_partitions, *key_cols).sortWithinPartitions(*key_cols)
    )
