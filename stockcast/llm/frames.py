"""Size-checked broadcasts and joins that handle skewed keys."""

import gc
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StructType

from stockcast.llm.words import release_memory
from stockcast.storage import materialize_table_with_metrics

MAX_BROADCAST_BYTES = 32 << 20
HEAVY_KEYS = 20_000
ROWS_PER_LANE = 10_000

_BYTES_PER_ENTRY = 32

Model = TypeVar("Model")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of fixed-width rows if it fits the limit."""
    return F.broadcast(table) if _fits_broadcast_limit(table) else table


def lookup(rows: DataFrame, table: DataFrame, key: str, weight: str) -> DataFrame:
    """Inner-join ``rows`` to a materialized ``table`` that has one fixed-width row per ``key``.

    A small table is broadcast in full. For a large table, only hot keys are broadcast: those with
    more than ``1 / HEAVY_KEYS`` of the total ``weight``, which bounds their number. Rows with a hot
    key are spread across partitions, even if identical, while the rest are shuffled by join key.
    """
    if _fits_broadcast_limit(table):
        return rows.join(F.broadcast(table), key)
    value_struct = F.struct(*(name for name in table.columns if name != key))
    hot_key_threshold = (table.agg(F.sum(weight)).first()[0] or 0) / HEAVY_KEYS
    hot_keys_df = table.filter(F.col(weight) > hot_key_threshold).select(
        key, value_struct.alias("heavy")
    )
    all_keys_df = table.select(
        key, F.xxhash64(key).alias("route"), value_struct.alias("light")
    )
    salt = F.xxhash64(*rows.columns, F.spark_partition_id())
    shuffle_key = F.when(F.isnull("heavy"), F.xxhash64(key)).otherwise(salt)
    return (
        rows.join(F.broadcast(hot_keys_df), key, "left")
        .withColumn("route", shuffle_key)
        .join(all_keys_df, [key, "route"], "left")
        .withColumn("entry", F.coalesce("heavy", "light"))
        .filter(F.isnotnull("entry"))
        .select(*rows.columns, "entry.*")
    )


def balanced_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Broadcast-join a materialized table of fixed-width rows, or use ``salted_join`` if too big."""
    if _fits_broadcast_limit(table):
        return rows.join(F.broadcast(table), key, how)
    return salted_join(rows, table, key, how)


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Shuffle-join with salting, spreading each hot, non-null ``key`` in ``rows`` across tasks.

    Unlike ``lookup``, this supports wide rows and multiple rows per key in ``table``, and
    replicates its hot-key rows for each salt value. There are at most ``HEAVY_KEYS`` hot keys.
    ``rows`` is read twice.
    """
    key_counts_df, metrics = materialize_table_with_metrics(
        rows.groupBy(key).count(), rows=F.sum("count")
    )
    salts_per_key = F.ceil(
        F.col("count") / max((metrics["rows"] or 0) / HEAVY_KEYS, ROWS_PER_LANE)
    )
    hot_keys_df = F.broadcast(
        key_counts_df.select(key, salts_per_key.alias("lanes")).filter(
            F.col("lanes") > 1
        )
    )
    num_salts = F.coalesce("lanes", F.lit(1))
    left_df, right_df = (
        df.join(hot_keys_df, key, "left").withColumn("lane", salt).drop("lanes")
        for df, salt in (
            (rows, F.spark_partition_id() % num_salts),
            (table, F.explode(F.sequence(F.lit(0), num_salts - 1))),
        )
    )
    return left_df.join(right_df, [key, "lane"], how).drop("lane")


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a dataclass of arrays and plain values, and return a getter to call inside tasks.

    Only the fields are broadcast, so the class does not need to be importable on executors.
    """
    broadcast_fields = spark.sparkContext.broadcast(vars(model))
    model_cls = type(model)
    cache = []

    def get_model() -> Model:
        if not cache:
            # A reused worker may not have garbage-collected an earlier job's model and buffers.
            gc.collect()
            release_memory()
            cache.append(model_cls(**broadcast_fields.value))
        return cache[0]

    return get_model


def _fits_broadcast_limit(table: DataFrame) -> bool:
    return (
        table.count() * (_estimate_size_bytes(table.schema) + _BYTES_PER_ENTRY)
        <= MAX_BROADCAST_BYTES
    )


def _estimate_size_bytes(kind: DataType) -> int:
    """Estimate a value's in-row size in bytes. Binary values are assumed to be 16-byte digests."""
    if isinstance(kind, StructType):
        return 16 + sum(_estimate_size_bytes(field.dataType) for field in kind.fields)
    return 24 if isinstance(kind, BinaryType) else 8
