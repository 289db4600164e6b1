"""Task sizing for high-cardinality aggregations, which have nearly as many groups as rows.

Spark sizes tasks by compressed bytes. The hash table for such an aggregation is at least ten times
larger, so default-sized tasks need a gigabyte of memory each and spill to disk.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROWS_PER_TASK = 500_000
BYTES_PER_TASK = 16 << 20

_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


@contextmanager
def small_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Use small scan and shuffle partitions for actions run inside the block.

    ``rows`` is the estimated row count. Session settings that already give smaller tasks are
    preserved, and the original config is restored on exit.
    """
    conf = spark.conf
    to_bytes = spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes
    overrides = {
        key: min(to_bytes(conf.get(key)), BYTES_PER_TASK)
        for key in _PARTITION_SIZE_SETTINGS
    }
    num_partitions = int(
        conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or conf.get("spark.sql.shuffle.partitions")
    )
    overrides[_INITIAL_PARTITIONS_SETTING] = max(
        num_partitions, math.ceil(rows / ROWS_PER_TASK)
    )
    original_conf = {key: conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)
