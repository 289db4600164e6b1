"""Tests for skew-resistant joins."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from stockcast.llm import frames
from stockcast.storage import materialize_table


def test_spreads_hot_key_across_partitions_when_lookup_is_too_large_to_broadcast(
    spark, spark_settings, monkeypatch
):
    spark_settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 1000)
    monkeypatch.setattr(frames, "HEAVY_KEYS", 3)
    skewed_df = spark.range(9000).selectExpr("id", "IF(id % 2 = 0, 0, id % 500) AS key")
    lookup_df = skewed_df.groupBy("key").count().filter("key != 7")
    joined_df = frames.lookup(skewed_df, lookup_df, "key", "count")
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(lookup_df, "key")[joined_df.columns].collect()
    )
    assert (
        max(
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1800
    )


@pytest.mark.parametrize(
    "join", [partial(frames.lookup, weight="count"), frames.balanced_join]
)
def test_spreads_duplicate_rows_across_partitions(
    spark, spark_settings, monkeypatch, join
):
    spark_settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(frames, "ROWS_PER_LANE", 100)
    skewed_df = spark.range(6400, numPartitions=32).selectExpr(
        "IF(id % 100 = 0, id, 1) AS key"
    )
    joined_df = join(
        skewed_df, materialize_table(skewed_df.groupBy("key").count()), "key"
    )
    partition_sizes = [
        row[1] for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6400 and max(partition_sizes) < 6400 / 3
