"""Task size for order line aggregations stays bounded as the number of movements grows."""

import re

import pytest

from stockcast import task_sizes
from stockcast.operators.sales import previous_and_current_sales
from tests import tables
from tests.activity import watch

MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_small_tasks_keeps_lower_limits_and_restores_config_on_error(
    spark, spark_settings
):
    spark_settings({MAX_PARTITION_BYTES_SETTING: "1m"})
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), task_sizes.small_tasks(spark, 10**9):
        assert [
            int(spark.conf.get(key))
            for key in (MAX_PARTITION_BYTES_SETTING, ADVISORY_PARTITION_SIZE_SETTING)
        ] == [1 << 20, 16 << 20]
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


def test_replay_partitions_scale_with_movement_count(spark, monkeypatch):
    monkeypatch.setattr(task_sizes, "ROWS_PER_TASK", 20)
    movements = tables.sales(
        {product_id: dict.fromkeys(range(10), 2) for product_id in range(40)}
    )
    with watch(spark) as activity:
        previous_df, current_df = previous_and_current_sales(
            tables.make_dataframe(spark, "movements", movements), 3
        )
    assert any(
        re.search(r"so#\w+, product_id#\w+, 20\)", description)
        for description, _ in activity.shuffles
    )
    assert (previous_df.count(), current_df.count()) == (240, 400)
