"""Merge task size stays bounded as the batch size grows."""

import re

from stockcast import task_sizes
from stockcast.operators.sales_store import SalesStore
from tests import tables
from tests.activity import watch


def test_range_partitioning_targets_500k_lines_per_task(spark, tmp_path, capsys):
    lines_df = spark.range(10).selectExpr("string(id) AS so", "id AS product_id")
    SalesStore(spark, str(tmp_path)).lines.by_range(lines_df, 300_000_000).explain()
    assert re.search(r"rangepartitioning\(.*, 600\)", capsys.readouterr().out)


def test_weekly_aggregation_partitions_scale_with_line_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(task_sizes, "ROWS_PER_TASK", 20)
    movements = tables.sales(
        {product_id: dict.fromkeys(range(10), 2) for product_id in range(40)}
    )
    store = SalesStore(spark, str(tmp_path))
    with watch(spark) as activity:
        store.merge(tables.make_dataframe(spark, "movements", movements), 0)
    weekly_shuffles = [
        description
        for description, _ in activity.shuffles
        if "partitioning(product_id#" in description
    ]
    assert weekly_shuffles and all(
        ", 20)" in description for description in weekly_shuffles
    )
    assert store.weekly_sales().groupBy("units").count().collect() == [(2.0, 400)]
