"""Streaming output matches batch output regardless of arrival order, batching and restarts."""

import os
import random
import time

import pyarrow.parquet as pq
import pytest

from stockcast.operators.sales_store import SalesStore
from stockcast.plans import streams
from stockcast.plans.sql import expand, statement
from stockcast.sources.schemas import SchemaError
from stockcast.sources.tables import stream_table
from stockcast.streaming import sales, stock
from tests import tables
from tests.compare import assert_same_rows, query, collect_records
from tests.tables import monday, wednesday


class FileStreamFeed:
    """Feeds a file stream source by writing one Parquet file per micro-batch."""

    def __init__(self, spark, base_dir, table, start_stream):
        self.spark = spark
        self.folder = base_dir
        self.table = table
        self.follow = start_stream
        (base_dir / f"{table}.parquet").mkdir()

    def deliver(self, *batches):
        source_dir = self.folder / f"{self.table}.parquet"
        for rows in batches:
            pq.write_table(
                tables.make_arrow_table(self.table, rows),
                source_dir / f"{len(list(source_dir.iterdir()))}",
            )
        stream_df = stream_table(
            self.spark, str(self.folder), self.table, files_per_batch=1
        )
        self.follow(stream_df, str(self.folder)).awaitTermination()

    def deliver_in_disorder(self, rows):
        rows = random.Random(1).sample(rows, len(rows))
        self.deliver(rows[:1000], rows[1000:1800])
        tables.delete_last_commit(self.folder)
        self.deliver(rows[1800:], [])


@pytest.fixture(scope="module")
def messy_moves():
    return tables.generate_dirty_tables(seed=7)["movements"]


def test_order_lines_match_batch_result(spark, tmp_path, messy_dir, messy_moves):
    FileStreamFeed(
        spark, tmp_path, "movements", sales.follow_order_lines
    ).deliver_in_disorder(messy_moves)
    expected_sql = expand("""
        SELECT * EXCLUDE (calendar_year, iso_week) FROM {order_lines}
        NATURAL JOIN (SELECT so, product_id, count(*) AS moves FROM {sales_moves} GROUP BY ALL)
    """)
    stored_df = sales.get_order_lines_table(spark, str(tmp_path)).read()
    assert_same_rows(collect_records(stored_df), query(expected_sql, messy_dir))


def test_weekly_sales_match_batch_result(spark, tmp_path, messy_dir, messy_moves):
    FileStreamFeed(
        spark, tmp_path, "movements", sales.follow_weekly_sales
    ).deliver_in_disorder(messy_moves)
    stored_df = SalesStore(spark, str(tmp_path)).weekly_sales()
    assert_same_rows(
        collect_records(stored_df), query(statement("weekly_sales"), messy_dir)
    )


def test_alerts_trigger_on_sales_and_expire_as_window_advances(spark, tmp_path):
    inventory_df = tables.make_dataframe(
        spark, "inventory", [(2, 1, 0.75, 9.0), (3, 1, -2.0, 0.0)]
    )
    movements = tables.sales(
        {
            1: dict.fromkeys(range(21, 26), 6),
            2: dict.fromkeys(range(21, 26), 6),
            3: dict.fromkeys([24, 23, 22, 21, 0], 12),
        }
    )

    def read_alerts():
        return [
            tuple(row)
            for row in sales.read_current_stockouts(spark, str(tmp_path)).collect()
        ]

    def start_stream(stream_df, path):
        return sales.start_stockout_stream(stream_df, inventory_df, path)

    feed = FileStreamFeed(spark, tmp_path, "movements", start_stream)
    assert read_alerts() == []
    feed.deliver(movements[:-1])
    assert read_alerts() == [(1, "B", 5, 1.2, 0.0, monday(21))]
    feed.deliver(movements[-1:])
    assert read_alerts() == [(3, "B", 5, 2.5, -2.0, monday(0))]


def test_current_stock_sums_latest_snapshot_and_ignores_older_ones(spark, tmp_path):
    old = wednesday(2)
    current = wednesday(1)
    new = wednesday(0)
    feed = FileStreamFeed(
        spark, tmp_path, "inventory_history", stock.follow_current_stock
    )
    feed.deliver(
        [(current, product_id, 1, 5.0, 1.0) for product_id in (1, 1, 2, 3, 4, None)]
    )
    feed.deliver(
        [(current, 1, 1, 0.5, None), (old, 2, 1, 9.0, 9.0), (new, 4, None, 1.0, 1.0)]
    )
    tables.delete_last_commit(tmp_path)
    feed.deliver([(new, 3, 1, float("nan"), 2.0), (old, 3, 1, 7.0, 7.0)])
    assert sorted(
        map(tuple, stock.get_current_stock_table(spark, str(tmp_path)).read().collect())
    ) == [
        (1, 1, current, 10.5, 2.0, 3),
        (2, 1, current, 5.0, 1.0, 1),
        (3, 1, new, 0.0, 2.0, 1),
        (4, 1, current, 5.0, 1.0, 1),
    ]


@pytest.mark.parametrize(
    ("job", "table", "rows_after_each_run"),
    [
        (streams.stream_order_lines, "movements", [0, 5, 5]),
        (streams.stream_weekly_sales, "movements", [0, 5, 5]),
        (streams.stream_stockout_alerts, "movements", [0, 1, 1]),
        (streams.stream_current_stock, "inventory_history", [0, 1, 1]),
    ],
    ids=["order lines", "weekly sales", "alerts", "stock"],
)
def test_jobs_start_on_empty_source_and_resume(
    spark, tmp_path, job, table, rows_after_each_run
):
    rows_by_table = {
        "movements": tables.sales({1: dict.fromkeys(range(5), 1)}),
        "inventory_history": [(wednesday(0), 1, 1, 2.0, 0.0)],
    }
    pq.write_table(
        tables.make_arrow_table("inventory", []), tmp_path / "inventory.parquet"
    )
    source_dir = tmp_path / f"{table}.parquet"
    source_dir.mkdir()

    def run():
        return job(spark, str(tmp_path), str(tmp_path / "out")).count()

    initial_count = run()
    pq.write_table(
        tables.make_arrow_table(table, rows_by_table[table]), source_dir / "first"
    )
    assert [initial_count, run(), run()] == rows_after_each_run


def test_backdated_file_is_processed_exactly_once_across_restarts(spark, tmp_path):
    first_row, late_row = tables.sales({1: {0: 2, 60: 3}})
    feed = FileStreamFeed(spark, tmp_path, "movements", sales.follow_order_lines)
    feed.deliver([first_row])
    backfill_path = tmp_path / "movements.parquet" / "backfill"
    pq.write_table(tables.make_arrow_table("movements", [late_row]), backfill_path)
    os.utime(backfill_path, (0, time.time() - 366 * 86400))
    for _ in range(2):
        feed.deliver()
        lines = sales.get_order_lines_table(spark, str(tmp_path)).read().collect()
        assert sorted((line.product_qty, line.moves) for line in lines) == [
            (2, 1),
            (3, 1),
        ]


def test_stream_raises_schema_error_for_missing_column(spark, tmp_path):
    (tmp_path / "movements.parquet").mkdir()
    invalid_table = tables.make_arrow_table("movements", []).drop_columns("so")
    pq.write_table(invalid_table, tmp_path / "movements.parquet" / "first")
    with pytest.raises(SchemaError, match="columns: so"):
        stream_table(spark, str(tmp_path), "movements")
