"""Tests that approximate aggregates stay within their error bounds relative to exact counts."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from stockcast.operators.sketches import frequent_products
from stockcast.plans import estimates
from stockcast.plans.sql import statement
from stockcast.sources.schemas import TABLES
from tests.compare import index_by_key, query, collect_records


@pytest.fixture(params=["medium_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_customer_reach(spark, data_dir, tmp_path):
    lines = query(statement("order_lines"), data_dir)
    customers = defaultdict(list)
    latest_week = max((line["week_start"] for line in lines), default=None)
    for line in lines:
        for weeks in (14, 25, 79):
            if (latest_week - line["week_start"]).days < 7 * weeks:
                customers[line["product_id"], weeks].append(line["customer_id"])

    reach_df = estimates.approx_customer_reach(spark, data_dir, str(tmp_path))
    rows = index_by_key(collect_records(reach_df), "product_id", "window_weeks")
    assert rows.keys() == customers.keys()
    for key, row in rows.items():
        exact = len(set(customers[key]))
        assert row["order_count"] == len(customers[key])
        assert abs(row["customers"] - exact) <= 0.04 * exact
    sketches_df = spark.read.parquet(f"{tmp_path}/customer_sketches.parquet")
    assert sketches_df.count() == len(
        {(line["product_id"], line["week_start"]) for line in lines}
    )


def test_order_size_quantiles(spark, data_dir):
    sizes = defaultdict(list)
    for line in query(statement("order_lines"), data_dir):
        if line["product_qty"] > 0:
            sizes[line["product_id"]].append(line["product_qty"])

    rows = index_by_key(
        collect_records(estimates.approx_order_size_quantiles(spark, data_dir)),
        "product_id",
    )
    assert rows.keys() == sizes.keys()
    for product_id, row in rows.items():
        sorted_sizes = sorted(sizes[product_id])
        count = len(sorted_sizes)
        tolerance = 0.005 * len(sorted_sizes) + 1
        assert (row["order_count"], row["max_qty"]) == (count, sorted_sizes[-1])
        for percentile in (50, 90, 99):
            value = row[f"p{percentile}"]
            first = bisect_left(sorted_sizes, value) + 1
            last = bisect_right(sorted_sizes, value)
            assert (
                first <= last
                and first - tolerance <= percentile / 100 * count <= last + tolerance
            )


def test_frequent_products(spark, data_dir):
    moves = [
        row
        for row in query(statement("sales_moves"), data_dir)
        if row["wh_id"] is not None
    ]
    totals = Counter(row["wh_id"] for row in moves)
    counts = Counter((row["wh_id"], row["product_id"]) for row in moves)

    heavy_hitters = collect_records(estimates.approx_frequent_products(spark, data_dir))
    rows = index_by_key(heavy_hitters, "wh_id", "product_id")
    assert rows.keys() >= {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    }
    for key, row in rows.items():
        assert row["warehouse_moves"] == totals[key[0]]
        assert abs(row["moves"] - counts[key]) <= 0.005 * totals[key[0]] <= counts[key]


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = (
        "CASE WHEN id < 4000 THEN -1 WHEN id < 5990 THEN -2 ELSE id END AS product_id"
    )
    moves_df = spark.range(400_000).selectExpr(
        "'SO' AS so", "1 AS customer_id", "1 AS wh_id", product_expr
    )
    [row] = frequent_products(moves_df).collect()
    assert row.product_id == -1 and abs(row.moves - 4000) <= 0.001 * 400_000


def test_input_profile(spark, data_dir):
    profile = collect_records(estimates.approx_input_profile(spark, data_dir))
    rows = index_by_key(profile, "table_name", "column_name")
    assert len(rows) == 18
    for table in ("products", "movements", "inventory"):
        raw = query(f"FROM {table}", data_dir)
        for column in TABLES[table]:
            values = [row[column] for row in raw if row[column] is not None]
            values = [v for v in values if not (isinstance(v, float) and math.isnan(v))]
            row, exact = rows[table, column], len(set(values))
            assert (row["row_count"], row["null_count"]) == (
                len(raw),
                len(raw) - len(values),
            )
            assert abs(row["distinct_values"] - exact) <= 0.04 * exact
