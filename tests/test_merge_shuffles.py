"""Tests for order line shuffles when merging a batch into the sales store."""

from stockcast.operators import sales_store
from stockcast.operators.sales_store import SalesStore
from tests import tables
from tests.activity import watch
from tests.tables import monday, wednesday


def get_order_line_shuffle_counts(activity):
    return [
        row_count
        for description, row_count in activity.shuffles
        if "partitioning(so#" in description
    ]


def test_merge_shuffles_order_lines_once(spark, tmp_path):
    movements = tables.sales(
        {product_id: dict.fromkeys(range(10), 2) for product_id in range(200)}
    )
    store = SalesStore(spark, str(tmp_path))
    with watch(spark) as activity:
        store.merge(tables.make_dataframe(spark, "movements", movements), 0)
    assert (
        get_order_line_shuffle_counts(activity) == [2000]
        and store.weekly_sales().count() == 2000
    )


def test_skewed_order_line_is_preaggregated_before_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sales_store, "_CROWDED_MOVES", 500)
    orders = ["PLACEHOLDER"] * 5000 + [f"SO{n}" for n in range(1000)]
    movements = [(n, n, so, 1, 1, 7, 1.0, wednesday(0)) for n, so in enumerate(orders)]
    store = SalesStore(spark, str(tmp_path))
    with watch(spark) as activity:
        store.merge(tables.make_dataframe(spark, "movements", movements), 0)
    assert 1000 < sum(get_order_line_shuffle_counts(activity)) < 1200
    assert store.weekly_sales().collect() == [(1, monday(0), 6000.0, 1, 1001)]
