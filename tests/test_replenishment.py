"""Tests for purchase and transfer proposals."""

import math

import pytest
from pytest import approx

from stockcast.plans import backtests, stock
from stockcast.plans.sql import statement
from tests import tables
from tests.compare import assert_same_rows, query, collect_records


def test_order_quantity_rounds_up_to_nearest_pack_multiple(spark, tmp_path):
    multiples = {1: 0.3, 2: 2.0, 3: -5.0}
    data_dir = tables.write(
        tmp_path,
        products=[
            (p, "P", "Cable", 10, multiple, 21.0) for p, multiple in multiples.items()
        ],
        movements=tables.sales({p: dict.fromkeys(range(20), 0.7) for p in multiples}),
    )
    rows = stock.reorder_proposals(spark, data_dir).collect()
    assert {row.need for row in rows} == {2.1}
    assert {row.product_id: row.order_qty for row in rows} == approx(
        {1: 2.1, 2: 4.0, 3: 3.0}
    )


@pytest.mark.parametrize("faulty", [[], [(7, 10, math.inf, 0.0), (7, 11, 1e300, 0.0)]])
def test_largest_surplus_is_allocated_to_largest_shortfall_first(
    spark, tmp_path, faulty
):
    weekly_units = {1: 3.0, 2: 2.0, 3: 1.0}
    sales = [
        (wh, units, age) for wh, units in weekly_units.items() for age in range(24)
    ]
    movements = [
        (row_id, row_id, f"SO{row_id}", 7, wh, 100, units, tables.wednesday(age))
        for row_id, (wh, units, age) in enumerate(sales)
    ]
    inventory = [
        (7, 1, 2.0, 0.0),
        (7, 8, 15.5, 1.0),
        (7, 9, 4.0, -3.0),
        (7, None, 50.0, 0.0),
    ]
    data_dir = tables.write(tmp_path, movements=movements, inventory=inventory + faulty)
    assert sorted(map(tuple, stock.transfer_proposals(spark, data_dir).collect())) == [
        (7, 8, 1, 10),
        (7, 8, 2, 4),
        (7, 9, 2, 4),
    ]


def test_transfers_match_unit_by_unit_allocation(spark, medium_dir):
    expected = query(statement("transfer_proposals"), medium_dir)
    assert expected
    assert_same_rows(
        collect_records(stock.transfer_proposals(spark, medium_dir)), expected
    )


def reference_replay(history, lead_weeks, pack_size):
    on_hand = (lead_weeks + 1) * history[0][0]
    orders = []
    fulfilled = []
    closing_stock = []
    for forecast, demand in history:
        on_hand += orders[-lead_weeks] if len(orders) >= lead_weeks else 0
        shortfall = round(
            (lead_weeks + 1) * forecast - on_hand - sum(orders[1 - lead_weeks :]), 6
        )
        orders.append(max(math.ceil(round(shortfall / pack_size, 11)), 0) * pack_size)
        fulfilled.append(min(on_hand, demand))
        on_hand -= fulfilled[-1]
        closing_stock.append(on_hand)
    demands = [demand for _, demand in history]
    stockout_weeks = sum(
        requested - shipped > 1e-6
        for requested, shipped in zip(demands, fulfilled, strict=True)
    )
    fill_rate = sum(fulfilled) / sum(demands) if any(demands) else None
    totals = map(sum, (map(bool, orders), orders, demands, fulfilled))
    return [
        lead_weeks,
        *totals,
        fill_rate,
        stockout_weeks,
        sum(closing_stock) / len(closing_stock),
    ]


@pytest.mark.parametrize("sample", ["medium_dir", "messy_dir"])
def test_replenishment_backtest_matches_weekly_reference_replay(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    history = {}
    for row in query(f"{statement('past_forecasts')} ORDER BY week_start", data_dir):
        history.setdefault(row["product_id"], []).append(
            (row["forecast"], max(row["units"], 0))
        )
    master_sql = (
        f"FROM ({statement('cleaned_master')}) ORDER BY sale_delay, vendor_id, multiple"
    )
    terms = {
        row["product_id"]: (
            math.ceil(row["sale_delay"] / 7),
            max(row["multiple"], 0) or 1,
        )
        for row in reversed(query(master_sql, data_dir))
    }
    rows = backtests.backtest_replenishment(spark, data_dir).collect()
    assert len(rows) == len(history) > 0
    for product_id, *metrics in rows:
        expected = (
            reference_replay(history[product_id], *terms[product_id])
            if product_id in terms
            else [None] * 8
        )
        assert metrics == approx(expected, abs=1e-9)
