"""Tests that run jobs on small tables and compare against hand-calculated results."""

from datetime import datetime, timedelta

from pytest import approx

from stockcast.plans import backtests, demand, forecasts, sales, stock
from tests import tables
from tests.tables import monday, wednesday


def run(job, spark, data_dir, **rows):
    return sorted(
        map(tuple, job(spark, tables.write(data_dir, **rows)).collect()), key=repr
    )


def midnight(weeks_ago, days=0):
    return datetime.combine(monday(weeks_ago), datetime.min.time()) + timedelta(days)


def test_class_transitions(spark, tmp_path):
    # Over six weeks of sales, the product is classified as D, C, C, C, B, B.
    movements = tables.sales({1: dict.fromkeys(range(6), 1)})
    assert run(sales.class_transitions, spark, tmp_path, movements=movements) == [
        (1, "B", "B", 1, 1.0),
        (1, "C", "B", 1, approx(1 / 3)),
        (1, "C", "C", 2, approx(2 / 3)),
        (1, "D", "C", 1, 1.0),
        (4, "C", "B", 1, 1.0),
        (4, "D", "B", 1, 1.0),
    ]


def test_stockout_spells_turnover_and_lost_sales(spark, tmp_path):
    # Out of stock from Tuesday three weeks ago to Thursday two weeks ago, with 1 unit sold in between.
    snapshots = {
        midnight(5): 30.0,
        midnight(3, 1): 0.5,
        midnight(2, 3): 9.5,
        midnight(0): 40.0,
    }
    data = {
        "movements": tables.sales({1: {5: 14, 4: 14, 3: 1, 1: 14, 0: 14}}),
        "inventory_history": [
            (timestamp, 1, 1, on_hand, 0.0) for timestamp, on_hand in snapshots.items()
        ],
    }
    assert run(stock.stockout_spells, spark, tmp_path, **data) == [
        (1, midnight(3, 1), midnight(3, 1), 1, midnight(2, 3), 1)
    ]
    assert run(stock.inventory_turnover, spark, tmp_path, **data) == [
        (1, 20.0, 43.0, 2.15, approx(35 / 2.15))
    ]
    assert run(demand.lost_sales, spark, tmp_path, **data) == [
        (1, monday(2), 0.0, approx(3 / 7), 14.0, 0.0, approx(6), approx(6)),
        (1, monday(3), 1.0, approx(6 / 7), 14.0, 1.0, approx(11), approx(12)),
    ]


def test_slow_movers(spark, tmp_path):
    movements = tables.sales({1: {8: 10, 4: 10, 0: 20}})
    [row] = forecasts.forecast_slow_movers(
        spark, tables.write(tmp_path, movements=movements)
    ).collect()
    # The smoothed demand sizes are 10, 10, 11 and the smoothed intervals are 1, 1.3, 1.57.
    assert tuple(row) == (1, "C", 3, approx(11), approx(1.57), approx(11 / 1.57))


def test_forecast_intervals_and_reorder_points(spark, tmp_path):
    # After 18 weeks of 10 units, a week of 19 raises the level to 12 and a week of 3 returns it to 10.
    # The ten forecast errors used are eight zeros, then 9 and -9.
    weekly_qty = {**dict.fromkeys(range(2, 20), 10), 1: 19, 0: 3}
    data = {
        "movements": tables.sales({1: weekly_qty, 2: weekly_qty}),
        "products": [(1, "P1", "Anvil", 10, 1.0, 28.0)],
        "inventory": [(1, 1, 60.0, 7.0)],
    }
    intervals = run(backtests.forecast_intervals, spark, tmp_path, **data)
    assert intervals[0] == (1, monday(-1), 10, 10.0, 1.0, 10.0)
    rmse = approx(16.2**0.5)
    safety_stock = 1.644854 * 16.2**0.5 * 2
    assert run(stock.reorder_points, spark, tmp_path, **data) == [
        (
            1,
            10.0,
            rmse,
            28.0,
            approx(safety_stock),
            approx(40 + safety_stock),
            53.0,
            "due",
        ),
        (2, 10.0, rmse, None, None, None, 0.0, "no_lead_time"),
    ]


def test_bias_and_replenishment_after_a_jump_in_demand(spark, tmp_path):
    # Demand jumps from 4 to 8 in the 19th week, and the moving average follows: 4, 5, 6, 7, 8.
    weekly_qty = {**dict.fromkeys(range(5, 23), 4), **dict.fromkeys(range(5), 8)}
    data = {
        "movements": tables.sales({1: weekly_qty, 2: weekly_qty}),
        "products": [(1, "P", "x", 1, 5.0, 14.0)],
    }
    bias = run(backtests.forecast_bias, spark, tmp_path, **data)
    assert bias[0] == (1, 5, -2.0, 2.0, 0, 4, 4, -5.0, "under")
    # Opening stock is 12. Order quantities are 0, 15, 5, 5, 10 and closing stock is 4, 0, 0, 7, 4.
    assert run(backtests.backtest_replenishment, spark, tmp_path, **data) == [
        (1, 2, 4, 35.0, 40.0, 28.0, 0.7, 2, 3.0),
        (2, *[None] * 8),
    ]


def test_outliers(spark, tmp_path):
    movements = tables.sales(
        {1: dict(enumerate([9, 10, 11, 10, 2, -20, 10])), 2: dict.fromkeys(range(7), 5)}
    )
    movements.append((99, 99, "BULK", 1, 1, 7, 500.0, wednesday(4)))
    assert run(demand.demand_outliers, spark, tmp_path, movements=movements) == [
        (1, monday(5), -20.0, 10.0, 1.4826, approx(10 - 5.1891), "SO5", 100, -20.0),
        (1, monday(4), 502.0, 10.0, 1.4826, approx(10 + 5.1891), "BULK", 7, 500.0),
    ]
