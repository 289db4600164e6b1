"""Check returns, co-purchases, level shifts, repairs and reconciliation against reference code."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pytest import approx

from stockcast.forecasting import hierarchy, tournament
from stockcast.forecasting.last_level import forecast_from_last_level
from stockcast.forecasting.level_shifts import detect_level_shifts
from stockcast.forecasting.models import CHEAP_MODELS
from stockcast.operators.baskets import top_copurchased_products
from stockcast.operators.returns import match_returns
from stockcast.plans import demand, forecasts, sales
from stockcast.plans.sql import expand, statement
from tests import tables
from tests.activity import watch
from tests.compare import assert_same_rows, index_by_key, query, collect_records
from tests.tables import monday, wednesday


def reference_matches(data_dir):
    sale_stacks, matches = defaultdict(list), []
    sorted_lines_sql = expand(
        "FROM {order_lines} ORDER BY move_date, product_qty < 0, so"
    )
    for line in query(sorted_lines_sql, data_dir):
        account = {name: line[name] for name in ("product_id", "customer_id")}
        stack = sale_stacks[tuple(account.values())]
        remaining = -line["product_qty"]
        stack += [line] * (remaining < -1e-9)
        while remaining > 1e-9:
            sale = (
                stack.pop()
                if stack
                else {"so": None, "week_start": None, "product_qty": remaining}
            )
            units = min(remaining, sale["product_qty"])
            remaining, sale["product_qty"] = (
                remaining - units,
                sale["product_qty"] - units,
            )
            stack += [sale] * (sale["product_qty"] > 1e-9)
            orders = {"return_so": line["so"], "sale_so": sale["so"]}
            weeks = {"return_week": line["week_start"], "sale_week": sale["week_start"]}
            matches.append({**account, **orders, **weeks, "units": units})
    return matches


@pytest.mark.parametrize("folder", ["medium_dir", "messy_dir", "empty_dir"])
def test_returns_match_sales_in_lifo_order(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        collect_records(sales.match_returns(spark, data_dir)),
        reference_matches(data_dir),
    )


def test_returns_match_across_slices_of_skewed_account(spark, tmp_path):
    rng = random.Random(3)
    quantities = [
        rng.choice([3.0, 1.0, 0.1, 2.0, -0.3, -4.0, 0.0]) for _ in range(1200)
    ]
    quantities[700], quantities[1150] = -80.0, -5000.0
    moves = [
        (
            n,
            n,
            f"SO{n}",
            1,
            1,
            5 if n % 3 else rng.randrange(9),
            quantity,
            wednesday(-n // 9),
        )
        for n, quantity in enumerate(quantities)
    ]
    data_dir = tables.write(tmp_path, movements=moves)
    matches_df = match_returns(sales.order_lines(spark, data_dir), lines_per_slice=100)
    assert_same_rows(collect_records(matches_df), reference_matches(data_dir))


@pytest.mark.parametrize("folder", ["medium_dir", "messy_dir", "empty_dir"])
def test_net_sales_attribute_returns_to_original_sale_week(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = {}
    for week in query(statement("weekly_sales"), data_dir):
        key = {name: week[name] for name in ("product_id", "week_start")}
        measures = {
            "booked_units": week["units"],
            "undone_units": 0.0,
            "unmatched_units": 0.0,
        }
        expected[tuple(key.values())] = {**key, **measures, "net_units": week["units"]}
    for match in reference_matches(data_dir):
        product_id = match["product_id"]
        units = match["units"]
        expected[product_id, match["return_week"]]["net_units"] += units
        if match["sale_week"] is None:
            expected[product_id, match["return_week"]]["unmatched_units"] += units
        else:
            expected[product_id, match["sale_week"]]["undone_units"] += units
            expected[product_id, match["sale_week"]]["net_units"] -= units
    assert_same_rows(
        collect_records(sales.net_weekly_sales(spark, data_dir)),
        list(expected.values()),
    )


def test_copurchases_match_reference_with_oversized_baskets(spark, medium_dir):
    pairs_df = top_copurchased_products(
        sales.order_lines(spark, medium_dir), tile_size=6
    )
    assert_same_rows(
        collect_records(pairs_df),
        query(statement("products_ordered_together"), medium_dir),
    )


def test_full_catalog_placeholder_order_avoids_pair_explosion(spark, tmp_path):
    items = [(order, 1, product) for order in ("S/N", "") for product in range(3000)]
    items += [("A", 1, 7), ("A", 1, 8)]
    moves = [
        (n, n, so, p, 1, customer, 1.0, wednesday(0))
        for n, (so, customer, p) in enumerate(items)
    ]
    with watch(spark) as activity:
        pairs_df = sales.products_ordered_together(
            spark, tables.write(tmp_path, movements=moves)
        )
        assert sorted(row[:4] for row in pairs_df.collect()) == [
            (7, 8, 1, 3),
            (8, 7, 1, 3),
        ]
    assert max(activity.shuffled_by("product_id", "companion_id")) < 10


def enumerate_segmentations(weeks):
    """Return the boundaries of every valid segmentation, in tie-breaking order."""
    if weeks == 0:
        return [[0]]
    return [
        [*prefix, weeks]
        for start in range(weeks - 3)
        for prefix in enumerate_segmentations(start)
    ]


def test_level_shifts_match_exhaustive_search(spark):
    rng = np.random.default_rng(8)
    levels = rng.integers(7, size=(40, 4)).repeat(6, axis=1)[:, :22]
    units = dict(enumerate(levels + rng.integers(3, size=levels.shape)))
    units |= {
        40: np.array([0] * 9 + [5] + [10] * 9),
        41: np.full(18, 0.1),
        42: np.arange(21),
    }
    actual = defaultdict(list)
    for row in sorted(
        detect_level_shifts(tables.series(spark, {**units, 99: [1, 9] * 8})).collect()
    ):
        actual[row.product_id].append(row[1:])

    for product_id, series in units.items():
        weeks = len(series)
        penalty, candidates = 3 * np.log(weeks) * np.mean(
            np.diff(series) ** 2
        ) / 2, enumerate_segmentations(weeks)
        costs = [
            sum((b - a) * series[a:b].var() + penalty for a, b in pairwise(c))
            for c in candidates
        ]
        best = candidates[
            np.argmax(np.array(costs) <= min(costs) * (1 + 1e-9)) if penalty else 0
        ]
        assert actual.pop(product_id) == [
            (
                monday(weeks - 1 - a),
                monday(weeks - b),
                b - a,
                approx(series[a:b].mean()),
            )
            for a, b in pairwise(best)
        ]
    assert not actual


def test_segments_cover_every_series(spark, medium_dir, medium_units, empty_dir):
    weeks = Counter()
    for row in demand.demand_level_shifts(spark, medium_dir).collect():
        weeks[row.product_id] += row.weeks
    assert weeks == {
        product_id: len(units) for product_id, units in medium_units.items()
    }
    assert demand.demand_level_shifts(spark, empty_dir).collect() == []


def test_forecast_ignores_weeks_before_last_level_shift(spark):
    noise = np.random.default_rng(4).integers(3, size=46)
    levels = {1: [20] * 46, 2: [5] * 20 + [50] * 26, 3: [100] * 40 + [10] * 6}
    units = {product_id: noise + level for product_id, level in levels.items()}
    key_cols = ("product_id", "week_start")
    result_cols = ("forecast", "model", "mse")
    baseline = tournament.forecast_demand(tables.series(spark, units))
    baseline = index_by_key(collect_records(baseline), *key_cols)
    truncated_df = tournament.forecast_demand(
        tables.series(spark, {1: units[1], 2: units[2][20:]})
    )
    expected = index_by_key(collect_records(truncated_df), *key_cols)
    fallback = {"history_weeks": 6, "model": "MA", "mse": None, "used_fallback": True}
    fallback["forecast"] = approx(units[3][-4:].mean(), abs=0.05 + 1e-9)

    rows = index_by_key(
        collect_records(forecast_from_last_level(tables.series(spark, units))),
        *key_cols,
    )
    assert rows.keys() == baseline.keys()
    for key, row in rows.items():
        assert row["has_shifted"] == (row["product_id"] != 1)
        assert all(row[f"whole_{name}"] == baseline[key][name] for name in result_cols)
        assert all(
            row[name] == value for name, value in expected.get(key, fallback).items()
        )


@pytest.mark.parametrize("folder", ["medium_dir", "empty_dir"])
def test_each_forecast_uses_last_segment(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    segments = sorted(demand.demand_level_shifts(spark, data_dir).collect())
    last_segment_weeks = {segment.product_id: segment.weeks for segment in segments}
    rows = forecasts.forecast_from_last_level(spark, data_dir).collect()
    counts = Counter(
        (row.product_id, row.history_weeks) for row in rows if row.forecast >= 0
    )
    assert counts == dict.fromkeys(last_segment_weeks.items(), 4)


def assert_nearest_plan(rows):
    """Assert that the plan is coherent and minimizes weighted distance to the base forecasts."""
    [total] = [row for row in rows if row["grain"] == "total"]
    vendors = index_by_key(
        [row for row in rows if row["grain"] == "vendor"], "vendor_id"
    )
    vendor_sums = Counter()
    for row in (row for row in rows if row["grain"] == "product"):
        nodes, plan = (row, vendors[row["vendor_id"]], total), row["plan_forecast"]
        gradient = sum(
            (n["plan_forecast"] - n["base_forecast"]) / n["products"] for n in nodes
        )
        assert min(plan, gradient) == approx(0, abs=1e-7)
        vendor_sums[row["vendor_id"]] += plan
    assert {key: row["plan_forecast"] for key, row in vendors.items()} == approx(
        dict(vendor_sums)
    )
    assert total["plan_forecast"] == approx(vendor_sums.total())


def test_vendor_plan_is_optimally_reconciled(
    spark, medium_dir, medium_units, brief_dir
):
    rows = collect_records(forecasts.forecast_vendor_hierarchy(spark, medium_dir))
    assert_nearest_plan(rows)
    master = query(expand("FROM {cleaned_master} ORDER BY vendor_id DESC"), medium_dir)
    vendor_by_product = {row["product_id"]: row["vendor_id"] for row in master}
    members = [
        [
            units
            for p, units in medium_units.items()
            if row["grain"] == "total"
            or (
                row["vendor_id"] == vendor_by_product.get(p)
                and row["product_id"] in (p, None)
            )
        ]
        for row in rows
    ]
    series_df = tables.series(spark, dict(enumerate(map(sum, members))))
    for expected in tournament.forecast_demand(series_df, CHEAP_MODELS).collect():
        row = rows[expected.product_id]
        assert (row["model"], row["products"]) == (
            expected.model,
            len(members[expected.product_id]),
        )
        assert row["base_forecast"] == approx(expected.forecast, abs=0.05 + 1e-9)
    assert forecasts.forecast_vendor_hierarchy(spark, brief_dir).collect() == []


@pytest.mark.parametrize("total", [0.0, 150.0, 5000.0])
def test_highly_incoherent_forecasts_reconcile_to_non_negative_plan(spark, total):
    rng = random.Random(5)
    vendor_ids = [rng.choice([None, 1, 1, 1, 2, 3]) for _ in range(60)]
    rows = [
        ("product", v, p, 1, rng.choice([0.0, 1.0, 2.5, 90.0]))
        for p, v in enumerate(vendor_ids)
    ]
    rows += [
        ("vendor", v, None, n, (v or 0) ** 5 * 2.0)
        for v, n in Counter(vendor_ids).items()
    ]
    schema = "grain string, vendor_id long, product_id long, products long, base_forecast double"
    nodes_df = spark.createDataFrame([*rows, ("total", None, None, 60, total)], schema)
    assert_nearest_plan(collect_records(hierarchy.reconcile_forecasts(nodes_df)))


def test_repaired_forecasts_use_repaired_series(spark, medium_dir, empty_dir):
    repair_rows = query(
        expand("""
            SELECT product_id, count(capped_units) AS capped, coalesce(sum(lost_units), 0) AS added,
                list(coalesce(capped_units, p.units) + coalesce(lost_units, 0) ORDER BY week_start)
                    AS units
            FROM {demand_panel} p
            LEFT JOIN {demand_outliers} USING (product_id, week_start)
            LEFT JOIN {lost_sales} USING (product_id, week_start)
            GROUP BY ALL
        """),
        medium_dir,
    )
    repairs = index_by_key(repair_rows, "product_id")
    key_cols = ("product_id", "week_start")
    series_df = tables.series(
        spark, {p: repair["units"] for p, repair in repairs.items()}
    )
    baseline = tournament.forecast_demand(series_df, CHEAP_MODELS).collect()
    baseline = {row.product_id: row for row in baseline}
    raw = index_by_key(
        collect_records(forecasts.forecast_demand(spark, medium_dir)), *key_cols
    )
    rows = index_by_key(
        collect_records(forecasts.forecast_repaired_demand(spark, medium_dir)),
        *key_cols,
    )
    assert rows.keys() == raw.keys()
    for (product_id, week), row in rows.items():
        repair, result_cols = repairs[product_id], ("forecast", "model", "mse")
        totals = (repair["capped"], repair["added"], sum(repair["units"]))
        assert (
            row["capped_weeks"],
            row["added_units"],
            row["repaired_units"],
        ) == approx(totals)
        assert all(
            row[f"raw_{name}"] == raw[product_id, week][name] for name in result_cols
        )
        assert any(totals[:2]) or all(
            row[name] == row[f"raw_{name}"] for name in result_cols
        )
        assert row["mse"] <= baseline[product_id].mse
        if row["model"] in ("MA", "EWM"):
            assert all(row[name] == baseline[product_id][name] for name in result_cols)
    assert any(row["forecast"] != row["raw_forecast"] for row in rows.values())
    assert forecasts.forecast_repaired_demand(spark, empty_dir).collect() == []
