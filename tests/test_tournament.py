"""Tests for scoring, selecting and refitting the five forecasting models."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from stockcast.forecasting import models, tournament
from stockcast.forecasting.models import Model
from stockcast.forecasting.resumable import save_forecasts
from stockcast.operators.panel import UNITS_AND_CUSTOMERS, align_series_start
from stockcast.plans import backtests, forecasts
from stockcast.plans.inputs import Inputs
from stockcast.plans.sql import statement
from tests import plain_models, tables
from tests.activity import watch
from tests.compare import assert_same_rows, index_by_key, query, collect_records

MODEL_NAMES = [model.name for model in models.ALL_MODELS]


@pytest.fixture(scope="module")
def scores(spark, medium_dir):
    return index_by_key(
        collect_records(backtests.backtest_scores(spark, medium_dir)),
        "product_id",
        "model",
    )


@pytest.fixture(scope="module")
def forecast(spark, medium_dir):
    return index_by_key(
        collect_records(forecasts.forecast_demand(spark, medium_dir)),
        "product_id",
        "week_start",
    )


def make_stub_model(name, backtest_value, refit_value, **options):
    """Build a stub model that predicts constant values; ``None`` simulates a failed fit."""

    def predict(problem, settings):
        value = (
            backtest_value if problem.steps == settings.holdout_weeks else refit_value
        )
        return F.lit(None if value is None else [value] * problem.steps).cast(
            "array<double>"
        )

    return Model(name, predict, **options)


def test_scores_are_holdout_mse_and_lowest_is_selected(scores, medium_units):
    assert len(scores) == 5 * len(medium_units)
    for product_id, units in medium_units.items():
        rows = [scores[product_id, name] for name in MODEL_NAMES]
        assert rows[0]["predictions"] == [units[-12:-8].mean()] * 8
        assert rows[1]["predictions"] == approx(
            [plain_models.exponential_smoothing(units[:-8], 2 / 9)[0]] * 8
        )
        errors = [np.mean((row["predictions"] - units[-8:]) ** 2) for row in rows]
        assert [row["mse"] for row in rows] == approx(errors, abs=1e-9, rel=1e-9)
        best = next(row for row in rows if row["mse"] <= min(errors) * (1 + 1e-9))
        assert [row for row in rows if row["is_best"]] == [best]


@pytest.mark.parametrize(("name", "bar"), [("HW", 1.2), ("ARIMA", 1.0), ("XGB", 0.6)])
def test_mse_relative_to_moving_average_is_within_threshold(
    scores, medium_units, name, bar
):
    mse_pairs = [(scores[p, name]["mse"], scores[p, "MA"]["mse"]) for p in medium_units]
    assert np.median([mse / baseline for mse, baseline in mse_pairs if baseline]) <= bar


def test_leaderboard_aggregates_scores(spark, medium_dir, medium_units, scores):
    classes = index_by_key(
        query(statement("rotation_classes"), medium_dir), "product_id"
    )
    leaderboard = index_by_key(
        collect_records(backtests.model_leaderboard(spark, medium_dir)), "cls", "model"
    )
    assert len(leaderboard) == 10
    for (cls, name), row in leaderboard.items():
        product_ids = [p for p in medium_units if classes[p]["cls"] == cls]
        actuals = np.array([medium_units[p][-8:] for p in product_ids])
        errors = [scores[p, name]["predictions"] for p in product_ids] - actuals
        wins = sum(scores[p, name]["is_best"] for p in product_ids)
        expected = [
            len(product_ids),
            actuals.sum(),
            wins,
            0,
            (errors**2).mean(),
            abs(errors).mean(),
        ]
        assert list(row.values())[2:] == approx(expected)


@pytest.mark.parametrize(
    ("entrants", "expected"),
    [
        (
            [make_stub_model("a", 9.0, 1.0), make_stub_model("b", 11.0, 2.0)],
            (1.0, "a", 1.0, False),
        ),
        (
            [make_stub_model("a", 9.0 - 1e-12, 1.0), make_stub_model("b", 11.0, 2.0)],
            (1.0, "a", 1.0, False),
        ),
        (
            [make_stub_model("a", None, 1.0), make_stub_model("b", 13.0, 0.25)],
            (0.2, "b", 9.0, False),
        ),
        (
            [make_stub_model("a", math.nan, 1.0), make_stub_model("b", 10.0, -3.0)],
            (0.0, "b", 0.0, False),
        ),
        ([make_stub_model("a", 10.0, math.nan)], (0.0, "a", 0.0, False)),
        ([make_stub_model("a", 10.0, 1.0, safety_floor=0.5)], (5.0, "a", 0.0, False)),
        (
            [
                make_stub_model("a", 10.0, None, safety_floor=0.5),
                make_stub_model("b", 0.0, 3.0),
            ],
            (10.0, "a", 0.0, True),
        ),
        (
            [make_stub_model("a", None, None), make_stub_model("b", None, 3.0)],
            (10.0, "a", math.inf, True),
        ),
    ],
    ids=[
        "tie",
        "near tie",
        "failure",
        "negative",
        "nan",
        "floor",
        "fallback",
        "all fail",
    ],
)
def test_model_selection_and_fallback_rules(spark, entrants, expected):
    forecast_df = tournament.forecast_demand(
        tables.series(spark, {1: [10] * 18, 2: [10] * 17}), entrants
    )
    assert [tuple(row) for row in forecast_df.collect()] == [
        (1, tables.monday(-step), 18, *expected) for step in (1, 2, 3, 4)
    ]


def test_failed_fits_get_infinite_mse(spark):
    units = {1: np.arange(33) % 5, 2: np.arange(34) % 5, 3: [math.inf, *range(39)]}
    rows = collect_records(tournament.backtest_scores(tables.series(spark, units)))
    failed = {
        (row["product_id"], row["model"]) for row in rows if row["mse"] == math.inf
    }
    assert failed == {(1, "HW"), (3, "EWM"), (3, "HW"), (3, "ARIMA"), (3, "XGB")}
    assert Counter(row["product_id"] for row in rows if row["is_best"]) == {
        1: 1,
        2: 1,
        3: 1,
    }


@pytest.mark.parametrize(
    ("weeks", "bars"),
    [
        # With only two training rows, the boosted trees underperform the moving average.
        (18, {"ARIMA": 1.3, "XGB": 1.3}),
        (26, {"ARIMA": 1.3, "XGB": 1.0}),
        # Holt-Winters needs at least two seasonal cycles and overfits at that minimum.
        (34, {"HW": 1.65, "ARIMA": 1.3, "XGB": 1.0}),
    ],
)
def test_relative_mse_is_within_threshold_on_short_series(
    spark, medium_dir, weeks, bars
):
    series_df = Inputs(spark, medium_dir).series(UNITS_AND_CUSTOMERS)
    truncated_df = align_series_start(
        series_df, F.date_sub("last_week", 7 * (weeks - 1))
    )
    scores_pdf = (
        tournament.backtest_scores(truncated_df)
        .select("product_id", "model", "mse")
        .toPandas()
    )
    errors = scores_pdf.pivot(index="product_id", columns="model", values="mse").query(
        "MA > 0"
    )
    ratios = errors.div(errors["MA"], axis=0).median()
    assert all(ratios[name] <= threshold for name, threshold in bars.items()), ratios
    assert math.isinf(ratios["HW"]) == ("HW" not in bars)


def test_products_are_scored_independently(spark, medium_units):
    def compute_scores(units):
        rows = collect_records(tournament.backtest_scores(tables.series(spark, units)))
        return index_by_key(rows, "product_id", "model")

    subset_scores = compute_scores(dict(list(medium_units.items())[:5]))
    all_scores = compute_scores(medium_units)
    assert all(all_scores[key] == row for key, row in subset_scores.items())


def test_new_products_are_forecast_from_history_since_launch(spark, tmp_path):
    rng = np.random.default_rng(8)
    units = {weeks: rng.integers(1, 30, weeks) for weeks in (60, 40, 18, 17, 5)}
    movements = tables.sales(
        {p: dict(enumerate(values[::-1])) for p, values in units.items()}
    )
    forecast_df = forecasts.forecast_young_products(
        spark, tables.write(tmp_path, movements=movements)
    )
    rows = collect_records(forecast_df)

    expected_df = tournament.forecast_demand(
        tables.series(spark, {p: units[p] for p in (40, 18)})
    )
    assert_same_rows(
        [row for row in rows if row["product_id"] >= 18], collect_records(expected_df)
    )
    assert {tuple(row.values()) for row in rows if row["product_id"] < 18} == {
        (
            p,
            tables.monday(-step),
            p,
            np.round(units[p][-4:].mean(), 1),
            "MA",
            None,
            True,
        )
        for p in (17, 5)
        for step in (1, 2, 3, 4)
    }


def forecast_with_resume(spark, data_dir, out_dir):
    series_df = Inputs(spark, data_dir).series(UNITS_AND_CUSTOMERS)
    save_forecasts(series_df, f"{out_dir}/forecast", min_chunks=2, stop_after=1)
    return forecasts.forecast_demand_resumable(spark, data_dir, str(out_dir))


def test_resumed_forecast_matches_uninterrupted_run(
    spark, medium_dir, forecast, tmp_path
):
    rows = collect_records(forecast_with_resume(spark, medium_dir, tmp_path))
    runs = {(row["product_id"], row.pop("run_no")) for row in rows}
    assert {run for _, run in runs} == {1, 2} and len(runs) * 4 == len(rows)
    assert index_by_key(rows, "product_id", "week_start") == forecast


def test_restart_fits_only_incomplete_chunks(spark, tmp_path):
    series_df = tables.series(
        spark, {product_id: [10] * 18 for product_id in range(30)}
    )

    def run(refit_value, **kwargs):
        model = make_stub_model("a", 10.0, refit_value)
        return collect_records(
            save_forecasts(series_df, str(tmp_path), 3, models=[model], **kwargs)
        )

    assert 0 < len(run(1.0, stop_after=2)) < 120
    # Delete the second chunk's _SUCCESS marker to simulate an interrupted write.
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    final_rows = run(2.0)
    assert len(index_by_key(final_rows, "product_id", "week_start")) == 120
    assert {(row["run_no"], row["forecast"]) for row in final_rows} == {
        (1, 1.0),
        (2, 2.0),
    }

    files = set(tmp_path.rglob("*"))
    assert_same_rows(run(3.0), final_rows)
    assert set(tmp_path.rglob("*")) == files
    with pytest.raises(ValueError, match="another week"):
        save_forecasts(
            series_df.withColumn("last_week", F.date_add("last_week", 7)), str(tmp_path)
        )


@pytest.mark.parametrize(("products", "runs"), [(0, []), (1, [2]), (2, [1, 2])])
def test_resumed_forecast_splits_small_inputs_across_runs(
    spark, tmp_path, products, runs
):
    movements = tables.sales({p: dict.fromkeys(range(18), 3) for p in range(products)})
    forecast_df = forecast_with_resume(
        spark, tables.write(tmp_path, movements=movements), tmp_path
    )
    assert sorted(row.run_no for row in forecast_df.collect()) == sorted(runs * 4)


def test_source_is_not_rescanned_for_each_chunk(spark, tmp_path):
    source_path = f"{tmp_path}/series"
    output_path = f"{tmp_path}/forecast"
    tables.series(spark, dict.fromkeys(range(30), [10] * 18)).write.parquet(source_path)
    with watch(spark) as activity:
        saved_df = save_forecasts(
            spark.read.parquet(source_path),
            output_path,
            4,
            models=[make_stub_model("a", 10.0, 1.0)],
        )
    assert saved_df.count() == 120 and activity.rows_read(source_path) <= 3 * 30
