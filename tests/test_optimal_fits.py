"""Maximum-likelihood ARMA fits, and Holt-Winters models that are stored and moved on."""

from itertools import product

import numpy as np
import pytest
from pytest import approx
from stockcast.forecasting.model_store import ModelStore
from stockcast.plans import incremental
from tests import plain_models, tables
from tests.compare import assert_same_rows, index_by_key, collect_records

FIT_KEY = ("product_id", "stage", "model")


def is_admissible(ar, ma):
    return all(abs(np.roots([1, *np.negative(ar)])) < 1) and all(
        abs(np.roots([1, *ma])) < 1
    )


def build_covariance_matrix(weeks, ar, ma):
    step, shock = np.eye(4, k=1), np.zeros(4)
    step[: len(ar), 0], shock[: len(ma) + 1] = ar, [1, *ma]
    state = np.linalg.solve(
        np.eye(16) - np.kron(step, step), np.kron(shock, shock)
    ).reshape(4, 4)
    by_lag = np.array(
        [(np.linalg.matrix_power(step, lag) @ state)[0, 0] for lag in weeks]
    )
    return by_lag[abs(weeks[:, None] - weeks)]


def dense_forecast(units, row, steps):
    """The conditional expectation of the next weeks, from the whole covariance matrix."""
    values = np.diff(units, row["d"])
    mean = row["intercept"] / (1 - sum(row["ar"]))
    matrix = build_covariance_matrix(
        np.arange(len(values) + steps), row["ar"], row["ma"]
    )[:, :-steps]
    future = mean + matrix[-steps:] @ np.linalg.solve(matrix[:-steps], values - mean)
    return units[-1] + future.cumsum() if row["d"] else future


def dense_likelihood(values, ar, ma):
    """The best log-likelihood, mean and variance, from the series' whole covariance matrix."""
    weeks = np.arange(len(values))
    root = np.linalg.cholesky(build_covariance_matrix(weeks, ar, ma))
    ones, white = np.linalg.solve(
        root, np.stack([np.ones(len(weeks)), values], axis=1)
    ).T
    mean = ones @ white / (ones @ ones)
    variance = np.mean((white - mean * ones) ** 2)
    total = (
        len(weeks) * (np.log(2 * np.pi * variance) + 1) / 2
        + np.log(root.diagonal()).sum()
    )
    return -total, mean, variance


def min_squared_error(series, weights):
    """For each series, the squared error from the best start, by a general least-squares solver."""
    alpha, beta, gamma = weights
    level, trend, *season = np.eye(15, 15 + len(series))
    errors = []
    for week, units in enumerate(series.T):
        error = np.append(np.zeros(15), units) - level - trend - season[week % 13]
        level = level + trend + alpha * error
        trend = trend + alpha * beta * error
        season[week % 13] = season[week % 13] + gamma * error
        errors.append(error)
    by_start, by_series = np.split(np.array(errors), [15], axis=1)
    return ((by_series - by_start @ np.linalg.pinv(by_start) @ by_series) ** 2).sum(
        axis=0
    )


def test_stored_models_are_optimal_and_follow_from_their_parameters(
    spark, medium_dir, medium_units
):
    models = index_by_key(
        collect_records(incremental.update_stored_models(spark, medium_dir)),
        "product_id",
    )
    assert models.keys() == medium_units.keys()
    for product_id, units in medium_units.items():
        model = models[product_id]
        parameters = [
            model[name]
            for name in ("alpha", "beta", "gamma", "level0", "trend0", "season0")
        ]
        assert (
            0 <= model["beta"] <= model["alpha"]
            and 0 <= model["gamma"] <= 1 - model["alpha"]
        )
        assert model["sse"] == approx(
            plain_models.holt_winters(units[:-4], *parameters)[0], abs=1e-6
        )
        sse, predictions = plain_models.holt_winters(units, *parameters)
        assert model["predictions"] == approx(predictions, abs=1e-6)
        assert model["sse"] + np.square(model["new_errors"]).sum() == approx(
            sse, rel=1e-9, abs=1e-6
        )

    training = np.array(list(medium_units.values()))[:, :-4]
    shares = product(np.linspace(0, 1, 26), *[np.linspace(0, 1, 5)] * 2)
    lowest = np.min(
        [min_squared_error(training, (a, a * b, (1 - a) * g)) for a, b, g in shares],
        axis=0,
    )
    assert (
        np.mean([models[p]["sse"] for p in medium_units] <= 1.001 * lowest + 1e-6)
        >= 0.99
    )


def test_later_runs_move_the_models_on_without_refitting(spark, tmp_path):
    def run(newest):
        moves = tables.sales({1: {age: 20 + age % 5 for age in range(newest, 36)}})
        data_dir = tables.write(tmp_path / f"in{newest}", movements=moves)
        return collect_records(
            incremental.update_stored_models(spark, data_dir, str(tmp_path))
        )

    assert run(newest=7) == []
    [first], [second] = run(newest=2), run(newest=0)
    assert first["fitted_through"] == second["fitted_through"] == tables.monday(6)
    assert (second["sse"], second["new_errors"][:-2]) == (
        first["sse"],
        first["new_errors"],
    )

    store = ModelStore(spark, f"{tmp_path}/models")
    sold = spark.sql("SELECT 1 product_id, 9D units")
    store.take_in(sold, tables.monday(0))
    with pytest.raises(ValueError, match="week before"):
        store.take_in(sold, tables.monday(-2))
    assert_same_rows(collect_records(store.forecast()), [second])


def test_models_come_and_go_with_the_fast_movers_and_none_is_refitted(spark, tmp_path):
    def run(name, newest, ends, extra=0):
        sold = {
            p: {age: 20 + extra + (age * p) % 7 for age in range(max(newest, end), 44)}
            for p, end in ends.items()
        }
        data_dir = tables.write(tmp_path / name, movements=tables.sales(sold))
        models = collect_records(
            incremental.update_stored_models(spark, data_dir, str(tmp_path))
        )
        return index_by_key(models, "product_id"), sold

    first, _ = run("first", 2, {1: 0, 3: 22})
    # History is restated as well, which a refit of product 1 would show.
    second, sold = run("second", 0, {1: 0, 2: 0, 3: 22}, extra=5)
    assert (set(first), set(second)) == ({1, 3}, {1, 2})
    fitted = ("fitted_through", "alpha", "beta", "gamma", "level0", "trend0", "season0")
    assert [second[1][name] for name in fitted] == [first[1][name] for name in fitted]
    assert [len(second[p]["new_errors"]) for p in (1, 2)] == [6, 4]
    parameters = [second[2][name] for name in fitted[1:]]
    _, predictions = plain_models.holt_winters(
        list(sold[2].values())[::-1], *parameters
    )
    assert second[2]["predictions"] == approx(predictions)

    versions = set(tmp_path.glob("models/*"))
    assert run("third", 0, {1: 0, 2: 0, 3: 22}, extra=5)[0] == second
    assert set(tmp_path.glob("models/*")) == versions
