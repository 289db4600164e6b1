"""Slow-converging ARMA fits are paused and resumed in later batches with identical results."""

import numpy as np
import pytest

from stockcast.forecasting import arima, arma_least_squares


def test_deferring_stragglers_reduces_small_batch_steps_in_order_search(monkeypatch):
    values = np.random.default_rng(0).poisson(5, (300, 40)).astype(float)
    original_errors = arma_least_squares._errors
    batch_sizes = []

    def errors_spy(series, params):
        batch_sizes.append(len(series))
        return original_errors(series, params)

    def run_search():
        batch_sizes.clear()
        return np.hstack(arima._search_orders(values)), sum(
            size <= 20 for size in batch_sizes
        )

    monkeypatch.setattr(arma_least_squares, "_errors", errors_spy)
    result, small_batch_steps = run_search()
    monkeypatch.setattr(arima, "_STRAGGLER_SHARE", 0, raising=False)
    baseline_result, baseline_small_batch_steps = run_search()
    np.testing.assert_array_equal(result, baseline_result)
    assert small_batch_steps < 0.7 * baseline_small_batch_steps


@pytest.mark.parametrize("step_limit", [8, arma_least_squares.STEP_LIMIT])
def test_pausing_after_every_step_preserves_estimates_and_failures(
    monkeypatch, step_limit
):
    monkeypatch.setattr(arma_least_squares, "STEP_LIMIT", step_limit)
    values = np.random.default_rng(1).poisson(5, (40, 30)).astype(float)
    orders, progress = np.tile([2, 1, 1], (40, 1)), arma_least_squares.Progress.none(40)
    pending_rows = np.arange(40)
    models = np.zeros((40, 7))
    sse = np.zeros(40)
    while pending_rows.size:
        models[pending_rows], sse[pending_rows] = arma_least_squares.advance(
            values[pending_rows], orders[pending_rows], progress, stragglers=40
        )
        paused = progress.steps > 0
        pending_rows, progress = pending_rows[paused], progress._make(
            field[paused] for field in progress
        )
    np.testing.assert_equal((models, sse), arma_least_squares.fit_arma(values, orders))
    assert np.isfinite(sse).any() and np.isinf(sse).any() == (step_limit == 8)
