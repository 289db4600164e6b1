"""Batched least-squares fits iterate together but compute derivatives in small blocks."""

import numpy as np

from stockcast.forecasting import arma_least_squares
from stockcast.forecasting.batches import SERIES_PER_BLOCK


def test_large_fit_is_split_into_blocks_without_changing_estimates(monkeypatch):
    values = np.random.default_rng(0).poisson(5, (1000, 30)).astype(float)
    orders = np.tile([2, 1, 1], (1000, 1))
    original_derivatives = arma_least_squares._derivatives
    block_sizes = []
    subset_fit = arma_least_squares.fit_arma(values[390:410], orders[:20])

    def derivatives_spy(params, *args):
        block_sizes.append(len(params))
        return original_derivatives(params, *args)

    monkeypatch.setattr(arma_least_squares, "_derivatives", derivatives_spy)
    full_fit = arma_least_squares.fit_arma(values, orders)
    assert max(block_sizes) <= SERIES_PER_BLOCK
    for full_result, subset_result in zip(full_fit, subset_fit, strict=True):
        np.testing.assert_array_equal(full_result[390:410], subset_result)


def test_rejected_step_does_not_recompute_derivatives(monkeypatch):
    values = np.random.default_rng(0).poisson(5, (30, 60)).astype(float)
    original_derivatives = arma_least_squares._derivatives
    evaluated_params = []

    def derivatives_spy(params, *args):
        evaluated_params.extend(map(tuple, params))
        return original_derivatives(params, *args)

    monkeypatch.setattr(arma_least_squares, "_derivatives", derivatives_spy)
    _, sse = arma_least_squares.fit_arma(values, np.tile([2, 2, 1], (30, 1)))
    assert (
        np.isfinite(sse).all()
        and len(set(evaluated_params)) == len(evaluated_params) > 30
    )
