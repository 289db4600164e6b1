"""The boosted tree model predicts without keeping the full ensemble in memory."""

import numpy as np

from stockcast.forecasting import boosted_trees
from stockcast.operators.features import WARMUP_WEEKS
from tests.memory import measure_peak_megabytes


def test_trees_are_released_after_prediction():
    rng = np.random.default_rng(0)
    units = rng.poisson(5, (100, WARMUP_WEEKS + 20)).astype(float)
    inputs = units, rng.random((100, 20 * 8)), rng.random((100, 4 * 8))
    fit, peak_mb = measure_peak_megabytes(
        lambda: boosted_trees._fit_and_predict(*inputs)
    )
    assert peak_mb < 4

    features, future_features, base_score, residuals = boosted_trees._prepare_inputs(
        *inputs
    )
    ensemble = boosted_trees._TreeEnsemble(
        base_score, list(boosted_trees._boost(features, residuals))
    )
    assert len(ensemble.trees) == boosted_trees.TREES
    np.testing.assert_array_equal(fit["predictions"], ensemble.predict(future_features))
    np.testing.assert_array_equal(fit["train_mse"], (residuals**2).mean(axis=1))
