"""Tests for the feature ranks that the boosted tree model uses to sort training rows."""

import numpy as np

from stockcast.forecasting import boosted_trees
from tests.memory import measure_peak_megabytes


def test_feature_ranking_avoids_quadratic_memory():
    features = np.random.default_rng(0).poisson(9, (2, 5, 1000)).astype(np.float32)
    features[0, 0, :4] = np.nan, np.inf, -np.inf, np.nan
    grower, peak_mb = measure_peak_megabytes(
        lambda: boosted_trees._TreeGrower(features)
    )
    expected_ranks = (features[..., None] > features[..., None, :]).sum(axis=3)
    np.testing.assert_array_equal(
        grower.rank_keys >> boosted_trees._RESIDUAL_BITS, expected_ranks
    )
    assert peak_mb < 2
