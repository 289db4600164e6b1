"""Trees fitted in a vectorized block match a per-product exhaustive split search."""

import numpy as np
import pytest
from pytest import approx

from stockcast.forecasting import boosted_trees
from stockcast.operators.features import WARMUP_WEEKS
from tests import plain_models


@pytest.mark.parametrize("weeks", [1, 2, 40, 140])
def test_block_fit_matches_exhaustive_search_for_any_series_length(monkeypatch, weeks):
    monkeypatch.setattr(boosted_trees, "TREES", 5)
    rng = np.random.default_rng(weeks)
    units = rng.gamma(2, 9, (3, WARMUP_WEEKS + weeks)) * [[1], [0], [50]]
    features = rng.poisson(4, (3, weeks, 4))
    future_features = rng.uniform(0, 9, (3, 6, 4))
    fit = boosted_trees._fit_and_predict(
        units, features.reshape(3, -1), future_features.reshape(3, -1)
    )
    for product_idx, predictions in enumerate(fit["predictions"]):
        model = plain_models.fit_boosted_trees(
            features[product_idx], units[product_idx, WARMUP_WEEKS:]
        )
        assert predictions == approx([*map(model, future_features[product_idx])])
