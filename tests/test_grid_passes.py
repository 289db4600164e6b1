"""Tests that the Holt-Winters grid search processes series in small chunks."""

import numpy as np

from stockcast.forecasting import holt_winters
from tests.memory import measure_peak_megabytes


def test_chunked_grid_search_limits_memory_without_changing_fits():
    units = np.random.default_rng(0).poisson(5, (390, 79)).astype(float)
    full_fit, peak_mb = measure_peak_megabytes(lambda: holt_winters._fit(units, 4, 13))
    assert peak_mb < 30
    for name, subset_values in holt_winters._fit(units[340:], 4, 13).items():
        np.testing.assert_array_equal(full_fit[name][340:], subset_values)
