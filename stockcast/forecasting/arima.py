"""Non-seasonal ARIMA with automatic order selection (Hyndman and Khandakar, 2008).

Spark tests each series for level stationarity to decide whether to difference it. The solver
then searches the ARMA orders stepwise by AIC, fitting each by conditional least squares.
"""

from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from stockcast.forecasting.arma_least_squares import (
    MAX_ORDER,
    Progress,
    advance,
    one_step_errors,
    split,
)
from stockcast.forecasting.batches import SERIES_PER_SEARCH, fit_per_series
from stockcast.functions.series import array_mean, let, running_totals, sum_of_squares

KPSS_CRITICAL_VALUE = 0.463  # At the 5% significance level.

# The slowest fits, up to this fraction, are paused and resumed with the next batch of candidates.
_STRAGGLER_SHARE = 0.2
_RESULT_FIELDS = {
    "p": "int",
    "d": "int",
    "q": "int",
    "intercept": "double",
    "ar": "array<double>",
    "ma": "array<double>",
    "last_errors": "array<double>",
    "error_variance": "double",
    "predictions": "array<double>",
}


def kpss_lags(units: Column) -> Column:
    """Return the number of lags used in the KPSS long-run variance estimate."""
    return F.floor(4 * F.pow(F.size(units) / 100, 0.25)).cast("int")


def kpss_statistic(units: Column) -> Column:
    """Return the KPSS level-stationarity statistic (Kwiatkowski et al., 1992); null if constant."""

    def compute_statistic(cumsum: Column) -> Column:
        # Bartlett-weighting the autocovariances is equivalent to squaring rolling sums of the same
        # width. A rolling sum is a difference of cumulative sums, which are 0 outside the series.
        width = kpss_lags(units) + 1
        lagged = F.concat(F.array_repeat(F.lit(0.0), width), cumsum)
        rolling = F.zip_with(
            cumsum, lagged, lambda curr, prev: F.coalesce(curr, F.lit(0.0)) - prev
        )
        return F.try_divide(
            sum_of_squares(cumsum) * width, F.size(units) * sum_of_squares(rolling)
        )

    means = F.array_repeat(array_mean(units), F.array_size(units))
    deviations = F.zip_with(units, means, lambda value, mean: value - mean)
    is_nonconstant = F.array_min(units) < F.array_max(units)
    return F.when(is_nonconstant, let(running_totals(deviations), compute_statistic))


def differencing_order(statistic: Column) -> Column:
    """Return 1 if the KPSS statistic rejects level stationarity, otherwise 0."""
    return F.when(statistic > KPSS_CRITICAL_VALUE, 1).otherwise(0)


def arima(units: Column, steps: int) -> Column:
    """Select and fit an ARIMA model for each series and forecast ``steps`` weeks.

    ``ar``, ``ma`` and ``last_errors`` are ordered with the most recent lag first.
    """
    diff_order = differencing_order(kpss_statistic(units))
    solver = partial(_fit, steps=steps)
    return fit_per_series(
        solver,
        _RESULT_FIELDS,
        units,
        diff_order,
        min_length=2 * MAX_ORDER + 2,
        block_size=SERIES_PER_SEARCH,
    )


def predict(
    units: np.ndarray, d: int, models: np.ndarray, errors: np.ndarray, steps: int
) -> np.ndarray:
    """Forecast each series from its model and one-step errors, assuming future errors are 0."""
    ar, ma, mean = split(models)
    deviations = np.diff(units, d) - mean
    predictions = []
    recent_values, recent_errors = (
        x[:, : -MAX_ORDER - 1 : -1] for x in (deviations, errors)
    )
    for _ in range(steps):
        expected = (ar * recent_values + ma * recent_errors).sum(axis=1, keepdims=True)
        predictions.append(mean + expected)
        recent_values = np.hstack([expected, recent_values[:, :-1]])
        recent_errors = np.hstack([np.zeros_like(expected), recent_errors[:, :-1]])
    forecast = np.hstack(predictions)
    return units[:, -1:] + forecast.cumsum(axis=1) if d else forecast


def _fit(units: np.ndarray, d: int, steps: int) -> dict[str, object]:
    values = np.diff(units, d)
    orders, model = _search_orders(values)
    (ar, ma, mean), (p, q, _) = split(model), orders.T
    errors = one_step_errors(values, model)
    return {
        "p": p,
        "d": np.full(len(units), d),
        "q": q,
        "intercept": mean[:, 0] * (1 - ar.sum(axis=1)),
        "ar": [row[:order] for row, order in zip(ar, p, strict=True)],
        "ma": [row[:order] for row, order in zip(ma, q, strict=True)],
        "last_errors": [
            row[:order] for row, order in zip(errors[:, ::-1], q, strict=True)
        ],
        "error_variance": (errors**2).mean(axis=1),
        "predictions": predict(units, d, model, errors, steps),
    }


def _search_orders(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Search (p, q, has mean) stepwise for each series until no neighbour lowers the AIC."""
    n_series, n_weeks = values.shape
    orders = np.array(list(product(range(MAX_ORDER + 1), range(MAX_ORDER + 1), (0, 1))))
    distance = np.abs(orders[:, None] - orders)
    neighbours = distance[..., :2].max(axis=2) + distance[..., 2] == 1
    initial_orders = [[0, 0, 0], [0, 0, 1], [1, 0, 1], [0, 1, 1], [2, 2, 1]]
    # Floor the SSE so that extra parameters are not rewarded for fitting rounding noise.
    sse_floor = 1e-20 * (values**2).sum(axis=1) + np.finfo(float).tiny

    aic = np.full((n_series, len(orders)), np.inf)
    models = np.zeros((*aic.shape, 2 * MAX_ORDER + 1))
    unvisited = np.ones(aic.shape, bool)
    progress = Progress.none(*aic.shape)
    pending = unvisited & [order in initial_orders for order in orders.tolist()]
    while pending.any():
        row, candidate = np.nonzero(pending)
        state = Progress(*(field[pending] for field in progress))
        stragglers = int(_STRAGGLER_SHARE * len(row))
        models[pending], sse = advance(
            values[row], orders[candidate], state, stragglers
        )
        for field, updated in zip(progress, state, strict=True):
            field[pending] = updated
        penalty = 2 * orders[candidate].sum(axis=1)
        aic[pending] = n_weeks * np.log(np.maximum(sse, sse_floor[row])) + penalty
        unvisited &= ~pending
        # A series takes its next search step only after all its current candidates have finished.
        paused = progress.steps > 0
        next_candidates = unvisited & neighbours[aic.argmin(axis=1)]
        pending = np.where(paused.any(axis=1, keepdims=True), paused, next_candidates)
    best = aic.argmin(axis=1)
    return orders[best], models[np.arange(n_series), best]
