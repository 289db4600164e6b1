"""Holt-Winters smoothing with additive trend and additive seasonality (Winters, 1960).

For fixed smoothing weights, the one-step errors are linear in the initial state, so the optimal
initial state is a least-squares solution. ``holt_winters`` solves for it at each point of a grid
of weights and selects the lowest sum of squared errors (SSE). ``optimal_holt_winters`` follows
its grid search with local optimization.
"""

from functools import partial
from itertools import cycle, product

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from stockcast.forecasting.batches import fit_per_series
from stockcast.forecasting.descent import minimise

ALPHAS = (0.0, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.65, 0.8, 1.0)
BETAS = (0.0, 0.1, 0.3, 0.5)
GAMMAS = (0.0, 0.1, 0.3, 0.5)

_PARAMETER_FIELDS = {
    "alpha": "double",
    "beta": "double",
    "gamma": "double",
    "level0": "double",
    "trend0": "double",
    "season0": "array<double>",
    "sse": "double",
}
# The fitted parameters and final state. ``season`` starts with the next week's seasonal component.
OPTIMAL_FIT_FIELDS = {
    **_PARAMETER_FIELDS,
    "level": "double",
    "trend": "double",
    "season": "array<double>",
}

# Number of grid points for alpha, beta and gamma in the optimal fit.
_FINE_GRID = (17, 6, 6)
_WEIGHTS_PER_PASS = 128
# Limits memory use: each pass allocates an error array of shape (weights, series, weeks).
_SERIES_PER_PASS = 50


def holt_winters(units: Column, steps: int, period: int) -> Column:
    """Fit the weights and initial state, then predict ``steps`` weeks. Needs two full seasons."""
    solver = partial(_fit, steps=steps, period=period)
    result_fields = {**_PARAMETER_FIELDS, "predictions": "array<double>"}
    return fit_per_series(solver, result_fields, units, min_length=2 * period)


def optimal_holt_winters(units: Column, period: int) -> Column:
    """Fit the weights by least squares, subject to ``beta <= alpha`` and ``gamma <= 1 - alpha``."""
    solver = partial(_fit_optimum, period=period)
    return fit_per_series(solver, OPTIMAL_FIT_FIELDS, units, min_length=2 * period)


def predict_from_state(state: Column, steps: int) -> Column:
    """Predict from a struct of final ``level``, ``trend`` and ``season``; null if it is missing."""
    level, trend, season = (state[name] for name in ("level", "trend", "season"))
    predictions = [
        level + (n + 1) * trend + season[n % F.size(season)] for n in range(steps)
    ]
    return F.when(F.isnotnull(season), F.array(*predictions))


def _fit(units: np.ndarray, steps: int, period: int) -> dict[str, np.ndarray]:
    # Level and seasonal updates together must not exceed the error; beta has no effect at alpha 0.
    grid = np.array(
        [
            (a, b, g)
            for a, b, g in product(ALPHAS, BETAS, GAMMAS)
            if a + g <= 1 and (a or not b)
        ]
    )
    fit = _fit_initial_state(
        units, grid[_grid_errors(units, grid, period).argmin(axis=0)], period
    )
    offsets = np.arange(steps)
    trend_line = fit["level"][:, None] + (offsets + 1) * fit["trend"][:, None]
    return {**fit, "predictions": trend_line + fit["season"][:, offsets % period]}


def _fit_optimum(units: np.ndarray, period: int) -> dict[str, np.ndarray]:
    def to_weights(angles: np.ndarray) -> np.ndarray:
        alpha, beta_share, gamma_share = np.sin(angles.T) ** 2
        return np.stack([alpha, alpha * beta_share, (1 - alpha) * gamma_share], axis=1)

    def loss(rows: np.ndarray, angles: np.ndarray) -> np.ndarray:
        return np.log(
            _fit_initial_state(units[rows], to_weights(angles), period)["sse"] + 1e-9
        )

    grid = np.array(
        list(product(*(np.linspace(0, np.pi / 2, size) for size in _FINE_GRID)))
    )
    batches = np.array_split(to_weights(grid), len(grid) // _WEIGHTS_PER_PASS)
    grid_best = grid[
        np.vstack([_grid_errors(units, batch, period) for batch in batches]).argmin(
            axis=0
        )
    ]
    # The gradient is zero at the bounds, so start the optimizer slightly inside them.
    refined, _ = minimise(loss, grid_best.clip(0.05, np.pi / 2 - 0.05))
    rows = np.arange(len(units))
    is_improved = loss(rows, refined) < loss(rows, grid_best)
    return _fit_initial_state(
        units, to_weights(np.where(is_improved[:, None], refined, grid_best)), period
    )


def _initial_state_basis(period: int) -> np.ndarray:
    """Return a basis for the initial states whose seasonal components sum to zero."""
    basis = np.eye(period + 1, period + 2)
    basis[2:, -1] = -1
    return basis


def _grid_errors(units: np.ndarray, grid: np.ndarray, period: int) -> np.ndarray:
    """Return the SSE for each grid point and series, using the optimal initial state."""
    response, _ = _smooth(
        np.zeros(units.shape[1]), grid[:, None], _initial_state_basis(period)
    )
    q = np.linalg.qr(response.mT).Q[:, None]
    sse = np.empty((len(grid), len(units)))
    for offset in range(0, len(units), _SERIES_PER_PASS):
        batch = slice(offset, offset + _SERIES_PER_PASS)
        errors, _ = _smooth(units[batch], grid[:, None], np.zeros(period + 2))
        projection = errors[:, :, None] @ q
        errors *= errors
        sse[:, batch] = errors.sum(axis=2) - (projection**2).sum(axis=(2, 3))
    return sse


def _fit_initial_state(
    units: np.ndarray, weights: np.ndarray, period: int
) -> dict[str, np.ndarray]:
    """Solve for each series' optimal initial state given its weights, then smooth the series."""
    num_weeks = units.shape[1]
    basis = _initial_state_basis(period)
    response, _ = _smooth(np.zeros(num_weeks), weights[:, None], basis)
    q, r = np.linalg.qr(response.mT)
    errors, _ = _smooth(units, weights, np.zeros(period + 2))
    initial_state = (np.linalg.solve(r, -(errors[:, None] @ q).mT).mT @ basis)[:, 0]
    errors, final_state = _smooth(units, weights, initial_state)
    return {
        **dict(zip(("alpha", "beta", "gamma"), weights.T, strict=True)),
        "level0": initial_state[:, 0],
        "trend0": initial_state[:, 1],
        "season0": initial_state[:, 2:],
        "sse": (errors**2).sum(axis=1),
        "level": final_state[:, 0],
        "trend": final_state[:, 1],
        "season": np.roll(final_state[:, 2:], -num_weeks, axis=1),
    }


def _smooth(
    units: np.ndarray, weights: np.ndarray, initial_state: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the one-step errors and the final state. Leading axes of the arguments broadcast.

    The state vector holds the level, the trend and the seasonal components, in that order.
    """
    alpha, beta, gamma = np.moveaxis(weights, -1, 0)
    shape = np.broadcast_shapes(units.shape[:-1], alpha.shape, initial_state.shape[:-1])
    # Move the last axis to the front so each step updates contiguous memory in place.
    errors, state, gains = (
        np.moveaxis(np.broadcast_to(arr, (*shape, arr.shape[-1])), -1, 0).astype(
            float, order="C"
        )
        for arr in (
            units,
            initial_state,
            np.stack([alpha, alpha * beta, gamma], axis=-1),
        )
    )
    (level, trend, *season), gains, delta = state, list(gains), np.empty(shape)
    for error, seasonal in zip(errors, cycle(season)):
        for component in (level, trend, seasonal):
            error -= component
        level += trend
        for component, gain in zip((level, trend, seasonal), gains, strict=True):
            component += np.multiply(gain, error, delta)
    return np.moveaxis(errors, 0, -1).copy(), np.moveaxis(state, 0, -1)
