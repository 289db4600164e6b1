"""Conditional least squares estimation of ARMA coefficients, vectorised over a block of series.

The optimizer starts from the regression estimate of Hannan and Rissanen (1982) and takes damped
Newton steps until the gradient vanishes. The AR and MA filters are parameterised by angles whose
sines are their partial autocorrelations. Every iterate is therefore stationary and invertible,
and an optimum on the boundary of that region has zero gradient, just like an interior one.

Each row of ``models`` holds three AR coefficients, three MA coefficients and the mean. Each row of
``points`` holds the corresponding angles and the mean.
"""

import math
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import as_strided

from stockcast.forecasting.batches import split_into_chunks

MAX_ORDER = 3
# Maximum modulus of the inverse roots, which keeps them inside the unit circle.
MAX_ROOT = 0.99

# A fit that has not converged after this many iterations is treated as failed.
STEP_LIMIT = 300
# A fit has converged once no component of its log-SSE gradient exceeds this in magnitude.
GRADIENT_TOLERANCE = 1e-6

_AR = slice(MAX_ORDER)
_MA = slice(MAX_ORDER, 2 * MAX_ORDER)
_LAGS = np.arange(MAX_ORDER)
_SHRINK_FACTORS = MAX_ROOT ** (_LAGS + 1)
_LONG_AR_ORDER = 8
# The gradient vanishes on the boundary, so the optimizer must start in the interior.
_INITIAL_STABILITY_BOUND = 0.9
_INITIAL_DAMPING = 0.03


class Progress(NamedTuple):
    """Optimizer state for resuming paused fits. Zero ``steps`` means not started or finished."""

    points: np.ndarray
    damping: np.ndarray
    steps: np.ndarray

    @classmethod
    def none(cls, *shape: int) -> "Progress":
        """Create an empty state for fits that have not started."""
        return cls(
            np.zeros((*shape, 2 * MAX_ORDER + 1)), np.zeros(shape), np.zeros(shape, int)
        )


def fit_arma(values: np.ndarray, orders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit each series using its row of ``orders``: p, q and a 0/1 flag for including a mean.

    Returns the models and their sums of squared errors (SSE), infinite if a fit did not converge.
    """
    return advance(values, orders, Progress.none(len(values)), stragglers=0)


def advance(
    values: np.ndarray, orders: np.ndarray, progress: Progress, stragglers: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``fit_arma``, but resume from ``progress`` and pause when at most ``stragglers`` remain.

    ``progress`` is updated in place. An iteration costs nearly as much for a few fits as for
    hundreds, so slow fits are best batched with later work. Pausing does not affect the results.
    """
    centre = values.mean(axis=1, keepdims=True) * orders[:, 2:]
    scale = np.sqrt(((values - centre) ** 2).mean(axis=1, keepdims=True))
    scaled = (values - centre) / np.where(scale > 0, scale, 1)
    free = np.hstack(
        [_LAGS < orders[:, :1], _LAGS < orders[:, 1:2], orders[:, 2:] == 1]
    )
    for rows in filter(len, split_into_chunks(np.flatnonzero(progress.steps == 0))):
        progress.points[rows] = _initial_params(scaled[rows], free[rows])
        progress.damping[rows] = _INITIAL_DAMPING
    sse = _minimize_sse(scaled, free, progress, stragglers)
    ar, ma, mean = _to_coefficients(progress.points)
    return np.hstack([ar, ma, centre + scale * mean]), sse * scale[:, 0] ** 2


def split(models: np.ndarray) -> list[np.ndarray]:
    """Split ``models`` into AR coefficients, MA coefficients and the mean."""
    return np.split(models, [MAX_ORDER, 2 * MAX_ORDER], axis=1)


def one_step_errors(values: np.ndarray, models: np.ndarray) -> np.ndarray:
    """Return the one-step-ahead errors, assuming pre-sample values equal the mean."""
    ar, ma, mean = split(models)
    return apply_inverse_ma_filter(apply_ar_filter(values - mean, ar), ma)


def apply_ar_filter(values: np.ndarray, ar: np.ndarray) -> np.ndarray:
    """Subtract the AR contribution of the lagged values from each value."""
    residuals = values.copy()
    for lag in range(1, MAX_ORDER + 1):
        if (coef := ar[:, lag - 1 : lag]).any():
            residuals[:, lag:] -= coef * values[:, :-lag]
    return residuals


def apply_inverse_ma_filter(values: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Recover the errors by recursively subtracting the MA contribution of the lagged errors."""
    by_week = np.moveaxis(values, -1, 0).copy()
    weeks = list(by_week.reshape(len(by_week), -1))
    n_repeats = math.prod(values.shape[:-2])
    lag_coefs = [
        (lag, c) for lag, c in enumerate(np.tile(ma.T, n_repeats).copy(), 1) if c.any()
    ]
    buffer = np.empty_like(weeks[0])
    for week, error in enumerate(weeks):
        for lag, coef in lag_coefs:
            if lag <= week:
                error -= np.multiply(coef, weeks[week - lag], buffer)
    return np.moveaxis(by_week, 0, -1).copy()


def stable_filter(angles: np.ndarray, max_root: float = MAX_ROOT) -> np.ndarray:
    """Convert the partial autocorrelations ``sin(angles)`` to stable filter coefficients."""
    coefs = np.zeros((len(angles), MAX_ORDER))
    for lag, pacf in enumerate(np.sin(angles).T):
        coefs[:, :lag] -= pacf[:, None] * coefs[:, :lag][:, ::-1]
        coefs[:, lag] = pacf
    return coefs * max_root ** (_LAGS + 1)


def _initial_angles(coefs: np.ndarray) -> np.ndarray:
    """Return the angles of a filter close to ``coefs`` and well inside the stable region."""
    pacf = []
    while coefs.shape[1]:
        rest = coefs[:, :-1]
        last = coefs[:, -1:].clip(-_INITIAL_STABILITY_BOUND, _INITIAL_STABILITY_BOUND)
        coefs = (rest + last * rest[:, ::-1]) / (1 - last**2)
        pacf.insert(0, last)
    return np.arcsin(np.hstack(pacf))


def _initial_params(values: np.ndarray, free: np.ndarray) -> np.ndarray:
    """Estimate starting parameters by regressing on lagged values and long-AR residuals."""
    long_ar_lags = _lag_matrix(
        values, max(min(_LONG_AR_ORDER, values.shape[1] // 4), 1)
    )
    residuals = (
        values
        - (_solve_least_squares(long_ar_lags, values)[:, None] @ long_ar_lags)[:, 0]
    )
    lagged = np.concatenate(
        [_lag_matrix(values, MAX_ORDER), _lag_matrix(residuals, MAX_ORDER)], axis=1
    )
    coefs = _solve_least_squares(lagged * free[:, :-1, None], values)
    angles = [_initial_angles(coefs[:, _AR]), _initial_angles(-coefs[:, _MA])]
    return np.hstack([*angles, np.zeros((len(values), 1))])


def _minimize_sse(
    values: np.ndarray, free: np.ndarray, progress: Progress, stragglers: int
) -> np.ndarray:
    """Run damped Newton iterations, updating ``progress`` in place, and return each fit's SSE."""
    points, damping, steps = progress
    filtered, errors = _errors(values, points)
    sse = (errors**2).sum(axis=1)
    active = np.flatnonzero(free[:, :-1].any(axis=1) & (sse > 0))
    # A rejected step leaves the parameters unchanged, so their derivatives are cached and reused.
    (gradients, eigvals), eigvecs = np.zeros((2, *free.shape)), np.zeros(
        (*free.shape, free.shape[1])
    )
    updated = active
    while True:
        for rows in filter(len, split_into_chunks(updated)):
            gradient, hessian = _derivatives(
                points[rows], filtered[rows], errors[rows], free[rows]
            )
            gradients[rows], unconverged = gradient, _exceeds_tolerance(gradient)
            eigvals[rows[unconverged]], eigvecs[rows[unconverged]] = np.linalg.eigh(
                hessian[unconverged]
            )
        active = active[_exceeds_tolerance(gradients[active])]
        if not active.size:
            break
        # Use absolute eigenvalues so that the step moves away from saddle points.
        basis = eigvecs[active]
        damped_eigvals = np.abs(eigvals[active]) + damping[active, None]
        eigen_step = (gradients[active, None] @ basis) / damped_eigvals[:, None]
        trial = points[active] - (eigen_step @ basis.mT)[:, 0] * free[active]
        trial_state = [trial, *_errors(values[active], trial)]
        trial_state.append((trial_state[-1] ** 2).sum(axis=1))
        is_accepted = trial_state[-1] <= sse[active] * (1 + 1e-13)
        updated = active[is_accepted]
        for current, proposed in zip(
            (points, filtered, errors, sse), trial_state, strict=True
        ):
            current[updated] = proposed[is_accepted]
        damping[active] = np.where(
            is_accepted, damping[active] / 4, damping[active] * 5 + 1e-3
        )
        steps[active] += 1
        active, updated = (rows[steps[rows] < STEP_LIMIT] for rows in (active, updated))
        if active.size <= stragglers:
            break
    sse[steps >= STEP_LIMIT] = np.inf
    steps[np.delete(np.arange(len(steps)), active)] = 0
    return sse


def _exceeds_tolerance(gradients: np.ndarray) -> np.ndarray:
    return np.abs(gradients).max(axis=1) > GRADIENT_TOLERANCE


def _to_coefficients(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return stable_filter(points[:, _AR]), -stable_filter(points[:, _MA]), points[:, -1:]


def _errors(values: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the inverse-MA-filtered series and the errors after also applying the AR filter."""
    ar, ma, mean = _to_coefficients(points)
    filtered = apply_inverse_ma_filter(values - mean, ma)
    return filtered, apply_ar_filter(filtered, ar)


def _derivatives(
    points: np.ndarray, filtered: np.ndarray, errors: np.ndarray, free: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and Hessian of SSE / 2 at each point, divided by the SSE."""
    ar, ma, _ = _to_coefficients(points)
    filtered_errors, filtered_ones, adjoint = apply_inverse_ma_filter(
        np.stack([errors, np.ones_like(errors), errors[:, ::-1]]), ma
    )
    mean_sensitivity = apply_ar_filter(filtered_ones, ar)
    adjoint = adjoint[:, ::-1]
    neg_jacobian = np.hstack(
        [
            _lag_matrix(filtered, MAX_ORDER),
            _lag_matrix(filtered_errors, MAX_ORDER),
            mean_sensitivity[:, None],
        ]
    )
    gradient = -np.vecdot(neg_jacobian, errors[:, None])

    # Adjoint method: filtering the errors backwards replaces a forward pass per second derivative.
    lag_sums = _LAGS[:, None] + _LAGS + 1
    second_order = np.zeros((*free.shape, free.shape[1]))
    for rows, source in ((_AR, filtered), (_MA, filtered_errors)):
        second_order[:, rows, _MA] = np.vecdot(
            _lag_matrix(source, 2 * MAX_ORDER), adjoint[:, None]
        )[:, lag_sums]
    second_order[:, _AR, -1] = np.vecdot(
        _lag_matrix(filtered_ones, MAX_ORDER), errors[:, None]
    )
    second_order[:, _MA, -1] = np.vecdot(
        _lag_matrix(mean_sensitivity, MAX_ORDER), adjoint[:, None]
    )
    hessian = neg_jacobian @ neg_jacobian.mT + second_order + second_order.mT

    coef_jacobian, second_order = np.zeros((2, *hessian.shape))
    coef_jacobian[:, -1, -1] = 1
    for block, sign in ((_AR, 1), (_MA, -1)):
        block_jacobian, second_order[:, block, block] = _filter_derivatives(
            points[:, block], sign * gradient[:, block]
        )
        coef_jacobian[:, block, block] = sign * block_jacobian
    weight = free / np.vecdot(errors, errors)[:, None]
    hessian = (
        (coef_jacobian.mT @ hessian @ coef_jacobian + second_order)
        * weight[:, None]
        * free[..., None]
    )
    return (gradient[:, None] @ coef_jacobian)[:, 0] * weight, hessian


def _filter_derivatives(
    angles: np.ndarray, gradient: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Jacobian of ``stable_filter`` and the ``gradient``-weighted sum of its Hessians.

    With partial autocorrelations a, b and c, the coefficients are a - ab - bc, b - ac + abc and c.
    """
    (a, b, c), cosines, zero = np.sin(angles).T, np.cos(angles), np.zeros(len(angles))
    rows = [
        [1 - b, -a - c, -b],
        [(b - 1) * c, 1 + a * c, (b - 1) * a],
        [zero, zero, zero + 1],
    ]
    pacf_jacobian = np.moveaxis(np.array(rows), 2, 0) * _SHRINK_FACTORS[:, None]
    grad1, grad2, _ = (gradient * _SHRINK_FACTORS).T
    ab = grad2 * c - grad1
    ac = grad2 * (b - 1)
    bc = grad2 * a - grad1
    mixed_partials = np.moveaxis(
        np.array([[zero, ab, ac], [ab, zero, bc], [ac, bc, zero]]), 2, 0
    )
    hessian = mixed_partials * cosines[:, None] * cosines[..., None]
    hessian[:, _LAGS, _LAGS] = -np.sin(angles) * (
        gradient[..., None] * pacf_jacobian
    ).sum(axis=1)
    return pacf_jacobian * cosines[:, None], hessian


def _lag_matrix(values: np.ndarray, count: int) -> np.ndarray:
    """Return lags 1 to ``count`` of each series, zero-padded at the start."""
    padded = np.hstack([np.zeros((len(values), count)), values[:, :-1]])
    (series_stride, week_stride), (n_series, n_weeks) = padded.strides, values.shape
    return as_strided(
        padded, (n_series, count, n_weeks), (series_stride, week_stride, week_stride)
    )[:, ::-1]


def _solve_least_squares(regressors: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return least-squares weights. A small ridge penalty gives all-zero regressors weight 0."""
    gram = regressors @ regressors.mT + 1e-6 * np.eye(regressors.shape[1])
    return np.linalg.solve(gram, regressors @ values[..., None])[..., 0]
