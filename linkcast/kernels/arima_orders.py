"""Fit, score and forecast ARIMA(p,d,q) models with a constant, for ``d`` of 0 or 1.

Coefficients minimize the conditional sum of squares (CSS) by damped Gauss-Newton iteration, until
no further reduction is predicted. The optimizer works on partial autocorrelations, whose bounds
keep a model stationary and invertible (Jones, 1980). Every order is scored on the same observations
(all but the first), so AICc (Hurvich and Tsai, 1989) is also comparable across ``d``. The last axis
of an array indexes series, unless it is documented as having one row per series.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from linkcast.kernels.batches import (
    list_lengths,
    map_blocks,
    size_class,
    to_lists,
    to_matrix,
    to_structs,
)

# A fit has converged when a full step's predicted reduction is below this fraction of its CSS.
# The value is small enough to avoid stopping at a saddle point.
TOLERANCE = 1e-10

_MAX_PARTIAL_AUTOCORRELATION = 0.999
_LEAST_DAMPING, _MOST_DAMPING = 1e-7, 1e9
# Guards against very slow convergence. A fit that hits this limit is reported as not converged.
_MAX_ITERATIONS = 5000
# Maximum number of series updated per iteration, and maximum number of series per block.
_BUSY_SERIES, _BLOCK_SERIES = 512, 8192
# Up to this many rows per MA term, a scalar loop is faster than one NumPy call per time step.
_SCALAR_ROW_THRESHOLD = 9
_VECTOR = pa.list_(pa.float64())
FIT_TYPE = pa.struct(
    {
        "aicc": pa.float64(),
        "converged": pa.bool_(),
        "intercept": pa.float64(),
        "ar": _VECTOR,
        "ma": _VECTOR,
        "forecasts": _VECTOR,
    }
)


def fit_orders(
    values: pa.Array,
    orders: Sequence[tuple[int, int, int]],
    min_lengths: Sequence[int],
    horizon: int,
) -> pa.Array:
    """Return one fit per order for each series; null if it is below that order's minimum length."""
    lengths = list_lengths(values)
    rows = np.arange(len(values))
    fits = [
        fit_series(
            values.take(pa.array(rows, mask=lengths < min_length)),
            *(pa.repeat(component, len(rows)) for component in order),
            horizon,
        )
        for order, min_length in zip(orders, min_lengths, strict=True)
    ]
    fit_indices = (rows[:, None] + len(rows) * np.arange(len(orders))).ravel()
    offsets = pa.array(len(orders) * np.arange(len(rows) + 1), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.concat_arrays(fits).take(fit_indices))


def fit_series(
    values: pa.Array,
    p: pa.Array,
    d: pa.Array,
    q: pa.Array,
    horizon: int,
    tolerance: float = TOLERANCE,
) -> pa.Array:
    """Fit each series with its own (p, d, q) order and forecast ``horizon`` steps ahead."""
    lengths = list_lengths(values)

    def fit_block(rows: np.ndarray, p: int, d: int, q: int, _: int) -> pa.Array:
        y = np.ascontiguousarray(to_matrix(values.take(rows)).T)
        n = lengths[rows]
        t = np.arange(len(y))[:, None]
        valid_mask = (t >= d) & (t < n)
        loss_mask = (t >= 1) & (t < n)
        w = np.diff(y, axis=0, prepend=0.0) if d else y
        mean = w[d] + ((w - w[d]) * valid_mask).sum(axis=0) / (n - d)
        deviations = (w - mean) * valid_mask
        scale = np.maximum(np.abs(deviations).max(axis=0), np.finfo(float).tiny)
        z = deviations / scale

        coefficients, residuals, converged = _fit_least_squares(
            z, loss_mask, p, q, tolerance
        )
        offset, ar, ma = np.split(coefficients, [1, 1 + p])
        forecasts = mean + scale * _forecast(coefficients, z, residuals, n, p, horizon)
        if d:
            forecasts = y[n - 1, np.arange(len(n))] + np.cumsum(forecasts, axis=0)

        # Floor the variance at rounding-error level so exact fits tie and AICc picks the simplest.
        min_variance = (1e-9 * np.maximum(np.abs(y).max(axis=0), 1.0)) ** 2
        variance = np.maximum(
            scale**2 * (residuals**2).sum(axis=0) / (n - 1), min_variance
        )
        n_params = p + q + 2
        return to_structs(
            FIT_TYPE,
            aicc=(n - 1) * (np.log(variance) + 2 * n_params / (n - n_params - 2)),
            converged=converged,
            intercept=scale * offset[0] + mean * (1 - ar.sum(axis=0)),
            ar=to_lists(ar.T),
            ma=to_lists(ma.T),
            forecasts=to_lists(forecasts.T),
        )

    group_keys = p.to_numpy(), d.to_numpy(), q.to_numpy(), size_class(lengths)
    has_min_length = lengths > group_keys[0] + group_keys[2] + 4
    return map_blocks(fit_block, has_min_length, group_keys, FIT_TYPE, _BLOCK_SERIES)


def _fit_least_squares(
    z: np.ndarray, loss_mask: np.ndarray, p: int, q: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stacked (constant, AR, MA) coefficients, residuals and convergence flags.

    Series are optimized independently, and a queued series replaces each one that finishes. This
    keeps NumPy calls batched even when a few series need hundreds of iterations.
    """
    n_params, n_series = 1 + p + q, z.shape[1]
    bounds = np.r_[np.inf, np.full(p + q, _MAX_PARTIAL_AUTOCORRELATION)]
    perturbations = np.eye(n_params, n_params + 1)
    # Use one row per series so that selecting the active ones is cheap.
    z = np.ascontiguousarray(z.T)
    loss_mask = np.ascontiguousarray(loss_mask.T, float)
    partials = np.zeros((n_params, n_series))
    residuals = z * loss_mask
    damping = np.full(n_series, 1e-3)
    pending = np.arange(n_series)
    n_iter = np.zeros(n_series, int)
    converged = np.zeros(n_series, bool)

    while len(pending):
        active = pending[:_BUSY_SERIES]
        queued = pending[_BUSY_SERIES:]
        current = partials[:, active]
        errors = residuals[active]
        values = z[active]
        mask = loss_mask[active]
        # Coefficients are linear in each partial, so a unit finite difference is the exact derivative.
        perturbed = _partials_to_coefficients(
            current[:, None] + perturbations[..., None], p
        )
        coef_jacobian = perturbed[:, :-1] - perturbed[:, -1:]
        ma = perturbed[1 + p :, -1]
        jacobian = np.ascontiguousarray(coef_jacobian.T) @ _compute_jacobian(
            values, errors, mask, p, ma
        )
        neg_gradient = np.einsum("bit,bt->bi", jacobian, errors)

        is_free = (np.abs(current.T) < bounds) | (current.T * neg_gradient < 0)
        hessian = jacobian @ jacobian.mT * is_free[:, None] * is_free[..., None]
        neg_gradient *= is_free
        full_step, damped_step = _solve_steps(hessian, neg_gradient, damping[active])
        trial = (current.T + damped_step).clip(-bounds, bounds).T

        delta = (trial - current).T
        trial_errors = _compute_residuals(
            values, mask, _partials_to_coefficients(trial, p), p
        )
        css = (errors**2).sum(axis=1)
        gain = css - (trial_errors**2).sum(axis=1)
        predicted_gain = (
            delta * (2 * neg_gradient - np.einsum("bij,bj->bi", hessian, delta))
        ).sum(axis=1)
        improved = gain > 0
        partials[:, active[improved]] = trial[:, improved]
        residuals[active[improved]] = trial_errors[improved]
        factor = np.where(
            gain < predicted_gain / 4,
            3,
            np.where(gain > predicted_gain * 3 / 4, 0.3, 1),
        )
        damping[active] = np.maximum(
            damping[active] * np.where(improved, factor, 8), _LEAST_DAMPING
        )

        can_improve = (full_step * neg_gradient).sum(axis=1) > tolerance * css + 1e-24
        should_continue = can_improve & (damping[active] < _MOST_DAMPING)
        n_iter[active] += 1
        converged[active] = ~should_continue
        pending = np.concatenate(
            [active[should_continue & (n_iter[active] < _MAX_ITERATIONS)], queued]
        )
    return _partials_to_coefficients(partials, p), residuals.T.copy(), converged


def _solve_steps(
    hessian: np.ndarray, neg_gradient: np.ndarray, damping: np.ndarray
) -> np.ndarray:
    """Solve for the full and damped Gauss-Newton steps, each with one row per series."""
    systems = np.array([hessian, hessian])
    index = np.arange(neg_gradient.shape[1])
    diagonal = hessian[:, index, index]
    systems[0][:, index, index] = diagonal + _LEAST_DAMPING * (diagonal + 1e-6)
    systems[1][:, index, index] = diagonal + damping[:, None] * (diagonal + 1e-6)
    return np.linalg.solve(systems, neg_gradient[..., None])[..., 0]


def _partials_to_coefficients(partials: np.ndarray, p: int) -> np.ndarray:
    """Convert the constant and partial autocorrelations to coefficients via Durbin-Levinson."""
    coefficients = partials.copy()
    for weights, sign in ((coefficients[1 : 1 + p], -1), (coefficients[1 + p :], 1)):
        for order in range(1, len(weights)):
            weights[:order] += sign * weights[order] * weights[order - 1 :: -1]
    return coefficients


def _compute_jacobian(
    z: np.ndarray, errors: np.ndarray, loss_mask: np.ndarray, p: int, ma: np.ndarray
) -> np.ndarray:
    """Return the negative Jacobian of the residuals, with shape (series, coefficient, time).

    ``z``, ``errors`` and ``loss_mask`` have one row per series. The inverse MA filter commutes
    with lagging, so it is applied once per input and reused for all lags.
    """
    inputs = [
        (loss_mask, range(1)),
        (z, range(1, p + 1)),
        (errors, range(1, len(ma) + 1)),
    ]
    sources, lag_ranges = zip(
        *((source, lags) for source, lags in inputs if lags), strict=True
    )
    filtered = _invert_ma(np.array(sources), ma)
    lagged = [
        (source, lag)
        for source, lags in zip(filtered, lag_ranges, strict=True)
        for lag in lags
    ]
    n_series, length = z.shape
    jacobian = np.zeros((n_series, len(lagged), length))
    for index, (source, lag) in enumerate(lagged):
        jacobian[:, index, lag:] = source[:, : length - lag]
    jacobian *= loss_mask[:, None]
    return jacobian


def _compute_residuals(
    z: np.ndarray, loss_mask: np.ndarray, coefficients: np.ndarray, p: int
) -> np.ndarray:
    """Return one-step residuals. The result, ``z`` and ``loss_mask`` have one row per series."""
    ar_prediction = coefficients[0, :, None].repeat(z.shape[1], axis=1)
    for lag in range(1, p + 1):
        ar_prediction[:, lag:] += coefficients[lag, :, None] * z[:, :-lag]
    return (
        _invert_ma(((z - ar_prediction) * loss_mask)[None], coefficients[1 + p :])[0]
        * loss_mask
    )


def _invert_ma(x: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Solve ``e[t] + ma[0]*e[t-1] + ... = x[t]``. ``e`` and ``x`` are (input, series, time)."""
    if not len(ma):
        return x
    rows = x.reshape(-1, x.shape[-1])
    weights = np.concatenate([ma] * len(x), axis=1)
    if len(ma) <= 2 and len(rows) <= _SCALAR_ROW_THRESHOLD * len(ma):
        filtered = map(_invert_ma2_scalar, rows.tolist(), *weights.tolist())
        return np.array(list(filtered)).reshape(x.shape)
    e = rows.T.copy()
    steps = list(e)
    weights = list(np.ascontiguousarray(weights))
    for t, step in enumerate(steps):
        for lag, weight in enumerate(weights[:t], 1):
            step -= weight * steps[t - lag]
    return e.T.copy().reshape(x.shape)


def _invert_ma2_scalar(
    x: list[float], first: float, second: float = 0.0
) -> list[float]:
    e, e_lag1, e_lag2 = [], 0.0, 0.0
    for value in x:
        e_lag1, e_lag2 = value - first * e_lag1 - second * e_lag2, e_lag1
        e.append(e_lag1)
    return e


def _forecast(
    coefficients: np.ndarray,
    z: np.ndarray,
    e: np.ndarray,
    n: np.ndarray,
    p: int,
    horizon: int,
) -> np.ndarray:
    offset, ar, ma = np.split(coefficients, [1, 1 + p])
    lagged = np.take_along_axis(z, n - 1 - np.arange(p)[:, None], axis=0)
    shocks = np.take_along_axis(e, n - 1 - np.arange(len(ma))[:, None], axis=0)
    forecasts = np.empty((horizon, z.shape[1]))
    for step in range(horizon):
        ma_tail = ma[step:]
        forecasts[step] = (
            offset
            + (ar * lagged).sum(axis=0)
            + (ma_tail * shocks[: len(ma_tail)]).sum(axis=0)
        )
        lagged = np.vstack([forecasts[step], lagged])[:p]
    return forecasts
