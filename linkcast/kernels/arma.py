"""Fit the ARMA(1,1) model ``y[t] = intercept + ar*y[t-1] + ma*e[t-1] + e[t]``, with ``e[1] = 0``.

The fit minimizes the conditional sum of squared ``e`` (Box and Jenkins, 1970). Once ``ma`` is
fixed the residuals are linear in the other two coefficients, so only ``ma`` is searched. The
search takes a fixed number of steps: it cannot fail to converge and needs no initial guess.
"""

from typing import NamedTuple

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
from linkcast.kernels.lag_moments import LagMoments, compute_lag_moments

MIN_OBSERVATIONS = 5
MAX_AR = 0.99
MAX_MA = 0.95

_GRID_POINTS = 77
_MAX_LOCAL_MINIMA = 3
_REFINEMENT_STEPS = 18
# Well above floating-point error, so the search does not depend on how a series was partitioned.
_MIN_IMPROVEMENT = 1e-8


class Model(NamedTuple):
    """Fitted coefficients, conditional sum of squares, and the initial state for forecasting."""

    intercept: np.ndarray
    ar: np.ndarray
    ma: np.ndarray
    css: np.ndarray
    last_value: np.ndarray
    last_residual: np.ndarray


MODEL_TYPE = pa.struct([(name, pa.float64()) for name in Model._fields])
FIT_TYPE = pa.struct([*MODEL_TYPE, ("residuals", pa.list_(pa.float64()))])


def fit_series(values: pa.Array, n_train: pa.Array) -> pa.Array:
    """Fit each series on its first ``n_train`` values; ``residuals`` covers the full series."""
    lengths = list_lengths(values)
    train_lengths = n_train.fill_null(0).to_numpy()

    def fit_block(rows: np.ndarray, train_width: int, _: int) -> pa.Array:
        y = to_matrix(values.take(rows), train_width)
        n = train_lengths[rows]
        model = fit_moments(compute_lag_moments(y[:, :train_width], n))
        residuals = _compute_residuals(y, model)
        last_idx = np.arange(len(rows)), n - 1
        css = np.cumsum(residuals**2, axis=1)[last_idx]
        model = model._replace(
            css=css, last_value=y[last_idx], last_residual=residuals[last_idx]
        )
        return to_structs(
            FIT_TYPE, **model._asdict(), residuals=to_lists(residuals, lengths[rows])
        )

    size_classes = size_class(train_lengths), size_class(lengths)
    return map_blocks(
        fit_block, train_lengths >= MIN_OBSERVATIONS, size_classes, FIT_TYPE
    )


def fit_moments(moments: LagMoments) -> Model:
    """Grid-search ``ma``, refine the lowest local minima, and return the best model."""
    grid, step = np.linspace(-MAX_MA, MAX_MA, _GRID_POINTS, retstep=True)
    by_lag = np.stack([moments.products.T, moments.head.T, moments.tail.T], axis=1)[
        :, :, None
    ]
    by_lag = np.ascontiguousarray(by_lag)

    css = _fit_given_ma(moments, by_lag, grid[:, None]).css
    padded_css = np.pad(css, ((1, 1), (0, 0)), constant_values=np.inf)
    is_local_min = (css <= padded_css[:-2]) & (css <= padded_css[2:])
    minima_idx = np.argsort(np.where(is_local_min, css, np.inf), axis=0, kind="stable")[
        :_MAX_LOCAL_MINIMA
    ]
    ma = grid[minima_idx]
    css = np.take_along_axis(css, minima_idx, axis=0)

    for _ in range(_REFINEMENT_STEPS):
        step /= 2
        trials = np.clip(np.concatenate([ma - step, ma + step]), -MAX_MA, MAX_MA)
        losses = _fit_given_ma(moments, by_lag, trials).css
        for trial, loss in zip(np.split(trials, 2), np.split(losses, 2), strict=True):
            improved = loss < css - _MIN_IMPROVEMENT * np.abs(css)
            ma = np.where(improved, trial, ma)
            css = np.where(improved, loss, css)

    best_ma = np.take_along_axis(ma, css.argmin(axis=0)[None], axis=0)
    best_ma = np.where(moments.products[:, 0] > 0, best_ma, 0.0)
    return Model(*(field.ravel() for field in _fit_given_ma(moments, by_lag, best_ma)))


def _fit_given_ma(moments: LagMoments, by_lag: np.ndarray, ma: np.ndarray) -> Model:
    """Fit the least-squares intercept and ``ar`` for each trial ``ma`` (rows) and series (columns).

    Residuals are ``F(curr - ar*prev - intercept*ones)``, where ``curr`` is ``y[2..n]``, ``prev``
    is ``y[1..n-1]`` and ``F`` is the filter ``Fz[t] = z[t] + r*Fz[t-1]`` with ``r = -ma``. The
    normal equations need no pass over the values, because summing the geometric series gives

        <Fz, Fw> = (sum of r^|s-t| * z[s] * w[t]  -  r^2 * Fz[last] * Fw[last]) / (1 - r^2)

    and every term on the right is a polynomial in ``r`` over the lag moments.
    """
    r = -ma
    n_steps = moments.n_obs - 1
    first = moments.first - moments.mean
    sum_sq, second, last = by_lag[0]
    products_poly, head_poly, tail_poly = _evaluate_polynomial(by_lag[1:], r)
    decay = r ** (n_steps - 1)
    # *_start and *_end are weighted sums whose weights decay by r from that end of the series.
    curr_start = second + r * head_poly
    curr_end = last + r * tail_poly
    prev_start = first + r * (curr_start - decay * last)
    prev_end = tail_poly + decay * first
    ones_end = (1 - r * decay) / (1 - r)

    def filtered_dot(
        weighted_sum: np.ndarray, left_end: np.ndarray, right_end: np.ndarray
    ) -> np.ndarray:
        return (weighted_sum - r**2 * left_end * right_end) / (1 - r**2)

    def dot_with_ones(
        total: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        return filtered_dot(
            ((1 + r) * total - r * (start + end)) / (1 - r), end, ones_end
        )

    ones_sq_norm = dot_with_ones(n_steps, ones_end, ones_end)
    curr_level = dot_with_ones(0.0, curr_start, curr_end) / ones_sq_norm
    prev_level = dot_with_ones(first - last, prev_start, prev_end) / ones_sq_norm

    curr_products = sum_sq + 2 * r * products_poly
    prev_products = (
        curr_products + first * (2 * prev_start - first) - last * (2 * curr_end - last)
    )
    cross_products = (
        r * sum_sq
        + (1 + r**2) * products_poly
        + first * curr_start
        - r * last * curr_end
    )
    curr_sq_norm = filtered_dot(curr_products, curr_end, curr_end)
    prev_sq_norm = filtered_dot(prev_products, prev_end, prev_end)
    curr_variation = curr_sq_norm - ones_sq_norm * curr_level**2
    prev_variation = prev_sq_norm - ones_sq_norm * prev_level**2
    covariation = (
        filtered_dot(cross_products, curr_end, prev_end)
        - ones_sq_norm * curr_level * prev_level
    )

    has_variance = prev_variation > 1e-12 * (sum_sq + first**2)
    slope = np.divide(
        covariation,
        prev_variation,
        out=np.zeros(has_variance.shape),
        where=has_variance,
    )
    ar = np.clip(slope, -MAX_AR, MAX_AR)
    offset = curr_level - ar * prev_level
    return Model(
        intercept=offset + (1 - ar) * moments.mean,
        ar=ar,
        ma=ma,
        css=curr_variation - ar * (2 * covariation - ar * prev_variation),
        last_value=moments.mean + last,
        last_residual=curr_end - ar * prev_end - offset * ones_end,
    )


def _evaluate_polynomial(coefficients: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate a polynomial along the first axis using Horner's rule, accumulating in place."""
    total = np.zeros(np.broadcast_shapes(coefficients.shape[1:], x.shape))
    for coefficient in coefficients[::-1]:
        total *= x
        total += coefficient
    return total


def _compute_residuals(y: np.ndarray, model: Model) -> np.ndarray:
    residuals = np.zeros(y.shape[::-1])
    residuals[1:] = y.T[1:] - model.intercept - model.ar * y.T[:-1]
    for step in range(2, len(residuals)):
        residuals[step] -= model.ma * residuals[step - 1]
    return residuals.T
