"""Fixed-size summary statistics for fitting ARIMA(1,0,1) to a series of any length.

The statistics of adjacent segments are mergeable, which lets Spark split a very long series
into segments and process them in parallel.
"""

from typing import NamedTuple

import numpy as np

# Lag weights decay by at least 5% per step, so longer lags are negligible in double precision.
MAX_LAGS = 768


class LagMoments(NamedTuple):
    """A series' length and first value, plus the mean and deviations of the remaining values.

    ``products[k]`` sums the products of deviations ``k`` steps apart. ``head`` starts with the
    oldest deviation and ``tail`` with the newest. Each field may have a leading series axis.

    The first value is never a prediction target. It is stored separately so that an outlier there
    does not cause loss of floating-point precision in the other residuals.
    """

    n_obs: np.ndarray
    first: np.ndarray
    mean: np.ndarray
    products: np.ndarray
    head: np.ndarray
    tail: np.ndarray


def compute_lag_moments(values: np.ndarray, n_obs: np.ndarray) -> LagMoments:
    """Compute lag moments over the first ``n_obs`` values of a series, or of each matrix row."""
    width = values.shape[-1]
    targets = np.roll(values, -1, axis=-1)
    n_targets = n_obs[..., None] - 1
    valid_mask = np.arange(width) < n_targets
    # Shift by one of the values before summing so the mean of a constant series is exact.
    shifted_sum = ((targets - targets[..., :1]) * valid_mask).sum(
        axis=-1, keepdims=True
    )
    mean = targets[..., :1] + shifted_sum / np.maximum(n_targets, 1)
    deviations = (targets - mean) * valid_mask

    n_fft = 2 << (width - 1).bit_length()
    spectrum = np.fft.rfft(deviations, n_fft)
    products = np.fft.irfft(spectrum.real**2 + spectrum.imag**2, n_fft)

    lags = min(int(n_targets.max()), MAX_LAGS)
    tail_indices = np.maximum(n_targets - 1 - np.arange(lags), 0)
    tail = np.take_along_axis(deviations, tail_indices, axis=-1)
    truncated = (
        arr[..., :lags] * valid_mask[..., :lags] for arr in (products, deviations, tail)
    )
    return LagMoments(n_obs, values[..., 0], mean[..., 0], *truncated)


def join(earlier: LagMoments, later: LagMoments) -> LagMoments:
    """Merge the moments of two consecutive segments of a series."""
    boundary = LagMoments(2, np.nan, later.first, *np.zeros((3, 1)))
    return _merge_moments(_merge_moments(earlier, boundary), later)


def _merge_moments(earlier: LagMoments, later: LagMoments) -> LagMoments:
    """Merge two segments' moments, excluding the first value of ``later``."""
    if later.n_obs == 1:
        return earlier
    if earlier.n_obs == 1:
        return later._replace(first=earlier.first)
    n_obs = earlier.n_obs + later.n_obs - 1
    mean = earlier.mean + (later.mean - earlier.mean) * (
        (later.n_obs - 1) / (n_obs - 1)
    )
    earlier = _recenter_moments(earlier, mean)
    later = _recenter_moments(later, mean)

    cross_products = np.r_[0.0, np.convolve(earlier.tail, later.head)][:MAX_LAGS]
    products = np.zeros(min(int(n_obs) - 1, MAX_LAGS))
    for partial_sums in (earlier.products, later.products, cross_products):
        products[: len(partial_sums)] += partial_sums
    head = np.r_[earlier.head, later.head][:MAX_LAGS]
    tail = np.r_[later.tail, earlier.tail][:MAX_LAGS]
    return LagMoments(n_obs, earlier.first, mean, products, head, tail)


def _recenter_moments(moments: LagMoments, center: float) -> LagMoments:
    """Return the segment's moments with deviations measured from ``center``."""
    shift = moments.mean - center
    edge_sums = moments.head + moments.tail
    # Deviations sum to zero, so those paired at lag k sum to the negated sum of the k unpaired ones.
    unpaired_sums = np.cumsum(edge_sums) - edge_sums
    n_pairs = moments.n_obs - 1 - np.arange(len(edge_sums))
    products = moments.products - shift * unpaired_sums + n_pairs * shift**2
    head = moments.head + shift
    tail = moments.tail + shift
    return moments._replace(mean=center, products=products, head=head, tail=tail)
