"""Train a single LSTM on the pooled samples of all series.

With few weights and many samples, the problem suits Levenberg-Marquardt (Marquardt, 1963): each
pass sums the normal equations of all samples across the cluster and collects only that small
matrix to the driver. A few passes replace thousands of gradient descent steps.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from linkcast.kernels import lstm as kernel
from linkcast.kernels.batches import to_matrix
from linkcast.kernels.lstm import LstmSettings
from linkcast.operators import windows

# The scan dominates the cost of a pass, so each pass evaluates three step sizes.
_DAMPING_FACTORS = np.array([0.03, 1.0, 30.0])
_FIRST_DAMPING, _MAX_DAMPING = 1e-3, 1e3
_NEGLIGIBLE_LOSS = 1e-7
_MIN_RIDGE, _RIDGE_PER_LOSS = 1e-13, 1e-5


def train_samples(
    windows_df: DataFrame, look_back: int = LstmSettings.look_back
) -> DataFrame:
    """Return the lag samples from each window's training segment."""
    segments = {"train": windows.train_and_backtest()["train"]}
    return windows.lag_samples(windows_df, segments, look_back)


def fit_shared_weights(
    windows_df: DataFrame, settings: LstmSettings = LstmSettings()
) -> Column:
    """Train on materialized windows and return the weights as a literal (null if no samples)."""
    weights = fit_shared(train_samples(windows_df, settings.look_back), settings)
    return lit(weights).cast("array<double>")


def fit_shared(
    samples: DataFrame,
    settings: LstmSettings = LstmSettings(),
    tolerance: float = 2e-3,
    max_passes: int | None = None,
) -> list[float] | None:
    """Return the least-squares weights for all ``features`` and ``label`` rows, or None if empty.

    Training stops when the relative loss improvement of a pass is below ``tolerance``, and raises
    ``RuntimeError`` if it needs more than ``max_passes``. The samples are scanned once per pass,
    so they should come from a materialized DataFrame.
    """
    weights = kernel.initial_weights(settings)
    damping = _FIRST_DAMPING
    initial_systems = _mean_normal_equations(samples, weights[None])
    if len(initial_systems) == 0:
        return None
    weights = _fit_output_layer(weights, initial_systems[0], settings.units)
    (system,) = _mean_normal_equations(samples, weights[None])

    for passes in count():
        hessian = system[:-1, :-1]
        rhs = system[:-1, -1]
        loss = system[-1, -1]
        if loss < _NEGLIGIBLE_LOSS or damping > _MAX_DAMPING:
            break
        if passes == max_passes:
            raise RuntimeError(
                f"the shared LSTM has not converged in {passes} passes: loss {loss}"
            )
        dampings = damping * _DAMPING_FACTORS
        damped_hessians = hessian + dampings[:, None, None] * np.eye(len(weights))
        trial_weights = weights + np.linalg.solve(damped_hessians, rhs[:, None])[..., 0]
        systems = _mean_normal_equations(samples, trial_weights)
        best = systems[:, -1, -1].argmin()
        improvement = 1 - systems[best, -1, -1] / loss
        if improvement <= 0:
            damping = dampings[-1] * _DAMPING_FACTORS[-1]
            continue
        weights = trial_weights[best]
        system = systems[best]
        damping = dampings[best]
        if improvement < tolerance:
            break
    return weights.tolist()


def _fit_output_layer(
    weights: np.ndarray, system: np.ndarray, units: int
) -> np.ndarray:
    """Warm-start training by fitting the output layer, which is linear and needs only one step.

    A ridge penalty proportional to the minimum achievable loss keeps the layer from overfitting.
    """
    indices = np.arange(len(weights) - units - 1, len(weights))
    hessian = system[np.ix_(indices, indices)]
    rhs = system[indices, -1]
    identity = np.eye(units + 1)
    min_loss = system[-1, -1] - rhs @ np.linalg.solve(
        hessian + _MIN_RIDGE * identity, rhs
    )
    ridge = max(_RIDGE_PER_LOSS * min_loss, _MIN_RIDGE)
    fitted = weights.copy()
    fitted[indices] += np.linalg.solve(hessian + ridge * identity, rhs)
    return fitted


def _mean_normal_equations(samples: DataFrame, trial_weights: np.ndarray) -> np.ndarray:
    """Return one normal-equations matrix per row of ``trial_weights``, averaged over samples."""
    size = trial_weights.shape[1] + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(trial_weights), size, size))
        n_samples = 0
        for batch in batches:
            features, labels = to_matrix(batch["features"]), batch["label"].to_numpy()
            sums += [
                kernel.normal_equations(trial, features, labels)
                for trial in trial_weights
            ]
            n_samples += len(batch)
        if n_samples:
            cell_ids = np.arange(sums.size)
            yield pa.record_batch(
                {
                    "cell": cell_ids,
                    "total": sums.ravel(),
                    "n": np.full_like(cell_ids, n_samples),
                }
            )

    means = (
        samples.select("features", "label")
        .mapInArrow(sum_partition, "cell bigint, total double, n bigint")
        .groupBy("cell")
        .agg((F.sum("total") / F.sum("n")).alias("mean"))
        .toArrow()
    )
    return means.sort_by("cell")["mean"].to_numpy().reshape(-1, size, size)
