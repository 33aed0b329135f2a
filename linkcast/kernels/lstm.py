"""A one-layer LSTM with a linear output (Hochreiter and Schmidhuber, 1997).

The lagged values are the features of a single time step and the cell starts empty, so the forget
gate and the recurrent weights never act. What is left is

    bias + sum(dense * output_gate * tanh(input_gate * candidate))

A weight vector lists the input gate, the candidate and the output gate, then ``dense``, then
``bias``. Each of the first three holds ``units`` weights per lag, oldest lag first, followed by
``units`` biases. The last axis of every array here runs over series, each with its own network.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from linkcast.kernels.batches import (
    lengths_of,
    map_blocks,
    size_class,
    to_lists,
    to_matrix,
    to_structs,
)

_VECTOR = pa.list_(pa.float64())
RUN_TYPE = pa.struct({"one_step": _VECTOR, "fed_back": _VECTOR})
FIT_TYPE = pa.struct(
    [
        ("weights", _VECTOR),
        ("loss", pa.float64()),
        ("holdout_loss", pa.float64()),
        *RUN_TYPE,
    ]
)

# Adam's decay rates and stabilizer (Kingma and Ba, 2015).
_BETA_1, _BETA_2, _EPSILON = 0.9, 0.999, 1e-8


@dataclass(frozen=True)
class LstmSettings:
    """The shape of a network and how it is trained."""

    look_back: int = 1
    units: int = 5
    epochs: int = 20
    learning_rate: float = 0.01
    batch_size: int = 10
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(
                self.look_back,
                self.units,
                self.epochs,
                self.learning_rate,
                self.batch_size,
            )
            <= 0
        ):
            raise ValueError(f"LSTM settings must be positive: {self}")


def initial_weights(settings: LstmSettings) -> np.ndarray:
    """Uniform weights scaled by layer size (Glorot and Bengio, 2010), and zero biases."""
    lags, units = settings.look_back, settings.units
    random = np.random.default_rng(settings.seed)
    gates = np.zeros((3, lags + 1, units))
    gates[:, :lags] = random.uniform(-1, 1, (3, lags, units)) * np.sqrt(
        6 / (lags + 4 * units)
    )
    dense = random.uniform(-1, 1, units) * np.sqrt(6 / (units + 1))
    return np.r_[gates.ravel(), dense, 0.0]


def evaluate(
    weights: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
    """Run the networks on features shaped (lag, sample, series).

    Returns the outputs, and a function from a gradient on the outputs to one on the weights.
    """
    lags = len(features)
    units = (len(weights) - 1) // (3 * lags + 4)
    gates = weights[: -units - 1].reshape(3, lags + 1, units, -1)
    dense = weights[-units - 1 : -1, None]
    bias = weights[-1]
    inputs = np.concatenate([features, np.ones_like(features[:1])])

    sums = np.einsum("glub,lsb->gusb", gates, inputs)
    input_gate, output_gate = 0.5 + 0.5 * np.tanh(0.5 * sums[::2])
    candidate = np.tanh(sums[1])
    cell = np.tanh(input_gate * candidate)
    hidden = output_gate * cell

    def backward(on_output: np.ndarray) -> np.ndarray:
        on_hidden = dense * on_output
        on_candidate = on_hidden * (output_gate - hidden * cell) * input_gate
        on_sums = np.empty_like(sums)
        np.multiply(on_candidate * candidate, 1 - input_gate, out=on_sums[0])
        np.multiply(on_candidate, 1 - candidate**2, out=on_sums[1])
        np.multiply(on_hidden * hidden, 1 - output_gate, out=on_sums[2])
        on_gates = np.einsum("gusb,lsb->glub", on_sums, inputs).reshape(
            -1, inputs.shape[-1]
        )
        on_dense = np.einsum("usb,sb->ub", hidden, on_output)
        return np.vstack([on_gates, on_dense, on_output.sum(axis=0)])

    return (dense * hidden).sum(axis=0) + bias, backward


def fit_series(
    scaled: pa.Array,
    n_train: pa.Array,
    choice: pa.Array,
    options: Sequence[LstmSettings],
    horizon: int,
) -> pa.Array:
    """Train a network on each series' first ``n_train`` values, with ``options[choice]``; run it.

    The last train value is not a label. ``holdout_loss`` covers every value after it.
    """
    lengths = lengths_of(scaled)
    train_lengths = n_train.to_numpy()
    choices = choice.to_numpy()
    n_samples = (
        train_lengths - np.array([option.look_back for option in options])[choices] - 1
    )

    def fit_block(rows: np.ndarray, chosen: int, _: int) -> pa.Array:
        y = _by_position(scaled.take(rows))
        lags = options[chosen].look_back
        weights = _train(y, n_samples[rows], options[chosen])
        one_step, fed_back = _run(weights, y, lengths[rows], lags, horizon)

        squared = (one_step - y[lags:]) ** 2
        label_at = np.arange(lags, len(y))[:, None]
        held_out = (label_at >= train_lengths[rows]) & (label_at < lengths[rows])
        return to_structs(
            FIT_TYPE,
            weights=to_lists(weights.T),
            loss=_mean_where(squared, label_at < train_lengths[rows] - 1),
            holdout_loss=_mean_where(squared, held_out),
            one_step=to_lists(one_step.T, lengths[rows] - lags),
            fed_back=to_lists(fed_back.T),
        )

    return map_blocks(
        fit_block, n_samples > 0, (choices, size_class(lengths)), FIT_TYPE
    )


def run_series(
    scaled: pa.Array, weights: pa.Array, lags: int, horizon: int
) -> pa.Array:
    """Run each series through its already trained network."""
    lengths = lengths_of(scaled)

    def run_block(rows: np.ndarray, _: int) -> pa.Array:
        networks = _by_position(weights.take(rows))
        y = _by_position(scaled.take(rows))
        one_step, fed_back = _run(networks, y, lengths[rows], lags, horizon)
        one_step = to_lists(one_step.T, lengths[rows] - lags)
        return to_structs(RUN_TYPE, one_step=one_step, fed_back=to_lists(fed_back.T))

    runnable = (lengths_of(weights) > 0) & (lengths >= lags)
    return map_blocks(run_block, runnable, [size_class(lengths)], RUN_TYPE)


def normal_equations(
    weights: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """``[J e]' [J e]`` for one network, with ``J`` the Jacobian and ``e`` the errors of samples.

    These matrices add up over any split of the samples. The last entry is the squared error.
    """
    outputs, backward = evaluate(weights[:, None], features.T[:, None])
    rows = np.vstack([backward(np.ones_like(outputs)), labels - outputs])
    return rows @ rows.T


def _train(y: np.ndarray, n_samples: np.ndarray, settings: LstmSettings) -> np.ndarray:
    """Mini-batch Adam on the mean squared error, with the samples shuffled in every epoch.

    A series' shuffles depend on its own sample count alone, and it sits out the mini-batches it
    is too short for, so its weights don't depend on which series share its block.
    """
    weights = np.tile(initial_weights(settings)[:, None], y.shape[1])
    momentum = np.zeros_like(weights)
    variance = np.zeros_like(weights)
    updates = np.zeros(y.shape[1])
    exists = np.arange(n_samples.max())[:, None] < n_samples

    for epoch in range(settings.epochs):
        lots = np.random.default_rng([settings.seed, epoch + 1]).random(
            (len(exists), 1)
        )
        shuffled = np.argsort(np.where(exists, lots, np.inf), axis=0)
        for first in range(0, len(exists), settings.batch_size):
            batch = slice(first, first + settings.batch_size)
            sizes = exists[batch].sum(axis=0)
            active = exists[first]
            features, labels = _samples(y, shuffled[batch], settings.look_back)
            outputs, backward = evaluate(weights, features)
            gradient = backward(
                (outputs - labels) * exists[batch] * (2 / np.maximum(sizes, 1))
            )

            updates += active
            momentum += active * (1 - _BETA_1) * (gradient - momentum)
            variance += active * (1 - _BETA_2) * (gradient**2 - variance)
            unbias = np.sqrt(1 - _BETA_2**updates) / (1 - _BETA_1**updates)
            rate = active * settings.learning_rate * unbias
            weights -= rate * momentum / (np.sqrt(variance) + _EPSILON)
    return weights


def _run(
    weights: np.ndarray, y: np.ndarray, n: np.ndarray, lags: int, horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """The output for each value from those before it, and the outputs fed back beyond the end."""
    features, _ = _samples(y, np.arange(len(y) - lags)[:, None], lags)
    path = np.empty((lags + horizon, len(n)))
    path[:lags] = np.take_along_axis(y, n - lags + np.arange(lags)[:, None], axis=0)
    for step in range(horizon):
        path[lags + step] = evaluate(weights, path[step : step + lags, None])[0]
    return evaluate(weights, features)[0], path[lags:]


def _by_position(lists: pa.Array) -> np.ndarray:
    return np.ascontiguousarray(to_matrix(lists).T)


def _samples(
    y: np.ndarray, starts: np.ndarray, lags: int
) -> tuple[np.ndarray, np.ndarray]:
    windows = y[starts + np.arange(lags + 1)[:, None, None], np.arange(y.shape[1])]
    return windows[:-1], windows[-1]


def _mean_where(values: np.ndarray, counted: np.ndarray) -> pa.Array:
    counts = counted.sum(axis=0)
    return pa.array(
        (values * counted).sum(axis=0) / np.maximum(counts, 1), mask=counts == 0
    )
