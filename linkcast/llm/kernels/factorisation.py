"""A factorisation machine for binary classification (Rendle, 2010).

Each feature has a weight and a latent vector, and pairwise interactions are dot products of latent
vectors. The sum over all pairs is half of (the square of the sum minus the sum of the squares),
so scoring a row takes time linear in its number of features.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from linkcast.llm.kernels.ragged import (
    Ragged,
    byte_sizes,
    concat_ranges,
    slice_by_size,
    split_batches,
)
from linkcast.llm.kernels.text_features import STATISTICS, NUM_FEATURES, features

EXAMPLE_SCHEMA = "draw long, label double, numbers binary, values binary"
PARAMETER_SCHEMA = "name string, values binary"

_SLICE_BYTES = 2 << 20
_BATCH_ROWS = 128
_LEARNING_RATE = 0.05
_MAX_Z_SCORE = 6
_WEIGHT_PENALTY, _FACTOR_PENALTY = 3e-4, 3e-3


class FactorisationMachine:
    """A binary classifier over ``text_features``. An untrained model always predicts 0.5."""

    def __init__(self, rank: int):
        self.bias = np.zeros(1, np.float32)
        self.weights = np.zeros(NUM_FEATURES, np.float32)
        self.factors = np.zeros((rank, NUM_FEATURES), np.float32)
        self.centre = np.zeros(len(STATISTICS), np.float32)
        self.spread = np.ones(len(STATISTICS), np.float32)

    def fit(
        self, examples: pa.Table, steps: int, seed: int = 0
    ) -> "FactorisationMachine":
        """Minimise log loss on ``EXAMPLE_SCHEMA`` rows with Adam and linear learning rate decay."""
        if not len(examples):
            return self
        labels = examples["label"].to_numpy()
        feature_ids = Ragged.from_arrow(examples["numbers"], "<i4")
        values = Ragged.from_arrow(examples["values"], "<f4").values
        statistics = values[_statistic_indices(feature_ids)]
        self.centre, self.spread = (
            statistics.mean(axis=0),
            statistics.std(axis=0) + 0.01,
        )
        values = self._standardise(feature_ids, values)

        rng = np.random.default_rng(seed)
        self.factors[:] = rng.normal(0, 0.01, self.factors.shape)
        parameters = (self.bias, self.weights, self.factors)
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
        for step in range(1, steps + 1):
            rows = rng.integers(len(labels), size=_BATCH_ROWS)
            batch = feature_ids.take(rows)
            batch_values = values[
                concat_ranges(feature_ids.offsets[rows], batch.lengths)
            ]
            gradients = self.gradients(batch, batch_values, labels[rows])
            learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
            learning_rate *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            for param, grad, (first_moment, second_moment) in zip(
                parameters, gradients, moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad * grad - second_moment)
                # A large epsilon keeps rare words from updating as fast as common features.
                param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-3)
        return self

    def parameters(self) -> pa.RecordBatch:
        """Serialise the learned parameters as ``PARAMETER_SCHEMA`` rows."""
        arrays = vars(self)
        return pa.record_batch(
            {
                "name": list(arrays),
                "values": [array.tobytes() for array in arrays.values()],
            }
        )

    def load(self, parameters: Iterable[tuple[str, bytes]]) -> "FactorisationMachine":
        """Load ``PARAMETER_SCHEMA`` rows saved by a model of the same rank."""
        for name, values in parameters:
            array = getattr(self, name)
            setattr(
                self,
                name,
                np.frombuffer(values, array.dtype).reshape(array.shape).copy(),
            )
        return self

    def score(self, texts: pa.Array, metadata: pa.Array) -> pa.Array:
        """Return the predicted probability of label 1 for each text."""
        scores = [np.empty(0)]
        for rows in slice_by_size(byte_sizes(texts), _SLICE_BYTES):
            ids, values = features(texts[rows], metadata[rows])
            scores.append(_sigmoid(self.logits(ids, self._standardise(ids, values))[0]))
        return pa.array(np.concatenate(scores))

    def logits(
        self, feature_ids: Ragged, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's logit and weighted sum of latent vectors. Rows must be non-empty."""
        starts = feature_ids.offsets[:-1]
        flat_ids = feature_ids.values
        sums = np.add.reduceat(
            self.factors.take(flat_ids, axis=1) * values, starts, axis=1
        )
        squares = np.add.reduceat(
            (self.factors**2).sum(axis=0)[flat_ids] * values**2, starts
        )
        linear = np.add.reduceat(self.weights[flat_ids] * values, starts)
        return self.bias + linear + (sum(sums.astype(float) ** 2) - squares) / 2, sums

    def gradients(
        self, feature_ids: Ragged, values: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return gradients of the L2-regularised mean log loss for bias, weights and factors."""
        logits, sums = self.logits(feature_ids, values)
        errors = (_sigmoid(logits) - labels) / len(labels)
        rows = feature_ids.row_numbers()
        grads = errors[rows] * values

        def sum_by_feature(terms: np.ndarray) -> np.ndarray:
            return np.bincount(feature_ids.values, terms, NUM_FEATURES).astype(
                np.float32
            )

        factor_grads = np.array(
            [sum_by_feature(grads * factor_sum[rows]) for factor_sum in sums]
        )
        factor_grads += self.factors * (
            _FACTOR_PENALTY - sum_by_feature(grads * values)
        )
        return [
            errors.sum(keepdims=True),
            sum_by_feature(grads) + _WEIGHT_PENALTY * self.weights,
            factor_grads,
        ]

    def _standardise(self, feature_ids: Ragged, values: np.ndarray) -> np.ndarray:
        indices = _statistic_indices(feature_ids)
        values = values.copy()
        z_scores = (values[indices] - self.centre) / self.spread
        values[indices] = np.clip(z_scores, -_MAX_Z_SCORE, _MAX_Z_SCORE)
        return values


def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Featurise ``draw, label, text, metadata`` rows into ``EXAMPLE_SCHEMA`` rows."""
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        feature_ids, values = features(batch["text"], batch["metadata"])
        yield (
            batch.select(["draw", "label"])
            .append_column("numbers", feature_ids.to_arrow())
            .append_column("values", Ragged(values, feature_ids.offsets).to_arrow())
        )


def train(
    rank: int, steps: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit a model on all ``EXAMPLE_SCHEMA`` batches and yield its ``PARAMETER_SCHEMA`` rows.

    Yields nothing if there are no input batches.
    """
    if training_batches := list(batches):
        yield FactorisationMachine(rank).fit(
            pa.Table.from_batches(training_batches), steps
        ).parameters()


def _statistic_indices(feature_ids: Ragged) -> np.ndarray:
    return feature_ids.offsets[:-1, None] + np.arange(len(STATISTICS))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
