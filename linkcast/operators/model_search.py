"""Per-series grid search over model hyperparameters.

Each trial (one series with one candidate setting) is a separate row, and an aggregation selects
the best. All trials for a series stay in the same task, so only the best one is shuffled.
"""

from collections.abc import Sequence
from dataclasses import asdict
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    col,
    count,
    explode,
    get,
    lit,
    min_by,
    posexplode,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from linkcast.kernels import arima_orders
from linkcast.operators import arima, lstm, series
from linkcast.operators.lstm import LstmSettings

# An AR order of 7 can capture weekly seasonality.
ARIMA_ORDERS = tuple(product((0, 1, 2, 7), (0, 1), (0, 1, 2)))
LSTM_OPTIONS = tuple(
    LstmSettings(look_back, units, epochs, learning_rate)
    for look_back, units, epochs, learning_rate in product(
        (1, 7), (5, 3), (20, 10), (0.01, 0.03)
    )
)

_OBSERVATIONS_PER_COEFFICIENT = 3


def select_arima_order(
    packed: DataFrame,
    keys: Sequence[str],
    horizon: int,
    orders: Sequence[tuple[int, int, int]] = ARIMA_ORDERS,
) -> DataFrame:
    """Return the order ``p``, ``d``, ``q`` and model with the lowest ``aicc`` for each series.

    ``ar``, ``ma`` and ``forecasts`` are arrays. ``default_aicc`` is the score of (1,0,1), and
    ``converged`` is true if the fit converged for every order tried. An order is skipped when the
    series has too few observations for it.
    """
    series.validate_horizon(horizon)
    if any(d not in (0, 1) or min(p, q) < 0 for p, d, q in orders):
        raise ValueError("an order needs p and q of at least 0, and d of 0 or 1")

    min_observations = [
        arima.MIN_OBSERVATIONS
        + p
        + q
        + _OBSERVATIONS_PER_COEFFICIENT * max(p + q - 2, 0)
        for p, _, q in orders
    ]

    # Each series appears once in a batch, so every order is fitted on many series at a time.
    @arrow_udf(from_arrow_type(pa.list_(arima_orders.FIT_TYPE)))
    def fit_orders(values: pa.Array) -> pa.Array:
        return arima_orders.fit_orders(values, orders, min_observations, horizon)

    p, d, q = (col(name) for name in "pdq")
    inputs = packed.select(*keys, "values", series.last_day().alias("last_day"))
    trials = (
        inputs.select(
            *keys, "last_day", posexplode(fit_orders("values")).alias("choice", "fit")
        )
        .where(col("fit").isNotNull())
        .transform(
            _with_settings, [dict(zip("pdq", order, strict=True)) for order in orders]
        )
    )
    return _winners(
        trials.select(*keys, "last_day", "choice", p, d, q, "fit.*"),
        keys,
        "aicc",
        is_default=(p == 1) & (d == 0) & (q == 1),
        converged=bool_and("converged"),
    )


def select_lstm_settings(
    windows_df: DataFrame,
    keys: Sequence[str],
    horizon: int,
    options: Sequence[LstmSettings] = LSTM_OPTIONS,
) -> DataFrame:
    """Return the settings with the lowest ``holdout_loss`` for each window.

    The result includes ``weights`` and ``forecasts``. All options are scored on the same backtest
    values, regardless of look-back. ``default_holdout_loss`` is the score of the first option.
    """
    trials = _expand_trials(windows_df, [asdict(option) for option in options])
    trainable = trials.where(lstm.sample_count(col("look_back")) > 0)
    scored = lstm.fit_with_row_settings(trainable, horizon, options, col("choice"))
    results = scored.drop("days", "values", "scaled", "predictions")
    return _winners(results, keys, "holdout_loss", is_default=col("choice") == 0)


def _expand_trials(df: DataFrame, options: Sequence[dict]) -> DataFrame:
    """Explode each row into one per option, indexed by ``choice``, with a column per setting."""
    exploded = df.withColumn("choice", explode(sequence(lit(0), lit(len(options) - 1))))
    return _with_settings(exploded, options)


def _with_settings(trials: DataFrame, options: Sequence[dict]) -> DataFrame:
    settings = {name: lit([option[name] for option in options]) for name in options[0]}
    return trials.withColumns(
        {name: get(values, "choice") for name, values in settings.items()}
    )


def _winners(
    trials: DataFrame,
    keys: Sequence[str],
    score_col: str,
    is_default: Column,
    **aggs: Column,
) -> DataFrame:
    """Return the lowest-scoring trial per series, with ``aggs`` computed over all its trials.

    Ties are broken by the lowest option index.
    """
    trial = struct(*trials.drop(*keys, *aggs).columns)
    best_trials = trials.groupBy(*keys).agg(
        min_by(trial, struct(score_col, "choice")).alias("best"),
        count("*").alias("n_tried"),
        F.min(when(is_default, col(score_col))).alias(f"default_{score_col}"),
        *(agg.alias(name) for name, agg in aggs.items()),
    )
    return best_trials.select("*", "best.*").drop("best")
