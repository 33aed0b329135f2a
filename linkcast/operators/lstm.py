"""Training, one-step prediction and forecasting with one small LSTM per window.

Training and inference run in a single NumPy pass over each batch of windows, which adds:

* ``predictions``: one-step-ahead predictions, aligned with ``values``;
* ``forecasts``: recursive forecasts for the days after ``last_day``, where each output is fed back
  as the next input.

Both are in traffic units, and are null for a window without a model.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    concat,
    get,
    greatest,
    least,
    lit,
    size,
    transform,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from linkcast.functions.arrays import between
from linkcast.functions.scaling import unscale
from linkcast.kernels import lstm as kernel
from linkcast.kernels.lstm import LstmSettings
from linkcast.operators import series, windows

DEFAULT_HORIZON = 100
MODES = ("feedback", "replay")


def validate_mode(mode: str) -> None:
    """Raise ``ValueError`` if ``mode`` is not one of :data:`MODES`."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")


def sample_count(look_back: Column | int = LstmSettings.look_back) -> Column:
    """Return the number of training samples in a window. Training requires at least one."""
    return greatest(col("n_train") - look_back - 1, lit(0))


def fit(
    windows_df: DataFrame, horizon: int = 1, settings: LstmSettings = LstmSettings()
) -> DataFrame:
    """Train and run an LSTM on each window. Windows without training samples get nulls.

    Also adds ``weights``, which depend only on the window and the settings, and two mean squared
    errors in scaled units: ``loss`` on the training samples and ``holdout_loss`` on the backtest.
    """
    return fit_with_row_settings(windows_df, horizon, [settings], lit(0))


def fit_trainable(
    windows_df: DataFrame, horizon: int = 1, settings: LstmSettings = LstmSettings()
) -> DataFrame:
    """Drop windows that are too short to train on, then run :func:`fit`."""
    return fit(
        windows_df.where(sample_count(settings.look_back) > 0), horizon, settings
    )


def forecast(
    windows_df: DataFrame,
    horizon: int,
    mode: str,
    settings: LstmSettings = LstmSettings(),
) -> DataFrame:
    """Run :func:`fit` and produce ``forecasts`` in ``feedback`` or ``replay`` mode.

    Replay mode uses the one-step predictions for samples in the window's first ``horizon`` rows.
    """
    validate_mode(mode)
    series.validate_horizon(horizon)
    if mode == "feedback":
        return fit(windows_df, horizon, settings)
    end = least(series.length(), lit(horizon)) - 1
    replay_forecasts = between("predictions", settings.look_back + 1, end)
    return fit(windows_df, settings=settings).withColumn("forecasts", replay_forecasts)


def fit_with_row_settings(
    windows_df: DataFrame,
    horizon: int,
    options: Sequence[LstmSettings],
    option_index: Column,
) -> DataFrame:
    """Train like :func:`fit`, using ``options[option_index]`` as each row's settings."""
    series.validate_horizon(horizon)

    @arrow_udf(from_arrow_type(kernel.FIT_TYPE))
    def train_lstm(
        scaled: pa.Array, n_train: pa.Array, option_indices: pa.Array
    ) -> pa.Array:
        return kernel.fit_series(scaled, n_train, option_indices, options, horizon)

    return _with_results(windows_df, train_lstm("scaled", "n_train", option_index))


def predict(
    models: DataFrame, horizon: int = 1, look_back: int = LstmSettings.look_back
) -> DataFrame:
    """Run inference on each window with its row's ``weights``, such as stored or shared ones."""
    series.validate_horizon(horizon)

    @arrow_udf(from_arrow_type(kernel.RUN_TYPE))
    def run_lstm(scaled: pa.Array, weights: pa.Array) -> pa.Array:
        return kernel.predict_series(scaled, weights, look_back, horizon)

    return _with_results(models, run_lstm("scaled", "weights"))


def predict_samples(
    models: DataFrame,
    segments: windows.Segments,
    look_back: int = LstmSettings.look_back,
) -> DataFrame:
    """Return the lag samples of already scored windows, each with its one-step ``prediction``."""
    samples = windows.lag_samples(models, segments, look_back)
    return samples.withColumn("prediction", get("predictions", col("pos") - 1))


def errors(start: Column, end: Column) -> Column:
    """Return the errors (predicted minus actual) from position ``start`` to ``end``."""
    return between(
        zip_with("predictions", "values", lambda pred, actual: pred - actual),
        start,
        end,
    )


def _with_results(windows_df: DataFrame, results: Column) -> DataFrame:
    null_padding = array_repeat(
        lit(None).cast("double"), series.length() - size("one_step")
    )
    output_columns = {
        "predictions": concat(null_padding, transform("one_step", unscale)),
        "forecasts": transform("fed_back", unscale),
        "last_day": series.last_day(),
    }
    return (
        windows_df.withColumn("results", results)
        .select("*", "results.*")
        .withColumns(output_columns)
        .drop("results", "one_step", "fed_back")
    )
