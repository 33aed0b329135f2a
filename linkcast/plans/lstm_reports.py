"""LSTM input preparation, training, forecasting and evaluation for saved histories.

``source`` is a data folder with a ``saved_histories`` table, the root of a folder tree, or an
export job's output. Each history is converted to a window according to :class:`WindowSettings`.
Training needs at least five values per window; reports on trained models exclude shorter windows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    get,
    least,
    lit,
    regr_slope,
    size,
    sqrt,
    when,
    zeroifnull,
)

from linkcast.file_kinds import CAPACITIES
from linkcast.functions import arrays
from linkcast.functions.scaling import scale, spread
from linkcast.links import FOLDER_KEYS, Link
from linkcast.operators import arima, breach, lstm, model_search, series, windows
from linkcast.operators.lstm import DEFAULT_HORIZON, LstmSettings
from linkcast.operators.saved_lines import saved_thresholds
from linkcast.operators.shared_lstm import fit_shared_weights, train_samples
from linkcast.operators.windows import WindowSettings
from linkcast.plans.inputs import saved_windows
from linkcast.sinks.parquet import write_table
from linkcast.sinks.series_files import SeriesFiles
from linkcast.sources.saved import read_saved_lines
from linkcast.workspace import materialize, new_folder


def lstm_forecast_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    horizon: int = DEFAULT_HORIZON,
    window: WindowSettings = WindowSettings(),
    network: LstmSettings = LstmSettings(),
    link: Link | None = None,
    cbu: str | None = None,
) -> DataFrame:
    """Train an LSTM on each saved history and publish a recursive multi-step forecast.

    One row per folder and step, with the weights on step 1. Each folder's existing forecast under
    ``output`` is overwritten, or removed if the history is now too short. ``link`` and ``cbu``
    filter the folders.
    """
    input_windows = saved_windows(spark, source, window, link, cbu)
    models = lstm.forecast(input_windows, horizon, "feedback", network)
    steps = _publish_forecasts(models, output or new_folder(spark, "lstm"))
    return steps.select(
        "folder", "step", "day", "forecast", _weights_where(col("step") == 1)
    )


def lstm_replay_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    horizon: int = DEFAULT_HORIZON,
    window: WindowSettings = WindowSettings(),
    network: LstmSettings = LstmSettings(),
    link: Link | None = None,
    cbu: str | None = None,
) -> DataFrame:
    """Train an LSTM on each saved history and publish a replay of its window with future dates.

    The values are one-step predictions over the window's first ``horizon`` rows, so they assume
    that period repeats; use ``lstm_forecast_job`` for an out-of-sample forecast. One row per
    folder and step, with two fewer steps than replayed rows.
    """
    input_windows = saved_windows(spark, source, window, link, cbu)
    models = lstm.forecast(input_windows, horizon, "replay", network)
    steps = _publish_forecasts(
        models, output or new_folder(spark, "lstm-replay"), "values"
    )
    input_value = get("values", col("step") + network.look_back - 2).alias(
        "input_value"
    )
    weights = _weights_where(col("step") == 1)
    return steps.select("folder", "step", "day", input_value, "forecast", weights)


def lstm_input_windows(spark: SparkSession, source: str) -> DataFrame:
    """Return each history's LSTM input after trimming, windowing, truncation, scaling and splitting.

    One row per folder and value in the window.
    """
    points = series.unpack_series(
        saved_windows(spark, source), day="days", value="values", scaled="scaled"
    )
    segment = windows.segment_at(col("pos")).alias("segment")
    return points.select(
        "folder", "pos", "day", "value", "y_min", "y_max", "scaled", segment
    )


def lstm_lag_samples(spark: SparkSession, source: str) -> DataFrame:
    """Build the train, backtest and replay samples of every saved history, with a look-back of 1.

    One row per folder, segment and value, excluding each segment's first and last values.
    """
    segments = windows.train_and_backtest() | windows.replay_segment(DEFAULT_HORIZON)
    samples = windows.lag_samples(saved_windows(spark, source), segments)
    return samples.select("folder", "segment", "pos", "day", "features", "label")


def lstm_fit_models(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train one LSTM per saved history and write its weights and scaling parameters to Parquet.

    One row per folder; ``status`` is ``ok`` or ``too_short``.
    """
    n_samples = lstm.sample_count()
    models = lstm.fit(saved_windows(spark, source)).select(
        "folder",
        n_samples.cast("bigint").alias("n_samples"),
        when(n_samples > 0, "ok").otherwise("too_short").alias("status"),
        *(when(n_samples > 0, col(name)).alias(name) for name in ("y_min", "y_max")),
        "weights",
        "loss",
    )
    return write_table(models, output or new_folder(spark, "lstm-models"))


def lstm_backtest_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Return each LSTM's one-step predictions on its train and backtest samples, in traffic units.

    One row per folder and sample, with the weights on the first sample.
    """
    weights = _weights_where(col("pos") == 2)
    models = lstm.fit_trainable(saved_windows(spark, source))
    predictions = lstm.predict_samples(models, windows.train_and_backtest())
    return predictions.select(
        "folder", "pos", "segment", "day", "actual", "prediction", weights
    )


def lstm_backtest_error(spark: SparkSession, source: str) -> DataFrame:
    """Compare each LSTM's one-step train and backtest error with a naive last-value baseline.

    One row per folder and segment that has samples. Errors are in traffic units.
    """
    models = lstm.fit_trainable(saved_windows(spark, source))
    first = col("first") + 1
    last = col("last") - 1
    segments = windows.explode_segments(models, windows.train_and_backtest()).filter(
        first <= last
    )
    scored = segments.withColumn("errors", lstm.errors(first, last))
    return scored.withColumn("mse", arrays.mean_square("errors")).select(
        "folder",
        "segment",
        size("errors").cast("bigint").alias("n_samples"),
        "mse",
        sqrt("mse").alias("rmse"),
        arrays.root_mean_square(
            arrays.consecutive_differences("values", first, last)
        ).alias("naive_rmse"),
        "weights",
    )


def lstm_forecast_overlay(
    spark: SparkSession, source: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Align actual values with the train, backtest and future predictions for charting.

    One row per folder and position. The first and last values of the train and backtest segments
    have no prediction.
    """
    models = lstm.fit_trainable(saved_windows(spark, source), horizon)
    points = series.unpack_series(
        models.withColumn("n", series.length()),
        day=concat("days", series.days_after("last_day", horizon)),
        actual="values",
        predicted=concat("predictions", "forecasts"),
    )
    pos = col("pos")
    n = col("n")
    n_train = col("n_train")
    return points.select(
        "folder",
        "pos",
        when(pos > n, "future").otherwise(windows.segment_at(pos)).alias("segment"),
        "day",
        "actual",
        when(~pos.isin(n_train, n_train + 1, n), col("predicted")).alias("predicted"),
        _weights_where(pos == 1),
    )


def lstm_capacity_breach(
    spark: SparkSession, source: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Report whether and when each saved history's LSTM forecast exceeds the saved threshold.

    One row per folder. If the history is too short, only the threshold is populated.
    """
    models = lstm.fit(saved_windows(spark, source), horizon)
    models = models.withColumn(
        "last_day", when(col("weights").isNotNull(), col("last_day"))
    )
    thresholds = saved_thresholds(read_saved_lines(spark, source, CAPACITIES))
    assessed = breach.assess_breach(models.join(thresholds, "folder", "left"))
    return assessed.select("folder", *breach.BREACH_COLUMNS, "weights")


def lstm_shared_model(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train and save one LSTM on samples pooled from all histories, so short ones can use it too.

    One row per segment, with the weights and the MSE on scaled values. ``line_mse`` is the error of
    a linear regression baseline fitted to the same train samples, which the LSTM should outperform.
    """
    input_windows = materialize(saved_windows(spark, source))
    feature = col("features")[0]
    label = col("label")
    regression_aggs = zeroifnull(regr_slope(label, feature)), avg(feature), avg(label)
    slope, mean_feature, mean_label = (
        train_samples(input_windows).agg(*regression_aggs).first()
    )
    baseline_prediction = lit(mean_label) + slope * (feature - lit(mean_feature))

    weights = fit_shared_weights(input_windows)
    models = lstm.predict(
        input_windows.withColumn("weights", weights).filter(weights.isNotNull())
    )
    metrics = (
        lstm.predict_samples(models, windows.train_and_backtest())
        .groupBy("segment")
        .agg(
            count("*").alias("n_samples"),
            avg((scale(col("prediction")) - label) ** 2).alias("mse"),
            avg((baseline_prediction - label) ** 2).alias("line_mse"),
        )
        .withColumn("weights", weights)
    )
    return write_table(metrics, output or new_folder(spark, "shared-lstm"))


def lstm_shared_forecast(
    spark: SparkSession, source: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Forecast all saved histories with one shared LSTM, including those too short to train on.

    One row per folder and step; a window of one value is enough. ``is_short`` flags the folders
    that ``lstm_forecast_job`` excludes.
    """
    inputs = materialize(saved_windows(spark, source))
    models = lstm.predict(
        inputs.withColumn("weights", fit_shared_weights(inputs)), horizon
    )
    is_short = (lstm.sample_count() == 0).alias("is_short")
    return series.forecast_rows(models).select(
        "folder", "step", "day", "forecast", is_short
    )


def best_model_per_history(spark: SparkSession, source: str) -> DataFrame:
    """Backtest ARIMA, the LSTM and a naive baseline on the same days and select the best by RMSE.

    One row per folder with eight or more values. Ties are broken in favor of the simpler model.
    """
    with_arima = arima.fit(saved_windows(spark, source), col("n_train")).filter(
        arima.is_fitted()
    )
    first = col("n_train") + 2
    last = series.length() - 1
    errors = {
        "naive_rmse": arrays.consecutive_differences("values", first, last),
        "arima_rmse": arrays.between("residuals", first, last),
        "lstm_rmse": lstm.errors(first, last),
    }
    min_rmse = least(*errors)
    best_model = (
        when(col("naive_rmse") == min_rmse, "naive")
        .when(col("arima_rmse") == min_rmse, "ARIMA")
        .otherwise("LSTM")
    )
    return (
        lstm.fit(with_arima)
        .withColumn("n_scored", (last - first + 1).cast("bigint"))
        .withColumns(
            {name: arrays.root_mean_square(column) for name, column in errors.items()}
        )
        .withColumn("winner", best_model)
        .select("folder", "n_scored", *errors, "winner", *arima.COEFFICIENTS, "weights")
    )


def lstm_setting_search(
    spark: SparkSession, source: str, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Tune look-back, units, epochs and learning rate per history and forecast with the best model.

    One row per folder and step. ``backtest_rmse`` and ``default_rmse`` are the one-step errors, in
    traffic units, of the selected and default hyperparameters. Selection uses the same backtest
    days, so ``backtest_rmse`` is optimistically biased.
    """
    best = model_search.select_lstm_settings(
        saved_windows(spark, source), FOLDER_KEYS, horizon
    )
    return series.forecast_rows(best).select(
        "folder",
        "step",
        "day",
        "forecast",
        "look_back",
        "units",
        "epochs",
        "learning_rate",
        "n_tried",
        (sqrt("holdout_loss") * spread()).alias("backtest_rmse"),
        (sqrt("default_holdout_loss") * spread()).alias("default_rmse"),
        _weights_where(col("step") == 1),
    )


def _weights_where(condition: Column) -> Column:
    """Return ``weights`` where ``condition`` is true and null elsewhere, to limit output size."""
    return when(condition, col("weights")).alias("weights")


def _publish_forecasts(models: DataFrame, output: str, *extra_cols: str) -> DataFrame:
    """Replace the forecasts of all windows, trained or not, and return one row per forecast step."""
    results = materialize(
        models.select("folder", "last_day", "forecasts", "weights", *extra_cols)
    )
    steps = series.forecast_rows(results)
    sink = SeriesFiles(models.sparkSession, output, FOLDER_KEYS).lstm_forecasts()
    sink.replace(
        steps.select("folder", "day", "forecast"), then_by=["day"], scope=results
    )
    return steps
