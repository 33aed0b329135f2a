"""ARIMA reports for one direction's readings: coefficients, forecasts and forecast accuracy.

Unless documented otherwise, each report fits ARIMA(1,0,1) to each link's daily peaks and excludes
links with fewer than five days of data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    greatest,
    inline_outer,
    lit,
    size,
    sqrt,
    transform,
    when,
    zip_with,
)

from linkcast.functions import arrays
from linkcast.links import DOWNSTREAM, LINK
from linkcast.operators import arima, model_search, series, windows
from linkcast.operators.arima import COEFFICIENTS, DEFAULT_HORIZON
from linkcast.operators.rollup import usable_readings
from linkcast.plans.inputs import link_daily, link_peaks
from linkcast.sinks.parquet import write_table
from linkcast.sources.tables import read_readings
from linkcast.workspace import new_folder

# Residuals below this are floating-point noise, e.g. on a series that the model fits exactly.
_NOISE_TOLERANCE = 1e-6


def arima_coefficients(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    direction: str = DOWNSTREAM,
) -> DataFrame:
    """Fit a model per link and write the models to a Parquet table for later forecasting.

    One row per link; ``status`` is ``ok`` or ``too_short``. The written table also includes
    ``last_day`` and ``last_value``, so it has everything :func:`arima.forecast` needs.
    """
    status = when(arima.is_fitted(), "ok").otherwise("too_short")
    models = arima.fit(link_peaks(spark, data_dir, direction)).select(
        *LINK, "n_obs", status.alias("status"), "last_day", *arima.MODEL_COLUMNS
    )
    written_df = write_table(models, output or new_folder(spark, "arima-models"))
    return written_df.drop("last_day", "last_value")


def arima_fitted_path(
    spark: SparkSession,
    data_dir: str,
    horizon: int = DEFAULT_HORIZON,
    direction: str = DOWNSTREAM,
) -> DataFrame:
    """Return in-sample fitted values followed by forecasts for each link's daily averages.

    One row per link and position, for plotting the fit against the actuals.
    """
    models = _fit_models(
        series.pack_series(link_daily(spark, data_dir, direction), LINK, "average")
    )
    in_sample = zip_with(
        "values", "residuals", lambda value, residual: value - residual
    )
    predictions = series.unpack_series(
        models,
        day=concat("days", series.days_after("last_day", horizon)),
        actual="values",
        predicted=concat(in_sample, arima.forecast_values(horizon)),
    )
    is_future = (col("pos") > col("n_obs")).alias("is_future")
    return predictions.select(
        *LINK, "pos", "day", is_future, "actual", "predicted", *COEFFICIENTS
    )


def arima_raw_forecast(
    spark: SparkSession,
    data_dir: str,
    horizon: int = DEFAULT_HORIZON,
    direction: str = DOWNSTREAM,
) -> DataFrame:
    """Forecast each link from all of its raw readings, with no limit on series length.

    One row per link and step. A step is one reading, although its date advances by one day.
    """
    readings = usable_readings(read_readings(spark, data_dir, direction))
    forecasts = arima.forecast(arima.fit_readings(readings, LINK, ["ts"]), horizon)
    return forecasts.select(*LINK, "step", "day", "n_obs", "forecast", *COEFFICIENTS)


def arima_preset_forecast(
    spark: SparkSession,
    data_dir: str,
    ar: float = 0.6,
    ma: float = 0.3,
    horizon: int = DEFAULT_HORIZON,
    direction: str = DOWNSTREAM,
) -> DataFrame:
    """Forecast with preset coefficients and no fitting, so a link needs only one day of data.

    One row per link and step. Each forecast converges to the link's mean peak.
    """
    models = arima.with_preset_model(link_peaks(spark, data_dir, direction), ar, ma)
    return arima.forecast(models, horizon).select(
        *LINK, "step", "day", "intercept", "forecast"
    )


def arima_backtest_error(
    spark: SparkSession, data_dir: str, direction: str = DOWNSTREAM
) -> DataFrame:
    """Compare each link's one-step error on train and holdout days with a last-value baseline.

    One row per link and segment. The model is fitted on the train segment only, so a link needs
    eight days. A model that doesn't beat ``naive_rmse`` on the backtest has no forecast skill.
    """
    split_df = windows.split_backtest(link_peaks(spark, data_dir, direction))
    segments = windows.explode_segments(
        _fit_models(split_df, col("n_train")), windows.train_and_backtest()
    )
    first = greatest("first", lit(2))
    last = col("last")
    mse = arrays.mean_square(arrays.between("residuals", first, last))
    return segments.withColumn("mse", mse).select(
        *LINK,
        "segment",
        (last - first + 1).cast("bigint").alias("n_scored"),
        "mse",
        sqrt("mse").alias("rmse"),
        arrays.root_mean_square(
            arrays.consecutive_differences("values", first, last)
        ).alias("naive_rmse"),
        *COEFFICIENTS,
    )


def arima_rolling_backtest(
    spark: SparkSession,
    data_dir: str,
    every: int = 20,
    horizon: int = DEFAULT_HORIZON,
    direction: str = DOWNSTREAM,
) -> DataFrame:
    """Refit each link at rolling cutoffs and score each forecast against the later actuals.

    One row per link and cutoff, with cutoffs spaced ``every`` observations apart. Only days with
    an observed peak are scored. The baseline repeats the last peak before the cutoff.
    """
    models = arima.fit_at_cutoffs(
        link_peaks(spark, data_dir, direction), every, horizon
    )
    errors = transform(
        "outcomes", lambda actual: arima.forecast_at(actual["step"]) - actual["value"]
    )
    naive_errors = transform(
        "outcomes", lambda actual: col("last_value") - actual["value"]
    )
    return models.select(
        *LINK,
        "n_train",
        col("last_day").alias("origin_day"),
        size("outcomes").cast("bigint").alias("n_scored"),
        arrays.root_mean_square(errors).alias("rmse"),
        arrays.root_mean_square(naive_errors).alias("naive_rmse"),
        *COEFFICIENTS,
    )


def arima_forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    horizon: int = DEFAULT_HORIZON,
    z: float = 1.96,
    direction: str = DOWNSTREAM,
) -> DataFrame:
    """Compute each link's prediction intervals and flag days whose upper bound exceeds capacity.

    One row per link and step. The bounds are ``z`` standard deviations from the forecast; 1.96
    gives a 95% interval.
    """
    forecasts = arima.forecast(
        _fit_models(link_peaks(spark, data_dir, direction)), horizon
    )
    margin = z * arima.forecast_stddev_at(col("step"))
    bounds = {
        "lower_bound": col("forecast") - margin,
        "upper_bound": col("forecast") + margin,
    }
    at_risk = (col("upper_bound") > col("threshold")).alias("at_risk")
    return forecasts.withColumns(bounds).select(
        *LINK, "step", "day", "forecast", *bounds, "threshold", at_risk, *COEFFICIENTS
    )


def arima_band_coverage(
    spark: SparkSession,
    data_dir: str,
    every: int = 20,
    horizon: int = DEFAULT_HORIZON,
    z: float = 1.96,
    direction: str = DOWNSTREAM,
) -> DataFrame:
    """Measure the historical coverage of the prediction intervals, to validate them for alerting.

    One row per step, aggregated over all links and the cutoffs of ``arima_rolling_backtest``.
    With a ``z`` of 1.96, well-calibrated intervals have a ``coverage`` near 0.95. ``n_above``
    counts actuals above the upper bound, which are the costly errors.
    """
    models = arima.fit_at_cutoffs(
        link_peaks(spark, data_dir, direction), every, horizon
    )
    error = col("value") - arima.forecast_at(col("step"))
    margin = greatest(z * arima.forecast_stddev_at(col("step")), lit(_NOISE_TOLERANCE))
    return (
        models.select("*", inline_outer("outcomes"))
        .dropna(subset="step")
        .groupBy("step")
        .agg(
            count("*").alias("n_scored"),
            count_if(error > margin).alias("n_above"),
            count_if(error < -margin).alias("n_below"),
        )
        .withColumn("coverage", 1 - (col("n_above") + col("n_below")) / col("n_scored"))
    )


def arima_residual_outliers(
    spark: SparkSession, data_dir: str, sigmas: float = 3.0, direction: str = DOWNSTREAM
) -> DataFrame:
    """Detect outliers in each link's residuals, such as spikes and counter resets.

    One row per link, listing days whose absolute residual exceeds ``sigmas`` standard deviations.
    """
    models = _fit_models(link_peaks(spark, data_dir, direction))
    outlier_threshold = greatest(sigmas * col("sigma"), lit(_NOISE_TOLERANCE))
    daily_residuals = arrays_zip("days", "residuals")
    return (
        models.withColumn("sigma", arima.forecast_stddev_at(lit(1)))
        .withColumn(
            "outliers",
            F.filter(
                daily_residuals, lambda x: F.abs(x["residuals"]) > outlier_threshold
            ),
        )
        .select(
            *LINK,
            "n_obs",
            "sigma",
            col("outliers.days").alias("outlier_days"),
            col("outliers.residuals").alias("outlier_residuals"),
            *COEFFICIENTS,
        )
    )


def arima_hub_forecast(
    spark: SparkSession,
    data_dir: str,
    horizon: int = DEFAULT_HORIZON,
    direction: str = DOWNSTREAM,
) -> DataFrame:
    """Forecast each hub's load, the sum of its links' daily peaks, for hub-level planning.

    One row per hub and step. The hub's threshold is the sum of its links' thresholds.
    """
    link_days = series.unpack_series(
        link_peaks(spark, data_dir, direction), day="days", peak="values"
    )
    # Count each link's threshold only on its first day, so one aggregation can compute both sums.
    hub_days = link_days.groupBy("phub", "day").agg(
        F.sum("peak").alias("load"),
        F.sum(when(col("pos") == 1, col("threshold"))).alias("threshold"),
    )
    hub_series = series.pack_series(
        hub_days, ["phub"], "load", threshold=F.sum("threshold")
    )
    forecasts = arima.forecast(_fit_models(hub_series), horizon).withColumnRenamed(
        "last_value", "last_load"
    )
    return forecasts.select(
        "phub", "step", "day", "last_load", "threshold", "forecast", *COEFFICIENTS
    )


def arima_order_selection(
    spark: SparkSession,
    data_dir: str,
    horizon: int = DEFAULT_HORIZON,
    direction: str = DOWNSTREAM,
) -> DataFrame:
    """Search ARIMA orders for each link, with and without differencing, and forecast with the best.

    One row per link and step, with the selected ``p``, ``d`` and ``q`` and their coefficients.
    ``aicc`` is that order's corrected Akaike information criterion and ``default_aicc`` is the
    same metric for (1,0,1); lower is better. ``converged`` indicates whether the fits of all the
    link's candidate orders converged.
    """
    best_models = model_search.select_arima_order(
        link_peaks(spark, data_dir, direction), LINK, horizon
    )
    search_cols = (*"pdq", "n_tried", "converged", "aicc", "default_aicc")
    forecasts = series.forecast_rows(best_models)
    return forecasts.select(
        *LINK, "step", "day", "forecast", *search_cols, *COEFFICIENTS
    )


def _fit_models(series_df: DataFrame, n_train: Column | None = None) -> DataFrame:
    return arima.fit(series_df, n_train).filter(arima.is_fitted())
