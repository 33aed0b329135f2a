"""Reports on the forecasts published by earlier runs, and on their accuracy.

``source`` holds the saved files as tables, a folder tree or a job's output. Reports that also need
the readings take a data directory, and ``saved`` if the files are stored elsewhere.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, datediff, sqrt, when

from linkcast.file_kinds import CAPACITIES, FORECASTS, HISTORIES
from linkcast.links import DOWNSTREAM, FOLDER_KEYS, LINK
from linkcast.operators import saved_lines
from linkcast.plans.inputs import link_daily
from linkcast.sources.saved import SavedFiles, read_saved_lines


def issued_forecast_breach(spark: SparkSession, source: str) -> DataFrame:
    """Report whether and when each folder's published forecast exceeds its saved threshold.

    One row per folder with either file. ``will_breach`` is null unless both are valid.
    """
    lines = saved_lines.parse_forecast_lines(read_saved_lines(spark, source, FORECASTS))
    # Keep invalid lines as one row with a null date, so that their folder is still reported.
    is_valid = saved_lines.has_valid_date_and_value()
    masked = lines.withColumns(
        {name: when(is_valid, col(name)) for name in ("day", "value")}
    )
    daily_forecasts = saved_lines.last_forecast_per_day(masked)

    will_breach = bool_or(_is_above("forecast"))
    return (
        daily_forecasts.join(_read_thresholds(spark, source), "folder", "full")
        .groupBy("folder")
        .agg(
            F.max("threshold").alias("threshold"),
            count("day").alias("n_days"),
            F.max("forecast").alias("peak_forecast"),
            F.sum(_is_above("forecast").cast("bigint")).alias("breach_days"),
            will_breach.alias("will_breach"),
            _first_day_above("forecast").alias("first_breach_day"),
        )
    )


def issued_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    saved: str | None = None,
    direction: str = DOWNSTREAM,
) -> DataFrame:
    """Score published forecasts against the peaks measured later, by model and lead time.

    One row per model and lead time. A positive ``bias`` means that forecasts were too high.
    """
    first_day = F.min("day").over(Window.partitionBy("folder"))
    forecasts = _read_forecasts(spark, saved or data_dir)
    with_lead_time = forecasts.withColumn("days_ahead", datediff("day", first_day) + 1)
    error = col("forecast") - col("peak")
    return (
        _with_measured_peak(with_lead_time, link_daily(spark, data_dir, direction))
        .groupBy("model", "days_ahead")
        .agg(
            count("*").alias("n_scored"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )


def breach_warning_outcomes(
    spark: SparkSession,
    data_dir: str,
    saved: str | None = None,
    direction: str = DOWNSTREAM,
) -> DataFrame:
    """Classify each published forecast by comparing predicted and actual threshold breaches.

    One row per folder with a threshold and days that have both a forecast and a measured peak.
    ``outcome`` is ``hit``, ``false_alarm``, ``miss`` or ``quiet``.
    """
    saved = saved or data_dir
    warned = col("warned_day").isNotNull()
    breached = col("breach_day").isNotNull()
    outcome = (
        when(warned & breached, "hit")
        .when(warned, "false_alarm")
        .when(breached, "miss")
        .otherwise("quiet")
    )
    return (
        _with_measured_peak(
            _read_forecasts(spark, saved), link_daily(spark, data_dir, direction)
        )
        .join(_read_thresholds(spark, saved).dropna(subset="threshold"), "folder")
        .groupBy("folder", "threshold")
        .agg(
            count("*").alias("n_days"),
            _first_day_above("forecast").alias("warned_day"),
            _first_day_above("peak").alias("breach_day"),
        )
        .withColumn("outcome", outcome)
    )


def saved_chart_table(spark: SparkSession, source: str) -> DataFrame:
    """Join each folder's saved history, forecast and threshold into a daily table for charting.

    One row per folder and day that has an ``actual`` or a ``forecast``.
    """
    history = saved_lines.history_by_day(read_saved_lines(spark, source, HISTORIES))
    return (
        history.join(_read_forecasts(spark, source), ["folder", "day"], "full")
        .join(_read_thresholds(spark, source), "folder", "left")
        .select("folder", "day", col("value").alias("actual"), "forecast", "threshold")
    )


def _read_forecasts(spark: SparkSession, source: str) -> DataFrame:
    lines = saved_lines.parse_forecast_lines(SavedFiles(spark, source).lines(FORECASTS))
    valid_lines = lines.filter(saved_lines.has_valid_date_and_value())
    return saved_lines.last_forecast_per_day(valid_lines, (*FOLDER_KEYS, *LINK))


def _read_thresholds(spark: SparkSession, source: str) -> DataFrame:
    return saved_lines.saved_thresholds(read_saved_lines(spark, source, CAPACITIES))


def _with_measured_peak(forecasts: DataFrame, daily_stats: DataFrame) -> DataFrame:
    peaks = daily_stats.select(*LINK, "day", "peak")
    return forecasts.join(peaks, [*LINK, "day"])


def _is_above(name: str) -> Column:
    return col(name) > col("threshold")


def _first_day_above(name: str) -> Column:
    return F.min(when(_is_above(name), col("day")))
