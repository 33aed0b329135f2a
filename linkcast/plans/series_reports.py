"""Reports on the measured time series, covering model inputs and data quality."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    size,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
    zip_with,
)

from linkcast.functions import arrays, ramp
from linkcast.functions.text import finite_or_null, is_finite
from linkcast.links import DIRECTED_LINK_KEYS, DOWNSTREAM, LINK, Link
from linkcast.operators import arima, rollup, series, windows
from linkcast.operators.histories import with_extremes
from linkcast.operators.skew import add_row_numbers
from linkcast.plans.inputs import directed_daily, link_daily, link_peaks
from linkcast.sinks.series_files import SeriesFiles
from linkcast.sources.tables import read_both_directions, read_readings
from linkcast.workspace import materialize, new_folder

CORE_LINK = Link("HCORE", "ct-core", "MAC 1")

# One train sample requires a window of five values, and trimming removes four days first.
_LSTM_MIN_DAYS = 9


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate upstream and downstream readings to each link's daily average, peak and capacity.

    One row per direction, link and observed day. The peak is at least 0.
    """
    metric_cols = ("n_readings", "average", "peak", "capacity")
    return directed_daily(spark, data_dir).select(
        *DIRECTED_LINK_KEYS, "day", *metric_cols
    )


def select_link_series(
    spark: SparkSession,
    data_dir: str,
    link: Link = CORE_LINK,
    direction: str = DOWNSTREAM,
) -> DataFrame:
    """Return all valid readings for one link, numbered by timestamp and then traffic.

    One row per reading, including duplicates.
    """
    raw_readings = read_readings(spark, data_dir, direction).filter(link.matches())
    readings = rollup.usable_readings(raw_readings)
    numbered = add_row_numbers(readings.select("ts", "traffic"), (), ("ts", "traffic"))
    return numbered.select("pos", "ts", col("ts").cast("date").alias("day"), "traffic")


def capacity_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's capacity threshold and last observed day (the forecast origin).

    One row per direction and link. The threshold is the maximum capacity ever reported;
    compare it with ``latest_capacity`` to see whether it is still current.
    """
    readings = rollup.usable_readings(read_both_directions(spark, data_dir))
    # Capacity has low cardinality per link, so pre-aggregating leaves few structs to compare.
    last_seen = readings.groupBy(*DIRECTED_LINK_KEYS, "capacity").agg(
        F.max("ts").alias("ts")
    )
    timestamped_capacity = when(col("capacity").isNotNull(), struct("ts", "capacity"))
    return last_seen.groupBy(*DIRECTED_LINK_KEYS).agg(
        F.max("capacity").alias("threshold"),
        F.max(timestamped_capacity)["capacity"].alias("latest_capacity"),
        F.max("ts").cast("date").alias("last_day"),
    )


def series_extrema(
    spark: SparkSession, data_dir: str, direction: str = DOWNSTREAM
) -> DataFrame:
    """Return each link's minimum and maximum daily peak, the days between them and the ramp length.

    One row per link. ``ramp_days`` uses a heuristic, so it can differ widely from ``days_apart``.
    """
    return with_extremes(link_peaks(spark, data_dir, direction)).select(
        *LINK,
        series.length().cast("bigint").alias("n_days"),
        col("low").alias("min_peak"),
        col("low_day").alias("min_day"),
        col("high").alias("max_peak"),
        col("high_day").alias("max_day"),
        datediff("high_day", "low_day").alias("days_apart"),
        "ramp_days",
    )


def series_vectors(
    spark: SparkSession, data_dir: str, direction: str = DOWNSTREAM
) -> DataFrame:
    """Collect each link's daily averages into a chronological array for use as model input.

    One row per link. Gaps aren't filled.
    """
    return series.pack_series(
        link_daily(spark, data_dir, direction), LINK, "average"
    ).select(
        *LINK,
        series.length().cast("bigint").alias("n_days"),
        "days",
        col("values").alias("averages"),
    )


def series_gaps(
    spark: SparkSession, data_dir: str, direction: str = DOWNSTREAM
) -> DataFrame:
    """List the missing date ranges in each link's history, which the models would ignore.

    One row per link and gap.
    """
    previous_day = F.lag("day").over(Window.partitionBy(*LINK).orderBy("day"))
    intervals = link_daily(spark, data_dir, direction).withColumn(
        "previous_day", previous_day
    )
    return intervals.select(
        *LINK,
        date_add("previous_day", 1).alias("gap_start"),
        date_sub("day", 1).alias("gap_end"),
        (datediff("day", "previous_day") - 1).alias("missing_days"),
    ).filter(col("missing_days") > 0)


def fill_history_gaps(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    direction: str = DOWNSTREAM,
) -> DataFrame:
    """Write each link's daily peaks with gaps filled, so that one model step is one day.

    One row per link and day in its observed date range. Missing days are linearly interpolated
    between the adjacent peaks. ``gap_days`` is the length of the gap, or 0 on an observed day.
    """
    day_window = Window.partitionBy(*LINK).orderBy("day")
    days_to_next = coalesce(datediff(lead("day").over(day_window), "day"), lit(1))
    peak_delta = zeroifnull(lead("peak").over(day_window) - col("peak"))
    day_offset = col("passed")
    filled = materialize(
        link_daily(spark, data_dir, direction)
        .withColumns({"span": days_to_next, "rise": peak_delta})
        .withColumn("passed", explode(sequence(lit(0), col("span") - 1)))
        .select(
            *LINK,
            date_add("day", day_offset).alias("day"),
            (col("peak") + col("rise") * day_offset / col("span")).alias("value"),
            when(day_offset > 0, col("span") - 1).otherwise(0).alias("gap_days"),
        )
    )
    files = SeriesFiles(spark, output or new_folder(spark, "filled"))
    files.histories(padded_dates=True).replace(filled.drop("gap_days"), then_by=["day"])
    return filled


def series_readiness(
    spark: SparkSession, data_dir: str, direction: str = DOWNSTREAM
) -> DataFrame:
    """Report each link's forecast readiness: validity, history length, variability and freshness.

    One row per link, including links with no valid readings. ``days_behind`` is relative to the
    latest day across all links.
    """
    readings = read_readings(spark, data_dir, direction).dropna(subset=list(LINK))
    valid_day = when(is_finite(col("traffic")), col("ts").cast("date"))
    dated = readings.withColumns(
        {"day": valid_day, "capacity": finite_or_null(col("capacity"))}
    )

    def null_if_invalid(col_name: str) -> Column:
        return when(col("day").isNotNull(), col(col_name))

    link_stats = materialize(
        rollup.daily_rollup(dated)
        .groupBy(*LINK)
        .agg(
            F.sum("n_readings").alias("n_rows"),
            zeroifnull(F.sum(null_if_invalid("n_readings"))).alias("n_usable"),
            count("day").alias("n_days"),
            F.max("day").alias("last_day"),
            (F.min(null_if_invalid("peak")) == F.max(null_if_invalid("peak"))).alias(
                "is_constant"
            ),
            (count(null_if_invalid("capacity")) > 0).alias("has_threshold"),
        )
    )
    latest_day = link_stats.select(F.max("last_day")).scalar()
    return link_stats.select(
        *LINK,
        "n_rows",
        "n_usable",
        "n_days",
        "last_day",
        datediff(latest_day, "last_day").alias("days_behind"),
        "is_constant",
        "has_threshold",
        (col("n_days") >= arima.MIN_OBSERVATIONS).alias("arima_ready"),
        (col("n_days") >= _LSTM_MIN_DAYS).alias("lstm_ready"),
    )


def series_autocorrelation(
    spark: SparkSession, data_dir: str, max_lag: int = 14, direction: str = DOWNSTREAM
) -> DataFrame:
    """Compute the autocorrelation of each link's peaks to help choose model order and look-back.

    One row per link and lag. Lags are measured in observations, and ``acf`` is null for a constant
    series.
    """
    packed = series.pack_series(
        link_daily(spark, data_dir, direction),
        LINK,
        "peak",
        mean=avg("peak"),
        varies=F.min("peak") < F.max("peak"),
        variation=var_pop("peak") * count("*"),
    )
    n = series.length()
    lag = col("lag")
    mean = col("mean")
    products = zip_with(
        arrays.between("values", lag + 1, n),
        arrays.between("values", 1, n - lag),
        lambda value, lagged_value: (value - mean) * (lagged_value - mean),
    )
    acf = when(col("varies"), try_divide(arrays.array_sum(products), "variation"))
    return (
        packed.filter(n > 1)
        .withColumn("lag", explode(series.horizon_steps(least(n - 1, lit(max_lag)))))
        .select(
            *LINK, "lag", (n - lag).cast("bigint").alias("n_pairs"), acf.alias("acf")
        )
    )


def trend_ramp_deviation(
    spark: SparkSession, data_dir: str, direction: str = DOWNSTREAM
) -> DataFrame:
    """Evaluate each link's trend ramp by its mean absolute error against the actual peaks.

    One row per link. The error covers only the ramp days with an observed peak.
    """
    low = col("low")
    high = col("high")
    ramp_days = col("ramp_days")

    def absolute_error(day: Column, peak: Column) -> Column:
        step = datediff(day, "low_day")
        ramp_value = ramp.ramp_value(step, low, high, ramp_days)
        return when(step.between(1, ramp_days), F.abs(ramp_value - peak))

    return (
        with_extremes(link_peaks(spark, data_dir, direction))
        .withColumn("errors", array_compact(zip_with("days", "values", absolute_error)))
        .select(
            *LINK,
            "ramp_days",
            date_add("low_day", ramp_days).alias("ramp_end"),
            array_max(ramp.ramp_values(low, high, ramp_days)).alias("ramp_max"),
            size("errors").cast("bigint").alias("matched_days"),
            arrays.mean("errors").alias("mean_abs_error"),
        )
    )


def lag_features(
    spark: SparkSession, data_dir: str, look_back: int = 7, direction: str = DOWNSTREAM
) -> DataFrame:
    """Build supervised samples from each link's full history of peaks, without data leakage.

    One row per peak that has ``look_back`` earlier peaks in its segment. Scaling is fitted on the
    train segment only, so backtest values can fall outside [0, 1].
    """
    split = windows.split_backtest(link_peaks(spark, data_dir, direction))
    scaled = windows.minmax_scale(split, on="train")
    samples = windows.lag_samples(
        scaled, windows.train_and_backtest(), look_back, drop_last=False
    )
    return samples.select(
        *LINK, "day", "segment", "features", "label", "y_min", "y_max"
    )
