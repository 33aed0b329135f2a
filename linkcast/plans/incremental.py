"""Jobs that incrementally update stored tables from new and late-arriving readings.

Three of the jobs split their input into two loads by ``received_at``: a backfill of everything
before ``cutoff``, and an incremental load of the rest. Loads already applied to ``output`` are
skipped, so the jobs are idempotent. To apply further loads, call the stores directly.
Each ``direction`` needs a separate ``output``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from linkcast.file_kinds import HISTORIES
from linkcast.functions.text import parse_folder_path
from linkcast.links import DOWNSTREAM, FOLDER_KEYS, LINK
from linkcast.operators import arima, saved_lines, series
from linkcast.operators.rollup import usable_readings
from linkcast.plans.inputs import link_daily
from linkcast.sinks.stored_table import BucketedTable
from linkcast.sinks.stores import LINK_SCHEMA, ReadingStore, RollupStore, load_id
from linkcast.sources.saved import read_saved_lines
from linkcast.sources.tables import read_readings
from linkcast.workspace import new_folder

_BACKFILL, _INCREMENT = 1, 2


def upsert_readings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = "2024-03-01 12:00",
    direction: str = DOWNSTREAM,
) -> DataFrame:
    """Upsert late and corrected rows into a table holding the latest version of each reading.

    Returns the table after both loads: one row per link and ``ts``.
    """
    store = ReadingStore(spark, output or new_folder(spark, "readings"))
    for load_no, readings in _split_loads(
        read_readings(spark, data_dir, direction), cutoff
    ):
        store.load(readings, load_no)
    return store.table.read().select(*LINK, "ts", "traffic", "capacity", "received_at")


def merge_daily_rollup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = "2024-03-01 12:00",
    direction: str = DOWNSTREAM,
) -> DataFrame:
    """Merge new and late readings into a stored daily rollup, without rereading earlier ones.

    One row per link and day. ``action`` indicates whether the incremental load ``kept``,
    ``inserted`` or ``updated`` the row.
    """
    store = RollupStore(spark, output or new_folder(spark, "rollup"))
    for load_no, readings in _split_loads(
        read_readings(spark, data_dir, direction), cutoff
    ):
        store.load(readings, load_no)
    action = (
        when(col("last_load") < _INCREMENT, "kept")
        .when(col("first_load") < _INCREMENT, "updated")
        .otherwise("inserted")
    )
    metric_cols = ("n_readings", "average", "peak", "capacity")
    return store.daily().select(*LINK, "day", *metric_cols, action.alias("action"))


def refresh_changed_forecasts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = "2024-03-11",
    horizon: int = arima.DEFAULT_HORIZON,
    direction: str = DOWNSTREAM,
) -> DataFrame:
    """Refresh stored ARIMA forecasts by refitting only the links with new readings.

    One row per fitted link and step. ``refreshed`` indicates whether the incremental load
    replaced the row.
    """
    output = output or new_folder(spark, "refreshed")
    for load_no, readings in _split_loads(
        read_readings(spark, data_dir, direction), cutoff
    ):
        refresh_forecasts(readings, load_no, output, horizon)
    forecasts = series.forecast_rows(stored_forecasts(spark, output).read())
    is_refreshed = (col("load_no") >= _INCREMENT).alias("refreshed")
    return forecasts.select(
        *LINK, "step", "day", "forecast", is_refreshed, *arima.COEFFICIENTS
    )


def refresh_forecasts(
    readings: DataFrame, load_no: int, root: str, horizon: int
) -> None:
    """Merge a load into the rollup under ``root`` and replace the affected links' forecasts."""
    daily_df = RollupStore(readings.sparkSession, root).load_and_reread(
        readings, load_no
    )
    models = arima.fit(series.pack_series(daily_df, LINK, "peak"))
    forecasts = models.filter(arima.is_fitted()).select(
        *LINK,
        lit(load_no).cast("bigint").alias("load_no"),
        "last_day",
        *arima.COEFFICIENTS,
        arima.forecast_values(horizon).alias("forecasts"),
    )
    stored_forecasts(readings.sparkSession, root).replace(forecasts, load_id(load_no))


def stored_forecasts(spark: SparkSession, root: str) -> BucketedTable:
    """Return the forecast table under ``root``.

    One row per link, with its model, its forecast and the load that last updated them.
    """
    schema = (
        f"{LINK_SCHEMA}, load_no bigint, last_day date, "
        "intercept double, ar double, ma double, forecasts array<double>"
    )
    return BucketedTable(spark, f"{root}/forecasts", schema, LINK)


def extend_saved_histories(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    direction: str = DOWNSTREAM,
) -> DataFrame:
    """Merge the daily peaks of newer readings into the saved histories and store the result.

    One row per folder and day. A measured peak takes precedence over a saved value, and
    ``action`` indicates whether the day was ``kept``, ``inserted`` or ``replaced``. Links without
    a folder are excluded. Days merged into ``output`` by earlier runs are retained; a day
    measured twice keeps the higher peak.
    """
    lines = read_saved_lines(spark, data_dir, HISTORIES)
    folders = (
        lines.select("folder")
        .distinct()
        .select("folder", *parse_folder_path(col("folder")))
    )
    daily_df = link_daily(spark, data_dir, direction)
    peaks = folders.join(daily_df, list(LINK)).select("folder", "day", "peak")
    action = (
        when(col("peak").isNull(), "kept")
        .when(col("value").isNull(), "inserted")
        .otherwise("replaced")
    )
    merged_df = (
        saved_lines.history_by_day(lines)
        .join(peaks, ["folder", "day"], "full")
        .select(
            "folder",
            "day",
            coalesce("peak", "value").alias("value"),
            action.alias("action"),
        )
    )
    schema = "folder string, day date, value double, action string"
    table = BucketedTable(
        spark, output or new_folder(spark, "extended"), schema, FOLDER_KEYS
    )
    table.merge(merged_df, _merge_daily_peaks, then_by=["day"])
    return table.read()


def _merge_daily_peaks(stored: DataFrame, new: DataFrame) -> DataFrame:
    measured_peak = when(col("action") != "kept", col("value"))
    combined_df = stored.withColumn("is_new", lit(False)).union(
        new.withColumn("is_new", lit(True))
    )
    best_record = max_by(
        struct("value", "action"), struct(measured_peak, "is_new")
    ).alias("best")
    return (
        combined_df.groupBy("folder", "day")
        .agg(best_record)
        .select("folder", "day", "best.*")
    )


def _split_loads(raw_readings: DataFrame, cutoff: str) -> list[tuple[int, DataFrame]]:
    readings = usable_readings(raw_readings)
    is_backfill = col("received_at") < lit(cutoff).cast("timestamp_ntz")
    return [
        (_BACKFILL, readings.filter(is_backfill)),
        (_INCREMENT, readings.filter(~is_backfill)),
    ]
