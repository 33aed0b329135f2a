"""Streaming monitors that read an input table and incrementally update a table under ``output``.

Each monitor returns its table after processing all available input. When restarted with the same
``output``, it processes only new files. ``files_per_batch`` limits the micro-batch size, and
``every`` keeps the monitor running at that trigger interval. Each ``direction`` requires a
separate ``output``.

Readings can arrive weeks late and must not be dropped, so no watermark can be used to expire
state. State that grows over time is therefore merged incrementally into a stored table, and only
state with one entry per link is kept in the streaming state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval, struct

from linkcast.links import DIRECTED_LINK_KEYS, DOWNSTREAM, LINK
from linkcast.operators import arima, breach, export_lines
from linkcast.operators.rollup import (
    daily_totals,
    exceeds_own_capacity,
    usable_readings,
)
from linkcast.parallelism import run_concurrently
from linkcast.sinks.stored_table import BucketedTable, KeyedTable, WeeklyTable
from linkcast.sinks.stores import (
    LINK_SCHEMA,
    ReadingStore,
    RollupStore,
    load_id,
    quarantine_table,
)
from linkcast.sources.exports import stream_exports
from linkcast.sources.tables import union_directions, readings_table, stream_table
from linkcast.streaming.runner import run_stream
from linkcast.workspace import materialize, new_folder


def stream_export_peaks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    header: str = export_lines.STANDARD_HEADER,
) -> DataFrame:
    """Stream CSV exports and update each link's daily peak and capacity.

    ``source`` contains an ``export_lines`` table or the CSV files. Returns one row per link and
    day. Lines with invalid numbers or dates are quarantined. A stream has no first line to infer
    the header from, so ``header`` specifies the line to skip.
    """
    output = output or new_folder(spark, "export-peaks")
    rollup = RollupStore(spark, output)
    quarantine = quarantine_table(spark, output)
    exports, extract_lines = stream_exports(spark, source, files_per_batch)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        rows = export_lines.with_rejects(
            export_lines.classify_lines(extract_lines(batch_df), header)
        )
        totals = materialize(daily_totals(rows, export_lines.KEYS_WITH_REJECT))
        run_concurrently(
            spark,
            lambda: rollup.load_totals(export_lines.accepted(totals), batch_id),
            lambda: quarantine.append(export_lines.rejected(totals), load_id(batch_id)),
        )

    run_stream(exports, write_batch, output, every)
    return rollup.daily().select(*LINK, "day", "n_readings", "peak", "capacity")


def stream_corrected_rollup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    direction: str = DOWNSTREAM,
) -> DataFrame:
    """Update daily averages and peaks as readings are redelivered and corrected.

    Returns one row per link and day, aggregated over the latest version of each poll. A correction
    can lower a peak, so the link-days affected by a batch are recomputed from the stored versions.
    """
    output = output or new_folder(spark, "corrected-rollup")
    reading_store = ReadingStore(spark, output)
    table = corrected_days(spark, output)

    def write_batch(readings: DataFrame, batch_id: int) -> None:
        reading_store.load(readings, batch_id)
        daily = reading_store.daily(
            materialize(readings.select(*table.keys).distinct())
        )
        n_polls = col("n_readings").alias("n_polls")
        table.replace(
            daily.select(*table.keys, n_polls, "average", "peak"), load_id(batch_id)
        )

    run_stream(
        _readings(spark, data_dir, direction, files_per_batch),
        write_batch,
        output,
        every,
    )
    return table.read()


def stream_capacity_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Raise an alert as soon as a reading exceeds the capacity reported with it.

    Returns one row per direction, link and day. Further overloads are merged into that day's
    existing alert, and later corrections never retract an alert.
    """
    output = output or new_folder(spark, "alerts")
    table = alerts(spark, output)

    def merge_alerts(df: DataFrame) -> DataFrame:
        return df.groupBy(*table.keys).agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max("worst_ratio").alias("worst_ratio"),
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.accumulate(merge_alerts(batch_df), merge_alerts, load_id(batch_id))

    overloads = (
        union_directions(
            lambda direction: _readings(spark, data_dir, direction, files_per_batch)
        )
        .filter(exceeds_own_capacity())
        .select(
            *table.keys,
            col("ts").alias("first_ts"),
            col("ts").alias("last_ts"),
            (col("traffic") / col("capacity")).alias("worst_ratio"),
        )
    )
    run_stream(overloads, write_batch, output, every)
    return table.read()


def stream_silent_links(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    silent_hours: int = 48,
    direction: str = DOWNSTREAM,
) -> DataFrame:
    """Track each link's latest reading and flag links that have stopped reporting.

    Returns one row per link. Inactivity is measured against the latest event time across all
    links, not wall-clock time, so a delayed feed doesn't flag the whole network as silent. Use
    ``silent_links`` to get the same report while the monitor is running.
    """
    output = output or new_folder(spark, "last-heard")
    table = last_heard(spark, output)
    latest = F.max(
        struct(col("ts").alias("last_ts"), col("traffic").alias("last_traffic"))
    )
    updates = (
        _readings(spark, data_dir, direction, files_per_batch)
        .groupBy(*LINK)
        .agg(latest.alias("latest"))
        .select(*LINK, "latest.*")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Streaming state only advances if the batch is evaluated, even if it was already written.
        table.replace(materialize(batch_df), load_id(batch_id))

    run_stream(updates, write_batch, output, every)
    return silent_links(spark, output, silent_hours)


def stream_breach_watch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    horizon: int = arima.DEFAULT_HORIZON,
    direction: str = DOWNSTREAM,
) -> DataFrame:
    """Refresh each link's ARIMA forecast and breach warning as its readings arrive.

    Returns one row per link. Each batch refits only the links that have readings in that batch.
    """
    output = output or new_folder(spark, "breach-watch")
    rollup = RollupStore(spark, output)
    table = breach_warnings(spark, output)

    def write_batch(readings: DataFrame, batch_id: int) -> None:
        warnings = breach.arima_warnings(
            rollup.load_and_reread(readings, batch_id), LINK, horizon
        )
        table.replace(warnings, load_id(batch_id))

    run_stream(
        _readings(spark, data_dir, direction, files_per_batch),
        write_batch,
        output,
        every,
    )
    return table.read()


def corrected_days(spark: SparkSession, root: str) -> KeyedTable:
    """Return the output table of :func:`stream_corrected_rollup`."""
    schema = f"{LINK_SCHEMA}, day date, n_polls bigint, average double, peak double"
    path = f"{root}/corrected_days"
    return KeyedTable(spark, path, schema, (*LINK, "day"), period="day", bucket_by=LINK)


def alerts(spark: SparkSession, root: str) -> WeeklyTable:
    """Return the output table of :func:`stream_capacity_alerts`."""
    schema = (
        f"direction string, {LINK_SCHEMA}, day date, "
        "first_ts timestamp_ntz, last_ts timestamp_ntz, worst_ratio double"
    )
    return WeeklyTable(spark, f"{root}/alerts", schema, (*DIRECTED_LINK_KEYS, "day"))


def last_heard(spark: SparkSession, root: str) -> BucketedTable:
    """Return the output table of :func:`stream_silent_links`."""
    schema = f"{LINK_SCHEMA}, last_ts timestamp_ntz, last_traffic double"
    return BucketedTable(spark, f"{root}/last_heard", schema, LINK)


def silent_links(spark: SparkSession, root: str, silent_hours: int = 48) -> DataFrame:
    """Read :func:`last_heard` as of the last batch and add ``is_silent``. Safe while streaming."""
    links = last_heard(spark, root).read()
    cutoff = links.select(F.max("last_ts") - make_dt_interval(hours=lit(silent_hours)))
    return links.withColumn("is_silent", col("last_ts") < cutoff.scalar())


def breach_warnings(spark: SparkSession, root: str) -> BucketedTable:
    """Return the output table of :func:`stream_breach_watch`."""
    schema = (
        f"{LINK_SCHEMA}, threshold double, last_day date, peak_forecast double, "
        "will_breach boolean, first_breach_day date, intercept double, ar double, ma double"
    )
    return BucketedTable(spark, f"{root}/warnings", schema, LINK)


def _readings(
    spark: SparkSession, data_dir: str, direction: str, files_per_batch: int | None
) -> DataFrame:
    raw_readings = stream_table(
        spark, data_dir, readings_table(direction), files_per_batch
    )
    return usable_readings(raw_readings)
