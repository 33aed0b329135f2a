"""Batch processing of forecast requests, each with its own link and settings."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    nullif,
    sequence,
    struct,
    when,
    xxhash64,
)

from linkcast.links import LABELLED_LINK_KEYS, LINK
from linkcast.operators import arima, export_lines, lstm, series
from linkcast.operators.forecast import READING_ORDER
from linkcast.operators.histories import build_histories
from linkcast.operators.rollup import (
    daily_totals,
    merge_daily_totals,
    with_average_and_peak,
)
from linkcast.operators.skew import join_salted
from linkcast.parallelism import run_concurrently
from linkcast.plans.export_run import ExportRun
from linkcast.plans.link_folders import add_lstm_forecasts
from linkcast.sinks import link_files
from linkcast.sinks.folder_tree import REQUESTS_FOLDER, FolderTree
from linkcast.sinks.link_files import LINES_PER_DRAFT, file_rows
from linkcast.sinks.stored_table import BucketedTable
from linkcast.sources.tables import read_table
from linkcast.workspace import materialize, new_folder

# Requests with the same values for these keys share one history and one model.
_VARIANT_KEYS = [*LINK, "base", "trend"]
_LEVELS = ("request_id", *LABELLED_LINK_KEYS)
# The join copies the full history to each request, so even a few requests per key can cause skew.
_REQUESTS_PER_SALT = 200
_MAX_BROADCAST_LINKS = 200_000
# Maximum number of doubles per array, given Spark's 2 GB limit on a single value.
_CELL_VALUES = 250_000_000


@dataclass(frozen=True, kw_only=True)
class RequestedExports(ExportRun):
    """An export run filtered to the requested ``links``.

    ``accepted`` returns their daily totals, or per-reading rows for links with ``wants_readings``.
    """

    links: DataFrame

    def _reduced(self, classified: DataFrame) -> DataFrame:
        can_broadcast = self.links.count() <= _MAX_BROADCAST_LINKS
        links = broadcast(self.links) if can_broadcast else self.links
        rows = export_lines.with_rejects(
            classified, xxhash64("file_name", "line_no").alias("at")
        )
        raw_keys = {
            name: when(col("wants_readings"), col(name)) for name in ("ts", "at")
        }
        filtered = rows.join(links, list(LINK), "left").filter(
            col("wants_readings").isNotNull() | col("reject").isNotNull()
        )
        return daily_totals(
            filtered.withColumns(raw_keys), [*export_lines.KEYS_WITH_REJECT, *raw_keys]
        )


def run_forecast_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    exports: str | None = None,
) -> DataFrame:
    """Validate and run all submitted forecast requests; invalid requests don't fail the batch.

    ``exports`` is a folder of CSV files to read instead of the ``export_lines`` table. One row
    per request; see :func:`serve_requests`.
    """
    requests = read_table(spark, data_dir, "forecast_requests")
    output = output or new_folder(spark, "requests")
    return serve_requests(requests, exports or data_dir, output).drop("reason")


def run_lstm_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    exports: str | None = None,
    horizon: int = lstm.DEFAULT_HORIZON,
    mode: str = "feedback",
) -> DataFrame:
    """Run LSTM requests end to end: write their histories, train on those files and forecast.

    Each forecast file is written next to its source history. ``mode`` is ``feedback`` or
    ``replay``. One row per trained request and step.
    """
    lstm.validate_mode(mode)
    requests = read_table(spark, data_dir, "forecast_requests").filter(
        col("model") == "LSTM"
    )
    output = output or new_folder(spark, "lstm-requests")
    _, written_files = _serve(requests, exports or data_dir, output, LINES_PER_DRAFT)
    models, _ = add_lstm_forecasts(
        request_tree(spark, output), written_files, horizon, mode
    )
    steps = series.forecast_rows(models).select(*_LEVELS, "step", "day", "forecast")
    return steps.withColumn("request_id", col("request_id").cast("bigint"))


def request_tree(spark: SparkSession, output: str) -> FolderTree:
    """Return the request output tree, ``output/requests/request_id/cbu/phub/cmts/macdomain``."""
    return FolderTree(spark, f"{output}/{REQUESTS_FOLDER}", _LEVELS)


def request_reports(spark: SparkSession, output: str) -> BucketedTable:
    """Return the table that records the outcome of every request processed under ``output``."""
    schema = (
        "request_id bigint, status string, history_rows bigint, history_max double, last_day date, "
        "threshold double, forecast_rows int, forecast array<double>, reason string"
    )
    return BucketedTable(spark, f"{output}/report", schema, ["request_id"])


def serve_requests(
    raw_requests: DataFrame,
    exports: str,
    output: str,
    lines_per_draft: int = LINES_PER_DRAFT,
) -> DataFrame:
    """Write each request's files, then store and return a report with one row per request.

    ``status`` is ``invalid``, with a ``reason``; ``no_data`` for an unknown link; ``too_short``
    if ARIMA has fewer than five observations; or ``done``. LSTM requests produce history and
    threshold files for :func:`add_lstm_forecasts`. Every file is a single ``part-00000``, rendered
    by tasks in chunks of ``lines_per_draft`` lines. A forecast that exceeds Spark's array size
    limit is written to its file but omitted from the report.
    """
    return _serve(raw_requests, exports, output, lines_per_draft)[0]


def validate_requests(raw_requests: DataFrame) -> DataFrame:
    """Parse request arguments into typed columns and add a ``reason`` for each invalid request.

    A ``base`` other than ``average`` or ``peak`` means no aggregation. Only ARIMA uses the horizon.
    """
    model, trend, base, horizon = (
        col(name) for name in ("model", "trend", "base", "horizon")
    )
    parsed_horizon = when(horizon.rlike(r"\A[0-9]+\z"), horizon.try_cast("int"))
    ignores_horizon = ~model.eqNullSafe("ARIMA")
    rules = {
        f"{name} is missing": col(name).isNotNull()
        for name in (*LABELLED_LINK_KEYS, "base")
    } | {
        "model must be ARIMA or LSTM": model.isin("ARIMA", "LSTM"),
        "trend must be True or False": trend.isin("True", "False"),
        "horizon must be a positive 32-bit integer": ignores_horizon
        | (parsed_horizon > 0),
    }
    violations = (
        when(~is_valid.eqNullSafe(True), reason) for reason, is_valid in rules.items()
    )
    return raw_requests.select(
        *_LEVELS,
        "model",
        parsed_horizon.alias("horizon"),
        when(base.isin("average", "peak"), base).otherwise("raw").alias("base"),
        (trend == "True").alias("trend"),
        nullif(concat_ws("; ", *violations), lit("")).alias("reason"),
    )


def _serve(
    raw_requests: DataFrame, exports: str, output: str, lines_per_draft: int
) -> tuple[DataFrame, DataFrame]:
    """Process the requests and return the report and a listing of the files written."""
    spark = raw_requests.sparkSession
    requests = materialize(validate_requests(raw_requests))
    valid = requests.filter(col("reason").isNull())
    variants = valid.groupBy(*_VARIANT_KEYS).agg(
        bool_or(_wants_arima()).alias("needs_model")
    )
    links = valid.groupBy(*LINK).agg(bool_or(_is_unpacked()).alias("wants_readings"))
    run = RequestedExports(spark, exports, output, links=links)
    totals = run.accepted()
    copy_index = explode(sequence(lit(1), "n_readings"))
    readings = totals.dropna(subset="at").select(
        "*", col("highest").alias("traffic"), copy_index
    )

    histories, raw_models, raw_files, _ = run_concurrently(
        spark,
        lambda: materialize(_fit_histories(totals, variants)),
        lambda: arima.fit_readings(readings, LINK, READING_ORDER),
        lambda: link_files.raw_history_files(readings, LINK, lines_per_draft),
        run.write_quarantine,
    )
    enriched = _with_raw_parts(histories, raw_models, raw_files)
    results = materialize(
        join_salted(valid, enriched, _VARIANT_KEYS, "left", _REQUESTS_PER_SALT)
    )
    written_files = request_tree(spark, output).write(
        _build_output_files(results, lines_per_draft)
    )
    report = _build_report(results, requests.filter(col("reason").isNotNull()))
    request_reports(spark, output).replace(report)
    return report, written_files


def _fit_histories(totals: DataFrame, variants: DataFrame) -> DataFrame:
    """Build each variant's history and fit ARIMA to the packed histories that need a model.

    One row per variant whose link has readings.
    """
    daily = with_average_and_peak(merge_daily_totals(totals)).join(variants, list(LINK))
    histories = build_histories(daily, variants.columns, col("base"), col("trend"))
    # Preserve n_obs and last_day: the fit only reports them for its input, which may be empty.
    with_stats = histories.withColumn("facts", struct("n_obs", "last_day"))
    fitted = arima.fit(with_stats, when(col("needs_model"), series.length()))
    return (
        fitted.drop("n_obs", "last_day", "residuals")
        .select("*", "facts.*")
        .drop("facts")
    )


def _with_raw_parts(
    histories: DataFrame, models: DataFrame, files: DataFrame
) -> DataFrame:
    """Join the unpacked variants (raw readings, no trend) to their models and history files."""
    raw_file = struct("subfolder", "text", "drafts").alias("raw_file")
    unpacked = (
        histories.filter(_is_unpacked())
        .drop(*arima.MODEL_COLUMNS)
        .join(models.select(*LINK, *arima.MODEL_COLUMNS), list(LINK), "left")
        .join(files.select(*LINK, raw_file), list(LINK))
    )
    return histories.filter(~_is_unpacked()).unionByName(
        unpacked, allowMissingColumns=True
    )


def _build_output_files(results: DataFrame, lines_per_draft: int) -> DataFrame:
    is_chunked = _has_forecast() & (col("horizon") > lines_per_draft)
    request_files = file_rows(
        coalesce("raw_file", link_files.history_file(is_ramp=col("trend"))),
        when(~is_chunked, link_files.forecast_file(date_first=False)),
        link_files.threshold_file(),
    )
    inline = results.withColumn("forecasts", _forecast_up_to(lines_per_draft))
    chunked = link_files.long_forecast_files(
        results.filter(is_chunked), _LEVELS, lines_per_draft
    )
    return (
        inline.select(*_LEVELS, request_files)
        .dropna(subset="subfolder")
        .unionByName(chunked)
    )


def _build_report(results: DataFrame, invalid_requests: DataFrame) -> DataFrame:
    has_history = col("n_obs").isNotNull()
    status = (
        when(col("reason").isNotNull(), "invalid")
        .when(~has_history, "no_data")
        .when(_wants_arima() & ~_has_forecast(), "too_short")
        .otherwise("done")
    )
    return results.unionByName(invalid_requests, allowMissingColumns=True).select(
        "request_id",
        status.alias("status"),
        col("n_obs").alias("history_rows"),
        col("highest").alias("history_max"),
        "last_day",
        "threshold",
        when(_has_forecast(), col("horizon"))
        .when(has_history, 0)
        .alias("forecast_rows"),
        _forecast_up_to(_CELL_VALUES).alias("forecast"),
        "reason",
    )


def _forecast_up_to(max_horizon: int) -> Column:
    can_forecast = _has_forecast() & (col("horizon") <= max_horizon)
    return when(can_forecast, arima.forecast_values(col("horizon")))


def _has_forecast() -> Column:
    return _wants_arima() & col("ar").isNotNull()


def _wants_arima() -> Column:
    return col("model") == "ARIMA"


def _is_unpacked() -> Column:
    return (col("base") == "raw") & ~col("trend")
