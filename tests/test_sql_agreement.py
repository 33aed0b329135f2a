"""Every job expressible in SQL matches DuckDB on sample tables with edge-case rows added."""

import pytest

from linkcast.plans import (
    arima_reports,
    arima_reports_sql,
    incremental,
    incremental_sql,
    ingestion,
    ingestion_sql,
    issued_reports,
    issued_reports_sql,
    lstm_reports,
    lstm_reports_sql,
    series_reports,
    series_reports_sql,
)
from linkcast.streaming import monitors, monitors_sql
from tests.support import assert_same_rows

SQL = {
    ingestion.ingest_exports: ingestion_sql.CLASSIFIED_EXPORT_LINES,
    ingestion.audit_export_files: ingestion_sql.EXPORT_FILE_AUDIT,
    ingestion.load_saved_outputs: ingestion_sql.SAVED_OUTPUTS,
    incremental.upsert_readings: incremental_sql.CURRENT_READINGS,
    incremental.merge_daily_rollup: incremental_sql.MERGED_DAILY_ROLLUP,
    incremental.extend_saved_histories: incremental_sql.EXTENDED_HISTORIES,
    series_reports.daily_rollup: series_reports_sql.DAILY_ROLLUP,
    series_reports.select_link_series: series_reports_sql.CORE_LINK_SERIES,
    series_reports.capacity_threshold: series_reports_sql.CAPACITY_THRESHOLDS,
    series_reports.series_extrema: series_reports_sql.SERIES_EXTREMA,
    series_reports.series_vectors: series_reports_sql.SERIES_VECTORS,
    series_reports.series_gaps: series_reports_sql.SERIES_GAPS,
    series_reports.fill_history_gaps: series_reports_sql.FILLED_HISTORIES,
    series_reports.series_readiness: series_reports_sql.SERIES_READINESS,
    series_reports.series_autocorrelation: series_reports_sql.SERIES_AUTOCORRELATION,
    series_reports.trend_ramp_deviation: series_reports_sql.RAMP_DEVIATION,
    series_reports.lag_features: series_reports_sql.LAG_FEATURES,
    arima_reports.arima_preset_forecast: arima_reports_sql.PRESET_FORECAST,
    lstm_reports.lstm_input_windows: lstm_reports_sql.INPUT_WINDOWS,
    lstm_reports.lstm_lag_samples: lstm_reports_sql.LAG_SAMPLES,
    issued_reports.issued_forecast_breach: issued_reports_sql.ISSUED_BREACHES,
    issued_reports.issued_forecast_accuracy: issued_reports_sql.FORECAST_ACCURACY,
    issued_reports.breach_warning_outcomes: issued_reports_sql.WARNING_OUTCOMES,
    issued_reports.saved_chart_table: issued_reports_sql.SAVED_CHART,
    monitors.stream_export_peaks: monitors_sql.EXPORT_PEAKS,
    monitors.stream_corrected_rollup: monitors_sql.CORRECTED_ROLLUP,
    monitors.stream_capacity_alerts: monitors_sql.CAPACITY_ALERTS,
    monitors.stream_silent_links: monitors_sql.SILENT_LINKS,
}


@pytest.mark.parametrize("job", SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, tables, job):
    expected = tables.query(SQL[job])
    assert expected.num_rows > 0
    assert_same_rows(job(spark, tables.dir), expected)


@pytest.mark.parametrize(
    "job",
    [
        series_reports.series_extrema,
        incremental.merge_daily_rollup,
        monitors.stream_silent_links,
    ],
    ids=lambda job: job.__name__,
)
def test_job_supports_upstream_and_rejects_invalid_direction(spark, odd, job):
    expected = odd.query(
        SQL[job].replace("direction = 'downstream'", "direction = 'upstream'")
    )
    assert_same_rows(job(spark, odd.dir, direction="upstream"), expected)
    with pytest.raises(ValueError, match="direction"):
        job(spark, odd.dir, direction="sideways")
