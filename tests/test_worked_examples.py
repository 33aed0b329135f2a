"""Check reports against hand-computed results, covering ties, nulls and boundary values."""

from datetime import date, datetime
from math import nan

import pytest

from linkcast.plans import incremental, ingestion, issued_reports, series_reports
from linkcast.streaming import monitors
from tests.support import Tables, close

# (link, day in January, hour, capacity, traffic). Link "a" has no valid reading on days 5 and 6.
POLLS = [
    ("a", 1, 0, 100.0, 100.0),
    ("a", 2, 0, 100.0, 130.0),
    ("a", 2, 6, None, 10.0),
    ("a", 3, 0, None, 130.0),
    ("a", 4, 0, 80.0, 110.0),
    ("a", 5, 0, 500.0, nan),
    ("a", 7, 0, 100.0, 140.0),
    ("b", 1, 0, 100.0, 10.0),
    ("b", 3, 0, 100.0, 30.0),
    ("b", 5, 0, 100.0, 50.0),
    ("c", 1, 0, None, -5.0),
    ("c", 4, 23, None, -7.0),
    ("d", 2, 0, 10.0, None),
]
FORECASTS = {
    "a": ["100,1/1/2024", "90,1/2/2024", "150,1/2/2024", "200,1/5/2024"],
    "b": ["1/3/2024,45", "1/5/2024,NaN", "2/30/2024,99"],
    "c": ["1/1/2024,4"],
    "d": [""],
}
THRESHOLDS = {"a": "100", "b": "30", "c": "NaN", "e": "5"}


def jan(day):
    return date(2024, 1, day)


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    def make_reading(link, day, hour, capacity, traffic):
        ts = datetime(2024, 1, day, hour)
        return "U", "H", "C", link, ts, capacity, traffic, 0.0, ts

    # Synthetic export lines, two of them deliberately corrupt.
    valid_line = "U,H,C,a,1/1/2024,1,2,3"
    files = {
        "x": ["head", valid_line, valid_line, "U,H"],
        "y": [valid_line, "head", valid_line + "x", valid_line.replace("1/1", "2/30")],
    }
    tables = Tables.write(
        tmp_path_factory.mktemp("worked"),
        downstream_readings=[make_reading(*poll) for poll in POLLS],
        export_lines=[
            (name, *line)
            for name, lines in files.items()
            for line in enumerate(lines, 1)
        ],
        issued_forecasts=[
            (f"U/H/C/{link}", *line)
            for link, lines in FORECASTS.items()
            for line in enumerate(lines, 1)
        ],
        saved_capacities=[(f"U/H/C/{link}", line) for link, line in THRESHOLDS.items()],
        saved_histories=[("U/H/C/b", 1, "1/3/2024,7"), ("U/H/C/b", 2, "01/03/2024,6")],
    )

    def run_job(job, **options):
        df = job(spark, tables.dir, **options).drop("direction", "phub", "cmts")
        return [tuple(row) for row in df.orderBy(df.columns[:2]).collect()]

    return run_job


def approx_rows(rows):
    return [tuple(close(v) if isinstance(v, float) else v for v in row) for row in rows]


def test_gaps_are_detected_and_linearly_interpolated(result):
    assert result(series_reports.series_gaps) == [
        ("a", jan(5), jan(6), 2),
        ("b", jan(2), jan(2), 1),
        ("b", jan(4), jan(4), 1),
        ("c", jan(2), jan(3), 2),
    ]
    filled = result(series_reports.fill_history_gaps)
    assert [row[2:] for row in filled[3:7]] == [(110, 0), (120, 2), (130, 2), (140, 0)]
    assert [row[2] for row in filled[7:]] == [10, 20, 30, 40, 50, 0, 0, 0, 0]


def test_readiness_includes_links_without_valid_readings(result):
    assert result(series_reports.series_readiness) == [
        ("a", 7, 6, 5, jan(7), 0, False, True, True, False),
        ("b", 3, 3, 3, jan(5), 2, False, True, False, False),
        ("c", 2, 2, 2, jan(4), 3, True, False, False, False),
        ("d", 1, 0, 0, None, None, None, False, False, False),
    ]


def test_rollup_merge_updates_day_spanning_load_cutoff(result):
    assert result(incremental.merge_daily_rollup, cutoff="2024-01-02 06:00")[:3] == [
        ("a", jan(1), 1, 100, 100, 100, "kept"),
        ("a", jan(2), 2, 70, 130, 100, "updated"),
        ("a", jan(3), 1, 130, 130, None, "inserted"),
    ]


def test_link_is_not_flagged_silent_at_exactly_48_hours(result):
    assert [row[-1] for row in result(monitors.stream_silent_links)] == [
        False,
        False,
        True,
    ]


def test_alerts_use_per_reading_capacity(result):
    alerts = [(row[1], row[-1]) for row in result(monitors.stream_capacity_alerts)]
    assert alerts == [(jan(2), 1.3), (jan(4), 1.375), (jan(7), 1.4)]


def test_audit_attributes_duplicate_to_later_file(result):
    assert result(ingestion.audit_export_files) == [
        ("x", 4, 2, 1, 1, 0, 0, 1, None, True),
        ("y", 4, 1, 1, 0, 1, 1, 1, 3, False),
    ]


def test_issued_forecast_keeps_last_line_for_duplicate_date(result):
    assert result(issued_reports.issued_forecast_breach) == [
        ("U/H/C/a", 100, 3, 200, 2, True, jan(2)),
        ("U/H/C/b", 30, 1, 45, 1, True, jan(3)),
        ("U/H/C/c", None, 1, 4, None, None, None),
        ("U/H/C/d", None, 0, None, None, None, None),
        ("U/H/C/e", 5, 0, None, None, None, None),
    ]


def test_only_days_with_a_measured_peak_are_scored(result):
    assert result(issued_reports.issued_forecast_accuracy) == approx_rows(
        [
            ("ARIMA", 1, 1, 0, 0, 0),
            ("ARIMA", 2, 1, 20, 20, 20),
            ("LSTM", 1, 2, 9.5, 9.5, 120.5**0.5),
        ]
    )


def test_warning_is_false_alarm_when_peak_equals_threshold(result):
    assert result(issued_reports.breach_warning_outcomes) == [
        ("U/H/C/a", 100, 2, jan(2), jan(2), "hit"),
        ("U/H/C/b", 30, 1, jan(3), None, "false_alarm"),
    ]


def test_chart_uses_max_saved_value_per_day(result):
    assert result(issued_reports.saved_chart_table) == [
        ("U/H/C/a", jan(1), None, 100, 100),
        ("U/H/C/a", jan(2), None, 150, 100),
        ("U/H/C/a", jan(5), None, 200, 100),
        ("U/H/C/b", jan(3), 7, 45, 30),
        ("U/H/C/c", jan(1), None, 4, None),
    ]
