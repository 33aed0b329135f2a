import re
from pathlib import Path
from statistics import mean

from linkcast.file_kinds import HISTORIES
from linkcast.links import LINK
from linkcast.plans import request_jobs
from linkcast.plans.ingestion import load_saved_outputs
from linkcast.plans.inputs_sql import DAILY_EXPORTS, DATE_PATTERN
from linkcast.plans.lstm_reports import lstm_forecast_job
from linkcast.sinks.folder_tree import FolderTree
from linkcast.sources.saved import read_saved_lines
from linkcast.sources.tables import SCHEMAS, read_table
from tests import brute_force
from tests.odd_tables import CORE
from tests.support import Tables, checked_fit, close, column_values, days_after, groups

READINGS = f"""WITH {DAILY_EXPORTS}
    SELECT * FROM readings ORDER BY day, regexp_replace(ts, '^{DATE_PATTERN}', ''), traffic"""


def is_valid(request):
    horizon = (
        int(request.horizon) if re.fullmatch("[0-9]+", request.horizon or "") else 0
    )
    return (
        None
        not in (
            request.cbu,
            request.phub,
            request.cmts,
            request.macdomain,
            request.base,
        )
        and request.trend in ("True", "False")
        and (
            request.model == "LSTM"
            or (request.model == "ARIMA" and 0 < horizon < 2**31)
        )
    )


def expected_history(request, readings):
    days, values = column_values(readings, "day"), column_values(readings, "traffic")
    if request.base in ("average", "peak"):
        traffic_by_day = {day: [] for day in days}
        for reading in readings:
            traffic_by_day[reading.day].append(reading.traffic)
        aggregate = (
            mean if request.base == "average" else lambda traffic: max(0.0, *traffic)
        )
        days, values = list(traffic_by_day), list(
            map(aggregate, traffic_by_day.values())
        )
    if request.trend == "True":
        start, values = brute_force.expected_ramp(days, values)
        days = days_after(start, len(values))
    return days, values


def requests_with_readings(tables):
    """Yield (request, readings) pairs; readings is None if the request is invalid or unmatched."""
    readings_by_link = tables.groups(READINGS)
    for (request,) in tables.groups("FROM forecast_requests", ["request_id"]).values():
        link = request.phub, request.cmts, request.macdomain
        yield request, readings_by_link.get(link) if is_valid(request) else None


def arima_requests(spark, horizons, base="peak"):
    rows = [(n, "B1", *CORE, str(n), base, "ARIMA", "False") for n in horizons]
    return spark.createDataFrame(rows, SCHEMAS["forecast_requests"])


def list_part_files(output_dir, request, subfolder):
    return sorted(
        Path(output_dir).glob(
            f"requests/{request.request_id}/*/*/*/*/{subfolder}/part-*"
        )
    )


def read_part_columns(part_files):
    rows = [
        line.split(",") for path in part_files for line in path.read_text().splitlines()
    ]
    return [list(column) for column in zip(*rows, strict=True)]


def plain(day):
    return f"{day.month}/{day.day}/{day.year}"


def test_every_request_has_expected_report_row_and_output_files(
    spark, tables, tmp_path
):
    result_df = request_jobs.run_forecast_requests(spark, tables.dir, str(tmp_path))
    report = groups(result_df, ["request_id"])
    for request, readings in requests_with_readings(tables):
        (row,) = report.pop((request.request_id,))
        if readings is None:
            assert row.status == ("no_data" if is_valid(request) else "invalid")
            assert set(list(vars(row).values())[2:]) == {None}
            assert not list_part_files(tmp_path, request, "*")
            continue

        days, values = expected_history(request, readings)
        assert (row.history_rows, row.history_max) == close((len(values), max(values)))
        assert (row.last_day, row.threshold) == (
            days[-1],
            max(column_values(readings, "capacity")),
        )
        (history_file,) = list_part_files(tmp_path, request, "_actual")
        saved_dates, saved_values = read_part_columns([history_file])
        assert saved_dates == [
            plain(d) if request.trend == "True" else f"{d:%m/%d/%Y}" for d in days
        ]
        assert list(map(float, saved_values)) == close(values)
        assert read_part_columns(list_part_files(tmp_path, request, "_capacity")) == [
            [str(row.threshold)]
        ]

        forecast_files = list_part_files(tmp_path, request, "_predict")
        if request.model == "LSTM" or len(values) < 5:
            assert row.status == ("done" if request.model == "LSTM" else "too_short")
            assert (row.forecast_rows, row.forecast, forecast_files) == (0, None, [])
            continue

        horizon = int(request.horizon)
        expected = brute_force.arima_forecast(values, checked_fit(values), horizon)
        assert (row.status, row.forecast_rows) == ("done", horizon)
        assert row.forecast == close(expected)
        saved_values, saved_dates = read_part_columns(forecast_files)
        assert list(map(float, saved_values)) == row.forecast
        assert saved_dates == list(map(plain, days_after(days[-1], horizon)))
    assert not report


def test_invalid_requests_include_rejection_reason(spark, odd):
    validated_df = request_jobs.validate_requests(
        read_table(spark, odd.dir, "forecast_requests")
    )
    assert set(column_values(validated_df.collect(), "reason")) == {
        None,
        *(
            f"{name} is missing"
            for name in ("cbu", "phub", "cmts", "macdomain", "base")
        ),
        "model must be ARIMA or LSTM",
        "trend must be True or False",
        "horizon must be a positive 32-bit integer",
    }


def test_every_positive_32_bit_horizon_is_valid(spark):
    horizons = (10_000_001, 2**31 - 1, 2**31)
    validated_df = request_jobs.validate_requests(arima_requests(spark, horizons))
    assert column_values(validated_df.collect(), "reason")[:2] == [None, None]
    assert column_values(validated_df.collect(), "horizon") == [*horizons[:2], None]


def test_chunked_forecast_is_written_as_single_file(spark, odd, tmp_path):
    requests_df = arima_requests(spark, (999, 1000, 1001, 20_000))
    for row in request_jobs.serve_requests(
        requests_df, odd.dir, str(tmp_path), 1000
    ).collect():
        (forecast_file,) = list_part_files(tmp_path, row, "_predict")
        saved_values, saved_dates = read_part_columns([forecast_file])
        assert (row.status, row.forecast_rows) == ("done", row.request_id)
        assert list(map(float, saved_values)) == row.forecast
        assert saved_dates == list(map(plain, days_after(row.last_day, row.request_id)))


def test_exports_are_filtered_to_requested_links_and_aggregated_unless_raw(
    spark, odd, tmp_path
):
    readings_by_link = odd.groups(READINGS)
    raw_link = max(
        readings_by_link.keys() - {CORE}, key=lambda link: len(readings_by_link[link])
    )
    links_df = spark.createDataFrame(
        [(*CORE, False), (*raw_link, True)], [*LINK, "wants_readings"]
    )
    exports = request_jobs.RequestedExports(
        spark, odd.dir, str(tmp_path), links=links_df
    )
    expected = {
        CORE: len(set(column_values(readings_by_link[CORE], "day"))),
        raw_link: len(readings_by_link[raw_link]),
    }
    assert {
        link: len(rows) for link, rows in groups(exports.accepted()).items()
    } == expected


def test_raw_requests_for_hot_link_avoid_partition_skew(
    spark, odd, tmp_path, monkeypatch
):
    original_write, captured = FolderTree.write, {}

    def spy_write(tree, files):
        histories_df = files.filter("subfolder = '_actual'")
        captured["texts"] = histories_df.dropna(subset="text").count()
        written_df = original_write(tree, files)
        captured["shares"] = written_df.rdd.glom().map(len).collect()
        return written_df

    monkeypatch.setattr(FolderTree, "write", spy_write)
    requests_df = arima_requests(spark, range(1, 81), base="raw")
    request_jobs.serve_requests(
        requests_df, odd.dir, str(tmp_path), lines_per_draft=100
    )
    assert captured["texts"] == 0
    assert sum(captured["shares"]) == 240 and max(captured["shares"]) < 100


def test_long_link_name_round_trips_from_request_root(spark, tmp_path):
    name = "Zone é/" + "x" * 293
    lines = [
        ("a.csv", day, f"B,H,C,{name},1/{day}/2024,9,{day},0") for day in range(1, 7)
    ]
    request = (5, "B", "H", "C", name, "2", "peak", "ARIMA", "False")
    tables = Tables.write(
        tmp_path / "tables", export_lines=lines, forecast_requests=[request]
    )
    request_jobs.run_forecast_requests(spark, tables.dir, f"{tmp_path}/out")
    for root in ("out", "out/requests", "out/requests/5"):
        loaded_df = load_saved_outputs(spark, f"{tmp_path}/{root}").select("cbu", *LINK)
        assert loaded_df.collect() == [("B", "H", "C", name)] * 9


def test_request_batches_merge_into_shared_output(spark, odd, tmp_path):
    requests_df = read_table(spark, odd.dir, "forecast_requests")
    for batch_filter in ("request_id < 0", "request_id BETWEEN -1 AND 1"):
        request_jobs.serve_requests(
            requests_df.filter(batch_filter), odd.dir, str(tmp_path)
        )
    reports = request_jobs.request_reports(spark, str(tmp_path))
    assert sorted(column_values(reports.read().collect(), "request_id")) == [
        -3,
        -2,
        -1,
        0,
        1,
    ]
    assert column_values(reports.lookup([-3]).collect(), "status") == ["done"]


def test_long_raw_history_is_written_as_single_ordered_file(spark, odd, tmp_path):
    requests_df = read_table(spark, odd.dir, "forecast_requests").filter(
        "base = 'raw' AND trend = 'False'"
    )
    request_jobs.serve_requests(requests_df, odd.dir, str(tmp_path), lines_per_draft=50)
    lines_df = read_saved_lines(spark, f"{tmp_path}/requests", HISTORIES)
    lines_by_folder = groups(lines_df, ["folder"], ["line_no"])
    for request, readings in requests_with_readings(odd):
        if (request.base, request.trend) == ("raw", "False"):
            part_files = list_part_files(tmp_path, request, "_actual")
            assert [path.name for path in part_files] == ["part-00000"]
            assert list(map(float, read_part_columns(part_files)[1])) == column_values(
                readings, "traffic"
            )
            folder = "/".join(map(str, list(vars(request).values())[:5]))
            assert column_values(lines_by_folder[(folder,)], "line_no") == list(
                range(1, len(readings) + 1)
            )


def test_lstm_requests_write_forecast_alongside_history(spark, odd, tmp_path):
    result_df = request_jobs.run_lstm_requests(spark, odd.dir, str(tmp_path))
    forecasts = groups(result_df, ["request_id"], ["step"])
    forecasts_by_folder = groups(
        lstm_forecast_job(spark, f"{tmp_path}/requests"), ["folder"], ["step"]
    )
    weights = {
        int(folder.split("/")[0]): rows[0].weights
        for (folder,), rows in forecasts_by_folder.items()
    }
    assert forecasts

    for request, readings in requests_with_readings(odd):
        days, values = expected_history(request, readings) if readings else ([], [])
        if request.model != "LSTM" or len(days) < 9:
            continue
        rows = forecasts.pop((request.request_id,))
        window = brute_force.Window(days[1:-3], values[1:-3])
        assert column_values(rows, "forecast") == close(
            window.forecast(weights[request.request_id])
        )
        saved_dates, saved_values = read_part_columns(
            list_part_files(tmp_path, request, "_predict")
        )
        assert saved_dates == list(map(plain, days_after(days[-4], 100)))
        assert list(map(float, saved_values)) == column_values(rows, "forecast")
    assert not forecasts
