"""Check that streaming and incremental jobs are idempotent across restarts."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from linkcast import Link, usable_readings
from linkcast.plans import incremental
from linkcast.plans.inputs_sql import DAILY_EXPORTS
from linkcast.sinks.stores import RollupStore, quarantine_table
from linkcast.sources.tables import read_readings
from linkcast.streaming import monitors, monitors_sql
from tests.odd_tables import CORE, HEADER
from tests.support import (
    arrow_table,
    assert_same_rows,
    column_values,
    file_mtimes,
    write_lines,
)

STREAMED = ("downstream_readings", "upstream_readings", "export_lines")
BAD_LINES = f"""WITH {DAILY_EXPORTS}
    SELECT file_name, line_no, verdict, line FROM classified WHERE verdict LIKE 'bad%'"""


def run_with_restart(monitor, spark, tables, data_dir, **options):
    """Run the monitor on a third of the rows, simulate a crash, then add the rest and restart."""

    def write_splits(*split_ids):
        for name in STREAMED:
            table = tables.query(f"FROM {name}")
            Path(data_dir, f"{name}.parquet").mkdir(exist_ok=True)
            for split_id in split_ids:
                split = table.take(list(range(split_id, table.num_rows, 3)))
                pq.write_table(split, f"{data_dir}/{name}.parquet/{split_id}.parquet")

    write_splits(0)
    monitor(spark, str(data_dir), f"{data_dir}/first", **options)
    # Omit the commit log to simulate a crash between writing a batch and committing it.
    shutil.copytree(
        f"{data_dir}/first",
        f"{data_dir}/output",
        ignore=shutil.ignore_patterns("commits"),
    )
    write_splits(1, 2)
    result_df = monitor(
        spark, str(data_dir), f"{data_dir}/output", files_per_batch=1, **options
    )
    assert Path(data_dir, "output/progress/commits/2").exists()
    return result_df


@pytest.mark.parametrize(
    ("monitor", "sql"),
    [
        (monitors.stream_corrected_rollup, monitors_sql.CORRECTED_ROLLUP),
        (monitors.stream_capacity_alerts, monitors_sql.CAPACITY_ALERTS),
        (monitors.stream_silent_links, monitors_sql.SILENT_LINKS),
    ],
    ids=["rollup", "alerts", "silent"],
)
def test_restarted_monitor_has_no_missing_or_duplicate_rows(
    spark, odd, tmp_path, monitor, sql
):
    assert_same_rows(run_with_restart(monitor, spark, odd, tmp_path), odd.query(sql))


def test_restarted_export_peaks_count_and_quarantine_each_line_once(
    spark, odd, tmp_path
):
    monitor = monitors.stream_export_peaks
    peaks_df = run_with_restart(monitor, spark, odd, tmp_path, header=HEADER)
    assert_same_rows(peaks_df, odd.query(monitors_sql.EXPORT_PEAKS))
    assert_same_rows(
        quarantine_table(spark, f"{tmp_path}/output").read(), odd.query(BAD_LINES)
    )


def test_export_peaks_ingest_csv_files_regardless_of_age(spark, odd, tmp_path):
    lines_by_file = odd.groups("FROM export_lines", ["file_name"], ["line_no"])
    for age_months, ((name,), rows) in enumerate(lines_by_file.items()):
        write_lines(tmp_path / "exports" / name, column_values(rows, "line"))
        os.utime(
            tmp_path / "exports" / name, (0, time.time() - age_months * 30 * 86_400)
        )
        if age_months % 2:
            peaks_df = monitors.stream_export_peaks(
                spark, f"{tmp_path}/exports", f"{tmp_path}/output", header=HEADER
            )
    assert_same_rows(peaks_df, odd.query(monitors_sql.EXPORT_PEAKS))
    assert_same_rows(
        quarantine_table(spark, f"{tmp_path}/output").read(), odd.query(BAD_LINES)
    )


@pytest.mark.parametrize(
    "job",
    [
        incremental.upsert_readings,
        incremental.merge_daily_rollup,
        incremental.refresh_changed_forecasts,
    ],
    ids=lambda job: job.__name__,
)
def test_incremental_loads_are_idempotent(spark, odd, tmp_path, job):
    first_result = job(spark, odd.dir, str(tmp_path)).toArrow()
    mtimes_before = file_mtimes(tmp_path)
    assert_same_rows(job(spark, odd.dir, str(tmp_path)), first_result)
    assert file_mtimes(tmp_path) == mtimes_before


def test_extend_saved_histories_is_idempotent(spark, odd, tmp_path):
    first_result = incremental.extend_saved_histories(
        spark, odd.dir, str(tmp_path)
    ).toArrow()
    assert_same_rows(
        incremental.extend_saved_histories(spark, odd.dir, str(tmp_path)), first_result
    )


def test_only_links_with_new_readings_are_read_for_refitting(spark, odd, tmp_path):
    store = RollupStore(spark, str(tmp_path))
    readings_df = usable_readings(read_readings(spark, odd.dir, "downstream"))
    store.load(readings_df, 1)
    refit_df = store.load_and_reread(
        readings_df.filter(Link(*CORE).matches()).limit(1), 2
    )
    assert_same_rows(refit_df, store.daily().filter(Link(*CORE).matches()).toArrow())
    assert len({Path(file).parent.name[-1] for file in refit_df.inputFiles()}) == 1
    assert len(refit_df.inputFiles()) < len(store.daily().inputFiles())


def land_readings(data_dir, file_stem, *readings):
    rows = [
        ("B", "H", "C", link, ts, 100.0, traffic, 0.0, ts)
        for link, ts, traffic in readings
    ]
    Path(data_dir, "downstream_readings.parquet").mkdir(exist_ok=True)
    path = f"{data_dir}/downstream_readings.parquet/{file_stem}.parquet"
    pq.write_table(arrow_table("downstream_readings", rows), path)


def test_late_row_rewrites_only_its_day_bucket_partition(spark, tmp_path):
    readings = [
        (link, datetime(2024, 1, day), 5.0) for link in "abcdef" for day in (1, 2, 3)
    ]
    land_readings(tmp_path, "first", *readings)
    monitors.stream_corrected_rollup(spark, str(tmp_path), f"{tmp_path}/output")
    land_readings(tmp_path, "late", ("a", datetime(2024, 1, 2, 12), 9.0))
    daily_df = monitors.stream_corrected_rollup(
        spark, str(tmp_path), f"{tmp_path}/output"
    )

    assert daily_df.count() == 18
    assert daily_df.filter("peak > 5").collect() == [
        ("H", "C", "a", date(2024, 1, 2), 2, 7.0, 9.0)
    ]
    for table in ("readings", "corrected_days"):
        assert len(list(tmp_path.glob(f"output/{table}/000001-*/*=*"))) == 6
        (rewritten_partition,) = tmp_path.glob(f"output/{table}/000002-*/*=*")
        assert rewritten_partition.name.startswith("day_bucket=2024-01-02_")


def test_silent_links_are_queryable_while_monitor_runs(spark, tmp_path):
    land_readings(
        tmp_path,
        "all",
        ("a", datetime(2024, 1, 1), 1.0),
        ("b", datetime(2024, 1, 9), 1.0),
    )
    output_dir = f"{tmp_path}/output"
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            monitors.stream_silent_links,
            spark,
            str(tmp_path),
            output_dir,
            every="1 second",
        )
        try:
            while (
                not future.done() and monitors.silent_links(spark, output_dir).isEmpty()
            ):
                time.sleep(0.5)
            rows = (
                monitors.silent_links(spark, output_dir)
                .select("macdomain", "is_silent")
                .collect()
            )
            assert not future.done()
        finally:
            for stream in spark.streams.active:
                stream.stop()
    assert sorted(rows) == [("a", True), ("b", False)]
