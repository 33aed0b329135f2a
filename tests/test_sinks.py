import json
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from linkcast import paths
from linkcast.sinks import commit_log, stored_table
from linkcast.sinks.folder_tree import FolderTree
from linkcast.sinks.series_files import SeriesFiles
from linkcast.sinks.stored_table import BucketedTable, LogTable, WeeklyTable
from tests.odd_tables import EDGE_CASE_NAMES
from tests.support import file_mtimes, write_lines

SCHEMA = "name string, day date, amount bigint"
JANUARY = date(2024, 1, 3)
MARCH = date(2024, 3, 6)


def add_up(rows):
    return rows.groupBy("name", "day").agg(F.sum("amount").alias("amount"))


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


@pytest.fixture
def weekly(spark, tmp_path, rows):
    table = WeeklyTable(spark, f"{tmp_path}/odd [name]", SCHEMA, ["name", "day"])
    table.accumulate(rows(("a", JANUARY, 1), ("a", MARCH, 2)), add_up, "first")
    return table


def test_load_rewrites_only_affected_week_partitions(weekly, rows, tmp_path):
    mtimes_before = file_mtimes(tmp_path)
    weekly.accumulate(rows(("a", MARCH, 10), ("b", MARCH, 5)), add_up, "second")

    march_rows = [("a", MARCH, 12), ("b", MARCH, 5)]
    assert sorted(weekly.read().collect()) == [("a", JANUARY, 1), *march_rows]
    assert sorted(weekly.read_around(rows(("z", MARCH, 0))).collect()) == march_rows
    assert mtimes_before.items() <= file_mtimes(tmp_path).items()
    (superseded,) = weekly.superseded_folders()
    assert superseded.endswith("000001-first/week=2024-03-04")


def test_repeated_load_is_idempotent(weekly, rows, tmp_path):
    mtimes_before = file_mtimes(tmp_path)
    weekly.accumulate(rows(("a", MARCH, 2)), add_up, "first")
    assert file_mtimes(tmp_path) == mtimes_before


def test_uncommitted_load_is_not_visible_and_can_be_retried(weekly, rows):
    rows(("a", MARCH, 99)).write.parquet(f"{weekly.path}/000002-second/week=2024-03-04")
    assert not weekly.has_load("second")
    assert sorted(weekly.read().collect()) == [("a", JANUARY, 1), ("a", MARCH, 2)]

    weekly.accumulate(rows(("a", MARCH, 10)), add_up, "second")
    assert sorted(weekly.read().collect()) == [("a", JANUARY, 1), ("a", MARCH, 12)]


def test_failed_load_leaves_table_unchanged(weekly, rows):
    def failing_merge(merged_df):
        return merged_df.filter(assert_true(col("amount") < 0).isNull())

    with pytest.raises(SparkRuntimeException):
        weekly.accumulate(rows(("a", MARCH, 10)), failing_merge, "second")
    assert sorted(weekly.read().collect()) == [("a", JANUARY, 1), ("a", MARCH, 2)]


def test_rejects_path_traversal_in_load_id(weekly, rows):
    with pytest.raises(ValueError, match="load id"):
        weekly.replace(rows(("a", MARCH, 1)), "../elsewhere")


def test_load_metadata_io_does_not_grow_with_commit_count(weekly, rows, monkeypatch):
    io_counts = Counter()

    def with_counter(name, func, size_fn):
        def wrapper(*args):
            result = func(*args)
            io_counts[name] += size_fn(result)
            return result

        return wrapper

    monkeypatch.setattr(
        stored_table, "find_paths", with_counter("listed", paths.find_paths, len)
    )
    monkeypatch.setattr(
        commit_log, "read_text", with_counter("read", paths.read_text, lambda _: 1)
    )

    def measure_io_after(num_loads):
        commit_json = json.dumps(weekly.commits.newest() | {"load_id": None})
        for version in range(len(weekly.commits), num_loads):
            Path(weekly.path, f"{version + 1:06d}-other/week=2024-03-04").mkdir(
                parents=True
            )
            Path(weekly.commits.folder, f"{version + 1:06d}.json").write_text(
                commit_json
            )
        io_counts.clear()
        weekly.accumulate(rows(("a", MARCH, 1)), add_up, f"after-{num_loads}")
        return dict(io_counts)

    assert measure_io_after(5) == measure_io_after(500) == {"listed": 1, "read": 1}
    assert (
        len(weekly.commits) == 501
        and weekly.has_load("first")
        and weekly.has_load("after-5")
    )
    assert sorted(weekly.read().collect()) == [("a", JANUARY, 1), ("a", MARCH, 4)]


def test_bucket_count_is_fixed_by_first_load(spark, tmp_path, rows):
    df = rows(*((str(i), MARCH, 1) for i in range(99)))
    for buckets in (3, 7):
        BucketedTable(spark, str(tmp_path), SCHEMA, ["name"], buckets=buckets).replace(
            df
        )
    assert {path.name for path in tmp_path.glob("*/*=*")} == {
        "bucket=0",
        "bucket=1",
        "bucket=2",
    }


def test_log_append_is_idempotent_per_load_id(spark, tmp_path, rows):
    log = LogTable(spark, str(tmp_path), SCHEMA, ["name"])
    assert log.read().collect() == []
    for load_id in ("one", "two", "one"):
        log.append(rows(("a", MARCH, 1)), load_id)
    assert log.read().count() == 2


def test_replace_preserves_other_keys_and_lookup_reads_one_bucket(
    spark, tmp_path, rows
):
    table = BucketedTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.replace(
        rows(*((name, day, 1) for name in "abcdefgh" for day in (JANUARY, MARCH)))
    )
    table.replace(rows(("c", MARCH, 7)))

    assert table.read().count() == 15
    assert table.lookup(["c"]).collect() == [("c", MARCH, 7)]
    assert len(table.lookup(["c"]).inputFiles()) == 1 < len(table.read().inputFiles())
    assert table.lookup(["unknown"]).collect() == []


def test_names_with_special_characters_round_trip_through_csv(spark, tmp_path):
    names = [
        *EDGE_CASE_NAMES,
        "a,b",
        "two\nlines",
        "cr\rlf\r\n",
        '"',
        '""',
        "#",
        "\\",
        "null",
        "\t",
    ]
    expected = sorted(
        (name, MARCH, 0.1 * 10 ** (index - 9)) for index, name in enumerate(names)
    )
    histories = SeriesFiles(spark, str(tmp_path), ["folder"]).histories()
    histories.replace(spark.createDataFrame(expected, histories.schema))
    assert sorted(histories.read().collect()) == expected


def test_large_file_is_read_in_byte_ranges(spark, tmp_path):
    lines = ["é" * (i * 7 % 40) for i in range(300)]
    write_lines(tmp_path / "a/_actual/part-00000", lines[:200])
    Path(tmp_path, "a/_actual/part-00001").write_text("\r\n".join(lines[200:]))
    tree = FolderTree(spark, str(tmp_path), range_bytes=50)
    actual = tree.lines(tree.files()).select("line_no", "line").collect()
    assert sorted(actual) == list(enumerate(lines, 1))
