"""Per-task memory usage stays bounded as the input grows."""

import re
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from linkcast.plans import (
    incremental,
    incremental_sql,
    ingestion,
    ingestion_sql,
)
from linkcast.sinks.parquet import write_table
from tests.support import Tables, assert_same_rows

ROWS_PER_TASK = 10


@pytest.fixture
def plans_run(spark):
    """Return a function that lists the physical plans executed since the test began."""

    def get_recent_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        executions = store.executionsList(max(store.executionsCount() - 30, 0), 30)
        return [executions.apply(index) for index in range(executions.size())]

    last_id = max((e.executionId() for e in get_recent_executions()), default=-1)
    return lambda: [
        e.physicalPlanDescription()
        for e in get_recent_executions()
        if e.executionId() > last_id
    ]


@pytest.fixture
def small_tasks(spark):
    spark.conf.set("spark.linkcast.rowsPerTask", ROWS_PER_TASK)
    yield
    spark.conf.unset("spark.linkcast.rowsPerTask")


def make_readings(count, received_at=datetime(2024, 2, 9)):
    """Build synthetic readings: two days per link, three links per device, four devices per hub."""
    links = [
        (f"H{n // 24}", f"ct-{n // 6 % 4}", f"MAC {n // 2 % 3}") for n in range(count)
    ]
    return [
        (
            "B1",
            *link,
            datetime(2024, 2, 1 + n % 2),
            50.0 if n > 7 else None,
            n,
            0.0,
            received_at,
        )
        for n, link in enumerate(links)
    ]


def test_ingested_lines_are_written_in_one_pass_without_a_sort(spark, odd, plans_run):
    result = ingestion.ingest_exports(spark, odd.dir)
    (write_plan,) = (plan for plan in plans_run() if "WriteFiles" in plan)
    assert "Sort" not in write_plan
    assert_same_rows(result, odd.query(ingestion_sql.CLASSIFIED_EXPORT_LINES))


@pytest.mark.parametrize("open_files", ["0", "9"])
def test_failed_write_restores_session_config(spark, tmp_path, configure, open_files):
    configure("spark.sql.maxConcurrentOutputFileWriters", open_files)
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(
            spark.range(3).selectExpr("id", "id AS part"), str(tmp_path), "part"
        )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == open_files


def test_both_upsert_loads_size_sort_partitions_by_row_count(
    spark, tmp_path, small_tasks, plans_run
):
    readings = make_readings(60) + make_readings(70, received_at=datetime(2024, 3, 9))
    tables = Tables.write(tmp_path / "tables", downstream_readings=readings)
    result = incremental.upsert_readings(spark, tables.dir, f"{tmp_path}/store")

    writes = [plan for plan in plans_run() if "WriteFiles" in plan]
    shuffles = [
        set(re.findall(r"partitioning\(ts#.*, (\d+)\), (\w+)", plan)) for plan in writes
    ]
    assert shuffles == [{("6", "REPARTITION_BY_NUM")}, {("13", "REPARTITION_BY_NUM")}]
    assert_same_rows(result, tables.query(incremental_sql.CURRENT_READINGS))

    plan_count_before = len(plans_run())
    incremental.upsert_readings(spark, tables.dir, f"{tmp_path}/store")
    assert len(plans_run()) == plan_count_before
