"""Check the physical plan properties that the jobs rely on to scale."""

import pytest
from linkcast.plans import ingestion, lstm_reports, series_reports

# One line-level shuffle, two with one row per file, and one to repartition a tiny table.
WINDOW_SHUFFLES = 4


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_daily_rollup_pre_aggregates_before_first_shuffle(spark, odd, plan_of):
    plan = plan_of(series_reports.series_gaps(spark, odd.dir))
    assert "HashAggregate" in plan.rpartition("Exchange ")[2]
    assert "capacity" not in plan


def test_audit_reads_and_splits_each_line_once(spark, odd, plan_of):
    plan = plan_of(ingestion.audit_export_files(spark, odd.dir))
    assert plan.count("split(") == plan.count("FileScan") == 1
    assert "SortAggregate" not in plan


def test_saved_histories_are_scanned_once(spark, odd, plan_of):
    assert (
        plan_of(lstm_reports.lstm_input_windows(spark, odd.dir)).count("FileScan") == 1
    )
