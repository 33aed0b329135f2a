"""Results stay exact and partitions balanced when a hot series or duplicates dominate the input."""

import numpy as np
import pytest

from linkcast.operators import arima
from linkcast.operators.skew import (
    join_salted,
    add_row_numbers,
    range_partition_and_sort,
)
from linkcast.plans.lstm_reports import lstm_input_windows
from linkcast.plans.lstm_reports_sql import INPUT_WINDOWS
from tests.support import (
    Tables,
    assert_same_rows,
    checked_fit,
    close,
    column_values,
    groups,
)

ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return readings with 80% of rows in one series, half of them duplicates of one reading."""
    return spark.range(ROWS, numPartitions=16).selectExpr(
        "if(id % 5 = 0, concat('quiet ', id % 300), 'busy') AS name",
        "if(id % 5 > 2, 15000, id) AS ts",
        "date_add(DATE '2024-01-01', int(ts / 1000)) AS day",
        "100 + 20 * sin(ts / 50) + pmod(hash(ts), 100) / 10 AS traffic",
    )


def largest_partition_share(df):
    return max(df.rdd.glom().map(len).collect()) / ROWS


def test_range_partitioning_splits_hot_keys_and_duplicates(skewed):
    assert (
        largest_partition_share(
            range_partition_and_sort(skewed, ["name", "ts", "traffic"])
        )
        < 0.32
    )


def test_row_numbers_are_consecutive_across_partitions(skewed):
    by_series = groups(add_row_numbers(skewed, ["name"], ["ts"]), ["name"], ["pos"])
    assert sum(map(len, by_series.values())) == ROWS
    for rows in by_series.values():
        assert column_values(rows, "pos") == list(range(1, len(rows) + 1))
        assert column_values(rows, "ts") == sorted(column_values(rows, "ts"))


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(
    spark, skewed, configure, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    dim_df = spark.createDataFrame(
        [("busy", 1), ("quiet 5", 2), ("unknown", 3)], ["name", "fact"]
    )
    joined_df = join_salted(skewed, dim_df, ["name"], how, rows_per_salt=200)
    assert_same_rows(joined_df, skewed.join(dim_df, "name", how).toArrow())
    assert largest_partition_share(joined_df) < 0.4


def test_fit_across_partitions_and_batches_matches_local_fit(skewed, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 333)
    configure("spark.sql.shuffle.partitions", 11)
    models = groups(arima.fit_readings(skewed, ["name"], ["ts"]), ["name"])
    for key, readings in groups(skewed, ["name"], ["ts"]).items():
        values = column_values(readings, "traffic")
        expected = vars(checked_fit(values))
        (model,) = models[key]
        assert (model.n_obs, model.last_day) == (len(values), readings[-1].day)
        for name in arima.MODEL_COLUMNS:
            assert getattr(model, name) == close(expected[name])


def test_pruning_large_saved_history_preserves_input_window(spark, tmp_path):
    rng = np.random.default_rng(4)
    # Line numbers span several buckets at both levels. Lines to be trimmed have the latest dates.
    line_numbers = [
        start + step * 700 for start in (1, 2**25, 2**40) for step in range(400)
    ]
    years = [2030, *rng.integers(1990, 2024, len(line_numbers) - 4), 2030, 2030, 2030]
    lines = [
        (
            "huge",
            line_no + offset,
            f"{rng.integers(1, 13)}/9/{year},{rng.normal(50, 20)}",
        )
        for line_no, year in zip(line_numbers, years, strict=True)
        for offset in range(1 if year == 2030 else 3)
    ]
    tables = Tables.write(tmp_path, saved_histories=lines)
    assert_same_rows(lstm_input_windows(spark, tables.dir), tables.query(INPUT_WINDOWS))
