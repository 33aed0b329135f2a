import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import edge_case_tables
from tests.support import Tables, arrow_table


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.001", help="the folder in TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.sql.shuffle.partitions", 4)
        .config("spark.sql.codegen.cache.maxEntries", 5000)
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        # A DST transition within the sample data exposes unintended time zone conversions.
        .config("spark.sql.session.timeZone", "America/Toronto")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_option(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_option
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory):
    """Return the sample tables, each with edge-case rows added as a second Parquet file."""
    sample_dir = Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--scale")
    output_dir = tmp_path_factory.mktemp("tables")
    for name, rows in edge_case_tables().items():
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir()
        pq.write_table(
            pq.read_table(sample_dir / table_dir.name), table_dir / "sample.parquet"
        )
        pq.write_table(arrow_table(name, rows), table_dir / "odd.parquet")
    return Tables(output_dir)


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return Tables.write(tmp_path_factory.mktemp("odd"), **edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return Tables.write(tmp_path_factory.mktemp("empty"))
