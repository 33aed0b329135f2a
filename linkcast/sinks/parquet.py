"""Writer for plain Parquet outputs."""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from linkcast.paths import escape_glob

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Each open file buffers one row group. At this limit, a task falls back to sorting remaining rows.
_OPEN_FILES = 4


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet and return it as read back. Fails if ``path`` already exists."""
    with _concurrent_file_writers(df.sparkSession) if partition_by else nullcontext():
        df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


@contextmanager
def _concurrent_file_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers, unless they are already enabled.

    By default a task keeps one file open, so it must buffer and sort all its rows before writing.
    """
    original_value = spark.conf.get(_OPEN_FILES_SETTING)
    if int(original_value) > 0:
        yield
        return
    spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, original_value)
