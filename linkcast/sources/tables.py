"""Input table readers. Each table is a file or directory named ``NAME.parquet`` in a data folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, shiftright
from pyspark.sql.streaming import DataStreamReader

from linkcast.links import DIRECTIONS
from linkcast.paths import glob_exists

_READINGS = (
    "cbu string, phub string, cmts string, macdomain string, ts timestamp_ntz, "
    "capacity double, traffic double, aux float, received_at timestamp_ntz"
)
_SAVED_LINES = "folder string, line_no bigint, line string"

SCHEMAS = {
    "downstream_readings": _READINGS,
    "upstream_readings": _READINGS,
    "export_lines": "file_name string, line_no bigint, line string",
    "saved_histories": _SAVED_LINES,
    "issued_forecasts": _SAVED_LINES,
    "saved_capacities": "folder string, line string",
    "forecast_requests": (
        "request_id bigint, cbu string, phub string, cmts string, macdomain string, "
        "horizon string, base string, model string, trend string"
    ),
}


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return glob_exists(spark, f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader, optionally limiting the number of files per micro-batch."""
    limits = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    # By default, Spark silently skips files more than a week older than the newest file.
    return spark.readStream.options(maxFileAge="36500d", **limits)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive."""
    reader = stream_reader(spark, files_per_batch).schema(SCHEMAS[name])
    # The braces make the path a glob; otherwise the file stream source rejects a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def union_directions(read_fn: Callable[[str], DataFrame]) -> DataFrame:
    """Union the results of ``read_fn`` for each direction, adding a ``direction`` column."""
    downstream, upstream = (
        read_fn(d).withColumn("direction", lit(d)) for d in DIRECTIONS
    )
    return downstream.unionByName(upstream)


def readings_table(direction: str) -> str:
    """Return the name of the readings table for ``direction``."""
    if direction not in DIRECTIONS:
        raise ValueError(f"direction must be one of {DIRECTIONS}, not {direction!r}")
    return f"{direction}_readings"


def read_readings(spark: SparkSession, data_dir: str, direction: str) -> DataFrame:
    """Read the raw readings for one direction."""
    return read_table(spark, data_dir, readings_table(direction))


def read_both_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw downstream and upstream readings, with a ``direction`` column."""
    return union_directions(lambda direction: read_readings(spark, data_dir, direction))


def repartition_lines(lines: DataFrame) -> DataFrame:
    """Repartition a scan of numbered text lines to about one partition per core.

    Text compresses well, so a few input splits can require a lot of parsing. Such scans are
    repartitioned in blocks of consecutive lines; scans with enough parallelism aren't shuffled.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if 2 * lines.rdd.getNumPartitions() > cores:
        return lines
    return lines.repartition(cores, lines.columns[0], shiftright("line_no", 9))
