"""Partitioning and concurrency helpers that keep the cluster utilized and bound task size."""

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.linkcast.rowsPerTask"

_TASK_ROWS = 2_000_000
_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def task_count(spark: SparkSession) -> int:
    """Return the configured partition count, at least one per core, for a compute-heavy stage.

    Adaptive query execution sizes partitions by bytes and would coalesce such a stage into too
    few tasks.
    """
    configured_counts = (
        int(spark.conf.get(name, None) or 0) for name in _PARTITION_SETTINGS
    )
    return max(spark.sparkContext.defaultParallelism, *configured_counts)


def spread(
    df: DataFrame, keys: Sequence[str], sizing_df: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` by ``keys`` into enough partitions to bound the rows per task.

    Sizing uses the row count of ``sizing_df`` if given, or of ``df`` otherwise. Spark sizes tasks
    by compressed bytes, which are a poor proxy for memory use. If the rows fit in one task, ``df``
    is returned unchanged.
    """
    spark = df.sparkSession
    row_count = (df if sizing_df is None else sizing_df).count()
    n_partitions = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(_TASK_ROWS)))
    )
    if n_partitions <= 1:
        return df
    return df.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the actions concurrently, so that a small one doesn't leave the cluster idle.

    Returns their results in order. Waits for all actions before raising the first failure.
    """
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [pool.submit(with_session(action)) for action in actions]
    return [future.result() for future in futures]
