"""Sort and join skewed readings, where one series may hold a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from linkcast.parallelism import task_count
from linkcast.workspace import materialize

_ROWS_PER_SALT = 20_000
_MAX_HOT_KEYS = 100_000


def range_partition_and_sort(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort into range partitions of roughly equal size, and add the partition id as ``place``.

    A large series can span multiple partitions. The input partition id breaks ties between rows
    that are equal in all ``columns``, so large groups of duplicates are split too. Unlike a random
    salt, this is deterministic across task retries.
    """
    return (
        df.withColumn("place", spark_partition_id())
        .repartitionByRange(task_count(df.sparkSession), *columns, "place")
        .sortWithinPartitions(*columns)
        .withColumn("place", spark_partition_id())
    )


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``pos``, the 1-based row number per series, without forcing a series into one task."""
    partitioned = range_partition_and_sort(df, [*keys, *order_by])
    return add_row_numbers_from_ranges(
        partitioned.withColumn("serial", monotonically_increasing_id()), keys
    )


def add_row_numbers_from_ranges(
    partitioned: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Convert partition-local row numbers into ``pos``, the row number within each series.

    ``place`` identifies the range partition, and ``serial`` numbers a series' rows consecutively
    within it. Only per-partition counts go through the window that computes the offsets.
    """
    numbered = materialize(partitioned)
    last_pos = F.sum("n_rows").over(Window.partitionBy(*keys).orderBy("place"))
    offsets = (
        numbered.groupBy(*keys, "place")
        .agg(count("*").alias("n_rows"), F.max("serial").alias("last_serial"))
        .select(*keys, "place", (last_pos - col("last_serial")).alias("offset"))
    )
    pos = col("serial") + col("offset")
    columns = partitioned.drop("place", "serial").columns
    return numbered.join(offsets, [*keys, "place"]).select(*columns, pos.alias("pos"))


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = _ROWS_PER_SALT,
) -> DataFrame:
    """Perform a salted inner, left or anti join, where ``left`` may be skewed on the join keys.

    ``left`` is counted first, so it should be materialized. The rows of a hot key are spread over
    as many salts as needed, and its rows in ``right`` are replicated for each salt. Other keys are
    unaffected.

    Only the list of hot keys is broadcast, and its size is capped. Keys beyond the cap are joined
    unsalted, which is safe because each is no larger than any listed key and therefore holds a
    tiny share of the rows.
    """
    keys = list(keys)
    salt_counts = (
        left.groupBy(*keys)
        .agg(ceil(count("*") / rows_per_salt).alias("n_salts"))
        .filter(col("n_salts") > 1)
        .orderBy(desc("n_salts"))
        .limit(_MAX_HOT_KEYS)
    )
    hot_keys = broadcast(left.sparkSession.createDataFrame(salt_counts.toArrow()))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(hot_keys, keys, "left").fillna(1, "n_salts")
        return with_salt_counts.withColumn("salt", salt).drop("n_salts")

    left_salt = pmod(xxhash64(spark_partition_id(), *left.columns), "n_salts")
    right_salts = explode(sequence(lit(0), col("n_salts") - 1))
    return (
        add_salt(left, left_salt)
        .join(add_salt(right, right_salts), [*keys, "salt"], how)
        .drop("salt")
    )
