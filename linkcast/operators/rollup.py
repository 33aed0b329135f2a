"""Aggregate readings into daily rows.

Every aggregate here is combined map-side, so each task shuffles one row per link and day
regardless of skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from linkcast.functions.text import finite_or_null, is_finite
from linkcast.links import LINK


def usable_readings(raw_readings: DataFrame, keys: Sequence[str] = LINK) -> DataFrame:
    """Keep readings with non-null keys, a non-null ``ts`` and finite traffic, and add ``day``.

    Duplicates are retained. A non-finite capacity is replaced with null.
    """
    is_valid = is_finite(col("traffic"))
    for column in (*keys, "ts"):
        is_valid &= col(column).isNotNull()
    return raw_readings.filter(is_valid).withColumns(
        {"day": col("ts").cast("date"), "capacity": finite_or_null(col("capacity"))}
    )


def exceeds_own_capacity() -> Column:
    """Return whether a reading exceeds its reported capacity. A capacity of 0 means unknown."""
    return (col("capacity") > 0) & (col("traffic") > col("capacity"))


def daily_rollup(
    readings: DataFrame, keys: Sequence[str] = LINK, floor: float | None = 0.0
) -> DataFrame:
    """Aggregate readings to one row per series and day, without filling in missing days.

    Returns the columns of :func:`daily_totals` and :func:`with_average_and_peak`. Catalyst prunes
    any that are unused.
    """
    return with_average_and_peak(daily_totals(readings, keys), floor)


def daily_totals(readings: DataFrame, keys: Sequence[str] = LINK) -> DataFrame:
    """Compute daily aggregates that can be merged exactly with those of additional readings.

    Returns ``n_readings``, the ``total``, ``lowest`` and ``highest`` traffic, and the maximum
    ``capacity``.
    """
    return readings.groupBy(*keys, "day").agg(
        count("*").alias("n_readings"),
        F.sum("traffic").alias("total"),
        F.min("traffic").alias("lowest"),
        F.max("traffic").alias("highest"),
        F.max("capacity").alias("capacity"),
    )


def merge_daily_totals(totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge :func:`daily_totals` rows into one per link and day, adding any ``extra_aggs``."""
    return totals.groupBy(*LINK, "day").agg(
        *(F.sum(name).alias(name) for name in ("n_readings", "total")),
        F.min("lowest").alias("lowest"),
        *(F.max(name).alias(name) for name in ("highest", "capacity")),
        *extra_aggs,
    )


def with_average_and_peak(totals: DataFrame, floor: float | None = 0.0) -> DataFrame:
    """Add the daily ``average`` and ``peak`` traffic, with ``floor`` as the peak's lower bound.

    The average is clamped to the day's range, so identical readings average to exactly their
    value and floating-point error does not break ties between such days.
    """
    mean = col("total") / col("n_readings")
    return totals.withColumns(
        {
            "average": least(greatest(mean, "lowest"), "highest"),
            "peak": (
                col("highest") if floor is None else greatest(lit(floor), "highest")
            ),
        }
    )


def with_threshold(daily: DataFrame, keys: Sequence[str] = LINK) -> DataFrame:
    """Add ``threshold``, each series' all-time maximum capacity rather than its latest."""
    return daily.withColumn(
        "threshold", F.max("capacity").over(Window.partitionBy(*keys))
    )
