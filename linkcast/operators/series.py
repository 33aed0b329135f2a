"""Pack daily rows into one row per series, and slice and unpack packed series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    date_add,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from linkcast.functions.arrays import between, last_element
from linkcast.parallelism import task_count


def pack_series(
    daily: DataFrame, keys: Sequence[str], value: Column | str, **aggs: Column
) -> DataFrame:
    """Collect each series into one row with ``days`` and ``values`` arrays.

    Each of ``aggs`` adds a column aggregated over the series' daily rows. Gaps are not filled, so
    consecutive elements may be more than one calendar day apart. The models run in the stage that
    starts here, so the data is repartitioned across all cores regardless of its size.
    """
    points = sort_array(collect_list(struct("day", _to_column(value).alias("value"))))
    return (
        daily.repartition(task_count(daily.sparkSession), *keys)
        .groupBy(*keys)
        .agg(points.alias("points"), *(agg.alias(name) for name, agg in aggs.items()))
        .transform(from_points)
    )


def pack_peaks(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack each series' daily peaks, with its maximum capacity as ``threshold``."""
    return pack_series(daily, keys, "peak", threshold=F.max("capacity"))


def from_points(rows: DataFrame) -> DataFrame:
    """Convert ``points``, a sorted array of ``day, value`` structs, into a packed series."""
    arrays = {"days": col("points.day"), "values": col("points.value")}
    return rows.withColumns(arrays).drop("points")


def unpack_series(packed: DataFrame, **arrays: Column | str) -> DataFrame:
    """Explode ``arrays`` into one row per 1-based ``pos``, naming each column after its keyword.

    Shorter arrays are padded with null. All other columns are repeated on every row.
    """
    with_arrays = packed.withColumns(
        {name: _to_column(array) for name, array in arrays.items()}
    )
    points = posexplode(arrays_zip(*arrays)).alias("index", "point")
    elements = {name: col("point")[name] for name in arrays}
    return (
        with_arrays.select("*", points)
        .withColumns({"pos": col("index") + 1, **elements})
        .drop("index", "point")
    )


def length() -> Column:
    """Return the number of observations in a packed series."""
    return size("values")


def last_day() -> Column:
    """Return the latest day of a packed series, which is its forecast origin."""
    return last_element("days")


def trim_edges(packed: DataFrame, head: int, tail: int) -> DataFrame:
    """Drop the first ``head`` and the last ``tail`` observations."""
    return _slice_series(packed, head + 1, length() - tail)


def take_last(packed: DataFrame, count: int) -> DataFrame:
    """Keep the last ``count`` observations."""
    return _slice_series(packed, greatest(length() - count + 1, lit(1)), length())


def take_first(packed: DataFrame, count: Column | int) -> DataFrame:
    """Keep the first ``count`` observations."""
    return _slice_series(packed, 1, count)


def validate_horizon(horizon: Column | int) -> None:
    """Raise ``ValueError`` for an integer horizon below 1, where ``sequence`` would count down."""
    if isinstance(horizon, int) and horizon < 1:
        raise ValueError(f"the horizon must be at least 1, not {horizon}")


def horizon_steps(horizon: Column | int) -> Column:
    """Return an array of the steps from 1 to ``horizon``."""
    validate_horizon(horizon)
    return sequence(lit(1), lit(horizon))


def days_after(origin: Column | str, horizon: Column | int) -> Column:
    """Return an array of the ``horizon`` calendar days after ``origin``."""
    return transform(horizon_steps(horizon), lambda step: date_add(origin, step))


def explode_future_days(
    rows: DataFrame, origin: Column | str, horizon: Column | int
) -> DataFrame:
    """Explode each row over ``step`` 1 to ``horizon``, setting ``day`` to ``origin + step``."""
    exploded = rows.withColumn("step", explode(horizon_steps(horizon)))
    return exploded.withColumn("day", date_add(origin, "step"))


def forecast_rows(rows: DataFrame) -> DataFrame:
    """Explode ``forecasts`` into one ``forecast`` row per ``step``, dated from ``last_day``."""
    exploded = unpack_series(rows, forecast="forecasts").withColumnRenamed(
        "pos", "step"
    )
    return exploded.withColumn("day", date_add("last_day", "step"))


def _slice_series(
    packed: DataFrame, start: Column | int, end: Column | int
) -> DataFrame:
    return packed.withColumns(
        {name: between(name, start, end) for name in ("days", "values")}
    )


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column
