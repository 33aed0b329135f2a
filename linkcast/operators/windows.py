"""LSTM preprocessing for histories: trimming, truncation, splitting, scaling and lag features.

A window is a packed series with ``n_train``, the size of its train segment, and the min-max
scaling columns ``y_min``, ``y_max`` and ``scaled``. Values after the train segment form the
backtest segment.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    floor,
    get,
    inline,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from linkcast.functions.arrays import between
from linkcast.functions.projection import pushdown_barrier
from linkcast.functions.scaling import scale
from linkcast.links import FOLDER_KEYS
from linkcast.operators import series
from linkcast.operators.saved_lines import has_valid_date_and_value, parse_history_lines
from linkcast.parallelism import task_count

# Saved lines are pruned in two stages: in chunks of 2^16 lines, then in groups of 2^9 chunks.
_RUN_BITS = (16, 9)

# Maps each segment name to its first and last position.
Segments = dict[str, tuple[Column, Column]]


@dataclass(frozen=True)
class WindowSettings:
    """Settings for building a window from a history.

    ``trim`` is the number of observations to drop from the start and the end, where days tend to
    be incomplete. ``keep`` is the number of most recent observations to retain. ``truncate``
    truncates values to integers. ``scale_on`` is ``all``, or ``train`` to exclude backtest values
    when fitting the scaler.
    """

    trim: tuple[int, int] = (1, 3)
    keep: int = 120
    truncate: bool = True
    train_share: float = 0.67
    scale_on: str = "all"


def from_series(
    series_df: DataFrame, settings: WindowSettings = WindowSettings()
) -> DataFrame:
    """Build one window per packed series."""
    return _prepare_windows(series.trim_edges(series_df, *settings.trim), settings)


def from_readings(
    readings: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    settings: WindowSettings = WindowSettings(),
) -> DataFrame:
    """Build one window per series of raw readings, sorted by ``order_by`` and then by traffic.

    Each task emits only the readings that could fall within the window.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(desc, [*order_by, "traffic"]))
    point = struct("age", "day", col("traffic").alias("value"))
    recent_points = (
        readings.withColumn("age", row_number().over(newest_first))
        .filter(col("age") <= settings.keep + sum(settings.trim))
        .groupBy(*keys)
        .agg(sort_array(collect_list(point), asc=False).alias("points"))
    )
    return from_series(series.from_points(recent_points), settings)


def from_saved_lines(
    lines: DataFrame,
    settings: WindowSettings = WindowSettings(),
    keys: Sequence[str] = FOLDER_KEYS,
) -> DataFrame:
    """Build one window per folder of saved history lines; it is empty if too few lines are valid.

    Lines are trimmed by line number, then sorted by date, as saved files are often out of order.
    Files can be arbitrarily long, so each chunk of lines (``run``) is pruned to its candidate
    lines before chunks are merged. A typical file fits in one chunk and aggregates to one row.
    """
    lines_agg = collect_list(
        when(has_valid_date_and_value(), struct("line_no", "day", "value"))
    )
    chunks = parse_history_lines(lines).withColumn("run", col("line_no"))
    for bits in _RUN_BITS:
        chunks = (
            chunks.groupBy(*keys, shiftright("run", bits).alias("run"))
            .agg(sort_array(lines_agg).alias("lines"))
            .withColumn("lines", _prune_lines(settings))
        )
        lines_agg = flatten(collect_list("lines"))
    points_df = (
        chunks.repartition(task_count(lines.sparkSession), *keys)
        .groupBy(*keys)
        .agg(sort_array(lines_agg).alias("lines"))
        .select(*keys, pushdown_barrier(points=_trim_and_sort_by_date(settings)))
    )
    return _prepare_windows(series.from_points(points_df), settings)


def truncate_values_to_integers(series_df: DataFrame) -> DataFrame:
    """Truncate every value towards zero, preserving the originals in ``exact_values``."""
    truncated = transform("values", lambda value: value - value % 1)
    return series_df.withColumns({"exact_values": col("values"), "values": truncated})


def split_backtest(
    series_df: DataFrame, train_share: float = WindowSettings.train_share
) -> DataFrame:
    """Add ``n_train``, the number of leading values used for training."""
    return series_df.withColumn(
        "n_train", floor(series.length() * train_share).cast("int")
    )


def minmax_scale(split_df: DataFrame, on: str = "all") -> DataFrame:
    """Add ``scaled``, with ``y_min`` and ``y_max`` fitted on ``all`` or only ``train`` values."""
    if on not in ("all", "train"):
        raise ValueError(f"scaling is fitted on 'all' or 'train', not {on!r}")
    fit_values = col("values") if on == "all" else F.slice("values", 1, "n_train")
    bounds_df = split_df.withColumns(
        {"y_min": array_min(fit_values), "y_max": array_max(fit_values)}
    )
    return bounds_df.withColumn("scaled", transform("values", scale))


def segment_at(pos: Column) -> Column:
    """Return the segment, ``train`` or ``backtest``, of a position within a window."""
    return when(pos <= col("n_train"), "train").otherwise("backtest")


def train_and_backtest() -> Segments:
    """Return the bounds of a window's train and backtest segments."""
    n_train = col("n_train")
    return {"train": (lit(1), n_train), "backtest": (n_train + 1, series.length())}


def replay_segment(count: int) -> Segments:
    """Return the segment of the first ``count`` values, which overlaps train and backtest."""
    return {"replay": (lit(1), least(series.length(), lit(count)))}


def explode_segments(windows: DataFrame, segments: Segments) -> DataFrame:
    """Return one row per window and ``segment``, with its ``first`` and ``last`` position."""
    bounds = (
        struct(lit(name).alias("segment"), first.alias("first"), last.alias("last"))
        for name, (first, last) in segments.items()
    )
    return windows.select("*", inline(array(*bounds)))


def lag_samples(
    windows: DataFrame, segments: Segments, look_back: int = 1, drop_last: bool = True
) -> DataFrame:
    """Build one sample per value that has ``look_back`` preceding values in the same segment.

    ``features`` holds the scaled lag values, oldest first, and ``label`` is the scaled target.
    ``pos``, ``day`` and ``actual`` describe the target, and ``previous`` is the unscaled value
    before it. With ``drop_last``, the last value of each segment is excluded.
    """
    first = col("first") + look_back
    last = col("last") - int(drop_last)
    pos = col("pos")
    return (
        explode_segments(windows, segments)
        .withColumn("pos", explode(when(first <= last, sequence(first, last))))
        .withColumns(
            {
                "day": get("days", pos - 1),
                "actual": get("values", pos - 1),
                "previous": get("values", pos - 2),
                "features": F.slice("scaled", pos - look_back, look_back),
                "label": get("scaled", pos - 1),
            }
        )
        .drop("first", "last")
    )


def _prepare_windows(trimmed_df: DataFrame, settings: WindowSettings) -> DataFrame:
    split_df = split_backtest(
        series.take_last(trimmed_df, settings.keep), settings.train_share
    )
    if settings.truncate:
        split_df = truncate_values_to_integers(split_df)
    return minmax_scale(split_df, settings.scale_on)


def _prune_lines(settings: WindowSettings) -> Column:
    """Prune a long ``lines`` array to its head, its tail and the latest lines in between.

    The head and tail are retained because trimming is applied after chunks are merged.
    """
    (head, tail), size = settings.trim, F.size("lines")
    latest = F.slice(_trim_and_sort_by_date(settings), -settings.keep, settings.keep)
    pruned = concat(
        F.slice("lines", 1, head),
        transform(
            latest, lambda line: _reorder_fields(line, "line_no", "day", "value")
        ),
        F.slice("lines", size - tail + 1, tail),
    )
    return when(size > 4 * (head + settings.keep + tail), pruned).otherwise(
        col("lines")
    )


def _trim_and_sort_by_date(settings: WindowSettings) -> Column:
    """Trim both ends of ``lines``, which must be in line order, and sort the rest by date."""
    head, tail = settings.trim
    trimmed = between("lines", head + 1, F.size("lines") - tail)
    keyed_by_date = transform(
        trimmed, lambda line: _reorder_fields(line, "day", "line_no", "value")
    )
    return sort_array(keyed_by_date)


def _reorder_fields(line: Column, *fields: str) -> Column:
    return struct(*(line[field].alias(field) for field in fields))
