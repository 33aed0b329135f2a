"""Shared inputs for most reports: daily rollups, peak series and LSTM windows."""

from pyspark.sql import DataFrame, SparkSession

from linkcast.file_kinds import HISTORIES
from linkcast.links import DIRECTED_LINK_KEYS, LINK, Link
from linkcast.operators import rollup, series, windows
from linkcast.operators.windows import WindowSettings
from linkcast.sources.saved import SavedFiles
from linkcast.sources.tables import read_both_directions, read_readings


def link_daily(spark: SparkSession, data_dir: str, direction: str) -> DataFrame:
    """Return the daily rollup of one direction's readings, grouped by link."""
    return rollup.daily_rollup(
        rollup.usable_readings(read_readings(spark, data_dir, direction))
    )


def directed_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rollup of both directions, grouped by direction and link."""
    readings = rollup.usable_readings(read_both_directions(spark, data_dir))
    return rollup.daily_rollup(readings, DIRECTED_LINK_KEYS)


def link_peaks(spark: SparkSession, data_dir: str, direction: str) -> DataFrame:
    """Return each link's packed series of daily peaks in one direction, with its ``threshold``."""
    return series.pack_peaks(link_daily(spark, data_dir, direction), LINK)


def saved_windows(
    spark: SparkSession,
    source: str,
    settings: WindowSettings = WindowSettings(),
    link: Link | None = None,
    cbu: str | None = None,
) -> DataFrame:
    """Build one LSTM window per history read through :class:`SavedFiles`."""
    return windows.from_saved_lines(
        SavedFiles(spark, source, link, cbu).lines(HISTORIES), settings
    )
