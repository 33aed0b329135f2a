"""Tables maintained by batch loads and streams, and the merge logic for each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from linkcast.links import LINK
from linkcast.operators.rollup import (
    daily_rollup,
    daily_totals,
    merge_daily_totals,
    with_average_and_peak,
)
from linkcast.parallelism import spread
from linkcast.sinks.stored_table import KeyedTable, LogTable, WeeklyTable
from linkcast.workspace import materialize

LINK_SCHEMA = "phub string, cmts string, macdomain string"


def quarantine_table(spark: SparkSession, root: str) -> LogTable:
    """Return the table of rejected export lines, with their source location and reason."""
    schema = "file_name string, line_no bigint, verdict string, line string"
    return LogTable(spark, f"{root}/quarantine", schema, ("file_name", "line_no"))


def load_id(load_no: int) -> str:
    """Return the ID under which the stores commit a numbered load."""
    return f"load{load_no}"


class ReadingStore:
    """The latest version of every reading: one row per link and ``ts``.

    Deduplication keeps the latest ``received_at``, breaking ties by highest traffic, then highest
    capacity. The result is therefore independent of how readings are batched and of load order.
    """

    # Deduplication sorts by these keys, which is fastest with a high-cardinality column first.
    _KEYS = ("ts", "day", *LINK)
    _SCHEMA = (
        f"{LINK_SCHEMA}, day date, ts timestamp_ntz, "
        "received_at timestamp_ntz, traffic double, capacity double"
    )

    def __init__(self, spark: SparkSession, root: str):
        path = f"{root}/readings"
        self.table = KeyedTable(
            spark, path, self._SCHEMA, self._KEYS, period="day", bucket_by=LINK
        )

    def load(self, readings: DataFrame, load_no: int) -> None:
        """Upsert valid readings, unless this load is already committed."""
        if not self.table.has_load(load_id(load_no)):
            self.table.accumulate(
                self._winners(readings), self._winners, load_id(load_no)
            )

    def daily(self, link_days: DataFrame) -> DataFrame:
        """Return the daily rollup for the given links and days, reading only their partitions."""
        rollup = daily_rollup(self.table.read_around(link_days))
        return rollup.join(link_days, [*LINK, "day"])

    def _winners(self, readings: DataFrame) -> DataFrame:
        """Deduplicate readings, keeping the latest version of each.

        Duplicates are rare, so repartition first to avoid sorting each split in the scan stage.
        """
        latest = F.max(struct("received_at", "traffic", "capacity")).alias("winner")
        repartitioned = spread(readings, self._KEYS)
        return (
            repartitioned.groupBy(*self._KEYS)
            .agg(latest)
            .select(*self._KEYS, "winner.*")
        )


class RollupStore:
    """Daily totals per link, updated incrementally without rescanning earlier readings.

    Load numbers increase monotonically. ``first_load`` and ``last_load`` record the first and last
    loads that contributed to a row.
    """

    _KEYS = (*LINK, "day")
    _SCHEMA = (
        f"{LINK_SCHEMA}, day date, n_readings bigint, total double, lowest double, "
        "highest double, capacity double, first_load bigint, last_load bigint"
    )

    def __init__(self, spark: SparkSession, root: str):
        path = f"{root}/daily_totals"
        self.table = WeeklyTable(spark, path, self._SCHEMA, self._KEYS, bucket_by=LINK)

    def load(self, readings: DataFrame, load_no: int) -> None:
        """Add valid readings to the totals, unless this load is already committed."""
        self.load_totals(daily_totals(readings), load_no)

    def load_totals(self, totals: DataFrame, load_no: int) -> None:
        """Merge pre-aggregated daily totals, with the same semantics as :meth:`load`."""
        load_no_col = lit(load_no).cast("bigint")
        updates = totals.withColumns(
            {"first_load": load_no_col, "last_load": load_no_col}
        )
        self.table.accumulate(updates, self._add_up, load_id(load_no))

    def daily(self) -> DataFrame:
        """Return the daily totals across all committed loads, with ``average`` and ``peak``."""
        return with_average_and_peak(self.table.read())

    def load_and_reread(self, readings: DataFrame, load_no: int) -> DataFrame:
        """Load readings and return the affected links' daily rows, reading only their buckets."""
        totals = materialize(daily_totals(readings))
        self.load_totals(totals, load_no)
        links = totals.select(*LINK).distinct()
        merged_totals = self.table.read_around(links).join(
            links, list(LINK), "left_semi"
        )
        return with_average_and_peak(merged_totals)

    def _add_up(self, totals: DataFrame) -> DataFrame:
        first = F.min("first_load").alias("first_load")
        last = F.max("last_load").alias("last_load")
        return merge_daily_totals(totals, first, last)
