"""The CSV outputs of the forecast jobs: histories, forecasts and thresholds.

Files have no header. Each line starts with its series key, so many series can share a file and
the file count scales with data volume, not with the number of links. Writing a series overwrites
its existing lines and preserves all other series; ``lookup`` retrieves one series.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    struct,
)

from linkcast.file_kinds import CAPACITIES, FORECASTS, HISTORIES, KINDS, FileKind
from linkcast.functions.text import (
    PADDED_DATE_FORMAT,
    UNPADDED_DATE_FORMAT,
    parse_folder_path,
)
from linkcast.links import ANY_UNIT, FOLDER_KEYS, LABELLED_LINK_KEYS, LINK, Link
from linkcast.operators.skew import (
    join_salted,
    add_row_numbers_from_ranges,
    range_partition_and_sort,
)
from linkcast.sinks.stored_table import BucketedTable

# Standard quoting, with no trimming or null conversion, so that any name round-trips unchanged.
_VERBATIM_CSV = {
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "nullValue": "\x00",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class SeriesTable(BucketedTable):
    """A table that keeps each series in time order, even when a large one spans several files.

    Computing balanced ranges takes an extra pass over the input, so materialize it before writing.
    """

    def in_file_order(self, df: DataFrame) -> DataFrame:
        """Add file name (``place``) and row order (``serial``) to ``read`` or ``lookup`` output."""
        file_name = col("_metadata.file_name") if df.inputFiles() else lit("")
        return df.withColumns(
            {"place": file_name, "serial": monotonically_increasing_id()}
        )

    def _arrange(
        self, df: DataFrame, partition_col: str, sort_cols: Sequence[str]
    ) -> DataFrame:
        if "day" not in df.columns:
            return super()._arrange(df, partition_col, sort_cols)
        if "stored_at" in df.columns:
            sort_cols = [*self.keys, "stored_at", *sort_cols[len(self.keys) :]]
        return range_partition_and_sort(df, [partition_col, *sort_cols])

    def _without(self, existing: DataFrame, keys: DataFrame) -> DataFrame:
        """Anti-join on ``keys``, keeping file positions to sort by, as rows have no time of day."""
        stored_at = struct("place", "serial").alias("stored_at")
        with_position = self.in_file_order(existing).select(
            *existing.columns, stored_at
        )
        return join_salted(with_position, keys, self.keys, "anti")


@dataclass(frozen=True)
class SeriesFiles:
    """The history, forecast and threshold outputs under one ``root``."""

    spark: SparkSession
    root: str
    keys: Sequence[str] = LINK

    def histories(self, padded_dates: bool = False) -> SeriesTable:
        """Return the history table: key, date and value.

        The unpadded date format parses both padded and unpadded dates.
        """
        date_format = PADDED_DATE_FORMAT if padded_dates else UNPADDED_DATE_FORMAT
        return self._output("actual", "day date, value double", date_format)

    def arima_forecasts(self) -> SeriesTable:
        """Return the ARIMA forecast table: key, value and date."""
        return self._output("predict_arima", "forecast double, day date")

    def lstm_forecasts(self) -> SeriesTable:
        """Return the LSTM forecast table: key, date and value."""
        return self._output("predict_lstm", "day date, forecast double")

    def thresholds(self) -> SeriesTable:
        """Return the threshold table: key and threshold, one row per series."""
        return self._output("capacity", "threshold double")

    def exist(self) -> bool:
        """Return whether any of the outputs has been written."""
        return any(
            len(get_table(self).commits)
            for kind in KINDS
            for get_table in _TABLES[kind]
        )

    def lines(self, kind: FileKind, link: Link | None = None) -> DataFrame:
        """Read an output as saved-file lines, keyed by ``folder`` and link, with a ``line_no``.

        An output that is keyed by link has the unit ``all``, and only ``link``'s bucket is read.
        If a series has forecasts from both models, the ARIMA lines come first.
        """
        dfs = []
        for table_index, get_table in enumerate(_TABLES[kind]):
            keys = tuple(get_table(self).commits.newest().get("keys", LINK))
            table = get_table(replace(self, keys=keys))
            df = table.lookup(link) if link and keys == LINK else table.read()
            fields = (
                (
                    F.date_format(name, UNPADDED_DATE_FORMAT)
                    if name == "day"
                    else col(name).cast("string")
                )
                for name in df.columns[len(keys) :]
            )
            if keys == LINK:
                folder = concat_ws("/", lit(ANY_UNIT), *LINK).alias("folder")
                key_cols = [folder, lit(ANY_UNIT).alias("cbu"), *LINK]
            else:
                key_cols = ["folder", *parse_folder_path(col("folder"))]
            file_sort_key = concat(lit(table_index), "place").alias("place")
            line = concat_ws(",", *fields).alias("line")
            dfs.append(
                table.in_file_order(df).select(*key_cols, line, file_sort_key, "serial")
            )
        numbered = add_row_numbers_from_ranges(
            reduce(DataFrame.union, dfs), (*FOLDER_KEYS, *LABELLED_LINK_KEYS)
        )
        return numbered.withColumnRenamed("pos", "line_no")

    def _output(
        self, name: str, value_schema: str, date_format: str = UNPADDED_DATE_FORMAT
    ) -> SeriesTable:
        schema = ", ".join([*(f"{key} string" for key in self.keys), value_schema])
        options = _VERBATIM_CSV | {"dateFormat": date_format}
        return SeriesTable(
            self.spark, f"{self.root}/{name}", schema, self.keys, "csv", options
        )


_TABLES = {
    HISTORIES: [SeriesFiles.histories],
    FORECASTS: [SeriesFiles.arima_forecasts, SeriesFiles.lstm_forecasts],
    CAPACITIES: [SeriesFiles.thresholds],
}
