"""History, forecast and threshold files saved by previous runs, one of each kind per folder."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkcast.file_kinds import CAPACITIES, FileKind
from linkcast.functions.text import parse_folder_path
from linkcast.links import LABELLED_LINK_KEYS, Link
from linkcast.sinks.folder_tree import FolderTree
from linkcast.sinks.series_files import SeriesFiles
from linkcast.sources.tables import has_table, read_table, repartition_lines


@dataclass(frozen=True)
class SavedFiles:
    """Reader for the saved files at ``source``, optionally filtered by ``link`` and ``cbu``.

    ``source`` is a data folder with saved-file tables, the output of an export job, or the root of
    a tree of files such as ``cbu/phub/cmts/macdomain/_actual/part-00000``, written by any tool.
    """

    spark: SparkSession
    source: str
    link: Link | None = None
    cbu: str | None = None

    def lines(self, kind: FileKind) -> DataFrame:
        """Read files of one kind as ``folder``, the labelled link keys, ``line_no`` and ``line``.

        Lines read from a folder tree also include the other columns of its file listing.
        """
        if has_table(self.spark, self.source, kind.table):
            lines = read_table(self.spark, self.source, kind.table)
            if kind == CAPACITIES:
                lines = lines.withColumn("line_no", lit(1).cast("bigint"))
            else:
                lines = repartition_lines(lines)
            return self._chosen(lines.select("*", *parse_folder_path(col("folder"))))
        if self.tree is None:
            return self._chosen(
                SeriesFiles(self.spark, self.source).lines(kind, self.link)
            )
        return self.tree.lines(self.listing.filter(col("subfolder") == kind.subfolder))

    @cached_property
    def tree(self) -> FolderTree | None:
        """The source as a folder tree, or ``None`` if it is the output of an export job."""
        if SeriesFiles(self.spark, self.source).exist():
            return None
        return FolderTree.open(self.spark, self.source)

    @cached_property
    def listing(self) -> DataFrame:
        """The tree's filtered file listing. If the filters identify one folder, only it is read."""
        if None not in (self.link, self.cbu) and self.tree.levels == LABELLED_LINK_KEYS:
            return self.tree.files((self.cbu, *self.link))
        files = self.tree.files()
        if not self.tree.is_marked() and files.isEmpty():
            raise FileNotFoundError(
                f"neither tables of saved files nor the files at {self.source}"
            )
        return self._chosen(files)

    def _chosen(self, df: DataFrame) -> DataFrame:
        if self.link is not None:
            df = df.filter(self.link.matches())
        return df if self.cbu is None else df.filter(col("cbu") == self.cbu)


def read_saved_lines(spark: SparkSession, source: str, kind: FileKind) -> DataFrame:
    """Read ``folder``, ``line_no`` and ``line`` from all :class:`SavedFiles` of one kind."""
    return SavedFiles(spark, source).lines(kind).select("folder", "line_no", "line")
