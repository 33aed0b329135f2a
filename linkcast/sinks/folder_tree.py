"""A directory tree with one folder per link, for tools that open a link's file by path::

    root/cbu/phub/cmts/macdomain/_actual/part-00000
    root/cbu/phub/cmts/macdomain/_predict/part-00000
    root/cbu/phub/cmts/macdomain/_capacity/part-00000

A partitioned write would rename and later list all of these files from a single process. Instead,
Spark tasks write, list and read them directly, including in trees created by other tools. Each file
is replaced atomically, but a failed run may have replaced only some files; rerun it to finish.

In a file listing, ``folder`` holds the link's unescaped names and ``place`` holds its path relative
to the root.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    lead,
    left,
    length,
    lit,
    posexplode,
    replace,
    sequence,
    sha2,
    split,
    to_json,
    transform,
    translate,
    url_encode,
    when,
)
from pyspark.sql.types import StructType

from linkcast.file_kinds import KINDS
from linkcast.kernels import small_files
from linkcast.links import LABELLED_LINK_KEYS
from linkcast.parallelism import task_count
from linkcast.paths import exists, qualify_path, read_text, write_text
from linkcast.workspace import materialize

REQUESTS_FOLDER = "requests"

_MAX_NAME_BYTES = 255
_LEVELS_FILE = "@levels"
# Directory traversal repartitions after each of this many top levels to parallelize the listing.
_SPREAD_LEVELS = 3


@dataclass(frozen=True)
class FolderTree:
    """Folders under ``root``, nested by the ``levels`` columns, which end with the link keys."""

    spark: SparkSession
    root: str
    levels: Sequence[str] = LABELLED_LINK_KEYS
    range_bytes: int = 16 << 20

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "FolderTree":
        """Open the tree at ``root``, or a request job's output under it, with its saved levels."""
        for folder in (root, f"{root}/{REQUESTS_FOLDER}"):
            if exists(spark, marker := f"{folder}/{_LEVELS_FILE}"):
                return cls(spark, folder, tuple(json.loads(read_text(spark, marker))))
        return cls(spark, root)

    def write(self, files: DataFrame) -> DataFrame:
        """Write ``files`` to the tree and return a listing of the written files.

        Expects the level columns, ``subfolder``, ``text`` and ``drafts``. Rows from an existing
        listing keep their ``place``. See :func:`link_files.file_of`.
        """
        is_new = not exists(self.spark, self.root)
        if (
            is_new or tuple(self.levels) != LABELLED_LINK_KEYS
        ) and not self.is_marked():
            write_text(
                self.spark, f"{self.root}/{_LEVELS_FILE}", json.dumps(list(self.levels))
            )
        folder = concat_ws("/", *self.levels)
        rel_path = (
            col("place") if "place" in files.columns else _escaped_path(self.levels)
        )
        outputs = files.select(
            *(col(level).cast("string") for level in self.levels),
            folder.alias("folder"),
            rel_path.alias("place"),
            when(rel_path != folder, to_json(array(*LABELLED_LINK_KEYS))).alias(
                "names"
            ),
            "subfolder",
            "text",
            "drafts",
        ).repartition(task_count(self.spark), "place")
        schema = StructType([*outputs.drop("names", "text", "drafts").schema]).add(
            "size", "long"
        )
        written = materialize(
            outputs.mapInArrow(self._at_root(small_files.write_files), schema)
        )
        return written.dropna(subset="size").withColumn(
            "part", lit(small_files.FIRST_PART)
        )

    def files(self, level_values: Sequence[str] | None = None) -> DataFrame:
        """List the files of all links, or only of the folder identified by ``level_values``."""
        subfolders = [kind.subfolder for kind in KINDS]
        dirs = self.spark.range(0, 1, 1, 1)
        if level_values is None:
            dirs = dirs.select(lit("").alias("place"), lit(True).alias("depth"))
            descend = self._at_root(small_files.descend, subfolders=subfolders)
            for _ in range(_SPREAD_LEVELS):
                dirs = dirs.mapInArrow(descend, "place string, depth boolean")
                dirs = dirs.repartition(
                    self.spark.sparkContext.defaultParallelism, "place"
                )
        else:
            raw_path = "/".join(level_values)
            candidate_paths = [_escaped_path([lit(value) for value in level_values])]
            if not {"", ".", ".."} & set(raw_path.split("/")) and _is_within_name_limit(
                raw_path
            ):
                candidate_paths.append(lit(raw_path))
            rel_path = explode(array_distinct(array(*candidate_paths)))
            dirs = dirs.select(rel_path.alias("place"), lit(False).alias("depth"))

        find_files = self._at_root(small_files.find_files, subfolders=subfolders)
        segments = split("place", "/", len(self.levels))
        prefix = F.slice(segments, 1, len(self.levels) - len(LABELLED_LINK_KEYS))
        levels = coalesce(concat(prefix, from_json("names", "array<string>")), segments)
        return materialize(
            dirs.mapInArrow(find_files, small_files.LISTING_SCHEMA)
        ).select(
            *(
                get(levels, depth).alias(level)
                for depth, level in enumerate(self.levels)
            ),
            concat_ws("/", levels).alias("folder"),
            "place",
            "subfolder",
            "size",
            "part",
        )

    def lines(self, files: DataFrame) -> DataFrame:
        """Read each ``line`` of the listed files, with ``line_no`` continuing across part files.

        Large files are split into byte ranges and read in parallel. The line-counting pass skips
        the final range, so a file with a single range is opened only once.
        """
        count_kernel = self._at_root(small_files.count_lines, size=self.range_bytes)

        @arrow_udf("bigint")
        def count_lines(paths: pa.Array, offsets: pa.Array) -> pa.Array:
            return count_kernel(paths, offsets)

        window = Window.partitionBy("place", "subfolder").orderBy("part", "start")
        path_to_count = when(lead("start").over(window).isNotNull(), col("path"))
        ranges = (
            files.filter(col("size") > 0)
            .withColumn("path", concat_ws("/", "place", "subfolder", "part"))
            .withColumn(
                "start",
                explode(sequence(lit(0), col("size") - 1, lit(self.range_bytes))),
            )
            .withColumn("followed", path_to_count)
            .withColumn("n_lines", count_lines("followed", "start"))
            .withColumn(
                "first_line", F.sum("n_lines").over(window) - col("n_lines") + 1
            )
            .repartition(task_count(self.spark), "path", "start")
        )
        read_ranges = self._at_root(small_files.read_ranges, size=self.range_bytes)
        lines = split(left("text", length("text") - 1), "\n")
        return (
            ranges.mapInArrow(
                read_ranges, StructType([*ranges.schema]).add("text", "string")
            )
            .filter(col("text") != "")
            .select(
                *files.columns, "first_line", posexplode(lines).alias("index", "line")
            )
            .select(
                *files.columns,
                (col("first_line") + col("index")).alias("line_no"),
                "line",
            )
        )

    def is_marked(self) -> bool:
        """Return whether the root has a levels marker file, which identifies even an empty tree."""
        return exists(self.spark, f"{self.root}/{_LEVELS_FILE}")

    def side_folder(self, name: str) -> str:
        """Return an auxiliary folder path. Escaped link names have no ``@``, so cannot collide."""
        return f"{self.root}/@{name}"

    def _at_root(self, kernel: Callable, **kwargs: object) -> Callable:
        return partial(kernel, root=qualify_path(self.spark, self.root), **kwargs)


def folder_name(name: Column) -> Column:
    """Escape a name as a single safe path segment. Distinct names never collide.

    Letters, digits, spaces and ``._-`` are preserved; the rest is percent-encoded. A name that
    would be empty, hidden or too long for a file system is truncated and suffixed with its SHA-256
    hash. The original names are then stored in a sidecar file in the link's folder.
    """
    escaped = replace(translate(url_encode(name), "+", " "), lit("*"), lit("%2A"))
    is_valid = escaped.rlike(rf"\A[^._].{{0,{_MAX_NAME_BYTES - 1}}}\z")
    hashed = concat(lit("~"), left(escaped, lit(100)), lit("~"), sha2(name, 256))
    return when(is_valid, escaped).otherwise(hashed)


def _escaped_path(columns: Sequence[Column | str]) -> Column:
    segments = array(*(concat(column).cast("string") for column in columns))
    return concat_ws("/", transform(segments, folder_name))


def _is_within_name_limit(path: str) -> bool:
    return all(len(segment) <= _MAX_NAME_BYTES for segment in path.encode().split(b"/"))
