"""Partitioned tables with atomic, exactly-once loads.

A load rewrites only the affected partitions, into a new folder::

    table/000001-backfill/week=2024-02-19/...
    table/000001-backfill/week=2024-02-26/...
    table/000002-friday/week=2024-02-26/...
    table/_commits/000002.json

A load becomes visible once its commit is written, which maps every partition to its current folder.
Failed loads are therefore never visible, already committed load IDs are skipped, readers are
isolated from the writer, and neither has to scan earlier loads. Nothing is deleted:
``superseded_folders`` lists what a retention job may remove. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from itertools import count
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, pmod, trunc, xxhash64
from pyspark.sql.types import StructType

from linkcast.paths import exists, find_paths, escape_glob
from linkcast.sinks.commit_log import CommitLog
from linkcast.workspace import materialize

Combine = Callable[[DataFrame, DataFrame], DataFrame]

BUCKETS_SETTING = "spark.linkcast.buckets"
PERIOD_BUCKETS_SETTING = "spark.linkcast.bucketsPerPeriod"


@dataclass(frozen=True)
class StoredTable:
    """A table at ``path`` with a declared ``schema``, sorted within each file by ``keys``."""

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    file_format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    @property
    def commits(self) -> CommitLog:
        """The table's commit log."""
        return CommitLog(self.spark, f"{self.path}/_commits")

    def has_load(self, load_id: str | None) -> bool:
        """Return whether this load ID is committed. A load without an ID is always new."""
        return self.commits.has_load(load_id)

    def _read(self, folders: Iterable[str]) -> DataFrame:
        if paths := sorted(escape_glob(f"{self.path}/{folder}") for folder in folders):
            return self.spark.read.load(
                paths, self.file_format, self.schema, **self.options
            )
        return self.spark.createDataFrame([], self.schema).limit(0)

    def _arrange(
        self, df: DataFrame, partition_col: str, sort_cols: Sequence[str]
    ) -> DataFrame:
        """Rebalance, then sort within partitions.

        Rebalancing evens out file sizes by splitting large partitions and coalescing small ones.
        """
        return df.hint("rebalance", partition_col).sortWithinPartitions(
            partition_col, *sort_cols
        )

    def _write(
        self,
        df: DataFrame,
        partition_col: str,
        load_id: str | None,
        then_by: Sequence[str] = (),
        unchanged_partitions: dict[str, str] | None = None,
        **settings: int,
    ) -> None:
        if load_id is not None and not re.fullmatch(r"[\w.-]+", load_id, re.ASCII):
            raise ValueError(
                f"a load id holds only letters, digits and _.-, not {load_id!r}"
            )
        version = len(self.commits) + 1
        base_name = f"{version:06d}-{load_id or uuid.uuid4().hex}"
        candidates = (
            f"{base_name}~{attempt}" if attempt else base_name for attempt in count()
        )
        folder = next(
            name for name in candidates if not exists(self.spark, f"{self.path}/{name}")
        )
        (
            self._arrange(df, partition_col, [*self.keys, *then_by])
            .select(*StructType.fromDDL(self.schema).names, partition_col)
            .write.partitionBy(partition_col)
            .save(f"{self.path}/{folder}", self.file_format, **self.options)
        )
        new_paths = find_paths(self.spark, f"{escape_glob(self.path)}/{folder}/*=*")
        partitions = (unchanged_partitions or {}) | dict.fromkeys(
            map(basename, new_paths), folder
        )
        record = {"load_id": load_id, "keys": list(self.keys), "partitions": partitions}
        self.commits.append(version, record | settings)


class LogTable(StoredTable):
    """An append-only table with one partition per load."""

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append ``df``, unless the load is already committed."""
        if not self.has_load(load_id):
            self._write(df.withColumn("load", lit(uuid.uuid4().hex)), "load", load_id)

    def read(self) -> DataFrame:
        """Read the rows of all committed loads."""
        return self._read(
            folder
            for commit in self.commits.records()
            for folder in _partition_folders(commit)
        )


@dataclass(frozen=True)
class KeyedTable(StoredTable):
    """A table that supports upserts by key. A key always maps to the same partition.

    A partition is a ``period`` of the ``day`` column, a hash bucket of the ``bucket_by`` columns,
    or both. The first load fixes the number of ``buckets``, which defaults to
    ``spark.linkcast.buckets``, or to ``spark.linkcast.bucketsPerPeriod`` if ``period`` is set.
    """

    period: str | None = None
    bucket_by: Sequence[str] = ()
    buckets: int | None = None

    def read(self) -> DataFrame:
        """Read the latest snapshot, which is empty before the first load."""
        return self._read(_partition_folders(self.commits.newest()))

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the latest snapshot, pruned to the partitions that the rows of ``df`` map to.

        If ``df`` has no ``day`` column, the matching buckets of every period are read.
        """
        commit = self.commits.newest()
        by_period = self.period is not None and "day" in df.columns
        partition_values = self._touched(df, commit, by_period)
        separator = "_" if self.period and not by_period else "="
        return self._read(
            path
            for path in _partition_folders(commit)
            if path.split(separator)[-1] in partition_values
        )

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Combine,
        load_id: str | None = None,
        then_by: Sequence[str] = (),
        scope: DataFrame | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``updates`` with ``merge_fn(existing, updates)``.

        If none of those partitions exist, the updates are written as is. ``then_by`` orders rows
        with equal keys and may name columns that aren't stored. ``scope`` is a superset of the
        updated keys; all of its partitions are rewritten and may end up empty.
        """
        if self.has_load(load_id):
            return
        commit = self.commits.newest()
        if commit and commit["keys"] != list(self.keys):
            raise ValueError(
                f"{self.path} is keyed by {commit['keys']}, not by {list(self.keys)}"
            )
        partition_col = "_".join(
            filter(None, [self.period, self.bucket_by and "bucket"])
        )
        unchanged = commit.get("partitions", {})
        if unchanged:
            updates = materialize(updates)
            partition_values = self._touched(
                updates if scope is None else scope, commit
            )
            affected = {
                f"{partition_col}={value}" for value in partition_values
            } & unchanged.keys()
            if folders := [
                f"{unchanged.pop(partition)}/{partition}" for partition in affected
            ]:
                updates = merge_fn(self._read(folders), updates)
        output = updates.withColumn(partition_col, self._partition(commit))
        self._write(
            output,
            partition_col,
            load_id,
            then_by,
            unchanged,
            buckets=self._bucket_count(commit),
        )

    def replace(
        self,
        df: DataFrame,
        load_id: str | None = None,
        then_by: Sequence[str] = (),
        scope: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, replacing all existing rows with matching keys and keeping the rest.

        ``scope`` lists every key that the run processed; those without new rows are deleted.
        """

        def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
            keys = (updates if scope is None else scope).select(*self.keys).distinct()
            return self._without(existing, keys).unionByName(
                updates, allowMissingColumns=True
            )

        self.merge(df, upsert, load_id, then_by, scope)

    def accumulate(
        self, df: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame], load_id: str
    ) -> None:
        """Merge ``df`` (one row per key), combining existing and new rows with ``reduce_fn``."""
        self.merge(
            df,
            lambda existing, updates: reduce_fn(existing.unionByName(updates)),
            load_id,
        )

    def superseded_folders(self) -> list[str]:
        """List the partition folders replaced by later loads, which no new reader will open."""
        *previous, latest = [{}, *self.commits.records()]
        folders = set().union(*map(_partition_folders, previous)) - set(
            _partition_folders(latest)
        )
        return sorted(f"{self.path}/{folder}" for folder in folders)

    def _without(self, existing: DataFrame, keys: DataFrame) -> DataFrame:
        return existing.join(keys, list(self.keys), "left_anti")

    def _touched(self, df: DataFrame, commit: dict, by_period: bool = True) -> set[str]:
        partition_values = df.select(self._partition(commit, by_period)).distinct()
        return {value for (value,) in partition_values.collect()}

    def _partition(self, commit: dict, by_period: bool = True) -> Column:
        parts = []
        if self.period and by_period:
            parts.append(
                col("day") if self.period == "day" else trunc("day", self.period)
            )
        if self.bucket_by:
            parts.append(
                pmod(xxhash64(*self.bucket_by), lit(self._bucket_count(commit)))
            )
        return concat_ws("_", *parts)

    def _bucket_count(self, commit: dict) -> int:
        cores = self.spark.sparkContext.defaultParallelism
        if self.period:
            configured = self.spark.conf.get(
                PERIOD_BUCKETS_SETTING, str(max(cores // 32, 2))
            )
        else:
            configured = self.spark.conf.get(BUCKETS_SETTING, str(max(cores, 8)))
        return commit.get("buckets") or self.buckets or int(configured)


@dataclass(frozen=True)
class WeeklyTable(KeyedTable):
    """A table partitioned by the week of ``day``, so new and late rows affect few partitions."""

    period: str = "week"


@dataclass(frozen=True)
class BucketedTable(KeyedTable):
    """A table hash-partitioned by its keys, so each series is stored in a single partition."""

    def __post_init__(self) -> None:
        object.__setattr__(self, "bucket_by", self.keys)

    def lookup(self, key: Sequence) -> DataFrame:
        """Return the rows for one key, reading only its bucket."""
        schema = StructType.fromDDL(self.schema)
        values = dict(zip(self.keys, key, strict=True))
        literals = {
            name: lit(values[name]).cast(schema[name].dataType) for name in values
        }
        df = self.read_around(self.spark.range(0, 1, 1, 1).withColumns(literals))
        for name, value in literals.items():
            df = df.filter(col(name) == value)
        return df


def _partition_folders(commit: dict) -> list[str]:
    return [
        f"{folder}/{partition}"
        for partition, folder in commit.get("partitions", {}).items()
    ]
