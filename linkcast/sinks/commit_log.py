"""A versioned commit log that tracks which folders make up a stored table.

Versions are consecutive and start at 1, so the latest is found by binary search without a
directory listing. Concurrent writers are not supported.
"""

import json
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import SparkSession

from linkcast.paths import exists, read_text, write_text


@dataclass(frozen=True)
class CommitLog:
    """Commit records stored in ``folder``, each a JSON object with at least a ``load_id``."""

    spark: SparkSession
    folder: str

    def __len__(self) -> int:
        def is_missing(version: int) -> bool:
            return not exists(self.spark, self._path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 4
        return bisect_left(
            range(1, upper_bound), True, upper_bound // 4, key=is_missing
        )

    def record(self, version: int) -> dict:
        """Return the commit record for ``version``, or an empty dict for version 0."""
        return json.loads(read_text(self.spark, self._path(version))) if version else {}

    def newest(self) -> dict:
        """Return the latest commit record."""
        return self.record(len(self))

    def records(self) -> list[dict]:
        """Return all commit records, oldest first."""
        return [self.record(index + 1) for index in range(len(self))]

    def has_load(self, load_id: str | None) -> bool:
        """Return whether a load with this ID has been committed."""
        if load_id is None or not exists(self.spark, self._pointer(load_id)):
            return False
        version = int(read_text(self.spark, self._pointer(load_id)) or 0)
        return (
            exists(self.spark, self._path(version))
            and self.record(version)["load_id"] == load_id
        )

    def append(self, version: int, record: dict) -> None:
        """Atomically write the next commit record, never overwriting an existing one."""
        if record["load_id"] is not None:
            write_text(
                self.spark,
                self._pointer(record["load_id"]),
                str(version),
                overwrite=True,
            )
        write_text(self.spark, self._path(version), json.dumps(record))

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:06d}.json"

    def _pointer(self, load_id: str) -> str:
        return f"{self.folder}/load-{load_id}"
