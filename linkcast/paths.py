"""Path and file utilities for any file system that Spark can read."""

import re
import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a glob."""
    return sorted(status.getPath().toString() for status in _glob(spark, pattern))


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob."""
    return len(_glob(spark, pattern)) > 0


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at this literal path."""
    hadoop_path, file_system = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    hadoop_path, file_system = _resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(
    spark: SparkSession, path: str, text: str, overwrite: bool = False
) -> None:
    """Write a small text file.

    Unless ``overwrite`` is set, the path must not exist, and the text is written to a temporary
    file and renamed so that readers never see a partial write.
    """
    target_path, file_system = _resolve(spark, path)
    write_path = (
        target_path if overwrite else target_path.suffix(f".{uuid.uuid4().hex}.draft")
    )
    with closing(file_system.create(write_path, overwrite)) as stream:
        stream.write(text.encode())
    if not overwrite and (
        file_system.exists(target_path)
        or not file_system.rename(write_path, target_path)
    ):
        raise FileExistsError(f"{path} already exists")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    hadoop_path, file_system = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and authority that Spark would use."""
    hadoop_path, file_system = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def _glob(spark: SparkSession, pattern: str) -> Sequence:
    hadoop_path, file_system = _resolve(spark, pattern)
    return file_system.globStatus(hadoop_path) or ()


def _resolve(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
