"""Read and write files on shared storage from within a Spark task."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading, given its fully qualified Spark path."""
    filesystem, file_path = _resolve_filesystem(path)
    return filesystem.open_input_file(file_path)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``path`` once the write completes."""
    filesystem, file_path = _resolve_filesystem(path)
    parent_dir = file_path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, file_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))
