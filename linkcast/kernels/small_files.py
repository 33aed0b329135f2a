"""Executor-side functions for writing, listing and reading text files in a directory tree.

The ``place`` column holds the path of a link's folder relative to the root.
"""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from io import BufferedReader
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem

FIRST_PART = "part-00000"
# Sidecar file with the link's original names, for folders whose path escapes or truncates them.
NAMES_FILE = "@link"
LISTING_SCHEMA = (
    "place string, names string, subfolder string, part string, size bigint"
)

_BATCH_BYTES = 8 << 20


def write_staging_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Stage each row's ``text`` as a file in ``folder`` and replace it with a ``draft`` path."""
    file_system, base = _open(folder)
    for batch in batches:
        file_system.create_dir(base)
        names = [uuid.uuid4().hex for _ in range(len(batch))]
        for name, text in zip(names, batch["text"], strict=True):
            _write(file_system, f"{base}/{name}", [text.as_buffer()])
        staging_paths = pa.array([f"{folder}/{name}" for name in names], pa.string())
        yield batch.drop_columns("text").append_column("draft", staging_paths)


def write_files(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Overwrite each row's ``subfolder`` with its ``text`` or its concatenated ``drafts`` files.

    A row with neither only truncates existing output, if any. Adds each file's ``size``.
    """
    file_system, base = _open(root)
    for batch in batches:
        sizes = []
        for row in batch.select(
            ["place", "names", "subfolder", "text", "drafts"]
        ).to_pylist():
            folder = f"{base}/{row['place']}/{row['subfolder']}"
            existing = [
                entry.base_name
                for entry in _list_files(file_system, folder)
                if entry.size
            ]
            existing = [
                name for name in existing if name.removeprefix(".").startswith("part-")
            ]
            chunks = (
                map(_read, row["drafts"])
                if row["drafts"]
                else [(row["text"] or "").encode()]
            )
            if not (existing or row["drafts"] or row["text"] is not None):
                sizes.append(None)
                continue
            file_system.create_dir(folder)
            names_path = f"{base}/{row['place']}/{NAMES_FILE}"
            if row["names"] and not file_system.get_file_info(names_path).is_file:
                _write(file_system, names_path, [row["names"].encode()])
            sizes.append(_write(file_system, f"{folder}/{FIRST_PART}", chunks))
            # Truncate stale part files and checksums left over from the overwritten output.
            for name in set(existing) - {FIRST_PART}:
                _write(file_system, f"{folder}/{name}", [])
        output_batch = batch.drop_columns(["names", "text", "drafts"])
        yield output_batch.append_column("size", pa.array(sizes, pa.int64()))


def descend(
    batches: Iterator[pa.RecordBatch], root: str, subfolders: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Expand each ``place`` marked as recursive (``depth``) into itself and its child folders."""
    file_system, base = _open(root)
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            entries = (
                _list_files(file_system, f"{base}/{row['place']}")
                if row["depth"]
                else []
            )
            children = {
                entry.base_name for entry in entries if not entry.is_file
            } - set(subfolders)
            rows.append(row | {"depth": False})
            rows += (
                {"place": posixpath.join(row["place"], n), "depth": True}
                for n in children
            )
        yield pa.RecordBatch.from_pylist(rows, batch.schema)


def find_files(
    batches: Iterator[pa.RecordBatch], root: str, subfolders: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """List part files in each ``place`` as ``LISTING_SCHEMA`` rows, recursively if ``depth``."""
    file_system, base = _open(root)
    for row in (row for batch in batches for row in batch.to_pylist()):
        entries = _list_files(
            file_system, posixpath.join(base, row["place"]), row["depth"]
        )
        if not row["depth"]:
            subdirs = [
                e for e in entries if e.base_name in subfolders and not e.is_file
            ]
            entries += (
                file for d in subdirs for file in _list_files(file_system, d.path)
            )
        sidecars = (e.path for e in entries if e.is_file and e.base_name == NAMES_FILE)
        names = {
            posixpath.dirname(path): _read_line_range(file_system, path).decode()
            for path in sidecars
        }
        part_files = []
        for entry in entries:
            link_dir, subfolder = posixpath.split(posixpath.dirname(entry.path))
            if (
                entry.is_file
                and subfolder in subfolders
                and entry.base_name.startswith("part-")
            ):
                link = {
                    "place": link_dir[len(base) + 1 :],
                    "names": names.get(link_dir, ""),
                }
                part_files.append(
                    link
                    | {
                        "subfolder": subfolder,
                        "part": entry.base_name,
                        "size": entry.size,
                    }
                )
        if part_files:
            yield pa.RecordBatch.from_pylist(part_files)


def count_lines(paths: pa.Array, starts: pa.Array, root: str, size: int) -> pa.Array:
    """Count the lines that begin within ``size`` bytes of each start offset; 0 for a null path."""
    file_system, base = _open(root)
    ranges = zip(paths.to_pylist(), starts.to_pylist(), strict=True)
    texts = (
        path and _read_line_range(file_system, f"{base}/{path}", start, size)
        for path, start in ranges
    )
    return pa.array([text.count(b"\n") if text else 0 for text in texts], pa.int64())


def read_ranges(
    batches: Iterator[pa.RecordBatch], root: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Add ``text``: the lines of each ``path`` that begin within ``size`` bytes of ``start``."""
    file_system, base = _open(root)
    for batch in batches:
        texts, buffered_bytes = [], 0
        for end_row, row in enumerate(batch.select(["path", "start"]).to_pylist(), 1):
            text = _read_line_range(
                file_system, f"{base}/{row['path']}", row["start"], size
            )
            texts.append(
                text.decode("utf-8-sig", errors="replace").replace("\r\n", "\n")
            )
            buffered_bytes += len(text)
            if buffered_bytes >= _BATCH_BYTES or end_row == len(batch):
                yield batch[end_row - len(texts) : end_row].append_column(
                    "text", pa.array(texts)
                )
                texts, buffered_bytes = [], 0


def _read_line_range(
    file_system: FileSystem, path: str, start: int = 0, size: int = 1
) -> bytes:
    """Read the complete lines that begin in a byte range, each terminated by a newline."""
    with file_system.open_input_file(path) as source:
        file = BufferedReader(source)
        end = min(start + size, source.size())
        if start:
            file.seek(start - 1)
            file.readline()
        text = file.read(max(end - file.tell(), 0))
        if text and not text.endswith(b"\n"):
            text += file.readline().removesuffix(b"\n") + b"\n"
        return text


def _write(file_system: FileSystem, path: str, chunks: Iterable[bytes]) -> int:
    """Write to a temporary file and rename it, so readers never see a partial write."""
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream:
        size = sum(map(stream.write, chunks))
    file_system.move(temp_path, path)
    return size


def _read(uri: str) -> bytes:
    file_system, path = _open(uri)
    with file_system.open_input_file(path) as file:
        return file.read()


def _list_files(
    file_system: FileSystem, folder: str, recursive: bool = False
) -> list[FileInfo]:
    return file_system.get_file_info(FileSelector(folder.rstrip("/"), True, recursive))


def _open(root: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", root), safe=":/@"))
