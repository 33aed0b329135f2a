"""Streaming reads and rewrites of WARC files (ISO 28500)."""

import gzip
import json
import zlib
from collections.abc import Iterator
from io import BufferedReader, BytesIO
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa

from linkcast.llm.kernels.files import new_file, open_file
from linkcast.llm.kernels.ragged import slice_by_size

REPORT_SCHEMA = "source string, archive string, n_records long, error string"
INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string, uri string"
RECORD_SCHEMA = "archive string, offset long, headers map<string, string>, block binary"
INDEX_SUFFIX = ".index.json"

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 1 << 20


def normalise(
    folder: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rewrite each ``source`` to its ``archive`` in ``folder``, with one gzip member per record.

    Writes a sidecar index and yields a ``REPORT_SCHEMA`` row for each file.
    """
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        n_records, offset, error = 0, 0, None
        with (
            open_file(row["source"]) as source,
            new_file(f"{folder}/{row['archive']}{INDEX_SUFFIX}") as sidecar,
            new_file(f"{folder}/{row['archive']}") as archive,
        ):
            raw = BufferedReader(source, _BUFFER_BYTES)
            stream = (
                gzip.GzipFile(fileobj=raw)
                if raw.peek().startswith(_GZIP_MAGIC)
                else raw
            )
            try:
                for headers, member in _iter_gzip_members(stream, level):
                    entry = {
                        "archive": row["archive"],
                        "offset": offset,
                        "length": archive.write(member),
                        "record_id": headers.get("warc-record-id"),
                        "record_type": headers.get("warc-type"),
                        "uri": headers.get("warc-target-uri"),
                    }
                    sidecar.write(json.dumps(entry).encode() + b"\n")
                    n_records, offset = n_records + 1, offset + len(member)
            except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as exc:
                error = str(exc)
        report = pa.RecordBatch.from_pylist([row | {"n_records": n_records}])
        yield report.append_column("error", pa.array([error], pa.string()))


def fetch(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress each index entry's gzip member independently into a ``RECORD_SCHEMA`` row."""
    for batch in batches:
        for row_slice in slice_by_size(batch["length"].to_numpy(), _BUFFER_BYTES):
            headers, blocks = [], []
            for archive, entries in groupby(
                batch[row_slice].to_pylist(), itemgetter("archive")
            ):
                with open_file(f"{folder}/{archive}") as file:
                    for member in _read_ranges(file, list(entries)):
                        record = BytesIO(zlib.decompress(member, _GZIP_WINDOW))
                        headers.append(_read_header(record)[1])
                        blocks.append(record.read(int(headers[-1]["content-length"])))
            yield (
                batch[row_slice]
                .select(["archive", "offset"])
                .append_column(
                    "headers", pa.array(headers, pa.map_(pa.string(), pa.string()))
                )
                .append_column("block", pa.array(blocks, pa.binary()))
            )


def _iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and gzip member. Only the compressed record is fully buffered."""
    while True:
        raw_header, headers = _read_header(stream)
        if not raw_header:
            return
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("a record has no valid Content-Length")
        compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW)
        chunks = [compressor.compress(raw_header)]
        remaining = int(headers["content-length"])
        while remaining:
            if not (data := stream.read(min(remaining, _BUFFER_BYTES))):
                raise EOFError("the file ends within a record")
            chunks.append(compressor.compress(data))
            remaining -= len(data)
        yield headers, b"".join(
            [*chunks, compressor.compress(b"\r\n\r\n"), compressor.flush()]
        )


def _read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """Return the next raw header and its fields keyed by lowercase name. Both are empty at EOF."""
    while (line := stream.readline(_BUFFER_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return b"", {}
    if not line.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {line[:20]!r}")
    lines, headers, name = [line], {}, None
    while (line := stream.readline(_BUFFER_BYTES)) not in (b"\r\n", b"\n"):
        if not line:
            raise EOFError("the file ends within a record's head")
        lines.append(line)
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            headers[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name, value = name.strip().lower(), value.strip()
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return b"".join([*lines, line]), headers


def _read_ranges(file: pa.NativeFile, entries: list[dict]) -> Iterator[bytes]:
    """Yield the bytes of each entry, coalescing adjacent ranges into a single read."""
    first_idx = 0
    for idx, (entry, next_entry) in enumerate(zip(entries, [*entries[1:], None])):
        end = entry["offset"] + entry["length"]
        if next_entry is None or next_entry["offset"] != end:
            start = entries[first_idx]["offset"]
            buffer = BytesIO(file.read_at(end - start, start))
            yield from (
                buffer.read(item["length"]) for item in entries[first_idx : idx + 1]
            )
            first_idx = idx + 1
