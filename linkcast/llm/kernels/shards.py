"""Read and write the token shard file format. All numbers are little-endian.

header   magic, tokens per block, table size, table (zlib-compressed code length per token id)
frame    CRC-32 of the rest, document count, then as 64-bit columns: doc_id, its validity flag,
         token count and byte size per document, and all checkpoints; then the encoded documents
frame    ...
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkcast.llm.kernels.files import new_file, open_file
from linkcast.llm.kernels.huffman import HuffmanCode
from linkcast.llm.kernels.ragged import Ragged, split_batches

ENCODED_SCHEMA = (
    "shard int, doc_id long, n_tokens long, checkpoints binary, payload binary"
)
FRAME_SCHEMA = "shard int, file string, offset long, size long, n_docs long, n_tokens long, before long"
DOCUMENT_SCHEMA = "doc_id long, start long, ids binary"

_MAGIC = b"HUFFTOK1"
_HEADER_FORMAT = "<8sII"
_FRAME_HEADER_FORMAT = "<II"
_SLICE_BYTES = 2 << 20


def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the occurrences of each token id in a partition."""
    total_counts = np.zeros(0, np.int64)
    for batch in split_batches(batches, "ids", _SLICE_BYTES):
        counts = np.bincount(
            Ragged.from_arrow(batch["ids"], "<u4").values, minlength=len(total_counts)
        )
        counts[: len(total_counts)] += total_counts
        total_counts = counts
    seen_ids = np.flatnonzero(total_counts)
    yield pa.record_batch({"id": seen_ids, "count": total_counts[seen_ids]})


def encode(
    code: HuffmanCode, cuts: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Huffman-encode ``doc_id, ids`` rows into ``ENCODED_SCHEMA`` rows.

    Each value in ``cuts`` is the inclusive lower ``doc_id`` bound of a new shard.
    """
    for batch in split_batches(batches, "ids", _SLICE_BYTES):
        token_ids = Ragged.from_arrow(batch["ids"], "<u4")
        doc_ids = batch["doc_id"]
        payload, checkpoints = code.encode(token_ids)
        shard_ids = np.searchsorted(
            cuts, pc.fill_null(doc_ids, 0).to_numpy(), side="right"
        )
        yield pa.record_batch(
            {
                "shard": pc.if_else(doc_ids.is_valid(), shard_ids, 0).cast(pa.int32()),
                "doc_id": doc_ids,
                "n_tokens": token_ids.lengths,
                "checkpoints": checkpoints.to_arrow(),
                "payload": payload.to_arrow(),
            }
        )


def write_shard(
    code: HuffmanCode, folder: str, frame_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a shard file and yield its frame index as ``FRAME_SCHEMA`` rows.

    Input rows must match ``ENCODED_SCHEMA`` and all have the same ``shard``.
    """
    batches = split_batches(batches, "payload", frame_bytes)
    if (first_batch := next(batches, None)) is None:
        return
    shard_id = first_batch["shard"][0]
    filename = f"shard-{shard_id.as_py():06d}-{uuid.uuid4().hex}.tok"
    code_table = zlib.compress(code.lengths.tobytes())
    frames, token_offset = [], 0
    with new_file(f"{folder}/{filename}") as file:
        offset = file.write(
            struct.pack(_HEADER_FORMAT, _MAGIC, code.block_tokens, len(code_table))
            + code_table
        )
        for batch in chain([first_batch], batches):
            size, n_tokens = (
                file.write(_encode_frame(batch)),
                pc.sum(batch["n_tokens"]).as_py(),
            )
            location = {
                "shard": shard_id,
                "file": filename,
                "offset": offset,
                "size": size,
            }
            frames.append(
                location
                | {"n_docs": len(batch), "n_tokens": n_tokens, "before": token_offset}
            )
            offset, token_offset = offset + size, token_offset + n_tokens
    yield pa.RecordBatch.from_pylist(frames)


def read_frames(
    folder: str, wanted: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode frames into ``DOCUMENT_SCHEMA`` rows, clipped to the token positions in ``wanted``."""
    cached_header, code = None, None
    for frame in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/{frame['file']}") as file:
            header_bytes = file.read(struct.calcsize(_HEADER_FORMAT))
            magic, block_tokens, table_size = struct.unpack(
                _HEADER_FORMAT, header_bytes
            )
            code_table = file.read(table_size)
            data = file.read_at(frame["size"], frame["offset"])
        if (
            magic != _MAGIC
            or zlib.crc32(data[4:]) != struct.unpack_from(_FRAME_HEADER_FORMAT, data)[0]
        ):
            raise ValueError(
                f"{frame['file']} is damaged in the frame at byte {frame['offset']}"
            )
        if cached_header != (code_table, block_tokens):
            cached_header = (code_table, block_tokens)
            code = HuffmanCode(
                np.frombuffer(zlib.decompress(code_table), np.uint8), block_tokens
            )
        yield _decode_frame(code, data, frame["start"], wanted)


def _encode_frame(batch: pa.RecordBatch) -> bytes:
    payload = Ragged.from_arrow(batch["payload"])
    columns = (
        pc.fill_null(batch["doc_id"], 0),
        batch["doc_id"].is_valid(),
        batch["n_tokens"],
        payload.lengths,
        Ragged.from_arrow(batch["checkpoints"], "<i8").values,
    )
    metadata = np.concatenate([np.asarray(column).astype("<i8") for column in columns])
    body = struct.pack("<I", len(batch)) + metadata.tobytes() + payload.values.tobytes()
    return struct.pack("<I", zlib.crc32(body)) + body


def _decode_frame(
    code: HuffmanCode, data: bytes, frame_start: int, wanted: range
) -> pa.RecordBatch:
    n_docs = struct.unpack_from(_FRAME_HEADER_FORMAT, data)[1]
    body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_FRAME_HEADER_FORMAT))
    doc_ids, has_id, n_tokens, payload_sizes = (
        body[: 32 * n_docs].view("<i8").reshape(4, n_docs)
    )
    blocks = code.block_starts(n_tokens)
    checkpoints, payload = np.split(body[32 * n_docs :], [8 * len(blocks.values)])

    doc_indices = blocks.row_numbers()
    doc_ends = frame_start + np.cumsum(n_tokens)
    doc_starts = doc_ends - n_tokens
    block_starts = doc_starts[doc_indices] + blocks.values
    block_lengths = np.minimum(doc_ends[doc_indices] - block_starts, code.block_tokens)
    bit_offsets = 8 * (np.cumsum(payload_sizes) - payload_sizes)[
        doc_indices
    ] + checkpoints.view("<i8")
    overlaps_range = (block_starts < wanted.stop) & (
        block_starts + block_lengths > wanted.start
    )
    token_ids = code.decode(
        payload, bit_offsets[overlaps_range], block_lengths[overlaps_range]
    )

    n_skipped = wanted.start - int(
        block_starts[overlaps_range].min(initial=wanted.start)
    )
    clipped_starts, clipped_ends = (
        np.clip(bound, wanted.start, wanted.stop) for bound in (doc_starts, doc_ends)
    )
    documents = {
        "doc_id": pa.array(doc_ids, mask=has_id == 0),
        "start": clipped_starts,
        "ids": Ragged.of_lengths(
            token_ids[n_skipped:], clipped_ends - clipped_starts
        ).to_arrow(),
    }
    return pa.record_batch(documents).filter(
        (clipped_ends > clipped_starts)
        | ((n_tokens == 0) & (clipped_starts == doc_starts))
    )
