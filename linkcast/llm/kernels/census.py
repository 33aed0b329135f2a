"""Compute the document frequency of every shingle.

Documents are hash-partitioned into blocks, and shingles into the same number of buckets. Each block
sends each bucket one packed row of partial counts and receives one byte per shingle encoding the
global count. Even a very frequent shingle therefore costs only one entry per block. Counts are
keyed by a truncated hash, so they may be too high but never too low, which only adds comparisons.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from linkcast.llm.kernels.ragged import Ragged, byte_sizes, slice_by_size
from linkcast.llm.kernels.words import shingle_sets, word_hashes

REPORT_SCHEMA = "block int, bucket int, gaps binary, counts binary"
REPLY_SCHEMA = "block int, bucket int, levels binary"
SHINGLE_SET_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, shingles binary, prefix array<long>, "
    "centrality double"
)

_KEY_BITS = 28
_SLICE_BYTES = 4 << 20


class ShingleFrequencyCounter:
    """Counts shingle frequencies in three stages over ``2 ** bucket_bits`` blocks and buckets."""

    def __init__(self, width: int, threshold: Fraction, bucket_bits: int):
        self.width = width
        self.threshold = threshold
        self.bucket_bits = bucket_bits

    def report(self, block: pa.Table) -> pa.Table:
        """Return a block's delta-encoded sorted keys and partial counts, one row per bucket."""
        keys, counts = np.unique(self._keys(self._sets(block)), return_counts=True)
        bucket_ids = (keys >> _KEY_BITS).astype(np.int32)
        starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
        local_keys = (keys % (1 << _KEY_BITS)).astype(np.int64)
        deltas = [
            _pack_byte_planes(np.diff(part, prepend=0))
            for part in np.split(local_keys, starts)[1:]
        ]
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(starts)),
                "bucket": bucket_ids[starts],
                "gaps": pa.array(deltas, pa.binary()),
                "counts": pa.array(
                    map(_pack_byte_planes, np.split(counts, starts)[1:]), pa.binary()
                ),
            }
        )

    def tally(self, partials: pa.Table) -> pa.Table:
        """Sum a bucket's partial counts into log-scale frequency levels, 0 for a total of 1."""
        block_keys = [
            np.cumsum(_unpack_byte_planes(buf)) for buf in partials["gaps"].to_pylist()
        ]
        counts = np.concatenate(
            [_unpack_byte_planes(buf) for buf in partials["counts"].to_pylist()]
        )
        _, key_idx = np.unique(np.concatenate(block_keys), return_inverse=True)
        levels = np.minimum(
            np.round(8 * np.log2(np.bincount(key_idx, counts))), 255
        ).astype(np.uint8)
        per_block = Ragged.of_lengths(
            levels[key_idx], np.array([len(keys) for keys in block_keys])
        )
        return partials.select(["block", "bucket"]).append_column(
            "levels", per_block.to_arrow()
        )

    def describe(self, block: pa.Table, frequency_levels: pa.Table) -> pa.Table:
        """Build the ``SHINGLE_SET_SCHEMA`` rows for a block.

        If a match may lack at most ``k`` of a set's shingles, matching sets must share one of their
        ``k + 1`` rarest shingles: the ``prefix``. Shingles unique to one document are omitted from
        ``shingles`` and ``prefix``, and neither is populated for a set with more than ``k`` of them.
        """
        sets = self._sets(block)
        _, key_idx = np.unique(self._keys(sets), return_inverse=True)
        levels = Ragged.from_arrow(frequency_levels.sort_by("bucket")["levels"]).values[
            key_idx
        ]
        sizes = sets.lengths
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        shared_levels = Ragged(levels, sets.offsets).keep(levels > 0)
        prefix_sizes = np.clip(shared_levels.lengths - min_overlap + 1, 0, sizes)
        shared_shingles = sets.keep((levels > 0) & np.repeat(prefix_sizes > 0, sizes))

        prefixes = [None] * len(sets)
        centrality = np.zeros(len(sets))
        for row in np.flatnonzero(prefix_sizes).tolist():
            rarest_idx = np.argsort(shared_levels[row], kind="stable")[
                : prefix_sizes[row]
            ]
            prefixes[row] = shared_shingles[row][rarest_idx].view(np.int64)
            centrality[row] = shared_levels[row].sum() / sizes[row]
        digests = [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "shingles": shared_shingles.to_arrow(),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "centrality": centrality,
            }
        )

    def _sets(self, block: pa.Table) -> Ragged:
        texts = block["text"]
        parts = [
            shingle_sets(word_hashes(Ragged.from_arrow(texts[rows]))[0], self.width)
            for rows in slice_by_size(byte_sizes(texts), _SLICE_BYTES)
        ]
        values = np.concatenate([part.values for part in parts])
        return Ragged.of_lengths(
            values, np.concatenate([part.lengths for part in parts])
        )

    def _keys(self, sets: Ragged) -> np.ndarray:
        return sets.values >> np.uint64(64 - _KEY_BITS - self.bucket_bits)


def _pack_byte_planes(numbers: np.ndarray) -> bytes:
    """Transpose uint32 values into byte planes, so runs of zeros compress well in the shuffle."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack_byte_planes(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
