"""Polynomial prefix hashes of texts (Karp and Rabin, 1987).

For each of two primes, ``prefix[i]`` is the sum of ``(code point + 1) * base ** position`` over the
positions before ``i``. The difference of two entries, scaled by a power of the base, is the hash of
the span between them. The collision probability for two different spans is about 1 in 2 ** 62.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from linkcast.llm.kernels.ragged import byte_sizes, slice_by_size

MODULI = np.array([[2_147_483_647], [2_147_483_629]])
BASES = np.array([[1_103_515_245], [1_812_433_253]])
_SLICE_BYTES = 1 << 19


class PrefixHashes:
    """Prefix hash index over concatenated texts. Positions are zero-based code point offsets."""

    def __init__(self, texts: list[str | None]):
        self.sizes = np.array([len(text or "") for text in texts], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes
        code_points = np.frombuffer(
            "".join(filter(None, texts)).encode("utf-32-le"), "<u4"
        )
        self._powers = _powers(len(code_points) + 1)
        self._prefix = np.zeros_like(self._powers)
        np.cumsum(
            _reduce_modulo((code_points + 1) * self._powers[:, :-1]),
            axis=1,
            out=self._prefix[:, 1:],
        )

    def digests(self, starts: np.ndarray, lengths: np.ndarray) -> list[str]:
        """Return a position-independent hex digest for each span."""
        hashes = self._sums(starts, lengths)
        factor = self._powers[:, starts]
        exponent = MODULI - 2
        while exponent.any():
            hashes = np.where(exponent & 1, _reduce_modulo(hashes * factor), hashes)
            factor = _reduce_modulo(factor * factor)
            exponent = exponent >> 1
        return [f"{first:08x}{second:08x}" for first, second in hashes.T.tolist()]

    def equal(
        self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Check whether the spans at ``left`` and ``right`` match, in constant time per pair."""
        scaled_left = _reduce_modulo(self._sums(left, lengths) * self._powers[:, right])
        scaled_right = _reduce_modulo(
            self._sums(right, lengths) * self._powers[:, left]
        )
        return (scaled_left == scaled_right).all(axis=0)

    def extension(
        self,
        left: np.ndarray,
        right: np.ndarray,
        max_lengths: np.ndarray,
        backward: bool = False,
    ) -> np.ndarray:
        """Return the longest common extension of each position pair, up to ``max_lengths``."""
        low = np.zeros_like(max_lengths)
        high = max_lengths
        while (low < high).any():
            middle = (low + high + 1) >> 1
            is_match = self.equal(
                left - backward * middle, right - backward * middle, middle
            )
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle - 1)
        return low

    def _sums(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return _reduce_modulo(
            self._prefix[:, starts + lengths] - self._prefix[:, starts]
        )


def fingerprints(texts: pa.Array) -> pa.Array:
    """Return the hash of each full text."""
    return _map_slices(
        [texts], lambda index, _: pa.array(index.digests(index.starts, index.sizes))
    )


def comparisons(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return fingerprints, common prefix and suffix lengths, and similarity for each text pair."""

    def compare_slice(index: PrefixHashes, _: slice) -> pa.Array:
        starts, ends, sizes = (
            array.reshape(2, -1) for array in (index.starts, index.ends, index.sizes)
        )
        prefix = index.extension(*starts, sizes.min(axis=0))
        suffix = index.extension(*ends, sizes.min(axis=0) - prefix, backward=True)
        max_sizes = sizes.max(axis=0)
        similarity = np.where(
            max_sizes > 0, (prefix + suffix) / np.maximum(max_sizes, 1), 1
        )
        digests = index.digests(index.starts, index.sizes)
        return pa.StructArray.from_arrays(
            [
                digests[: len(prefix)],
                digests[len(prefix) :],
                prefix,
                suffix,
                similarity,
            ],
            ["left", "right", "common_prefix", "common_suffix", "likeness"],
        )

    return _map_slices([left, right], compare_slice)


def extensions(left: pa.Array, right: pa.Array, probes: pa.Array) -> pa.Array:
    """Return the longest common extension for each position pair in each row of ``probes``."""

    def compute_extensions(index: PrefixHashes, rows: slice) -> pa.Array:
        counts = probes[rows].value_lengths().fill_null(0).to_numpy()
        fields = probes[rows].flatten().flatten()
        positions = np.array(
            [field.fill_null(-1).to_numpy() for field in fields], np.int64
        )
        starts, sizes = (
            np.repeat(x.reshape(2, -1), counts, axis=1)
            for x in (index.starts, index.sizes)
        )
        in_bounds = ((positions >= 0) & (positions <= sizes)).all(axis=0)
        positions *= in_bounds
        lengths = index.extension(
            *(starts + positions), (sizes - positions).min(axis=0)
        )
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(lengths, mask=~in_bounds))

    return _map_slices([left, right], compute_extensions)


def _map_slices(
    columns: list[pa.Array], func: Callable[[PrefixHashes, slice], pa.Array]
) -> pa.Array:
    results = []
    for rows in slice_by_size(sum(map(byte_sizes, columns)), _SLICE_BYTES):
        texts = [text for column in columns for text in column[rows].to_pylist()]
        results.append(func(PrefixHashes(texts), rows))
    return pa.concat_arrays(results)


def _powers(count: int) -> np.ndarray:
    powers = np.ones((len(MODULI), count), np.int64)
    offset = 1
    factor = BASES
    while offset < count:
        chunk_size = min(offset, count - offset)
        powers[:, offset : offset + chunk_size] = _reduce_modulo(
            powers[:, :chunk_size] * factor
        )
        offset = offset + chunk_size
        factor = _reduce_modulo(factor * factor)
    return powers


def _reduce_modulo(values: np.ndarray) -> np.ndarray:
    """Reduce each row modulo its prime, in place.

    Uses floor division because NumPy's ``//`` by a constant is faster than ``%``.
    """
    for row, modulus in zip(values, MODULI.ravel().tolist()):
        row -= row // modulus * modulus
    return values
