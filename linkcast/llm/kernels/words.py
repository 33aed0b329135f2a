"""64-bit hashing of words and word shingles."""

import numpy as np
import xxhash

from linkcast.llm.kernels.ragged import Ragged, concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the word hashes of each UTF-8 text, and each word's size in bytes.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    data = np.frombuffer(texts.values.tobytes().lower(), np.uint8)
    in_word = (data != 32) & ((data < 9) | (data > 13))
    follows_boundary = np.concatenate([[True], ~in_word])
    follows_boundary[texts.offsets] = True
    is_start = in_word & follows_boundary[:-1]

    word_bytes = data[in_word]
    words = Ragged(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    )
    encoded = words.to_arrow().dictionary_encode()
    dictionary_hashes = map(
        xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)
    )
    hashes = np.fromiter(dictionary_hashes, np.uint64).take(encoded.indices.to_numpy())
    return (
        Ragged(hashes, np.searchsorted(np.flatnonzero(is_start), texts.offsets)),
        words.lengths,
    )


def shingle_sets(words: Ragged, width: int) -> Ragged:
    """Return each row's sorted, distinct hashes of ``width``-word shingles.

    A non-empty row with fewer than ``width`` words produces a single shingle.
    """
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width - 1), 0)
    n_windows = max(len(padded) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + n_windows]
        hashes *= _HASH_MULTIPLIER
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(words))
    n_shingles = np.maximum(words.lengths - width + 1, words.lengths > 0)
    return distinct_value_counts(
        Ragged.of_lengths(hashes[concat_ranges(starts, n_shingles)], n_shingles)
    )[0]


def distinct_value_counts(rows: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each row's distinct values in ascending order, and their counts within the row."""
    values = rows.values.copy()
    for start, stop in zip(rows.offsets[:-1].tolist(), rows.offsets[1:].tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[rows.offsets] = True
    return Ragged(values, rows.offsets).keep(is_first[:-1]), np.diff(
        np.flatnonzero(is_first)
    )
