"""Sparse document-level features: hashed words, structural statistics and hashed metadata."""

import string

import numpy as np
import pyarrow as pa

from linkcast.llm.kernels.ragged import Ragged, concat_ranges
from linkcast.llm.kernels.words import distinct_value_counts, shingle_sets, word_hashes

WORD_BUCKETS = 1 << 15
METADATA_BUCKETS = 1 << 8
STATISTICS = (
    "capitals",
    "digits",
    "sentence_marks",
    "symbols",
    "line_breaks",
    "words",
    "word_length",
    "short_words",
    "wordless",
    "distinct_words",
    "commonest_word",
    "distinct_triples",
)
NUM_FEATURES = len(STATISTICS) + METADATA_BUCKETS + WORD_BUCKETS

_SENTENCE_MARKS = ".,;:?'\"()-"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _SENTENCE_MARKS,
    "".join(char for char in string.punctuation if char not in _SENTENCE_MARKS),
    "\n",
)


def features(texts: pa.Array, metadata: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return sparse feature indices and values for each text, starting with its ``STATISTICS``.

    ``metadata`` holds a list of hashes for each text. Word feature values are L2-normalised.
    """
    text_bytes = Ragged.from_arrow(texts)
    words, word_sizes = word_hashes(text_bytes)
    buckets = (words.values & (WORD_BUCKETS - 1)).astype(np.int32)
    buckets, counts = distinct_value_counts(Ragged(buckets, words.offsets))
    term_freqs = counts / np.repeat(words.lengths, buckets.lengths)
    statistics = _compute_statistics(
        text_bytes, words, word_sizes, Ragged(term_freqs, buckets.offsets)
    )

    n_stats = len(STATISTICS)
    metadata_buckets = metadata.flatten().to_numpy() % METADATA_BUCKETS
    feature_groups = [
        (
            np.full(len(text_bytes), n_stats),
            np.tile(np.arange(n_stats), len(text_bytes)),
            statistics.ravel(),
        ),
        (metadata.value_lengths().to_numpy(), n_stats + metadata_buckets, 1),
        (
            buckets.lengths,
            n_stats + METADATA_BUCKETS + buckets.values,
            np.sqrt(term_freqs),
        ),
    ]
    row_lengths = sum(lengths for lengths, _, _ in feature_groups)
    indices = Ragged.of_lengths(np.empty(row_lengths.sum(), np.int32), row_lengths)
    values = np.empty(row_lengths.sum(), np.float32)
    starts = indices.offsets[:-1]
    for lengths, group_indices, group_values in feature_groups:
        positions = concat_ranges(starts, lengths)
        starts = starts + lengths
        indices.values[positions], values[positions] = group_indices, group_values
    return indices, values


def _compute_statistics(
    text_bytes: Ragged, words: Ragged, word_sizes: np.ndarray, term_freqs: Ragged
) -> np.ndarray:
    class_lookup = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_CHARACTER_CLASSES, 1):
        class_lookup[list(chars.encode())] = class_id
    class_ids = np.frombuffer(
        text_bytes.values.tobytes().translate(class_lookup), np.uint8
    )
    classified = Ragged(class_ids, text_bytes.offsets).keep(class_ids > 0)
    by_class = [
        classified.keep(classified.values == i + 1)
        for i in range(len(_CHARACTER_CLASSES))
    ]

    n_words = np.maximum(words.lengths, 1)
    n_word_bytes = np.diff(np.concatenate([[0], np.cumsum(word_sizes)])[words.offsets])
    max_term_freq = np.zeros(len(text_bytes))
    np.maximum.at(max_term_freq, term_freqs.row_numbers(), term_freqs.values)
    return np.column_stack(
        [
            *(
                np.sqrt(matches.lengths / np.maximum(text_bytes.lengths, 1))
                for matches in by_class
            ),
            np.log(n_words),
            np.log1p(n_word_bytes / n_words),
            words.keep((word_sizes == 2) | (word_sizes == 3)).lengths / n_words,
            1 / np.sqrt(n_words),
            term_freqs.lengths / n_words,
            max_term_freq,
            shingle_sets(words, 3).lengths / np.maximum(n_words - 2, 1),
        ]
    )
