"""Encode text with a ``tokenizers`` model, caching the token ids of frequent words.

A byte-level BPE model pre-tokenizes text into words before merging bytes. Texts can therefore be
split at guaranteed word boundaries, and only cache misses are sent to the tokenizer.
"""

import json
import os
import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from tokenizers import Tokenizer

from linkcast.llm.kernels.ragged import Ragged, byte_sizes, slice_by_size, split_batches

_SLICE_BYTES = 4 << 20
_LIBRARY_BYTES = 1 << 16
_REMEMBERED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 64
_WORDS_PER_RUN = 64
_DECAY_FACTOR = 0.98
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = bytes([0x80, 0x81, 0x9A, 0xA0, 0xC2])


class Encoder:
    """Produces the same token ids as ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(definition)
        self._by_word = _splits_into_words(settings)
        added_token_chars = set().union(
            *(token["content"] for token in settings["added_tokens"])
        )
        self._punctuation = "".join(
            set(string.punctuation) - added_token_chars
        ).encode()
        # In a byte-level vocabulary, each character represents one byte of text.
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        sizes |= {
            token["id"]: len(token["content"].encode())
            for token in settings["added_tokens"]
        }
        self._token_bytes = np.bincount(list(sizes), list(sizes.values())).astype(
            np.int32
        )
        self._words = self._ids = pa.array([], pa.binary())
        self._uses = np.empty(0, np.float32)

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids for each text. Texts must be valid UTF-8."""
        if not self._by_word:
            return self._ask_library(texts)
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        is_boundary[texts.offsets] = True
        is_boundary[_word_starts(texts.values, self._punctuation)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = Ragged(texts.values, boundaries).to_arrow().dictionary_encode()
        ids = Ragged.from_arrow(
            self._look_up(words.dictionary).take(words.indices), "<u4"
        )
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words. A full cache evicts by lowest decayed use count."""
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        is_miss = indices < 0
        indices[is_miss] = len(self._words) + np.arange(is_miss.sum())
        new_words = words.filter(is_miss)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(Ragged.from_arrow(new_words))]
        )
        self._uses = np.pad(self._uses * _DECAY_FACTOR, (0, len(new_words)))
        self._uses[indices] += 1
        ids = self._ids.take(indices)

        is_cacheable = byte_sizes(self._words) <= _MAX_CACHED_WORD_LENGTH
        if len(self._words) > _REMEMBERED_WORDS or not is_cacheable.all():
            keep_idx = np.flatnonzero(is_cacheable)
            if len(keep_idx) > (limit := _REMEMBERED_WORDS * 4 // 5):
                keep_idx = np.sort(
                    keep_idx[np.argpartition(-self._uses[keep_idx], limit)[:limit]]
                )
            self._words, self._ids = self._words.take(keep_idx), self._ids.take(
                keep_idx
            )
            self._uses = self._uses[keep_idx]
        return ids

    def _encode_words(self, words: Ragged) -> pa.Array:
        """Encode words in batches, concatenated where the tokenizer is guaranteed to split them."""
        can_concat = np.zeros(len(words.values) + 1, bool)
        can_concat[_word_starts(words.values, self._punctuation)] = True
        can_concat[words.offsets[::_WORDS_PER_RUN]] = False
        ids = self._ask_library(
            Ragged(words.values, words.offsets[~can_concat[words.offsets]])
        ).values
        ends = np.cumsum(self._token_bytes[ids])
        return Ragged(
            ids, np.searchsorted(ends, words.offsets, side="right")
        ).to_arrow()

    def _ask_library(self, texts: Ragged) -> Ragged:
        strings = texts.to_arrow().cast(pa.string())
        parts = [np.empty(0, "<u4")]
        lengths = []
        for rows in slice_by_size(texts.lengths, _LIBRARY_BYTES):
            batch = strings[rows].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            parts.append(np.fromiter(chain.from_iterable(ids), "<u4"))
            lengths += map(len, ids)
        return Ragged.of_lengths(np.concatenate(parts), lengths)


def encode_batches(
    model: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode ``doc_id, text`` batches as ``doc_id, ids``, appending ``end_id`` to each document."""
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        # Python workers reuse broadcast values across tasks, so cache the encoder there.
        if "encoder" not in model.value:
            model.value["encoder"] = Encoder(model.value["definition"])
        ids = model.value["encoder"].encode(Ragged.from_arrow(batch["text"]))
        with_eos = Ragged.of_lengths(
            np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": with_eos.to_arrow()})


def _word_starts(data: np.ndarray, punctuation: bytes) -> np.ndarray:
    """Find whitespace after visible text, punctuation after a letter, and line-initial letters."""
    is_letter = _byte_mask(string.ascii_letters.encode())
    offsets = np.flatnonzero(_byte_mask(b" \n" + punctuation)[data[2:-1]]) + 2
    byte, prev_byte = data[offsets], data[offsets - 1]
    is_space = byte <= 32
    may_follow_space = (prev_byte <= 32) | (
        (prev_byte >= 128) & _byte_mask(_UNICODE_SPACE_BYTES)[data[offsets - 2]]
    )
    starts = offsets[np.where(is_space, ~may_follow_space, is_letter[prev_byte])]
    line_starts = starts[data[starts] == ord("\n")] + 1
    return np.concatenate([starts, line_starts[is_letter[data[line_starts]]]])


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _splits_into_words(settings: dict) -> bool:
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    added = settings["added_tokens"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not settings.get("normalizer")
        and not settings["model"].get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        and not any(set(token["content"]) & set(" \n") for token in added)
    )
