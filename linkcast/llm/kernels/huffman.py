"""Length-limited canonical Huffman coding, vectorised over arrays of token ids."""

import numpy as np

from linkcast.llm.kernels.ragged import Ragged, concat_ranges

# The decoder reads 32 bits at a time, of which up to 7 precede the current code.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return the optimal code length per id, at most ``max_bits``, or 0 for unused ids.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"no code of at most {max_bits} bits can be made for {len(used_ids)} ids"
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = level = counts[ids_by_count].astype(np.int64)
    leaf_masks = [np.ones(len(leaves), bool)]
    for _ in range(max_bits - 1):
        merged = np.concatenate([leaves, level[:-1:2] + level[1::2]])
        order = np.argsort(merged, kind="stable")
        level = merged[order]
        leaf_masks.append(order < len(leaves))
    num_selected = 2 * len(leaves) - 2
    for is_leaf in reversed(leaf_masks):
        num_selected_leaves = int(is_leaf[:num_selected].sum())
        lengths[ids_by_count[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code with the given code lengths, ordered by length and then by id.

    Each document is byte-aligned and split into blocks of ``block_tokens`` ids. A checkpoint is
    a block's bit offset within its document, which allows the block to be decoded independently.
    """

    def __init__(self, lengths: np.ndarray, block_tokens: int):
        self.lengths = lengths
        self.block_tokens = block_tokens
        self._bits = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        sorted_ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        spans = 1 << (self._bits - lengths[sorted_ids].astype(np.int64))
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[sorted_ids] = (np.cumsum(spans) - spans).astype(
            np.uint64
        ) << (64 - self._bits)
        entries = np.repeat(
            (sorted_ids << 5 | lengths[sorted_ids]).astype(np.uint32), spans
        )
        self._table = np.pad(entries, (0, (1 << self._bits) - len(entries)))

    def encode(self, ids: Ragged) -> tuple[Ragged, Ragged]:
        """Return the encoded bytes and block checkpoints for each document."""
        bit_offsets = np.zeros(len(ids.values) + 1, np.int64)
        np.cumsum(self.lengths.take(ids.values), dtype=np.int64, out=bit_offsets[1:])
        doc_offsets = bit_offsets[ids.offsets]
        sizes = (np.diff(doc_offsets) + 7) >> 3
        padding = 8 * (np.cumsum(sizes) - sizes) - doc_offsets[:-1]
        starts = bit_offsets[:-1] + np.repeat(padding, ids.lengths)

        # A code starts in one 32-bit word and may overflow into the next.
        shifted_codes = self._left_aligned.take(ids.values) >> (starts & 31).view(
            np.uint64
        )
        word_indices = starts >> 5
        group_starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
        packed = np.bitwise_or.reduceat(shifted_codes, group_starts)
        words = np.zeros(sizes.sum() // 4 + 2, np.uint32)
        words[word_indices[group_starts]] = packed >> 32
        words[word_indices[group_starts] + 1] |= packed.astype(np.uint32)
        payload = Ragged.of_lengths(
            words.astype(">u4").view(np.uint8)[: sizes.sum()], sizes
        )

        blocks = self.block_starts(ids.lengths)
        doc_rows = blocks.row_numbers()
        checkpoints = (
            bit_offsets[ids.offsets[doc_rows] + blocks.values] - doc_offsets[doc_rows]
        )
        return payload, Ragged(checkpoints, blocks.offsets)

    def block_starts(self, token_counts: np.ndarray) -> Ragged:
        """Return the token offset of each block within its document."""
        num_blocks = -(-token_counts // self.block_tokens)
        return Ragged.of_lengths(
            concat_ranges(np.zeros_like(num_blocks), num_blocks) * self.block_tokens,
            num_blocks,
        )

    def decode(
        self, payload: np.ndarray, start_bits: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks at offsets ``start_bits`` into ids, vectorised across blocks."""
        steps = int(counts.max(initial=0))
        padded = np.pad(payload, (0, steps * 4 + 4))
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        bit_offsets = start_bits.astype(np.int64)
        entries = np.empty((steps, len(counts)), np.uint32)
        for row in entries:
            lookahead = windows.take(bit_offsets >> 3) << (bit_offsets & 7).astype(
                np.uint32
            )
            row[:] = self._table.take(lookahead >> (32 - self._bits))
            bit_offsets += row & 31
        return np.ascontiguousarray(entries.T)[np.arange(steps) < counts[:, None]] >> 5
