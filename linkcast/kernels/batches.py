"""Conversions between Arrow list columns and zero-padded matrices with one row per series."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

# Large enough to amortize NumPy call overhead, small enough for the matrices to fit in CPU cache.
_SERIES_PER_BLOCK = 512
# Below this length, padding a series is cheaper than processing it in a separate block.
_MIN_SIZE_CLASS = 256


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return lists.value_lengths().fill_null(0).to_numpy()


def size_class(lengths: np.ndarray) -> np.ndarray:
    """Round lengths up to power-of-two buckets, so short series aren't padded to match long ones."""
    return 1 << np.ceil(np.log2(np.maximum(lengths, _MIN_SIZE_CLASS))).astype(np.int64)


def to_matrix(lists: pa.Array, min_width: int = 0) -> np.ndarray:
    """Convert Arrow lists to matrix rows, right-padded with zeros."""
    lengths = list_lengths(lists)
    matrix = np.zeros((len(lists), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def to_lists(matrix: np.ndarray, lengths: np.ndarray | None = None) -> pa.Array:
    """Convert matrix rows to Arrow lists, truncated to ``lengths`` if given."""
    if lengths is None:
        lengths = np.full(len(matrix), matrix.shape[1])
    offsets = pa.array(np.r_[0, np.cumsum(lengths)], pa.int32())
    return pa.ListArray.from_arrays(
        offsets, matrix[np.arange(matrix.shape[1]) < lengths[:, None]]
    )


def to_structs(struct_type: pa.StructType, **fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine per-field arrays into a struct array with one element per series."""
    columns = [fields[field.name] for field in struct_type]
    return pa.StructArray.from_arrays(columns, fields=list(struct_type))


def map_blocks(
    func: Callable[..., pa.Array],
    mask: np.ndarray,
    group_keys: Sequence[np.ndarray],
    result_type: pa.DataType,
    block_size: int = _SERIES_PER_BLOCK,
) -> pa.Array:
    """Group the rows selected by ``mask`` by key and call ``func(rows, *key)`` block by block.

    Results preserve the input row order, with null for unselected rows.
    """
    rows = np.flatnonzero(mask)
    unique_keys, group_ids = np.unique(
        np.column_stack(group_keys)[rows], axis=0, return_inverse=True
    )
    results = [pa.nulls(1, result_type)]
    result_indices = np.zeros(len(mask), np.int64)
    offset = 1
    for group_id, key in enumerate(unique_keys.tolist()):
        group_rows = rows[group_ids.ravel() == group_id]
        for block in np.array_split(group_rows, -(-len(group_rows) // block_size)):
            results.append(func(block, *key))
            result_indices[block] = np.arange(offset, offset + len(block))
            offset += len(block)
    return pa.concat_arrays(results).take(result_indices)
