"""NumPy helpers for ragged arrays, stored as a flat array of values and a value count per row."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

# The odd 64-bit integer nearest to 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def row_starts(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts) - counts


def parent_row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the parent row index of each value."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_row(counts: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its row."""
    return np.arange(counts.sum()) - np.repeat(row_starts(counts), counts)


def row_sums(
    values: np.ndarray, counts: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to 0."""
    sums = np.zeros(len(counts), dtype)
    non_empty = counts > 0
    sums[non_empty] = np.add.reduceat(
        values, row_starts(counts)[non_empty], dtype=dtype
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous chunks whose total size, excluding each chunk's last row, is below `limit`."""
    chunk_starts = np.flatnonzero(
        np.diff(row_starts(sizes) // limit, prepend=-1)
    ).tolist()
    return [slice(start, stop) for start, stop in pairwise([*chunk_starts, len(sizes)])]


def distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate non-negative integers. Sorting is several times faster than `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) != 0]


def combine_hashes(*components: np.ndarray | int) -> np.ndarray:
    """Combine integers element-wise into an order-dependent 64-bit hash."""
    hashes = np.ones(1, np.uint64)
    for component in components:
        hashes = (
            hashes + np.asarray(component).astype(np.uint64, copy=False)
        ) * _GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(29)
    return hashes
