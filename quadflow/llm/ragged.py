"""Ragged array utilities. As in Arrow, values are stored flat and list `i` is `values[offsets[i]:offsets[i + 1]]`."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slices(lengths: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split lists into consecutive index ranges that each cover about `target_size` values, or one longer list."""
    slice_ids = lengths_to_offsets(lengths)[:-1] // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(lengths)]
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]))
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=np.float64)
    return totals


def changes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the indices of values that start a list or differ from the previous value."""
    is_run_start = np.ones(len(values) + 1, dtype=bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    return np.flatnonzero(is_run_start[:-1])


def flatten(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of an Arrow list array, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
