"""Ragged lists stored as flat numpy arrays: list `i` is `values[offsets[i]:offsets[i + 1]]`."""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def list_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def lookup_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the keys found in a sorted array, and their indices in that array."""
    indices = np.searchsorted(sorted_values, keys)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == keys[found]
    return found, indices[found]


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total weight of at most `limit`; an oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_key_counts(
    arrays: Iterable[np.ndarray], capacity: int = 1 << 20
) -> Iterator[list[np.ndarray]]:
    """Yield distinct keys and partial counts, flushing whenever `capacity` keys are buffered."""
    partial_counts, n_buffered = [], 0
    for array in chain(arrays, [None]):
        if array is not None:
            partial_counts.append(np.unique(array, return_counts=True))
            n_buffered += len(partial_counts[-1][0])
        if n_buffered >= (1 if array is None else capacity):
            keys, counts = map(np.concatenate, zip(*partial_counts))
            keys, inverse = np.unique(keys, return_inverse=True)
            partial_counts, n_buffered = [], 0
            yield [keys, np.bincount(inverse, counts).astype(np.int64)]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and lengths of numeric lists, treating null as an empty list."""
    return lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()


def concat_list_groups(lists: pa.Array, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of consecutive lists into a single list."""
    values, lengths = unpack_list_array(lists)
    return to_list_array(values, lengths_to_offsets(lengths)[group_offsets])


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def unpack_string_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string array, which must not contain nulls."""
    binary = strings.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    if not len(binary) or not data:
        return np.zeros(0, np.uint8), np.zeros(len(binary) + 1, np.int64)
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
