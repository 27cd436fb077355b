"""NumPy helpers for ragged arrays, stored as a flat values array plus an array of segment offsets."""

import numpy as np
import pyarrow as pa

# SplitMix64 constants.
_HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def take_segments(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the segments selected by ``indices``."""
    starts = offsets[indices]
    lengths = offsets[1:][indices] - starts
    return values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment using a 64-bit accumulator. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def find_run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that split ``keys`` into runs of consecutive equal values."""
    is_boundary = np.ones(len(keys) + 1, bool)
    np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def hash_columns(*columns: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash per row of the given 64-bit columns. The hash depends on column order."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes += column.view(np.uint64)
        hashes += _HASH_INCREMENT
        hashes ^= hashes >> np.uint64(30)
        hashes *= _FIRST_MULTIPLIER
        hashes ^= hashes >> np.uint64(27)
        hashes *= _SECOND_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(31))


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window of ``window_size`` hashes starting at each position, zero-padding the end."""
    padded = np.concatenate([hashes, np.zeros(window_size - 1, np.uint64)])
    combined = hashes.copy()
    for shift in range(1, window_size):
        combined *= _HASH_INCREMENT
        combined += padded[shift : shift + len(hashes)]
    return hash_columns(combined)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list column. Null lists become empty segments."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    lengths = list_array.value_lengths().fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )
