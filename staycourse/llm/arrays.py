"""NumPy helpers for a batch's ragged arrays. Row `i` of a flat array spans `offsets[i]:offsets[i + 1]`."""

import numpy as np
import pyarrow as pa
import zstandard


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all spans."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=dtype
    )
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `sorted_keys`, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    positions = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[positions] == keys, positions, -1)


def count_hashes_per_row(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, hash) pairs in ascending order, with their counts.

    Both are packed into one key so that a single sort suffices. This drops the hash's lowest bits,
    which aren't needed to distinguish hashes within a row.
    """
    row_bits = max(int(rows.max(initial=0)).bit_length(), 1)
    keys = (rows.astype(np.uint64) << (64 - row_bits)) | (hashes >> row_bits)
    order = np.argsort(keys)
    group_offsets = run_offsets(keys[order])
    first_indices = order[group_offsets[:-1]]
    return rows[first_indices], hashes[first_indices], np.diff(group_offsets)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def from_list_array(
    lists: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list column, treating null lists as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def list_array_to_matrix(lists: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    return from_list_array(lists)[0].reshape(len(lists), -1)


def compress_array(values: np.ndarray) -> bytes:
    """Compress an array into one binary value, which is much cheaper to shuffle than one row per element."""
    return zstandard.compress(values.tobytes(), 1)


def decompress_array(cell: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(cell), dtype)


def compress_sorted_keys(keys: np.ndarray) -> bytes:
    """Compress ascending 64-bit keys, delta-encoded and byte-transposed so that unused bytes compress well."""
    deltas = np.diff(keys, prepend=np.uint64(0))
    return compress_array(deltas.view(np.uint8).reshape(-1, 8).T)


def unpack_sorted(cell: bytes) -> np.ndarray:
    return np.cumsum(
        decompress_array(cell, np.uint8).reshape(8, -1).T.copy().view(np.uint64)
    )
