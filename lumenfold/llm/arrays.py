"""NumPy helpers for hashes, ragged arrays and rows of integers. All integers are non-negative and 64 bits wide."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

Columns = Sequence[np.ndarray]

HASH_BASE = 0x1E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 63 bits with the SplitMix64 finaliser."""
    bits = values.astype(np.uint64)
    bits += 0x9E3779B97F4A7C15
    bits ^= bits >> 30
    bits *= 0xBF58476D1CE4E5B9
    bits ^= bits >> 27
    bits *= 0x94D049BB133111EB
    bits ^= bits >> 31
    bits >>= 1
    return bits.view(np.int64)


def hash_rows(columns: Columns) -> np.ndarray:
    """Return the Karp-Rabin hash of each row, using its values as polynomial coefficients modulo 2**64."""
    hashes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        hashes *= HASH_BASE
        hashes += column
    return mix64(hashes)


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash of each sliding window of ``width`` values."""
    n_windows = max(len(values) - width + 1, 0)
    return hash_rows([values[shift : shift + n_windows] for shift in range(width)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment of a ragged array, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: Sequence[int]) -> np.ndarray:
    """Return the segment id of each element of a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def is_row_run_start(columns: Columns) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal rows."""
    return np.logical_or.reduce([is_run_start(column) for column in columns])


def group_rows(columns: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Assign group ids to distinct rows in ascending order. Return each group's first row index and each row's id."""
    keys = columns[0]
    for column in columns[1:]:
        # Replace columns with their dense ranks when they are too wide to pack into one integer.
        if _max_bit_length(keys) + _max_bit_length(column) > 63:
            keys = _group_by_sorting(keys)[1]
        if _max_bit_length(keys) + _max_bit_length(column) > 63:
            column = _group_by_sorting(column)[1]
        keys = (keys << _max_bit_length(column)) | column
    return _group_by_sorting(keys)


def count_unique_rows(columns: Columns) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the distinct rows in ascending order, and their counts."""
    bit_width = max(map(_max_bit_length, columns))
    if bit_width * len(columns) > 63:
        first_indices, group_ids = group_rows(columns)
        return [column[first_indices] for column in columns], np.bincount(group_ids)
    keys = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        keys <<= bit_width
        keys |= column
    keys.sort()
    starts = np.flatnonzero(is_run_start(keys))
    unique_keys = keys[starts]
    mask = (1 << bit_width) - 1
    unique_rows = [
        (unique_keys >> bit_width * i) & mask for i in reversed(range(len(columns)))
    ]
    return unique_rows, np.diff(starts, append=len(keys))


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    sums = np.zeros(n_groups, values.dtype)
    np.add.at(sums, group_ids, values)
    return sums


def sum_by_key(
    keys: Columns, values: Columns
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Group by ``keys`` and sum ``values``. Return the distinct keys in ascending order, and their sums."""
    first_indices, group_ids = group_rows(keys)
    return [key[first_indices] for key in keys], [
        sum_by_group(group_ids, value, len(first_indices)) for value in values
    ]


def find_row_indices(keys: Columns, probe_keys: Columns) -> np.ndarray:
    """Return the index of each ``probe_keys`` row in ``keys``, or -1 if missing. Rows of ``keys`` must be distinct.

    Builds and probes a hash table. Rows overwritten by a collision are rehashed and retried in the next round.
    """
    indices = np.full(len(probe_keys[0]), -1)
    build_rows = np.arange(len(keys[0]), dtype=np.int32)
    probe_rows = np.arange(len(indices))
    build_hashes = hash_rows(keys)
    probe_hashes = hash_rows(probe_keys)
    while len(build_rows) and len(probe_rows):
        shift = 62 - len(build_rows).bit_length()
        hash_table = np.zeros(1 << (63 - shift), np.int32)
        buckets = build_hashes >> shift
        hash_table[buckets] = build_rows
        candidates = hash_table[probe_hashes >> shift].astype(np.int64)
        is_match = np.logical_and.reduce(
            [key[candidates] == column for key, column in zip(keys, probe_keys)]
        )
        indices[probe_rows] = np.where(is_match, candidates, -1)
        collided, unmatched = np.flatnonzero(
            hash_table[buckets] != build_rows
        ), np.flatnonzero(~is_match)
        build_rows = build_rows[collided]
        build_hashes = mix64(build_hashes[collided])
        probe_rows, probe_hashes, probe_keys = (
            probe_rows[unmatched],
            mix64(probe_hashes[unmatched]),
            [column[unmatched] for column in probe_keys],
        )
    return indices


def lookup_values(
    keys: Columns, values: Columns, probe_keys: Columns
) -> list[np.ndarray]:
    """Look up ``values`` for each ``probe_keys`` row in a table with distinct ``keys``. Missing rows return zeros."""
    indices = find_row_indices(keys, probe_keys)
    return [np.append(value, 0)[indices] for value in values]


def _group_by_sorting(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    # Packing the row index into each key and sorting directly is several times faster than argsort. If the keys' low
    # bits have to be dropped to make room, a second sort corrects the nearly sorted result.
    row_bits = len(keys).bit_length()
    n_dropped_bits = max(_max_bit_length(keys) + row_bits - 63, 0)
    order = keys >> n_dropped_bits
    order <<= row_bits
    order |= np.arange(len(keys))
    order.sort()
    sorted_keys = order >> row_bits
    order &= (1 << row_bits) - 1
    if n_dropped_bits:
        sorted_keys = keys[order]
        permutation = np.argsort(sorted_keys, kind="stable")
        order = order[permutation]
        sorted_keys = sorted_keys[permutation]
    is_group_start = is_run_start(sorted_keys)
    group_ids = np.empty(len(keys), np.int32)
    group_ids[order] = np.cumsum(is_group_start, dtype=np.int32)
    return order[np.flatnonzero(is_group_start)], np.subtract(
        group_ids, 1, dtype=np.int64
    )


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()
