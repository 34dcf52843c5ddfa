"""NumPy helpers for hashing and for ragged arrays, which are stored as flat values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def enable_memory_reuse() -> None:
    """Let this process retain up to 62 MB of freed memory for reuse, avoiding page faults on new arrays.

    glibc malloc retains twice the size of the largest freed allocation under 32 MB. The array allocated here is
    never accessed, so it is never paged in.
    """
    np.empty(31 * 2**20, np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def combine_byte_planes(planes: np.ndarray) -> np.ndarray:
    """Combine byte planes (one row per byte, least significant first) into the narrowest unsigned integer type."""
    values = planes[-1].astype(np.min_scalar_type(256 ** len(planes) - 1))
    for plane in planes[-2::-1]:
        values *= 256
        values |= plane
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row using a 64-bit accumulator. Empty rows sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by at least one range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, stops, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def count_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs and their counts. Inputs must be non-negative 31-bit integers."""
    packed = np.sort(major.astype(np.int64) << 32 | minor)
    offsets = run_offsets(packed)
    packed = packed[offsets[:-1]]
    return packed >> 32, packed & 0xFFFFFFFF, np.diff(offsets)


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers.

    A plain sort is several times faster, so this packs each value's high bits and its index into one sort key.
    """
    index_bits = len(values).bit_length()
    dropped_bits = max(int(values.max(initial=0)).bit_length() + index_bits - 64, 0)
    keys = values.astype(np.uint64)
    keys >>= dropped_bits
    keys <<= index_bits
    keys |= np.arange(len(values), dtype=np.uint64)
    keys.sort()
    keys &= (1 << index_bits) - 1
    order = keys.view(np.int64)
    if dropped_bits and ((reordered := values[order])[1:] < reordered[:-1]).any():
        return order[np.argsort(reordered, kind="stable")]
    return order


def sort_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort key-value pairs of non-negative 64-bit integers by key."""
    value_bits = int(values.max(initial=0)).bit_length()
    if int(keys.max(initial=0)).bit_length() + value_bits > 63:
        order = stable_argsort(keys)
        return keys[order], values[order]
    packed = keys << value_bits
    packed |= values
    packed.sort()
    return packed >> value_bits, np.bitwise_and(
        packed, (1 << value_bits) - 1, out=packed
    )


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input's index into them. Inputs must be non-negative integers."""
    order = stable_argsort(values)
    sorted_values = values[order]
    codes = np.zeros(len(values), np.int32)
    codes[order[1:]] = np.cumsum(
        sorted_values[1:] != sorted_values[:-1], dtype=np.int32
    )
    return sorted_values[run_offsets(sorted_values)[:-1]], codes


def lookup_indices(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``table``, or -1 if it is not found."""
    return pc.index_in(pa.array(values), pa.array(table)).fill_null(-1).to_numpy()


def lookup_hash_indices(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Like :func:`lookup_indices`, for a table of distinct 64-bit hashes. Most are found with a single probe."""
    if not len(table):
        return np.full(len(hashes), -1, np.int32)
    slot_bits = len(table).bit_length() + 1
    table_slots, probe_slots = (
        (values * GOLDEN_RATIO_64 >> 64 - slot_bits).view(np.int64)
        for values in (table, hashes)
    )
    slots = np.zeros(1 << slot_bits, np.int32)
    table_indices = np.arange(len(table), dtype=np.int32)
    slots[table_slots] = table_indices
    indices = slots.take(probe_slots)
    collisions = np.flatnonzero(slots.take(table_slots) != table_indices)
    misses = np.flatnonzero(table.take(indices) != hashes)
    indices[misses] = np.append(collisions, -1)[
        lookup_indices(hashes[misses], table[collisions])
    ]
    return indices


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop
