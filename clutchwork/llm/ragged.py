"""NumPy helpers for ragged arrays stored as flat values and offsets. List `i` is `values[offsets[i]:offsets[i + 1]]`."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row, including the first row."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any of the half-open intervals."""
    coverage_deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(coverage_deltas[:size]) > 0


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `limit`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def locate(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `sorted_keys`, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode `values`, returning the codes and the distinct values in order of first appearance."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct integers in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def minhash_signatures(
    values: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute `num_hashes` 32-bit MinHash values for each list of well-mixed integers. Empty lists get zeros."""
    non_empty = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((num_hashes, len(offsets) - 1), np.uint32)
    high_bits = (values >> 32).astype(np.uint32) | 1
    starts = offsets[non_empty]
    for signature, multiplier in zip(
        signatures, mix64(np.arange(num_hashes)).astype(np.uint32) | 1
    ):
        signature[non_empty] = np.minimum.reduceat(high_bits * multiplier, starts)
    return signatures.T


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
