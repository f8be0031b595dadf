"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array.

The `offsets` of n sequences are n + 1 indices: the start of each sequence, then the final end.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of `window_size` hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def sizes_to_bounds(sizes) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sequence_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by `starts` and `sizes`."""
    offsets = sizes_to_bounds(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_runs(mask: np.ndarray, min_size: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of runs of at least `min_size` true values."""
    transitions = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    starts, ends = transitions[::2], transitions[1::2]
    if min_size == 1:
        return starts, ends
    long_runs = np.flatnonzero(ends - starts >= min_size)
    return starts[long_runs], ends[long_runs]


def count_true(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each sequence."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def iter_batch_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield batches of sequences with at most `max_size` values, or a single oversized sequence."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def find_in_sorted(
    values: np.ndarray, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up 64-bit values in a sorted table and return the matching indices in both arrays.

    Most values are expected to be absent, so a bitmap prefilter runs before the binary search.
    """
    num_bits = min(len(table).bit_length() + 6, 26)
    bitmap = np.zeros(2**num_bits, bool)
    bitmap[slots(table, num_bits)] = True
    candidates = np.flatnonzero(bitmap.take(slots(values, num_bits)))
    table_indices = np.minimum(
        np.searchsorted(table, values[candidates]), len(table) - 1
    )
    is_match = table[table_indices] == values[candidates]
    return candidates[is_match], table_indices[is_match]


def slots(values: np.ndarray, num_bits: int) -> np.ndarray:
    """Map 64-bit values to slots in a table of size 2**num_bits using Fibonacci hashing."""
    hashes = values * GOLDEN_GAMMA
    hashes >>= 64 - num_bits
    return hashes.view(np.int64)


def to_list_array(values, offsets: np.ndarray) -> pa.Array:
    """Convert the sequences to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the sequences in an Arrow binary array without copying their bytes."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
