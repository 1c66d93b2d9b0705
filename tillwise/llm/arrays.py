"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

import numpy as np

# SplitMix64 constants, all odd: the increment and the two multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and lengths of runs in which all columns are constant."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def sum_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values over each half-open range [start, end)."""
    prefix_sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=prefix_sums[1:])
    return prefix_sums[ends] - prefix_sums[starts]


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def find_set_bits(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the array index and bit position of every set bit in non-negative ``values``, lowest bits first."""
    indices = np.arange(len(values))
    indices_by_bit = []
    while len(indices) or not indices_by_bit:
        indices_by_bit.append(indices[values & 1 == 1])
        has_higher_bits = values > 1
        indices = indices[has_higher_bits]
        values = values[has_higher_bits] >> 1
    return np.concatenate(indices_by_bit), segment_ids(
        np.array([len(group) for group in indices_by_bit])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection that maps similar inputs to unrelated outputs."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a view of the eight bytes at each offset as a uint64, excluding the last seven offsets."""
    return np.ndarray(max(len(data) - 7, 0), f"{byte_order}u8", data, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans must be non-empty, with seven bytes of padding after the last."""
    chunk_counts = (lengths + 7) // 8
    chunk_ends = np.cumsum(chunk_counts)
    chunk_offsets = 8 * concat_ranges(0, chunk_counts)
    chunks = sliding_uint64_view(data)[np.repeat(starts, chunk_counts) + chunk_offsets]
    chunks[chunk_ends - 1] &= LOW_BYTE_MASKS[lengths - 8 * (chunk_counts - 1)]
    chunk_hashes = mix64(mix64(chunks) + chunk_offsets.astype(np.uint64) * GOLDEN_GAMMA)
    return mix64(
        np.add.reduceat(chunk_hashes, chunk_ends - chunk_counts)
        + lengths.astype(np.uint64)
    )


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the polynomial hash of each sliding window of ``window_size`` hashes."""
    if window_size == 1 or len(hashes) < window_size:
        return hashes[: max(len(hashes) - window_size + 1, 0)]
    if window_size % 2:
        return (
            rolling_hashes(hashes[:-1], window_size - 1) * GOLDEN_GAMMA
            + hashes[window_size - 1 :]
        )
    half_size = window_size // 2
    half_hashes = rolling_hashes(hashes, half_size)
    return (
        half_hashes[:-half_size] * np.uint64(pow(int(GOLDEN_GAMMA), half_size, 2**64))
        + half_hashes[half_size:]
    )


def minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum hash in each sliding window, comparing the upper 32 bits.

    Selection depends only on the window's content, so identical text spans select the same relative positions.
    """
    window_minima = (hashes & ~_LOW_32_BITS_MASK) | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        window_minima = np.minimum(window_minima[:-step], window_minima[step:])
        current_size += step
    return (window_minima & _LOW_32_BITS_MASK).view(np.int64)
