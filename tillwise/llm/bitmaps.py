"""Compressed bitmaps over the slots of one block, modeled on Roaring containers (Chambi et al., 2016).

A sparse bitmap is a sorted array of 16-bit slot indices. When that would save no space, a dense bitmap stores one bit
per slot instead, so the length identifies the encoding. All functions are vectorized over columns of bitmaps.
"""

import numpy as np
import pyarrow as pa

from tillwise.llm.arrays import segment_ids
from tillwise.llm.tasks import to_binary_array, from_binary_array

SLOT_BITS = 12
SLOTS = 1 << SLOT_BITS
_WORD_DTYPE = np.dtype("<u2")
_DENSE_WORDS = SLOTS // 16


def compress(slots: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split ``slots`` into groups of ``sizes`` and encode each as a bitmap. Each group must be strictly increasing."""
    is_dense = sizes >= _DENSE_WORDS
    word_counts = np.minimum(sizes, _DENSE_WORDS)
    slot_is_dense = np.repeat(is_dense, sizes)
    word_is_dense = np.repeat(is_dense, word_counts)
    data = np.empty(len(word_is_dense), _WORD_DTYPE)
    data[~word_is_dense] = slots[~slot_is_dense]
    data[word_is_dense] = _build_dense_bitmaps(
        slots[slot_is_dense], sizes[is_dense]
    ).ravel()
    return to_binary_array(data, word_counts * _WORD_DTYPE.itemsize)


def get_set_bits(bitmaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap index and slot of every set bit."""
    slots, sizes, dense_indices, dense_words = _decode_containers(bitmaps)
    bits = np.flatnonzero(
        np.unpackbits(dense_words.view(np.uint8), bitorder="little").view(bool)
    )
    return np.append(segment_ids(sizes), dense_indices[bits >> SLOT_BITS]), np.append(
        slots, bits & (SLOTS - 1)
    )


def cardinalities(bitmaps: pa.Array) -> np.ndarray:
    """Count the set bits in each bitmap."""
    _, sizes, dense_indices, dense_words = _decode_containers(bitmaps)
    sizes[dense_indices] = _popcount(dense_words)
    return sizes


def union_cardinalities(bitmaps: pa.Array, group_sizes: np.ndarray) -> np.ndarray:
    """Return the cardinality of the union of each group of consecutive bitmaps. Groups must be non-empty."""
    slots, sizes, dense_indices, dense_words = _decode_containers(bitmaps)
    matrix = _build_dense_bitmaps(slots, sizes)
    group_starts = np.cumsum(group_sizes) - group_sizes
    matrix[dense_indices] = dense_words
    unions = matrix[group_starts]
    for offset in range(1, group_sizes.max(initial=0)):
        groups = np.flatnonzero(group_sizes > offset)
        unions[groups] |= matrix[group_starts[groups] + offset]
    return _popcount(unions)


def _decode_containers(
    bitmaps: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse slots, the sparse slot count per bitmap, and the indices and words of the dense bitmaps."""
    data, lengths = from_binary_array(bitmaps)
    data = data.view(_WORD_DTYPE)
    word_counts = lengths // _WORD_DTYPE.itemsize
    is_dense = word_counts == _DENSE_WORDS
    word_is_dense = np.repeat(is_dense, word_counts)
    return (
        data[~word_is_dense],
        word_counts * ~is_dense,
        np.flatnonzero(is_dense),
        data[word_is_dense].reshape(-1, _DENSE_WORDS),
    )


def _build_dense_bitmaps(slots: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    words = np.zeros(len(sizes) * _DENSE_WORDS, _WORD_DTYPE)
    np.add.at(
        words,
        segment_ids(sizes) * _DENSE_WORDS + (slots >> 4),
        (1 << (slots & 15)).astype(_WORD_DTYPE),
    )
    return words.reshape(-1, _DENSE_WORDS)


def _popcount(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words.view(np.uint64)).sum(axis=1, dtype=np.int64)
