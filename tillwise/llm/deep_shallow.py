"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across buckets.

Multikey quicksort orders suffixes by their first few bytes, which resolves nearly all of them. The remaining
tied groups have long common prefixes, on which quicksort is slow. Each is sorted with a blind trie instead,
where inserting a suffix requires only one comparison with another suffix.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillwise.llm.arrays import sliding_uint64_view, segment_ids, concat_ranges

SHALLOW_BYTES = 16
_COMPARE_BATCH_SIZE = 1024
_LEADING_ZEROS = np.array([8 - value.bit_length() for value in range(256)])


def suffix_ranks(
    data: np.ndarray, starts: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's rank in the suffix array, comparing only the first ``depth`` bytes.

    ``starts`` lists the suffix offsets grouped by bucket, and each bucket is sorted independently. Every suffix must
    have at least ``depth`` bytes. Suffixes that tie on those bytes share the lowest rank of their group.
    """
    order, group_starts, sizes = _multikey_quicksort(
        data, starts, bucket_sizes, min(SHALLOW_BYTES, depth - depth % 8)
    )
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    if len(sizes):
        tied_suffixes = order[concat_ranges(group_starts, sizes)]
        ranks[tied_suffixes] = BlindTries(
            data, starts[tied_suffixes], sizes, depth
        ).places(group_starts)
    return ranks


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, max_depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``max_depth`` bytes. Return the order and each tied group's start and size.

    Keys are eight bytes long. Each pass partitions every unsorted group three ways around a pivot, and the
    partition equal to the pivot advances to its next key.
    """
    key_view = sliding_uint64_view(data, ">")
    order = np.arange(len(starts))
    rng = np.random.default_rng(0)
    groups = np.stack([np.cumsum(sizes) - sizes, sizes, np.zeros_like(sizes)])
    tied_groups = []
    while True:
        groups = groups[:, groups[1] > 1]
        tied_groups.append(groups[:2, groups[2] >= max_depth])
        group_starts, sizes, depths = groups[:, groups[2] < max_depth]
        if not len(sizes):
            return order, *np.concatenate(tied_groups, axis=1)
        members = order[concat_ranges(group_starts, sizes)]
        ends = np.cumsum(sizes)
        keys = key_view[starts[members] + np.repeat(depths, sizes)].astype(np.uint64)
        pivots = np.repeat(keys[rng.integers(ends - sizes, ends)], sizes)
        partitions = []
        for mask, depth_increment in (
            (keys < pivots, 0),
            (keys == pivots, 8),
            (keys > pivots, 0),
        ):
            indices = np.flatnonzero(mask)
            counts = np.diff(np.searchsorted(indices, ends), prepend=0)
            order[concat_ranges(group_starts, counts)] = members[indices]
            partitions.append(
                np.stack([group_starts, counts, depths + depth_increment])
            )
            group_starts = group_starts + counts
        groups = np.concatenate(partitions, axis=1)


class BlindTries:
    """One binary Patricia trie per group of suffixes. Nodes store only their branching bit position, not text.

    Inserting suffix ``s`` creates node ``s`` and leaf ``~s``. The child links of node ``s`` are at indices ``2s``
    and ``2s + 1``, and the root links are stored after all child links.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depth: int
    ):
        self._data = data
        self._starts = starts
        self._prefixes = sliding_window_view(data, depth)
        self._count = len(starts)
        self._end_bit = 8 * depth
        self._roots = 2 * self._count + segment_ids(sizes)
        self._links = np.append(
            np.zeros(2 * self._count, np.int64), ~(np.cumsum(sizes) - sizes)
        )
        self._branch_bits = np.zeros(self._count, np.int64)
        self._leaves = np.arange(self._count)

        # Insert in batches that double each trie's suffix count, so few insertions conflict on the same link.
        group_positions = concat_ranges(0, sizes)
        limit = 1
        pending = np.empty(0, np.int64)
        remaining = np.flatnonzero(group_positions)
        while len(remaining) or len(pending):
            limit = min(2 * limit, self._count)
            in_batch = group_positions[remaining] < limit
            pending = self._insert(np.append(pending, remaining[in_batch]))
            remaining = remaining[~in_batch]

    def places(self, group_starts: np.ndarray) -> np.ndarray:
        """Return each suffix's rank in left-to-right leaf order, offset by its trie's entry in ``group_starts``."""
        children = self._links[: 2 * self._count].reshape(-1, 2)
        roots = self._links[2 * self._count :]
        levels, nodes = [], roots
        while len(nodes := nodes[nodes >= 0]):
            levels.append((nodes, *children[nodes].T))
            nodes = children[nodes].ravel()
        subtree_sizes = np.bincount(
            2 * self._count + ~self._leaves, minlength=2 * self._count
        )
        for nodes, left, right in reversed(levels):
            subtree_sizes[nodes] = subtree_sizes[left] + subtree_sizes[right]
        ranks = np.zeros_like(subtree_sizes)
        ranks[roots] = group_starts
        for nodes, left, right in levels:
            ranks[left], ranks[right] = ranks[nodes], ranks[nodes] + subtree_sizes[left]
        return ranks[~self._leaves]

    def _insert(self, suffixes: np.ndarray) -> np.ndarray:
        """Insert a batch of suffixes and return those that must be retried because of a link conflict."""
        nearest_leaves = ~self._links[
            self._descend(suffixes, np.full(len(suffixes), self._end_bit))
        ]
        mismatch_bits = self._first_different_bits(suffixes, nearest_leaves)
        is_duplicate = mismatch_bits == self._end_bit
        self._leaves[suffixes[is_duplicate]] = nearest_leaves[is_duplicate]
        suffixes = suffixes[~is_duplicate]
        mismatch_bits = mismatch_bits[~is_duplicate]

        links, insert_indices = np.unique(
            self._descend(suffixes, mismatch_bits), return_index=True
        )
        nodes = suffixes[insert_indices]
        self._branch_bits[nodes] = mismatch_bits[insert_indices]
        child_offsets = self._bits(nodes, mismatch_bits[insert_indices])
        self._links[2 * nodes + child_offsets] = ~nodes
        self._links[2 * nodes + 1 - child_offsets] = self._links[links]
        self._links[links] = nodes
        return np.delete(suffixes, insert_indices)

    def _descend(self, suffixes: np.ndarray, end_bits: np.ndarray) -> np.ndarray:
        """Traverse the trie for each suffix, testing only the branching bits.

        Return the link to the leaf reached, or to the first node that branches at or after the suffix's end bit.
        """
        links = self._roots[suffixes]
        active = np.arange(len(suffixes))
        while len(active):
            nodes = self._links[links[active]]
            can_descend = (nodes >= 0) & (self._branch_bits[nodes] < end_bits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            links[active] = 2 * nodes + self._bits(
                suffixes[active], self._branch_bits[nodes]
            )
        return links

    def _bits(self, suffixes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (
            self._data[self._starts[suffixes] + (positions >> 3)]
            >> (7 - (positions & 7))
        ) & 1

    def _first_different_bits(
        self, suffixes: np.ndarray, others: np.ndarray
    ) -> np.ndarray:
        left = self._starts[suffixes]
        right = self._starts[others]
        mismatch_offsets = np.empty(len(suffixes), np.int64)
        for start in range(0, len(suffixes), _COMPARE_BATCH_SIZE):
            batch = slice(start, start + _COMPARE_BATCH_SIZE)
            mismatch_offsets[batch] = (
                self._prefixes[left[batch]] != self._prefixes[right[batch]]
            ).argmax(axis=1)
        difference = (
            self._data[left + mismatch_offsets] ^ self._data[right + mismatch_offsets]
        )
        return np.where(
            difference, 8 * mismatch_offsets + _LEADING_ZEROS[difference], self._end_bit
        )
