"""Collinear chaining of anchors shared by two texts."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Anchor(NamedTuple):
    """An exact match of length ``words``, starting at word offset ``x`` in a text and ``y`` in its source."""

    x: int
    y: int
    words: int


class PrefixMaxTree:
    """A Fenwick tree supporting point updates and exclusive prefix-maximum queries in logarithmic time."""

    def __init__(self, places: int, least: tuple):
        self._least = least
        self._tree = [least] * (places + 1)

    def put(self, index: int, value: tuple) -> None:
        node = index + 1
        while node < len(self._tree) and self._tree[node] < value:
            self._tree[node] = value
            node += node & -node

    def before(self, index: int) -> tuple:
        prefix_max = self._least
        while index:
            prefix_max = max(prefix_max, self._tree[index])
            index &= index - 1
        return prefix_max


def chain_scores(
    anchors: Sequence[Anchor], gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each anchor, and each anchor's predecessor index (-1 if none).

    Anchor ends must be strictly increasing in the text; within a chain they also increase in the source. A chain scores
    1 per anchored word, minus ``gap_cost`` per word between anchors in either text. The penalty separates into one
    term per anchor, so the best predecessor is a prefix maximum over source end offsets.
    """
    source_ends = sorted({y + length for _, y, length in anchors})
    tree = PrefixMaxTree(len(source_ends), (float("-inf"), -1))
    scores = []
    predecessors = []
    for index, (x, y, length) in enumerate(anchors):
        end_rank = bisect_left(source_ends, y + length)
        start_penalty = gap_cost * (x + y)
        best_score, predecessor = tree.before(end_rank)
        scores.append(length + max(best_score - start_penalty, 0))
        predecessors.append(predecessor if best_score > start_penalty else -1)
        tree.put(end_rank, (scores[-1] + start_penalty + 2 * gap_cost * length, index))
    return scores, predecessors


def collinear_chains(
    anchors: Sequence[Anchor], gap_cost: float
) -> Iterator[list[Anchor]]:
    """Partition the anchors into disjoint chains, backtracking from the highest-scoring anchors first."""
    scores, predecessors = chain_scores(anchors, gap_cost)
    visited = {-1}
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]
