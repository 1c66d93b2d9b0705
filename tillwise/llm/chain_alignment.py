"""Word-level alignment of two texts along anchor chains to find shared passages."""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from typing import NamedTuple

from tillwise.llm.chaining import Anchor, collinear_chains

# Stop an extension once its score drops this many edits below the best score.
_X_DROP_EDITS = 4
# A gap between anchors with an edit rate above this threshold is treated as unrelated rather than edited text.
_UNRELATED_GAP_RATIO = 0.75


@dataclass(frozen=True)
class PassageRule:
    """Criteria for a shared passage. Words are compared after ASCII lowercasing.

    A passage has at least ``min_words`` words and at most ``max_edit_rate`` insertions, deletions or substitutions per
    word. It ends where matches stop outweighing edits, so unrelated context cannot make a shorter match qualify.
    """

    min_words: int = 50
    max_edit_rate: float = 0.2
    gap_cost: float = 0.05

    def __post_init__(self):
        if not (0 < self.max_edit_rate <= 0.5 and self.min_words >= 2):
            raise ValueError(
                "max_edit_rate must be above 0 and at most 0.5, and min_words at least 2"
            )

    @cached_property
    def k(self) -> int:
        """Seed length in words: the largest k for which every passage retains an unedited k-mer."""
        return int(self.min_words / (1 + self.min_words * self.max_edit_rate) + 1e-9)

    @cached_property
    def least_edits(self) -> int:
        """Maximum number of edits allowed in a minimum-length passage."""
        return int(self.min_words * self.max_edit_rate + 1e-9)

    @cached_property
    def least_anchored(self) -> int:
        """Number of words covered by seeds in a minimum-length passage with worst-case edit placement."""
        return max(
            self.min_words
            - self.least_edits
            - max(self.least_edits - 1, 0) * (self.k - 1),
            self.k,
        )

    @cached_property
    def shortest_source(self) -> int:
        """Minimum length of a passage's source span, in words."""
        return math.ceil(
            self.min_words * (2 - self.max_edit_rate) / (2 + self.max_edit_rate) - 1e-9
        )


class Alignment(NamedTuple):
    """The word span ``[start, end)`` of a text, aligned to a source span with ``edits`` word-level edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


def align_chains(
    words: Sequence, source: Sequence, anchors: Sequence[Anchor], rule: PassageRule
) -> list[Alignment]:
    """Return the passages along the given anchors in order, dropping any contained in another.

    Anchors are verified against the words and extended. Seeds between and around them, which were attributed to an
    earlier source, are added. All anchors are then rechained, and the gaps in each chain are aligned.
    """
    exact_matches = _extend_exact_matches(words, source, sorted(anchors), rule.k)
    exact_matches = _extend_exact_matches(
        words,
        source,
        sorted(
            [
                *exact_matches,
                *_find_seeds_outside_runs(words, source, exact_matches, rule.k),
            ]
        ),
        rule.k,
    )
    passages, max_end = [], 0
    candidates = (
        span
        for chain in collinear_chains(exact_matches, rule.gap_cost)
        for span in _align_chain(words, source, chain, rule)
    )
    for passage in sorted(
        candidates, key=lambda span: (span.start, -span.end, span.edits)
    ):
        if passage.end > max_end:
            passages.append(passage)
            max_end = passage.end
    return passages


def edit_distance(words: Sequence, source: Sequence) -> int:
    """Compute the Levenshtein distance between two sequences with the bit-vector algorithm (Myers, 1999)."""
    match_masks, full_mask = {}, (1 << len(words)) - 1
    for i, word in enumerate(words):
        match_masks[word] = match_masks.get(word, 0) | 1 << i
    vert_pos, vert_neg = full_mask, 0
    for word in source:
        match_or_neg = match_masks.get(word, 0) | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return len(source) + vert_pos.bit_count() - vert_neg.bit_count()


def _extend_exact_matches(
    words: Sequence, source: Sequence, anchors: Iterable[Anchor], k: int
) -> list[Anchor]:
    """Extend anchors to maximal exact matches, skipping any contained in an earlier one so that end offsets increase."""
    matches, max_end = [], 0
    for x, y, length in anchors:
        if x + length <= max_end:
            continue
        start = x
        end = x + length * (words[x : x + length] == source[y : y + length])
        shift = y - x
        lower_bound = max(0, -shift)
        upper_bound = min(len(words), len(source) - shift)
        while start > lower_bound and words[start - 1] == source[start - 1 + shift]:
            start -= 1
        while end < upper_bound and words[end] == source[end + shift]:
            end += 1
        if end > max_end and end - start >= k:
            matches.append(Anchor(start, start + shift, end - start))
            max_end = end
    return matches


def _find_seeds_outside_runs(
    words: Sequence, source: Sequence, runs: list[Anchor], k: int
) -> Iterator[Anchor]:
    """Find shared k-mers outside ``runs``, anchoring each to its first such occurrence in the source."""

    def iter_uncovered_kmers(
        text: Sequence, covered_spans: list[tuple[int, int]]
    ) -> Iterator[tuple[int, tuple]]:
        max_end = 0
        for start, length in [*sorted(covered_spans), (len(text), 0)]:
            if start > max_end:
                scan_start = max(max_end - k + 1, 0)
                yield from enumerate(
                    zip(
                        *(
                            text[scan_start + offset : start + offset]
                            for offset in range(k)
                        )
                    ),
                    scan_start,
                )
            max_end = max(max_end, start + length)

    source_positions = {
        seed: y
        for y, seed in reversed(
            list(iter_uncovered_kmers(source, [run[1:] for run in runs]))
        )
    }
    return (
        Anchor(x, source_positions[seed], k)
        for x, seed in iter_uncovered_kmers(words, [run[::2] for run in runs])
        if seed in source_positions
    )


def _align_chain(
    words: Sequence, source: Sequence, chain: list[Anchor], rule: PassageRule
) -> list[Alignment]:
    """Return the passages in one chain, bridging unrelated gaps only to include otherwise uncovered anchors."""
    passages = [
        Alignment(x, x + length, y, y + length, 0)
        for x, y, length in chain
        if length >= rule.min_words
    ]
    steps, boundaries = _build_chain_steps(words, source, chain, rule)
    passages += [
        passage
        for start, end in pairwise(boundaries)
        for passage in _find_longest_alignments(steps[start:end], rule)
    ]
    if len(boundaries) > 2:
        starts = sorted(span.start for span in passages)
        ends = sorted(span.end for span in passages)
        uncovered_starts = [
            step.start
            for step in steps
            if bisect_right(starts, step.start) == bisect_right(ends, step.start)
        ]
        for passage in _find_longest_alignments(steps, rule):
            if bisect_right(uncovered_starts, passage.start - 1) < bisect_right(
                uncovered_starts, passage.end - 1
            ):
                passages.append(passage)
    if (
        not passages
        and rule.min_words / 2 <= steps[-1].end - steps[0].start < rule.min_words
    ):
        passages += _find_longest_alignments(
            _extend_chain_ends(words, source, steps), rule
        )
    return passages


def _build_chain_steps(
    words: Sequence, source: Sequence, chain: list[Anchor], rule: PassageRule
) -> tuple[list[Alignment], list[int]]:
    """Return overlap-trimmed anchors with cumulative edit counts, and segment boundaries split at unrelated gaps."""
    (x, y, length), edits, boundaries = chain[0], 0, [0]
    steps = [Alignment(x, x + length, y, y + length, 0)]
    for x, y, length in chain[1:]:
        previous = steps[-1]
        overlap = max(previous.end - x, previous.source_end - y, 0)
        text_gap = words[previous.end : x + overlap]
        source_gap = source[previous.source_end : y + overlap]
        gap_length = max(len(text_gap), len(source_gap))
        # To keep the runtime linear, charge one edit per word for a seedless gap several passages long.
        cost = (
            edit_distance(text_gap, source_gap)
            if 1 < gap_length <= 4 * rule.min_words
            else gap_length
        )
        if cost > max(rule.least_edits, _UNRELATED_GAP_RATIO * gap_length):
            boundaries.append(len(steps))
        edits += cost
        steps.append(Alignment(x + overlap, x + length, y + overlap, y + length, edits))
    return steps, [*boundaries, len(steps)]


def _find_longest_alignments(
    steps: list[Alignment], rule: PassageRule
) -> Iterator[Alignment]:
    """Yield the longest alignment from each step within the edit rate limit, unless too short or already covered."""
    budget_per_word = rule.max_edit_rate / 2
    max_end = 0
    excess_edits = (
        step.edits - budget_per_word * (step.end + step.source_end)
        for step in reversed(steps)
    )
    suffix_minima = list(accumulate(excess_edits, min))[::-1]
    for first in steps:
        last = steps[
            bisect_right(
                suffix_minima,
                first.edits
                - budget_per_word * (first.start + first.source_start)
                + 1e-6,
            )
            - 1
        ]
        if last.end > max_end and last.end - first.start >= rule.min_words:
            yield Alignment(
                first.start,
                last.end,
                first.source_start,
                last.source_end,
                last.edits - first.edits,
            )
            max_end = last.end


def _extend_chain_ends(
    words: Sequence, source: Sequence, steps: list[Alignment]
) -> list[Alignment]:
    """Add a zero-length step at each end of the chain, extending it as far as matches outnumber edits."""
    first, last = steps[0], steps[-1]
    backward = _extend_x_drop(
        words,
        source,
        range(first.start - 1, -1, -1),
        range(first.source_start - 1, -1, -1),
        0.5,
    )
    forward = _extend_x_drop(
        words,
        source,
        range(last.end, len(words)),
        range(last.source_end, len(source)),
        0.5,
    )
    x = first.start - backward[0]
    y = first.source_start - backward[1]
    end = last.end + forward[0]
    source_end = last.source_end + forward[1]
    return [
        Alignment(x, x, y, y, -backward[2]),
        *steps,
        Alignment(end, end, source_end, source_end, last.edits + forward[2]),
    ]


def _extend_x_drop(
    words: Sequence, source: Sequence, xs: range, ys: range, max_edit_rate: float
) -> tuple[int, int, int]:
    """Return the best-scoring extension's lengths along ``xs`` and ``ys``, and its edit count.

    Uses greedy X-drop alignment (Zhang et al., 2000): for each edit count, only the furthest point on each
    diagonal is kept.
    """
    best_extension = (0, 0, 0)
    best_score = 0.0
    edits = 0
    frontier = {0: 0}
    x_limit, y_limit = len(xs), len(ys)
    while frontier:
        next_frontier = {}
        for diagonal, i in frontier.items():
            j = i - diagonal
            if i > x_limit or j > y_limit:
                continue
            while i < x_limit and j < y_limit and words[xs[i]] == source[ys[j]]:
                i, j = i + 1, j + 1
            score = max_edit_rate * (i + j) / 2 - edits
            if score > best_score:
                best_extension, best_score = (i, j, edits), score
            if score > best_score - _X_DROP_EDITS:
                for next_diagonal, next_i in (
                    (diagonal - 1, i),
                    (diagonal, i + 1),
                    (diagonal + 1, i + 1),
                ):
                    if next_i > next_frontier.get(next_diagonal, -1):
                        next_frontier[next_diagonal] = next_i
        edits, frontier = edits + 1, next_frontier
    return best_extension
