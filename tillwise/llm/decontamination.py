"""Detect benchmark contamination using q-gram filtering (Rasmussen, Stoye and Myers, 2006) and banded alignment.

An edit changes at most q of a passage's q-grams, so a copy of m characters with k edits still shares
m + 1 - q(k + 1) of them, on at most k + 1 adjacent diagonals. Shared q-grams are counted in bands of diagonals
that overlap by that amount, and only bands that reach the threshold are aligned. The filter has no false negatives.
The same threshold applies to a sliding window along a band, which detects excerpts starting anywhere in an item.

The corpus is never shuffled. Spark splits the benchmark into passages and groups them into blocks, so block size is
bounded regardless of item length. Blocks are broadcast one at a time, with one corpus scan per block.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import and_, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, struct, xxhash64

from tillwise.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64_view,
    segment_ids,
    concat_ranges,
    rolling_hashes,
    find_runs,
)
from tillwise.llm.frames import select_id_and_text, exclude_documents
from tillwise.llm.tasks import (
    Columns,
    iter_chunks,
    to_list_array,
    map_batches,
    map_records,
)
from tillwise.llm.texts import Characters
from tillwise.operators.joins import union_all
from tillwise.operators.sequences import with_window_columns, running_sum
from tillwise.sources.scratch import materialize, release

BLOCK_CHARACTERS = 1_000_000
_SCAN_BATCH_SIZE = 1 << 19
_HIT_BATCH_SIZE = 1 << 20
_ALIGN_BATCH_SIZE = 1 << 11
_SENTINEL_CODE_POINT = np.uint32(2**32 - 1)
# Edit penalty in the local alignment that trims the ends of an excerpt. Each matching character scores 1.
_EDIT_COST = 4
_PASSAGE_SCHEMA = "item_id LONG, item_chars LONG, first LONG, chars LONG"
_MATCH_SCHEMA = "doc_id LONG, item_id LONG, start LONG, end LONG, matched_chars LONG, item_chars LONG, edits LONG"


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a benchmark item in a document, after normalizing case and whitespace.

    An excerpt of length ``passage_chars``, starting anywhere in the item, matches if a substring of the document is
    within ``edit_rate`` edits per character of it. Each item is also split into as many equal passages of at least
    that length as possible, which are matched the same way. Any copy of the full item within that edit rate contains
    at least one matching passage.

    Items shorter than ``fuzzy_chars`` must match exactly and on word boundaries, as allowing edits would produce
    false positives. Raise ``min_chars`` to exclude items such as "yes", which could appear in any document.
    """

    edit_rate: float = 0.1
    passage_chars: int = 80
    fuzzy_chars: int = 16
    min_chars: int = 1

    def __post_init__(self):
        if not (
            0 <= self.edit_rate <= 0.25
            and 8 <= self.fuzzy_chars <= self.passage_chars
            and self.min_chars >= 1
        ):
            raise ValueError(
                "edit_rate must be 0 to 0.25, fuzzy_chars 8 to passage_chars, and min_chars positive"
            )

    @property
    def q(self) -> int:
        """The largest q-gram length, up to 8, for which the allowed edits leave a fifth of the q-grams intact."""
        return int(0.8 / max(self.edit_rate, 0.1) + 1e-9)

    def budgets(self, lengths: np.ndarray) -> np.ndarray:
        return (lengths * self.edit_rate + 1e-9).astype(np.int64)

    def gram_lengths(self, lengths: np.ndarray) -> np.ndarray:
        """Return :attr:`q` for each text, halved where the text is so short that edits could change every q-gram."""
        return np.where(lengths // self.q > self.budgets(lengths), self.q, self.q // 2)

    def passages(self, items: pa.RecordBatch) -> Columns:
        """Split items into passages, each of length ``chars`` starting at offset ``first``.

        The normalized ``codes`` extend past the end of the passage to cover excerpts that start within it.
        """
        characters = Characters(items["text"])
        item_chars = characters.lengths - 2
        counts = np.maximum(item_chars // self.passage_chars, 1) * (
            item_chars >= self.min_chars
        )
        rows = segment_ids(counts)
        passage_indices = concat_ranges(0, counts)
        starts, ends = (
            item_chars[rows] * index // counts[rows]
            for index in (passage_indices, passage_indices + 1)
        )
        sizes = np.minimum(ends + self.passage_chars - 1, item_chars[rows]) - starts
        codes = characters.codes[
            concat_ranges(characters.starts[rows] + 1 + starts, sizes)
        ]
        return {
            "item_id": items["item_id"].take(rows),
            "item_chars": item_chars[rows],
            "first": starts,
            "chars": ends - starts,
            "codes": to_list_array(codes, sizes),
        }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` where the document contains all or part of the benchmark item.

    ``matched_chars`` of the item's ``item_chars`` matched with a total of ``edits`` edits, between code point offsets
    ``start`` and ``end`` of the document. Null and empty texts never match. Rows with the same id, including
    null, are aggregated together. ``block_characters`` limits the broadcast size and does not affect the result.
    The result is empty if either input is. Extra columns are ignored regardless of name. Processing a very long text
    uses about 60 times its size in memory.
    """
    docs, passages = select_id_and_text(docs), build_passage_blocks(
        benchmark, rule, block_characters
    )
    blocks = range((passages.agg(F.max("block")).first()[0] or 0) + 1)
    matches = union_all(
        _scan_block(docs, passages.filter(col("block") == block), rule)
        for block in blocks
    )
    release(passages)
    keys = ["doc_id", "item_id", "is_excerpt", "first", "chars"]
    best_matches = matches.groupBy(*keys).agg(
        F.min(struct("edits", "start", "end", "item_chars", "edited")).alias("best")
    )
    parts = best_matches.select(*keys, "best.*").repartition("doc_id", "item_id")
    return map_records(
        parts.sortWithinPartitions(*keys[:3], desc("chars"), "first"),
        _aggregate_matches,
        _MATCH_SCHEMA,
    )


def _aggregate_matches(parts: Iterable[dict]) -> Iterator[tuple]:
    """Merge partial matches into one row per document and item.

    Each item character is counted once, attributed to a full passage or else to the longest excerpt containing it.
    """
    for key, group in groupby(parts, itemgetter("doc_id", "item_id")):
        matched_positions, spans, edits = set(), [], 0
        for part in group:
            if (
                new_positions := set(
                    range(part["first"], part["first"] + part["chars"])
                )
                - matched_positions
            ):
                matched_positions |= new_positions
                edits += (
                    sum(pos in new_positions for pos in part["edited"])
                    if part["is_excerpt"]
                    else part["edits"]
                )
                spans.append((part["start"], part["end"], part["item_chars"]))
        starts, ends, item_chars = zip(*spans)
        yield *key, min(starts), max(ends), len(matched_positions), max(
            item_chars
        ), edits


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or has a benchmark match, leaving the other rows unchanged."""
    docs = docs.filter(col("doc_id").isNotNull())
    return exclude_documents(
        docs, find_contamination(docs, benchmark, rule).select("doc_id").distinct()
    )


def build_passage_blocks(
    benchmark: DataFrame, rule: MatchRule, block_characters: int
) -> DataFrame:
    """Split the benchmark into passages, assign each to a ``block`` and materialize the result.

    A block may exceed ``block_characters``, but by less than one passage.
    """

    def split_items(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        return map(rule.passages, iter_chunks(batches, "text"))

    items = benchmark.select(
        col("item_id").cast("long"), col("text").cast("string")
    ).distinct()
    passages = materialize(
        map_batches(items, split_items, f"{_PASSAGE_SCHEMA}, codes ARRAY<INT>")
    )
    hashed_df = passages.withColumn("lot", xxhash64(*passages.columns))
    cumulative_df = with_window_columns(
        hashed_df, [], ["lot"], so_far=running_sum("chars")
    )
    blocks = materialize(
        cumulative_df.select(
            *passages.columns, expr(f"(so_far - 1) div {block_characters} AS block")
        )
    )
    release(passages)
    return blocks


def _scan_block(docs: DataFrame, passages: DataFrame, rule: MatchRule) -> DataFrame:
    """Scan the corpus for one block's passages. Matches are materialized so only one block is in memory at a time."""
    indexes = docs.sparkSession.sparkContext.broadcast(
        list(_build_indexes(passages.toArrow(), rule))
    )

    def match_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, "text", _SCAN_BATCH_SIZE):
            for index in indexes.value:
                yield from index.matches(chunk)

    schema = f"doc_id LONG, {_PASSAGE_SCHEMA}, edits LONG, start LONG, end LONG, edited ARRAY<LONG>"
    matches = materialize(map_batches(docs, match_passages, schema))
    indexes.destroy()
    return matches.withColumn("is_excerpt", col("edited").isNotNull())


def _build_indexes(
    block: pa.Table, rule: MatchRule
) -> Iterator["_GramIndex | ShortItemIndex"]:
    """Yield an index for each type of passage in the block."""
    lengths = block["chars"].to_numpy()
    is_fuzzy = lengths >= rule.fuzzy_chars
    gram_lengths = rule.gram_lengths(lengths)
    yield from (
        PassageIndex(block.filter(is_fuzzy & (gram_lengths == q)), rule)
        for q in np.unique(gram_lengths[is_fuzzy])
    )
    yield ExcerptIndex(block, rule)
    if not is_fuzzy.all():
        yield ShortItemIndex(block.filter(~is_fuzzy))


class ShortItemIndex:
    """Index for exact matching of short items on word boundaries. Each item is hashed as a single q-gram."""

    def __init__(self, passages: pa.Table):
        self._items = defaultdict(list)
        hashes_by_length = defaultdict(list)
        for item in passages.to_pylist():
            codes = np.array(item.pop("codes"), np.uint64)
            self._items[codes.tobytes()].append(item | {"edits": 0, "edited": None})
            hashes_by_length[len(codes)].append(rolling_hashes(codes, len(codes)))
        self._hashes = {
            length: np.concatenate(hashes)
            for length, hashes in hashes_by_length.items()
        }

    def matches(self, docs: pa.RecordBatch) -> Iterator[Columns]:
        characters = Characters(docs["text"])
        codes = characters.codes.astype(np.uint64)
        is_alnum = np.strings.isalnum(characters.codes.view("U1"))
        is_boundary = np.concatenate([[True], ~(is_alnum[:-1] & is_alnum[1:]), [True]])
        for length, hashes in self._hashes.items():
            positions = np.flatnonzero(is_boundary[:-length] & is_boundary[length:])
            positions = positions[
                np.isin(rolling_hashes(codes, length)[positions], hashes)
            ]
            doc_indices = np.searchsorted(characters.ends, positions, "right")
            spans = characters.original_offsets(
                doc_indices, np.stack([positions, positions + length])
            ).T.tolist()
            results = [
                item | {"doc_id": doc_id, "start": start, "end": end}
                for pos, doc_id, (start, end) in zip(
                    positions, docs["doc_id"].take(doc_indices).to_pylist(), spans
                )
                for item in self._items.get(codes[pos : pos + length].tobytes(), ())
            ]
            if results:
                yield {name: [match[name] for match in results] for name in results[0]}


class _GramIndex:
    """Hash index from q-grams to their positions in the first ``lengths`` code points of each passage.

    Used to find candidate bands that could contain a match of ``match_lengths`` characters.
    """

    def __init__(
        self,
        passages: pa.Table,
        rule: MatchRule,
        lengths: np.ndarray,
        match_lengths: np.ndarray,
    ):
        self._about = {
            name: passages[name].combine_chunks()
            for name in ("item_id", "item_chars", "first", "chars")
        }
        self._q = int(rule.gram_lengths(match_lengths).min(initial=rule.q))
        self._codes = (
            passages["codes"].combine_chunks().flatten().to_numpy().astype(np.uint32)
        )
        self._lengths = lengths
        sizes = _code_counts(passages)
        self._starts = np.cumsum(sizes) - sizes
        self._budgets = rule.budgets(match_lengths)
        self._bounds = match_lengths + 1 - self._q * (self._budgets + 1)
        # A band is two bins wide, so all diagonals of an alignment fit within a single band.
        self._bin = int(self._budgets.max(initial=0)) + 1
        self._reach = int(self._lengths.max(initial=0)) + 3 * self._bin

        gram_counts = self._lengths - self._q + 1
        self._slot_bits = min(max(int(gram_counts.sum()).bit_length() + 4, 10), 23)
        slots = self._slots(self._codes)[concat_ranges(self._starts, gram_counts)]
        order = np.argsort(slots, kind="stable")
        self._gram_passages = segment_ids(gram_counts)[order]
        self._gram_offsets = concat_ranges(0, gram_counts)[order].astype(np.int32)
        sizes = np.bincount(slots, minlength=1 << self._slot_bits)
        self._occupied = sizes > 0
        self._slot_starts = np.append(0, np.cumsum(sizes)).astype(np.int32)

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position to a slot. Collisions only inflate the counts, so no match is missed."""
        byte_codes = np.append(
            (codes ^ (codes >> 8)).astype(np.uint8), np.zeros(7, np.uint8)
        )
        hashes = sliding_uint64_view(byte_codes) << np.uint64(64 - 8 * self._q)
        hashes *= GOLDEN_GAMMA
        hashes >>= np.uint64(64 - self._slot_bits)
        return hashes.view(np.int64)

    def _full_bands(self, characters: Characters) -> Iterator[np.ndarray]:
        """Yield the passage index, document index and lowest diagonal of each band that meets the q-gram threshold."""
        slots = self._slots(characters.codes)
        positions = np.flatnonzero(self._occupied[slots])
        slots = slots[positions]
        slot_starts = self._slot_starts[slots]
        counts = self._slot_starts[slots + 1] - slot_starts
        # Add gaps between documents so that no band contains q-grams from more than one.
        shifts = 2 * self._reach * np.arange(1, len(characters.starts) + 1)
        shifted_positions = positions + np.repeat(
            shifts, np.diff(np.searchsorted(positions, characters.ends), prepend=0)
        )

        # Repetitive text produces many hits, so count them in batches that overlap by more than the match length.
        for batch_start, size in zip(*find_runs(np.cumsum(counts) // _HIT_BATCH_SIZE)):
            batch = slice(
                batch_start,
                np.searchsorted(
                    shifted_positions,
                    shifted_positions[batch_start + size - 1] + self._reach,
                ),
            )
            gram_indices = concat_ranges(slot_starts[batch], counts[batch])
            diagonals = (
                np.repeat(shifted_positions[batch], counts[batch])
                - self._gram_offsets[gram_indices]
            )
            hits = np.sort(
                (self._gram_passages[gram_indices] << 32) | (diagonals // self._bin)
            )
            run_starts, hit_counts = find_runs(hits)
            bins = hits[run_starts]
            hit_counts[:-1] += hit_counts[1:] * (np.diff(bins) == 1)
            candidate_bins = bins[hit_counts >= self._bounds[bins >> 32]]
            min_diagonals = (candidate_bins & (2**32 - 1)) * self._bin
            doc_indices = np.searchsorted(
                characters.ends + shifts, min_diagonals, "right"
            )
            yield np.stack(
                [candidate_bins >> 32, doc_indices, min_diagonals - shifts[doc_indices]]
            )

    def _sides(
        self,
        characters: Characters,
        pattern_starts: np.ndarray,
        n_rows: int,
        doc_indices: np.ndarray,
        min_diagonals: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the patterns (``n_rows`` code points each) and document windows to align, one column per band."""
        patterns = self._codes.take(
            pattern_starts + np.arange(n_rows)[:, None], mode="clip"
        )
        positions = min_diagonals + np.arange(n_rows + 3 * self._bin)[:, None]
        in_bounds = (positions > characters.starts[doc_indices]) & (
            positions < characters.ends[doc_indices] - 1
        )
        return patterns, np.where(
            in_bounds,
            characters.codes.take(positions, mode="clip"),
            _SENTINEL_CODE_POINT,
        )

    def _align(
        self,
        characters: Characters,
        pattern_starts: np.ndarray,
        lengths: np.ndarray,
        doc_indices: np.ndarray,
        diagonals: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Align each pattern to its document near a band. Return the minimum edit distances, starts and ends."""
        min_diagonals = diagonals - self._bin
        width = 3 * self._bin
        patterns, windows = self._sides(
            characters, pattern_starts, lengths.max(), doc_indices, min_diagonals
        )

        # Each cell encodes its alignment as edit count * width + starting diagonal.
        origins = np.arange(width)[:, None]
        cells = np.repeat(origins, len(pattern_starts), axis=1)
        insertion_costs = width * origins
        for row, expected in enumerate(patterns):
            next_cells = cells + width * (windows[row : row + width] != expected)
            np.minimum(next_cells[:-1], cells[1:] + width, out=next_cells[:-1])
            np.copyto(
                cells,
                np.minimum.accumulate(next_cells - insertion_costs) + insertion_costs,
                where=row < lengths,
            )
        edits, start_offsets = np.divmod(cells.min(axis=0), width)
        return (
            edits,
            min_diagonals + start_offsets,
            min_diagonals + cells.argmin(axis=0) + lengths,
        )


class PassageIndex(_GramIndex):
    """Index for fuzzy matching of full passages from :meth:`MatchRule.passages`."""

    def __init__(self, passages: pa.Table, rule: MatchRule):
        lengths = passages["chars"].to_numpy()
        super().__init__(passages, rule, lengths, lengths)

    def matches(self, docs: pa.RecordBatch) -> Iterator[Columns]:
        """Yield the best alignment in each candidate band if it is within the passage's edit budget."""
        characters = Characters(docs["text"])
        for bands in self._full_bands(characters):
            for start in range(0, bands.shape[1], _ALIGN_BATCH_SIZE):
                passage_indices, doc_indices, diagonals = bands[
                    :, start : start + _ALIGN_BATCH_SIZE
                ]
                pattern_starts = self._starts[passage_indices]
                lengths = self._lengths[passage_indices]
                edits, starts, ends = self._align(
                    characters, pattern_starts, lengths, doc_indices, diagonals
                )
                is_match = edits <= self._budgets[passage_indices]
                if is_match.any():
                    passage_indices, doc_indices = (
                        passage_indices[is_match],
                        doc_indices[is_match],
                    )
                    starts, ends = characters.original_offsets(
                        doc_indices, np.stack([starts[is_match], ends[is_match]])
                    )
                    match_cols = {
                        "doc_id": docs["doc_id"].take(doc_indices),
                        "edits": edits[is_match],
                        "start": starts,
                        "end": ends,
                    }
                    metadata = {
                        name: values.take(passage_indices)
                        for name, values in self._about.items()
                    }
                    yield match_cols | metadata | {"edited": pa.nulls(len(doc_indices))}


class ExcerptIndex(_GramIndex):
    """Index for fuzzy matching of ``passage_chars`` windows starting anywhere in :meth:`MatchRule.passages` rows."""

    def __init__(self, passages: pa.Table, rule: MatchRule):
        self._window = rule.passage_chars
        passages = passages.filter(passages["item_chars"].to_numpy() > self._window)
        super().__init__(
            passages, rule, _code_counts(passages), np.full(len(passages), self._window)
        )

    def matches(self, docs: pa.RecordBatch) -> Iterator[Columns]:
        """Yield excerpts merged from windows within the edit budget. ``edited`` lists edit positions in the item."""
        characters, excerpts = Characters(docs["text"]), []
        for bands in self._full_bands(characters):
            for start in range(0, bands.shape[1], _ALIGN_BATCH_SIZE):
                excerpts += self._excerpts(
                    characters, *bands[:, start : start + _ALIGN_BATCH_SIZE]
                )
        if excerpts:
            passage_indices, doc_indices, excerpt_starts, excerpt_ends, *doc_spans = (
                np.array([excerpt[:-1] for excerpt in excerpts]).T
            )
            metadata = {
                name: values.take(passage_indices)
                for name, values in self._about.items()
            }
            offsets, (starts, ends) = metadata[
                "first"
            ].to_numpy(), characters.original_offsets(doc_indices, np.stack(doc_spans))
            edit_positions = [
                [offset + pos for pos in excerpt[-1]]
                for offset, excerpt in zip(offsets.tolist(), excerpts)
            ]
            excerpt_cols = {
                "first": offsets + excerpt_starts,
                "chars": excerpt_ends - excerpt_starts,
                "edits": [*map(len, edit_positions)],
                "edited": edit_positions,
            }
            yield metadata | excerpt_cols | {
                "doc_id": docs["doc_id"].take(doc_indices),
                "start": starts,
                "end": ends,
            }

    def _excerpts(
        self,
        characters: Characters,
        passage_indices: np.ndarray,
        doc_indices: np.ndarray,
        diagonals: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield each excerpt's passage and document indices, its span in each, and its passage edit positions."""
        pattern_starts = self._starts[passage_indices]
        lengths = self._lengths[passage_indices]
        max_edits = self._budgets[0]
        n_rows = lengths.max()
        min_diagonals = diagonals - self._bin
        width = 3 * self._bin
        patterns, windows = self._sides(
            characters, pattern_starts, n_rows, doc_indices, min_diagonals
        )

        # A common phrase can pass the band filter. Filter again on shorter q-grams, where a window needs far more hits.
        q = max(self._q // 2, 1)
        is_padding = np.arange(n_rows)[:, None] >= lengths
        hits = np.zeros((n_rows - q + 2, len(passage_indices)), bool)
        exact_diagonals = np.full(len(passage_indices), -1)
        for diagonal in reversed(range(width)):
            is_equal = windows[diagonal : diagonal + n_rows] == patterns
            hits[1:] |= reduce(
                and_, (is_equal[pos : n_rows - q + 1 + pos] for pos in range(q))
            )
            exact_diagonals[(is_equal | is_padding).all(axis=0)] = diagonal
        cumulative_hits = np.cumsum(hits, axis=0, dtype=np.int32)
        n_grams = self._window - q + 1
        meets_threshold = (
            cumulative_hits[n_grams:] - cumulative_hits[:-n_grams]
            >= n_grams - q * max_edits
        ) & ~is_padding[self._window - 1 :]

        for band in np.flatnonzero(exact_diagonals >= 0):
            start = min_diagonals[band] + exact_diagonals[band]
            yield passage_indices[band], doc_indices[band], 0, lengths[
                band
            ], start, start + lengths[band], ()
        candidates = np.argwhere(meets_threshold & (exact_diagonals < 0))
        covered = np.zeros((len(passage_indices), n_rows + 1), bool)
        for start in range(0, len(candidates), _ALIGN_BATCH_SIZE):
            offsets, bands = candidates[start : start + _ALIGN_BATCH_SIZE].T
            pattern_ranges = pattern_starts[bands] + offsets, np.full(
                len(bands), self._window
            )
            is_match = (
                self._align(
                    characters,
                    *pattern_ranges,
                    doc_indices[bands],
                    diagonals[bands] + offsets,
                )[0]
                <= max_edits
            )
            covered[
                bands[is_match, None], offsets[is_match, None] + np.arange(self._window)
            ] = True
        for (band, start_row), (_, end_row) in (
            np.argwhere(np.diff(covered, prepend=False)).reshape(-1, 2, 2).tolist()
        ):
            sequences = patterns[:end_row, band].tolist(), windows[:, band].tolist()
            excerpt_start, excerpt_end, start, end, edit_positions = (
                _best_local_alignment(*sequences, start_row, width)
            )
            yield passage_indices[band], doc_indices[
                band
            ], excerpt_start, excerpt_end, min_diagonals[band] + start, min_diagonals[
                band
            ] + end, edit_positions


def _code_counts(passages: pa.Table) -> np.ndarray:
    return (
        passages["codes"].combine_chunks().value_lengths().to_numpy().astype(np.int64)
    )


def _best_local_alignment(
    pattern: list[int], text: list[int], start_row: int, width: int
) -> tuple[int, int, int, int, tuple]:
    """Return the pattern span, text span and edited rows of the best banded local alignment from ``start_row``."""
    best = (0, start_row, 0, (), start_row, 0)
    cells = [(0, start_row, start_row + diagonal, ()) for diagonal in range(width)]
    for row in range(start_row, len(pattern)):
        previous_cells, cells = cells, []
        for diagonal, cell in enumerate(previous_cells):
            score, pattern_start, text_start, edit_positions = max(
                previous_cells[diagonal : diagonal + 2] + cells[-1:]
            )
            if (
                text[row + diagonal] == pattern[row]
                and cell[0] + 1 >= score - _EDIT_COST
            ):
                cell = (cell[0] + 1, *cell[1:])
                if cell[0] > best[0]:
                    best = (*cell, row + 1, row + 1 + diagonal)
            elif score > _EDIT_COST:
                cell = (
                    score - _EDIT_COST,
                    pattern_start,
                    text_start,
                    (*edit_positions, row),
                )
            else:
                cell = (0, row + 1, row + 1 + diagonal, ())
            cells.append(cell)
    _, pattern_start, text_start, edit_positions, pattern_end, text_end = best
    return pattern_start, pattern_end, text_start, text_end, edit_positions
