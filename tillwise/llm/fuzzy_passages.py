"""Find exact and near-duplicate passages shared with earlier documents, using seed-chain-align.

1. Use every word k-mer as a seed, with k small enough that edits cannot break all seeds in a passage. Join each seed
   to its first occurrence, so a passage in a million documents produces a million matches rather than all pairs.
2. Chain the anchors between each document and each of its sources.
3. Fetch the words around each chain from both texts and align them.

A passage can be missed if its seeds occur even earlier, in fragments or by chance. The steps are therefore repeated on
ranges that have many shared seeds and are long enough for a passage, which excludes the fragments, and with longer
seeds that fragments cannot contain. The final seed length is the minimum passage length, so no exact repeat is missed.
Each round is linear in its input size and aligns only chains with words not yet covered by a passage.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, collect_list, size

from tillwise.llm.arrays import segment_ids
from tillwise.llm.chain_alignment import PassageRule, align_chains
from tillwise.llm.chaining import Anchor, collinear_chains
from tillwise.llm.frames import (
    is_broadcastable,
    select_id_and_text,
    materialize_and_free_shuffle,
    deduplicate_by_key,
)
from tillwise.llm.seed_join import SeedConfig, match_seeds
from tillwise.llm.spans import remove_spans_from_documents
from tillwise.llm.tasks import (
    Columns,
    records_to_columns,
    iter_chunks,
    map_batches,
    map_records,
    columns_to_numpy,
    rebatch_by_key,
)
from tillwise.llm.texts import Texts
from tillwise.operators.joins import lookup, prefilter, union_all
from tillwise.session import create_small_dataframe
from tillwise.sources.scratch import release

_EXCERPT_BATCH_SIZE = 500
# Maximum excerpts per request. The source text is copied once per request.
_EXCERPTS_PER_REQUEST = 64
_REQUEST_SCHEMA = "text_id LONG, wanted ARRAY<STRUCT<doc_id: LONG, chain: INT, first: INT, end: INT, anchors: ARRAY<INT>>>"
_EXCERPT_SCHEMA = "doc_id LONG, chain INT, text_id LONG, first INT, offset LONG, bytes BINARY, anchors ARRAY<INT>"
_PASSAGE_COLUMNS = (
    "doc_id",
    "start",
    "end",
    "source_doc_id",
    "source_start",
    "source_end",
    "n_words",
    "edits",
)
_ALIGNED_COLUMNS = (*_PASSAGE_COLUMNS, "x")


def find_passages(docs: DataFrame, rule: PassageRule = PassageRule()) -> DataFrame:
    """Return one row per passage that ``doc_id`` shares with a lower ``source_doc_id``.

    ``start``, ``end`` and their source counterparts are UTF-8 byte offsets. ``n_words`` is the passage length and
    ``edits`` is the alignment's edit count. Passages covered by others in the same document are omitted, as are repeats
    within a document. Rows with a null id are dropped, and duplicate ids keep the greatest text. Null and empty
    texts have no passages, empty input returns no rows, and other columns are ignored. A very long text uses about
    30 times its size in memory.
    """
    return _find_shared_passages(deduplicate_by_key(select_id_and_text(docs)), rule)


def deduplicate_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove each shared passage from all but the first document containing it. Drop documents that become empty."""
    docs = deduplicate_by_key(docs)
    return remove_spans_from_documents(
        docs, _find_shared_passages(select_id_and_text(docs), rule)
    )


def _find_shared_passages(docs: DataFrame, rule: PassageRule) -> DataFrame:
    passages = [
        create_small_dataframe(docs.sparkSession, [], _long_schema(_ALIGNED_COLUMNS))
    ]
    texts = docs.select("*")
    seed_lengths = [
        k for k in (rule.k, rule.k, 2 * rule.k, 4 * rule.k) if k < rule.min_words
    ] + [rule.min_words]
    for k in seed_lengths:
        matches = materialize_and_free_shuffle(
            match_seeds(
                texts,
                SeedConfig(
                    k, rule.min_words, rule.shortest_source, rule.least_anchored
                ),
            )
        )
        passages.append(
            _align(
                _request_uncovered_chains(matches, union_all(passages), rule),
                texts,
                rule,
            )
        )
        previous_texts = texts
        texts = _select_next_round_texts(texts, matches) if k < rule.min_words else None
        release(matches, previous_texts)
        if texts is None or texts.isEmpty():
            break
    passages = union_all(passages).select(*_PASSAGE_COLUMNS).repartition("doc_id")
    return map_records(
        passages.sortWithinPartitions(
            "doc_id", "start", "edits", *_PASSAGE_COLUMNS[2:]
        ),
        _select_minimal_cover,
        _long_schema(_PASSAGE_COLUMNS),
    )


def _long_schema(names: Iterable[str]) -> str:
    return ", ".join(f"{name} LONG" for name in names)


def _select_next_round_texts(texts: DataFrame, matches: DataFrame) -> DataFrame:
    """Materialize the texts for the next round, with their candidate ranges in ``stretches``."""
    candidate_ranges = matches.select("doc_id", "stretches").filter(
        size("stretches") > 0
    )
    candidate_ranges = (
        broadcast(candidate_ranges)
        if is_broadcastable(candidate_ranges, size("stretches"))
        else candidate_ranges
    )
    return materialize_and_free_shuffle(
        texts.select("doc_id", "text").join(candidate_ranges, "doc_id")
    )


def _request_uncovered_chains(
    matches: DataFrame, passages: DataFrame, rule: PassageRule
) -> DataFrame:
    """Materialize document and source excerpt requests for the chains not covered by ``passages``."""
    spans = passages.groupBy("doc_id").agg(
        collect_list(array("x", col("x") + col("n_words"))).alias("spans")
    )
    anchors = (
        matches.select("doc_id", "anchors")
        .filter(size("anchors") > 0)
        .join(spans, "doc_id", "left")
    )
    return materialize_and_free_shuffle(
        map_batches(
            anchors, partial(_build_excerpt_requests, rule=rule), _REQUEST_SCHEMA
        )
    )


def _align(requests: DataFrame, texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Align the requested excerpt pairs and materialize the resulting passages."""
    requested_texts = prefilter(
        texts.select(col("doc_id").alias("text_id"), "text"), requests, ["text_id"]
    )
    excerpts = map_batches(
        lookup(requests, requested_texts, "text_id", "inner"),
        _extract_excerpts,
        _EXCERPT_SCHEMA,
    )
    paired = excerpts.repartition("doc_id").sortWithinPartitions(
        "doc_id", "chain", "text_id"
    )
    aligned = materialize_and_free_shuffle(
        map_batches(
            paired, partial(_align_excerpts, rule=rule), _long_schema(_ALIGNED_COLUMNS)
        )
    )
    release(requests, requested_texts)
    return aligned


def _select_minimal_cover(passages: Iterable[dict]) -> Iterator[tuple]:
    """Yield the fewest passages that cover the same ranges. Input must be sorted by ``doc_id`` and ``start``."""
    for _, doc_passages in groupby(passages, itemgetter("doc_id")):
        covered_end, furthest = 0, None
        for passage in doc_passages:
            if furthest and passage["start"] > covered_end:
                yield tuple(furthest.values())
                covered_end, furthest = furthest["end"], None
            if passage["end"] > (furthest["end"] if furthest else covered_end):
                covered_end = max(covered_end, passage["start"])
                furthest = passage
        if furthest:
            yield tuple(furthest.values())


def _build_excerpt_requests(
    batches: Iterable[pa.RecordBatch], rule: PassageRule
) -> Iterator[Columns]:
    """Yield the word ranges to fetch, grouped by text. Only document-side requests include the anchors."""
    for batch in batches:
        excerpts_by_text = defaultdict(list)
        for doc_id, anchors, spans in zip(
            batch["doc_id"].to_pylist(), batch["anchors"], batch["spans"].to_pylist()
        ):
            regions = _group_chains_into_regions(
                anchors.values.to_numpy().reshape(-1, 4).tolist(),
                _merged_span_boundaries(spans or []),
                rule,
            )
            for region_idx, (
                source_id,
                (x, end, y, source_end),
                region_anchors,
            ) in enumerate(regions):
                relative_anchors = [
                    value
                    for doc_pos, source_pos, n_words in region_anchors
                    for value in (doc_pos - x, source_pos - y, n_words)
                ]
                excerpts_by_text[doc_id].append(
                    (doc_id, region_idx, x, end, relative_anchors)
                )
                excerpts_by_text[source_id].append(
                    (doc_id, region_idx, y, source_end, [])
                )
        requests = [
            (text_id, excerpts[start : start + _EXCERPTS_PER_REQUEST])
            for text_id, excerpts in excerpts_by_text.items()
            for start in range(0, len(excerpts), _EXCERPTS_PER_REQUEST)
        ]
        yield records_to_columns(requests, ("text_id", "wanted"))


def _merged_span_boundaries(spans: list[list[int]]) -> list[int]:
    """Merge overlapping or adjacent spans into a flat list of alternating starts and ends."""
    boundaries = []
    for start, end in sorted(spans):
        if boundaries and start <= boundaries[-1]:
            boundaries[-1] = max(boundaries[-1], end)
        else:
            boundaries += [start, end]
    return boundaries


def _group_chains_into_regions(
    anchors: list[list[int]], covered_boundaries: list[int], rule: PassageRule
) -> Iterator[tuple[int, list, list]]:
    """Yield each region's source id, word ranges and anchors. Chains that overlap in both texts share a region."""

    def is_uncovered(anchor: Anchor) -> bool:
        boundary_idx = bisect_right(covered_boundaries, anchor[0])
        return (
            boundary_idx % 2 == 0
            or covered_boundaries[boundary_idx] < anchor[0] + anchor[2]
        )

    for source_id, source_anchors in groupby(anchors, itemgetter(0)):
        source_anchors, regions, padding = (
            [anchor[1:] for anchor in source_anchors],
            [],
            rule.min_words,
        )
        if not any(map(is_uncovered, source_anchors)):
            continue
        for chain in sorted(collinear_chains(source_anchors, rule.gap_cost)):
            if sum(map(itemgetter(2), chain)) < rule.least_anchored or not any(
                map(is_uncovered, chain)
            ):
                continue
            x, y = (
                max(min(map(itemgetter(side), chain)) - padding, 0) for side in (0, 1)
            )
            end, source_end = (
                chain[-1][side] + chain[-1][2] + padding for side in (0, 1)
            )
            bounds = regions[-1][0] if regions else None
            if bounds and x < bounds[1] and y < bounds[3] and source_end > bounds[2]:
                bounds[:] = (
                    min(bounds[0], x),
                    max(bounds[1], end),
                    min(bounds[2], y),
                    max(bounds[3], source_end),
                )
                regions[-1][1].extend(chain)
            else:
                regions.append(([x, end, y, source_end], chain))
        yield from ((source_id, *region) for region in regions)


def _extract_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "text"):
        texts, requests = Texts(chunk["text"], lower_ascii=True), chunk["wanted"]
        rows = segment_ids(requests.value_lengths().to_numpy())
        words = texts.words
        excerpts = pa.RecordBatch.from_struct_array(requests.flatten())
        word_starts, word_ends = columns_to_numpy(excerpts, "first", "end")
        byte_starts = words.starts[words.first[rows] + word_starts]
        byte_ends = words.ends[
            words.first[rows] + np.minimum(word_ends, words.counts[rows]) - 1
        ]
        yield {
            name: excerpts[name] for name in ("doc_id", "chain", "first", "anchors")
        } | {
            "text_id": chunk["text_id"].take(rows),
            "offset": byte_starts - texts.starts[rows],
            "bytes": [
                texts.data[start:end].tobytes()
                for start, end in zip(byte_starts, byte_ends)
            ],
        }


def _align_excerpts(
    batches: Iterable[pa.RecordBatch], rule: PassageRule
) -> Iterator[Columns]:
    """Align consecutive (source, document) excerpt pairs and yield passages with their first word index ``x``."""
    for batch in filter(len, rebatch_by_key(batches, "doc_id", _EXCERPT_BATCH_SIZE)):
        excerpts = batch["bytes"].to_pylist()
        alignments = []
        for row in range(1, len(batch), 2):
            anchors = [
                *map(
                    Anchor._make,
                    batch["anchors"][row].values.to_numpy().reshape(-1, 3).tolist(),
                )
            ]
            passages = align_chains(
                excerpts[row].split(), excerpts[row - 1].split(), anchors, rule
            )
            alignments += [(row, *passage) for passage in passages]
        rows, starts, ends, *source_bounds, edits = (
            np.array(alignments, np.int64).reshape(-1, 6).T
        )
        texts = Texts(batch["bytes"])
        byte_ranges = *_locate_byte_ranges(
            batch, texts, rows, starts, ends
        ), *_locate_byte_ranges(batch, texts, rows - 1, *source_bounds)
        yield dict(
            zip(
                _ALIGNED_COLUMNS,
                (
                    *byte_ranges,
                    ends - starts,
                    edits,
                    batch["first"].to_numpy()[rows] + starts,
                ),
            )
        )


def _locate_byte_ranges(
    excerpts: pa.RecordBatch,
    texts: Texts,
    rows: np.ndarray,
    word_starts: np.ndarray,
    word_ends: np.ndarray,
) -> tuple:
    """Convert word ranges within excerpts to document ids and start and end byte offsets in those documents."""
    (text_ids, offsets), words = (
        columns_to_numpy(excerpts, "text_id", "offset"),
        texts.words,
    )
    byte_shifts = offsets[rows] - texts.starts[rows]
    word_offsets = words.first[rows]
    return (
        text_ids[rows],
        words.starts[word_offsets + word_starts] + byte_shifts,
        words.ends[word_offsets + word_ends - 1] + byte_shifts,
    )
