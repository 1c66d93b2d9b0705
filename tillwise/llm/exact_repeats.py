"""Exact substring deduplication using a partitioned suffix array.

Only suffixes that share their first ``length`` bytes (their window) need to be compared. Suffixes are therefore
bucketed by a core: a substring of the window whose position is chosen by a content-defined minimizer. Adjacent
suffixes usually select the same core and are shuffled together as one run of text.

1. Shuffle only the core hashes first. A core that occurs once cannot be part of a repeat.
2. Fetch the runs for the remaining cores and sort each bucket's suffixes. Suffixes with equal rank are repeats.
3. Split oversized buckets and sort each sub-bucket separately. Its distinct windows carry over to another round
   with a longer core. The skew is resolved at the latest when the core is the whole window.

Hashes are used only for partitioning. Repeats are always confirmed by comparing bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    octet_length,
    sequence,
    struct,
    substring,
    xxhash64,
    zeroifnull,
)

from tillwise.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64_view,
    hash_spans,
    minimizers,
    segment_ids,
    concat_ranges,
    find_runs,
)
from tillwise.llm.deep_shallow import suffix_ranks
from tillwise.llm.frames import (
    select_id_and_text,
    hash_bucket,
    materialize_and_free_shuffle,
    deduplicate_by_key,
    with_group_totals,
)
from tillwise.llm.spans import remove_spans_from_documents, merge_spans, remaining_bytes
from tillwise.llm.tasks import (
    Columns,
    iter_chunks,
    map_batches,
    columns_to_numpy,
    rebatch_by_key,
)
from tillwise.llm.texts import Texts
from tillwise.operators.joins import union_all
from tillwise.sources.scratch import release

REPEAT_BYTES = 400
# Lower bound on the byte size of a prose passage of over 50 words, even if the words are short.
PASSAGE_BYTES = 256
BUCKET_BYTES = 1 << 18
_MIN_CORE_BYTES = 8
_SEGMENT_WINDOWS = 1 << 15
_RUN_WINDOWS = 1 << 11
_SORT_BATCH_RUNS = 2000


def remove_repeats(
    docs: DataFrame,
    length: int = REPEAT_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
    shorter: int | None = None,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, maximal removed ``spans`` and ``remaining`` bytes.

    A UTF-8 byte is removed if it is part of a ``length``-byte substring that also occurs at another position in
    any document, including its own. All occurrences are removed. If ``shorter`` is set, ``n_repeated`` counts the
    bytes that would be removed at that length. ``bucket_bytes`` limits the sort size and does not affect the result.

    Rows with a null id are dropped, and duplicate ids keep the greatest text. Null text is treated as empty, empty
    input returns no rows, and other columns are ignored. Very long texts are searched in 32 KB segments.
    """
    docs = deduplicate_by_key(select_id_and_text(docs))
    count_cols = []
    pieces = _whole(docs)
    if shorter is not None:
        if shorter > length:
            raise ValueError("shorter must not exceed length")
        docs = docs.join(
            merge_spans(_find_repeated_spans(pieces, shorter, bucket_bytes)),
            "doc_id",
            "left",
        )
        # Both occurrences of a long repeat fall within the spans of shorter repeats, so search only those spans.
        span_size = col("end") - col("start")
        pieces = docs.select("doc_id", "text", inline("spans")).filter(
            span_size >= length
        )
        span_bytes = substring(
            col("text").cast("binary"),
            (col("start") + 1).cast("int"),
            span_size.cast("int"),
        )
        pieces = materialize_and_free_shuffle(
            pieces.select("doc_id", "start", span_bytes.alias("bytes"))
        )
        n_repeated = aggregate(
            "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        )
        docs = docs.withColumn("n_repeated", zeroifnull(n_repeated)).drop("spans")
        count_cols = ["n_repeated"]
    spans = merge_spans(_find_repeated_spans(pieces, length, bucket_bytes))
    release(pieces)
    return docs.join(spans, "doc_id", "left").select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        remaining_bytes(docs.sparkSession, "text", "spans").alias("remaining"),
        *count_cols,
    )


def cut_repeats(
    docs: DataFrame, length: int = REPEAT_BYTES, min_words: int = 1
) -> DataFrame:
    """Remove words that overlap a :func:`remove_repeats` span, and drop documents trimmed below ``min_words``."""
    docs = deduplicate_by_key(docs)
    return remove_spans_from_documents(
        docs,
        _find_repeated_spans(_whole(select_id_and_text(docs)), length, BUCKET_BYTES),
        min_words,
    )


def _whole(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", lit(0).alias("start"), col("text").cast("binary").alias("bytes")
    )


def _find_repeated_spans(
    pieces: DataFrame, length: int, bucket_bytes: int
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` for spans covering exactly the repeated windows. Spans may overlap."""
    if length < _MIN_CORE_BYTES:
        raise ValueError(f"length must be at least {_MIN_CORE_BYTES} bytes")
    segments = _split_into_segments(pieces, length)
    span_dfs = []
    for core in chain(
        (max(2 * length // 5, _MIN_CORE_BYTES), length - length // 16), repeat(length)
    ):
        buckets = _bucket_repeated_runs(
            segments, length, core, max(bucket_bytes, 4 * length)
        )
        sort_fn = partial(_sort_buckets, length=length)
        result = materialize_and_free_shuffle(
            map_batches(
                buckets, sort_fn, "doc_id LONG, start LONG, end LONG, bytes BINARY"
            )
        )
        span_dfs.append(result.filter(col("end").isNotNull()).drop("bytes"))
        segments = result.filter(col("end").isNull()).drop("end")
        if segments.isEmpty():
            return union_all(span_dfs)


def _split_into_segments(pieces: DataFrame, length: int) -> DataFrame:
    """Split ``bytes`` into overlapping segments with their own ``start``, so each window is in exactly one."""
    last_window = octet_length("bytes") - length
    offset = col("skip")
    segment = substring("bytes", offset + 1, _SEGMENT_WINDOWS + length - 1)
    return (
        pieces.filter(last_window >= 0)
        .withColumn(
            "skip", explode(sequence(lit(0), last_window, lit(_SEGMENT_WINDOWS)))
        )
        .select(
            "doc_id", (col("start") + offset).alias("start"), segment.alias("bytes")
        )
    )


def _bucket_repeated_runs(
    segments: DataFrame, length: int, core: int, bucket_bytes: int
) -> DataFrame:
    """Return runs with a repeated core, sorted by ``bucket``. ``divided`` flags cores split into sub-buckets."""
    fingerprints = map_batches(
        segments,
        partial(_split_into_runs, length=length, core=core),
        "core LONG, doc_id LONG, start LONG, skip INT, size INT, periodic BOOLEAN",
    )
    candidate_runs = with_group_totals(
        fingerprints,
        "core",
        struct("doc_id", "start"),
        having=(count("*") > 1) | bool_or("periodic"),
        parts=ceil(F.sum("size") / bucket_bytes),
    )
    bucket = xxhash64("core", hash_bucket("parts", "doc_id", "start", "skip"))
    run = struct(
        bucket.alias("bucket"), (col("parts") > 1).alias("divided"), "skip", "size"
    )
    runs_by_segment = candidate_runs.groupBy("doc_id", "start").agg(
        collect_list(run).alias("runs")
    )
    return (
        segments.join(runs_by_segment, ["doc_id", "start"])
        .select("doc_id", "start", "bytes", inline("runs"))
        .select(
            "bucket",
            "divided",
            "doc_id",
            (col("start") + col("skip")).alias("start"),
            substring("bytes", col("skip") + 1, col("size")).alias("bytes"),
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )


def _split_into_runs(
    batches: Iterable[pa.RecordBatch], length: int, core: int
) -> Iterator[Columns]:
    """Yield the core hash, segment offset (``skip``) and byte ``size`` of each run of windows with equal cores."""
    for chunk in iter_chunks(batches, "bytes"):
        texts = Texts(chunk["bytes"])
        windows = concat_ranges(texts.starts, texts.lengths - length + 1)
        core_starts = minimizers(
            sliding_uint64_view(texts.data) * GOLDEN_GAMMA, length - core + 1
        )[windows]
        run_starts, window_counts = find_runs(core_starts)
        core_hashes = hash_spans(
            texts.data, core_starts[run_starts], np.full(len(run_starts), core)
        )
        segment_idx = np.searchsorted(texts.ends, windows[run_starts])
        offsets = windows[run_starts] - texts.starts[segment_idx]
        # In short-period text, each window has its own core position but the cores are equal, so merge those runs.
        merged_starts, occurrences = find_runs(
            core_hashes, segment_idx, offsets // _RUN_WINDOWS
        )
        yield {
            "core": core_hashes[merged_starts].view(np.int64),
            "doc_id": chunk["doc_id"].take(segment_idx[merged_starts]),
            "start": chunk["start"].take(segment_idx[merged_starts]),
            "skip": offsets[merged_starts],
            "size": np.add.reduceat(window_counts, merged_starts) + length - 1,
            "periodic": occurrences > 1,
        }


def _sort_buckets(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[Columns]:
    """Sort suffixes, yielding repeated spans (``end`` set) and windows for the next round (``bytes`` set)."""
    for batch in rebatch_by_key(batches, "bucket", _SORT_BATCH_RUNS):
        doc_ids, starts, buckets, is_split = columns_to_numpy(
            batch, "doc_id", "start", "bucket", "divided"
        )
        # Deduplicate runs within each bucket before sorting, and weight each suffix by its run's occurrence count.
        run_keys = (
            segment_ids(find_runs(buckets)[1]) * len(batch)
            + batch["bytes"].dictionary_encode().indices.to_numpy()
        )
        _, unique_rows, row_to_text, occurrences = np.unique(
            run_keys, return_index=True, return_inverse=True, return_counts=True
        )
        texts = Texts(batch["bytes"].take(unique_rows))
        window_counts = texts.lengths - length + 1
        suffixes = concat_ranges(texts.starts, window_counts)
        ranks = suffix_ranks(
            texts.data,
            suffixes,
            np.add.reduceat(window_counts, find_runs(buckets[unique_rows])[0]),
            length,
        )

        is_repeated = (
            np.bincount(ranks, np.repeat(occurrences, window_counts))[ranks] > 1
        )
        suffix_idx = concat_ranges(
            (np.cumsum(window_counts) - window_counts)[row_to_text],
            window_counts[row_to_text],
        )
        row_idx, offsets, sizes = _find_flagged_ranges(
            is_repeated[suffix_idx], window_counts[row_to_text], length
        )
        span_starts = starts[row_idx] + offsets
        yield {
            "doc_id": doc_ids[row_idx],
            "start": span_starts,
            "end": span_starts + sizes,
            "bytes": pa.nulls(len(row_idx)),
        }

        if is_split.any():
            first_by_rank = np.full(len(ranks), len(texts.data))
            np.minimum.at(first_by_rank, ranks, suffixes)
            needs_next_round = (first_by_rank[ranks] == suffixes) & np.repeat(
                is_split[unique_rows], window_counts
            )
            text_idx, offsets, sizes = _find_flagged_ranges(
                needs_next_round, window_counts, length
            )
            pieces = [
                texts.data[pos : pos + size].tobytes()
                for pos, size in zip(texts.starts[text_idx] + offsets, sizes)
            ]
            row_idx = unique_rows[text_idx]
            yield {
                "doc_id": doc_ids[row_idx],
                "start": starts[row_idx] + offsets,
                "end": pa.nulls(len(row_idx)),
                "bytes": pieces,
            }


def _find_flagged_ranges(
    flags: np.ndarray, window_counts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the run index, byte offset within the run, and byte size of each range of consecutive flagged windows."""
    run_ids = segment_ids(window_counts)
    starts, sizes = find_runs(run_ids, flags)
    starts, sizes = starts[flags[starts]], sizes[flags[starts]]
    return (
        run_ids[starts],
        starts - (np.cumsum(window_counts) - window_counts)[run_ids[starts]],
        sizes + length - 1,
    )
