"""Align the tokens of two tokenizers across a corpus, using an inverted index of linked token id pairs.

Each text is encoded by both tokenizers, with a leading space for A because B adds one. Tokens are split into groups
at the byte offsets where both end a token, and each A token is linked to each B token in its group.

1. Each task assigns its documents to slots within blocks. For every id pair in a block it writes the link counts
   as bit planes: compressed bitmaps, where plane k holds the documents whose link count has bit k set.
2. A pair's planes are ORed and popcounted to get its document frequency. Blocks are disjoint, so their counts
   can be summed.
3. The counts are joined back to the planes and accumulated per document, weighting plane k by 2 ** k.

Texts are tokenized once and never shuffled. A pair has one row per block regardless of its frequency.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tillwise.llm import bitmaps
from tillwise.llm.arrays import (
    segment_ids,
    concat_ranges,
    find_runs,
    find_set_bits,
    sum_ranges,
)
from tillwise.llm.bitmaps import SLOT_BITS, SLOTS
from tillwise.llm.frames import (
    is_broadcastable,
    select_id_and_text,
    materialize_and_free_shuffle,
    deduplicate_by_key,
)
from tillwise.llm.tasks import (
    Columns,
    iter_chunks,
    iter_groups,
    from_binary_array,
    to_list_array,
    map_batches,
    columns_to_numpy,
)
from tillwise.llm.texts import as_bytes
from tillwise.llm.token_groups import COUNT_COLUMNS, ID_BITS, POWER_BITS, TokenAligner
from tillwise.llm.word_memory import WordCache, read_byte_level_bpe, split_words
from tillwise.sources.scratch import release

WORD_CACHE_SIZE = 250_000
_ALIGN_BATCH_SIZE = 1 << 20
_BLOCK_BYTES = 8 << 20
_DOCUMENT_FIELDS = {
    "slot": "INT",
    "doc_id": "LONG",
    **dict.fromkeys(COUNT_COLUMNS, "LONG"),
    "groups_sha256": "STRING",
}
_POSTING_FIELDS = {"a": "INT", "b": "INT", "planes": "ARRAY<BINARY>"}
_SCORE_COLUMNS = ("n_best", "count_sum")


class PairIndex(NamedTuple):
    """The materialized inverted index. Documents are keyed by ``block`` and their ``slot`` within it."""

    table: DataFrame

    @property
    def documents(self) -> DataFrame:
        return self.table.filter(col("slot").isNotNull()).select(
            "block", *_DOCUMENT_FIELDS
        )

    @property
    def postings(self) -> DataFrame:
        """The bit ``planes`` of each token id pair (``a``, ``b``) in each block."""
        return self.table.filter(col("a").isNotNull()).select("block", *_POSTING_FIELDS)


def align_tokenizers(docs: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """Compute per-document alignment metrics between a byte-level BPE file (A) and a SentencePiece model (B).

    A document has ``n_a`` and ``n_b`` tokens in ``n_groups`` groups, with ``n_links`` links. An id pair's count is
    the number of documents in which it is linked. ``count_sum`` sums that count over the links, and ``n_best`` counts
    the links whose pair has the highest count for its A id, including ties. ``groups_sha256`` is the hash of the ids,
    serialized as ``a1,a2|b1;a3|b2,b3``. Special token strings are treated as plain text.

    A text that is null or empty, or does not round-trip through both tokenizers, gets zeros and an empty digest.
    Rows with a null id are dropped, and ids are deduplicated by keeping the maximum text. An empty table returns
    no rows, and other columns are not read. A very long text needs about 60 times its size in memory.
    """
    index = index_pairs(docs, file_a, file_b)
    counts = materialize_and_free_shuffle(pair_counts(index.postings))
    scores = index.documents.join(
        _compute_slot_scores(index.postings, counts), ["block", "slot"], "left"
    )
    aligned = materialize_and_free_shuffle(
        scores.fillna(0, list(_SCORE_COLUMNS)).select(
            "doc_id", *COUNT_COLUMNS, *_SCORE_COLUMNS, "groups_sha256"
        )
    )
    release(index.table, counts)
    return aligned


def index_pairs(docs: DataFrame, file_a: str, file_b: str) -> PairIndex:
    """Tokenize and index the documents. The tokenizer files are read on the driver.

    A task writes its documents and postings together, so their slots stay consistent even if the task is retried.
    """
    tokenizer_files = docs.sparkSession.sparkContext.broadcast(
        (read_byte_level_bpe(file_a), Path(file_b).read_bytes())
    )

    def invert_links(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for block_id, parts in groupby(_assign_blocks(batches), itemgetter(0)):
            bits = []
            for _, slots, chunk in parts:
                doc_stats, links = _align(
                    _memory(*tokenizer_files.value), as_bytes(chunk["text"]), slots
                )
                yield _rows(
                    block_id, doc_stats | {"slot": slots, "doc_id": chunk["doc_id"]}
                )
                bits.append(_plane_bits(links))
            yield _rows(block_id, _build_postings(np.concatenate(bits)))
            pa.default_memory_pool().release_unused()

    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in (
            {"block": "LONG"} | _DOCUMENT_FIELDS | _POSTING_FIELDS
        ).items()
    )
    return PairIndex(
        materialize_and_free_shuffle(
            map_batches(
                deduplicate_by_key(select_id_and_text(docs)), invert_links, schema
            )
        )
    )


def pair_counts(postings: DataFrame) -> DataFrame:
    """Count ``documents`` and ``links`` per linked pair (``a``, ``b``), and flag each A id's top pairs as ``is_best``.

    The best pairs map one vocabulary to the other. The number of pairs per A id is bounded by B's vocabulary size.
    """

    def popcount_planes(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            planes = batch["planes"].flatten()
            depths = batch["planes"].value_lengths().to_numpy()
            doc_counts = bitmaps.union_cardinalities(planes, depths)
            ends = np.cumsum(depths)
            link_counts = sum_ranges(
                bitmaps.cardinalities(planes) << concat_ranges(0, depths),
                ends - depths,
                ends,
            )
            yield {
                "a": batch["a"],
                "b": batch["b"],
                "documents": doc_counts,
                "links": link_counts,
            }

    return (
        map_batches(
            postings.select(*_POSTING_FIELDS),
            popcount_planes,
            "a INT, b INT, documents LONG, links LONG",
        )
        .groupBy("a", "b")
        .agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
        .withColumn(
            "is_best",
            col("documents") == F.max("documents").over(Window.partitionBy("a")),
        )
    )


def _compute_slot_scores(postings: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute ``n_best`` and ``count_sum`` for each block and slot with at least one link."""

    def accumulate_scores(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for block_id, block_batches in iter_groups(batches, "block"):
            sums = np.zeros((len(_SCORE_COLUMNS), SLOTS), np.int64)
            for batch in block_batches:
                depths = batch["planes"].value_lengths().to_numpy()
                planes, slots = bitmaps.get_set_bits(batch["planes"].flatten())
                for total, scores in zip(
                    sums, columns_to_numpy(batch, "is_best", "documents")
                ):
                    np.add.at(
                        total,
                        slots,
                        (np.repeat(scores, depths) << concat_ranges(0, depths)).take(
                            planes
                        ),
                    )
            slots = np.flatnonzero(sums.any(axis=0))
            yield {
                "block": np.full(len(slots), block_id),
                "slot": slots,
                **dict(zip(_SCORE_COLUMNS, sums[:, slots])),
            }

    counts = counts.drop("links")
    if is_broadcastable(counts):
        scored = postings.join(broadcast(counts), ["a", "b"])
    else:
        scored = (
            postings.join(counts, ["a", "b"])
            .repartition("block")
            .sortWithinPartitions("block")
        )
    partial_sums = map_batches(
        scored.drop("a", "b"),
        accumulate_scores,
        "block LONG, slot INT, n_best LONG, count_sum LONG",
    )
    return partial_sums.groupBy("block", "slot").agg(
        *(F.sum(name).alias(name) for name in _SCORE_COLUMNS)
    )


def _assign_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, pa.RecordBatch]]:
    """Yield document chunks with their block id and slots. A block's id is the id of its first document."""
    block_id, used_slots, block_bytes = None, 0, 0
    for chunk in iter_chunks(batches, "text", _ALIGN_BATCH_SIZE):
        while len(chunk):
            if block_id is None or used_slots == SLOTS or block_bytes >= _BLOCK_BYTES:
                block_id = chunk["doc_id"][0].as_py()
                used_slots = 0
                block_bytes = 0
            part = chunk[: SLOTS - used_slots]
            chunk = chunk[SLOTS - used_slots :]
            yield block_id, np.arange(used_slots, used_slots + len(part)), part
            used_slots = used_slots + len(part)
            block_bytes = block_bytes + part.nbytes


def _align(
    word_cache: WordCache, texts: list[bytes], slots: np.ndarray
) -> tuple[Columns, np.ndarray]:
    """Return per-text counts and digests, and each link packed into one integer as (pair, slot, power)."""
    words, offsets = split_words([text and b" " + text for text in texts])
    word_stats, rows = word_cache.look_up(words)
    is_lossless = (
        sum_ranges(
            columns_to_numpy(word_stats, "lossy")[0].take(rows),
            offsets[:-1],
            offsets[1:],
        )
        == 0
    )
    rows, sizes = (
        rows[np.repeat(is_lossless, np.diff(offsets))],
        np.diff(offsets) * is_lossless,
    )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return sum_ranges(values, np.cumsum(sizes) - sizes, np.cumsum(sizes))

    doc_stats = {
        name: sum_per_text(word_stats[name].to_numpy().take(rows))
        for name in COUNT_COLUMNS
    }
    serialized, lengths = from_binary_array(word_stats["groups"].take(rows))
    groups_by_text = np.split(serialized, np.cumsum(sum_per_text(lengths))[:-1])
    doc_stats["groups_sha256"] = [
        hashlib.sha256(groups[:-1]).hexdigest() if len(groups) else ""
        for groups in groups_by_text
    ]

    links = word_stats["links"].flatten().to_numpy()
    counts = word_stats["links"].value_lengths().to_numpy()
    powers = links & ((1 << POWER_BITS) - 1)
    shifted_links = (
        to_list_array((links - powers) << SLOT_BITS | powers, counts)
        .take(rows)
        .flatten()
        .to_numpy()
    )
    return doc_stats, shifted_links | np.repeat(
        slots << POWER_BITS, sum_per_text(counts.take(rows))
    )


def _plane_bits(links: np.ndarray) -> np.ndarray:
    """Return each plane bit set by the links, packed into one integer as (pair, plane, slot)."""
    links.sort()
    starts, _ = find_runs(links >> POWER_BITS)
    run_idx, planes = find_set_bits(
        np.add.reduceat(1 << (links & ((1 << POWER_BITS) - 1)), starts)
    )
    pair_slot_keys = links[starts[run_idx]] >> POWER_BITS
    return (
        pair_slot_keys >> SLOT_BITS << POWER_BITS | planes
    ) << SLOT_BITS | pair_slot_keys & (SLOTS - 1)


def _build_postings(bits: np.ndarray) -> Columns:
    bits.sort()
    slots = bits.astype(np.uint16) & (SLOTS - 1)
    bits >>= SLOT_BITS
    starts, sizes = find_runs(bits)
    pairs, planes = np.divmod(bits[starts], 1 << POWER_BITS)
    pair_starts, n_nonempty_planes = find_runs(pairs)
    depths = planes[pair_starts + n_nonempty_planes - 1] + 1
    plane_sizes = np.zeros(depths.sum(), np.int64)
    plane_sizes[
        (np.cumsum(depths) - depths)[segment_ids(n_nonempty_planes)] + planes
    ] = sizes
    a, b = np.divmod(pairs[pair_starts], 1 << ID_BITS)
    return {
        "a": a,
        "b": b,
        "planes": to_list_array(bitmaps.compress(slots, plane_sizes), depths),
    }


def _rows(block_id: int, columns: Columns) -> Columns:
    """Conform document or posting columns to the index schema, filling the missing columns with nulls."""
    n_rows = len(next(iter(columns.values())))
    return (
        dict.fromkeys([*_DOCUMENT_FIELDS, *_POSTING_FIELDS], pa.nulls(n_rows))
        | columns
        | {"block": np.full(n_rows, block_id)}
    )


@lru_cache(maxsize=1)
def _memory(definition_a: str, model_b: bytes) -> WordCache:
    """Return the worker process's word cache, so later tasks reuse the words aligned by earlier ones."""
    return WordCache(TokenAligner(definition_a, model_b).describe, WORD_CACHE_SIZE)
