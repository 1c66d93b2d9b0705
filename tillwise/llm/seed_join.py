"""Join every word k-mer (seed) to its first occurrence in the corpus.

1. Each block of documents links its duplicate seeds to their first local occurrence and emits one lookup request
   per distinct seed. This limits skew: even a seed found in every document sends its bucket one record per block.
2. For each seed requested by several blocks, the bucket responds with the earliest occurrence among them.
3. Each block propagates the responses to its duplicates and merges seeds consecutive in both texts into anchors.

A task holds one block or one bucket at a time, and both correspond to a fixed amount of text. Seeds are compared
by hash. A collision only produces a false-positive anchor that alignment will not confirm.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, zeroifnull

from tillwise.llm.arrays import (
    mix64,
    segment_ids,
    concat_ranges,
    rolling_hashes,
    find_runs,
    ranges_to_mask,
)
from tillwise.llm.packed_numbers import PACKED_SCHEMA, pack, unpack
from tillwise.llm.tasks import (
    Columns,
    iter_chunks,
    iter_groups,
    to_list_array,
    map_batches,
)
from tillwise.llm.texts import Texts

_BLOCK_SEEDS = 1_000_000
_BUCKET_TEXT_BYTES = 6 << 20
# The high bits of the hash select the bucket; the low bits identify the seed within it.
_SEED_BITS = 40
_MESSAGE_SCHEMA = f"bucket LONG, block LONG, {PACKED_SCHEMA}"


class SeedConfig(NamedTuple):
    """Seeding parameters: ``k`` words per seed, for matches of about ``window`` words and at least ``shortest``."""

    k: int
    window: int
    shortest: int
    # Minimum number of words in a cluster of anchors with the same source. Smaller clusters are treated as noise.
    least_anchored: int


def match_seeds(docs: DataFrame, seeding: SeedConfig) -> DataFrame:
    """Find each document's shared text, given ``doc_id``, ``text`` and optionally the ``stretches`` to seed.

    The output ``anchors`` is a flat list with four values per anchor: the earlier source document, the word offsets
    in this document and in the source, and the word count. The output ``stretches`` is a flat list of start and end
    word offsets of the ranges where half the words are in seeds shared with another document. Ids must be unique.
    """
    total_bytes = docs.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    build_requests = partial(
        _build_seed_requests,
        seeding=seeding,
        buckets=total_bytes // _BUCKET_TEXT_BYTES + 1,
    )
    # Sorting puts a block's earliest occurrence first and keeps blocks deterministic across task retries.
    requests = map_batches(
        docs.sortWithinPartitions("doc_id"), build_requests, _MESSAGE_SCHEMA
    )
    responses = map_batches(
        requests.repartition("bucket").sortWithinPartitions("bucket"),
        _resolve_first_occurrences,
        _MESSAGE_SCHEMA,
    )
    by_block = responses.repartition("block").sortWithinPartitions("block")
    schema = "doc_id LONG, anchors ARRAY<LONG>, stretches ARRAY<LONG>"
    return map_batches(by_block, partial(_build_anchors, seeding=seeding), schema)


def _build_seed_requests(
    batches: Iterable[pa.RecordBatch], seeding: SeedConfig, buckets: int
) -> Iterator[Columns]:
    """Yield one row of seeds per block and bucket, plus a negative-bucket row for a block's local duplicate links."""
    for hashes, doc_ids, offsets in _iter_seed_blocks(batches, seeding):
        order = _argsort_hashes(hashes)
        starts, sizes = find_runs(hashes[order])
        first_idx = order[starts]
        dup_idx = np.delete(order, starts)
        bucket_ids = ((hashes[first_idx] >> 32) * buckets >> 32).view(np.int64)
        bucket_starts, counts = find_runs(bucket_ids)
        seeds = hashes[first_idx].view(np.int64) & ((1 << _SEED_BITS) - 1)
        shuffle_keys = {
            "bucket": bucket_ids[bucket_starts],
            "block": np.full(len(bucket_starts), doc_ids[0]),
        }
        yield shuffle_keys | pack(
            [seeds, doc_ids[first_idx], offsets[first_idx]], counts
        )
        if len(dup_idx):
            src_idx = np.repeat(first_idx, sizes - 1)
            block_id = int(doc_ids[0])
            links = pack(
                [
                    doc_ids[dup_idx],
                    offsets[dup_idx],
                    doc_ids[src_idx],
                    offsets[src_idx],
                ],
                np.array([len(dup_idx)]),
            )
            yield {"bucket": [min(block_id, ~block_id)], "block": [block_id]} | links


def _iter_seed_blocks(
    batches: Iterable[pa.RecordBatch], seeding: SeedConfig
) -> Iterator[list[np.ndarray]]:
    """Yield seed hashes, document ids and word offsets, about ``_BLOCK_SEEDS`` at a time, keeping documents whole."""
    parts, n_seeds, k = [], 0, seeding.k
    for chunk in iter_chunks(batches, "text"):
        words = Texts(chunk["text"], lower_ascii=True).words
        text_idx = np.arange(len(chunk))
        starts = np.zeros(len(chunk), np.int64)
        ends = words.counts
        if "stretches" in chunk.schema.names:
            text_idx = segment_ids(chunk["stretches"].value_lengths().to_numpy() // 2)
            starts, ends = chunk["stretches"].flatten().to_numpy().reshape(-1, 2).T
        seed_counts = np.where(
            ends - starts >= max(seeding.shortest, k), ends - starts - k + 1, 0
        )
        text_idx = np.repeat(text_idx, seed_counts)
        offsets = concat_ranges(starts, seed_counts)
        hashes = mix64(rolling_hashes(words.hashes, k)[words.first[text_idx] + offsets])
        parts.append((hashes, chunk["doc_id"].to_numpy()[text_idx], offsets))
        n_seeds += len(offsets)
        if n_seeds >= _BLOCK_SEEDS:
            block, parts, n_seeds = (
                [np.concatenate(column) for column in zip(*parts)],
                [],
                0,
            )
            yield block
    if n_seeds:
        yield [np.concatenate(column) for column in zip(*parts)]


def _argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return indices that stably sort hashes by their high bits. Sorting packed keys is much faster than ``argsort``."""
    index_bits = len(hashes).bit_length()
    keys = hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    return keys.view(np.int64) & ((1 << index_bits) - 1)


def _resolve_first_occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    """For each seed requested by several blocks, pair each block's occurrence with the first in the corpus."""
    for bucket, parts in iter_groups(batches, "bucket"):
        if bucket < 0:
            yield from parts
            continue
        requests = pa.concat_batches(list(parts))
        (seeds, doc_ids, offsets), counts = unpack(requests, 3)
        order = _argsort_hashes(seeds.view(np.uint64) << 64 - _SEED_BITS)
        _, sizes = find_runs(seeds[order])
        order = order[np.repeat(sizes > 1, sizes)]
        sizes = sizes[sizes > 1]
        if not len(order):
            continue
        doc_ids, offsets, starts = (
            doc_ids[order],
            offsets[order],
            np.cumsum(sizes) - sizes,
        )
        src_ids = np.repeat(np.minimum.reduceat(doc_ids, starts), sizes)
        src_offsets = np.repeat(
            np.minimum.reduceat(
                np.where(doc_ids == src_ids, offsets, offsets.max()), starts
            ),
            sizes,
        )
        request_idx = segment_ids(counts)[order]
        request_order = _argsort_hashes(request_idx.view(np.uint64) << 32)
        run_starts, response_counts = find_runs(request_idx[request_order])
        shuffle_keys = {
            name: requests[name].take(request_idx[request_order[run_starts]])
            for name in ("bucket", "block")
        }
        yield shuffle_keys | pack(
            [
                column[request_order]
                for column in (doc_ids, offsets, src_ids, src_offsets)
            ],
            response_counts,
        )


def _build_anchors(
    batches: Iterable[pa.RecordBatch], seeding: SeedConfig
) -> Iterator[Columns]:
    for _, parts in iter_groups(batches, "block"):
        rows = pa.concat_batches(list(parts))
        is_local_link = pc.less(rows["bucket"], 0)
        block = _Block(
            *(
                unpack(rows.filter(mask), 4)[0]
                for mask in (is_local_link, pc.invert(is_local_link))
            ),
            seeding,
        )
        matches = {"anchors": block.anchors(), "stretches": block.stretches()}
        matched_idx = np.union1d(*(doc_idx for doc_idx, _ in matches.values()))
        yield {"doc_id": block.doc_ids[matched_idx]} | {
            name: to_list_array(
                values.ravel(),
                np.bincount(doc_idx, minlength=len(block.doc_ids))[matched_idx]
                * values.shape[1],
            )
            for name, (doc_idx, values) in matches.items()
        }


class _Block:
    """A block's shared seeds and their sources, by flat word position, with a window of padding between documents."""

    def __init__(self, links: np.ndarray, responses: np.ndarray, seeding: SeedConfig):
        self._seeding = seeding
        doc_ids, offsets = np.hstack([links[:2], links[2:], responses[:2]])
        encoded = pa.array(doc_ids).dictionary_encode()
        self.doc_ids = encoded.dictionary.to_numpy()
        doc_idx = encoded.indices.to_numpy()
        lengths = np.zeros(len(self.doc_ids), np.int64)
        np.maximum.at(lengths, doc_idx, offsets + seeding.k + seeding.window)
        self._origins = np.cumsum(lengths) - lengths
        dup_pos, first_pos, resolved_pos = np.split(
            self._origins[doc_idx] + offsets, [links.shape[1], 2 * links.shape[1]]
        )

        src_ids = np.zeros(lengths.sum(), np.int64)
        src_offsets = np.full(lengths.sum(), -1)
        is_cross_doc = links[0] != links[2]
        for lookup, in_block, in_corpus in zip(
            (src_ids, src_offsets), links[2:], responses[2:]
        ):
            lookup[first_pos[is_cross_doc]] = in_block[is_cross_doc]
            lookup[resolved_pos] = in_corpus
            lookup[dup_pos] = lookup[first_pos]
        self._size = len(src_offsets)
        self._shared = np.flatnonzero(src_offsets >= 0)
        self._sources, self._ys = src_ids[self._shared], src_offsets[self._shared]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each anchor's document index and the anchors, sorted by document, source and word offset."""
        starts, seed_counts = find_runs(
            self._sources,
            self._ys - self._shared,
            self._shared - np.arange(len(self._shared)),
        )
        doc_idx, offsets = self._in_documents(self._shared[starts])
        anchors = np.column_stack(
            [
                self._sources[starts],
                offsets,
                self._ys[starts],
                seed_counts + self._seeding.k - 1,
            ]
        )
        from_earlier_doc = np.flatnonzero(anchors[:, 0] < self.doc_ids[doc_idx])
        order = from_earlier_doc[
            np.lexsort((anchors[from_earlier_doc, 0], doc_idx[from_earlier_doc]))
        ]
        doc_idx, (src_ids, offsets, _, lengths) = doc_idx[order], anchors[order].T

        after_gap = offsets - np.roll(offsets + lengths, 1) > self._seeding.window
        cluster_starts, cluster_sizes = find_runs(
            doc_idx, src_ids, np.cumsum(after_gap)
        )
        keep_mask = np.repeat(
            np.add.reduceat(lengths, cluster_starts) >= self._seeding.least_anchored,
            cluster_sizes,
        )
        return doc_idx[keep_mask], anchors[order[keep_mask]]

    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and the start and end word offsets of each densely shared range."""
        k, window, min_words, _ = self._seeding
        covered = ranges_to_mask(self._shared, self._shared + k, self._size)
        prefix_sums = np.append(0, np.cumsum(covered))
        dense_starts = np.flatnonzero(
            2 * (prefix_sums[window:] - prefix_sums[:-window]) >= window
        )
        positions = np.flatnonzero(
            covered & ranges_to_mask(dense_starts, dense_starts + window, self._size)
        )
        first_idx, counts = find_runs(
            np.cumsum(2 * np.diff(positions, prepend=0) > window)
        )
        (doc_idx, starts), sizes = (
            self._in_documents(positions[first_idx]),
            positions[first_idx + counts - 1] + 1 - positions[first_idx],
        )
        return (
            doc_idx[sizes >= min_words],
            np.column_stack([starts, starts + sizes])[sizes >= min_words],
        )

    def _in_documents(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        doc_idx = np.searchsorted(self._origins, positions, "right") - 1
        return doc_idx, positions - self._origins[doc_idx]
