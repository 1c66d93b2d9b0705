"""Test token alignment against a brute-force whole-text reference, and bitmaps against Python sets."""

import hashlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_FRAGMENTS,
    TextGenerator,
    documents,
    load_sample_texts,
    add_conflicting_columns,
)
from tests.support import collect_tuples
from tillwise.llm import bitmaps, jobs
from tillwise.llm.token_alignment import align_tokenizers, index_pairs, pair_counts


@pytest.fixture(scope="module")
def files():
    return jobs.default_tokenizer(jobs.BYTE_BPE), jobs.default_tokenizer(jobs.PIECE_BPE)


class BruteForceAligner:
    def __init__(self, files, texts):
        self.a = Tokenizer.from_file(files[0])
        self.b = SentencePieceProcessor(model_file=files[1])
        self.a.encode_special_tokens = True
        self.groups = [self.groups_of(text) if text else [] for text in texts]
        self.links = [self.links_of(groups) for groups in self.groups]
        self.counts = Counter(pair for links in self.links for pair in links)
        self.best = Counter()
        for (a, _), count in self.counts.items():
            self.best[a] = max(self.best[a], count)

    def bytes_of(self, token_id):
        piece = self.b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if self.b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def groups_of(self, text):
        encoding_a = self.a.encode(f" {text}", add_special_tokens=False)
        ids_b = self.b.encode(text)
        pieces = [self.bytes_of(token_id) for token_id in ids_b]
        if b"".join(pieces) != f" {text}".encode():
            return []
        tokens_by_end = defaultdict(lambda: [None, None])
        for side, (ids, tokens) in enumerate(
            [(encoding_a.ids, encoding_a.tokens), (ids_b, pieces)]
        ):
            for token_id, end in zip(ids, accumulate(map(len, tokens))):
                tokens_by_end[end][side] = token_id
        groups = [([], [])]
        for _, tokens in sorted(tokens_by_end.items()):
            for side, token_id in zip(groups[-1], tokens):
                side += [] if token_id is None else [token_id]
            groups += [] if None in tokens else [([], [])]
        return groups[:-1]

    def links_of(self, groups):
        links = Counter()
        for left, right in groups:
            links.update(
                {
                    (a, b): m * n
                    for a, m in Counter(left).items()
                    for b, n in Counter(right).items()
                }
            )
        return links

    def rows(self):
        for doc_id, (groups, links) in enumerate(zip(self.groups, self.links)):
            serialized = ";".join(
                "|".join(",".join(map(str, side)) for side in group) for group in groups
            )
            yield (
                doc_id,
                *(sum(len(group[side]) for group in groups) for side in (0, 1)),
                len(groups),
                links.total(),
                sum(
                    count
                    for pair, count in links.items()
                    if self.counts[pair] == self.best[pair[0]]
                ),
                sum(count * self.counts[pair] for pair, count in links.items()),
                serialized and hashlib.sha256(serialized.encode()).hexdigest(),
            )


@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(0, 4096), st.integers(1, 40)), min_size=1, max_size=3
        ),
        min_size=1,
    )
)
def test_bitmaps_behave_as_sets(groups):
    groups = [
        [range(start, bitmaps.SLOTS, step) for start, step in group] for group in groups
    ]
    slot_sets = [slots for group in groups for slots in group]
    sizes = [len(slots) for slots in slot_sets]
    column = bitmaps.compress(
        np.array([slot for slots in slot_sets for slot in slots], np.uint16),
        np.array(sizes),
    )
    assert [len(value) for value in column.to_pylist()] == [
        min(2 * size, bitmaps.SLOTS // 8) for size in sizes
    ]
    assert sorted(zip(*bitmaps.get_set_bits(column))) == [
        (i, slot) for i, slots in enumerate(slot_sets) for slot in slots
    ]
    assert bitmaps.cardinalities(column).tolist() == sizes
    union_sizes = bitmaps.union_cardinalities(
        column, np.array([len(group) for group in groups])
    )
    assert union_sizes.tolist() == [len(set().union(*group)) for group in groups]


def test_sample_documents_match_brute_force(spark, data_root, files):
    data_dir = data_root / "sf0.001"
    assert sorted(collect_tuples(jobs.tokenizer_alignment(spark, data_dir))) == [
        *BruteForceAligner(files, load_sample_texts(data_dir)).rows()
    ]


def test_short_duplicated_and_long_texts_match_brute_force_without_broadcasts(
    hostile, files
):
    generator = TextGenerator(1)
    short_texts = [
        "".join(
            generator.random.choices(
                [*TEXT_FRAGMENTS, "▁"], k=generator.random.randint(1, 12)
            )
        )
        for _ in range(9000)
    ]
    periodic_texts = [
        "a" * 100_001,
        "ab" * 30_000,
        " " * 5000,
        "-" * 70_000,
        "1" * 9000,
    ]
    texts = [
        *short_texts,
        *["one hot text, again"] * 5000,
        *periodic_texts,
        generator.text(150_000),
        *EDGE_CASE_TEXTS,
    ]
    result_df = align_tokenizers(documents(hostile, texts), *files)
    assert sorted(collect_tuples(result_df)) == list(
        BruteForceAligner(files, texts).rows()
    )


def test_pair_index_reports_document_counts_link_counts_and_best_matches(spark, files):
    generator = TextGenerator(2)
    texts = [generator.text(200) for _ in range(30)]
    reference = BruteForceAligner(files, texts)
    links = sum(reference.links, Counter())
    expected = [
        (a, b, count, links[a, b], count == reference.best[a])
        for (a, b), count in sorted(reference.counts.items())
    ]
    assert (
        sorted(
            collect_tuples(
                pair_counts(index_pairs(documents(spark, texts), *files).postings)
            )
        )
        == expected
    )
    assert max(Counter(row[0] for row in expected if row[-1]).values()) > 1


def test_handles_duplicate_and_null_ids_extra_columns_no_tokens_and_empty_input(
    spark, files
):
    docs = documents(spark, ["one", "one", "also", "no id", None], [0, 0, 0, None, 1])
    result_df = align_tokenizers(
        add_conflicting_columns(docs, "a b block slot n_links"), *files
    )
    assert sorted(collect_tuples(result_df)) == list(
        BruteForceAligner(files, ["one", None]).rows()
    )
    result_df = align_tokenizers(documents(spark, [None, "", "a▁b"]), *files)
    assert sorted(collect_tuples(result_df)) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in range(3)
    ]
    assert collect_tuples(align_tokenizers(documents(spark, []), *files)) == []
