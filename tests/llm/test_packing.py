"""Test tokenization against the reference tokenizer, and bin packing against an exhaustive search."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    add_conflicting_columns,
)
from tests.support import create_df, collect_tuples
from tillwise.llm import jobs
from tillwise.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_pieces,
    plan_bins,
)
from tillwise.llm.tokens import Encoder, tokenize_into_pieces

HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(1, 5), max_size=5)
FRAGMENTS = [
    " ",
    "\n",
    " ",
    "\x1c",
    "\x85",
    "́",
    "'s",
    "'",
    "Σ",
    "e",
    "İ",
    "7",
    "!",
    ".",
    "<|endoftext|>",
    "<|",
]


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def serialize_token_ids(token_ids):
    return np.array(token_ids, "<u4").tobytes()


@given(HISTOGRAMS, st.integers(0, 70))
def test_subset_sum_minimizes_slack(available, capacity):
    selected = solve_subset_sum(available.items(), capacity)
    candidates = product(
        *(range(0, length * count + 1, length) for length, count in available.items())
    )
    assert selected <= Counter(available)
    assert sum(selected.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )


@given(HISTOGRAMS, st.integers(30, 70))
def test_each_bin_includes_longest_remaining_piece_and_minimizes_slack(
    histogram, capacity
):
    remaining = Counter(histogram)
    for combination, n_bins in plan_bins(histogram, capacity):
        longest = max(remaining)
        best_subset = solve_subset_sum(
            (remaining - Counter([longest])).items(), capacity - longest
        )
        assert longest in combination and sum(combination.elements()) == longest + sum(
            best_subset.elements()
        )
        remaining -= Counter(
            {length: count * n_bins for length, count in combination.items()}
        )
    assert not remaining


def test_plan_uses_minimum_bins_for_long_sequences_with_all_piece_lengths():
    capacity = 8192
    histogram = {length: 1 + 10**9 // length**2 for length in range(1, capacity + 1)}
    n_tokens = sum(length * count for length, count in histogram.items())
    assert sum(n_bins for _, n_bins in plan_bins(histogram, capacity)) == -(
        -n_tokens // capacity
    )


@given(HISTOGRAMS, st.sampled_from([1, 10**9]))
def test_plan_uses_each_piece_exactly_once(histogram, factor):
    histogram, used = {
        length: count * factor for length, count in histogram.items()
    }, Counter()
    for combination, n_bins in plan_bins(histogram, 30):
        assert sum(combination.elements()) <= 30
        used.update({length: count * n_bins for length, count in combination.items()})
    assert used == histogram


def test_minimum_slack_uses_fewer_bins_than_first_fit_decreasing():
    assert sum(n_bins for _, n_bins in plan_bins({5: 1, 4: 1, 3: 3, 2: 1}, 10)) == 2


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json, remembered_words=50)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.by_word == by_word

    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    @settings(max_examples=300)
    def check_encoding(texts):
        assert encoder.encode(pa.array(["skipped", *texts])[1:]) == [
            serialize_token_ids(encode_text(tokenizer, text)) for text in texts
        ]

    check_encoding()


def test_sample_documents_are_split_correctly_and_packed_without_gaps(
    spark, sample_shop
):
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer())
    expected = []
    for doc_id, text in collect_tuples(
        jobs.read_table(spark, sample_shop, "documents").select("doc_id", "text")
    ):
        token_ids = [*encode_text(tokenizer, text), 0]
        for piece_index, start in enumerate(range(0, len(token_ids), 2048)):
            piece_tokens = token_ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(serialize_token_ids(piece_tokens)),
                )
            )
    actual = collect_tuples(jobs.packed_pieces(spark, sample_shop))
    sequences = defaultdict(list)
    assert sorted(row[:5] for row in actual) == sorted(expected)
    for *_, length, _, sequence_id, offset in actual:
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= 2048
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= 1.005 * sum(row[3] for row in actual) / 2048 + 1


def test_packing_preserves_all_documents_regardless_of_partitioning(hostile):
    texts = [*EDGE_CASE_TEXTS, *["same length"] * 200, TextGenerator().text(30_000)]
    docs = documents(
        hostile, [*texts, texts[3], "no id"], [*range(len(texts)), 3, None]
    )
    pieces_df = tokenize_into_pieces(
        add_conflicting_columns(docs, "length ids"), jobs.default_tokenizer(), 64
    )
    packed_df = pack_pieces(
        add_conflicting_columns(pieces_df, "row part number offset"), 64
    )
    repacked_df = pack_pieces(pieces_df.repartition(5), 64)
    assert sorted(collect_tuples(packed_df.drop("row", "part", "number"))) == sorted(
        collect_tuples(repacked_df)
    )

    sequences = {
        row[0]: row[2] for row in collect_tuples(assemble_sequences(packed_df))
    }
    restored = defaultdict(bytes)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        restored[row.doc_id] += sequences[row.sequence_id][
            4 * row.offset : 4 * (row.offset + row.length)
        ]
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer())
    assert restored == {
        doc_id: serialize_token_ids([*encode_text(tokenizer, text), 0])
        for doc_id, text in enumerate(texts)
    }


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert (
        collect_tuples(
            pack_pieces(
                tokenize_into_pieces(documents(spark, []), jobs.default_tokenizer())
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_df(
                spark,
                "doc_id LONG, piece INT, length LONG",
                [(1, 0, 11), (2, 0, None), (3, 0, 10)],
            ),
            10,
        )
