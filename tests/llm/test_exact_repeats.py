"""Test suffix ranking against Python's sort, and repeat removal against brute-force window counts."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    documents,
    load_sample_texts,
    add_conflicting_columns,
)
from tests.support import collect_tuples
from tillwise.llm import jobs
from tillwise.llm.deep_shallow import suffix_ranks
from tillwise.llm.exact_repeats import cut_repeats, remove_repeats


def brute_force_exact_repeats(texts, length):
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    for doc_id, text in enumerate(texts):
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if counts[text[pos : pos + length]] > 1:
                removal_mask[pos : pos + length] = b"\1" * length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


@given(
    st.lists(
        st.sampled_from([b"a" * 19, b"ab" * 10, b"\x00", b"\xff", b"b"]), max_size=25
    ),
    st.integers(1, 60),
)
@settings(max_examples=300)
def test_suffix_ranks_match_python_sort(parts, depth):
    text = b"".join(parts) + b"a" * (depth + 1)
    prefixes = [text[pos : pos + depth] for pos in range(len(text) - depth + 1)]
    half = len(prefixes) // 2
    bucket_sizes = np.array([half, len(prefixes) - half])
    ranks = suffix_ranks(
        np.frombuffer(text, np.uint8), np.arange(len(prefixes)), bucket_sizes, depth
    )
    keys = [(pos >= half, prefix) for pos, prefix in enumerate(prefixes)]
    assert ranks.tolist() == list(map(sorted(keys).index, keys))


def test_sample_documents_match_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    texts = load_sample_texts(data_dir)
    assert sorted(collect_tuples(jobs.repeated_bytes(spark, data_dir))) == [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
            size - len(remaining_256),
            bool(spans_256),
        )
        for (doc_id, size, spans, remaining), (_, _, spans_256, remaining_256) in zip(
            brute_force_exact_repeats(texts, 400), brute_force_exact_repeats(texts, 256)
        )
    ]


@pytest.mark.parametrize(
    "length, bucket_bytes", [(400, 1 << 18), (400, 6000), (37, 1500)]
)
def test_frequent_passages_near_duplicates_and_periodic_text_match_brute_force(
    hostile, length, bucket_bytes
):
    generator = TextGenerator(2)
    passage = generator.text(75)
    base_text = generator.text(150)
    texts = [
        *(
            f"{generator.text(generator.random.randint(0, 30))} {passage} {generator.text(9)}"
            for _ in range(150)
        ),
        *(
            generator.change_words(base_text, generator.random.randint(0, 2))
            for _ in range(60)
        ),
        *("q" * size for size in (length - 1, length)),
        *("r" * (length + 1), "s" * 70_000, "xyz" * 500, generator.text(30) * 5),
        f"{generator.text(4700)} {base_text} {generator.text(9000)}",
        *EDGE_CASE_TEXTS * 2,
    ]
    result_df = remove_repeats(documents(hostile, texts), length, bucket_bytes)
    assert sorted(collect_tuples(result_df)) == list(
        brute_force_exact_repeats(texts, length)
    )


def test_repeats_require_400_bytes_and_do_not_cross_document_boundaries(spark):
    text_a, text_b, text_c = (
        "".join(f"{letter}{i:03d}" for i in range(100)) for letter in "abc"
    )
    texts = [
        f"<{text_a}>",
        f"[{text_a}]",
        f"<{text_b[1:]}>",
        f"[{text_b[1:]}]",
        text_c[:200],
        text_c[200:],
        text_c,
    ]
    actual = collect_by_id(remove_repeats(documents(spark, texts)))
    assert [actual[doc_id]["remaining"].decode() for doc_id in range(7)] == [
        "<>",
        "[]",
        *texts[2:],
    ]
    with_counts = collect_by_id(remove_repeats(documents(spark, texts), shorter=256))
    assert [with_counts[doc_id].pop("n_repeated") for doc_id in range(7)] == [
        400,
        400,
        399,
        399,
        0,
        0,
        0,
    ]
    assert with_counts == actual


def test_handles_duplicate_and_null_ids_extra_columns_and_empty_input(spark):
    generator = TextGenerator()
    unique_text = generator.text(100)
    shared_text = generator.text(100)
    docs = documents(
        spark,
        [
            unique_text,
            unique_text,
            unique_text,
            shared_text,
            f"new {shared_text}",
            None,
        ],
        [1, 1, None, 2, 3, 4],
    )
    result_df = cut_repeats(add_conflicting_columns(docs, "start spans bytes"))
    assert sorted(row[:3] for row in collect_tuples(result_df)) == [
        (1, unique_text, "extra"),
        (3, "new ", "extra"),
        (4, None, "extra"),
    ]
    assert collect_tuples(remove_repeats(documents(spark, []))) == []
