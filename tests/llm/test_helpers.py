"""Test the shared helpers for flat text arrays, Arrow batches and DataFrame transformations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.llm.support import documents, add_conflicting_columns, split_words
from tests.support import create_df, collect_tuples
from tillwise.llm import frames
from tillwise.llm.arrays import hash_spans, minimizers, mix64, rolling_hashes
from tillwise.llm.frames import deduplicate_by_key, with_group_totals, exclude_documents
from tillwise.llm.spans import remove_spans_from_documents, merge_spans
from tillwise.llm.tasks import iter_chunks, rebatch_by_key
from tillwise.llm.texts import Characters, Texts
from tillwise.session import temporary_settings

TEXTS = st.lists(st.none() | st.text("aB é\t\n\x0b\x00 🙂", max_size=40), max_size=6)
SMALL_NUMBERS = st.lists(st.integers(0, 2), max_size=40)


@given(TEXTS)
def test_word_splitting_matches_regex_and_hashes_identify_words(texts):
    words = Texts(pa.array(texts, pa.string())).words
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.characters.tolist() == [len(word) for word in expected]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@given(TEXTS)
def test_characters_normalize_case_and_whitespace(texts):
    characters = Characters(pa.array(texts, pa.string()))
    actual = [
        "".join(map(chr, characters.codes[start:end]))
        for start, end in zip(characters.starts, characters.ends)
    ]
    assert actual == [
        " ".join(["", *(text or "").lower().split(), ""]) for text in texts
    ]


def test_hash_spans_avoids_polynomial_hash_collisions():
    thue_morse = np.array([i.bit_count() % 2 for i in range(4096 + 8)], np.uint8)
    assert (
        len(set(hash_spans(thue_morse, np.array([0, 2048]), np.array([2048, 2048]))))
        == 2
    )


@given(SMALL_NUMBERS, st.integers(1, 9))
def test_rolling_hashes_and_minimizers_depend_only_on_window_content(values, width):
    hashes = mix64(np.array(values, np.int64) + 1)
    windows = [
        tuple(hashes[start : start + width]) for start in range(len(values) - width + 1)
    ]
    window_hashes = rolling_hashes(hashes, width)
    assert (
        len(set(zip(windows, window_hashes, strict=True)))
        == len(set(windows))
        == len(set(window_hashes))
    )
    assert minimizers(hashes, width).tolist() == [
        start + np.argmin(window) for start, window in enumerate(windows)
    ]


def test_chunks_are_bounded_and_keep_every_row():
    texts = ["x" * 400] * 20 + [None] * 100 + ["y" * 5000, "z"]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], "text", 1000)
    ]
    assert sum(chunks, []) == texts
    assert all(
        len(chunk) <= 16 and sum(len(text or "") for text in chunk[:-1]) <= 1000
        for chunk in chunks
    )


@given(SMALL_NUMBERS, st.integers(1, 7), st.integers(1, 7))
def test_rebatch_by_key_does_not_split_groups(
    keys, input_batch_size, target_batch_size
):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        input_batch_size
    )
    groups = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(batches, "key", target_batch_size)
    ]
    assert sum(groups, []) == sorted(keys) and all(groups)
    assert sum(len(set(group)) for group in groups) == len(set(keys))


@pytest.mark.parametrize("broadcast_entries", [0, 1])
def test_deduplicate_by_key_keeps_max_text_per_id(
    spark, monkeypatch, broadcast_entries
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ENTRIES", broadcast_entries)
    docs = add_conflicting_columns(
        documents(spark, ["a", "b", None, None, "c"], [1, 1, 1, 2, None]),
        "count chosen",
    )
    deduplicated_df = deduplicate_by_key(docs.select(lit(0).alias("repeated"), "*"))
    assert sorted(collect_tuples(deduplicated_df)) == [
        (0, 1, "b", "extra", "extra"),
        (0, 2, None, "extra", "extra"),
    ]


def test_deduplicate_by_key_does_not_shuffle_texts_on_every_read(spark):
    deduplicated_df = deduplicate_by_key(documents(spark, "abcd", [1, 1, 2, 3]))
    assert (
        "Exchange hashpartitioning"
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted(collect_tuples(deduplicated_df)) == [(1, "b"), (2, "c"), (3, "d")]


def test_group_totals_join_spreads_skewed_key_across_partitions(hostile):
    session = hostile.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "250")
    skewed_df = session.range(3000).withColumn(
        "key", when(col("id") >= 1000, -1).otherwise(col("id"))
    )
    joined_df = with_group_totals(skewed_df, "key", "id", least=F.min("id"))
    actual = collect_tuples(joined_df.select("id", "least", spark_partition_id()))
    assert sorted(row[:2] for row in actual) == [(i, 1000) for i in range(1000, 3000)]
    assert len({row[2] for row in actual}) > 250 / 3


@pytest.mark.parametrize(
    "unwanted, join", [(3, "BroadcastHashJoin"), (4, "SortMergeJoin")]
)
def test_exclude_documents_respects_broadcast_limit(spark, monkeypatch, unwanted, join):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ENTRIES", 3)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        filtered_df = exclude_documents(
            documents(spark, "abcdef"), documents(spark, "x" * unwanted)
        )
        assert join in filtered_df._jdf.queryExecution().executedPlan().toString()
        assert sorted(row[0] for row in collect_tuples(filtered_df)) == list(
            range(unwanted, 6)
        )


def test_merges_adjacent_and_nested_spans(spark):
    rows = [(1, 0, 9), (1, 2, 3), (1, 9, 12), (1, 13, 14), (1, 13, 14)]
    spans_df = create_df(spark, "doc_id LONG, start LONG, end LONG", rows)
    assert collect_tuples(merge_spans(spans_df)) == [
        (1, [{"start": 0, "end": 12}, {"start": 13, "end": 14}])
    ]


def test_span_removal_does_not_merge_partial_utf8_characters(spark):
    docs = documents(spark, ["aé bñ c", "gone ", None, " "]).withColumn(
        "n_chars", lit(-1)
    )
    spans_df = create_df(
        spark, "doc_id LONG, start LONG, end LONG", [(0, 2, 6), (1, 0, 4)]
    )
    result_df = remove_spans_from_documents(
        add_conflicting_columns(docs, "cuts cut_id"), spans_df
    )
    assert result_df.columns == ["doc_id", "text", "n_chars", "cuts", "cut_id"]
    assert sorted(row[:3] for row in collect_tuples(result_df)) == [
        (0, " c", 2),
        (2, None, -1),
        (3, " ", -1),
    ]


def test_span_removal_respects_word_boundaries_and_drops_documents_trimmed_below_min_words(
    spark,
):
    spans = [(0, 3, 8), (1, 5, 10), (2, 1, 2), (2, 9, 16)]
    docs = documents(spark, ["one two three four"] * 3 + ["short"])
    result_df = remove_spans_from_documents(
        docs, create_df(spark, "doc_id LONG, start LONG, end LONG", spans), min_words=2
    )
    assert sorted(collect_tuples(result_df)) == [
        (0, "one three four"),
        (1, "one  four"),
        (3, "short"),
    ]
