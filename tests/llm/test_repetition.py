"""Test repetition metrics against brute-force n-gram and line counts."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    documents,
    load_sample_texts,
    add_conflicting_columns,
    split_words,
)
from tests.support import collect_tuples
from tillwise.llm.repetition import (
    drop_repetitive,
    compute_repetition_metrics,
    repetition_report,
)
from tillwise.llm.texts import Texts

FRAGMENTS = ["a ", "a ", "é# ", "b\n", "\n", "\r"]


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    duplicate_lines = [
        line for line, count in Counter(lines).items() for _ in range(count - 1)
    ]
    total_chars = max(len("".join(words)), 1)
    expected = {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_share": sum(
            len("".join(split_words(line))) for line in duplicate_lines
        )
        / total_chars,
    }
    for n in range(2, 11):
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        counts = {ngram: count for ngram, count in Counter(ngrams).items() if count > 1}
        covered_positions = {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngram in counts
            for k in range(n)
        }
        first_positions = {}
        duplicate_positions = {
            pos + k
            for pos, ngram in enumerate(ngrams)
            if first_positions.setdefault(ngram, pos) < pos
            for k in range(n)
        }
        if n < 5:
            top_ngram_chars = max(
                (count * len("".join(ngram)) for ngram, count in counts.items()),
                default=0,
            )
            expected[f"top_{n}gram_share"] = min(top_ngram_chars / total_chars, 1)
        else:
            expected[f"dup_{n}gram_share"] = (
                sum(len(words[pos]) for pos in duplicate_positions) / total_chars
            )
        if n == 5:
            expected["n_repeat_words"] = len(covered_positions)
    return expected


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), max_size=5)
)
def test_batch_metrics_match_brute_force_per_text(texts):
    metrics = compute_repetition_metrics(Texts(pa.array(texts, pa.string())))
    for i, text in enumerate(texts):
        assert {name: values[i] for name, values in metrics.items()} == pytest.approx(
            brute_force(text)
        )


def test_sample_and_edge_case_documents_match_brute_force(spark, data_root):
    sample = load_sample_texts(data_root / "sf0.001")
    texts = [*sample, *EDGE_CASE_TEXTS, TextGenerator().text(100_000), "x" * 1_000_000]
    report = collect_by_id(repetition_report(documents(spark, texts)))
    for doc_id, expected in enumerate(map(brute_force, texts)):
        row = report[doc_id]
        assert {name: row[name] for name in expected} == pytest.approx(expected)
        assert row["base_failed"] == (
            row["n_words"] < 10 or 5 * row["n_repeat_words"] > row["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])


def test_rule_threshold_boundaries(spark):
    def make_distinct_words(n_words):
        return " ".join(f"word{i}" for i in range(n_words))

    long_line = "y" * 200
    texts = [
        make_distinct_words(9),
        make_distinct_words(10),
        *(f"a b c d e {make_distinct_words(n)} a b c d e" for n in (39, 40)),
    ]
    report_df = repetition_report(
        documents(
            spark, [*texts, f"{long_line}\n{make_distinct_words(30)}\n{long_line}"]
        )
    )
    actual = collect_tuples(report_df.orderBy("doc_id").select("base_failed", "kept"))
    assert actual == [
        (True, False),
        (False, True),
        (True, False),
        (False, True),
        (False, False),
    ]


def test_rejects_symbol_to_word_ratio_above_10_percent(spark):
    words = " ".join(f"word{i}" for i in range(20))
    report_df = repetition_report(documents(spark, [f"#{words}&", f"#<{words}&"]))
    assert sorted(
        collect_tuples(report_df.select("doc_id", "base_failed", "kept"))
    ) == [(0, False, True), (1, False, False)]


def test_filter_preserves_valid_rows_and_all_columns(spark):
    valid_text = TextGenerator().text(50)
    docs = add_conflicting_columns(
        documents(spark, [valid_text, valid_text, valid_text, None], [1, 1, None, 2]),
        "measures kept n_words",
    )
    assert Counter(collect_tuples(drop_repetitive(docs))) == {
        (1, valid_text, *["extra"] * 3): 2,
        (None, valid_text, *["extra"] * 3): 1,
    }
    assert repetition_report(docs).count() == 4
    assert collect_tuples(repetition_report(documents(spark, []))) == []
