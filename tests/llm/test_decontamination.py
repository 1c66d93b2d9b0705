"""Test benchmark contamination matching against a brute-force edit-distance search."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    documents,
    edit_distance,
    add_conflicting_columns,
)
from tests.support import create_df, collect_tuples
from tillwise.llm import decontamination, jobs
from tillwise.llm.decontamination import (
    MatchRule,
    PassageIndex,
    drop_contaminated,
    find_contamination,
    build_passage_blocks,
)


def create_benchmark_df(spark, texts):
    return create_df(spark, "item_id BIGINT, text STRING", enumerate(texts))


@pytest.mark.parametrize(
    "rule", [MatchRule(), MatchRule(edit_rate=0.2), MatchRule(edit_rate=0)]
)
def test_filter_has_no_false_negatives_and_alignments_are_optimal(rule):
    generator = TextGenerator(6)
    items = [generator.text(40)[:size].strip() for size in (45, 80, 119, 159)]
    texts = [
        f"{generator.text(prefix_words)} {generator.change_characters(item, edits)} {generator.text(suffix_words)}"
        for item in items
        for edits in range(0, len(item) // 3, 2)
        for prefix_words, suffix_words in ((0, 6), (7, 0))
    ]
    index = PassageIndex(
        pa.table(
            rule.passages(
                pa.record_batch({"item_id": range(len(items)), "text": items})
            )
        ),
        rule,
    )
    actual = {}
    for matches in index.matches(
        pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    ):
        for row in pa.table(matches).to_pylist():
            pair = row["doc_id"], row["item_id"]
            actual[pair] = min(row["edits"], actual.get(pair, row["edits"]))
    distances = {
        (doc_id, item_id): edit_distance(item, " ".join(text.split()), anywhere=True)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    assert actual == {
        pair: edits
        for pair, edits in distances.items()
        if edits <= rule.edit_rate * len(items[pair[1]])
    }


def test_finds_excerpts_at_any_offset(spark):
    # The benchmark items and the documents that quote them are synthetic test data.
    generator = TextGenerator(8)
    items = [generator.text(80).replace(" ", "-")[:size] for size in (233, 159)]
    excerpt_spans = [
        (0, 20, 213),
        (1, 10, 145),
        *((0, start, start + 80) for start in range(0, 154, 9)),
    ]
    texts = [f"#{items[item_id][start:end]}#" for item_id, start, end in excerpt_spans]
    matches = collect_by_id(
        find_contamination(
            documents(spark, [*texts, items[0][70:141]]),
            create_benchmark_df(spark, items),
        )
    )
    assert {doc_id: tuple(row.values())[1:] for doc_id, row in matches.items()} == {
        doc_id: (item_id, 1, 1 + end - start, end - start, len(items[item_id]), 0)
        for doc_id, (item_id, start, end) in enumerate(excerpt_spans)
    }


@pytest.mark.parametrize("edit_rate", [0, 0.1, 0.2])
def test_edited_excerpts_match_iff_a_window_is_within_edit_budget(edit_rate):
    # The benchmark item and its perturbed excerpts are synthetic test data.
    generator = TextGenerator(9)
    rule = MatchRule(edit_rate, passage_chars=30)
    item = generator.text(40)[:100].strip()
    texts = [
        " ".join(
            generator.change_characters(item[start : start + 33], start % 12).split()
        )
        for start in range(68)
    ]
    passages = pa.table(
        rule.passages(pa.record_batch({"item_id": [0], "text": [item]}))
    )
    index = decontamination.ExcerptIndex(passages, rule)
    matches = index.matches(pa.record_batch({"doc_id": range(68), "text": texts}))
    windows = [item[start : start + 30] for start in range(len(item) - 29)]
    max_edits = rule.budgets(np.array(30))
    should_match = [
        any(
            edit_distance(window, text, anywhere=True) <= max_edits
            for window in windows
        )
        for text in texts
    ]
    assert 0 < sum(should_match) < len(texts)
    assert {doc_id for batch in matches for doc_id in batch["doc_id"].to_pylist()} == {
        n for n in range(68) if should_match[n]
    }


def test_finds_all_sample_contamination_without_false_positives(spark, sample_shop):
    docs, benchmark_df = (
        jobs.read_table(spark, sample_shop, name) for name in ("documents", "benchmark")
    )
    texts = [
        (doc_id, text.lower())
        for doc_id, text in collect_tuples(docs.select("doc_id", "text"))
    ]
    expected = {
        (doc_id, item_id)
        for item_id, item in collect_tuples(benchmark_df)
        for doc_id, text in texts
        if item.lower() in text
    }
    assert (
        expected
        and {
            row[:2]
            for row in collect_tuples(jobs.benchmark_contamination(spark, sample_shop))
        }
        == expected
    )


@pytest.mark.parametrize("block_characters", [10**6, 300])
def test_reports_spans_and_handles_partial_matches_and_edge_cases(
    spark, block_characters
):
    generator = TextGenerator(7, syllables="ba de fi go hu ka lé мя".split())
    short_item = generator.text(20)
    long_item = generator.text(90)[:400]
    uppercase_item = short_item.upper().replace(" ", " \n")
    texts = [
        f"🙂  {uppercase_item}!",
        f"{generator.text(200_000)} {long_item[150:330]}",
        short_item[:60],
        short_item[60:],
        "yes",
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = create_benchmark_df(spark, [short_item, long_item, "yes", "", None])
    matches = collect_by_id(
        find_contamination(
            documents(spark, texts),
            benchmark_df.union(benchmark_df),
            block_characters=block_characters,
        )
    )
    assert matches.keys() == {0, 1, 4}
    assert list(matches[0].values()) == [
        0,
        0,
        3,
        3 + len(uppercase_item),
        len(short_item),
        len(short_item),
        0,
    ]
    assert (
        texts[1][matches[1]["start"] : matches[1]["end"]] in long_item
        and matches[1]["matched_chars"] < matches[1]["item_chars"]
    )


def test_short_items_get_full_edit_budget_and_shortest_require_exact_whole_word_match(
    spark,
):
    # The canary string, the benchmark items and their perturbed copies are synthetic test data.
    benchmark_df = create_benchmark_df(
        spark,
        [
            "canary-7f3a91c2",
            "twenty letters do it",
            "thirty characters stand here o",
            "yes",
        ],
    )
    texts = [
        "A (CANARY-7f3a91c2).",
        "xcanary-7f3a91c2",
        "canary-7f3a91c3 eyes",
        "twenty#letter# do it",
    ]
    texts += ["so thirty #haracte#s stand#here o", "tw#nty#letter# do it", "Yes!"]
    matches_df = find_contamination(documents(spark, texts), benchmark_df).select(
        "doc_id", "item_id", "start", "end", "edits"
    )
    assert sorted(collect_tuples(matches_df)) == [
        (0, 0, 3, 18, 0),
        (3, 1, 0, 20, 2),
        (4, 2, 3, 33, 3),
        (6, 3, 0, 3, 0),
    ]
    assert collect_by_id(
        find_contamination(
            documents(spark, texts), benchmark_df, MatchRule(min_chars=4)
        )
    ).keys() == {0, 3, 4}


def test_oversized_item_is_split_across_blocks_and_fully_matched(hostile):
    item = TextGenerator().text(500)
    benchmark_df = create_benchmark_df(hostile, [item])
    block_sizes = [
        size
        for _, size in collect_tuples(
            build_passage_blocks(benchmark_df, MatchRule(), 1000)
            .groupBy("block")
            .sum("chars")
        )
    ]
    assert (
        sum(block_sizes) == len(item) > 2000
        and max(block_sizes) < 1000 + 2 * MatchRule().passage_chars
    )
    matches_df = find_contamination(
        documents(hostile, [item]), benchmark_df, block_characters=1000
    )
    assert collect_tuples(matches_df) == [(0, 0, 0, len(item), len(item), len(item), 0)]


def test_handles_periodic_text_with_many_matches(spark):
    matches_df = find_contamination(
        documents(spark, ["ab" * 40_000, "ab" * 20]),
        create_benchmark_df(spark, ["ab" * 50]),
    )
    assert collect_tuples(matches_df.select("doc_id", "edits")) == [(0, 0)]


def test_handles_null_and_duplicate_ids_extra_columns_and_empty_input(spark):
    item = TextGenerator().text(20)
    docs = add_conflicting_columns(
        documents(spark, [item, item, item, "clean", None], [1, 1, None, 2, 3]),
        "edits item_id",
    )
    benchmark_df = add_conflicting_columns(create_benchmark_df(spark, [item]), "doc_id")
    assert collect_by_id(find_contamination(docs, benchmark_df)).keys() == {1, None}
    clean_df = drop_contaminated(docs, benchmark_df)
    assert sorted(collect_tuples(clean_df)) == [
        (2, "clean", "extra", "extra"),
        (3, None, "extra", "extra"),
    ]
    assert (
        collect_tuples(find_contamination(docs, create_benchmark_df(spark, []))) == []
    )
    assert collect_tuples(find_contamination(documents(spark, []), benchmark_df)) == []
