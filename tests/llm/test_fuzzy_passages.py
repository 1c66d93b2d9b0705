"""Test anchor chaining against the quadratic recurrence, and passage detection against synthetic duplicates."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    edit_distance,
    add_conflicting_columns,
)
from tests.support import collect_tuples
from tillwise.llm import chain_alignment, jobs
from tillwise.llm.chain_alignment import PassageRule, align_chains
from tillwise.llm.chaining import Anchor, chain_scores, collinear_chains
from tillwise.llm.fuzzy_passages import deduplicate_passages, find_passages
from tillwise.llm.packed_numbers import pack, unpack


def get_words_in_span(text, start, end):
    return text.encode()[start:end].lower().split()


@given(
    st.dictionaries(
        st.integers(9, 60),
        st.tuples(st.integers(9, 60), st.integers(1, 9)),
        max_size=25,
    )
)
def test_chaining_matches_quadratic_recurrence(anchors_by_end):
    anchors = [
        Anchor(x - size, y - size, size)
        for x, (y, size) in sorted(anchors_by_end.items())
    ]
    best_scores = []
    for x, y, size in anchors:
        gains = [
            score - 0.2 * (x - i + y - j - 2 * n)
            for (i, j, n), score in zip(anchors, best_scores)
            if j + n < y + size
        ]
        best_scores.append(size + max([0, *gains]))
    assert chain_scores(anchors, 0.2)[0] == pytest.approx(best_scores)
    chains = list(collinear_chains(anchors, 0.2))
    assert sorted(sum(chains, [])) == sorted(anchors)
    links = [link for chain in chains for link in zip(chain, chain[1:])]
    assert all(
        a.x + a.words < b.x + b.words and a.y + a.words < b.y + b.words
        for a, b in links
    )


def test_alignment_spans_short_insertions_and_splits_at_long_ones():
    source = list(range(200))
    for n_inserted, expected in (
        (10, [(0, 210, 0, 200, 10)]),
        (40, [(0, 100, 0, 100, 0), (140, 240, 100, 200, 0)]),
    ):
        words = source[:100] + [-1] * n_inserted + source[100:]
        anchors = [(20, 20, 4), (150 + n_inserted, 150, 4)]
        assert align_chains(words, source, anchors, PassageRule()) == expected
    with_insertion = source[:40] + [-1] * 15 + source[40:80]
    assert align_chains(with_insertion, source, [(0, 0, 4)], PassageRule()) == [
        (0, 95, 0, 80, 15)
    ]


@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 300)), min_size=1
        ),
        min_size=1,
    )
)
def test_pack_unpack_round_trip(groups):
    batches = [
        pa.record_batch(pack(list(np.array(group).T), np.array([len(group)])))
        for group in groups
    ]
    matrix, sizes = unpack(pa.concat_batches(batches), 2)
    assert (list(map(tuple, matrix.T.tolist())), sizes.tolist()) == (
        sum(groups, []),
        list(map(len, groups)),
    )


def test_recall_against_full_alignment_for_50_to_300_words_with_up_to_20_percent_edits(
    spark,
):
    # The passages and their edited copies are synthetic.
    generator = TextGenerator(11)
    sources = []
    copies = []
    while len(copies) < 300:
        size = generator.random.choice([50, 55, 60, 80, 120, 200, 300])
        source = generator.text(size)
        copy = generator.change_words(
            source, round(size * generator.random.choice([0.05, 0.1, 0.15, 0.2, 0.2]))
        )
        if len(copy.split()) >= 50 and 10 * edit_distance(
            copy.split(), source.split()
        ) <= size + len(copy.split()):
            sources.append(source)
            copies.append(copy)
    texts = [
        f"{generator.text(40)} {middle} {generator.text(40)}"
        for middle in sources + copies
    ]
    matches = set(
        collect_tuples(
            find_passages(documents(spark, texts)).select("doc_id", "source_doc_id")
        )
    )
    print("recall", len(matches) / 300)
    assert (
        matches <= {(300 + source_id, source_id) for source_id in range(300)}
        and len(matches) >= 0.9 * 300
    )


def test_finds_injected_passages_with_valid_alignments(hostile):
    generator = TextGenerator(3)
    passages = [generator.text(generator.random.randint(80, 150)) for _ in range(40)]
    edited = [
        generator.change_words(passage, len(passage.split()) // 20)
        for passage in passages
    ]
    texts = [
        f"{generator.text(60)} {middle} {generator.text(60)}"
        for middle in [*passages, *edited, *[""] * 20]
    ] + EDGE_CASE_TEXTS
    matches = collect_tuples(find_passages(documents(hostile, texts)))
    assert {(row[0], row[3]) for row in matches} == {
        (40 + source_id, source_id) for source_id in range(40)
    }
    for (
        doc_id,
        start,
        end,
        source_id,
        source_start,
        source_end,
        n_words,
        edits,
    ) in matches:
        match_words = get_words_in_span(texts[doc_id], start, end)
        source_words = get_words_in_span(texts[source_id], source_start, source_end)
        assert 0.8 * len(passages[source_id].split()) <= len(match_words) == n_words
        assert (
            edit_distance(match_words, source_words)
            <= edits
            <= 0.1 * (len(match_words) + len(source_words))
        )


def test_finds_short_copies_with_10_to_20_percent_of_words_changed(spark):
    # The passages and their edited copies are synthetic.
    generator = TextGenerator(8)
    sources = []
    copies = []
    for size, step in [
        (54, 5),
        (59, 5),
        (52, 6),
        (60, 7),
        (60, 8),
        (50, 9),
        (55, 10),
    ] * 10:
        words = generator.text(size).split()
        sources.append(" ".join(words))
        copies.append(
            " ".join(
                "changed" if pos % step == 0 else word
                for pos, word in enumerate(words, 1)
            )
        )
    matches_df = find_passages(documents(spark, sources + copies)).select(
        "doc_id", "source_doc_id", "n_words"
    )
    assert sorted(collect_tuples(matches_df)) == [
        (70 + source_id, source_id, len(text.split()))
        for source_id, text in enumerate(copies)
    ]


def test_frequent_passage_maps_to_first_document_and_requires_50_words(hostile):
    generator = TextGenerator(4)
    frequent_passage = generator.text(50)
    short_passage = generator.text(49)
    long_text = generator.text(60_000)
    texts = [
        f"a{n} {frequent_passage} b{n} {generator.text(30)} c{n} {short_passage} d{n}"
        for n in range(300)
    ] + [long_text, long_text]
    matches = collect_tuples(
        find_passages(documents(hostile, texts)).select(
            "doc_id", "source_doc_id", "n_words", "edits"
        )
    )
    assert sorted(matches) == [
        *((doc_id, 0, 50, 0) for doc_id in range(1, 300)),
        (301, 300, 60_000, 0),
    ]


def test_finds_passage_despite_earlier_partial_matches(spark):
    words = TextGenerator(5).text(120).split()
    fragments = [" ".join(words[start : start + 40]) for start in range(0, 100, 20)]
    matches_df = find_passages(
        documents(spark, [*fragments, " ".join(words), " ".join(words)])
    )
    assert collect_tuples(matches_df.select("doc_id", "source_doc_id", "n_words")) == [
        (6, 5, 120)
    ]


def test_finds_edited_passage_despite_earlier_partial_matches(spark):
    # The passage, its reordered fragments and its edited copy are synthetic.
    words = TextGenerator(5).text(120).split()
    fragments = [" ".join(words[start : start + 40]) for start in range(0, 100, 20)]
    reordered = [
        " ".join(
            sum((words[pos : pos + size] for pos in range(0, 120, size)[::-1]), [])
        )
        for size in (17, 23)
    ]
    edited = ["changed" if pos in (40, 80) else word for pos, word in enumerate(words)]
    matches_df = find_passages(
        documents(spark, [*fragments, *reordered, " ".join(words), " ".join(edited)])
    )
    assert collect_tuples(
        matches_df.select("doc_id", "source_doc_id", "n_words", "edits")
    ) == [(8, 7, 120, 2)]


def test_finds_copies_at_max_edit_rate_with_random_edit_positions(spark):
    # The passages and their edited copies are synthetic.
    generator = TextGenerator(9)
    sources = []
    copies = []
    while len(copies) < 100:
        head = generator.text(4)
        middle = generator.text(generator.random.randint(42, 52))
        tail = generator.text(4)
        if (
            len((copy := f"{head} {generator.change_words(middle, 10)} {tail}").split())
            >= 50
        ):
            sources.append(f"{head} {middle} {tail}")
            copies.append(copy)
    matches_df = find_passages(documents(spark, sources + copies)).select(
        "doc_id", "source_doc_id", "n_words"
    )
    assert sorted(collect_tuples(matches_df)) == [
        (100 + source_id, source_id, len(text.split()))
        for source_id, text in enumerate(copies)
    ]


@given(st.text("abc", max_size=12), st.text("abc", max_size=12))
def test_bit_parallel_edit_distance_matches_reference(left, right):
    assert chain_alignment.edit_distance(left, right) == edit_distance(left, right)


def test_covers_all_exact_repeats_in_texts_with_shared_fragments(spark):
    generator = TextGenerator(6)
    fragments = [
        *(generator.text(size) for size in (1, 3, 12, 17, 25, 30, 45)),
        "la la " * 12,
        "do re mi " * 9,
    ]
    texts = [" ".join(generator.random.choices(fragments, k=8)) for _ in range(150)]
    matches = collect_tuples(find_passages(documents(spark, texts)))
    covered = [set() for _ in texts]
    first_doc_by_window = {}
    for doc_id, start, end, source_id, source_start, source_end, _, edits in matches:
        match_words = get_words_in_span(texts[doc_id], start, end)
        source_words = get_words_in_span(texts[source_id], source_start, source_end)
        assert source_id < doc_id and (edits or match_words == source_words)
        word_offset = len(get_words_in_span(texts[doc_id], 0, start))
        covered[doc_id].update(range(word_offset, word_offset + len(match_words)))
    for doc_id, words in enumerate(map(str.split, texts)):
        for pos in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(tuple(words[pos : pos + 50]), doc_id)
                < doc_id
            ):
                assert covered[doc_id].issuperset(range(pos, pos + 50))


def test_finds_all_sample_documents_with_exact_repeats(spark, sample_shop):
    first_doc_by_window, expected_ids = {}, set()
    for doc_id, text in sorted(
        collect_tuples(
            jobs.read_table(spark, sample_shop, "documents").select("doc_id", "text")
        )
    ):
        words = text.encode().lower().split()
        first_doc_ids = [
            first_doc_by_window.setdefault(hash(tuple(words[pos : pos + 50])), doc_id)
            for pos in range(len(words) - 49)
        ]
        if min(first_doc_ids, default=doc_id) < doc_id:
            expected_ids.add(doc_id)
    actual_ids = {
        row[0] for row in collect_tuples(jobs.shared_passages(spark, sample_shop))
    }
    assert (
        expected_ids
        and expected_ids <= actual_ids
        and len(actual_ids) < 1.5 * len(expected_ids)
    )


def test_handles_duplicate_and_null_ids_extra_columns_and_empty_input(spark):
    passage = TextGenerator().text(70)
    docs = documents(
        spark,
        [passage, passage, passage, f"é {passage} Z", passage, None],
        [1, 1, None, 2, 3, 4],
    )
    deduplicated_df = deduplicate_passages(
        add_conflicting_columns(docs, "start seed source")
    )
    assert sorted(row[:3] for row in collect_tuples(deduplicated_df)) == [
        (1, passage, "extra"),
        (2, "é  Z", "extra"),
        (4, None, "extra"),
    ]
    assert collect_tuples(find_passages(documents(spark, []))) == []
