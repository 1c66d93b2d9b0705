"""Test the pipeline end to end on a small corpus with one synthetic case per stage."""

import re

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    add_conflicting_columns,
)
from tests.support import create_df, collect_tuples
from tillwise.sources.scratch import materialize

TEXT_GENERATOR = TextGenerator(8)
CLEAN, SHARED, ITEM, LONG = (
    TEXT_GENERATOR.text(n_words) for n_words in (200, 51, 30, 60_000)
)
TEXTS = [
    CLEAN,
    "buy now " * 40,
    TEXT_GENERATOR.change_words(CLEAN, 1),
    f"{TEXT_GENERATOR.text(100)}<{SHARED}>{TEXT_GENERATOR.text(20)}",
    f"{SHARED}]{TEXT_GENERATOR.text(100)}",
    f"{TEXT_GENERATOR.text(50)} {TEXT_GENERATOR.change_characters(ITEM, 5)} {TEXT_GENERATOR.text(50)}",
    LONG,
    f"{TEXT_GENERATOR.text(9)} {SHARED}",
    *EDGE_CASE_TEXTS,
]


@pytest.fixture
def folder(spark, tmp_path):
    create_df(spark, "item_id BIGINT, text STRING", [(0, ITEM)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


@pytest.fixture
def docs(spark):
    df = documents(
        spark, [*TEXTS, CLEAN, TextGenerator(9).text(50)], [*range(len(TEXTS)), 0, None]
    )
    df = df.withColumns(
        {"lang": lit(None).cast("string"), "n_chars": length("text").cast("long")}
    )
    return add_conflicting_columns(df, "kept spans start length")


def test_each_stage_removes_only_its_target_case(spark, docs, folder):
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, folder))
        assert result_df.dtypes == docs.dtypes
        docs = result_df
        ids_by_stage.append({row[0] for row in collect_tuples(docs)})
    assert ids_by_stage == [
        {0, 2, 3, 4, 5, 6, 7, None},
        {0, 3, 4, 5, 6, 7},
        {0, 3, 4, 5, 6},
        {0, 3, 4, 6},
    ]
    for row in docs.collect():
        assert (row.text, row.n_chars) == (
            re.sub(rf"\S*{SHARED}\S*", "", TEXTS[row.doc_id]),
            len(row.text),
        )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_raw_and_empty_input(
    with_its_siblings, spark, docs, folder, name
):
    def check_stage(name):
        stage = dict(corpus_pipeline.STAGES)[name]
        assert 6 in {row[0] for row in collect_tuples(stage(spark, docs, folder))}
        assert collect_tuples(stage(spark, docs.limit(0), folder)) == []

    with_its_siblings(check_stage)


def test_run_packs_documents_that_pass_all_stages(spark, docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {piece.doc_id for piece in pieces} == {0, 3, 4, 6}
    assert all(
        len(piece.ids) == 4 * piece.length and piece.offset + piece.length <= 2048
        for piece in pieces
    )


def test_publish_resumes_after_failure_and_reruns_only_stages_with_changed_inputs(
    spark, docs, folder, monkeypatch
):
    docs.write.parquet(f"{folder}/documents.parquet")
    started_stages = []

    def instrument_stage(name, stage):
        def run(*args):
            started_stages.append(name)
            if started_stages == ["quality_rules", "near_dedup"]:
                raise InterruptedError
            return stage(*args)

        return name, run

    def publish_and_collect_ids():
        sequences = corpus_pipeline.publish(spark, folder, f"{folder}/out").collect()
        return {doc_id for sequence in sequences for doc_id in sequence.doc_ids}

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [instrument_stage(*entry) for entry in corpus_pipeline.STAGES],
    )
    with pytest.raises(InterruptedError):
        publish_and_collect_ids()
    assert publish_and_collect_ids() == publish_and_collect_ids() == {0, 3, 4, 6}
    assert started_stages == stage_names[:2] + stage_names[1:]

    started_stages.clear()
    new_item_df = create_df(spark, "item_id BIGINT, text STRING", [(1, CLEAN[:200])])
    new_item_df.write.parquet(f"{folder}/benchmark.parquet", mode="append")
    assert publish_and_collect_ids() == {3, 4, 6} and started_stages == [
        "decontamination",
        "packing",
    ]

    started_stages.clear()
    other_tokenizer = corpus_pipeline.default_tokenizer().replace(
        "word_bpe_49k", "byte_bpe_50k"
    )
    monkeypatch.setattr(corpus_pipeline, "default_tokenizer", lambda: other_tokenizer)
    assert publish_and_collect_ids() == {3, 4, 6} and started_stages == ["packing"]


def test_publish_fails_fast_on_missing_tokenizer(
    spark, docs, folder, tmp_path, monkeypatch
):
    docs.write.parquet(f"{folder}/documents.parquet")
    monkeypatch.setenv("TOKENIZER_DIR", folder)
    with pytest.raises(FileNotFoundError):
        corpus_pipeline.publish(spark, folder, f"{folder}/out")
    assert not (tmp_path / "out").exists()
