"""Test the quality and language classifiers on held-out documents."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, lit, nullifzero, when

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    documents,
    load_sample_texts,
    add_conflicting_columns,
)
from tests.support import create_df, collect_tuples
from tillwise.llm import jobs, positive_unlabelled
from tillwise.llm.ftrl import Ftrl, fit_temperature, softmax
from tillwise.llm.language import (
    LanguageModel,
    fit_language_model,
    count_ngrams,
    identify_languages,
    tf_idf,
)
from tillwise.llm.quality import score_quality


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_quality_classifier_is_accurate_on_held_out_labels(spark, large_shop):
    scores = collect_by_id(jobs.quality_scores(spark, large_shop))
    labels = collect_by_id(jobs.read_table(spark, large_shop, "labels"))
    for doc_id, row in scores.items():
        assert 0 <= row["score"] <= 1
        assert (row["held_out"], row["predicted"]) == (
            assign_fold(doc_id, 5) == 0,
            row["score"] >= 0.3,
        )
    for quality in (0, 1):
        held_out_rows = [
            scores[doc_id]
            for doc_id, row in labels.items()
            if row["quality"] == quality and not assign_fold(doc_id, 5)
        ]
        assert np.mean([row["predicted"] == quality for row in held_out_rows]) > 0.93
    assert scores[0]["prior"] == pytest.approx(
        np.mean([row["quality"] for row in labels.values()]), abs=0.03
    )


def test_held_out_and_negative_labels_do_not_affect_scores(
    spark, sample_shop, tmp_path
):
    docs, labels_df = (
        jobs.read_table(spark, sample_shop, name) for name in ("documents", "labels")
    )
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs.withColumns({"lang": lit("xx"), "source": lit("xx")}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    modified_label = when(is_held_out, 1 - col("quality")).otherwise(
        nullifzero("quality")
    )
    labels_df.withColumn("quality", modified_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    before, after = (
        sorted(collect_tuples(jobs.quality_scores(spark, data_dir)))
        for data_dir in (sample_shop, tmp_path)
    )
    assert [row[2] for row in after] == pytest.approx([row[2] for row in before])


def test_out_of_distribution_junk_scores_low(spark, sample_shop):
    # The junk documents are synthetic test data.
    docs = jobs.read_table(spark, sample_shop, "documents").select("doc_id", "text")
    rng = TextGenerator().random
    gibberish = re.sub(
        "[a-z]",
        lambda _: rng.choice("bcdfghjklmnpqrstvwxz"),
        load_sample_texts(sample_shop)[0],
    )
    junk_df = documents(
        spark, [gibberish, "x" * 5000, "e" * 5000, " \n ", "", None], range(-6, 0)
    )
    positives_df = jobs.read_table(spark, sample_shop, "labels").filter("quality = 1")
    scores_df = score_quality(
        docs.union(junk_df), positives_df, learn_from=col("doc_id") >= 0
    ).filter("doc_id < 0")
    assert [score < 0.3 for _, score, _ in collect_tuples(scores_df)] == [True] * 6


@pytest.mark.parametrize("prior", [0.2, 0.95])
def test_risk_gradient_matches_finite_differences(prior):
    rng = np.random.default_rng(1)
    positives = rng.normal(1, size=(20, 3))
    unlabelled = rng.normal(size=(30, 3))
    weights = np.ones(3)

    def compute_loss(rows, sign, weights):
        return sum(1 / (1 + math.exp(sign * (row @ weights))) for row in rows) / len(
            rows
        )

    def compute_risk(weights):
        negative_risk = compute_loss(unlabelled, -1, weights) - prior * compute_loss(
            positives, -1, weights
        )
        assert (negative_risk < 0) == (prior > 0.5)
        return (
            -negative_risk
            if negative_risk < 0
            else negative_risk + prior * compute_loss(positives, 1, weights)
        )

    numerical_gradient = [
        (compute_risk(weights + step) - compute_risk(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(3)
    ]
    assert positive_unlabelled.risk_gradient(
        weights, positives, unlabelled, prior
    ) == pytest.approx(numerical_gradient, abs=1e-8)


def test_learns_minority_class_and_prior_across_shards(spark):
    rng = np.random.default_rng(0)
    is_positive = rng.random(6000) < 0.25
    features = rng.normal(size=(6000, 2)) + 3 * is_positive[:, None]
    unlabelled_df = create_df(
        spark, "lot BIGINT, features ARRAY<DOUBLE>", enumerate(features.tolist())
    )
    scorer = positive_unlabelled.fit(
        rng.normal(size=(1500, 2)) + 3, unlabelled_df, shard_rows=2000
    )
    assert scorer.prior == pytest.approx(0.25, abs=0.04)
    assert np.mean((features @ scorer.weights + scorer.bias > 0) == is_positive) > 0.96


def test_negative_risk_reverses_gradient():
    positives = np.array([[1.0]])
    unlabelled = np.array([[-1.0]])
    weights = np.array([2.0])
    assert (
        positive_unlabelled.risk_gradient(weights, positives, unlabelled, prior=0.01)
        < 0
    )
    assert (
        positive_unlabelled.risk_gradient(weights, positives, unlabelled, prior=0.9) > 0
    )


def test_quality_scoring_handles_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, TextGenerator().text(100_000), "same", "same"]
    docs = add_conflicting_columns(
        documents(spark, texts, [*range(9), None, 0]), "features lot score"
    )
    scores = [
        row[1]
        for row in collect_tuples(
            score_quality(docs, documents(spark, [None] * 3, [8, 8, None]))
        )
    ]
    assert len(scores) == len(texts) and all(0 <= score <= 1 for score in scores)
    assert {
        row[1] for row in collect_tuples(score_quality(docs, documents(spark, [])))
    } == {0.5}
    assert collect_tuples(score_quality(documents(spark, []), docs)) == []


def test_duplicate_rows_are_scored_but_deduplicated_for_training(spark):
    generator = TextGenerator()
    positives_df = documents(spark, [None] * 10)
    docs = documents(
        spark,
        [*(generator.text(30) for _ in range(20)), "BUY!! NOW!!"],
        [*range(20), None],
    )
    duplicates_df = documents(spark, ["BUY!! NOW!!"] * 500, [None] * 500)
    baseline_scores, scores = (
        [row[1] for row in collect_tuples(score_quality(df, positives_df))]
        for df in (docs, docs.union(duplicates_df))
    )
    assert len(scores) == 521 and sorted(set(scores)) == pytest.approx(
        sorted(set(baseline_scores))
    )


def test_language_classifier_is_accurate_on_held_out_documents(spark, sample_shop):
    docs = collect_by_id(jobs.read_table(spark, sample_shop, "documents"))
    predictions = collect_by_id(jobs.document_languages(spark, sample_shop))
    assert predictions.keys() == docs.keys()
    assert all(
        row["held_out"] == (assign_fold(doc_id, 3) == 1)
        for doc_id, row in predictions.items()
    )
    held_out_rows = [row for row in predictions.values() if row["held_out"]]
    accuracy = np.mean(
        [row["lang_pred"] == docs[row["doc_id"]]["lang"] for row in held_out_rows]
    )
    assert accuracy > 0.98 and np.mean(
        [row["score"] for row in held_out_rows]
    ) == pytest.approx(accuracy, abs=0.03)


def test_downsampling_keeps_rare_language_and_edge_cases_get_predictions(spark):
    common_generator = TextGenerator()
    rare_generator = TextGenerator(syllables="ст ра ни ко вы".split())
    rows = [(n, common_generator.text(20), "aa") for n in range(400)] + [
        (n, rare_generator.text(20), "bb") for n in range(400, 410)
    ]
    rows += [(None, None, "cc"), (None, "123", "cc"), (1, "unlabelled", None)]
    labelled_df = add_conflicting_columns(
        create_df(spark, "doc_id BIGINT, text STRING, lang STRING", rows), "rows lot"
    )
    model = fit_language_model(labelled_df, max_examples=40)
    assert (
        model.languages == ("aa", "bb")
        and 0 < np.count_nonzero(model.weights) < model.weights.size / 100
    )

    texts = [
        *EDGE_CASE_TEXTS,
        common_generator.text(5).upper(),
        rare_generator.text(5),
        f"{common_generator.text(300)} {rare_generator.text(100_000)}",
    ]
    predictions = collect_by_id(
        identify_languages(
            add_conflicting_columns(documents(spark, texts), "lang score guess"), model
        )
    )
    assert [
        doc_id
        for doc_id, row in sorted(predictions.items())
        if row["lang_pred"] == "und"
    ] == [0, 1, 2, 5, 7]
    assert [predictions[doc_id]["lang_pred"] for doc_id in (8, 9, 10)] == [
        "aa",
        "bb",
        "bb",
    ]
    assert collect_tuples(identify_languages(documents(spark, []), model)) == []
    assert collect_tuples(
        identify_languages(
            documents(spark, ["a"]), fit_language_model(labelled_df.limit(0))
        )
    ) == [(0, "und", 0)]


def test_ngrams_do_not_cross_document_boundaries():
    sizes, _, counts = count_ngrams(pa.array(["Aa", None, "a  A"]))
    padded_texts = (" aa ", " ", " a a ")
    ngrams_by_doc = [
        [text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)]
        for text in padded_texts
    ]
    assert sizes.tolist() == [
        len(set(ngrams)) for ngrams in ngrams_by_doc
    ] and counts.sum() == sum(map(len, ngrams_by_doc))


def test_tf_idf_matches_reference_implementation(spark):
    texts = ["ab ab ba", "abba", "b a"]
    ngram_counts = [
        Counter(
            f" {text} "[i : i + n]
            for n in range(1, 5)
            for i in range(len(text) + 3 - n)
        )
        for text in texts
    ]
    model = fit_language_model(documents(spark, texts).withColumn("lang", lit("aa")))
    for text, counts in zip(texts, ngram_counts):
        doc_freq = {
            ngram: sum(ngram in doc_counts for doc_counts in ngram_counts)
            for ngram in counts
        }
        unnormalized = [
            (1 + math.log(n)) * (1 + math.log(4 / (1 + doc_freq[ngram])))
            for ngram, n in counts.items()
        ]
        expected = sorted(value / math.hypot(*unnormalized) for value in unnormalized)
        assert sorted(tf_idf(pa.array([text]), model.idf)[2]) == pytest.approx(
            expected, rel=1e-5
        )


def test_ftrl_weights_match_sequential_reference_updates():
    rng = np.random.default_rng(2)
    optimizer = Ftrl(epochs=1)
    samples = rng.random((30, 4)) * (rng.random((30, 4)) < 0.6)
    labels = rng.integers(3, size=30)
    z, n = Counter(), Counter()

    def compute_weight(*key):
        thresholded_z = math.copysign(max(abs(z[key]) - optimizer.l1, 0), z[key])
        return -thresholded_z / (
            (optimizer.smoothing + math.sqrt(n[key])) / optimizer.rate + optimizer.l2
        )

    for sample, label in zip(samples, labels):
        exp_logits = [
            math.exp(
                sum(
                    x * compute_weight(feature, class_id)
                    for feature, x in enumerate(sample)
                )
            )
            for class_id in range(3)
        ]
        for key in np.ndindex(4, 3):
            gradient = sample[key[0]] * (
                exp_logits[key[1]] / sum(exp_logits) - (key[1] == label)
            )
            z[key] += gradient - (
                math.sqrt(n[key] + gradient**2) - math.sqrt(n[key])
            ) / optimizer.rate * compute_weight(*key)
            n[key] += gradient**2
    fitted_weights = optimizer.fit(
        [(np.flatnonzero(sample), sample[sample > 0]) for sample in samples],
        labels,
        4,
        3,
    )
    assert fitted_weights.ravel() == pytest.approx(
        [compute_weight(*key) for key in np.ndindex(4, 3)], abs=1e-4
    )


def test_language_ties_are_broken_alphabetically():
    uniform_model = LanguageModel(
        ("aa", "bb"),
        np.ones(1 << 18, np.float32),
        np.zeros((2, 1 << 18), np.float32),
        1.0,
    )
    assert collect_tuples(pa.table(uniform_model.predict(pa.array(["word"])))) == [
        ("aa", 0.5)
    ]


def test_elastic_net_zeroes_uninformative_feature():
    labels = np.arange(200) % 2
    vectors = [
        (np.array([label, 2]), np.array([1, 0.1], np.float32)) for label in labels
    ]
    weights = Ftrl(l1=0.1).fit(vectors, labels, features=3, classes=2)
    assert weights[:2].argmax(axis=1).tolist() == [0, 1] and not weights[2].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(4000, 3))
    labels = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    )
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)
