"""Document quality scoring trained on trusted and unlabelled documents. No negative labels are required.

Most features are surface statistics of the text. One measures content: surprisal under a byte bigram model of the
trusted documents. The training objective does not constrain scores for out-of-distribution text, so the score also
decays to 0 when a text's surprisal is far above that of nearly all trusted documents.
"""

import math
import string
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, tanh, xxhash64

from tillwise.llm import positive_unlabelled
from tillwise.llm.arrays import mix64
from tillwise.llm.frames import select_id_and_text
from tillwise.llm.positive_unlabelled import LinearScorer
from tillwise.llm.repetition import compute_repetition_metrics
from tillwise.llm.tasks import (
    Columns,
    iter_chunks,
    map_batches,
    matrix_to_list_array,
    columns_to_numpy,
    make_text_udf,
)
from tillwise.llm.texts import Texts
from tillwise.sources.scratch import materialize, release

MAX_POSITIVES = 50_000
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "other_marks": "".join(sorted(set(string.punctuation) - set(".,;:!?"))),
}
_REPETITION_FEATURES = (
    "dup_line_share",
    "top_2gram_share",
    "dup_5gram_share",
    "dup_10gram_share",
)
_WORD_RATIO_FEATURES = (
    "short_words",
    "long_words",
    "marked_words",
    "repeated_words",
    "lines",
)
FEATURES = (
    *_CHARACTER_CLASSES,
    *_REPETITION_FEATURES,
    *_WORD_RATIO_FEATURES,
    "words",
    "word_length",
    "surprise",
)
_NUM_BYTE_PAIRS = 1 << 16
# Surprisal is in nats per byte. The score is halved at _TOLERANCE above the trusted quantile; _FADE is the decay width.
_TRUSTED_QUANTILE = 0.995
_TOLERANCE = 0.75
_FADE = 0.2
_UNUSUAL_ENDING_BYTES = list(
    f"{_CHARACTER_CLASSES['exclamations']}{_CHARACTER_CLASSES['other_marks']}".encode()
)


class QualityModel(NamedTuple):
    """A linear scorer and the surprisal threshold at which its score is halved."""

    scorer: LinearScorer
    too_surprising: float

    def score(self, features: Column) -> Column:
        surprisal_factor = (
            1
            + tanh((self.too_surprising - features[FEATURES.index("surprise")]) / _FADE)
        ) / 2
        return self.scorer.score(features) * surprisal_factor


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    learn_from: Column | None = None,
    max_positives: int = MAX_POSITIVES,
) -> DataFrame:
    """Return each row's ``doc_id``, quality ``score`` in [0, 1] and ``prior`` (estimated fraction of good documents).

    ``trusted`` lists the ``doc_id`` of known good documents, and ``learn_from`` is a predicate on ``doc_id`` that
    excludes held-out documents from training. At most ``max_positives`` trusted documents are sampled as positives;
    all other documents are treated as unlabelled. Every row is scored on its text alone, regardless of its id. Null
    texts and texts with no words score about 0. Without training data every score is 0.5, and empty input returns
    no rows. Other columns are not read. A very long text needs about 40 times its size in memory.
    """
    docs = select_id_and_text(docs)
    is_training = lit(True) if learn_from is None else learn_from
    trusted_ids = (
        docs.filter(is_training)
        .select("doc_id")
        .distinct()
        .join(trusted.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_ids = materialize(
        trusted_ids.orderBy(xxhash64("doc_id")).limit(max_positives)
    )
    features_df = materialize(
        describe(
            docs,
            compute_byte_pair_surprisal(docs.join(broadcast(sampled_ids), "doc_id")),
        )
    )
    model = fit_quality(features_df.filter(is_training), sampled_ids, max_positives)
    release(sampled_ids)
    score = model.score(col("features"))
    return features_df.select(
        "doc_id", score.alias("score"), lit(model.scorer.prior).alias("prior")
    )


def compute_byte_pair_surprisal(docs: DataFrame) -> np.ndarray:
    """Estimate the surprisal of every byte pair, ``-log P(second | first)``, from the given documents."""

    def count_byte_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(_NUM_BYTE_PAIRS, np.int64)
        for chunk in iter_chunks(batches, "text"):
            texts = Texts(chunk["text"])
            counts += np.bincount(
                np.delete(_byte_pairs(texts)[: texts.ends[-1] + 1], texts.ends),
                None,
                _NUM_BYTE_PAIRS,
            )
        yield {"pair": np.flatnonzero(counts), "uses": counts[counts > 0]}

    partial_counts = map_batches(
        docs.select("text"), count_byte_pairs, "pair INT, uses LONG"
    )
    total_counts = (
        partial_counts.groupBy("pair").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = (
        np.bincount(
            *columns_to_numpy(total_counts, "pair", "uses"), _NUM_BYTE_PAIRS
        ).reshape(256, 256)
        + 0.1
    )
    return np.log(counts.sum(axis=1, keepdims=True) / counts).ravel()


def describe(docs: DataFrame, surprises: np.ndarray) -> DataFrame:
    """Return each row's ``doc_id`` and extracted ``features``, ordered as in :data:`FEATURES`."""
    features_udf = make_text_udf(
        docs.sparkSession,
        partial(_extract_text_features, surprises=surprises),
        "features ARRAY<FLOAT>",
    )
    return select_id_and_text(docs).select(
        "doc_id", features_udf("text")["features"].alias("features")
    )


def fit_quality(
    features_df: DataFrame, trusted: DataFrame, max_positives: int = MAX_POSITIVES
) -> QualityModel:
    """Fit a quality model to the output of :func:`describe`.

    Trusted rows remain in the unlabelled set, as the risk estimator assumes. Rows are deduplicated by id and
    features, since duplicates would all hash to the same shard and cause skew.
    """
    training_df = materialize(
        features_df.distinct().withColumn("lot", xxhash64("doc_id", "features"))
    )
    sampled_df = (
        training_df.join(trusted.select("doc_id"), "doc_id", "left_semi")
        .orderBy("lot")
        .limit(max_positives)
    )
    features = sampled_df.select("lot", "features").toArrow().sort_by("lot")["features"]
    positives = positive_unlabelled.feature_matrix(features, len(FEATURES))
    scorer = positive_unlabelled.fit(positives, training_df)
    release(training_df)
    surprisal_quantile = (
        np.quantile(positives[:, FEATURES.index("surprise")], _TRUSTED_QUANTILE)
        if len(positives)
        else math.inf
    )
    return QualityModel(scorer, float(surprisal_quantile) + _TOLERANCE)


def _byte_pairs(texts: Texts) -> np.ndarray:
    return texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]


def _extract_text_features(column: pa.Array, surprises: np.ndarray) -> Columns:
    texts = Texts(column)
    words = texts.words
    repetition_metrics = compute_repetition_metrics(texts)
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(repetition_metrics["word_chars"], 1)
    first_occurrences = np.unique(words.hashes + mix64(words.text), return_index=True)[
        1
    ]
    total_surprisal = np.add.reduceat(
        surprises.take(_byte_pairs(texts)), np.ravel([texts.starts, texts.ends], "F")
    )[::2]
    features = {
        name: texts.count(chars) / n_chars for name, chars in _CHARACTER_CLASSES.items()
    } | {
        "short_words": words.per_text(words.characters <= 3) / n_words,
        "long_words": words.per_text(words.characters >= 16) / n_words,
        "marked_words": words.per_text(
            np.isin(texts.data[words.ends - 1], _UNUSUAL_ENDING_BYTES)
        )
        / n_words,
        "repeated_words": (
            words.counts
            - np.bincount(words.text[first_occurrences], minlength=len(texts))
        )
        / n_words,
        "lines": np.minimum(texts.count("\n") / n_words, 1),
        "words": np.log(n_words),
        "word_length": np.log(n_chars / n_words),
        # Texts with no words get the surprisal of uniformly random bytes.
        "surprise": np.where(
            words.counts > 0,
            total_surprisal / np.maximum(texts.lengths, 1),
            math.log(256),
        ),
    }
    matrix = np.column_stack(
        [(repetition_metrics | features)[name] for name in FEATURES]
    )
    return {"features": matrix_to_list_array(matrix.astype(np.float32))}
