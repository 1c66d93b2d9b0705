"""Language identification using logistic regression on TF-IDF character n-grams.

Spark computes document frequencies over all labelled documents. The weights are fitted on a bounded
sample that is roughly balanced across languages. Prediction is a single pass with no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    least,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from tillwise.llm.arrays import segment_ids, find_runs
from tillwise.llm.frames import select_id_and_text, hash_bucket
from tillwise.llm.ftrl import Ftrl, fit_temperature, softmax
from tillwise.llm.tasks import (
    Columns,
    iter_chunks,
    to_list_array,
    map_batches,
    columns_to_numpy,
    make_text_udf,
)
from tillwise.llm.texts import Characters
from tillwise.session import create_small_dataframe

UNDETERMINED = "und"
MAX_EXAMPLES = 4000
EXAMPLE_BYTES = 4000
MAX_NGRAM_SIZE = 4
# Feature hashing bounds the model size. The remaining bits of each 32-bit key hold the text's index in its chunk.
_FEATURE_BITS = 18
_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CALIBRATION_FRACTION = 0.2


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one ``weights`` row per language. ``idf`` and each row are indexed by n-gram hash."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, column: pa.Array) -> Columns:
        sizes, features, values = tf_idf(column, self.idf)
        starts = np.cumsum(sizes) - sizes
        logits = np.column_stack(
            [
                np.add.reduceat(row.take(features) * values, starts)
                for row in self.weights
            ]
        )
        probs = softmax(logits.astype(np.float64) / self.temperature)
        return {
            "lang": pa.array(self.languages).take(probs.argmax(axis=1)),
            "score": probs.max(axis=1),
        }


def fit_language_model(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    example_bytes: int = EXAMPLE_BYTES,
    learner: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train on rows with a non-null ``lang`` and at least one letter in ``text``. Rows are not deduplicated.

    Up to ``max_examples`` full texts are sampled, with one fifth held out for temperature calibration. The sample is
    also capped at about ``max_examples * example_bytes`` bytes, so languages whose average text exceeds
    ``example_bytes`` contribute fewer examples. With no training rows, the returned model has no languages.
    """
    labelled = docs.select("doc_id", "text", "lang").filter(
        col("lang").isNotNull() & _has_letter()
    )
    stats_df = labelled.groupBy("lang").agg(
        count("*").alias("rows"), avg(octet_length("text")).alias("bytes")
    )
    language_stats = sorted(stats_df.limit(max_examples + 1).collect())
    if len(language_stats) > max_examples:
        raise ValueError(
            f"There are more languages than the {max_examples} examples allowed"
        )
    languages = tuple(stats.lang for stats in language_stats)
    if not languages:
        return LanguageModel(
            (),
            np.ones(_FEATURES, np.float32),
            np.zeros((0, _FEATURES), np.float32),
            1.0,
        )

    idf = _inverse_document_frequencies(
        labelled, sum(stats.rows for stats in language_stats)
    )
    sample = _sample_balanced_examples(
        labelled, language_stats, max_examples, example_bytes, idf
    )
    columns = (
        sample[name].to_numpy(zero_copy_only=False) for name in ("features", "values")
    )
    vectors = list(zip(*columns))
    labels = np.array([languages.index(name) for name in sample["lang"].to_pylist()])

    held_out = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        indices = np.flatnonzero(labels == label)
        held_out[indices[: int(len(indices) * _CALIBRATION_FRACTION)]] = True
    weights = learner.fit(
        [vectors[row] for row in np.flatnonzero(~held_out)],
        labels[~held_out],
        _FEATURES,
        len(languages),
    )
    logits = np.array(
        [
            vectors[row][1] @ weights[vectors[row][0]]
            for row in np.flatnonzero(held_out)
        ],
        np.float64,
    )
    temperature = fit_temperature(logits.reshape(-1, len(languages)), labels[held_out])
    return LanguageModel(languages, idf, np.ascontiguousarray(weights.T), temperature)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language (``lang_pred``) and calibrated probability (``score``).

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. Ids may be null or duplicated, empty input returns no rows,
    and other columns are ignored. A very long text uses about 60 times its size in memory.
    """
    prediction = undetermined = struct(
        lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score")
    )
    if model.languages:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

        def predict_language(column: pa.Array) -> Columns:
            return broadcast_model.value.predict(column)

        predict_udf = make_text_udf(
            docs.sparkSession, predict_language, "lang STRING, score DOUBLE"
        )
        prediction = when(_has_letter(), predict_udf("text")).otherwise(undetermined)
    predictions_df = select_id_and_text(docs).select(
        "doc_id", prediction.alias("guess")
    )
    return predictions_df.select(
        "doc_id", col("guess.lang").alias("lang_pred"), "guess.score"
    )


def count_ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the number of distinct features per text in a chunk, then the feature indices and counts in text order."""
    characters = Characters(column)
    text_keys = segment_ids(characters.lengths).astype(np.uint32) << _FEATURE_BITS
    hashes = np.ones(len(text_keys), np.uint32)
    keys = []
    for offset in range(MAX_NGRAM_SIZE):
        ngram_count = len(text_keys[offset:])
        hashes = (
            (hashes ^ (hashes >> 15))[:ngram_count] + characters.codes[offset:]
        ) * _HASH_MULTIPLIER
        keys.append(
            (text_keys[:ngram_count] | (hashes >> (32 - _FEATURE_BITS)))[
                text_keys[:ngram_count] == text_keys[offset:]
            ]
        )
    sorted_keys = np.sort(np.concatenate(keys))
    starts, counts = find_runs(sorted_keys)
    distinct_keys = sorted_keys[starts]
    sizes = np.diff(
        np.searchsorted(distinct_keys, text_keys[characters.starts]),
        append=len(distinct_keys),
    )
    return sizes, (distinct_keys & (_FEATURES - 1)).astype(np.int64), counts


def tf_idf(
    column: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute sublinear TF-IDF values, L2-normalized per text, in the same layout as :func:`count_ngrams`."""
    sizes, features, counts = count_ngrams(column)
    values = (1 + np.log(counts.astype(np.float32))) * idf.take(features)
    norms = np.sqrt(np.add.reduceat(values * values, np.cumsum(sizes) - sizes))
    return sizes, features, values / np.repeat(norms, sizes)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _inverse_document_frequencies(docs: DataFrame, n_docs: int) -> np.ndarray:
    def count_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        doc_freqs = np.zeros(_FEATURES, np.int64)
        for chunk in iter_chunks(batches, "text"):
            np.add.at(doc_freqs, count_ngrams(chunk["text"])[1], 1)
        yield {
            "feature": np.flatnonzero(doc_freqs),
            "documents": doc_freqs[doc_freqs > 0],
        }

    partial_counts = map_batches(
        docs.select("text"), count_documents, "feature INT, documents LONG"
    )
    total_counts = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.bincount(
        *columns_to_numpy(total_counts, "feature", "documents"), _FEATURES
    )
    return (1 + np.log((1 + n_docs) / (1 + doc_freqs))).astype(np.float32)


def _sample_balanced_examples(
    labelled: DataFrame,
    language_stats: list[tuple],
    max_examples: int,
    example_bytes: int,
    idf: np.ndarray,
) -> pa.Table:
    """Sample ``lang``, ``features`` and ``values``, roughly balanced by language, in a deterministic random order."""
    spark = labelled.sparkSession
    quota = (
        max_examples
        // len(language_stats)
        * least(example_bytes / col("bytes"), lit(1))
    )

    def vectorize(column: pa.Array) -> Columns:
        sizes, features, values = tf_idf(column, idf)
        return {
            "features": to_list_array(features.astype(np.int32), sizes),
            "values": to_list_array(values, sizes),
        }

    vectorize_udf = make_text_udf(
        spark, vectorize, "features ARRAY<INT>, values ARRAY<FLOAT>"
    )
    sampled = (
        labelled.join(
            broadcast(
                create_small_dataframe(
                    spark, language_stats, "lang STRING, rows LONG, bytes DOUBLE"
                )
            ),
            "lang",
        )
        .filter(hash_bucket("rows", "doc_id", "text") < quota)
        .select(
            "lang",
            xxhash64("doc_id", "text", "lang").alias("lot"),
            vectorize_udf("text").alias("vector"),
        )
    )
    return (
        sampled.orderBy("lot")
        .limit(max_examples)
        .select("lang", "lot", "vector.*")
        .toArrow()
        .sort_by("lot")
    )
