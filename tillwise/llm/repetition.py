"""Quality filters based on repetition coverage: the fraction of a text inside repeated n-grams and lines.

Metrics are computed per row, so there is no shuffle. Every row gets a result, even if its id is null or
duplicated. A null or empty text has no words and fails the rules, and an empty table returns no rows.
Other columns are not read, regardless of their names. A very long text needs about 30 times its size in memory.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillwise.functions.columns import all_of
from tillwise.llm.arrays import GOLDEN_GAMMA, hash_spans, mix64, sum_ranges
from tillwise.llm.tasks import make_text_udf
from tillwise.llm.texts import LINE_FEED, Texts, Words

SYMBOLS = "#*$%&|<>"
# Maximum fraction of word characters that each type of repetition may cover (Rae et al., 2021).
MAX_SHARES = {
    "dup_line_share": 0.20,
    "top_2gram_share": 0.20,
    "top_3gram_share": 0.18,
    "top_4gram_share": 0.16,
    "dup_5gram_share": 0.15,
    "dup_6gram_share": 0.14,
    "dup_7gram_share": 0.13,
    "dup_8gram_share": 0.12,
    "dup_9gram_share": 0.11,
    "dup_10gram_share": 0.10,
}
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Shorter n-grams repeat in any prose, so for those sizes only the n-gram with the highest coverage is measured.
_WINDOW_WORDS = 5
_MAX_NGRAM_SIZE = 10
_METRICS_SCHEMA = ", ".join(
    [
        *(f"{name} BIGINT" for name in COUNT_COLUMNS),
        *(f"{name} DOUBLE" for name in MAX_SHARES),
    ]
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a text must meet: two base rules, a symbol-to-word ratio, and optional limits per share metric."""

    min_words: int = 10
    max_repeat_word_pct: int = 20
    max_symbols_per_word: float = 0.1
    max_shares: Mapping[str, float] = field(default_factory=MAX_SHARES.copy)

    def base_failed(self, metrics: Column) -> Column:
        too_repetitive = (
            100 * metrics["n_repeat_words"]
            > self.max_repeat_word_pct * metrics["n_words"]
        )
        return (metrics["n_words"] < self.min_words) | too_repetitive

    def kept(self, metrics: Column) -> Column:
        limits = {
            **self.max_shares,
            "n_symbols": self.max_symbols_per_word * metrics["n_words"],
        }
        return ~self.base_failed(metrics) & all_of(
            metrics[name] <= limit for name, limit in limits.items()
        )


def repetition_report(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return each row's ``doc_id``, :func:`compute_repetition_metrics` results, ``base_failed`` and ``kept``."""
    metrics = col("measures")
    return docs.select("doc_id", _metrics_column(docs).alias("measures")).select(
        "doc_id",
        *(metrics[name].alias(name) for name in COUNT_COLUMNS),
        rules.base_failed(metrics).alias("base_failed"),
        rules.kept(metrics).alias("kept"),
        *(metrics[name].alias(name) for name in MAX_SHARES),
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that pass the rules, unchanged."""
    return docs.filter(rules.kept(_metrics_column(docs)))


def compute_repetition_metrics(texts: Texts) -> dict[str, np.ndarray]:
    """Compute the counts and shares of each text. Shares are fractions of ``word_chars``, the code points in words.

    ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the
    words in 5-grams that occur more than once, including the first occurrence. The ``dup_`` shares cover only
    the lines and n-grams that duplicate an earlier one. The ``top_`` shares cover all occurrences.
    """
    words = texts.words
    counts = {"n_words": words.counts, "word_chars": words.per_text(words.characters)}
    counts["n_symbols"] = texts.count(SYMBOLS)
    covered_chars = {}
    counts["n_dup_lines"], covered_chars["dup_line_share"] = _count_duplicate_lines(
        texts
    )
    for n, starts, occurrences, is_duplicate in _find_repeated_ngrams(words):
        if n < _WINDOW_WORDS:
            max_chars = covered_chars[f"top_{n}gram_share"] = np.zeros(
                len(texts), np.int64
            )
            np.maximum.at(
                max_chars,
                words.text[starts],
                occurrences * sum_ranges(words.characters, starts, starts + n),
            )
        else:
            mask = _ngram_coverage_mask(words, starts[is_duplicate], n)
            covered_chars[f"dup_{n}gram_share"] = np.bincount(
                words.text[mask], words.characters[mask], len(texts)
            )
        if n == _WINDOW_WORDS:
            counts["n_repeat_words"] = words.per_text(
                _ngram_coverage_mask(words, starts, n)
            )
    total_chars = np.maximum(counts["word_chars"], 1)
    return counts | {
        name: np.minimum(n_chars / total_chars, 1.0)
        for name, n_chars in covered_chars.items()
    }


def _metrics_column(docs: DataFrame) -> Column:
    def measure_repetition(column: pa.Array) -> dict[str, np.ndarray]:
        return compute_repetition_metrics(Texts(column))

    return make_text_udf(docs.sparkSession, measure_repetition, _METRICS_SCHEMA)(
        col("text").cast("string")
    )


def _ngram_coverage_mask(words: Words, starts: np.ndarray, n: int) -> np.ndarray:
    mask = np.zeros(len(words), bool)
    for offset in range(n):
        mask[starts + offset] = True
    return mask


def _find_repeated_ngrams(
    words: Words,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each n with the starts, counts and seen-before flags of the n-grams repeated within a text.

    An n-gram can only repeat if its prefix does, so each step extends the rolling hashes of fewer candidates.
    """
    starts = np.arange(len(words))
    hashes = words.hashes + mix64(words.text)
    for n in range(2, _MAX_NGRAM_SIZE + 1):
        in_bounds = words.remaining[starts] >= n
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * GOLDEN_GAMMA + words.hashes[starts + n - 1]
        _, first_idx, inverse, counts = np.unique(
            hashes, return_index=True, return_inverse=True, return_counts=True
        )
        is_repeated = counts[inverse] > 1
        is_duplicate = first_idx[inverse] < np.arange(len(inverse))
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield n, starts, counts[inverse[is_repeated]], is_duplicate[is_repeated]


def _count_duplicate_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Count, per text, the lines that duplicate an earlier line and the word characters in those lines."""
    words = texts.words
    ends = np.flatnonzero(texts.data == LINE_FEED)
    starts = np.append(0, ends[:-1] + 1)
    first_word = np.searchsorted(words.starts, starts)
    end_word = np.searchsorted(words.starts, ends)
    lines = np.flatnonzero(end_word > first_word)
    hashes = hash_spans(texts.data, starts[lines], (ends - starts)[lines]) + mix64(
        words.text[first_word[lines]]
    )
    dup_lines = np.delete(lines, np.unique(hashes, return_index=True)[1])
    text_idx = words.text[first_word[dup_lines]]
    n_chars = sum_ranges(words.characters, first_word, end_word)[dup_lines]
    return np.bincount(text_idx, minlength=len(texts)), np.bincount(
        text_idx, n_chars, len(texts)
    )
