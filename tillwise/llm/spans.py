"""Remove UTF-8 byte spans from documents."""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    size,
    sort_array,
    struct,
    when,
)

from tillwise.llm.frames import broadcast_if_small, unique_column_name
from tillwise.llm.tasks import Columns, make_text_udf
from tillwise.llm.texts import as_bytes

_WHITESPACE_BYTES = b" \t\n\v\f\r"


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``start`` to ``end`` ranges into one sorted ``spans`` array per ``doc_id``."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        spans.select(
            "doc_id", "start", "end", (col("start") > prev_max_end).alias("after_gap")
        )
        .withColumn("span", count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
    return broadcast_if_small(merged, size("spans"))


def remaining_bytes(
    spark: SparkSession, text_col: str, spans: str, whole_words: bool = False
) -> Column:
    """Return the bytes of ``text_col`` outside ``spans``. With ``whole_words``, also remove partially covered words."""
    remove_spans_udf = make_text_udf(
        spark, partial(_remove_spans, whole_words=whole_words), "remaining BINARY"
    )
    return remove_spans_udf(col(text_col).cast("string"), spans)["remaining"]


def remove_spans_from_documents(
    docs: DataFrame, spans: DataFrame, min_words: int = 1
) -> DataFrame:
    """Remove the words that overlap ``spans``, and drop affected documents left with fewer than ``min_words``.

    Removal never splits or merges words. An ``n_chars`` column is recomputed if present. Documents without spans,
    and all other columns, are unchanged.
    """
    join_key = unique_column_name(docs, "cut_id")
    spans_col = unique_column_name(docs, "cuts")
    joined = docs.join(
        merge_spans(spans).toDF(join_key, spans_col),
        col("doc_id") == col(join_key),
        "left",
    )
    unmatched = col(join_key).isNull()
    remaining = remaining_bytes(
        docs.sparkSession, "text", spans_col, whole_words=True
    ).cast("string")
    min_words_regex = rf"\A(\s*+\S++){{{min_words}}}"
    # Exploding an array of zero or one texts drops emptied documents without evaluating the UDF twice.
    texts = array(when(unmatched, col("text")).otherwise(remaining))
    result = joined.withColumn(
        "text",
        explode(F.filter(texts, lambda text: unmatched | text.rlike(min_words_regex))),
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        result = result.withColumn(
            "n_chars", when(unmatched, col("n_chars")).otherwise(length)
        )
    return result.drop(join_key, spans_col)


def _remove_spans(column: pa.Array, spans: pa.Array, whole_words: bool) -> Columns:
    texts = as_bytes(column)
    for row, row_spans in enumerate(spans.to_pylist()):
        if row_spans:
            text = texts[row]
            keep_ranges = zip(
                [0, *(span["end"] for span in row_spans)],
                [*(span["start"] for span in row_spans), len(text)],
            )
            texts[row] = b"".join(
                _trim_partial_words(text, keep_ranges)
                if whole_words
                else (text[start:end] for start, end in keep_ranges)
            )
    return {"remaining": texts}


def _trim_partial_words(
    text: bytes, keep_ranges: Iterable[tuple[int, int]]
) -> Iterator[bytes]:
    """Yield each range without partial words at its ends, adding a space where two words would otherwise merge."""

    def splits_word(pos: int) -> bool:
        return (
            0 < pos < len(text)
            and text[pos - 1] not in _WHITESPACE_BYTES
            and text[pos] not in _WHITESPACE_BYTES
        )

    ended_in_word = False
    for start, end in keep_ranges:
        while start < end and splits_word(start):
            start += 1
        while start < end and splits_word(end):
            end -= 1
        if start < end:
            yield b" " * (
                ended_in_word and text[start] not in _WHITESPACE_BYTES
            ) + text[start:end]
            ended_in_word = text[end - 1] not in _WHITESPACE_BYTES
