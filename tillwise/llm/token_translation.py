"""Query the token pair index to map between two vocabularies and to find the documents containing given pairs."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillwise.llm import bitmaps
from tillwise.llm.arrays import segment_ids, concat_ranges
from tillwise.llm.tasks import Columns, map_batches
from tillwise.llm.token_alignment import PairIndex, pair_counts
from tillwise.session import create_small_dataframe

_POSTING_BATCH_SIZE = 64


def vocabulary_translation(index: PairIndex, file_a: str, file_b: str) -> DataFrame:
    """Build a sparse matrix for mapping embeddings or token statistics between the two vocabularies.

    Each row is a pair from :func:`pair_counts` with its token strings ``token_a`` and ``token_b``. ``share_of_a`` is
    the pair's fraction of all links for its A ID, and likewise ``share_of_b``, so each sums to 1 per ID. IDs that never
    occur in the corpus are omitted. The tokenizer files must be the ones used to build the index. The number of pairs
    per ID is bounded by the size of the other vocabulary.
    """
    spark = index.table.sparkSession
    model = SentencePieceProcessor(model_file=str(file_b))
    vocab_a = (
        (token_id, token)
        for token, token_id in Tokenizer.from_file(str(file_a)).get_vocab().items()
    )
    vocab_b = enumerate(map(model.id_to_piece, range(model.get_piece_size())))
    shares = {
        f"share_of_{side}": col("links") / F.sum("links").over(Window.partitionBy(side))
        for side in "ab"
    }
    return (
        pair_counts(index.postings)
        .withColumns(shares)
        .join(_vocabulary(spark, "a", vocab_a), "a")
        .join(_vocabulary(spark, "b", vocab_b), "b")
        .select(
            "a", "b", "token_a", "token_b", "documents", "links", *shares, "is_best"
        )
    )


def find_documents_with_pairs(index: PairIndex, pairs: DataFrame) -> DataFrame:
    """For each (``a``, ``b``) ID pair in ``pairs``, return every ``doc_id`` containing it and its ``links`` count.

    No document text is read. Null, duplicate and unlinked pairs add no rows. Other columns of ``pairs`` are ignored.
    """

    def decode_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_POSTING_BATCH_SIZE)
        ):
            plane_counts = chunk["planes"].value_lengths().to_numpy()
            planes, slots = bitmaps.get_set_bits(chunk["planes"].flatten())
            postings = {
                name: chunk[name].take(segment_ids(plane_counts)[planes])
                for name in ("a", "b", "block")
            }
            yield postings | {
                "slot": slots,
                "links": np.int64(1) << concat_ranges(0, plane_counts)[planes],
            }

    matched_df = index.postings.join(
        pairs.select("a", "b").distinct(), ["a", "b"], "left_semi"
    )
    return (
        map_batches(
            matched_df,
            decode_postings,
            "a INT, b INT, block LONG, slot INT, links LONG",
        )
        .join(index.documents.select("block", "slot", "doc_id"), ["block", "slot"])
        .groupBy("a", "b", "doc_id")
        .agg(F.sum("links").alias("links"))
    )


def _vocabulary(
    spark: SparkSession, side: str, entries: Iterable[tuple[int, str]]
) -> DataFrame:
    return create_small_dataframe(spark, entries, f"{side} INT, token_{side} STRING")
