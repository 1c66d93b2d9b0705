"""Jobs that run the operators with default parameters on a directory of ``<name>.parquet`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, sha2, size

from tillwise.llm.chat import format_conversations, summarize_chatml
from tillwise.llm.decontamination import find_contamination
from tillwise.llm.exact_repeats import PASSAGE_BYTES, remove_repeats
from tillwise.llm.fuzzy_passages import find_passages
from tillwise.llm.language import fit_language_model, identify_languages
from tillwise.llm.minhash import CirculantMinHash
from tillwise.llm.near_duplicates import near_duplicate_groups
from tillwise.llm.packing import pack_pieces
from tillwise.llm.quality import score_quality
from tillwise.llm.repetition import repetition_report
from tillwise.llm.token_alignment import align_tokenizers, index_pairs
from tillwise.llm.token_counts import count_tokens
from tillwise.llm.token_translation import vocabulary_translation
from tillwise.llm.tokens import tokenize_into_pieces
from tillwise.llm.vector_codes import (
    codebook_table,
    compress_vectors,
    encode_vectors,
    read_codebooks,
    with_label_errors,
)
from tillwise.llm.warc import read_archive, write_archive
from tillwise.sources.outputs import Output
from tillwise.sources.scratch import new_scratch_path

SEQUENCE_TOKENS = 2048
QUALITY_THRESHOLD = 0.3
TOKEN_LIMIT = 1024
# Default vocabularies: word-level, byte-level and SentencePiece BPE.
WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items in documents, allowing up to 10% of the characters to differ."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, using documents labelled good as positives. One fifth are held out from training."""
    held_out = _assign_fold(5) == 0
    positive_labels = read_table(spark, data_dir, "labels").filter(col("quality") == 1)
    scores = score_quality(
        read_table(spark, data_dir, "documents"), positive_labels, learn_from=~held_out
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "prior",
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML, with each turn's span and whether it counts toward the loss."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as ChatML and compute digests from the rendered output and its loss mask."""
    return summarize_chatml(format_conversations(turns))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled documents and predict each document's language. One third are held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    languages = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return languages.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that are exact or near duplicates of text in an earlier document."""
    return find_passages(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 85% similarity threshold on three-word shingles."""
    similarity = CirculantMinHash(shingle_words=3, threshold=0.85)
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), similarity)


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages as WARC files to ``out_dir`` (default: scratch space) and return the record metadata."""
    archive_dir = out_dir or new_scratch_path(spark)
    write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archive(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings, and hash the remaining bytes.

    A passage of 50 short words is under 400 bytes, so ``n_repeated`` uses a 256-byte threshold to detect those too.
    """
    return remove_repeats(
        read_table(spark, data_dir, "documents"), shorter=PASSAGE_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("remaining")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("remaining", 256).alias("kept_sha256"),
        "n_repeated",
        (col("n_repeated") > 0).alias("has_repeated_passage"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, tokenizer_file or default_tokenizer(), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's repetition metrics and whether it passes the repetition filters."""
    return repetition_report(read_table(spark, data_dir, "documents"))


def tokenizer_alignment(
    spark: SparkSession,
    data_dir: str,
    file_a: str | None = None,
    file_b: str | None = None,
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report how common its token pairs are."""
    tokenizer_files = file_a or default_tokenizer(
        BYTE_BPE
    ), file_b or default_tokenizer(PIECE_BPE)
    return align_tokenizers(read_table(spark, data_dir, "documents"), *tokenizer_files)


def token_translations(
    spark: SparkSession,
    data_dir: str,
    file_a: str | None = None,
    file_b: str | None = None,
) -> DataFrame:
    """Build a weighted token mapping between two vocabularies from their alignments across the corpus."""
    tokenizer_files = file_a or default_tokenizer(
        BYTE_BPE
    ), file_b or default_tokenizer(PIECE_BPE)
    return vocabulary_translation(
        index_pairs(read_table(spark, data_dir, "documents"), *tokenizer_files),
        *tokenizer_files,
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a 1,024-token context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_file or default_tokenizer(BYTE_BPE),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def vector_codes(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Quantize each embedding to eight codes and report the reconstruction error per embedding and per label.

    If ``model_dir`` is set, the first run with embeddings saves its codebooks there and later runs reuse them.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    codebook_output = model_dir and Output(spark, model_dir, "codebooks")
    if codebook_output and codebook_output.exists():
        compressed = encode_vectors(vectors, read_codebooks(codebook_output.read()))
    else:
        compressed = compress_vectors(vectors)
        if codebook_output and compressed.codebooks.size:
            codebook_output.replace(codebook_table(spark, compressed.codebooks))
    code = lower(F.hex("code")).alias("code")
    digest = lit(compressed.codebooks_sha256()).alias("codebooks_sha256")
    return with_label_errors(compressed.codes).select(
        "vec_id", code, "error", "label_error", digest
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer(name: str = WORD_BPE) -> str:
    """Return the path to a tokenizer file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass a tokenizer file, or set TOKENIZER_DIR to the folder with {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold by hashing only ``doc_id``, so assignments remain stable as the corpus grows."""
    return crc32(col("doc_id").cast("string")) % n_folds
