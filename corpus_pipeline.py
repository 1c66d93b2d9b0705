"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All stages except
the last preserve their input columns, including extra ones. The first stage drops null, empty and very short
texts. Later stages drop rows with a null id and deduplicate by id, keeping the row whose text sorts last.
Every stage accepts an empty table. Very long texts are loaded in full, and a task can need up to 60 times the
text size in memory.
"""

import argparse
import hashlib
import logging
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm.decontamination import drop_contaminated
from tillwise.llm.exact_repeats import PASSAGE_BYTES, cut_repeats
from tillwise.llm.jobs import SEQUENCE_TOKENS, default_tokenizer, read_table
from tillwise.llm.near_duplicates import drop_near_duplicates
from tillwise.llm.packing import assemble_sequences, pack_pieces
from tillwise.llm.repetition import RepetitionRules, drop_repetitive
from tillwise.llm.tokens import tokenize_into_pieces
from tillwise.session import build_session
from tillwise.sources.scratch import materialize, release
from tillwise.sources.tables import Tables
from tillwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or contain too many symbols."""
    return drop_repetitive(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages at word boundaries and drop documents that become too short."""
    return cut_repeats(docs, PASSAGE_BYTES, RepetitionRules().min_words)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, assigned sequence and offset in that sequence."""
    return pack_pieces(
        tokenize_into_pieces(docs, default_tokenizer(), SEQUENCE_TOKENS),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, previous_docs = materialize(stage(spark, docs, sf_dir)), docs
        release(previous_docs)
    return docs


def publish(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Like :func:`run`, but save each output to ``stages`` under ``out_dir`` and write the assembled ``sequences``.

    A stage's output is reused while its input files are unchanged, so an interrupted run resumes after the last
    completed stage, and a new benchmark or tokenizer does not rerun deduplication. A missing input fails the
    run before the first stage. Use a new output directory after changing the stage code.
    """
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    # Input fingerprints, keyed by the first stage that reads each input.
    input_fingerprints = {
        "quality_rules": tables.fingerprint(["documents"]),
        "decontamination": tables.fingerprint(["benchmark"]),
        "packing": hashlib.sha256(Path(default_tokenizer()).read_bytes()).hexdigest(),
    }
    docs = read_table(spark, data_dir, "documents")
    cache_key = ""
    for name, stage in STAGES:
        if name in input_fingerprints:
            cache_key += f"/{input_fingerprints[name]}"
        stage_table = warehouse.table(f"stages/{name}")
        if not stage_table.has(cache_key):
            stage_table.replace(stage(spark, docs, data_dir), cache_key)
        docs = stage_table.read()
        log.info("%d rows after %s", docs.count(), name)
    sequences_table = warehouse.table("sequences")
    if not sequences_table.has(cache_key):
        sequences_table.replace(assemble_sequences(docs), cache_key)
    return sequences_table.read()


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with the tables documents and benchmark"
    )
    parser.add_argument(
        "--out",
        required=True,
        help="folder for the sequences and stages; name it again to resume",
    )
    arguments = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    publish(build_session(), arguments.data, arguments.out)
