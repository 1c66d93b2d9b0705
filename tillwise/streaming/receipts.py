"""Per-file ingestion statistics (receipts) and their reconciliation against the sender's manifest.

Ingestion raises no error when a file is truncated at a record boundary, missing or sent twice. Receipts detect these
cases. They are built from the landed and quarantine tables, so the source files need not still be in the inbox.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillwise.functions.columns import sort_key
from tillwise.functions.exact import MONEY, zero_if_null, total
from tillwise.operators.joins import union_all
from tillwise.sources.csv_files import read_strict_csv
from tillwise.sources.landed import (
    FILE,
    FILE_TIME,
    CORRUPT_RECORD,
    read_landed,
    read_quarantine,
)
from tillwise.sources.records import TEXT_COLUMNS
from tillwise.sources.schemas import RAW_TABLES, RECORD_KEYS, get_schema

COMPLETE = "complete"
_MANIFEST_SCHEMA = (
    "source STRING, file STRING, records BIGINT, amount_total DECIMAL(28,2)"
)
_FILE_KEYS = ["source", FILE]
_MAX_REPORTED_ERRORS = 20


class IncompleteDeliveryError(RuntimeError):
    """Raised when the landed files do not match the manifest."""


def build_file_receipts(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Return one row per ``source`` and ``file`` with at least one record in ``landed_dir``.

    ``records`` counts all records and ``quarantined`` the rejected ones. ``amount_total`` sums the valid records,
    including duplicates. Each record is also counted in exactly one of ``copies`` (an extra duplicate within its
    file), ``resent`` (identical to a record in an earlier file), ``changed`` (same key as in an earlier file, but
    different values) or ``new``. Files are ordered by modification time, then by name.

    Only keys and digests are shuffled, and duplicates are pre-aggregated, so each key has at most one row per
    record version per file.
    """
    keys = ["source", "order_id", "seq"]
    arrival_order = sort_key(FILE_TIME, FILE)
    versions = (
        union_all(
            df
            for table in RAW_TABLES
            for df in _compute_record_digests(spark, landed_dir, table)
        )
        .groupBy(*keys, "digest", FILE, FILE_TIME)
        .agg(
            count("*").alias("records"),
            count("reason").alias("quarantined"),
            total("amount").alias("amount"),
        )
    )
    # Records with null keys are unrelated, so salt them by digest rather than put them all in one window partition.
    null_key_salt = when(col("order_id").isNull() | col("seq").isNull(), col("digest"))

    def exists_in_earlier_file(*extra_keys: str) -> Column:
        return (
            F.min(arrival_order).over(Window.partitionBy(*keys, "keyless", *extra_keys))
            < arrival_order
        )

    change_type = (
        when(exists_in_earlier_file("digest"), "resent")
        .when(col("is_known"), "changed")
        .otherwise("new")
    )
    return (
        versions.withColumn("keyless", null_key_salt)
        .withColumn("is_known", exists_in_earlier_file())
        .withColumn("kind", change_type)
        .groupBy(*_FILE_KEYS)
        .agg(
            F.sum("records").alias("records"),
            F.sum("quarantined").alias("quarantined"),
            total("amount").alias("amount_total"),
            *(
                count_if(col("kind") == name).alias(name)
                for name in ("new", "changed", "resent")
            ),
            (F.sum("records") - count("*")).alias("copies"),
        )
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the sender's CSV manifest: ``source``, ``file``, ``records`` and, where known, ``amount_total``."""
    return read_strict_csv(spark, path, StructType.fromDDL(_MANIFEST_SCHEMA))


def reconcile(receipts: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return each landed or expected file with its receipt, its manifest totals and a ``status``.

    The status is the first that applies of 'unannounced' (not in the manifest), 'contradictory' (conflicting manifest
    entries), 'missing', 'records_differ', 'amount_differs' and 'complete'. Totals omitted from the manifest are not
    checked. Empty files produce no receipt, so a file listed with zero records is not required to arrive.
    """
    expected = manifest.groupBy(*_FILE_KEYS).agg(
        F.max("records").alias("announced_records"),
        F.max("amount_total").alias("announced_total"),
        count_distinct(struct("records", "amount_total")).alias("announcements"),
    )
    status = (
        when(col("announcements").isNull(), "unannounced")
        .when(col("announcements") > 1, "contradictory")
        .when(
            col("records").isNull() & ~col("announced_records").eqNullSafe(0), "missing"
        )
        .when(col("records") != col("announced_records"), "records_differ")
        .when(zero_if_null("amount_total") != col("announced_total"), "amount_differs")
        .otherwise(COMPLETE)
    )
    return (
        receipts.join(expected, _FILE_KEYS, "full")
        .withColumn("status", status)
        .drop("announcements")
    )


def require_complete(reconciled: DataFrame) -> None:
    """Raise :class:`IncompleteDeliveryError` unless every file in the manifest is complete.

    The error message lists up to ``_MAX_REPORTED_ERRORS`` files.
    """
    failed_files = reconciled.filter(
        ~col("status").isin(COMPLETE, "unannounced")
    ).orderBy(*_FILE_KEYS)
    if failures := failed_files.take(_MAX_REPORTED_ERRORS):
        raise IncompleteDeliveryError(
            "\n".join(f"{row.source}/{row.file}: {row.status}" for row in failures)
        )


def _compute_record_digests(
    spark: SparkSession, landed_dir: str, table: str
) -> tuple[DataFrame, DataFrame]:
    """Return the file metadata, key and row hash of a raw table's landed and quarantined records."""
    columns, (text_col, _) = get_schema(table).names, TEXT_COLUMNS[table]
    valid = read_landed(spark, landed_dir, table)
    rejected = read_quarantine(spark, landed_dir, table)
    common_cols = (
        lit(table).alias("source"),
        FILE,
        FILE_TIME,
        "order_id",
        col(RECORD_KEYS[table][1]).alias("seq"),
    )
    amount = (
        col(text_col)
        if valid.schema[text_col].dataType == MONEY
        else lit(None).cast(MONEY)
    )
    return (
        valid.select(*common_cols, _digest(*columns), amount.alias("amount")),
        rejected.select(*common_cols, _digest(*columns, CORRUPT_RECORD), "reason"),
    )


def _digest(*columns: str) -> Column:
    # Spark's hash skips nulls, so include null flags to distinguish (x, null) from (null, x).
    return xxhash64(
        *(expr for name in columns for expr in (isnull(name), col(name)))
    ).alias("digest")
