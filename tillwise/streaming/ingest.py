"""Ingestion of delivered CSV files into typed tables, using Spark's streaming file source and file sink.

The source tracks processed files and the sink tracks committed batches. Reruns over the same folder therefore ingest
only new files, and a restart does not duplicate records. A table and its quarantine are written by separate streams,
so either can lag behind the other until a run finishes.
"""

from functools import partial
from operator import call

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.exact import MONEY
from tillwise.operators.joins import union_all
from tillwise.session import run_concurrently
from tillwise.sources.csv_files import READ_OPTIONS
from tillwise.sources.landed import (
    BATCH,
    FILE,
    FILE_TIME,
    CORRUPT_RECORD,
    read_landed,
    read_quarantine,
)
from tillwise.sources.records import (
    ValidationResult,
    get_missing_value_reason,
    split_by_reason,
    get_parse_error_reason,
    parse_text_column,
)
from tillwise.sources.schemas import RAW_TABLES, RECORD_KEYS, get_schema
from tillwise.sources.warehouse import Warehouse

_BATCH_BYTES = 64 << 30
_COLUMN_ALIASES = {
    "revision": "seq",
    "payment_seq": "seq",
    "line_no": "seq",
    "payment_value": "amount",
    "price": "amount",
}


class LandCsv:
    """Ingests files from ``<inbox>/<table>`` into ``landed/<table>``, routing malformed rows to ``landed/quarantine``.

    Both outputs are partitioned by batch, so they are append-only and downstream loads can read them incrementally.
    """

    def __init__(self, warehouse: Warehouse, inbox: str, table: str):
        self.spark, self.table = warehouse.spark, table
        self._inbox = f"{inbox}/{table}"
        self._landed = f"{warehouse.folder}/landed"
        self._progress = f"{warehouse.folder}/streams/land_{table}"

    def start(
        self, quarantine: bool = False, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the stream of valid records, or of rejected records if ``quarantine`` is true.

        ``every`` is the trigger interval. Without it, the query processes all available files and stops.
        The query fails if a CSV header does not match the schema.
        """
        valid, rejected = self._checked_records()
        records, name = (
            (rejected, f"quarantine/{self.table}")
            if quarantine
            else (valid, self.table)
        )
        writer = (
            records.withColumn(BATCH, unix_millis(current_timestamp()))
            .writeStream.partitionBy(BATCH)
            .option("checkpointLocation", f"{self._progress}/{name}")
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.start(f"{self._landed}/{name}", "parquet")

    def catch_up(self, quarantine: bool = False) -> None:
        query = self.start(quarantine)
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            # Spark's message names the file, but only the root cause explains what is wrong with it.
            cause = query._jsq.exception().get()
            while cause.getCause() is not None:
                cause = cause.getCause()
            error.add_note(cause.toString())
            raise

    def quarantine(self) -> DataFrame:
        """Return the raw malformed records with their rejection ``reason`` and source ``file``."""
        return read_quarantine(self.spark, self._landed, self.table)

    def records(self) -> DataFrame:
        """Return all delivered records with parsed types, plus ``source`` and ``quarantined`` columns."""
        landed = read_landed(self.spark, self._landed, self.table).withColumn(
            "quarantined", lit(False)
        )
        rejected = parse_text_column(self.quarantine(), self.table).withColumn(
            "quarantined", lit(True)
        )
        return landed.unionByName(rejected.select(*landed.columns)).withColumn(
            "source", lit(self.table)
        )

    def _checked_records(self) -> ValidationResult:
        options = {
            **READ_OPTIONS,
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": CORRUPT_RECORD,
        }
        reader = self.spark.readStream.options(
            **options, maxBytesPerTrigger=_BATCH_BYTES
        )
        records = reader.csv(
            self._inbox, get_schema(self.table).add(CORRUPT_RECORD, "string")
        )
        corrupt_reason = when(col(CORRUPT_RECORD).isNotNull(), CORRUPT_RECORD)
        reason = coalesce(
            corrupt_reason,
            get_missing_value_reason(*RECORD_KEYS[self.table]),
            get_parse_error_reason(self.table),
        )
        metadata = {
            FILE: col("_metadata.file_name"),
            FILE_TIME: unix_millis("_metadata.file_modification_time"),
        }
        valid, rejected = split_by_reason(records.withColumns(metadata), reason)
        return ValidationResult(
            parse_text_column(valid, self.table).drop(CORRUPT_RECORD), rejected
        )


def ingest_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the CSV files in the raw_orders, raw_payments and raw_order_items folders of ``data_dir``.

    Returns one row per delivered record, including duplicates, with a ``quarantined`` flag. The
    ``<out_dir>/landed`` folder can then be passed to the warehouse jobs as a delivery.
    """
    warehouse = Warehouse(spark, out_dir)
    jobs = [LandCsv(warehouse, data_dir, table) for table in RAW_TABLES]
    run_concurrently(
        spark,
        call,
        [
            partial(job.catch_up, quarantine)
            for job in jobs
            for quarantine in (False, True)
        ],
    )
    return union_all(
        job.records().withColumnsRenamed(_COLUMN_ALIASES) for job in jobs
    ).select(
        "source",
        "order_id",
        "seq",
        "purchased_at",
        col("amount").cast(MONEY),
        "note",
        "quarantined",
    )


def start_ingest_streams(
    spark: SparkSession, data_dir: str, out_dir: str, every: str
) -> list[StreamingQuery]:
    """Start the streams of :func:`ingest_delivery` as long-running queries with trigger interval ``every``."""
    jobs = [LandCsv(Warehouse(spark, out_dir), data_dir, table) for table in RAW_TABLES]
    return [
        job.start(quarantine, every) for job in jobs for quarantine in (False, True)
    ]
