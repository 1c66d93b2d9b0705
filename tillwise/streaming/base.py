"""Shared infrastructure for streaming jobs: file sources, checkpoints and exactly-once batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwise.session import (
    get_missing_settings,
    get_local_settings,
    temporary_settings,
)
from tillwise.sources.outputs import Output
from tillwise.sources.schemas import get_schema
from tillwise.sources.warehouse import Warehouse

# State never expires, so store it on disk rather than on the heap. Explicit session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_inbox(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the declared schema of ``table``."""
    return (
        spark.readStream.schema(get_schema(table))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(str(folder))
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives."""
    return (
        flag_first_occurrences(stream, stream.columns, _is_new=lit(True))
        .filter("_is_new")
        .drop("_is_new")
    )


def flag_first_occurrences(
    stream: DataFrame, keys: Sequence[str], **conditions: Column
) -> DataFrame:
    """Return each batch's keys with a flag per condition, true in the first batch where a row for that key meets it.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas partial aggregation combines them
    before the shuffle. A match is new if and only if all its occurrences have the current batch timestamp.
    """
    now = current_timestamp()
    match_times = {
        name: when(condition, col("_batch_time"))
        for name, condition in conditions.items()
    }
    agg_exprs = [
        when(F.min(ts) == F.max(ts), F.min(ts)).alias(name)
        for name, ts in match_times.items()
    ]
    occurrences = stream.withColumn("_batch_time", now).groupBy(*keys).agg(*agg_exprs)
    return occurrences.withColumns(
        {name: col(name).eqNullSafe(now) for name in conditions}
    )


class StreamJob(ABC):
    """Base class for a streaming query and the tables it maintains under ``<warehouse>/streams/<name>``.

    Spark can replay the last batch after a restart. Non-idempotent writes are tagged with their batch id, so a
    table that has already committed the batch skips it.
    """

    name: str
    # Names of the streaming input tables, and of the static tables passed to the constructor after the warehouse.
    streamed: tuple[str, ...]
    static: tuple[str, ...] = ()
    # Whether the streaming transformations may use Spark's state store.
    keeps_state = True

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self.folder = f"{warehouse.folder}/streams/{self.name}"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the source streams into the rows passed to :meth:`apply`."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        ``every`` is the trigger interval. Without it, the query processes all available input and stops.
        """
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._take_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        # Each shuffle partition opens and commits a state store, so extra partitions only add overhead in local mode.
        settings = get_missing_settings(
            self.spark, _STATE_SETTINGS
        ) | get_local_settings(self.spark)
        with temporary_settings(self.spark, settings):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input and return the :meth:`result`."""
        self.start(*streams).awaitTermination()
        return self.result()

    def table(
        self, name: str, schema_ddl: str, partition_by: str | None = None
    ) -> Output:
        """Return one of the job's tables, initializing it as empty with the given schema if it does not exist."""
        return self._warehouse.table(
            f"streams/{self.name}/{name}", partition_by
        ).declare(StructType.fromDDL(schema_ddl))

    def _take_batch(self, batch: DataFrame, batch_id: int) -> None:
        if not self.keeps_state:
            self.apply(batch, batch_id)
            return
        # Materialize the whole batch so Spark commits its state, even if the tables then skip the batch.
        batch.persist().count()
        try:
            self.apply(batch, batch_id)
        finally:
            batch.unpersist()
