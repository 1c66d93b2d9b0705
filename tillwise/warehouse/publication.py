"""Publish the current star schema as unpartitioned Parquet folders for external tools."""

import hashlib
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tillwise.functions.exact import MONEY_TOTAL, total
from tillwise.operators.joins import union_all
from tillwise.session import run_concurrently
from tillwise.sources.files import Folder
from tillwise.sources.outputs import Output
from tillwise.sources.schemas import AMOUNT_COLUMNS, STAR_TABLES, get_schema
from tillwise.sources.tables import Tables
from tillwise.sources.warehouse import Warehouse
from tillwise.warehouse.ledger import get_or_create_star_table

MERGED_TABLES = ("fact_orders", "fact_order_items", "dim_users", "dim_date")


class FlattenedTable(Output):
    """A copy of a partitioned table in a single folder, without the partition column.

    Each file name is prefixed with a digest of its source partition, so syncing needs no separate state
    and copies only the partitions that have changed.
    """

    def follow(self, source: Output, columns: Sequence[str]) -> Self:
        partition_dirs = source.partitions()
        digests = {
            value: _digest(source.parent / source.name, folder)
            for value, folder in partition_dirs.items()
        }
        files = self.parent.names(f"{self.name}/*.parquet") if self.exists() else []
        source_digests = set(digests.values())
        published_digests = {file.partition("-")[0] for file in files}
        missing_partitions = [
            value
            for value, digest in digests.items()
            if digest not in published_digests
        ]
        df = source.read(missing_partitions).select(*columns, source.partition_by)

        def copy_partitions(staging_dir: Folder) -> None:
            df.write.partitionBy(source.partition_by).parquet(staging_dir.path)
            for value in missing_partitions:
                for file in staging_dir.names(f"{partition_dirs[value]}/*.parquet"):
                    staging_dir.publish(
                        f"{digests[value]}-{file}", f"{partition_dirs[value]}/{file}"
                    )
                staging_dir.remove(partition_dirs[value])

        if not self.exists():
            return self._replace(copy_partitions, df.select(*columns).schema, None)
        stale_files = [
            file for file in files if file.partition("-")[0] not in source_digests
        ]
        return (
            self._exchange(stale_files, copy_partitions, None)
            if missing_partitions or stale_files
            else self
        )


def publish_star(warehouse: Warehouse, history: Tables, folder: str) -> None:
    """Sync all eight tables to ``<folder>/<table>``. Tables that deliveries never modify come from ``history``."""
    spark = warehouse.spark

    def publish_table(name: str) -> None:
        target = FlattenedTable(spark, folder, name)
        source = history
        if name in MERGED_TABLES:
            table = get_or_create_star_table(warehouse, name, history)
            source = Tables(spark, warehouse.folder)
            if table.partition_by:
                target.follow(table, get_schema(name).names)
                return
        if not target.has(label := source.fingerprint([name])):
            target.replace(source[name], label)

    run_concurrently(spark, publish_table, STAR_TABLES)


def compute_published_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each table's row count, null count and amount total, reading by path as an external tool would."""

    def compute_table_totals(name: str) -> DataFrame:
        df = spark.read.parquet(f"{folder}/{name}")
        amount_total = (
            total(AMOUNT_COLUMNS[name])
            if name in AMOUNT_COLUMNS
            else lit(None).cast(MONEY_TOTAL)
        )
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            sum(count_if(col(column).isNull()) for column in df.columns).alias(
                "null_fields"
            ),
            amount_total.alias("amount_total"),
        )

    return union_all(map(compute_table_totals, STAR_TABLES))


def _digest(table_dir: Folder, partition: str) -> str:
    """Hash a partition's name and file names. Spark never reuses a file name, so they identify its contents."""
    return hashlib.sha256(
        "/".join([partition, *table_dir.names(f"{partition}/*")]).encode()
    ).hexdigest()[:16]
