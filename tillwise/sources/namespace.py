"""Register and read tables in a namespace of the session's catalog.

Any job that takes a folder also accepts ``catalog:<namespace>``. All tables are registered as external tables,
so dropping or replacing one never deletes data files.
"""

import hashlib
import uuid
from collections.abc import Iterable
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.files import Folder
from tillwise.sources.outputs import Output
from tillwise.sources.scratch import new_scratch_path

PREFIX = "catalog:"
_MANAGED_COMMENT_PREFIX = "Maintained by tillwise, definition "


class Namespace:
    """A namespace in the session's catalog. It persists across sessions if a metastore is configured."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self._quoted = ".".join(map(_quote_identifier, name.split(".")))

    def __str__(self) -> str:
        return f"{PREFIX}{self.name}"

    def __contains__(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    @classmethod
    def named_by(cls, spark: SparkSession, location: object) -> Self | None:
        """Return the namespace for a ``catalog:<namespace>`` location, or None for a folder path."""
        return (
            cls(spark, str(location).removeprefix(PREFIX))
            if str(location).startswith(PREFIX)
            else None
        )

    @classmethod
    def new(cls, spark: SparkSession) -> Self:
        """Create a uniquely named scratch namespace for a job that was not given one."""
        return cls(spark, f"tillwise_{uuid.uuid4().hex}").create(
            new_scratch_path(spark)
        )

    def create(self, folder: str | None = None) -> Self:
        """Create the namespace if it does not exist, in ``folder`` or by default in the Spark warehouse."""
        location_clause = (
            f"LOCATION {_quote_literal(Folder(self.spark, folder).uri)}"
            if folder
            else ""
        )
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self._quoted} {location_clause}"
        )
        return self

    @property
    def folder(self) -> str:
        """The folder where jobs store this namespace's tables. Its name cannot collide with a managed table's."""
        return f"{self.spark.catalog.getDatabase(self._quoted).locationUri}/tillwise-tables"

    def qualified(self, name: str) -> str:
        return f"{self._quoted}.{_quote_identifier(name)}"

    def open(self, name: str) -> DataFrame:
        """Refresh and read a table. Spark would otherwise reuse the file listing cached on the first read."""
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name))

    def paths(self, name: str) -> list[str]:
        return self.open(name).inputFiles()

    def is_own(self, name: str) -> bool:
        """Return whether the table is maintained by a tillwise job."""
        return self._comment(name).startswith(_MANAGED_COMMENT_PREFIX)

    def enter_files(self, name: str, path: str) -> None:
        """Register existing Parquet files as an external table, inferring the schema and partitions."""
        table = self.qualified(name)
        self.free(name)
        self.spark.catalog.createTable(table, Folder(self.spark, path).uri, "parquet")
        if any(column.isPartition for column in self.spark.catalog.listColumns(table)):
            self.spark.catalog.recoverPartitions(table)

    def enter(self, name: str, output: Output, layout: str = "") -> None:
        """Register an output as a table. If its definition is unchanged, refresh its files and partitions instead.

        Size statistics are recomputed from the file listing. Spark never broadcasts a partitioned table without them,
        and stale statistics from an earlier ``ANALYZE`` could make it broadcast a large one.
        """
        table = self.qualified(name)
        partition_by = output.about()["partition_by"]
        partition_clause = (
            f"PARTITIONED BY ({_quote_identifier(partition_by)})"
            if partition_by
            else ""
        )
        location = _quote_literal((output.parent / output.name).uri)
        definition = f"({output.schema().toDDL()}) USING parquet {partition_clause} {layout} LOCATION {location}"
        comment = (
            _MANAGED_COMMENT_PREFIX
            + hashlib.sha256(definition.encode()).hexdigest()[:16]
        )
        if self._comment(name) == comment:
            self.spark.catalog.refreshTable(table)
        else:
            self.free(name)
            self.spark.sql(
                f"CREATE TABLE {table} {definition} COMMENT {_quote_literal(comment)}"
            )
        if partition_by:
            self.spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")
        self.spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS NOSCAN")

    def free(self, name: str) -> None:
        """Free up a table name. External tables are dropped; managed tables and views are renamed to preserve them."""
        if name not in self:
            return
        table = self.qualified(name)
        table_type = self.spark.catalog.getTable(table).tableType
        if table_type == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {table}")
        else:
            backup_name = self.qualified(f"{name}_earlier_{uuid.uuid4().hex[:8]}")
            self.spark.sql(
                f"ALTER {'VIEW' if table_type == 'VIEW' else 'TABLE'} {table} RENAME TO {backup_name}"
            )

    def _comment(self, name: str) -> str:
        return (
            name in self
            and self.spark.catalog.getTable(self.qualified(name)).description
        ) or ""


class CatalogOutput(Output):
    """An output that is readable by path and also registered as ``table_name`` in a namespace."""

    def __init__(
        self,
        namespace: Namespace,
        table_name: str,
        parent: str,
        name: str,
        partition_by: str | None = None,
    ):
        super().__init__(namespace.spark, parent, name, partition_by)
        self.namespace = namespace
        self.table_name = table_name

    def has(self, label: str | None) -> bool:
        # The run that wrote the files may have stopped before registering them, or used a different catalog.
        if is_current := super().has(label):
            self._enter()
        return is_current

    def _commit(
        self,
        before: str | None,
        change: str,
        removed: list[str],
        written: Iterable[str],
    ) -> Self:
        super()._commit(before, change, removed, written)
        self._enter()
        return self

    def _enter(self) -> None:
        self.namespace.enter(self.table_name, self)


class BucketedOutput(CatalogOutput):
    """An output hash-bucketed by ``key``. Spark only sees the bucketing when reading through the catalog."""

    def __init__(
        self, namespace: Namespace, parent: str, name: str, key: str, buckets: int
    ):
        super().__init__(namespace, name, parent, name)
        self.key, self.buckets = key, buckets

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        return self.namespace.open(self.table_name)

    def _save(self, rows: DataFrame, staging: Folder) -> None:
        # One task per bucket yields one file per bucket. Input that is already bucketed is not shuffled again.
        writer = (
            rows.repartition(self.buckets, self.key)
            .write.bucketBy(self.buckets, self.key)
            .sortBy(self.key)
        )
        staging_table = f"{self.table_name}_draft_{uuid.uuid4().hex[:8]}"
        writer.saveAsTable(
            self.namespace.qualified(staging_table), "parquet", path=staging.uri
        )
        self.namespace.free(staging_table)

    def _no_rows(self) -> str:
        """Return the placeholder file name. Spark parses the bucket ID from its suffix."""
        return "no-rows_00000.parquet"

    def _enter(self) -> None:
        key = _quote_identifier(self.key)
        bucket_clause = (
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS"
        )
        self.namespace.enter(self.table_name, self, bucket_clause)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
