"""Tables and exports stored as plain folders at fixed paths. Any tool reading the path sees only the current rows.

Each change is written to a staging folder next to the target. Renaming it to ``_<name>.next`` commits the change, and
further renames move it into place. The target path is absent during those renames, so it never mixes old and new data.
If a run is interrupted partway, the next one to open the table completes them. Each table supports a single writer.

Data written by a previous run is never deleted. Once replaced, it is archived under ``_earlier`` in the parent folder.
"""

import io
import json
import logging
import time
import uuid
from collections.abc import Callable, Iterable
from typing import Self
from urllib.parse import unquote

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.session import get_shuffle_partitions, temporary_settings
from tillwise.sources.files import Folder

log = logging.getLogger(__name__)

# If a committed change makes no progress for this long, its writer is assumed to have stopped.
STALLED_SECONDS = 10
_POLLS_PER_WAIT = 40
# Readers skip names that begin with an underscore.
_EARLIER = "_earlier"
_ABOUT = "_about.json"
_ADDED = "_added"
_RETIRED = "_retired.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_EMPTY_FILE_NAME = "no-rows.parquet"
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_PARTITION_SIZE_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


class Output:
    """A Parquet table at ``parent/name``, optionally partitioned by a low-cardinality column such as a month.

    A change may carry a ``label`` identifying its source input or batch, so that a restarted job can skip it.
    """

    def __init__(
        self,
        spark: SparkSession,
        parent: str,
        name: str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.partition_by = partition_by
        self.parent = Folder(spark, parent)
        self.path = f"{self.parent.path}/{name}"
        self._next = f"_{name}.next"
        self._own_change, self._own_entries = None, set()

    def exists(self) -> bool:
        """Return whether the table has been published, waiting for any in-progress commit."""
        # Check twice: a commit may start between the pending-commit check and the table check.
        return self._is_in_place() or self._is_in_place()

    def about(self) -> dict:
        """Return the metadata: ``schema``, latest ``change`` ID and ``label``, and last full write (``origin``)."""
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been published in {self.path}")
        return json.loads(self.parent.read_text(f"{self.name}/{_ABOUT}"))

    def has(self, label: str | None) -> bool:
        """Return whether the latest change was committed with ``label``."""
        return label is not None and self.exists() and self.about()["label"] == label

    def schema(self) -> StructType:
        return StructType.fromJson(self.about()["schema"])

    def partitions(self) -> dict[str | None, str]:
        """Map each non-empty partition's value, as a string, to its folder name."""
        if not self.exists() or self._is_empty():
            return {}
        return {
            _parse_partition_value(folder): folder
            for folder in self.parent.names(f"{self.name}/*=*")
        }

    def partitions_of(self, rows: DataFrame) -> list:
        """Return the distinct values of the partition column in ``rows``."""
        return [row[0] for row in rows.select(self.partition_by).distinct().collect()]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the table or only the given partitions. The DataFrame is valid until that data next changes."""
        schema = self.schema()
        paths = (
            [self.path]
            if partitions is None
            else [f"{self.path}/{name}" for name in self._folders(partitions)]
        )
        if not paths:
            return self.spark.range(0).select(
                *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        # Cap listing parallelism; by default Spark starts one task per folder.
        with temporary_settings(
            self.spark,
            {_LISTING_PARALLELISM_CONF: str(get_shuffle_partitions(self.spark))},
        ):
            return self._load(
                self.spark.read.schema(schema).option("basePath", self.path), paths
            ).select(*schema.names)

    def create_if_missing(self, rows: DataFrame) -> Self:
        """Create the table from ``rows`` if it does not exist."""
        return self if self.exists() else self.replace(rows)

    def declare(self, schema: StructType) -> Self:
        """Create an empty table with ``schema`` if it does not exist."""
        return (
            self
            if self.exists()
            else self._replace(
                lambda dest: self._save_no_rows(schema, dest), schema, None
            )
        )

    def replace(self, rows: DataFrame, label: str | None = None) -> Self:
        """Overwrite the table with ``rows``, which may be derived from it. Raise if the path holds something else."""
        return self._replace(lambda dest: self._save(rows, dest), rows.schema, label)

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable, label: str | None = None
    ) -> Self:
        """Remove ``partitions`` and insert ``rows``, leaving all other files untouched."""
        return self._exchange(
            self._folders(partitions),
            lambda dest: self._save(rows.to(self.schema()), dest),
            label,
        )

    def append(self, rows: DataFrame, label: str | None = None) -> Self:
        """Append ``rows`` as new files, unless the latest change has the same label."""
        return self if self.has(label) else self.replace_partitions(rows, [], label)

    def _is_in_place(self) -> bool:
        listing, stalled_polls = None, 0
        while self.parent.has(self._next):
            listing, previous = [
                self.parent.names(f"{self._next}/{glob}")
                for glob in ("*", f"{_ADDED}/*")
            ], listing
            stalled_polls = stalled_polls + 1 if listing == previous else 0
            if stalled_polls < _POLLS_PER_WAIT:
                time.sleep(STALLED_SECONDS / _POLLS_PER_WAIT)
            else:
                log.warning(
                    "Finishing a change to %s that a stopped run had committed",
                    self.path,
                )
                self._finish()
        return self.parent.has(f"{self.name}/{_ABOUT}")

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return reader.parquet(*paths)

    def _save(self, rows: DataFrame, staging: Folder) -> None:
        if self.partition_by is None:
            rows.write.parquet(staging.path)
            return
        # Rebalancing writes one file per small partition and splits large ones across tasks. Opening
        # files is slow, so also avoid coalescing many small partitions into a single task.
        with temporary_settings(rows.sparkSession, {_MIN_PARTITION_SIZE_CONF: "4k"}):
            rows.hint("rebalance", self.partition_by).write.partitionBy(
                self.partition_by
            ).parquet(staging.path)

    def _save_no_rows(self, schema: StructType, staging: Folder) -> None:
        """Write a placeholder Parquet file so that other readers can infer the schema of an empty table."""
        buffer = io.BytesIO()
        file_schema = StructType(
            [field for field in schema if field.name != self.partition_by]
        )
        pq.write_table(to_arrow_schema(file_schema).empty_table(), buffer)
        staging.write_bytes(self._no_rows(), buffer.getvalue())

    def _no_rows(self) -> str:
        return (
            f"{self.partition_by}={_NULL_PARTITION}/{_EMPTY_FILE_NAME}"
            if self.partition_by
            else _EMPTY_FILE_NAME
        )

    def _is_empty(self) -> bool:
        return self.parent.has(f"{self.name}/{self._no_rows()}")

    def _folders(self, partitions: Iterable) -> list[str]:
        requested = {None if value is None else str(value) for value in partitions}
        return (
            [
                folder
                for value, folder in self.partitions().items()
                if value in requested
            ]
            if requested
            else []
        )

    def _replace(
        self, save: Callable[[Folder], None], schema: StructType, label: str | None
    ) -> Self:
        previous_change = self._last_change()
        change = uuid.uuid4().hex
        if self.parent.has(self.name) and not self.exists():
            raise FileExistsError(
                f"{self.path} holds something else than an earlier output"
            )
        staging = self.parent / f"_{self.name}-{change}"
        save(staging)
        if not _exclude_hidden(staging.names("*")):
            self._save_no_rows(schema, staging)
        metadata = {
            "schema": schema.toNullable().jsonValue(),
            "partition_by": self.partition_by,
            "origin": change,
        }
        staging.write_json(_ABOUT, metadata | {"change": change, "label": label})
        return self._commit(
            previous_change,
            change,
            self.parent.names(f"{self.name}/*"),
            staging.names("*"),
        )

    def _exchange(
        self, removed: list[str], save: Callable[[Folder], None], label: str | None
    ) -> Self:
        """Replace the files or folders listed in ``removed`` with those written by ``save``."""
        metadata = self.about()
        change = uuid.uuid4().hex
        entries = self.parent.names(f"{self.name}/*")
        removed = [*(_exclude_hidden(entries) if self._is_empty() else removed), _ABOUT]
        staging = self.parent / f"_{self.name}-{change}"
        retained = set(entries) - set(removed)
        added_folder = staging / _ADDED
        save(added_folder)
        if not _exclude_hidden([*retained, *added_folder.names("*")]):
            self._save_no_rows(self.schema(), added_folder)
        added_folder.write_json(_ABOUT, metadata | {"change": change, "label": label})
        staging.write_json(_RETIRED, removed)
        return self._commit(
            metadata["change"], change, removed, set(added_folder.names("*")) - retained
        )

    def _last_change(self) -> str | None:
        return self.about().get("change") if self.exists() else None

    def _commit(
        self,
        before: str | None,
        change: str,
        removed: list[str],
        written: Iterable[str],
    ) -> Self:
        if self._last_change() != before:
            raise FileExistsError(f"{self.path} was written by another run")
        self.parent.publish(self._next, f"_{self.name}-{change}")
        archive_folder = self._finish()
        log.info("Published %s", self.path)

        # Delete replaced entries that this instance wrote itself, or a streaming job would fill the disk.
        own_entries = self._own_entries if before == self._own_change else set()
        if archive_folder:
            for entry in (
                [""]
                if own_entries.issuperset(removed)
                else own_entries.intersection(removed)
            ):
                self.parent.remove(f"{archive_folder}/{entry}")
        self._own_change, self._own_entries = change, own_entries.difference(
            removed
        ).union(written)
        return self

    def _finish(self) -> str | None:
        """Apply a committed change and return the archive folder holding the replaced data, if any."""
        parent = self.parent
        archive_folder = f"{_EARLIER}/{self.name}-{uuid.uuid4().hex}"
        if not parent.has(f"{self._next}/{_RETIRED}"):
            if table_existed := parent.has(self.name):
                (parent / _EARLIER).make()
                parent.publish(archive_folder, self.name)
            parent.publish(self.name, self._next)
            return archive_folder if table_existed else None

        hidden_folder = f"_{self.name}.changing"
        if not parent.has(hidden_folder):
            parent.publish(hidden_folder, self.name)
        removed = json.loads(parent.read_text(f"{self._next}/{_RETIRED}"))
        for entry in set(removed) - set(parent.names(f"{self._next}/*")):
            parent.publish(f"{self._next}/{entry}", f"{hidden_folder}/{entry}")
        parent.publish_all(hidden_folder, f"{self._next}/{_ADDED}")
        parent.publish(self.name, hidden_folder)
        (parent / _EARLIER).make()
        parent.publish(archive_folder, self._next)
        return archive_folder


def _exclude_hidden(names: Iterable[str]) -> list[str]:
    return [name for name in names if not name.startswith(("_", "."))]


def _parse_partition_value(folder: str) -> str | None:
    value = unquote(folder.partition("=")[2])
    return None if value == _NULL_PARTITION else value
