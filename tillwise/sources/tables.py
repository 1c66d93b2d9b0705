"""Read the input tables from a folder or a catalog namespace."""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, xxhash64, zeroifnull

from tillwise.sources.files import Folder
from tillwise.sources.landed import (
    BATCH,
    COMMIT_LOG,
    list_committed_batches,
    read_landed,
)
from tillwise.sources.namespace import Namespace
from tillwise.sources.outputs import Output
from tillwise.sources.records import to_raw_format
from tillwise.sources.schemas import RAW_TABLES, SchemaError, conform_to_schema


class Tables:
    """Reads tables by name, as in ``Tables(spark, place)["fact_orders"]``.

    ``place`` is either ``catalog:<namespace>`` or a folder containing a ``<name>.parquet`` file or folder per
    table. A table that a job has written to ``<name>`` in the same folder is newer and takes precedence.
    Each table is validated against its declared schema and projected to the declared columns.
    """

    def __init__(self, spark: SparkSession, place: str):
        self.spark = spark
        self.source = Namespace.named_by(spark, place) or _FolderCatalog(spark, place)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = conform_to_schema(self._open(name), name)
        return self._opened[name]

    def __contains__(self, name: str) -> bool:
        return name in self.source

    def require(
        self, names: Iterable[str], strict: bool = False, complete: bool = False
    ) -> None:
        """Validate the given tables, raising a single :class:`SchemaError` that lists all failures."""
        errors = []
        for name in names:
            try:
                self._opened[name] = conform_to_schema(
                    self._open(name), name, strict, complete
                )
            except SchemaError as error:
                errors.append(str(error))
        if errors:
            raise SchemaError("\n".join(errors))

    def divided(self, name: str, partition_column: str) -> DataFrame | None:
        """Read a table including ``partition_column``. Return None if no job wrote it with that column."""
        if not self.source.is_own(name):
            return None
        df = self._open(name)
        return (
            conform_to_schema(df, name, also=[partition_column])
            if partition_column in df.columns
            else None
        )

    def landed_batches(self, name: str) -> list[int] | None:
        """Return a raw table's committed batch IDs, or None if it was not landed in batches."""
        df = self.divided(name, BATCH)
        return None if df is None else list_committed_batches(df)

    def batches(self, name: str, ids: list[int] | None) -> DataFrame:
        """Read the given landed batches using partition pruning, or all rows if ``ids`` is None."""
        return (
            self[name]
            if ids is None
            else self.divided(name, BATCH).filter(col(BATCH).isin(ids)).drop(BATCH)
        )

    def fingerprint(self, names: Iterable[str]) -> str:
        """Return a hash that changes when a table file is added, removed or rewritten. Reads only file metadata."""
        paths = sorted({path for name in names for path in self.source.paths(name)})
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
        digest = bit_xor(xxhash64("path", "length", "modificationTime"))
        return files_df.agg(F.hex(zeroifnull(digest))).first()[0]

    def _open(self, name: str) -> DataFrame:
        try:
            return self.source.open(name)
        except AnalysisException as error:
            raise SchemaError(f"{name}: no readable table in {self.source}") from error


def register_tables(folder: str, names: Iterable[str], namespace: Namespace) -> None:
    """Register the named tables from ``folder`` in ``namespace`` without reading or copying any rows."""
    for name in names:
        output = Output(namespace.spark, folder, name)
        if output.exists():
            namespace.enter(name, output)
        else:
            namespace.enter_files(name, f"{folder}/{name}.parquet")


class _FolderCatalog:
    """The counterpart of :class:`Namespace` for path-based tables."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def __str__(self) -> str:
        return self._folder.uri

    def __contains__(self, name: str) -> bool:
        return self.is_own(name) or self._folder.has(f"{name}.parquet")

    def is_own(self, name: str) -> bool:
        return self._is_landed(name) or self._stored(name).exists()

    def open(self, name: str) -> DataFrame:
        if self._is_landed(name):
            return to_raw_format(
                read_landed(self._spark, self._folder.path, name), name
            )
        output = self._stored(name)
        return (
            output.read()
            if output.exists()
            else self._spark.read.parquet(f"{output.path}.parquet")
        )

    def paths(self, name: str) -> list[str]:
        return [f"{self._folder.path}/{name}{'' if self.is_own(name) else '.parquet'}"]

    def _is_landed(self, name: str) -> bool:
        return name in RAW_TABLES and self._folder.has(f"{name}/{COMMIT_LOG}")

    def _stored(self, name: str) -> Output:
        return Output(self._spark, self._folder.path, name)
