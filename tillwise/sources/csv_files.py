"""Strict CSV readers and verified CSV exports."""

import json
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    raise_error,
    try_sum,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DecimalType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tillwise.functions.columns import ColumnOrName
from tillwise.functions.parsing import parse_number
from tillwise.sources.files import Folder
from tillwise.sources.outputs import Output
from tillwise.sources.schemas import get_schema
from tillwise.sources.scratch import materialize

# CSV dialect: UTF-8 with a header, quotes escaped by doubling, and no whitespace trimming.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Fields may contain newlines, and the header must match the schema.
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}
# Multiline CSV files are not splittable, so cap the number of records per file.
WRITE_OPTIONS = {
    **_DIALECT,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": 2_000_000,
}
_CONTROL, _SUM_OF = "_control.json", "sum_of_"


class ExportError(RuntimeError):
    """Raised when the exported files do not match the control totals recorded at write time."""


class ControlTotals(NamedTuple):
    """Totals for reconciling a downstream import. Blank fields are null or empty, which CSV cannot distinguish."""

    rows: int
    blank_fields: int
    checksum: int
    sums: dict[str, Decimal | None]


class CsvExport(Output):
    """An output written as CSV files, each with a header. A single file is named after the export.

    Control totals are observed during the write to avoid recomputing the rows. The files are then read back and
    published only if their totals match. The totals are stored in ``_control.json``.
    """

    def control_totals(self) -> ControlTotals:
        stored = json.loads(self.parent.read_text(f"{self.name}/{_CONTROL}"))
        sums = {
            name: text and Decimal(text) for name, text in stored.pop("sums").items()
        }
        return ControlTotals(**stored, sums=sums)

    def verify(self) -> ControlTotals:
        """Re-read the published files, e.g. after a transfer, and raise if their control totals have changed."""
        return self._checked(self.path, self.schema(), self.control_totals())

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return reader.options(**READ_OPTIONS, lineSep="\n").csv(paths)

    def _save(self, rows: DataFrame, staging: Folder) -> None:
        observation = Observation()
        self._write(
            rows.observe(observation, *_build_control_aggregates(rows.schema)), staging
        )
        totals = self._checked(
            staging.path, rows.schema, _to_control_totals(observation.get)
        )
        staging.write_json(_CONTROL, totals._asdict())
        if len(file_names := staging.names("*.csv")) == 1:
            staging.publish(f"{self.name}.csv", file_names[0])

    def _checked(
        self, folder: str, schema: StructType, expected: ControlTotals
    ) -> ControlTotals:
        exported_df = self._load(self.spark.read.schema(schema), [f"{folder}/*.csv"])
        actual = _to_control_totals(
            exported_df.agg(*_build_control_aggregates(schema)).first().asDict()
        )
        if actual != expected:
            raise ExportError(
                f"{self.name} was written with {expected}, but the files in {folder} have {actual}"
            )
        return actual

    def _write(self, rows: DataFrame, staging: Folder) -> None:
        rows.write.options(**WRITE_OPTIONS, lineSep="\n").csv(staging.path)


def _build_control_aggregates(schema: StructType) -> list[Column]:
    def empty_to_null(field: StructField) -> Column:
        column = col(field.name)
        return (
            when(column != "", column)
            if isinstance(field.dataType, StringType)
            else column
        )

    columns = [empty_to_null(field) for field in schema]
    return [
        count("*").alias("rows"),
        F.sum(sum(column.isNull().cast("int") for column in columns)).alias(
            "blank_fields"
        ),
        F.sum(xxhash64(*columns).cast(DecimalType(20, 0))).alias("checksum"),
        *(
            try_sum(f.name).alias(_SUM_OF + f.name)
            for f in schema
            if isinstance(f.dataType, DecimalType)
        ),
    ]


def _to_control_totals(metrics: dict) -> ControlTotals:
    sums = {
        name.removeprefix(_SUM_OF): value
        for name, value in metrics.items()
        if name.startswith(_SUM_OF)
    }
    return ControlTotals(
        metrics["rows"],
        metrics["blank_fields"] or 0,
        int(metrics["checksum"] or 0),
        sums,
    )


def to_single_sorted_partition(
    summary_df: DataFrame, *sort_columns: ColumnOrName
) -> DataFrame:
    """Repartition a summary so it is written as one sorted file. Not for tables that grow with the input."""
    return summary_df.repartition(1).sortWithinPartitions(*sort_columns)


def read_strict_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files, failing the whole load on a header mismatch or an invalid number.

    Spark's CSV reader parses "1,5" as 15, rounds extra decimal places, and validates only the columns a
    query uses. To avoid this, numbers are read as strings and parsed, and the result is materialized.
    """
    numeric_fields = [
        field for field in schema if isinstance(field.dataType, NumericType)
    ]
    read_schema = StructType(
        [
            StructField(f.name, StringType()) if f in numeric_fields else f
            for f in schema
        ]
    )
    raw_df = spark.read.schema(read_schema).options(**READ_OPTIONS).csv(str(path))
    return materialize(
        raw_df.withColumns(
            {field.name: _parse_number_or_raise(field) for field in numeric_fields}
        )
    )


def read_channels(spark: SparkSession, path: str) -> DataFrame:
    """Read the marketing channel dimension from CSV with strict type validation."""
    return read_strict_csv(spark, path, get_schema("dim_marketing_channel"))


def read_translations(spark: SparkSession, path: str) -> DataFrame:
    """Read the category lookup from CSV, with or without a byte-order mark. Category names are not corrected."""
    return read_strict_csv(spark, path, get_schema("category_translation"))


def _parse_number_or_raise(field: StructField) -> Column:
    text = col(field.name)
    error_message = concat(
        lit(f"{field.name} is not a {field.dataType.simpleString()}: "), text
    )
    return when(
        text.isNotNull(),
        coalesce(parse_number(text, field.dataType), raise_error(error_message)),
    )
