"""Recover quarantined records whose timestamp or amount has a nonstandard format.

Loads parse strictly, so ``12,50`` or a timestamp with a trailing space is quarantined and left out of reported totals.
Named regex rules normalize such values, and a record is recovered only if the strict parser then accepts it. Values
that would require guessing stay quarantined: invalid dates, a third decimal place, exponents and missing values.

The recovered records are written as a separate delivery. Once loaded, each supersedes its malformed original.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from tillwise.operators.joins import union_all
from tillwise.session import run_concurrently, create_small_dataframe
from tillwise.sources.landed import COMMIT_LOG
from tillwise.sources.records import (
    TEXT_COLUMNS,
    validate_records,
    get_parse_error_reason,
)
from tillwise.sources.schemas import RAW_TABLES, RECORD_KEYS, get_schema
from tillwise.sources.scratch import materialize, release
from tillwise.sources.tables import Tables
from tillwise.sources.warehouse import Warehouse
from tillwise.warehouse.ledger import quarantine


class RegexRule(NamedTuple):
    """A named regex replacement. ``$1`` refers to the first capture group."""

    name: str
    pattern: str
    replacement: str


_TRIM_WHITESPACE_RULE = RegexRule("padding", r"\A[ \t\r\n]+|[ \t\r\n]+\z", "")
_SLASHED_DATE_PATTERN = r"\A[ \t\r\n]*([0-9]{2})/([0-9]{2})/([0-9]{4})"
_MONTHS_PER_YEAR = 12

DATE_ORDER_RULES = {
    "day_first": RegexRule("day_first", _SLASHED_DATE_PATTERN, "$3-$2-$1"),
    "month_first": RegexRule("month_first", _SLASHED_DATE_PATTERN, "$3-$1-$2"),
}
AMOUNT_RULES = (
    _TRIM_WHITESPACE_RULE,
    # Strip only the generic currency sign. Any other symbol may mean the amount needs currency conversion.
    RegexRule("currency_sign", r"\A(-?)¤", "$1"),
    RegexRule("decimal_comma", r"\A(-?[0-9]+),([0-9]{1,2})\z", "$1.$2"),
    # Require at least two extra zeros, since the dot in 1.250 may be a thousands separator.
    RegexRule("surplus_zeros", r"(\.[0-9]{2})00+\z", "$1"),
)


def get_timestamp_rules(date_order: str | None) -> tuple[RegexRule, ...]:
    """Return the timestamp rules. Date-only values become midnight; slash-separated dates require ``date_order``."""
    return (
        _TRIM_WHITESPACE_RULE,
        *([DATE_ORDER_RULES[date_order]] if date_order else []),
        RegexRule("iso_separator", r"\A([0-9-]{10})T", "$1 "),
        RegexRule("no_seconds", r"\A([0-9-]{10} [0-9]{2}:[0-9]{2})\z", "$1:00"),
        RegexRule("no_time", r"\A([0-9-]{10})\z", "$1 00:00:00"),
    )


def infer_date_order(orders: DataFrame) -> str | None:
    """Infer the day/month order of dates like 03/04/2024 from fields above 12; None if those conflict or are absent."""
    first, second = (
        regexp_extract("purchased_at", _SLASHED_DATE_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    day_first, month_first = orders.agg(
        bool_or(first > _MONTHS_PER_YEAR), bool_or(second > _MONTHS_PER_YEAR)
    ).first()
    if day_first == month_first:
        return None
    return "day_first" if day_first else "month_first"


def repair_records(
    records: DataFrame, table_name: str, rules: Sequence[RegexRule]
) -> DataFrame:
    """Add each raw record's ``repaired`` text and the ``rules`` applied; both are null if it still fails to parse."""
    column, parse = TEXT_COLUMNS[table_name]
    text = col("repaired")
    applied_rules = col("rules")
    records = records.withColumns(
        {"repaired": col(column), "rules": lit(None).cast("string")}
    )
    for rule in rules:
        updated_rules = when(
            text.rlike(rule.pattern), concat_ws(",", applied_rules, lit(rule.name))
        ).otherwise(applied_rules)
        updated_text = regexp_replace(text, rule.pattern, rule.replacement)
        records = records.withColumns(
            {"repaired": updated_text, "rules": updated_rules}
        )
    is_repaired = parse(text).isNotNull()
    return records.withColumns(
        {"repaired": when(is_repaired, text), "rules": when(is_repaired, applied_rules)}
    )


def read_malformed_records(
    spark: SparkSession, source_path: str, table_name: str
) -> DataFrame:
    """Read the distinct records of a raw table that were rejected only for a parse error.

    ``source_path`` is a warehouse, an ``ingest`` output folder, or a delivery that has not been loaded.
    """
    quarantine_table = quarantine(Warehouse(spark, source_path), table_name)
    delivery = Tables(spark, source_path)
    schema = get_schema(table_name)
    if quarantine_table.exists():
        rejected = quarantine_table.read()
    elif quarantine_table.parent.has(f"{table_name}/{COMMIT_LOG}"):
        rejected = spark.read.schema(f"{schema.toDDL()}, reason STRING").parquet(
            quarantine_table.path
        )
    elif table_name == "raw_order_items" and table_name not in delivery:
        return create_small_dataframe(spark, [], schema.toDDL())
    else:
        rejected = validate_records(delivery[table_name], table_name).rejected
    return (
        rejected.filter(col("reason") == get_parse_error_reason(table_name))
        .select(*schema.names)
        .distinct()
    )


def recover_malformed_records(
    source_path: str, warehouse: Warehouse, date_order: str | None = None
) -> DataFrame:
    """Repair the output of :func:`read_malformed_records` and write the repaired rows as the ``recovered`` delivery.

    Returns every malformed record in ``source_path`` with its ``source``, key, ``original`` text and the columns added
    by :func:`repair_records`. If ``date_order`` is omitted, it is determined by :func:`infer_date_order`.
    """
    if date_order not in (None, *DATE_ORDER_RULES):
        raise ValueError(
            f"date_order must be one of {list(DATE_ORDER_RULES)}, not {date_order!r}"
        )

    def recover_table(table_name: str) -> DataFrame:
        column, _ = TEXT_COLUMNS[table_name]
        records = materialize(
            read_malformed_records(warehouse.spark, source_path, table_name)
        )
        rules = (
            get_timestamp_rules(date_order or infer_date_order(records))
            if table_name == "raw_orders"
            else AMOUNT_RULES
        )
        repair_results = materialize(repair_records(records, table_name, rules))
        release(records)
        recovered = repair_results.dropna(subset=["repaired"]).withColumn(
            column, col("repaired")
        )
        warehouse.table(f"recovered/{table_name}").replace(
            recovered.select(*records.columns)
        )
        source = lit(table_name).alias("source")
        seq = col(RECORD_KEYS[table_name][1]).alias("seq")
        return repair_results.select(
            source, "order_id", seq, col(column).alias("original"), "repaired", "rules"
        )

    return union_all(run_concurrently(warehouse.spark, recover_table, RAW_TABLES))
