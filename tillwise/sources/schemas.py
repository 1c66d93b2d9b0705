"""Schema definitions and validation for the input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
)

_TABLE_SCHEMAS = {
    "fact_events": """session_id STRING, channel_id BIGINT, stage STRING, stage_order INT,
        stage_timestamp TIMESTAMP_NTZ, user_key BIGINT""",
    "fact_orders": """order_id BIGINT, user_key BIGINT, channel_id BIGINT, date_key BIGINT,
        order_status STRING, total_payment_value DECIMAL(18,2)""",
    "fact_order_items": """order_id BIGINT, line_no INT, user_key BIGINT, product_key BIGINT,
        price DECIMAL(18,2)""",
    "fact_channel_spend": "channel_id BIGINT, year_month STRING, spend_amount DECIMAL(18,2)",
    "dim_users": "user_key BIGINT, first_order_date TIMESTAMP_NTZ, customer_state STRING",
    "dim_products": "product_key BIGINT, category_name STRING",
    "dim_date": "date_key BIGINT, full_date DATE, year_month STRING",
    "dim_marketing_channel": """channel_id BIGINT, channel_name STRING, channel_type STRING,
        avg_cost_per_session DECIMAL(18,2), acquisition_weight DECIMAL(5,2)""",
    "category_translation": "product_category_name STRING, product_category_name_english STRING",
    "raw_orders": """order_id BIGINT, revision INT, user_key BIGINT, customer_state STRING,
        channel_id BIGINT, order_status STRING, purchased_at STRING, note STRING""",
    "raw_payments": """order_id BIGINT, payment_seq INT, payment_type STRING, payment_value STRING,
        paid_at TIMESTAMP_NTZ""",
    "raw_order_items": "order_id BIGINT, line_no INT, product_key BIGINT, price STRING",
}

# Columns the standard reports do not need. A missing one fails only the jobs that use it.
OPTIONAL_COLUMNS = {
    "fact_events": ("user_key",),
    "fact_order_items": ("order_id", "line_no"),
}

ALL_TABLES = tuple(_TABLE_SCHEMAS)
FACT_TABLES = tuple(name for name in _TABLE_SCHEMAS if name.startswith("fact_"))
STAR_TABLES = tuple(
    name for name in _TABLE_SCHEMAS if name.startswith(("fact_", "dim_"))
)
RAW_TABLES = tuple(name for name in _TABLE_SCHEMAS if name.startswith("raw_"))

# The foreign key columns of each fact table and the tables they reference.
FOREIGN_KEYS = {
    "fact_events": {"channel_id": "dim_marketing_channel", "user_key": "dim_users"},
    "fact_orders": {
        "user_key": "dim_users",
        "channel_id": "dim_marketing_channel",
        "date_key": "dim_date",
    },
    "fact_order_items": {
        "order_id": "fact_orders",
        "user_key": "dim_users",
        "product_key": "dim_products",
    },
    "fact_channel_spend": {"channel_id": "dim_marketing_channel"},
}

# The deduplication key of each raw table. Records with the same key are duplicates.
RECORD_KEYS = {
    "raw_orders": ("order_id", "revision"),
    "raw_payments": ("order_id", "payment_seq"),
    "raw_order_items": ("order_id", "line_no"),
}

# The monetary amount column of each fact table that has one.
AMOUNT_COLUMNS = {
    "fact_orders": "total_payment_value",
    "fact_order_items": "price",
    "fact_channel_spend": "spend_amount",
}

_INTEGERS = [ByteType(), ShortType(), IntegerType(), LongType()]
_CONVERSIONS = {
    ("double", "decimal"),
    ("float", "decimal"),
    ("timestamp_ntz", "date"),
    ("date", "timestamp_ntz"),
}


class SchemaError(ValueError):
    """Raised when an input table is missing, lacks a column, or has a column of the wrong type."""


def get_schema(table: str) -> StructType:
    return StructType.fromDDL(_TABLE_SCHEMAS[table])


def conform_to_schema(
    df: DataFrame,
    table: str,
    strict: bool = False,
    complete: bool = False,
    also: Sequence[str] = (),
) -> DataFrame:
    """Conform ``df`` to the schema of ``table``, keeping the extra columns in ``also``, or raise :class:`SchemaError`.

    Unless ``strict``, narrower numeric types are upcast, floating-point amounts are rounded to the cent (null on
    overflow), TIMESTAMP_NTZ and DATE are cast to each other as needed, and fact tables may keep string order IDs.
    Optional columns may be missing unless ``strict`` or ``complete`` is set.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    optional = () if strict or complete else OPTIONAL_COLUMNS.get(table, ())
    columns, errors = [], []
    for field in get_schema(table):
        name = field.name
        target = field.dataType
        source = actual_types.get(field.name)
        is_string_id = table in FACT_TABLES and (name, source) == (
            "order_id",
            StringType(),
        )
        if source is None:
            errors += [] if name in optional else [f"column {name} is missing"]
        elif source == target or (is_string_id and not strict):
            columns.append(name)
        elif not strict and (
            _is_safe_upcast(source, target)
            or (source.typeName(), target.typeName()) in _CONVERSIONS
        ):
            columns.append(df[name].try_cast(target).alias(name))
        else:
            errors.append(
                f"column {name} is {source.simpleString()}, not {target.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df.select(*columns, *also)


def _is_safe_upcast(source: DataType, target: DataType) -> bool:
    """Return whether ``source`` can be widened to ``target`` without loss."""
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        return (
            source.scale <= target.scale
            and source.precision - source.scale <= target.precision - target.scale
        )
    return source in _INTEGERS and target in _INTEGERS[_INTEGERS.index(source) :]
