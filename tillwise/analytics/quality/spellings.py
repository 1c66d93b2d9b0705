"""Audits for labels that differ only in case, padding or Unicode normalization form.

Reports use exact string matching, so 'Canceled' counts as a valid order and 'PURCHASE' is not counted as a purchase.
These audits measure the impact. Fact rows are compared with the canonical labels using a collation, which keeps the
comparison in Spark's generated code.
"""

import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collate,
    count,
    count_if,
    lit,
    ltrim,
    min_by,
    when,
)

from tillwise.functions.columns import sort_key
from tillwise.functions.exact import MONEY_TOTAL, percent, total, sum_or_zero
from tillwise.functions.rules import STAGES, VOID_STATUSES
from tillwise.operators.joins import union_all
from tillwise.sources.scratch import materialize

# Ignores case and trailing spaces.
_LENIENT_COLLATION = "UTF8_LCASE_RTRIM"


def matches_normalized_label(column: str, labels: Sequence[str]) -> Column:
    """Return whether ``column`` matches one of ``labels``, ignoring case and leading or trailing spaces."""
    return collate(ltrim(column), _LENIENT_COLLATION).isin(*labels)


def is_misspelled(column: str, labels: Sequence[str]) -> Column:
    return matches_normalized_label(column, labels) & ~col(column).isin(*labels)


def profile_label_spellings(
    orders: DataFrame,
    events: DataFrame,
    users: DataFrame,
    products: DataFrame,
    items: DataFrame,
) -> DataFrame:
    """Return the row count, amount and ``usual_spelling`` for each spelling of a status, stage, state or category.

    ``usual_spelling`` is the most frequent variant in the column with the same trimmed, lowercased, NFC-normalized
    value. Ties go to the smallest value. ``leaks_revenue`` flags misspelled cancellations. Rows are not deduplicated.
    """

    def profile_column(df: DataFrame, column: str, amount: Column) -> DataFrame:
        grouped = df.dropna(subset=[column]).groupBy(col(column).alias("spelling"))
        return grouped.agg(
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            amount.alias("amount"),
        )

    def with_sales(dimension: DataFrame, join_key: str) -> DataFrame:
        return dimension.join(
            items.groupBy(join_key).agg(total("price").alias("price")), join_key, "left"
        )

    spellings = union_all(
        [
            profile_column(orders, "order_status", sum_or_zero("total_payment_value")),
            profile_column(events, "stage", lit(None).cast(MONEY_TOTAL)),
            profile_column(
                with_sales(users, "user_key"), "customer_state", sum_or_zero("price")
            ),
            profile_column(
                with_sales(products, "product_key"),
                "category_name",
                sum_or_zero("price"),
            ),
        ]
    )
    most_frequent = min_by("spelling", sort_key(-col("row_count"), "spelling"))
    leaks_revenue = (col("column_name") == "order_status") & is_misspelled(
        "spelling", VOID_STATUSES
    )
    return materialize(
        spellings.withColumn("folded", _normalize_label("spelling"))
    ).select(
        "column_name",
        "spelling",
        "row_count",
        most_frequent.over(Window.partitionBy("column_name", "folded")).alias(
            "usual_spelling"
        ),
        "amount",
        leaks_revenue.alias("leaks_revenue"),
    )


def compute_leaked_revenue(sales: DataFrame) -> DataFrame:
    """Return monthly reported revenue and the portion that comes from cancellations with a misspelled status."""
    leaks_revenue = is_misspelled("order_status", VOID_STATUSES)
    payment = col("total_payment_value")
    return (
        sales.groupBy("year_month")
        .agg(
            sum_or_zero(payment).alias("reported_revenue"),
            count_if(leaks_revenue).alias("leaked_orders"),
            sum_or_zero(when(leaks_revenue, payment)).alias("leaked_revenue"),
        )
        .withColumn("leaked_pct", percent("leaked_revenue", "reported_revenue"))
        .orderBy("year_month")
    )


def count_hidden_sessions(events: DataFrame) -> DataFrame:
    """Count, per stage, the sessions included in the funnel and those that only have a misspelled stage label."""
    canonical_stage = coalesce(
        *(when(matches_normalized_label("stage", [stage]), stage) for stage in STAGES)
    )
    return (
        events.select("session_id", canonical_stage.alias("meant"), "stage")
        .dropna()
        .groupBy("meant", "session_id")
        .agg(bool_or(col("stage") == col("meant")).alias("counted"))
        .groupBy(col("meant").alias("stage"))
        .agg(
            count_if("counted").alias("sessions_counted"),
            count_if(~col("counted")).alias("sessions_hidden"),
        )
    )


def _normalize_label(column: str) -> Column:
    """Trim, lowercase and NFC-normalize a label.

    Spark has no built-in Unicode normalization, so this uses a Python UDF, applied only to the distinct spellings.
    """

    @arrow_udf("string")
    def normalize(spellings: pa.Array) -> pa.Array:
        normalized = [
            unicodedata.normalize("NFC", text.strip(" ").lower())
            for text in spellings.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    return normalize(column)
