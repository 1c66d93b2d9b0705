"""Data quality jobs over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.analytics.quality import audits, spellings, validation
from tillwise.analytics.sales import load_sales
from tillwise.sources.tables import Tables


def validate_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys, invalid amounts and duplicate rows in the fact tables."""
    return validation.validate_star_schema(Tables(spark, data_dir))


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payment does not reconcile with their line items."""
    tables = Tables(spark, data_dir)
    return audits.reconcile_order_totals(
        tables["fact_orders"], tables["fact_order_items"]
    )


def audit_first_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with inconsistent first order dates, which make acquisition and retention reports disagree."""
    tables = Tables(spark, data_dir)
    return audits.audit_first_order_dates(
        tables["dim_users"], tables["fact_orders"], tables["dim_date"]
    )


def audit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions that violate the funnel reports' assumptions, to help debug event tracking."""
    return audits.audit_sessions(Tables(spark, data_dir)["fact_events"])


def match_orders_to_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each order to its purchase session, and report unmatched orders and purchase events."""
    tables = Tables(spark, data_dir)
    return audits.match_orders_to_sessions(
        tables["fact_orders"], tables["dim_date"], tables["fact_events"]
    )


def audit_label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile case, padding and Unicode variants of statuses, stages, states and categories, with their amounts."""
    tables = Tables(spark, data_dir)
    table_names = (
        "fact_orders",
        "fact_events",
        "dim_users",
        "dim_products",
        "fact_order_items",
    )
    return spellings.profile_label_spellings(*(tables[name] for name in table_names))


def leaked_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each month's reported revenue comes from cancellations with a misspelled status."""
    return spellings.compute_leaked_revenue(load_sales(Tables(spark, data_dir)))


def sessions_hidden_by_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions missing from each funnel stage because of a misspelled stage label."""
    return spellings.count_hidden_sessions(Tables(spark, data_dir)["fact_events"])
