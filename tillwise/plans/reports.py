"""Build and publish the standard reports."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillwise.analytics.funnel.conversion import channel_funnel, conversion_funnel
from tillwise.analytics.funnel.timing import time_to_convert
from tillwise.analytics.marketing.acquisition import (
    cac_by_channel_month,
    count_new_customers,
)
from tillwise.analytics.marketing.spend import roas_by_channel
from tillwise.analytics.retention.churn import cohort_churn, customer_retention
from tillwise.analytics.retention.value import customer_value
from tillwise.analytics.revenue.drilldown import top_category_by_state
from tillwise.analytics.revenue.trends import aov_trend
from tillwise.analytics.sales import get_valid_sales
from tillwise.session import run_concurrently, create_small_dataframe
from tillwise.sources.schemas import STAR_TABLES
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Tables
from tillwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STANDARD_REPORTS = (
    "conversion_funnel",
    "channel_funnel",
    "time_to_convert",
    "cac_by_channel_month",
    "roas_by_channel",
    "aov_trend",
    "top_category_by_state",
    "customer_retention",
    "cohort_churn",
)
_RETENTION_DEPENDENT_REPORT = "cohort_churn"


def publish_reports(
    tables: Tables,
    warehouse: Warehouse,
    names: Sequence[str] = STANDARD_REPORTS,
    inputs: Sequence[str] = STAR_TABLES,
) -> DataFrame:
    """Publish each report that is not up to date with ``inputs``, and return row and column counts for all reports."""
    tables.require(inputs)
    label = tables.fingerprint(inputs)
    builders = get_report_builders(tables, warehouse)

    def publish(name: str) -> tuple[str, int, int]:
        report = warehouse.report(name)
        if report.has(label):
            log.info("%s is up to date", name)
        else:
            log.info("Publishing %s", name)
            report.replace(builders[name](), label)
        report_df = report.read()
        return name, report_df.count(), len(report_df.columns)

    sizes = run_concurrently(
        tables.spark,
        publish,
        (name for name in names if name != _RETENTION_DEPENDENT_REPORT),
    )
    sizes += [publish(name) for name in names if name == _RETENTION_DEPENDENT_REPORT]
    return create_small_dataframe(
        tables.spark, sizes, "report STRING, row_count BIGINT, column_count INT"
    )


def get_report_builders(
    tables: Tables, warehouse: Warehouse
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder function for each report. Cohort churn reads the retention report from the warehouse."""
    orders = tables["fact_orders"]
    items = tables["fact_order_items"]
    users = tables["dim_users"]
    products = tables["dim_products"]
    dates = tables["dim_date"]
    spend = tables["fact_channel_spend"]
    channels = tables["dim_marketing_channel"]
    return {
        "conversion_funnel": lambda: conversion_funnel(tables["fact_events"]),
        "channel_funnel": lambda: channel_funnel(tables["fact_events"], channels),
        "time_to_convert": lambda: time_to_convert(tables["fact_events"]),
        "cac_by_channel_month": lambda: cac_by_channel_month(
            count_new_customers(orders, dates, users), spend, channels
        ),
        "roas_by_channel": lambda: roas_by_channel(orders, spend, channels),
        "aov_trend": lambda: aov_trend(get_valid_sales(orders, dates)),
        "top_category_by_state": lambda: top_category_by_state(items, products, users),
        "customer_retention": lambda: customer_retention(
            get_valid_sales(orders, dates)
        ),
        "customer_value": lambda: _build_customer_value(get_valid_sales(orders, dates)),
        "cohort_churn": lambda: cohort_churn(
            warehouse.report("customer_retention").read()
        ),
    }


def _build_customer_value(sales: DataFrame) -> DataFrame:
    return customer_value(materialize(customer_retention(sales)), sales)
