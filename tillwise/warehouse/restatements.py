"""Identify the published metrics a delivery would change, before it is merged.

Late-arriving and corrected orders affect more than their own months. They shift moving averages, turn churned customers
in old cohorts into repeat customers, and backdate a customer's acquisition to another channel. The reports are therefore
computed from both the current and the simulated star schema, and compared metric by metric.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, least, lit

from tillwise.analytics.marketing.acquisition import count_new_customers
from tillwise.analytics.marketing.spend import channel_revenue
from tillwise.analytics.retention.churn import cohort_churn, customer_retention
from tillwise.analytics.revenue.trends import aov_trend
from tillwise.analytics.sales import get_valid_sales
from tillwise.functions.dates import format_year_month
from tillwise.operators.changes import find_changed_metrics
from tillwise.operators.joins import lookup, union_all
from tillwise.sources.scratch import materialize, release
from tillwise.warehouse.delivery import (
    get_accepted_orders,
    build_user_rows,
    build_missing_date_rows,
    build_order_facts,
)

_REPORT_KEYS = ("year_month", "channel_id")


class StarTables(NamedTuple):
    """Star schema tables that are modified by a delivery and read by the compared reports."""

    orders: DataFrame
    users: DataFrame
    dates: DataFrame


def simulate_delivery(
    star: StarTables, raw_orders: DataFrame, raw_payments: DataFrame
) -> StarTables:
    """Return the tables the ``upsert_`` jobs and ``build_dim_date`` would produce, materializing only delivery rows."""
    accepted_orders = materialize(get_accepted_orders(raw_orders))
    order_facts = materialize(build_order_facts(accepted_orders, raw_payments))
    missing_dates = materialize(build_missing_date_rows(accepted_orders, star.dates))
    incoming_users = materialize(
        build_user_rows(accepted_orders).toDF(
            "user_key", "first_delivered", "delivered_state"
        )
    )
    release(accepted_orders)
    merged_users = star.users.join(incoming_users, "user_key", "full").select(
        "user_key",
        least("first_delivered", "first_order_date").alias("first_order_date"),
        coalesce("delivered_state", "customer_state").alias("customer_state"),
    )
    unchanged_orders = lookup(
        star.orders, order_facts.select("order_id"), "order_id", "left_anti"
    )
    return StarTables(
        unchanged_orders.unionByName(order_facts),
        merged_users,
        star.dates.unionByName(missing_dates),
    )


def compute_restatements(before: StarTables, after: StarTables) -> DataFrame:
    """Return each ``report`` metric (``figure``) that differs between two snapshots, with its month and channel, if any.

    ``change`` indicates whether the row is inserted, updated or deleted. Updates and deletes restate published values.
    """
    old_reports = _build_reports(before)
    new_reports = _build_reports(after)

    def diff_report(name: str) -> DataFrame:
        join_keys = [key for key in _REPORT_KEYS if key in old_reports[name].columns]
        return find_changed_metrics(
            old_reports[name], new_reports[name], join_keys
        ).withColumn("report", lit(name))

    return union_all(map(diff_report, old_reports)).select(
        "report", *_REPORT_KEYS, "figure", "change", "old_value", "new_value"
    )


def _build_reports(star: StarTables) -> dict[str, DataFrame]:
    """Build the full AOV trend and cohort churn reports, plus the order-dependent parts of the CAC and ROAS reports."""
    sales = get_valid_sales(star.orders, star.dates)
    cohorts = cohort_churn(customer_retention(sales))
    return {
        "aov_trend": aov_trend(sales),
        "cohort_churn": cohorts.withColumn(
            "year_month", format_year_month("cohort_month")
        ).drop("cohort_month"),
        "cac_by_channel_month": count_new_customers(
            star.orders, star.dates, star.users
        ),
        "roas_by_channel": channel_revenue(star.orders),
    }
