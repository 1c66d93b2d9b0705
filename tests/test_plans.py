"""Tests for the scans and shuffles in the physical plans of the standard reports."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, date_from_unix_date, lit

from tests.support import create_sequential_df, get_executed_plan
from tillwise.analytics.retention.churn import customer_retention
from tillwise.analytics.retention.value import customer_value
from tillwise.analytics.sales import load_sales
from tillwise.directory import BATCH_JOBS
from tillwise.operators.joins import fits_broadcast
from tillwise.operators.skew import SAMPLE_FRACTION_CONF
from tillwise.session import temporary_settings
from tillwise.sources.schemas import FACT_TABLES, STAR_TABLES
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Tables


@pytest.fixture
def plan_of(spark, sample_shop):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda job_name: BATCH_JOBS[job_name](
            spark, sample_shop
        )._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("time_to_convert", "StringStartsWith(session_id,S-)"),
        ("aov_trend", "Not(In(order_status, [canceled,unavailable]))"),
        ("linear_attribution", "EqualTo(stage,session_start)"),
    ],
)
def test_filters_are_pushed_down_to_file_scan(plan_of, name, pushed):
    assert pushed in plan_of(name)


def test_conversion_funnel_prunes_scan_to_three_columns(plan_of):
    assert (
        "ReadSchema: struct<session_id:string,stage:string,stage_order:int>"
        in plan_of("conversion_funnel")
    )


def test_retention_applies_window_group_limit_before_single_customer_shuffle(plan_of):
    plan = plan_of("cohort_churn")
    assert re.search(r"WindowGroupLimit .* 2, Partial", plan)
    assert plan.count("Exchange hashpartitioning(user_key") == 1


def test_customer_value_shuffles_only_by_customer(spark, sample_shop):
    sales = load_sales(Tables(spark, sample_shop))
    retention = materialize(customer_retention(sales))
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", SAMPLE_FRACTION_CONF: "0"}
    ):
        plan = (
            customer_value(retention, sales)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    # Expect one shuffle for sales and two for customers.
    assert (
        re.findall(r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\w+", "", plan))
        == ["user_key"] * 3
    )


def test_customer_value_does_not_broadcast_large_customer_table(spark):
    sales = create_sequential_df(spark, "fact_orders", 200_000).withColumn(
        "order_date", date_from_unix_date("date_key")
    )
    date_cols = [
        col("order_date").alias(name)
        for name in ("first_order_date", "second_order_date")
    ]
    flag_cols = [lit(1).alias("is_repeat_180d"), lit(0).alias("is_churned_180d")]
    retention = sales.select("user_key", "channel_id", *date_cols, *flag_cols)
    assert fits_broadcast(retention)
    assert "BroadcastExchange" not in get_executed_plan(
        customer_value(retention, sales)
    )


def test_validation_scans_each_fact_twice_and_each_dimension_once(plan_of):
    scans = Counter(
        re.findall(
            r"Location: \S+ paths\)\[\S+/(\w+)\.parquet\]",
            plan_of("validate_star_schema"),
        )
    )
    assert scans == {name: 2 if name in FACT_TABLES else 1 for name in STAR_TABLES}
