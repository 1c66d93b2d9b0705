"""Tests for shuffle partitioning of month-end snapshots."""

import re

from pyspark.sql.functions import date_from_unix_date

from tests.support import create_sequential_df, get_executed_plan
from tillwise.analytics.retention.snapshots import month_end_snapshots


def test_shuffle_partition_count_scales_with_input_size(spark):
    def get_partition_count(row_count):
        sales_df = create_sequential_df(spark, "fact_orders", row_count).withColumn(
            "order_date", date_from_unix_date("date_key")
        )
        plan = get_executed_plan(
            month_end_snapshots(
                sales_df, create_sequential_df(spark, "fact_events", row_count)
            )
        )
        (num_partitions,) = re.findall(
            r"Exchange hashpartitioning\(user_key#\w+, (\d+)\)", plan
        )
        return int(num_partitions)

    assert get_partition_count(10**9) >= 10 * get_partition_count(10**8)
