"""Tests that bucketing, partitioning, bitmaps and Bloom filters reduce I/O. Any file corruption is intentional."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import broadcast, col, when, xxhash64

from tests.support import (
    collect_as_strings,
    assert_same_rows,
    make_calendar_rows,
    list_parquet_files,
    create_df,
    corrupt_files,
    collect_tuples,
    write_tables,
)
from tillwise.analytics.retention import buyers
from tillwise.analytics.retention.jobs import exact_buyer_rollup
from tillwise.analytics.revenue.jobs import period_cohort_revenue, period_comparison
from tillwise.analytics.sales import select_order_calendar, load_sales
from tillwise.operators.bloom import filtered_semi_join, filter_by_keys
from tillwise.operators.joins import prefilter
from tillwise.sources.outputs import Output
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Tables
from tillwise.sources.warehouse import Warehouse
from tillwise.warehouse import buckets


def get_normalized_plan(df):
    return re.sub(r"#\w+", "", df._jdf.queryExecution().executedPlan().toString())


def collect_with_shuffle_count(df):
    """Collect a DataFrame and return its sorted rows and the number of shuffle records written."""
    rows = sorted(df.collect())
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    shuffle_count = 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            shuffle_count += node.metrics().apply("shuffleRecordsWritten").value()
        children = node.children()
        nodes += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
    return rows, shuffle_count


@pytest.fixture(scope="module")
def star(hostile, sample_shop):
    return buckets.CustomerBuckets(Warehouse(hostile), 8).lay_out(
        Tables(hostile, sample_shop)
    )


def test_bucketed_join_avoids_shuffle_with_broadcast_disabled(star):
    joined = star["fact_order_items"].join(star["dim_users"])
    assert "SortMergeJoin" in get_normalized_plan(
        joined.bucketed
    ) and "Exchange" not in get_normalized_plan(joined.bucketed)
    assert "hashpartitioning" not in get_normalized_plan(joined.shared)


def test_retention_and_value_do_not_shuffle_bucketed_orders(star, hostile, sample_shop):
    dates_df = broadcast(
        select_order_calendar(Tables(hostile, sample_shop)["dim_date"])
    )
    sales = buckets.ByCustomer(
        *(orders_df.join(dates_df, "date_key") for orders_df in star["fact_orders"])
    )
    retention = buckets.compute_bucketed_retention(sales)
    assert "hashpartitioning" not in get_normalized_plan(retention.bucketed)
    assert "hashpartitioning" not in get_normalized_plan(
        buckets.compute_bucketed_value(
            star.store("retention", retention), sales
        ).bucketed
    )


def test_guest_orders_stay_distributed_and_do_not_skew_buckets(hostile, tmp_path):
    data_dir = write_tables(tmp_path / "shop")
    user_key = when(col("id") % 3 > 0, col("id")).when(col("id") % 30 > 0, -1)
    orders_df = create_df(hostile, "fact_orders", []).unionByName(
        hostile.range(0, 6000, 1, 6).select(
            col("id").alias("order_id"), user_key.alias("user_key")
        ),
        True,
    )
    Output(hostile, data_dir, "fact_orders").replace(orders_df)

    def build_bucketed_tables():
        return buckets.CustomerBuckets(Warehouse(hostile, tmp_path / "out"), 8).lay_out(
            Tables(hostile, data_dir)
        )

    orders_table = build_bucketed_tables()["fact_orders"]
    files_before = list_parquet_files(tmp_path / "out")
    assert set(collect_as_strings(orders_table.shared.select("user_key"))) == {
        "-",
        "-1",
    }
    rows_per_file = [
        row_count
        for _, row_count in collect_tuples(
            orders_table.bucketed.groupBy("_metadata.file_name").count()
        )
    ]
    assert (
        len(rows_per_file) == 8
        and max(rows_per_file) < 600
        and len(orders_table.shared.inputFiles()) >= 6
    )
    assert (
        build_bucketed_tables()["fact_orders"].whole().count() == 6000
        and list_parquet_files(tmp_path / "out") == files_before
    )


@pytest.mark.parametrize(
    "job, months",
    [(period_comparison, r"202[12]-0[23]"), (period_cohort_revenue, r"2022-0[2-9]")],
)
def test_period_reports_prune_order_partitions(
    spark, sample_shop, tmp_path, job, months
):
    def run_job():
        return job(
            spark, sample_shop, tmp_path, first_day="2022-02-10", last_day="2022-03-20"
        )

    expected = run_job().toArrow()
    assert expected.num_rows and "dynamicpruningexpression" in get_normalized_plan(
        run_job()
    )
    assert (
        corrupt_files(
            file
            for file in list_parquet_files(tmp_path)
            if not re.search(months, file.parent.name)
        )
        > 25
    )
    assert_same_rows(run_job(), expected)


def test_period_comparison_includes_leap_days_and_nonstandard_date_keys(
    spark, tmp_path
):
    dates = [
        (1, "2020-02-29", "2020-02"),
        (20210228, "2021-02-28", "2021-02"),
        (20210301, "2021-03-01", "2021-03"),
    ]
    data_dir = write_tables(
        tmp_path,
        dim_date=dates,
        fact_orders=[(key, 7, 1, key, "placed", "4.00") for key, *_ in dates],
    )
    comparison_df = period_comparison(
        spark, data_dir, first_day="2021-02-01", last_day="2021-02-28"
    )
    assert collect_as_strings(comparison_df) == ["1 1 1 4.00 4.00 1 1 4.00 4.00 0.00"]


def test_bitmaps_count_distinct_keys_exactly_without_reading_orders(spark, tmp_path):
    keys = [
        0,
        1,
        -1,
        32_767,
        32_768,
        -32_768,
        2**32,
        2**32 + 1,
        2**63 - 1,
        -(2**63),
        None,
    ]
    orders = [
        (0, key, 1, date_key, "placed")
        for key in keys
        for date_key in (20210105, 20210106, 20210405)
    ]
    data_dir = write_tables(
        tmp_path / "shop",
        fact_orders=orders,
        dim_date=make_calendar_rows("2021-01-01", "2021-04-30"),
    )
    exact_buyer_rollup(spark, data_dir, tmp_path / "out")
    corrupt_files(list_parquet_files(Path(data_dir)))
    bitmaps_df = Warehouse(spark, tmp_path / "out").table("buyer_bitmaps").read()
    assert (
        collect_as_strings(buyers.buyer_rollup(bitmaps_df).select("buyers"))
        == ["10"] * 12
    )
    assert collect_as_strings(buyers.buyer_flows(bitmaps_df)) == [
        "2021-01-01 10 10 0 0",
        "2021-04-01 10 0 0 10",
    ]


def test_incremental_bitmap_update_does_not_rewrite_earlier_partitions(spark, tmp_path):
    def create_sales(name, *date_keys):
        orders = [(date_key, date_key, 1, date_key, "placed") for date_key in date_keys]
        dates = make_calendar_rows("2021-01-01", "2021-04-30")
        return load_sales(
            Tables(
                spark, write_tables(tmp_path / name, fact_orders=orders, dim_date=dates)
            )
        )

    bitmap_table = Warehouse(spark, tmp_path).table("buyer_bitmaps")
    buyers.update_bitmaps(
        bitmap_table, create_sales("before", 20210105, 20210205, 20210305), "before"
    )
    january_files = bitmap_table.read(["2021-01-01"]).inputFiles()
    updated_sales_df = create_sales("after", 20210105, 20210205, 20210220, 20210405)
    assert_same_rows(
        buyers.update_bitmaps(
            bitmap_table, updated_sales_df, "after", since="2021-02-15"
        ),
        buyers.build_daily_bitmaps(updated_sales_df),
    )
    assert bitmap_table.read(["2021-01-01"]).inputFiles() == january_files


def test_bloom_filter_preserves_results_and_reduces_shuffle(hostile):
    df = materialize(hostile.range(200_000).withColumn("copy", -col("id")))
    join_key = col("id")
    keys_df = materialize(hostile.range(0, 200_000, 100).toDF("wanted"))
    expected, baseline_shuffle_count = collect_with_shuffle_count(
        df.join(keys_df, join_key == col("wanted"), "left_semi")
    )
    with filtered_semi_join(
        df, xxhash64(join_key), keys_df.select(xxhash64("wanted").alias("hash")), 2000
    ) as joined_df:
        actual, filtered_shuffle_count = collect_with_shuffle_count(joined_df)
    assert actual == expected and filtered_shuffle_count < baseline_shuffle_count / 10
    assert sorted(prefilter(df, keys_df.toDF("id"), ["id"]).collect()) == expected
    assert filter_by_keys(df, join_key, keys_df, max_keys=1999) is df
    assert (
        hostile.conf.get("spark.sql.optimizer.runtime.bloomFilter.numBits", None)
        is None
    )
