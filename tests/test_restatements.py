"""Tests for restatement previews, checked against hand-computed values and an actual merge."""

from tests.support import (
    collect_as_strings,
    assert_same_rows,
    make_calendar_rows,
    create_df,
    write_tables,
)
from tillwise.operators.changes import find_changed_metrics
from tillwise.sources.tables import Tables
from tillwise.warehouse import jobs
from tillwise.warehouse.restatements import StarTables, simulate_delivery


def build_star(tables):
    return StarTables(
        tables["fact_orders"].distinct(), tables["dim_users"], tables["dim_date"]
    )


def test_lists_only_changed_metrics_and_matches_null_keys(spark):
    schema = "channel_id BIGINT, orders BIGINT, revenue DECIMAL(28,2)"
    before_df = create_df(
        spark, schema, [(None, 1, "2.00"), (1, 1, None), (2, 3, "3.00"), (3, 4, None)]
    )
    after_df = create_df(
        spark, schema, [(None, 2, "2.00"), (1, 1, "0.00"), (2, 3, "3.00"), (4, 5, None)]
    )
    assert sorted(
        collect_as_strings(find_changed_metrics(before_df, after_df, ["channel_id"]))
    ) == [
        "- updated orders 1.00 2.00",
        "1 updated revenue - 0.00",
        "3 deleted orders 4.00 -",
        "4 inserted orders - 5.00",
    ]


def test_late_arriving_order_restates_earlier_cohort_and_later_moving_average(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path,
        dim_date=make_calendar_rows("2021-01-01", "2021-12-31"),
        dim_users=[(7, "2021-01-05 09:00:00", "AA"), (8, "2021-12-01 09:00:00", "AA")],
        fact_orders=[
            (1, 7, 1, 20210105, "placed", "10.00"),
            (2, 8, 1, 20211201, "placed", "20.00"),
        ],
        raw_orders=[(3, 1, 7, "AA", 1, "placed", "2021-03-05 10:00:00")],
        raw_payments=[(3, 1, "card", "60")],
    )
    restated_df = (
        jobs.preview_restatements(spark, input_dir)
        .filter("change <> 'inserted'")
        .drop("change")
    )
    assert sorted(collect_as_strings(restated_df)) == [
        "aov_trend 2021-12 - aov_3mo_moving_avg 15.00 30.00",
        "cohort_churn 2021-01 - churn_rate_pct 100.00 0.00",
        "cohort_churn 2021-01 - churned_customers 1.00 0.00",
        "cohort_churn 2021-01 - repeat_customers 0.00 1.00",
        "cohort_churn 2021-01 - repeat_rate_180d_pct 0.00 100.00",
        "roas_by_channel - 1 revenue 30.00 90.00",
    ]


def test_simulated_delivery_matches_actual_merge(spark, awkward_shop, tmp_path):
    for merge_job in (
        jobs.build_dim_date,
        jobs.upsert_dim_users,
        jobs.upsert_fact_orders,
    ):
        merge_job(spark, awkward_shop, tmp_path)
    input_tables = Tables(spark, awkward_shop)
    simulated_star = simulate_delivery(
        build_star(input_tables),
        input_tables["raw_orders"],
        input_tables["raw_payments"],
    )
    for simulated_df, merged_df in zip(
        simulated_star, build_star(Tables(spark, tmp_path))
    ):
        assert_same_rows(simulated_df, merged_df)
    assert (
        collect_as_strings(
            jobs.preview_restatements(spark, awkward_shop, history_dir=tmp_path)
        )
        == []
    )
