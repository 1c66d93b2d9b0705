"""Tests that multi-megabyte batches use shuffle joins even when they are under Spark's broadcast threshold."""

from tests.support import create_sequential_df, get_executed_plan
from tillwise.operators.bloom import filtered_semi_join
from tillwise.operators.joins import fits_broadcast, prefilter
from tillwise.sources.scratch import materialize
from tillwise.warehouse.delivery import build_line_facts


def test_line_facts_use_broadcast_join_only_for_small_order_batches(spark):
    items_df = create_sequential_df(spark, "raw_order_items", 200_000)
    small_orders_df, large_orders_df = (
        create_sequential_df(spark, "raw_orders", num_rows).select(
            "order_id", "user_key"
        )
        for num_rows in (100, 200_000)
    )
    assert fits_broadcast(large_orders_df)
    assert "BroadcastExchange" in get_executed_plan(
        build_line_facts(small_orders_df, items_df).good
    )
    assert "BroadcastExchange" not in get_executed_plan(
        build_line_facts(large_orders_df, items_df).good
    )


def test_prefilter_does_not_broadcast_large_batch_keys(spark):
    existing_df, incoming_df = (
        create_sequential_df(spark, "raw_orders", num_rows).select("order_id")
        for num_rows in (400_000, 200_000)
    )
    assert fits_broadcast(incoming_df)
    assert "BroadcastExchange" not in get_executed_plan(
        prefilter(existing_df, incoming_df, ["order_id"])
    )


def test_bloom_filter_applies_to_keys_under_broadcast_threshold(spark):
    df = materialize(spark.range(800_000))
    keys_df = materialize(spark.range(400_000).toDF("wanted"))
    with filtered_semi_join(df, df["id"], keys_df, 400_000) as matched_df:
        assert "might_contain" in get_executed_plan(matched_df)
    assert fits_broadcast(keys_df)
