"""Tests for Spark session settings and concurrent actions."""

import pytest

from tillwise.session import (
    SHUFFLE_PARTITIONS_CONF,
    get_local_settings,
    run_concurrently,
    temporary_settings,
)


def test_temporary_settings_are_reverted_after_exception(spark):
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_CONF)
    with pytest.raises(InterruptedError), temporary_settings(
        spark, {SHUFFLE_PARTITIONS_CONF: "99", "unset.before": "x"}
    ):
        assert spark.conf.get(SHUFFLE_PARTITIONS_CONF) == "99"
        raise InterruptedError
    assert (
        spark.conf.get(SHUFFLE_PARTITIONS_CONF),
        spark.conf.get("unset.before", None),
    ) == (original_partitions, None)


def test_overlapping_contexts_do_not_leak_settings(spark):
    contexts = [temporary_settings(spark, {"unset.before": "x"}) for _ in range(2)]
    for context in contexts:
        context.__enter__()
    for context in contexts:
        context.__exit__(None, None, None)
    assert spark.conf.get("unset.before", None) is None


def test_local_mode_caps_shuffle_partitions_at_core_count(spark):
    with temporary_settings(spark, {SHUFFLE_PARTITIONS_CONF: "5000"}):
        assert get_local_settings(spark) == {
            SHUFFLE_PARTITIONS_CONF: str(spark.sparkContext.defaultParallelism)
        }


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: results.append(60 // n), range(7))
    assert sorted(results) == [10, 12, 15, 20, 30, 60]
