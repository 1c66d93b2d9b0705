"""Tests that compare the skew-safe operators with naive reference implementations."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tests.support import assert_same_rows, create_df, collect_tuples
from tillwise.operators import sequences
from tillwise.operators.graph import connected_components, pagerank
from tillwise.operators.joins import fits_broadcast, lookup, prefilter
from tillwise.operators.pairs import find_cooccurring_pairs
from tillwise.operators.series import explode_range
from tillwise.operators.skew import (
    SAMPLE_FRACTION_CONF,
    DuplicateCompactor,
    HotKeys,
    sample_rows,
)
from tillwise.session import temporary_settings
from tillwise.sources.scratch import materialize

# Disable AQE so that output partitions show how the shuffle distributed the work.
# The sample fraction yields as many test rows as the default would from a table of three million rows.
FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    SAMPLE_FRACTION_CONF: "0.1",
}


def create_skewed_df(spark, hot_key):
    """Create a 30,000-row DataFrame with half of its rows under ``hot_key`` and some null values."""
    key = when(col("id") % 2 == 0, lit(hot_key).cast("long")).otherwise(
        col("id") % 5000
    )
    value = when(col("id") % 7 > 1, F.hash("id") % 100)
    return spark.range(30_000, numPartitions=8).select(
        "id", key.alias("key"), value.alias("value")
    )


def largest_partition_share(df):
    sizes = Counter(
        row[-1]
        for row in collect_tuples(df.withColumn("partition", spark_partition_id()))
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "whole table"])
@pytest.mark.parametrize(
    "probe_share", ["0", "0.001", "1"], ids=["uncut", "few slices", "many slices"]
)
def test_sequence_functions_match_native_window_functions(spark, keys, probe_share):
    df = create_skewed_df(spark, hot_key=None)
    order_by = [col("id") % 3, "id"]
    window = Window.partitionBy(*keys).orderBy(*order_by)
    function_pairs = {
        "before": (sequences.lag("value"), lag("value").over(window)),
        "count": (sequences.row_number(), count("*").over(window)),
        "after": (sequences.lead("value"), lead("value").over(window)),
        "number": (sequences.row_number(), row_number().over(window).cast("long")),
        "sum": (
            sequences.running_sum("value"),
            zeroifnull(F.sum("value").over(window)),
        ),
        "peak": (sequences.running_max("value"), F.max("value").over(window)),
        "whole": (
            sequences.group_sum("value"),
            F.sum("value").over(Window.partitionBy(*keys)),
        ),
    }
    with temporary_settings(spark, {SAMPLE_FRACTION_CONF: probe_share}):
        functions = {name: pair[0] for name, pair in function_pairs.items()}
        lookback_functions = {name: functions.pop(name) for name in ("before", "count")}
        actual = sequences.with_window_columns(df, keys, order_by, **lookback_functions)
        actual = sequences.with_window_columns(
            materialize(actual), keys, order_by, **functions
        )
    assert_same_rows(
        actual, df.withColumns({name: pair[1] for name, pair in function_pairs.items()})
    )


def test_with_window_columns_rejects_combining_lag_and_lead(spark):
    with pytest.raises(ValueError, match="not at both"):
        sequences.with_window_columns(
            spark.range(3), [], ["id"], a=sequences.lag("id"), b=sequences.lead("id")
        )


def test_with_window_columns_distributes_hot_key_across_partitions(spark):
    with temporary_settings(spark, FORCE_SHUFFLE_CONF):
        numbered_df = sequences.with_window_columns(
            create_skewed_df(spark, 1), ["key"], ["id"], number=sequences.row_number()
        )
        assert largest_partition_share(numbered_df) < 0.25


def test_frequent_duplicates_are_compacted_and_restored_across_partitions(spark):
    df = spark.range(300_000).select(
        when(col("id") % 2 == 1, col("id") % 100_000).alias("value")
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        compactor = DuplicateCompactor(df)
        assert collect_tuples(compactor.folded.filter("copies > 1")) == [
            (None, 150_000)
        ]
        assert largest_partition_share(compactor.unfold(compactor.folded)) < 0.25
        assert_same_rows(
            compactor.unfold(compactor.folded).groupBy("value").count(),
            df.groupBy("value").count(),
        )


def test_deduplicate_with_next_matches_distinct_then_lead(hostile):
    df = create_skewed_df(hostile, 1).select((col("key") % 1000).alias("key"), "value")
    next_row = lead(struct("value")).over(Window.partitionBy("key").orderBy("value"))
    expected = df.distinct().withColumn("next", next_row)
    assert_same_rows(sequences.deduplicate_with_next(df, ["key"], ["value"]), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_native_join(hostile, how):
    df = create_skewed_df(hostile, 1).union(create_skewed_df(hostile, None).limit(100))
    lookup_df = hostile.range(2500).select(
        col("id").cast("int").alias("key"), F.hex("id").alias("name")
    )
    assert_same_rows(lookup(df, lookup_df, "key", how), df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot_key", [1, None])
def test_lookup_distributes_hot_key_across_partitions(spark, hot_key):
    with temporary_settings(spark, FORCE_SHUFFLE_CONF):
        lookup_df = spark.range(2500).select(
            col("id").alias("key"), F.hex("id").alias("name")
        )
        assert (
            largest_partition_share(
                lookup(create_skewed_df(spark, hot_key), lookup_df, "key")
            )
            < 0.25
        )


def test_prefilter_keeps_matching_keys_and_is_noop_for_large_key_sets(spark):
    df = create_df(spark, "key BIGINT", [(1,), (2,), (None,)])
    assert set(
        collect_tuples(
            prefilter(df, create_df(spark, "key INT", [(2,), (None,)]), ["key"])
        )
    ) == {(2,), (None,)}
    assert prefilter(df, spark.range(10**9).toDF("key"), ["key"]) is df


def test_only_small_tables_are_broadcast(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


def test_explode_range_generates_series_of_any_length(spark):
    lengths = [-1, 0, 1, 10_000, 25_001]
    series = explode_range(
        create_df(spark, "length BIGINT", [(n,) for n in lengths]), "length", "n"
    )
    assert sorted(collect_tuples(series)) == [
        (length, n) for length in lengths for n in range(1, length + 1)
    ]


def test_cooccurring_pairs_match_brute_force_enumeration(hostile):
    rng = random.Random(5)
    groups = [
        sorted(rng.sample(range(60), size))
        for size in [55, 40, 40, 25, *[1, 2, 3, 4] * 15]
    ]
    member_counts = Counter(itertools.chain(*groups))
    pair_counts = Counter(
        pair for group in groups for pair in itertools.combinations(group, 2)
    )
    expected = [
        (a, b, n, member_counts[a], member_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= 2
    ]

    memberships = create_df(
        hostile,
        "group BIGINT, member BIGINT",
        [(g, m) for g, ms in enumerate(groups) for m in ms],
    )
    assert sorted(
        collect_tuples(find_cooccurring_pairs(memberships, tile_size=8))
    ) == sorted(expected)


def test_large_group_is_counted_without_enumerating_all_pairs(spark):
    large_group = spark.range(200_000).select(
        lit(-1).cast("long").alias("group"), col("id").alias("member")
    )
    small_groups = spark.range(200_000).select(
        floor(col("id") / 2).alias("group"), col("id").alias("member")
    )
    pairs = find_cooccurring_pairs(large_group.union(small_groups))
    assert collect_tuples(pairs.groupBy(col("b") - col("a"), "together").count()) == [
        (1, 2, 100_000)
    ]


def test_connected_components_on_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(-2, -1)]
    )
    members = connected_components(create_df(spark, "a BIGINT, b BIGINT", edges))
    components = (
        members.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
    )
    assert sorted(collect_tuples(components)) == [
        (-2, -1, 2),
        (0, 300, 301),
        (1000, 1199, 200),
    ]


def test_pagerank_matches_exact_solution_within_tolerance(spark):
    rng = random.Random(3)
    star = [(0, n) for n in range(1, 60)]
    chain = [(n, n + 1) for n in range(60, 99)]
    mesh = [(n, n + 1) for n in range(100, 129)] + [(n, n + 7) for n in range(100, 120)]
    edges = [(a, b, rng.choice([2, 3, 500])) for a, b in star + chain + mesh]
    weights = np.zeros((130, 130))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    expected = np.linalg.solve(
        np.eye(130) - 0.85 * weights / weights.sum(axis=0), np.full(130, 0.15 / 130)
    )

    ranks = sorted(
        collect_tuples(
            pagerank(
                create_df(spark, "a BIGINT, b BIGINT, weight BIGINT", edges),
                links_per_part=7,
            )
        )
    )
    assert [degree for _, degree, _ in ranks] == (weights > 0).sum(axis=0).tolist()
    assert [rank for _, _, rank in ranks] == pytest.approx(expected, rel=0.0005)
    assert sum(rank for _, _, rank in ranks) == pytest.approx(1, abs=1e-9)


@pytest.fixture(scope="module")
def many_files(tmp_path_factory):
    """Write 60,000 rows to Parquet: half in one file with key -1, the rest in 600 files with one key each."""
    data_dir = tmp_path_factory.mktemp("many_files")
    ids = np.arange(60_000)
    for key, chunk in enumerate([ids[:30_000], *np.split(ids[30_000:], 600)], -1):
        pq.write_table(
            pa.table({"id": chunk, "key": np.full(len(chunk), key)}),
            data_dir / f"part{key}.parquet",
        )
    return str(data_dir)


def test_sample_rows_scans_subset_of_files_without_bias(spark, many_files):
    sample_df = sample_rows(
        spark.read.parquet(many_files).filter("id >= 0").select("key"), 0.02, files=200
    )
    key_counts = Counter(key for (key,) in sample_df.collect())
    scan = sample_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() < 250
    assert [key_counts[-1], key_counts.total() - key_counts[-1]] == pytest.approx(
        [600, 600], rel=0.45
    )


def test_file_sampling_detects_hot_key_without_changing_results(spark, many_files):
    df = spark.read.parquet(many_files)
    for derived_df in (
        df,
        df.distinct(),
        df.union(df),
        df.withColumn("twice", explode(lit([1, 2]))),
    ):
        assert (
            df.filter(HotKeys(derived_df, "key").include(["key"]))
            .filter("key = -1")
            .count()
            == 30_000
        )
    numbered_df = sequences.with_window_columns(
        df, [], ["id"], number=sequences.row_number()
    )
    assert numbered_df.filter("number = id + 1").count() == 60_000
