"""Market basket analysis. A basket is the set of distinct products in an order of any status or size."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    size,
    sort_array,
)

from tillwise.functions.exact import quotient
from tillwise.operators.graph import connected_components, pagerank
from tillwise.operators.joins import lookup
from tillwise.operators.pairs import find_cooccurring_pairs
from tillwise.session import get_shuffle_partitions
from tillwise.sources.scratch import materialize


def product_pairs(items: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with confidence in both directions and lift."""
    baskets = _get_basket_items(items)
    basket_count = baskets.agg(count_distinct("group")).scalar()
    return find_cooccurring_pairs(baskets).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        col("together").alias("orders_together"),
        quotient("together", "groups_a").alias("confidence_a_to_b"),
        quotient("together", "groups_b").alias("confidence_b_to_a"),
        (quotient("together", "groups_a") * quotient(basket_count, "groups_b")).alias(
            "lift"
        ),
    )


def copurchase_groups(items: DataFrame, min_percent: int = 2) -> DataFrame:
    """Return each sold product with the smallest product key and the size of its co-purchase group.

    Groups are connected components. Two products share an edge if they co-occur in at least two baskets
    and ``min_percent`` of each product's baskets, which prevents best sellers from merging all groups.
    """
    baskets = _get_basket_items(items)
    meets_threshold = (
        col("together") * 100 >= greatest("groups_a", "groups_b") * min_percent
    )
    components = connected_components(
        find_cooccurring_pairs(baskets).filter(meets_threshold)
    )
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("smallest"), count("*").alias("size")
    )
    return (
        baskets.select(col("member").alias("node"))
        .distinct()
        .join(lookup(components, component_stats, "component", "inner"), "node", "left")
        .select(
            col("node").alias("product_key"),
            coalesce("smallest", "node").alias("group_key"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )


def product_centrality(items: DataFrame) -> DataFrame:
    """Compute PageRank for products linked by at least two shared baskets, weighted by co-occurrence count."""
    edges = find_cooccurring_pairs(_get_basket_items(items)).select(
        "a", "b", col("together").alias("weight")
    )
    return pagerank(materialize(edges)).toDF("product_key", "neighbors", "centrality")


def frequent_category_sets(
    items: DataFrame,
    products: DataFrame,
    min_orders: int = 5,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Find all category itemsets that occur in at least ``min_orders`` baskets and ``min_support`` of all baskets.

    Here a basket is an order's known categories, so its size is bounded by the number of categories.
    """
    baskets = materialize(
        lookup(
            items.select("order_id", "product_key"),
            products.dropna(),
            "product_key",
            "inner",
        )
        .groupBy("order_id")
        .agg(collect_set("category_name").alias("items"))
        .select("items")
    )
    is_multi_category = size("items") > 1
    basket_count, multi_category_count = baskets.agg(
        count("*"), count_if(is_multi_category)
    ).first()
    min_count = max(min_orders, math.ceil(basket_count * min_support))

    # Most baskets have one category, so count singleton itemsets directly and mine only multi-category baskets.
    itemsets = (
        baskets.select(explode("items").alias("category"))
        .groupBy("category")
        .agg(count("*").alias("freq"))
        .filter(col("freq") >= min_count)
        .select(array("category").alias("items"), "freq")
    )
    if min_count <= multi_category_count:
        # FP-growth rounds support * count up. Subtract 0.5 so floating-point error cannot raise the threshold by one.
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / multi_category_count,
            numPartitions=get_shuffle_partitions(items.sparkSession),
        )
        itemsets = itemsets.unionByName(
            fp_growth.fit(baskets.filter(is_multi_category)).freqItemsets.filter(
                is_multi_category
            )
        )
    return itemsets.select(
        array_join(sort_array("items"), "|").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("orders"),
        quotient("freq", lit(basket_count)).alias("support"),
    )


def _get_basket_items(items: DataFrame) -> DataFrame:
    return items.select("order_id", "product_key").dropna().toDF("group", "member")
