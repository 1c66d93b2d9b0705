"""Item-to-item recommendations from purchase history.

Each customer's products are ordered by first purchase. The similarity of two products is based on how many
customers bought them consecutively. So n purchases yield n - 1 pairs, and a guest account that has bought the
whole catalog is weighted like any other customer and has only linear cost. A product's score for a customer is
its popularity (its share of all buyers) plus its highest similarity to a product that the customer owns.

Results are exact without scoring every customer against the whole catalog. A score is a maximum over ranked
lists, so a customer's top k are among the first k unowned products of each list.

Most customers own few products. Their candidates are shuffled as arrays, one row per purchase, and merged into one
row per customer. Only large accounts use one row per candidate, which distributes their work across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    desc,
    element_at,
    flatten,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
)

from tillwise.analytics.sales import (
    deduplicate_orders,
    is_fully_observed,
    filter_known_customers,
)
from tillwise.functions.exact import quotient
from tillwise.functions.rules import HORIZON_DAYS
from tillwise.operators.graph import symmetrize_edges
from tillwise.operators.joins import lookup, union_all
from tillwise.operators.ranking import top_per_group
from tillwise.operators.sequences import (
    lead,
    group_sum,
    with_window_columns,
    row_number,
)
from tillwise.operators.series import explode_range
from tillwise.operators.sizing import repartition_by_input_size
from tillwise.operators.skew import HotKeys
from tillwise.sources.scratch import materialize, release

# Shrink each similarity as if this many more customers had bought the first product but not the second.
PRIOR_BUYERS = 100
PURCHASE_ORDER = ("order_date", "order_id", "line_no")
_MAX_LISTS_PER_ROW = 32


def get_training_purchases(
    sales: DataFrame, items: DataFrame, holdout_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each customer's distinct products from sales at least ``holdout_days`` before the latest sale.

    ``order_date``, ``order_id`` and ``line_no`` identify the customer's first purchase of the product.
    """
    sales = filter_known_customers(sales)
    orders = deduplicate_orders(
        sales.filter(is_fully_observed("order_date", sales, holdout_days)),
        "user_key",
        "order_date",
    )
    order_lines = lookup(
        items.select("order_id", "line_no", "product_key").dropna(),
        orders,
        "order_id",
        "inner",
    )
    first_purchases = order_lines.groupBy("user_key", "product_key").agg(
        F.min(struct(*PURCHASE_ORDER)).alias("first")
    )
    return first_purchases.select("user_key", "product_key", "first.*")


def recommend_products(purchases: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` unowned products for each customer in :func:`get_training_purchases`.

    Ties are broken by ascending product key. A customer gets fewer than ``k`` only if they own all other products.
    """
    purchases = materialize(
        purchases.select("user_key", "product_key", *PURCHASE_ORDER)
    )
    owned = purchases.select("user_key", "product_key")
    customers = materialize(owned.groupBy("user_key").agg(count("*").alias("products")))
    # For a customer who owns n products, the first n + k entries (``depth``) of any list include k unowned ones.
    depths = customers.select("user_key", (col("products") + k).alias("depth"))
    best_sellers = _rank_best_sellers(owned, customers.count())
    pair_counts = _count_consecutive_purchases(purchases)
    related = _score_related_products(pair_counts, best_sellers)
    release(pair_counts)

    sources = materialize(
        lookup(
            owned.withColumnRenamed("product_key", "source"),
            depths,
            "user_key",
            "inner",
        )
    )
    # Beyond a depth of 4k, it is cheaper to first check how much of each list the customer owns.
    max_depth = k + min(3 * k, _MAX_LISTS_PER_ROW)
    is_small_account = col("depth") <= max_depth
    merged = _recommend_by_list_merge(
        sources.filter(is_small_account), related, best_sellers, k, max_depth
    )
    ranked = _recommend_by_ranking(
        sources.filter(~is_small_account),
        depths.filter(~is_small_account),
        related,
        best_sellers,
        k,
    )
    return merged.unionByName(ranked)


def _recommend_by_list_merge(
    sources: DataFrame,
    related: DataFrame,
    best_sellers: DataFrame,
    k: int,
    max_depth: int,
) -> DataFrame:
    """Recommend products for customers whose ``depth`` is at most ``max_depth``, which bounds the row size."""
    within_max_depth = col("place") <= max_depth
    depth = col("depth").cast("int")
    # Negate the score so that an ascending sort puts the highest score first and breaks ties by lowest key.
    sorted_entries = sort_array(
        collect_list(struct((-col("score")).alias("negated"), "product_key"))
    )
    related_lists = (
        related.filter(within_max_depth)
        .groupBy("source")
        .agg(sorted_entries.alias("entries"))
    )
    # Two numeric arrays take half the space of one array of structs.
    fields = ["negated", "product_key"]
    candidates = lookup(
        sources,
        related_lists.select("source", *(f"entries.{field}" for field in fields)),
        "source",
        "left",
    )
    candidates = candidates.withColumns(
        {field: F.slice(field, 1, depth) for field in fields}
    )
    popular = F.slice(
        best_sellers.filter(within_max_depth).agg(sorted_entries).scalar(), 1, depth
    )
    customers = (
        repartition_by_input_size(candidates, "user_key")
        .groupBy("user_key", "depth")
        .agg(
            collect_list("source").alias("owned"),
            flatten(collect_list(arrays_zip(*fields))).alias("entries"),
        )
        .withColumn("entries", sort_array(concat("entries", popular)))
        .select(
            "user_key",
            "owned",
            "entries.negated",
            col("entries.product_key").alias("offered"),
        )
    )
    # Deduplication keeps the first occurrence of each product, which has its highest score.
    top_k = posexplode(F.slice(array_except("offered", "owned"), 1, k)).alias(
        "before", "product_key"
    )
    score = -element_at(
        "negated", array_position("offered", col("product_key")).cast("int")
    )
    rank = col("before") + 1
    return customers.select("*", top_k).select(
        "user_key", rank.alias("list_rank"), "product_key", score.alias("score")
    )


def _recommend_by_ranking(
    sources: DataFrame,
    depths: DataFrame,
    related: DataFrame,
    best_sellers: DataFrame,
    k: int,
) -> DataFrame:
    """Recommend products for accounts of any size, using one row per candidate."""
    owned = sources.select("user_key", col("source").alias("product_key"))
    positions = explode_range(depths, "depth", "place").select("user_key", "place")
    candidate_dfs = [
        lookup(
            positions,
            best_sellers.select("place", "product_key", "score"),
            "place",
            "inner",
        ),
        _generate_related_candidates(sources, owned, related, k),
        owned.withColumn("is_owned", lit(True)),
    ]
    candidates = (
        union_all(candidate_dfs)
        .groupBy("user_key", "product_key")
        .agg(F.max("score").alias("score"), F.max("is_owned").alias("is_owned"))
        .filter(col("is_owned").isNull())
    )
    top_k = top_per_group(
        candidates, ["user_key"], [desc("score"), "product_key"], k, "list_rank"
    )
    return top_k.select("user_key", "list_rank", "product_key", "score")


def _rank_best_sellers(owned: DataFrame, customer_count: int) -> DataFrame:
    """Return each purchased product with its ``buyers`` count, rank (``place``) and share of buyers (``score``)."""
    products = materialize(owned.groupBy("product_key").agg(count("*").alias("buyers")))
    ranked = with_window_columns(
        products, [], [-col("buyers"), "product_key"], place=row_number()
    )
    best_sellers = materialize(
        ranked.withColumn("score", quotient("buyers", lit(customer_count)))
    )
    release(products)
    return best_sellers


def _count_consecutive_purchases(purchases: DataFrame) -> DataFrame:
    """Count the customers who bought each ``source`` and ``product_key`` pair consecutively, as ``evidence``."""
    sequences = with_window_columns(
        purchases, ["user_key"], [*PURCHASE_ORDER, "product_key"], b=lead("product_key")
    )
    pairs = sequences.select(col("product_key").alias("a"), "b").dropna()
    pair_counts = symmetrize_edges(pairs).groupBy("node", "neighbor").count()
    return materialize(pair_counts.toDF("source", "product_key", "evidence"))


def _score_related_products(
    pair_counts: DataFrame, best_sellers: DataFrame
) -> DataFrame:
    """Build the model: the products related to each ``source``, with ``score``, rank (``place``) and list ``length``."""
    scored = lookup(
        pair_counts,
        best_sellers.select(col("product_key").alias("source"), "buyers"),
        "source",
        "inner",
    )
    popularity = best_sellers.select("product_key", "score")
    scored = lookup(
        scored, popularity, "product_key", "inner", HotKeys(pair_counts, "product_key")
    )
    scored = scored.withColumn(
        "score", col("score") + col("evidence") / (col("buyers") + PRIOR_BUYERS)
    )
    pair_scores = materialize(scored.select("source", "product_key", "score"))
    order_by = [-col("score"), "product_key"]
    related = materialize(
        with_window_columns(
            pair_scores,
            ["source"],
            order_by,
            place=row_number(),
            length=group_sum(lit(1)),
        )
    )
    release(pair_scores)
    return related


def _generate_related_candidates(
    sources: DataFrame, owned: DataFrame, related: DataFrame, k: int
) -> DataFrame:
    """For each product that a customer owns, return enough related products to include ``k`` unowned ones.

    The first 2k entries suffice unless the customer owns more than k of them. Only then are more entries read.
    """
    prefix_length, position = 2 * k, col("place")
    top_related = related.filter(position <= prefix_length)
    hot_keys = HotKeys(sources, "source")

    large_accounts = sources.filter(col("depth") > prefix_length)
    lists_to_extend = (
        lookup(
            large_accounts,
            top_related.filter(col("length") > prefix_length),
            "source",
            "inner",
            hot_keys,
        )
        .join(owned, ["user_key", "product_key"], "left_semi")
        .groupBy("user_key", "source", least("depth", "length").alias("depth"))
        .count()
        .filter(col("count") > k)
    )
    extra_positions = materialize(
        explode_range(lists_to_extend, "depth", "place")
        .filter(position > prefix_length)
        .select("user_key", "source", position)
    )
    candidate_dfs = [
        lookup(sources, top_related, "source", "inner", hot_keys),
        lookup(extra_positions, related, ["source", "place"], "inner"),
    ]
    return union_all(candidate_dfs).select("user_key", "product_key", "score")
