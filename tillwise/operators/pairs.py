"""Exact co-occurrence counts for pairs of members that share at least two groups, such as products in orders.

Generating all pairs within a group is infeasible once a single group contains much of the catalog, and
nearly all of those pairs would be discarded. This module uses prefix filtering (Chaudhuri, Ganti and
Kaushik, 2006): each member is excluded from its largest group. A pair that shares two groups still
co-occurs in the smaller one, and one lookup per pair adds back the skipped group. The largest group
overall generates no pairs, and other large groups only pair members that also belong to a larger one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from tillwise.operators.joins import lookup
from tillwise.operators.skew import HotKeys
from tillwise.session import get_shuffle_partitions
from tillwise.sources.scratch import materialize, release

# After prefix filtering, groups are split into tiles of about this many members for pair generation.
TILE_SIZE = 256


def find_cooccurring_pairs(
    memberships: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return pairs ``a`` < ``b`` that co-occur in at least two groups, with the count in ``together``.

    ``groups_a`` and ``groups_b`` are each member's total group count. ``memberships`` must contain non-null
    (``group``, ``member``) rows. Duplicates are counted once.
    """
    deduplicated = memberships.select("group", "member").distinct()
    group_sizes = deduplicated.groupBy("group").agg(count("*").alias("size"))
    with_sizes = materialize(
        lookup(
            deduplicated, group_sizes, "group", "inner", HotKeys(memberships, "group")
        )
    )
    member_stats = materialize(
        with_sizes.groupBy("member")
        .agg(
            count("*").alias("groups"),
            count_if(col("size") > 1).alias("shared_groups"),
            F.max(struct("size", "group")).alias("largest"),
        )
        .filter(col("shared_groups") >= 2)
    )
    shared_memberships = with_sizes.filter(col("size") > 1).select("group", "member")
    prefix_entries = materialize(
        lookup(
            shared_memberships,
            member_stats.select("member", "largest"),
            "member",
            "inner",
        )
        .filter(col("group") != col("largest.group"))
        .select("group", struct("largest.*", "member").alias("entry"))
    )

    # Entries sort by their skipped group, so x skipped the smaller one. That is x's largest group, so x is not in
    # any larger one. The group that x skipped is therefore the only possible uncounted co-occurrence.
    candidate_pairs = materialize(
        _generate_pairs(prefix_entries, tile_size)
        .groupBy(col("x.member").alias("partner"), "x.group", "y.member")
        .agg(count("*").alias("met"))
    )
    # All members of a very large group may pair with one popular member, which skews the join key.
    pairs = materialize(
        lookup(
            candidate_pairs,
            shared_memberships.withColumn("skipped", lit(1)),
            ["group", "member"],
        )
        .select(
            least("partner", "member").alias("a"),
            greatest("partner", "member").alias("b"),
            (col("met") + zeroifnull("skipped")).alias("together"),
        )
        .filter(col("together") >= 2)
    )
    release(with_sizes, prefix_entries, candidate_pairs)
    result = pairs
    for side in ("a", "b"):
        group_counts = member_stats.select(
            col("member").alias(side), col("groups").alias(f"groups_{side}")
        )
        result = lookup(result, group_counts, side, "inner", HotKeys(pairs, side))
    return result.select("a", "b", "together", "groups_a", "groups_b")


def _generate_pairs(entries: DataFrame, tile_size: int) -> DataFrame:
    """Generate entry pairs ``x`` < ``y`` within each group, tiling large groups to distribute them across tasks."""
    tile_counts = entries.groupBy("group").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    tiles = (
        lookup(entries, tile_counts.filter(col("tiles") > 1), "group")
        .groupBy(
            "group", "tiles", pmod(xxhash64("entry.member"), col("tiles")).alias("tile")
        )
        .agg(collect_list("entry").alias("xs"))
    )
    is_split = col("tiles").isNotNull()
    single_tile_pairs = tiles.filter(~is_split & (size("xs") > 1)).select(
        "xs", col("xs").alias("ys")
    )
    multi_tile_pairs = (
        tiles.filter(is_split)
        .withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
        .join(
            tiles.filter(is_split)
            .select("group", "tile", "xs")
            .toDF("group", "other", "ys"),
            ["group", "other"],
        )
        .repartition(
            get_shuffle_partitions(entries.sparkSession), "group", "tile", "other"
        )
        .select("xs", "ys")
    )
    return (
        single_tile_pairs.unionByName(multi_tile_pairs)
        .select(explode("xs").alias("x"), "ys")
        .select("x", explode("ys").alias("y"))
        .filter(col("x") < col("y"))
    )
