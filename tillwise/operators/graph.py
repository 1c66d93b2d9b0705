"""Algorithms on undirected graphs, represented as one row per edge between distinct nodes ``a`` and ``b``.

Both algorithms checkpoint their state to shared storage, which keeps query plans short and limits
recomputation after an executor failure to a few iterations.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillwise.functions.columns import as_column
from tillwise.operators.joins import fits_broadcast, lookup
from tillwise.operators.skew import HotKeys
from tillwise.session import get_shuffle_partitions
from tillwise.sources.scratch import materialize, release

# The edges of a high-degree node are joined in salted buckets of about this size.
EDGES_PER_PARTITION = 100_000
_CHECKPOINT_INTERVAL = 6


def symmetrize_edges(edges: DataFrame, *columns: str) -> DataFrame:
    """Return each edge in both directions as ``node`` and ``neighbor``, keeping ``columns``."""
    directions = [
        struct(col(src).alias("node"), col(dst).alias("neighbor"))
        for src, dst in (("a", "b"), ("b", "a"))
    ]
    return edges.select(inline(array(*directions)), *columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component``, identified by one of the component's nodes.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): every node merges into the node with the
    lowest hash in its neighborhood. This shrinks any graph by a constant factor, so even a long chain needs
    only O(log n) iterations. The first iteration compares node IDs instead of hashes, which immediately
    resolves every star centered on its lowest node.
    """
    edges = materialize(edges.select("a", "b"))
    merges = []
    while not (merges and edges.isEmpty()):
        merges.append(materialize(_choose_leaders(edges, step=len(merges))))
        edges, previous_edges = materialize(_contract_edges(edges, merges[-1])), edges
        release(previous_edges)

    labels, checkpoints = merges[0], [edges, *merges]
    for leaders in merges[1:]:
        merged = lookup(labels, leaders.toDF("leader", "later"), "leader")
        labels = merged.select("node", coalesce("later", "leader").alias("leader"))
        # The final merges are small enough to broadcast, so they are all applied in a single pass.
        if leaders is merges[-1] or not fits_broadcast(leaders):
            labels = materialize(labels)
            checkpoints.append(labels)
    release(*checkpoints[:-1])
    return labels.toDF("node", "component")


def _choose_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Assign each ``node`` a ``leader``: the node with the lowest sort key among itself and its neighbors."""

    def sort_key(node: str | Column) -> Column:
        return xxhash64(lit(step), node) if step else as_column(node)

    min_endpoint = when(
        sort_key("neighbor") < sort_key("node"), col("neighbor")
    ).otherwise(col("node"))
    return (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(min_by(min_endpoint, sort_key(min_endpoint)).alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    relabeled = edges
    for endpoint in ("a", "b"):
        relabeled = lookup(
            relabeled,
            leaders.toDF(endpoint, f"leader_{endpoint}"),
            endpoint,
            "inner",
            HotKeys(edges, endpoint),
        )
    return (
        relabeled.filter(col("leader_a") != col("leader_b"))
        .select(
            least("leader_a", "leader_b").alias("a"),
            greatest("leader_a", "leader_b").alias("b"),
        )
        .distinct()
    )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.0005,
    links_per_part: int = EDGES_PER_PARTITION,
) -> DataFrame:
    """Return each ``node`` in ``edges`` with its degree (``neighbors``) and its ``rank``, weighted by ``weight``.

    Ranks sum to 1. Iteration continues until the relative error of every rank is provably within
    ``tolerance``. ``edges`` is read several times.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance positive"
        )
    spark = edges.sparkSession
    directed_edges = symmetrize_edges(edges, "weight")
    nodes = materialize(
        directed_edges.groupBy("node").agg(
            count("*").alias("neighbors"), F.sum("weight").alias("out")
        )
    )
    stats = nodes.agg(count("*"), F.sum("neighbors"), F.max("neighbors"), avg("out"))
    node_count, edge_count, max_degree, mean_out_weight = stats.first()
    if node_count == 0:
        return nodes.select("node", "neighbors", lit(0.0).alias("rank"))

    # Transitions are partitioned once, and each iteration co-partitions the ranks with them.
    num_salts = ceil(col("neighbors") / links_per_part)
    join_keys = ["node", "part"] if max_degree > links_per_part else ["node"]
    # AQE cannot adjust a fixed partition count, so base it on the graph size rather than the source tables.
    target_partitions = max(
        math.ceil(edge_count / links_per_part), spark.sparkContext.defaultParallelism
    )
    num_partitions = min(target_partitions, get_shuffle_partitions(spark))
    transitions = (
        _build_transitions(directed_edges, nodes, num_salts)
        .repartition(num_partitions, *join_keys)
        .persist()
    )

    def run_iteration(state: DataFrame, step_weight: float) -> DataFrame:
        if "part" in join_keys:
            state = state.withColumn("part", explode(sequence(lit(0), num_salts - 1)))
        copartitioned_state = state.repartition(num_partitions, *join_keys).hint(
            "shuffle_hash"
        )
        return _pagerank_step(
            transitions.join(copartitioned_state, join_keys), damping, step_weight
        )

    # While iterating, ranks are scaled to a mean of 1.
    initial_rank = (1 - damping) + damping * col("out") / mean_out_weight
    state = nodes.select("*", initial_rank.alias("rank"), initial_rank.alias("earlier"))
    step_weights = _generate_chebyshev_weights(damping)
    try:
        while True:
            state, previous_state = (
                materialize(
                    reduce(
                        run_iteration, islice(step_weights, _CHECKPOINT_INTERVAL), state
                    )
                ),
                state,
            )
            release(previous_state)
            if _compute_error_bound(state, damping) <= tolerance / (1 + tolerance):
                return state.select(
                    "node", "neighbors", (col("stepped") / node_count).alias("rank")
                )
    finally:
        transitions.unpersist()


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, num_salts: Column
) -> DataFrame:
    """Return the transition probability (``share``) from each ``node`` to each ``neighbor``.

    The transitions of a high-degree node are split across ``num_salts`` buckets.
    """
    transitions = lookup(edges, nodes, "node", "inner").select(
        "node",
        pmod(xxhash64("neighbor"), num_salts).alias("part"),
        "neighbor",
        (col("weight") / col("out")).alias("share"),
    )
    # A zero-weight self-loop carries each node's state into the next iteration without a second join.
    return transitions.union(
        nodes.select("node", lit(0).cast("long"), "node", lit(0.0))
    )


def _pagerank_step(
    transitions: DataFrame, damping: float, step_weight: float
) -> DataFrame:
    """Compute the next state: the accelerated (``rank``), previous (``earlier``) and unaccelerated (``stepped``) ranks."""

    def get_self_loop_value(column: str) -> Column:
        return F.max(when(col("node") == col("neighbor"), col(column)))

    unaccelerated_rank = (1 - damping) + damping * F.sum(col("rank") * col("share"))
    return (
        transitions.groupBy("neighbor")
        .agg(
            get_self_loop_value("neighbors").alias("neighbors"),
            get_self_loop_value("out").alias("out"),
            (
                step_weight * unaccelerated_rank
                + (1 - step_weight) * get_self_loop_value("earlier")
            ).alias("rank"),
            get_self_loop_value("rank").alias("earlier"),
            unaccelerated_rank.alias("stepped"),
        )
        .withColumnRenamed("neighbor", "node")
    )


def _compute_error_bound(state: DataFrame, damping: float) -> float:
    """Return an upper bound on the relative error of every ``stepped`` rank, from the last iteration's residuals.

    Uniform residuals accumulate into errors proportional to the ranks. Residuals proportional to weighted
    degree remain so, because the graph is undirected. Allocating half the bound to each kind allows larger
    residuals for hubs than for leaves, so higher degrees do not require more iterations.
    """
    max_weight_per_rank = state.agg(
        F.max(col("out") / greatest("stepped", lit(1 - damping)))
    ).scalar()
    residual_scale = (1 - damping) * (1 + col("out") / max_weight_per_rank) / 2
    bounds = state.withColumn(
        "bound", F.abs(col("stepped") - col("earlier")) / residual_scale
    )
    return bounds.agg(F.max("bound")).first()[0]


def _generate_chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield step weights for Chebyshev acceleration, which needs about a third as many steps as power iteration.

    The method applies because the transition matrix of an undirected graph has only real eigenvalues.
    """
    yield 1.0
    step_weight = 2.0
    while True:
        step_weight = 1 / (1 - damping**2 * step_weight / 4)
        yield step_weight
