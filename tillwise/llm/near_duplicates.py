"""Near-duplicate detection using MinHash LSH and exact verification.

1. Deduplicate documents with identical shingle sets.
2. Merge overlapping LSH buckets into pools, so each text is shuffled about once instead of once per band.
3. Verify each small pool in a single task. Split large pools into blocks and verify each block together with
   the next, which connects a duplicate cluster of any size in linear time.
4. Compare documents that remain unconnected in a large pool with all of its blocks, so no match is lost.
   Documents with too many exclusive shingles to reach the threshold are pruned first, which also keeps the cost
   linear for pools caused by shared boilerplate.

Tasks emit at most one edge per document and never enumerate all pairs.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tillwise.llm.arrays import find_runs
from tillwise.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    hash_bucket,
    materialize_and_free_shuffle,
    deduplicate_by_key,
    with_group_totals,
    exclude_documents,
)
from tillwise.llm.minhash import CirculantMinHash, deduplicate_shingles
from tillwise.llm.tasks import (
    Columns,
    iter_chunks,
    to_list_array,
    map_batches,
    map_groups,
    columns_to_numpy,
    make_text_udf,
)
from tillwise.operators.graph import connected_components
from tillwise.operators.joins import lookup
from tillwise.sources.scratch import materialize, release

BLOCK_SHINGLES = 500_000
# Approximate maximum number of documents per block, regardless of text length.
_BLOCK_DOCUMENTS = 1000
_COUNT_BATCH_BYTES = 1 << 21


def near_duplicate_groups(
    docs: DataFrame,
    similarity: CirculantMinHash = CirculantMinHash(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Texts with no words
    never match. Rows with a null id are dropped, and duplicate ids resolve to the text that sorts last.
    ``block_shingles`` bounds task memory and does not affect the result. Empty input returns no rows, and other
    columns are not read. A very long text needs about 30 times its size in memory.
    """
    return _build_duplicate_groups(
        deduplicate_by_key(select_id_and_text(docs)), similarity, block_shingles
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: CirculantMinHash = CirculantMinHash()
) -> DataFrame:
    """Drop near duplicates, returning the unmodified row that :func:`near_duplicate_groups` keeps for each group."""
    docs = deduplicate_by_key(docs)
    groups = _build_duplicate_groups(
        select_id_and_text(docs), similarity, BLOCK_SHINGLES
    )
    return exclude_documents(docs, groups.filter(~col("kept")))


def _build_duplicate_groups(
    docs: DataFrame, similarity: CirculantMinHash, block_shingles: int
) -> DataFrame:
    sketch_udf = make_text_udf(
        docs.sparkSession,
        similarity.sketch,
        "n_shingles LONG, digest BINARY, bands ARRAY<LONG>",
    )
    sketches = materialize(
        docs.select("doc_id", sketch_udf("text").alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    non_empty = sketches.filter(col("n_shingles") > 0)
    digest_groups = with_group_totals(
        non_empty.select("doc_id", "digest"), "digest", "doc_id", a=F.min("doc_id")
    )
    exact_edges = materialize(
        digest_groups.filter(col("doc_id") != col("a")).select(
            "a", col("doc_id").alias("b")
        )
    )

    buckets = materialize_and_free_shuffle(
        _find_shared_buckets(
            non_empty.join(exact_edges, col("doc_id") == col("b"), "left_anti")
        )
    )
    members = materialize_and_free_shuffle(
        broadcast_if_small(_assign_pools(buckets, block_shingles)).join(docs, "doc_id")
    )
    verified_edges = materialize(
        _verify_candidates(_tile_neighboring_blocks(members), similarity)
    )
    components = _label_components(exact_edges.union(verified_edges))
    large_pool_members = members.filter(col("blocks") > 1)
    if not large_pool_members.isEmpty():
        candidates = materialize(
            _with_component(
                _filter_linkable_members(
                    large_pool_members, similarity, block_shingles
                ),
                components,
            )
        )
        missed_edges = materialize(
            _verify_candidates(_tile_remaining_blocks(candidates), similarity)
        )
        if not missed_edges.isEmpty():
            components = _label_components(
                exact_edges.union(verified_edges).union(missed_edges)
            )
        release(candidates, missed_edges)

    groups = materialize(
        _with_component(sketches.select("doc_id", "n_shingles"), components)
    )
    release(sketches, exact_edges, buckets, members, verified_edges)
    return groups.withColumn("kept", col("doc_id") == col("component_id"))


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return one row per document and shared ``bucket``. ``least`` is the minimum id across the document's buckets."""
    doc_buckets = sketches.select(
        "doc_id", "n_shingles", explode("bands").alias("bucket")
    )
    shared_buckets = with_group_totals(
        doc_buckets, "bucket", "doc_id", least=F.min("doc_id")
    )
    return shared_buckets.withColumn(
        "least", F.min("least").over(Window.partitionBy("doc_id"))
    )


def _assign_pools(buckets: DataFrame, block_shingles: int) -> DataFrame:
    """Return one row per document and ``pool``, with its block ``load`` and the pool's number of ``blocks``.

    Buckets are never split across pools, so documents that share a band always share a pool.
    """
    pooled = with_group_totals(buckets, "bucket", "doc_id", pool=F.min("least"))
    load = col("n_shingles") + math.ceil(block_shingles / _BLOCK_DOCUMENTS)
    members = pooled.select("pool", "doc_id", "n_shingles").distinct()
    members = members.withColumn(
        "load", least(load.cast("decimal(19,0)") / block_shingles, lit(1))
    )
    return with_group_totals(
        members, "pool", "doc_id", blocks=ceil(F.sum("load")).cast("long")
    )


def _tile_neighboring_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to the ``tile`` (comparison group) of its own block and that of the next block."""
    block = hash_bucket("blocks", "doc_id")
    tiles = array_distinct(array(block, (block + 1) % col("blocks")))
    return members.withColumn("component_id", col("doc_id")).withColumn(
        "tile", explode(tiles)
    )


def _tile_remaining_blocks(members: DataFrame) -> DataFrame:
    """Assign tiles so each member outside its pool's largest component shares one with every other pool member."""
    component_loads = members.groupBy("pool", "component_id").agg(
        F.sum("load").alias("load")
    )
    pool_stats = component_loads.groupBy("pool").agg(
        max_by("component_id", struct("load", "component_id")).alias("largest"),
        ceil(F.max("load")).cast("long").alias("inner"),
        ceil(F.sum("load") - F.max("load")).cast("long").alias("outer"),
    )
    members = _join_pool_stats(members, pool_stats.filter(col("outer") > 0))
    in_largest = col("component_id") == col("largest")
    inner = col("inner")
    outer = col("outer")
    block = when(in_largest, outer + hash_bucket(inner, "doc_id")).otherwise(
        hash_bucket(outer, "doc_id")
    )
    partner_blocks = sequence(
        lit(0), when(in_largest, outer).otherwise(outer + inner) - 1
    )
    tile = least(block, "partner") * (outer + inner) + greatest(block, "partner")
    return members.withColumn("partner", explode(partner_blocks)).withColumn(
        "tile", tile
    )


def _join_pool_stats(members: DataFrame, pool_stats: DataFrame) -> DataFrame:
    """Join per-pool statistics to members, salting the join key by block to avoid skew from large pools."""
    members = members.withColumn("block", hash_bucket("blocks", "doc_id"))
    return members.join(
        members.select("pool", "block").distinct().join(pool_stats, "pool"),
        ["pool", "block"],
    )


def _verify_candidates(tiles: DataFrame, similarity: CirculantMinHash) -> DataFrame:
    """Return a minimal set of edges (``a``, ``b``) between components that connects each tile's matching texts."""

    def find_edges(tile: pa.Table) -> Columns:
        chunks = iter_chunks(tile.to_batches(), "text")
        shingle_sets = [
            shingles
            for chunk in chunks
            for shingles in similarity.shingle_sets(chunk["text"])
        ]
        old_labels = tile["component_id"].to_numpy()
        new_labels = similarity.merge_similar(shingle_sets, old_labels)
        merged_labels, indices = np.unique(
            old_labels[new_labels != old_labels], return_index=True
        )
        return {"a": new_labels[new_labels != old_labels][indices], "b": merged_labels}

    texts = tiles.select("pool", "tile", "component_id", "text")
    return map_groups(texts, ["pool", "tile"], find_edges, "a LONG, b LONG")


def _filter_linkable_members(
    members: DataFrame, similarity: CirculantMinHash, block_shingles: int
) -> DataFrame:
    """Keep members that share enough shingles with other members to possibly reach the similarity threshold."""
    texts = members.select("doc_id", "text").dropDuplicates(["doc_id"])
    n_shards = math.ceil(members.agg(F.sum("n_shingles")).first()[0] / block_shingles)
    sharded_shingles = map_batches(
        texts,
        partial(_shard_shingles, similarity=similarity, shards=n_shards),
        "shard LONG, shingles ARRAY<LONG>, holders ARRAY<LONG>, alone ARRAY<BOOLEAN>",
    )
    partial_counts = map_groups(
        sharded_shingles, ["shard"], _count_exclusive_shingles, "doc_id LONG, own LONG"
    )
    exclusive_counts = partial_counts.groupBy("doc_id").agg(F.sum("own").alias("own"))
    can_match = col("n_shingles") - zeroifnull("own") >= floor(
        col("n_shingles") * similarity.threshold
    )
    return (
        members.join(exclusive_counts, "doc_id", "left").filter(can_match).drop("own")
    )


def _shard_shingles(
    batches: Iterable[pa.RecordBatch], similarity: CirculantMinHash, shards: int
) -> Iterator[Columns]:
    """Yield each chunk's distinct shingles by shard, each with a source document id and whether it is the only one."""
    for chunk in iter_chunks(batches, "text", _COUNT_BATCH_BYTES):
        shingle_sets = similarity.shingle_sets(chunk["text"])
        shingles = np.concatenate(shingle_sets).view(np.int64)
        doc_ids = np.repeat(
            chunk["doc_id"].to_numpy(),
            [len(shingle_set) for shingle_set in shingle_sets],
        )
        indices, is_exclusive = deduplicate_shingles(
            shingles, np.ones(len(shingles), bool)
        )
        order = np.argsort(shingles[indices] % shards)
        shingles = shingles[indices[order]]
        doc_ids = doc_ids[indices[order]]
        starts, sizes = find_runs(shingles % shards)
        columns = {
            "shingles": shingles,
            "holders": doc_ids,
            "alone": is_exclusive[order],
        }
        yield {"shard": shingles[starts] % shards} | {
            name: to_list_array(values, sizes) for name, values in columns.items()
        }


def _count_exclusive_shingles(shard: pa.Table) -> Columns:
    column_names = ("shingles", "holders", "alone")
    flattened = pa.table(
        {name: shard[name].combine_chunks().flatten() for name in column_names}
    )
    shingles, doc_ids, is_exclusive = columns_to_numpy(flattened, *column_names)
    indices, is_exclusive = deduplicate_shingles(shingles, is_exclusive)
    return dict(
        zip(
            ("doc_id", "own"),
            np.unique(doc_ids[indices[is_exclusive]], return_counts=True),
        )
    )


def _label_components(edges: DataFrame) -> DataFrame:
    """Label each ``doc_id`` in the graph with the smallest id in its connected component.

    Labels are joined onto the members. Joining the other way would make a single task emit an entire component.
    """
    members = connected_components(edges)
    labels = members.groupBy("component").agg(F.min("node").alias("component_id"))
    return lookup(members, labels, "component", "left").select(
        col("node").alias("doc_id"), "component_id"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )
