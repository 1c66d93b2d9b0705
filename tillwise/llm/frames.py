"""DataFrame helpers shared by multiple operators."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    getbit,
    lit,
    max_by,
    pmod,
    posexplode,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from tillwise.functions.columns import ColumnOrName
from tillwise.session import get_shuffle_partitions, temporary_settings
from tillwise.sources.scratch import materialize, release

# The salts used by a group are tracked in up to _MAX_MASKS BIGINT bitmasks.
_MASK_BITS, _MAX_MASKS = 64, 32
# About 100 MB when broadcast, assuming a few numeric values per entry.
MAX_BROADCAST_ENTRIES = 2_000_000
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Return one row per non-null ``key``, keeping the row with the greatest ``content``.

    Only rows with duplicate keys are shuffled, unless there are too many such keys to broadcast. The selected rows
    are materialized, so the selection is not recomputed each time the result is read.
    """
    rows, key_alias = rows.filter(col(key).isNotNull()), unique_column_name(
        rows, "repeated"
    )
    duplicate_keys = (
        rows.groupBy(key)
        .count()
        .filter(col("count") > 1)
        .select(col(key).alias(key_alias))
    )
    if duplicate_keys.isEmpty():
        return rows

    def select_max_per_key(df: DataFrame) -> DataFrame:
        max_row = max_by(struct("*"), struct(content, to_json(struct("*"))))
        return materialize_and_free_shuffle(
            df.groupBy(key).agg(max_row.alias("chosen")).select("chosen.*")
        )

    duplicate_keys = materialize_and_free_shuffle(duplicate_keys)
    if not is_broadcastable(duplicate_keys):
        release(duplicate_keys)
        return select_max_per_key(rows)
    unique_rows, duplicate_rows = (
        rows.join(broadcast(duplicate_keys), col(key) == col(key_alias), how)
        for how in ("anti", "semi")
    )
    return unique_rows.union(select_max_per_key(duplicate_rows))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types the operators expect."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def with_group_totals(
    rows: DataFrame,
    key: str,
    salt_by: ColumnOrName,
    having: Column | None = None,
    **totals: Column,
) -> DataFrame:
    """Add group aggregates to each row, keeping only groups that satisfy ``having`` (default: two or more rows).

    Unlike a window function, this avoids moving a whole group to one partition. Totals are partially aggregated
    before the shuffle and joined back on a salted key. There are enough salts, up to 2,048, that a group with a third
    of all rows has at most one partition's worth per salt. Totals are replicated only to the salts in use, which
    keeps the overhead low for small groups. ``rows`` is scanned twice.
    """
    n_masks = min(
        math.ceil(get_shuffle_partitions(rows.sparkSession) / (3 * _MASK_BITS)),
        _MAX_MASKS,
    )
    salted = rows.withColumn(
        "_salt", hash_bucket(lit(n_masks * _MASK_BITS), salt_by).cast("int")
    )
    bit_exprs = (
        f"if(_salt div {_MASK_BITS} = {mask_idx}, shiftleft(1L, _salt % {_MASK_BITS}), 0)"
        for mask_idx in range(n_masks)
    )
    groups = salted.groupBy(key).agg(
        (F.count("*") > 1 if having is None else having).alias("_wanted"),
        array(*(bit_or(expr(bit_expr)) for bit_expr in bit_exprs)).alias("_masks"),
        *(total.alias(name) for name, total in totals.items()),
    )
    set_bits = F.filter(
        lit(list(range(_MASK_BITS))), lambda bit: getbit("_mask", bit) == 1
    )
    replicated_totals = (
        groups.filter("_wanted")
        .select(key, *totals, posexplode("_masks").alias("_number", "_mask"))
        .filter(col("_mask") != 0)
        .withColumn("_bit", explode(set_bits))
        .select(
            key, (col("_number") * _MASK_BITS + col("_bit")).alias("_salt"), *totals
        )
    )
    return salted.join(replicated_totals, [key, "_salt"]).drop("_salt")


def materialize_and_free_shuffle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and delete the shuffle files without waiting for garbage collection."""
    with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def hash_bucket(parts: ColumnOrName, *values: ColumnOrName) -> Column:
    """Hash ``values`` uniformly to a bucket in ``[0, parts)``. The result is deterministic across task retries."""
    return pmod(xxhash64(lit("part"), *values), parts)


def broadcast_if_small(df: DataFrame, entries: Column | None = None) -> DataFrame:
    """Materialize per-document metadata and add a broadcast hint if its count is within the limit.

    Without a broadcast, the join shuffles every text, which justifies exceeding the session's usual threshold unless
    broadcasting is disabled. Each row, or each of its ``entries``, must hold only a few numeric values.
    """
    df = materialize_and_free_shuffle(df)
    return broadcast(df) if is_broadcastable(df, entries) else df


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on ``doc_id``, preserving all columns of ``docs``."""
    join_key = unique_column_name(docs, "unwanted")
    excluded_ids = broadcast_if_small(
        excluded_docs.select(col("doc_id").alias(join_key))
    )
    return docs.join(excluded_ids, col("doc_id") == col(join_key), "left_anti")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def is_broadcastable(df: DataFrame, entries: Column | None = None) -> bool:
    """Check whether the row count, or sum of ``entries``, allows a broadcast. Assumes a few numeric values each."""
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    count = (
        df.count() if entries is None else df.agg(zeroifnull(F.sum(entries))).first()[0]
    )
    return count <= MAX_BROADCAST_ENTRIES
