"""Finding the differences between two states of a keyed table, and applying them to a stored one."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from tillwise.functions.columns import null_safe_equal
from tillwise.functions.exact import MONEY_TOTAL
from tillwise.operators.joins import prefilter, shuffle_unless_tiny
from tillwise.operators.key_index import KeyIndex
from tillwise.sources.outputs import Output
from tillwise.sources.scratch import materialize, release

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"
WITHDRAWN = "withdrawn"


def find_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str], deletes: bool
) -> DataFrame:
    """One row per key that differs: ``change``, and the whole ``old`` and ``new`` row as structs.

    Null equals null, in keys too. Without ``deletes``, keys that ``after`` lacks are left alone.
    """
    old = (
        shuffle_unless_tiny(before)
        .select(*keys, struct(*before.columns).alias("old"))
        .alias("before")
    )
    new = after.select(*keys, struct(*before.columns).alias("new")).alias("after")
    return classify_changes(
        new.join(
            old, null_safe_equal("before", "after", keys), "full" if deletes else "left"
        )
    )


def classify_changes(pairs: DataFrame) -> DataFrame:
    """Of rows with an ``old`` and a ``new`` struct, those in which they differ, with their kind of ``change``."""
    change = (
        when(col("old").isNull(), INSERTED)
        .when(col("new").isNull(), DELETED)
        .otherwise(UPDATED)
    )
    return pairs.filter(~col("old").eqNullSafe(col("new"))).select(
        change.alias("change"), "old", "new"
    )


def find_changed_metrics(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Each ``figure`` that differs, with its row's keys and ``change``, its ``old_value`` and its ``new_value``.

    All columns but the keys must be counts or have two decimals. A row that is absent has nulls for its figures.
    """

    def cell(name: str) -> Column:
        values = (
            col(side)[name].cast(MONEY_TOTAL).alias(f"{side}_value")
            for side in ("old", "new")
        )
        return struct(lit(name).alias("figure"), *values)

    cells = [cell(name) for name in before.columns if name not in keys]
    row = coalesce("new", "old")
    return (
        find_changes(before, after, keys, deletes=True)
        .select(*(row[key].alias(key) for key in keys), "change", inline(array(*cells)))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def with_changes_applied(
    rows: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """``rows`` with :func:`find_changes` applied. Applying the same changes again alters nothing."""
    kept = _anti_join(rows, get_affected_rows(changes), keys)
    return kept.unionByName(changes.filter(col("change") != DELETED).select("new.*"))


def apply_changes(
    table: Output, changes: DataFrame, keys: Sequence[str], label: str | None = None
) -> None:
    """Change a divided table in one step. Only partitions that gain or lose a row are rewritten."""
    touched = table.partitions_of(get_affected_rows(changes))
    table.replace_partitions(
        with_changes_applied(table.read(touched), changes, keys), touched, label
    )


def find_pending_changes(
    table: Output, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The written changes that merging the written ``rows`` would make. Partitions without their keys are not read.

    Unless the table is divided by one of the keys, a :class:`KeyIndex` on the first tells where the old rows lie.
    """
    if table.partition_by in keys:
        stored = table.read(table.partitions_of(rows))
    else:
        stored = table.read(KeyIndex(table, keys[0]).partitions_holding(rows))
    nearby = prefilter(stored, rows, keys)
    changes = materialize(find_changes(nearby, rows, keys, deletes=False))
    release(nearby)
    return changes


def merge(
    table: Output, rows: DataFrame, keys: Sequence[str], label: str | None = None
) -> DataFrame:
    """Insert or replace ``rows`` by key, and return the changes."""
    # Once written, the size of an update is known, and a small one need not shuffle the table.
    rows = materialize(rows)
    changes = find_pending_changes(table, rows, keys)
    release(rows)
    if table.partition_by not in keys:
        # A row that stays in its partition is in the index already.
        old, new = col("old"), col("new")
        stays = old.isNotNull() & old[table.partition_by].eqNullSafe(
            new[table.partition_by]
        )
        KeyIndex(table, keys[0]).enter(
            changes.filter(~stays).select("new.*"), are_new=True
        )
    apply_changes(table, changes, keys, label)
    return changes


def upsert(table: Output, rows: DataFrame, keys: Sequence[str], label: str) -> None:
    """Put ``rows`` in the place of the stored ones with their keys, unless the table has taken ``label`` already.

    A key stays in its partition. A row whose optional ``withdrawn`` is true only takes the stored one out.
    """
    if table.has(label):
        return
    rows = materialize(rows)
    added = (
        rows.filter(~col(WITHDRAWN).eqNullSafe(True))
        if WITHDRAWN in rows.columns
        else rows
    )
    touched = table.partitions_of(rows)
    kept = _anti_join(table.read(touched), rows, keys)
    table.replace_partitions(
        kept.unionByName(added.select(*kept.columns)), touched, label
    )
    release(rows)


def with_actions(rows: DataFrame, changes: DataFrame, *keys: str) -> DataFrame:
    """Add ``action`` to a merged table's rows: what ``changes`` did to each, or 'unchanged'."""
    actions = changes.select(
        *(f"new.{key}" for key in keys), col("change").alias("action")
    )
    return rows.join(actions, list(keys), "left").fillna(UNCHANGED, ["action"])


def get_affected_rows(changes: DataFrame) -> DataFrame:
    """The rows that ``changes`` take out and those that they put in."""
    return changes.select(inline(array_compact(array("old", "new"))))


def _anti_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    hits = shuffle_unless_tiny(others.select(*keys))
    return rows.alias("stored").join(
        hits.alias("hit"), null_safe_equal("stored", "hit", keys), "left_anti"
    )
