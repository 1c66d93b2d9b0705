"""Secondary index for partition pruning by key in a table that is partitioned by another column."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tillwise.functions.columns import key_range, null_safe_equal
from tillwise.operators.joins import prefilter, shuffle_unless_tiny
from tillwise.sources.outputs import Output
from tillwise.sources.scratch import release

_RANGE_COLUMN = "key_range"


class KeyIndex:
    """Maps each integer ``key`` of a table to its partition, stored as a two-column table partitioned by key range.

    For example, a corrected order does not say which month holds its previous row. An index lookup reads only the
    key ranges of the incoming IDs instead of scanning every month. Rows are indexed before they are written and
    entries are never deleted, so an interrupted run can leave false positives but never false negatives. The index
    is built on first use and rebuilt after the table is fully overwritten.
    """

    def __init__(self, table: Output, key: str):
        self._key = key
        self._partition_by = table.partition_by
        self._origin = table.about()["origin"]
        self._entries = Output(
            table.spark,
            f"{table.parent.path}/indexes",
            f"{table.name}_by_{key}",
            _RANGE_COLUMN,
        )
        if not self._entries.has(self._origin):
            self._entries.replace(self._as_entries(table.read()), self._origin)

    def partitions_holding(self, df: DataFrame) -> list:
        """Return the table partitions that may contain any key in ``df``, which should be materialized."""
        with self._near(df) as entries:
            matched = entries.join(
                shuffle_unless_tiny(df.select(self._key)), self._key, "left_semi"
            )
            return [
                row[0]
                for row in matched.select(self._partition_by).distinct().collect()
            ]

    def enter(self, df: DataFrame, are_new: bool = False) -> None:
        """Index the rows of ``df`` before they are written to the table.

        Set ``are_new`` to skip reading the index when the rows are new to their partitions. A row that returns to a
        partition, or is merged again after an interrupted run, then gets a duplicate entry, which does not affect lookups.
        """
        if are_new:
            self._entries.replace_partitions(self._as_entries(df), [], self._origin)
            return
        with self._near(df) as entries:
            incoming = self._as_entries(df).alias("new")
            existing = shuffle_unless_tiny(entries).alias("known")
            missing = incoming.join(
                existing, null_safe_equal("new", "known", incoming.columns), "left_anti"
            )
            self._entries.replace_partitions(missing, [], self._origin)

    @contextmanager
    def _near(self, df: DataFrame) -> Iterator[DataFrame]:
        key_ranges = self._entries.partitions_of(
            df.select(key_range(self._key).alias(_RANGE_COLUMN))
        )
        entries = prefilter(self._entries.read(key_ranges), df, [self._key])
        yield entries
        release(entries)

    def _as_entries(self, df: DataFrame) -> DataFrame:
        return df.dropna(subset=[self._key]).select(
            self._key, self._partition_by, key_range(self._key).alias(_RANGE_COLUMN)
        )
