"""Incremental loading of deliveries into the star schema.

An order's revisions, payments and lines can arrive out of order and across deliveries. Every distinct record is
therefore appended to a ledger, and the facts of the orders affected by a delivery are rebuilt from their entries.
The ledger and the quarantine are partitioned by order ID range, and a load reads only the affected partitions.

Records with the same key are duplicates, except that a well-formed record supersedes a malformed one.
"""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    lit,
    max_by,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tillwise.operators.joins import prefilter, shuffle_unless_tiny, union_all
from tillwise.operators.ranking import first_per_group
from tillwise.operators.skew import HotKeys
from tillwise.session import run_concurrently, create_small_dataframe
from tillwise.sources.outputs import Output
from tillwise.sources.records import validate_records, get_parse_error_reason
from tillwise.sources.schemas import FACT_TABLES, RAW_TABLES, RECORD_KEYS, get_schema
from tillwise.sources.scratch import materialize, release
from tillwise.sources.tables import Tables
from tillwise.sources.warehouse import Warehouse
from tillwise.warehouse import merges
from tillwise.warehouse.delivery import (
    NO_ORDER,
    get_accepted_orders,
    validate_child_records,
    build_line_facts,
    build_order_facts,
)

log = logging.getLogger(__name__)

_ORDERS, _PAYMENTS, _LINES = RAW_TABLES
_LOADS_SCHEMA = (
    "delivery INT, label STRING, place STRING, batches MAP<STRING, ARRAY<BIGINT>>"
)


def run_pending_steps(
    spark: SparkSession, steps: Mapping[Output, Callable], label: str
) -> None:
    """Run independent steps concurrently, each on its target table, skipping tables that already have ``label``."""

    def run_step(table: Output) -> None:
        if table.has(label):
            log.info("%s is up to date", table.path)
        else:
            log.info("Updating %s", table.path)
            steps[table](table)

    run_concurrently(spark, run_step, steps)


def load(delivery: Tables, warehouse: Warehouse, history: Tables | None = None) -> str:
    """Merge a delivery into the date, customer, order and line tables, and return the latest loaded delivery's label.

    Loads are idempotent, and an interrupted load resumes with its unfinished steps. A missing warehouse table is
    initialized from ``history`` if available there, and is otherwise created empty. Order lines are optional in a
    delivery. For an ``ingest`` output folder, only the batches that have landed since the last load are read.
    """
    label = compute_delivery_label(delivery)
    source_path = str(delivery.source)
    loads = warehouse.table("ledger/loads").declare(StructType.fromDDL(_LOADS_SCHEMA))
    last_number, last_label, is_loaded, loaded_batches = (
        loads.read()
        .agg(
            zeroifnull(F.max("delivery")),
            max_by("label", "delivery"),
            bool_or(col("label") == label),
            collect_list(when(col("place") == source_path, col("batches"))),
        )
        .first()
    )
    if is_loaded:
        return last_label
    pending = {
        name: _find_pending_batches(delivery.landed_batches(name), name, loaded_batches)
        for name in _sources(delivery)
    }
    records = {
        name: delivery.batches(name, batches) for name, batches in pending.items()
    }
    _DeliveryMerge(records, warehouse, last_number + 1, label).run(history)
    loads.append(
        create_small_dataframe(
            warehouse.spark,
            [(last_number + 1, label, source_path, pending)],
            _LOADS_SCHEMA,
        ),
        label,
    )
    return label


def compute_delivery_label(delivery: Tables) -> str:
    """Validate a delivery's columns and build its label from its file fingerprint and committed batch count."""
    sources = _sources(delivery)
    delivery.require(sources)
    return f"{delivery.fingerprint(sources)}-{sum(len(delivery.landed_batches(name) or ()) for name in sources)}"


def get_or_create_star_table(
    warehouse: Warehouse, name: str, history: Tables | None
) -> Output:
    """Return a merge target table. If missing, create it from ``history`` (deduplicating facts), or else empty."""
    table = warehouse.table(name)
    if table.exists():
        return table
    if history and name in history:
        return table.replace(
            merges.with_partition_column(
                history[name].distinct() if name in FACT_TABLES else history[name], name
            )
        )
    return table.declare(
        merges.with_partition_column(
            create_small_dataframe(table.spark, [], get_schema(name).toDDL()), name
        ).schema
    )


def _sources(delivery: Tables) -> list[str]:
    return [name for name in RAW_TABLES if name != _LINES or name in delivery]


def _find_pending_batches(
    landed_batches: list[int] | None, source: str, loaded_batches: list[dict]
) -> list[int] | None:
    return landed_batches and sorted(
        set(landed_batches).difference(
            *(batches.get(source) or () for batches in loaded_batches)
        )
    )


class _DeliveryMerge:
    """Merges one delivery's raw ``records`` into the ledger, the quarantine and the star schema."""

    def __init__(
        self,
        records: Mapping[str, DataFrame],
        warehouse: Warehouse,
        number: int,
        label: str,
    ):
        self._records = {
            name: merges.with_order_range(df) for name, df in records.items()
        }
        self._warehouse = warehouse
        self._number = number
        self._label = label
        order_keys = union_all(
            df.select("order_id", "order_range") for df in self._records.values()
        )
        self._mentioned = materialize(order_keys.distinct())
        self._ranges = _get_ledger_table(warehouse, _ORDERS).partitions_of(
            self._mentioned
        )
        self._hot: dict[str, HotKeys] = {}

    def run(self, history: Tables | None) -> None:
        warehouse, label = self._warehouse, self._label
        ledger_steps = {
            _get_ledger_table(warehouse, name): partial(self._enter, name)
            for name in self._records
        }
        run_pending_steps(warehouse.spark, ledger_steps, label)
        # Even a delivery without lines can release earlier lines from quarantine or change their customer.
        sources = [
            name for name in RAW_TABLES if _get_ledger_table(warehouse, name).exists()
        ]

        accepted_orders = materialize(self._accepted())
        # Update customers only from this delivery's revisions, so a late payment cannot restore a stale address.
        revised_orders = accepted_orders.filter("is_delivered")
        merge_steps = {
            "fact_orders": partial(self._merge_orders, accepted_orders),
            **(
                {"fact_order_items": partial(self._merge_lines, accepted_orders)}
                if _LINES in sources
                else {}
            ),
            "dim_users": lambda table: merges.merge_users(table, revised_orders, label),
            "dim_date": lambda table: merges.extend_calendar(
                table, revised_orders, label
            ),
        }
        tables = run_concurrently(
            warehouse.spark,
            lambda name: get_or_create_star_table(warehouse, name, history),
            merge_steps,
        )
        quarantine_steps = {
            quarantine(warehouse, name): partial(self._set_aside, name, accepted_orders)
            for name in sources
        }
        run_pending_steps(
            warehouse.spark,
            dict(zip(tables, merge_steps.values())) | quarantine_steps,
            label,
        )
        release(self._mentioned, accepted_orders)

    def _accepted(self) -> DataFrame:
        """Return the accepted revision of each affected order. ``is_delivered`` flags revisions in this delivery."""
        keys = list(RECORD_KEYS[_ORDERS])
        revisions = (
            self._records[_ORDERS]
            .select(*keys)
            .distinct()
            .withColumn("is_delivered", lit(True))
        )
        return get_accepted_orders(self._entries(_ORDERS)).join(
            shuffle_unless_tiny(revisions), keys, "left"
        )

    def _hot_orders(self, source: str) -> HotKeys:
        """Find skewed order IDs in the payment or line ledger. Probing the filtered entries would recompute them."""
        if source not in self._hot:
            self._hot[source] = HotKeys(
                _get_ledger_table(self._warehouse, source).read(self._ranges),
                "order_id",
            )
        return self._hot[source]

    def _entries(self, source: str) -> DataFrame:
        """Return all ledger entries of ``source`` for the orders affected by this delivery."""
        return self._against_mentioned(
            _get_ledger_table(self._warehouse, source), "left_semi"
        )

    def _against_mentioned(self, table: Output, how: str) -> DataFrame:
        return table.read(self._ranges).join(
            shuffle_unless_tiny(self._mentioned), "order_id", how
        )

    def _enter(self, source: str, ledger: Output) -> None:
        records = (
            self._records[source].distinct().withColumn("delivery", lit(self._number))
        )
        entries = prefilter(
            ledger.declare(records.schema).read(self._ranges),
            self._mentioned,
            ["order_id"],
        )
        incoming, existing = (
            df.withColumn("is_well_formed", get_parse_error_reason(source).isNull())
            for df in (records, entries)
        )
        new_records = incoming.join(
            shuffle_unless_tiny(existing),
            [*RECORD_KEYS[source], "is_well_formed"],
            "left_anti",
        )
        ledger.append(new_records.select(*records.columns), self._label)
        release(entries)

    def _set_aside(
        self, source: str, accepted_orders: DataFrame, table: Output
    ) -> None:
        entries = _exclude_corrected_entries(self._entries(source), source)
        if source == _ORDERS:
            rejected = validate_records(entries, source).rejected
        else:
            rejected = validate_child_records(
                entries, source, accepted_orders, self._hot_orders(source)
            ).rejected
        unaffected = self._against_mentioned(
            table.declare(rejected.schema), "left_anti"
        )
        table.replace_partitions(
            unaffected.unionByName(rejected), self._ranges, self._label
        )

    def _merge_orders(self, accepted_orders: DataFrame, table: Output) -> None:
        merges.merge_orders(
            table,
            build_order_facts(accepted_orders, self._entries(_PAYMENTS)),
            self._label,
        )

    def _merge_lines(self, accepted_orders: DataFrame, table: Output) -> None:
        lines = build_line_facts(
            accepted_orders, self._entries(_LINES), self._hot_orders(_LINES)
        )
        merges.merge_lines(table, lines.good, self._label)


def quarantine(warehouse: Warehouse, source: str) -> Output:
    """Return a raw table's quarantine: one row per record that is malformed or awaits its order, with a ``reason``."""
    return warehouse.table(f"quarantine/{source}", "order_range")


def get_record_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each record's ``source``, key, first ``delivery``, ``status`` and ``loaded_in`` delivery number.

    The status is 'malformed', 'waiting' (for its order), 'superseded' (by a higher revision) or 'loaded'.
    """

    def read_entries_with_reasons(source: str) -> DataFrame:
        keys = list(RECORD_KEYS[source])
        records = _exclude_corrected_entries(
            _get_ledger_table(warehouse, source).read(), source
        ).select(*keys, "delivery")
        reasons = quarantine(warehouse, source).read().select(*keys, "reason")
        joined = records.join(shuffle_unless_tiny(reasons), keys, "left")
        return joined.select(
            lit(source).alias("source"),
            "order_id",
            col(keys[1]).alias("seq"),
            "delivery",
            "reason",
        )

    is_valid = col("reason").isNull()
    delivery = col("delivery")
    revisions = read_entries_with_reasons(_ORDERS)
    higher_revisions_window = (
        Window.partitionBy("order_id")
        .orderBy(desc("seq"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_deliveries = (
        revisions.filter(is_valid)
        .groupBy("order_id")
        .agg(F.min(delivery).alias("placed_in"))
    )
    child_records = union_all(
        read_entries_with_reasons(name)
        for name in (_PAYMENTS, _LINES)
        if quarantine(warehouse, name).exists()
    )
    revisions = revisions.withColumn(
        "superseded_in", F.min(when(is_valid, delivery)).over(higher_revisions_window)
    )
    status = (
        when(col("reason") == NO_ORDER, "waiting")
        .when(~is_valid, "malformed")
        .when(col("superseded_in").isNotNull(), "superseded")
        .otherwise("loaded")
    )
    was_loaded = is_valid & coalesce(delivery < col("superseded_in"), lit(True))
    return union_all(
        [
            revisions,
            child_records.join(
                shuffle_unless_tiny(first_deliveries), "order_id", "left"
            ),
        ]
    ).select(
        "source",
        "order_id",
        "seq",
        "delivery",
        status.alias("status"),
        when(was_loaded, greatest(delivery, "placed_in")).alias("loaded_in"),
    )


def _exclude_corrected_entries(entries: DataFrame, source: str) -> DataFrame:
    """Drop malformed entries that are superseded by a well-formed entry with the same key."""
    return first_per_group(
        entries, RECORD_KEYS[source], [get_parse_error_reason(source).isNotNull()]
    )


def _get_ledger_table(warehouse: Warehouse, source: str) -> Output:
    return warehouse.table(f"ledger/{source}", "order_range")
