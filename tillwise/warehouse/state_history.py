"""Track each customer's state of residence as a Type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillwise.operators.joins import lookup
from tillwise.operators.key_index import KeyIndex
from tillwise.operators.sequences import lead, with_window_columns, lag, row_number
from tillwise.sources.scratch import materialize, release
from tillwise.sources.warehouse import Warehouse
from tillwise.warehouse.merges import with_user_range

# The observation seeded from the user dimension has a null timestamp, so it sorts first.
_OBSERVATION_SORT_COLUMNS = ["observed_at", "order_id"]


def build_state_versions(observations: DataFrame) -> DataFrame:
    """Collapse each customer's consecutive observations of the same state into one numbered version."""
    with_previous_state = with_window_columns(
        observations,
        ["user_key"],
        _OBSERVATION_SORT_COLUMNS,
        earlier=lag("customer_state"),
    )
    state_changes = materialize(
        with_previous_state.filter(~col("customer_state").eqNullSafe(col("earlier")))
    )
    versions = with_window_columns(
        state_changes,
        ["user_key"],
        _OBSERVATION_SORT_COLUMNS,
        version=row_number(),
        valid_to=lead("observed_at"),
    )
    return _select_version_columns(versions)


class StateHistory:
    """Maintain the customer state history table and its source observations.

    Observations are retained because a late-arriving or corrected order can split or invalidate a version, which
    cannot be derived from the versions alone. Both tables are partitioned by user key range. An index on order ID
    locates the previous customer's partition when a correction reassigns an order.
    """

    def __init__(self, warehouse: Warehouse):
        self.versions = warehouse.table("customer_state_history")
        self.observations = warehouse.table("customer_state_observations")

    def start(self, users: DataFrame) -> None:
        """Seed an open-ended first version for each customer with a non-null state, unless the history exists."""
        null_timestamp = lit(None).cast("timestamp_ntz")
        seed_observations = users.dropna(subset=["customer_state"]).select(
            "user_key",
            "customer_state",
            null_timestamp.alias("observed_at"),
            lit(None).cast("long").alias("order_id"),
        )
        self.observations.create_if_missing(with_user_range(seed_observations))
        initial_versions = seed_observations.withColumns(
            {"version": lit(1).cast("long"), "valid_to": null_timestamp}
        )
        self.versions.create_if_missing(
            with_user_range(_select_version_columns(initial_versions))
        )

    def apply(self, accepted_orders: DataFrame) -> None:
        """Close and insert versions for the customers affected by a delivery, reading only their partitions."""
        index = KeyIndex(self.observations, "order_id")
        incoming = with_user_range(accepted_orders).withColumnRenamed(
            "purchased_at", "observed_at"
        )
        incoming = incoming.select(*self.observations.schema().names).dropna()
        partitions = {
            *index.partitions_holding(accepted_orders),
            *self.observations.partitions_of(incoming),
        }
        existing = self.observations.read(partitions)
        order_ids = accepted_orders.select("order_id")
        observations = materialize(
            lookup(existing, order_ids, "order_id", "left_anti").unionByName(incoming)
        )
        superseded = lookup(existing, order_ids, "order_id", "left_semi")
        affected_users = materialize(
            superseded.unionByName(incoming).select("user_key").distinct()
        )

        rebuilt_versions = with_user_range(
            build_state_versions(
                lookup(observations, affected_users, "user_key", "left_semi")
            )
        )
        unchanged_versions = lookup(
            self.versions.read(partitions), affected_users, "user_key", "left_anti"
        )
        index.enter(incoming)
        # Write versions first: after a failure between writes, the old observations still identify all affected users.
        self.versions.replace_partitions(
            unchanged_versions.unionByName(rebuilt_versions), partitions
        )
        self.observations.replace_partitions(observations, partitions)
        release(observations, affected_users)


def _select_version_columns(versions: DataFrame) -> DataFrame:
    return versions.select(
        "user_key",
        "version",
        "customer_state",
        col("observed_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )
