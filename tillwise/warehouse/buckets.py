"""Star schema tables bucketed by customer, so reports can join, group and rank by customer without a shuffle.

Customers, orders and order lines are written once with the same bucketing on ``user_key``. A shared account, such as
a guest account, would create a skewed bucket that no later step could split. Rows for these accounts, and rows with a
null ``user_key``, are therefore stored in separate unbucketed tables that keep the input partitioning. Joins against
these tables broadcast the few matching customer rows.
"""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count

from tillwise.analytics.retention.churn import customer_retention
from tillwise.analytics.retention.value import customer_value
from tillwise.analytics.sales import get_valid_sales
from tillwise.functions.exact import total
from tillwise.operators.joins import union_all
from tillwise.session import get_shuffle_partitions, run_concurrently
from tillwise.sources.namespace import BucketedOutput, CatalogOutput, Namespace
from tillwise.sources.tables import Tables
from tillwise.sources.warehouse import Warehouse

BUCKET_KEY = "user_key"
_FACTS = ("fact_orders", "fact_order_items")
_TABLES = ("dim_users", *_FACTS)
# An account is treated as shared if its row count exceeds a quarter of the average bucket size.
# Each fact table therefore has fewer than 4 * buckets shared accounts.
_SHARES_PER_BUCKET = 4


class ByCustomer(NamedTuple):
    """A table split into bucketed and shared-account parts with disjoint customer keys."""

    bucketed: DataFrame
    shared: DataFrame

    def whole(self) -> DataFrame:
        return self.bucketed.unionByName(self.shared)

    def join(self, customers: "ByCustomer", how: str = "inner") -> "ByCustomer":
        """Join to a table with one row per customer, without shuffling either part."""
        return ByCustomer(
            *(
                join(left, right, BUCKET_KEY, how)
                for join, left, right in zip(_JOINS, self, customers)
            )
        )


def _bucketed_join(
    rows: DataFrame, customers: DataFrame, on: str, how: str
) -> DataFrame:
    return rows.join(customers, on, how)


def _broadcast_join(
    rows: DataFrame, accounts: DataFrame, on: str, how: str
) -> DataFrame:
    return rows.join(broadcast(accounts), on, how)


_JOINS = _bucketed_join, _broadcast_join


class CustomerBuckets:
    """Manage ``<name>_by_customer`` and ``<name>_of_shared_accounts`` tables in the warehouse's ``buckets`` folder.

    Tables are registered in the warehouse's namespace, or in a new one if it has none. The bucket count defaults to
    the number of shuffle partitions.
    """

    def __init__(self, warehouse: Warehouse, buckets: int | None = None):
        self._namespace = warehouse.namespace or Namespace.new(warehouse.spark)
        self._folder = warehouse.folder
        self.buckets = buckets or get_shuffle_partitions(warehouse.spark)

    def __getitem__(self, name: str) -> ByCustomer:
        return ByCustomer(*(output.read() for output in self._parts(name)))

    def lay_out(self, tables: Tables) -> Self:
        """Write customers, orders and lines in full, unless the source files and bucket count are unchanged."""
        label = f"{tables.fingerprint(_TABLES)}/{self.buckets}"
        stale_tables = [
            name
            for name in _TABLES
            if not all(output.has(label) for output in self._parts(name))
        ]
        if stale_tables:
            is_shared = col(BUCKET_KEY).isNull() | col(BUCKET_KEY).isin(
                self._shared_accounts(tables)
            )

            def write_table(name: str) -> None:
                self.store(
                    name,
                    ByCustomer(
                        tables[name].filter(~is_shared), tables[name].filter(is_shared)
                    ),
                    label,
                )

            run_concurrently(tables.spark, write_table, stale_tables)
        return self

    def store(
        self, name: str, rows: ByCustomer, label: str | None = None
    ) -> ByCustomer:
        """Write a table using the same bucket layout. Rows already partitioned by bucket are not shuffled."""
        for output, df in zip(self._parts(name), rows):
            output.replace(df, label)
        return self[name]

    def _parts(self, name: str) -> tuple[BucketedOutput, CatalogOutput]:
        folder = f"{self._folder}/buckets"
        shared_name = f"{name}_of_shared_accounts"
        bucketed = BucketedOutput(
            self._namespace, folder, f"{name}_by_customer", BUCKET_KEY, self.buckets
        )
        return bucketed, CatalogOutput(
            self._namespace, shared_name, folder, shared_name
        )

    def _shared_accounts(self, tables: Tables) -> list[int]:
        def find_hot_keys(fact: DataFrame) -> DataFrame:
            row_count = fact.agg(count("*")).scalar()
            return (
                fact.groupBy(BUCKET_KEY)
                .count()
                .filter(col("count") * _SHARES_PER_BUCKET * self.buckets > row_count)
            )

        return sorted(
            {
                row[BUCKET_KEY]
                for row in union_all(find_hot_keys(tables[name]) for name in _FACTS)
                .dropna()
                .collect()
            }
        )


def state_category_revenue(buckets: CustomerBuckets, products: DataFrame) -> DataFrame:
    """Sum line ``revenue`` by state and category. The customer join needs no shuffle; only sums are shuffled."""
    return (
        buckets["fact_order_items"]
        .join(buckets["dim_users"])
        .whole()
        .groupBy("customer_state", "product_key")
        .agg(total("price").alias("revenue"))
        .join(products, "product_key")
        .groupBy("customer_state", "category_name")
        .agg(total("revenue").alias("revenue"))
    )


def sales(buckets: CustomerBuckets, dates: DataFrame) -> ByCustomer:
    """Return valid orders with their dates. Bucketing is preserved if the date dimension can be broadcast."""
    return ByCustomer(
        *(get_valid_sales(orders, dates) for orders in buckets["fact_orders"])
    )


def compute_bucketed_retention(sales: ByCustomer) -> ByCustomer:
    """Compute :func:`customer_retention`, shuffling only two orders per shared account per task."""
    return ByCustomer(
        *(customer_retention(part, observed=sales.whole()) for part in sales)
    )


def compute_bucketed_value(retention: ByCustomer, sales: ByCustomer) -> ByCustomer:
    """Compute :func:`customer_value`, shuffling only shared-account orders within the horizon, by order ID."""
    return ByCustomer(
        *(
            customer_value(*parts, join=join)
            for join, *parts in zip(_JOINS, retention, sales)
        )
    )
