"""Tables maintained incrementally from order streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bitwise_not,
    col,
    collect_set,
    count,
    get,
    lit,
    sort_array,
    struct,
)

from tillwise.analytics.marketing.spend import monthly_spend
from tillwise.analytics.sales import select_order_calendar, filter_known_customers
from tillwise.functions.exact import ratio, total
from tillwise.functions.rules import follows_within, is_valid_order
from tillwise.operators.changes import upsert
from tillwise.sources.records import validate_records
from tillwise.sources.schemas import get_schema
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.base import StreamJob, deduplicate_stream
from tillwise.warehouse.delivery import get_latest_revisions
from tillwise.warehouse.merges import with_order_range, with_user_range


class OrderUpsert(StreamJob):
    """Upserts the highest valid revision of each order, regardless of arrival order.

    Rows with a malformed purchase timestamp are quarantined and never overwrite existing rows. Each batch reads
    only the ``order_range`` partitions containing its order ids.
    """

    name = "order_upsert"
    streamed = ("raw_orders",)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.quarantine = self.table(
            "quarantine", f"{get_schema('raw_orders').toDDL()}, reason STRING"
        )
        self.orders = self.table(
            "orders",
            """order_id BIGINT, revision INT, user_key BIGINT, channel_id BIGINT, order_status STRING,
            purchased_at TIMESTAMP_NTZ, order_range BIGINT""",
            "order_range",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        valid, rejected = validate_records(batch, "raw_orders")
        self.quarantine.append(rejected, str(batch_id))
        incoming = with_order_range(valid).select(*self.orders.schema().names)
        existing = self.orders.read(self.orders.partitions_of(incoming)).select(
            "order_id", col("revision").alias("old")
        )
        changes = (
            get_latest_revisions(incoming)
            .join(existing, "order_id", "left")
            .filter("old IS NULL OR revision > old")
        )
        upsert(self.orders, changes, ["order_id"], str(batch_id))

    def result(self) -> DataFrame:
        return self.orders.read().drop("order_range")


class MonthlyRoas(StreamJob):
    """Maintains order count, revenue and return on ad spend per month and channel, deduplicating redelivered orders."""

    name = "monthly_roas"
    streamed = ("fact_orders",)
    static = ("dim_date", "fact_channel_spend")

    def __init__(self, warehouse: Warehouse, dates: DataFrame, spend: DataFrame):
        super().__init__(warehouse)
        self.dates, self.spend = dates, spend
        self.months = self.table(
            "months",
            """year_month STRING, channel_id BIGINT, orders BIGINT, revenue DECIMAL(28,2), spend DECIMAL(28,2),
            roas DECIMAL(18,2)""",
        )

    def prepare(self, orders: DataFrame) -> DataFrame:
        sales = _get_dated_sales(orders, self.dates)
        return deduplicate_stream(
            sales.select("order_id", "year_month", "channel_id", "total_payment_value")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.months.has(str(batch_id)):
            return
        keys = ["year_month", "channel_id"]
        increments = batch.select(
            *keys, lit(1).alias("orders"), col("total_payment_value").alias("revenue")
        )
        monthly_totals = (
            increments.unionByName(self.months.read().select(*increments.columns))
            .groupBy(*keys)
            .agg(F.sum("orders").alias("orders"), total("revenue").alias("revenue"))
            .join(monthly_spend(self.spend), keys, "left")
            .withColumn("roas", ratio("revenue", "spend"))
        )
        self.months.replace(monthly_totals, str(batch_id))

    def result(self) -> DataFrame:
        return self.months.read()


class RepeatCustomers(StreamJob):
    """Maintains each customer's first, second and latest order dates and 180-day repeat flag.

    A late-arriving order can become the first or second. Per-customer aggregates are kept in Spark's state store and
    stay small, as the set of order dates has at most one entry per calendar day. Each batch rewrites only the
    ``user_range`` partitions containing its customers.
    """

    name = "repeat_customers"
    streamed = ("fact_orders",)
    static = ("dim_date",)

    def __init__(self, warehouse: Warehouse, dates: DataFrame):
        super().__init__(warehouse)
        self.dates = dates
        self.customers = self.table(
            "customers",
            """user_key BIGINT, channel_id BIGINT, first_order_date DATE, second_order_date DATE,
            last_order_date DATE, orders BIGINT, is_repeat_180d INT, user_range BIGINT""",
            "user_range",
        )

    def prepare(self, orders: DataFrame) -> DataFrame:
        sales = filter_known_customers(_get_dated_sales(orders, self.dates)).select(
            "user_key", "order_id", "channel_id", "order_date"
        )
        customers = (
            sales.dropDuplicates(["order_id"])
            .groupBy("user_key")
            .agg(
                F.min(struct("order_date", "order_id", "channel_id")).alias("first"),
                F.min(
                    struct("order_date", bitwise_not("order_id").alias("flipped_id"))
                ).alias("last_of_first_day"),
                sort_array(collect_set("order_date")).alias("days"),
                count("*").alias("orders"),
            )
        )
        has_single_first_day_order = col("first.order_id") == bitwise_not(
            "last_of_first_day.flipped_id"
        )
        return customers.select(
            "user_key",
            "first.channel_id",
            col("first.order_date").alias("first_order_date"),
            get("days", has_single_first_day_order.cast("int")).alias(
                "second_order_date"
            ),
            array_max("days").alias("last_order_date"),
            "orders",
        ).withColumn(
            "is_repeat_180d",
            follows_within("first_order_date", "second_order_date").cast("int"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        upsert(self.customers, with_user_range(batch), ["user_key"], str(batch_id))

    def result(self) -> DataFrame:
        return self.customers.read().drop("user_range")


def _get_dated_sales(orders: DataFrame, dates: DataFrame) -> DataFrame:
    return orders.filter(is_valid_order()).join(
        select_order_calendar(dates), "date_key"
    )
