"""Load a delivery and rebuild its downstream tables and exports."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first

from tillwise.analytics.marketing.acquisition import (
    cac_by_channel_month,
    count_new_customers,
)
from tillwise.analytics.retention.churn import customer_retention, order_churn_summary
from tillwise.analytics.retention.value import customer_value
from tillwise.analytics.revenue.drilldown import top_category_by_state
from tillwise.analytics.sales import load_sales
from tillwise.operators.joins import lookup
from tillwise.sources.csv_files import to_single_sorted_partition
from tillwise.sources.outputs import Output
from tillwise.sources.tables import Tables
from tillwise.sources.warehouse import Warehouse
from tillwise.warehouse import ledger
from tillwise.warehouse.star import MergedStar

# Builds an export's DataFrame from the merged star schema.
Report = Callable[[MergedStar], DataFrame]
# Dashboard report inputs that deliveries do not modify.
STATIC_TABLES = ("fact_channel_spend", "dim_marketing_channel", "dim_products")


def refresh(
    delivery: Tables,
    warehouse: Warehouse,
    history: Tables,
    exports: Mapping[str, Report],
    static_names: Sequence[str] = (),
) -> MergedStar:
    """Load the delivery, rebuild retention and then customer value, and write the exports. Resumable if interrupted.

    ``static_names`` lists the ``history`` tables that the exports read. A change to any of them regenerates the exports
    even without a new delivery. Returns the merged star schema so later reports can reuse its hot key samples.
    """
    spark = warehouse.spark
    label = ledger.load(delivery, warehouse, history)
    star = MergedStar(spark, warehouse.folder)

    def rebuild(builders: Mapping[Output, Report], input_label: str = label) -> None:
        steps = dict.fromkeys(
            builders, lambda output: output.replace(builders[output](star), input_label)
        )
        ledger.run_pending_steps(spark, steps, input_label)

    retention_table = warehouse.table("fact_customer_retention")
    value_table = warehouse.table("fact_customer_value_180d")
    rebuild({retention_table: lambda star: customer_retention(load_sales(star))})
    join_customers = partial(lookup, hot=star.hot_buyers, growing=True)
    rebuild(
        {
            value_table: lambda star: customer_value(
                retention_table.read(), load_sales(star), join=join_customers
            )
        }
    )
    export_label = (
        f"{label}/{history.fingerprint(static_names)}" if static_names else label
    )
    rebuild(
        {warehouse.export(name): builder for name, builder in exports.items()},
        export_label,
    )
    return star


def churn_export(star: Tables) -> DataFrame:
    return to_single_sorted_partition(
        order_churn_summary(load_sales(star)), "cohort_month"
    )


def get_dashboard_exports(static_tables: Tables) -> dict[str, Report]:
    """Return builders for the acquisition cost, top category and churn exports.

    ``static_tables`` provides the tables that deliveries do not modify.
    """
    static_tables.require(STATIC_TABLES)

    def build_cac_export(star: Tables) -> DataFrame:
        new_customers = count_new_customers(
            star["fact_orders"], star["dim_date"], star["dim_users"]
        )
        costs = cac_by_channel_month(
            new_customers,
            static_tables["fact_channel_spend"],
            static_tables["dim_marketing_channel"],
        )
        return to_single_sorted_partition(
            costs, "year_month", asc_nulls_last("cac"), "channel_name"
        )

    def build_top_category_export(star: MergedStar) -> DataFrame:
        items = star["fact_order_items"]
        hot_product_keys = star.hot_in_lines.only("product_key")
        top_categories = top_category_by_state(
            items,
            static_tables["dim_products"],
            star["dim_users"],
            hot=hot_product_keys,
        )
        return to_single_sorted_partition(
            top_categories,
            desc_nulls_first("revenue"),
            asc_nulls_last("customer_state"),
        )

    return {
        "cac_by_channel_month": build_cac_export,
        "top_category_by_state": build_top_category_export,
        "order_churn_summary": churn_export,
    }
