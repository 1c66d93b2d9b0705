"""Locations and partition columns of the warehouse tables that jobs maintain."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.csv_files import CsvExport
from tillwise.sources.files import Folder
from tillwise.sources.namespace import CatalogOutput, Namespace
from tillwise.sources.outputs import Output
from tillwise.sources.scratch import new_scratch_path

# Partition column for each partitioned table, so reads and updates can prune partitions.
PARTITION_COLUMNS = {
    "fact_orders": "order_month",
    "fact_order_items": "order_range",
    "dim_users": "user_range",
    "customer_state_history": "user_range",
    "customer_state_observations": "user_range",
    "customer_orders": "user_range",
    "customer_values": "user_range",
    "monthly_revenue": "year_month",
    "dashboard_lines": "order_month",
    "orders_by_month": "order_month",
    "buyer_bitmaps": "month",
    "customer_month_snapshots": "snapshot_date",
}


class Warehouse:
    """Provides access to the tables and exports in ``place``.

    ``place`` is a folder or ``catalog:<namespace>``, and defaults to a scratch folder that is removed when the
    application exits. With a catalog, every table is also registered in the namespace: reports under their own name,
    and other tables under their path with slashes replaced by underscores, such as ``quarantine_raw_orders``.
    """

    def __init__(
        self,
        spark: SparkSession,
        place: str | None = None,
        export_folder: str | None = None,
    ):
        self.spark = spark
        self.namespace = Namespace.named_by(spark, place)
        self.folder = (
            self.namespace.create().folder
            if self.namespace
            else str(place or new_scratch_path(spark))
        )
        self.export_folder = export_folder or f"{self.folder}/exports"

    def contents(self) -> dict[str, DataFrame]:
        """Return the published tables at the top level of the warehouse folder, keyed by name."""
        tables = map(self.table, Folder(self.spark, self.folder).names("[a-z]*"))
        return {
            table.name.removesuffix(".parquet"): table.read()
            for table in tables
            if table.exists()
        }

    def table(self, name: str, partition_by: str | None = None) -> Output:
        output_args = *f"{self.folder}/{name}".rsplit(
            "/", 1
        ), partition_by or PARTITION_COLUMNS.get(name)
        if self.namespace is None:
            return Output(self.spark, *output_args)
        table_name = (
            name.removeprefix("reports/").removesuffix(".parquet").replace("/", "_")
        )
        return CatalogOutput(self.namespace, table_name, *output_args)

    def staged(self, name: str) -> Output:
        """Return the staging table for ``name``, which holds only rows built from the latest delivery."""
        return self.table(f"staged/{name}")

    def report(self, name: str) -> Output:
        return self.table(f"reports/{name}")

    def export(self, name: str) -> CsvExport:
        return CsvExport(self.spark, self.export_folder, name)
