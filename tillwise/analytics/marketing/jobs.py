"""Marketing jobs over the tables in ``data_dir``.

Attribution jobs read the raw event log by default. If ``stitched_dir`` is set, they read the ``stitched_events``
table that ``stitch_customers`` wrote to that warehouse, so visits that began before sign-in also count.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.analytics.marketing import acquisition, attribution, markov, spend
from tillwise.analytics.sales import load_sales
from tillwise.functions.rules import LOOK_BACK_DAYS
from tillwise.sources.tables import Tables
from tillwise.sources.warehouse import Warehouse


def cac_by_channel_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer acquisition cost (CAC) by channel and month."""
    tables = Tables(spark, data_dir)
    return acquisition.cac_by_channel_month(
        _load_new_customers(tables),
        tables["fact_channel_spend"],
        tables["dim_marketing_channel"],
    )


def value_to_cac_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of new customers' 180-day value to CAC, by channel and month."""
    tables = Tables(spark, data_dir)
    return acquisition.value_to_cac(
        load_sales(tables), _load_new_customers(tables), tables["fact_channel_spend"]
    )


def cac_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CAC payback period in months for each channel's monthly cohorts."""
    tables = Tables(spark, data_dir)
    return acquisition.cac_payback(load_sales(tables), tables["fact_channel_spend"])


def spend_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's elasticity of new customers to spend, to identify diminishing returns."""
    tables = Tables(spark, data_dir)
    return acquisition.spend_elasticity(
        _load_new_customers(tables), tables["fact_channel_spend"]
    )


def roas_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return on ad spend (ROAS), attributing each order to the channel it was placed in."""
    tables = Tables(spark, data_dir)
    return spend.roas_by_channel(
        tables["fact_orders"],
        tables["fact_channel_spend"],
        tables["dim_marketing_channel"],
    )


def roas_by_acquisition_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return on ad spend (ROAS), attributing each order to its customer's acquisition channel."""
    tables = Tables(spark, data_dir)
    return spend.roas_by_acquisition_channel(
        load_sales(tables),
        tables["fact_channel_spend"],
        tables["dim_marketing_channel"],
    )


def spend_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify months with traffic and missing or multiple spend records, which the cost reports do not flag."""
    tables = Tables(spark, data_dir)
    return spend.spend_coverage(
        tables["fact_channel_spend"],
        tables["fact_events"],
        tables["fact_orders"],
        tables["dim_date"],
        tables["dim_marketing_channel"],
    )


def last_touch_attribution(
    spark: SparkSession,
    data_dir: str,
    look_back_days: int = LOOK_BACK_DAYS,
    stitched_dir: str | None = None,
) -> DataFrame:
    """Attribute each order to its last touchpoint's channel in the look-back window (30 days by default)."""
    tables = Tables(spark, data_dir)
    events = _events(tables, stitched_dir)
    return attribution.last_touch_attribution(
        load_sales(tables), events, look_back_days=look_back_days
    )


def linear_attribution(
    spark: SparkSession,
    data_dir: str,
    look_back_days: int = LOOK_BACK_DAYS,
    stitched_dir: str | None = None,
) -> DataFrame:
    """Attribute monthly sales evenly across touchpoints in each order's look-back window (30 days by default)."""
    tables = Tables(spark, data_dir)
    events = _events(tables, stitched_dir)
    return attribution.multi_touch_attribution(
        load_sales(tables), events, look_back_days=look_back_days
    )


def time_decay_attribution(
    spark: SparkSession,
    data_dir: str,
    half_life_days: float = 7.0,
    stitched_dir: str | None = None,
) -> DataFrame:
    """Attribute monthly sales across each order's touchpoints with time decay (7-day half-life by default)."""
    tables = Tables(spark, data_dir)
    return attribution.multi_touch_attribution(
        load_sales(tables), _events(tables, stitched_dir), half_life_days
    )


def channel_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often customers stay in a channel or switch to another between consecutive orders."""
    return attribution.channel_switching(load_sales(Tables(spark, data_dir)))


def markov_attribution(
    spark: SparkSession, data_dir: str, stitched_dir: str | None = None
) -> DataFrame:
    """Estimate the drop in conversions from removing each channel."""
    return markov.markov_attribution(_events(Tables(spark, data_dir), stitched_dir))


def _events(tables: Tables, stitched_dir: str | None) -> DataFrame:
    if stitched_dir:
        return Warehouse(tables.spark, stitched_dir).table("stitched_events").read()
    return tables["fact_events"]


def _load_new_customers(tables: Tables) -> DataFrame:
    return acquisition.count_new_customers(
        tables["fact_orders"], tables["dim_date"], tables["dim_users"]
    )
