"""Predict 180-day churn and repeat revenue from a customer's first order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    max_by,
    min_by,
    when,
    zeroifnull,
)

from tillwise.analytics.sales import (
    deduplicate_orders,
    is_fully_observed,
    filter_known_customers,
)
from tillwise.functions.columns import sort_key
from tillwise.functions.exact import MONEY_TOTAL, total, sum_or_zero
from tillwise.functions.rules import HORIZON_DAYS, follows_within
from tillwise.models import linear
from tillwise.models.linear import OPEN, TEST, TRAIN, AmountModel, Weights
from tillwise.operators.joins import lookup

FEATURES = ("channel", "state", "main_category", "is_paid", "log_payment", "log_lines")

# Payments are divided by this amount to roughly center the log payment for the solver.
_TYPICAL_PAYMENT = 50


def build_customer_features(
    sales: DataFrame,
    users: DataFrame,
    items: DataFrame,
    products: DataFrame,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Build first-order :data:`FEATURES`, ``split`` and labels for each known customer.

    Customers with less than one horizon of history are 'open' and have null labels. Those with less than two
    horizons are 'test', and the rest are 'train'. Later orders are used only for labels.
    """
    sales = filter_known_customers(sales)
    has_label = is_fully_observed("first_order_date", sales, horizon_days)
    is_train = is_fully_observed("first_order_date", sales, 2 * horizon_days)
    repeat_revenue = (col("revenue") - zeroifnull("payment")).cast(MONEY_TOTAL)
    return (
        _aggregate_early_orders(sales, horizon_days)
        .join(users.select("user_key", "customer_state"), "user_key", "left")
        .join(_build_order_features(items, products), "order_id", "left")
        .select(
            "user_key",
            when(is_train, TRAIN).when(has_label, TEST).otherwise(OPEN).alias("split"),
            when(has_label, (col("orders") == 1).cast("int")).alias("is_churned_180d"),
            when(has_label, repeat_revenue).alias("later_revenue_180d"),
            col("channel_id").cast("string").alias("channel"),
            col("customer_state").alias("state"),
            "main_category",
            coalesce(col("payment") > 0, lit(False)).alias("is_paid"),
            log(col("payment").cast("double") / _TYPICAL_PAYMENT).alias("log_payment"),
            log("lines").alias("log_lines"),
        )
    )


def fit_churn(customers: DataFrame) -> Weights:
    """Fit a logistic churn model on the 'train' rows of :func:`build_customer_features`."""
    return linear.fit_probability(
        customers.filter(col("split") == TRAIN), FEATURES, "is_churned_180d"
    )


def score_churn(model: Weights, customers: DataFrame) -> DataFrame:
    """Predict each customer's probability of not ordering again within the horizon."""
    churn_probability = linear.predict_probability(model, customers).alias(
        "churn_probability"
    )
    return customers.select("user_key", "split", "is_churned_180d", churn_probability)


def fit_repeat_revenue(customers: DataFrame) -> AmountModel:
    """Fit a model of revenue after the first order on the 'train' rows of :func:`build_customer_features`."""
    repeat_revenue = greatest(col("later_revenue_180d").cast("double"), lit(0.0))
    return linear.fit_amount(
        customers.filter(col("split") == TRAIN).withColumn("spent", repeat_revenue),
        FEATURES,
        "spent",
    )


def score_repeat_revenue(model: AmountModel, customers: DataFrame) -> DataFrame:
    """Predict each customer's revenue within the horizon, excluding the first order."""
    predicted_revenue = linear.predict_amount(model, customers).alias(
        "predicted_later_revenue"
    )
    return customers.select(
        "user_key", "split", "later_revenue_180d", predicted_revenue
    )


def _aggregate_early_orders(sales: DataFrame, horizon_days: int) -> DataFrame:
    """Return each customer's first order, with total ``orders`` and ``revenue`` in the horizon including it."""
    daily_orders = (
        deduplicate_orders(
            sales, "user_key", "channel_id", "order_date", "total_payment_value"
        )
        .groupBy("user_key", "order_date")
        .agg(
            F.min("order_id").alias("order_id"),
            min_by("channel_id", "order_id").alias("channel_id"),
            min_by("total_payment_value", "order_id").alias("payment"),
            count("*").alias("orders"),
            total("total_payment_value").alias("revenue"),
        )
    )
    return (
        daily_orders.withColumn(
            "first_order_date", F.min("order_date").over(Window.partitionBy("user_key"))
        )
        .filter(follows_within("first_order_date", "order_date", horizon_days))
        .groupBy("user_key", "first_order_date")
        .agg(
            *(
                min_by(name, "order_date").alias(name)
                for name in ("order_id", "channel_id", "payment")
            ),
            F.sum("orders").alias("orders"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )


def _build_order_features(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return each order's line count (``lines``) and the category of its highest-priced line."""
    return (
        lookup(
            items.select("order_id", "line_no", "price", "product_key"),
            products,
            "product_key",
        )
        .drop("product_key")
        .distinct()
        .groupBy("order_id")
        .agg(
            count("*").alias("lines"),
            max_by("category_name", sort_key("price", "line_no")).alias(
                "main_category"
            ),
        )
    )
