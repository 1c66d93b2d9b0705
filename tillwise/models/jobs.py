"""Model training, scoring and evaluation jobs over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.analytics.sales import load_sales
from tillwise.functions.rules import HORIZON_DAYS
from tillwise.models import (
    carts,
    evaluation,
    forecast,
    marketing_mix,
    new_customers,
    recommender,
    segments,
)
from tillwise.models.registry import load_model, save_model
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Tables
from tillwise.sources.warehouse import Warehouse


def predict_churn(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a churn model (no repeat order within 180 days), then score every customer."""
    customers = _load_customer_features(Tables(spark, data_dir))
    warehouse = Warehouse(spark, out_dir)
    save_model(warehouse, "churn", new_customers.fit_churn(customers))
    return new_customers.score_churn(load_model(warehouse, "churn"), customers)


def churn_model_quality(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Evaluate the churn model's ranking and calibration on customers with a known outcome.

    Load the model from the warehouse at ``model_dir`` if given; otherwise fit a new one.
    """
    customers = _load_customer_features(Tables(spark, data_dir))
    model = (
        load_model(Warehouse(spark, model_dir), "churn")
        if model_dir
        else new_customers.fit_churn(customers)
    )
    predictions = new_customers.score_churn(model, customers)
    return evaluation.evaluate_probabilities(
        predictions, "is_churned_180d", "churn_probability"
    )


def predict_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's 180-day repeat revenue from their first order."""
    customers = _load_customer_features(Tables(spark, data_dir))
    return new_customers.score_repeat_revenue(
        new_customers.fit_repeat_revenue(customers), customers
    )


def predict_cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each cart's purchase probability to identify carts at risk of abandonment."""
    return carts.predict_cart_conversion(Tables(spark, data_dir)["fact_events"])


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.cluster_customers(load_sales(Tables(spark, data_dir)))


def recommend_products(
    spark: SparkSession, data_dir: str, holdout_days: int = HORIZON_DAYS
) -> DataFrame:
    """Recommend ten new products per customer. By default, the last 180 days are held out for evaluation."""
    tables = Tables(spark, data_dir)
    purchases = recommender.get_training_purchases(
        load_sales(tables), tables["fact_order_items"], holdout_days
    )
    return recommender.recommend_products(purchases)


def forecast_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each channel's daily revenue for the next four weeks and backtest on the last four."""
    tables = Tables(spark, data_dir)
    return forecast.forecast_channel_revenue(
        load_sales(tables), tables["dim_marketing_channel"]
    )


def marketing_mix_budget(
    spark: SparkSession, data_dir: str, budget: float | None = None
) -> DataFrame:
    """Allocate next quarter's budget (default: last quarter's spend), given adstock, saturation and seasonality."""
    tables = Tables(spark, data_dir)
    return marketing_mix.marketing_mix_budget(
        load_sales(tables),
        tables["fact_channel_spend"],
        tables["dim_marketing_channel"],
        budget,
    )


def _load_customer_features(tables: Tables) -> DataFrame:
    return materialize(
        new_customers.build_customer_features(
            load_sales(tables),
            tables["dim_users"],
            tables["fact_order_items"],
            tables["dim_products"],
        )
    )
