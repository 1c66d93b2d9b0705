"""Predict whether a session will convert, as of its first add-to-cart event."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    floor,
    hour,
    log1p,
    log2,
    min_by,
    when,
)

from tillwise.functions.columns import nulls_last, sort_key
from tillwise.functions.dates import as_date, micros_between
from tillwise.functions.rules import (
    ADD_TO_CART,
    CHECKOUT_START,
    HORIZON_DAYS,
    PRODUCT_VIEW,
    PURCHASE,
    is_stage,
)
from tillwise.models.linear import TEST, TRAIN, fit_probability, predict_probability
from tillwise.operators.joins import lookup
from tillwise.sources.scratch import materialize

FEATURES = (
    "channel",
    "hour",
    "time_in_session",
    "time_since_view",
    "log_views",
    "past_cart",
)


def predict_cart_conversion(
    events: DataFrame, test_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict each cart session's purchase probability, holding out the last ``test_days`` from training."""
    sessions = materialize(build_cart_features(events))
    age_days = datediff(
        sessions.agg(as_date(F.max("cart_at"))).scalar(), as_date("cart_at")
    )
    sessions = sessions.withColumn(
        "split", when(age_days < test_days, TEST).otherwise(TRAIN)
    )
    model = fit_probability(
        sessions.filter(col("split") == TRAIN), FEATURES, "purchased"
    )
    purchase_probability = predict_probability(model, sessions).alias(
        "purchase_probability"
    )
    return sessions.select(
        "session_id", "cart_at", "split", "purchased", purchase_probability
    )


def build_cart_features(events: DataFrame) -> DataFrame:
    """Build ``cart_at``, ``purchased`` and :data:`FEATURES` for each session with a timestamped add-to-cart event.

    Features use only channels, stages and timestamps up to ``cart_at``. The session id string and the customer
    are excluded to avoid target leakage, since both are partly populated after the purchase.
    """
    event_time = col("stage_timestamp")
    carts = (
        events.filter(is_stage(ADD_TO_CART))
        .dropna(subset=["session_id", "stage_timestamp"])
        .groupBy("session_id")
        .agg(
            F.min(event_time).alias("cart_at"),
            min_by("channel_id", sort_key(event_time, *nulls_last("channel_id"))).alias(
                "cart_channel"
            ),
        )
    )
    is_within_cutoff = event_time <= col("cart_at")
    sessions = (
        lookup(
            events.select("session_id", "stage", "stage_timestamp"),
            carts,
            "session_id",
            "inner",
        )
        .groupBy("session_id", "cart_at", "cart_channel")
        .agg(
            count_if(is_stage(PURCHASE)).alias("purchases"),
            count_if(is_within_cutoff & is_stage(PRODUCT_VIEW)).alias("views"),
            count_if(is_within_cutoff & is_stage(CHECKOUT_START, PURCHASE)).alias(
                "later_stages"
            ),
            F.min(when(is_within_cutoff, event_time)).alias("first_at"),
            F.max(when(is_within_cutoff & is_stage(PRODUCT_VIEW), event_time)).alias(
                "viewed_at"
            ),
        )
    )
    return sessions.select(
        "session_id",
        "cart_at",
        (col("purchases") > 0).cast("int").alias("purchased"),
        col("cart_channel").cast("string").alias("channel"),
        hour("cart_at").cast("string").alias("hour"),
        _duration_bucket("first_at").alias("time_in_session"),
        _duration_bucket("viewed_at").alias("time_since_view"),
        log1p("views").alias("log_views"),
        (col("later_stages") > 0).alias("past_cart"),
    )


def _duration_bucket(start_col: str) -> Column:
    """Bin the seconds from ``start_col`` to ``cart_at`` into log2 categories to allow a nonlinear effect."""
    return floor(log2(1 + micros_between(start_col, "cart_at") / 1e6)).cast("string")
