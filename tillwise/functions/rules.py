"""Single source of truth for the shop's business rules."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, lit, try_element_at, when

from tillwise.functions.columns import ColumnOrName

# Funnel stages, in order.
STAGES = ("session_start", "product_view", "add_to_cart", "checkout_start", "purchase")
SESSION_START, PRODUCT_VIEW, ADD_TO_CART, CHECKOUT_START, PURCHASE = STAGES

# Session ID prefix that marks a converted session.
CONVERTED_PREFIX = "S-"

# Order statuses that generate no revenue.
VOID_STATUSES = ("canceled", "unavailable")

# Repeat purchase window: a customer who orders again within this many days is a repeat customer.
HORIZON_DAYS = 180

# Attribution window: sessions starting within this many days before an order receive credit for it.
LOOK_BACK_DAYS = 30


def is_stage(*stages: str) -> Column:
    """Check whether an event's stage exactly matches one of ``stages``; null if the stage is null."""
    return col("stage").isin(*stages)


def funnel_step() -> Column:
    """Return the 1-based position of an event's stage in :data:`STAGES`, or null for an unknown stage."""
    return coalesce(
        *(when(is_stage(stage), step) for step, stage in enumerate(STAGES, start=1))
    )


def stage_label(step: ColumnOrName) -> Column:
    """Return the stage label for a :func:`funnel_step`."""
    return try_element_at(lit(list(STAGES)), step)


def is_converted(prefix: str = CONVERTED_PREFIX) -> Column:
    return col("session_id").startswith(prefix)


def is_valid_order(void_statuses: Sequence[str] = VOID_STATUSES) -> Column:
    """Check that an order's status is not void. As a filter, this also drops orders with a null status."""
    return ~col("order_status").isin(*void_statuses)


def follows_within(
    earlier: ColumnOrName, later: ColumnOrName, days: int | Column = HORIZON_DAYS
) -> Column:
    """Check whether ``later`` is at most ``days`` after ``earlier``; false if any input is null."""
    return coalesce(datediff(later, earlier) <= days, lit(False))
