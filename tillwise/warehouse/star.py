"""Read access to the stored star schema for steps downstream of a load."""

from functools import cached_property

from tillwise.operators.skew import HotKeys
from tillwise.sources.schemas import FOREIGN_KEYS
from tillwise.sources.tables import Tables


class MergedStar(Tables):
    """Tables that cache hot keys for orders and order items, so detection runs once per table across all reports."""

    @cached_property
    def hot_buyers(self) -> HotKeys:
        return HotKeys(self["fact_orders"], "user_key")

    @cached_property
    def hot_in_lines(self) -> HotKeys:
        return HotKeys(self["fact_order_items"], *FOREIGN_KEYS["fact_order_items"])
