"""All jobs by name, for the command line."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillwise.analytics.estimates import jobs as estimates
from tillwise.analytics.funnel import jobs as funnel
from tillwise.analytics.marketing import jobs as marketing
from tillwise.analytics.products import jobs as products
from tillwise.analytics.quality import jobs as quality
from tillwise.analytics.retention import jobs as retention
from tillwise.analytics.revenue import jobs as revenue
from tillwise.models import jobs as models
from tillwise.plans import imports
from tillwise.plans import jobs as plans
from tillwise.streaming.base import StreamJob
from tillwise.streaming.carts import AbandonedCarts
from tillwise.streaming.events import ChannelFunnel, HourlyTraffic, LandEvents
from tillwise.streaming.orders import MonthlyRoas, OrderUpsert, RepeatCustomers
from tillwise.streaming.payments import OrderPayments
from tillwise.streaming.visits import CustomerVisits
from tillwise.views import customers, events, lines, orders, totals
from tillwise.warehouse import jobs as warehouse


def _discover_public_functions(
    *modules: ModuleType,
) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


# Each takes a session and the folder of the input tables.
BATCH_JOBS = _discover_public_functions(
    plans,
    imports,
    warehouse,
    funnel,
    marketing,
    revenue,
    retention,
    products,
    quality,
    estimates,
    models,
) | _discover_public_functions(events, orders, customers, lines, totals)

STREAM_JOBS: dict[str, type[StreamJob]] = {
    job.name: job
    for job in (
        LandEvents,
        ChannelFunnel,
        HourlyTraffic,
        AbandonedCarts,
        CustomerVisits,
        MonthlyRoas,
        OrderPayments,
        OrderUpsert,
        RepeatCustomers,
    )
}
