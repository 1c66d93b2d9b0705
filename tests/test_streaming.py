"""Compare streaming jobs with a pure Python reference under out-of-order arrival, a crash and a restart."""

import re
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from types import SimpleNamespace
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_shop import BAD_TIMES
from tests.support import (
    collect_as_strings,
    make_calendar_rows,
    list_parquet_files,
    create_df,
    corrupt_files,
    collect_tuples,
)
from tillwise.directory import STREAM_JOBS
from tillwise.functions.rules import STAGES
from tillwise.sources.tables import Tables
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.base import read_inbox


class BruteForceReference:
    """Compute each streaming job's expected output in a method named after the job."""

    def __init__(self, folder):
        self.folder = folder

    def rows(self, table, *non_null_columns):
        records = pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        return [
            SimpleNamespace(**row)
            for row in records
            if all(row[name] is not None for name in non_null_columns)
        ]

    def sales(self):
        dates_by_key = {day.date_key: day.full_date for day in self.rows("dim_date")}
        orders = {
            order.order_id: order for order in self.rows("fact_orders", "order_status")
        }.values()
        valid_orders = [
            o
            for o in orders
            if o.order_status not in ("canceled", "unavailable")
            and o.date_key in dates_by_key
        ]
        return [
            SimpleNamespace(**vars(order), day=dates_by_key[order.date_key])
            for order in valid_orders
        ]

    def placed(self):
        valid_orders = [
            order
            for order in self.rows("raw_orders")
            if order.purchased_at not in BAD_TIMES
        ]
        return [
            SimpleNamespace(
                **vars(order), at=datetime.fromisoformat(order.purchased_at)
            )
            for order in valid_orders
        ]

    def land_events(self):
        events = self.rows("fact_events", "session_id", "stage_timestamp")
        return {
            (*vars(event).values(), event.stage_timestamp.date()) for event in events
        }

    def hourly_traffic(self):
        def get_hour_channel_key(event):
            return (
                event.stage_timestamp.replace(minute=0, second=0, microsecond=0),
                event.channel_id,
            )

        for key, events in group_rows(
            self.rows("fact_events", "stage_timestamp"), get_hour_channel_key
        ).items():
            stages = [event.stage for event in events]
            yield *key, len(stages), *map(
                stages.count, ["session_start", "add_to_cart", "purchase"]
            )

    def channel_funnel(self):
        events = group_rows(
            self.rows("fact_events", "session_id"),
            lambda event: (event.channel_id, event.stage),
        )
        for channel in self.rows("dim_marketing_channel"):
            session_counts = [
                len({event.session_id for event in events[channel.channel_id, stage]})
                for stage in STAGES
            ]
            for stage, count in zip(STAGES, session_counts):
                if count:
                    yield channel.channel_id, stage, channel.channel_name, count, divided(
                        100 * count, session_counts[0]
                    )

    def abandoned_carts(self):
        events = group_rows(
            self.rows("fact_events", "session_id", "stage_timestamp"),
            lambda event: event.stage,
        )
        carts = group_rows(
            events["add_to_cart"],
            lambda event: (event.session_id, event.stage_timestamp),
        )
        for (session_id, cart_time), duplicates in carts.items():
            purchase_times = [
                event.stage_timestamp
                for event in events["purchase"]
                if event.session_id == session_id
            ]
            if not any(
                cart_time <= time <= cart_time + timedelta(hours=1)
                for time in purchase_times
            ):
                yield session_id, cart_time, aggregate_non_null(
                    min, duplicates, "channel_id"
                ), aggregate_non_null(min, duplicates, "user_key")

    def customer_visits(self):
        events = sorted(
            self.rows("fact_events", "user_key", "stage_timestamp"),
            key=lambda e: e.stage_timestamp,
        )
        for user_key, user_events in group_rows(
            events, lambda event: event.user_key
        ).items():
            visits = []
            for event in user_events:
                if not visits or event.stage_timestamp - visits[-1][
                    -1
                ].stage_timestamp > timedelta(minutes=30):
                    visits.append([])
                visits[-1].append(event)
            for visit in visits:
                purchased = any(event.stage == "purchase" for event in visit)
                yield user_key, visit[0].stage_timestamp, visit[
                    -1
                ].stage_timestamp, len(visit), purchased

    def monthly_roas(self):
        spend_by_key = group_rows(
            self.rows("fact_channel_spend"),
            lambda row: (row.year_month, row.channel_id),
        )
        for key, sales in group_rows(
            self.sales(), lambda sale: (f"{sale.day:%Y-%m}", sale.channel_id)
        ).items():
            revenue = aggregate_non_null(sum, sales, "total_payment_value")
            spend = aggregate_non_null(sum, spend_by_key[key], "spend_amount")
            yield *key, len(sales), revenue, spend, divided(revenue, spend)

    def repeat_customers(self):
        sorted_sales = sorted(self.sales(), key=lambda sale: (sale.day, sale.order_id))
        for user_key, sales in group_rows(
            sorted_sales, lambda sale: sale.user_key
        ).items():
            second_order_date = sales[1].day if len(sales) > 1 else None
            is_repeat = int(
                second_order_date is not None
                and (second_order_date - sales[0].day).days <= 180
            )
            if user_key is not None:
                yield user_key, sales[0].channel_id, sales[
                    0
                ].day, second_order_date, sales[-1].day, len(sales), is_repeat

    def order_upsert(self):
        latest_orders = {
            order.order_id: order
            for order in sorted(self.placed(), key=lambda order: order.revision)
        }
        return [
            (o.order_id, o.revision, o.user_key, o.channel_id, o.order_status, o.at)
            for o in latest_orders.values()
        ]

    def order_payments(self):
        payments = group_rows(
            self.rows("raw_payments", "paid_at"), lambda payment: payment.order_id
        )
        for order_id, placed_at in {
            (order.order_id, order.at) for order in self.placed()
        }:
            matched_payments = {
                (p.payment_seq, p.paid_at)
                for p in payments[order_id]
                if placed_at <= p.paid_at <= placed_at + timedelta(days=1)
            }
            for payment in matched_payments or [(None, None)]:
                yield order_id, placed_at, *payment


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def aggregate_non_null(agg_func, rows, column):
    values = [getattr(row, column) for row in rows if getattr(row, column) is not None]
    return agg_func(values) if values else None


def divided(numerator, denominator):
    if numerator is None or not denominator:
        return None
    return (Decimal(numerator) / denominator).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    ) + 0


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_restart_after_crash_does_not_lose_or_duplicate_rows(
    with_its_siblings, hostile, awkward_shop, tmp_path, name
):
    with_its_siblings(
        lambda name: assert_recovers_after_crash(
            hostile, awkward_shop, tmp_path / name, name
        )
    )


def assert_recovers_after_crash(spark, data_dir, tmp_path, name):
    job_class = STREAM_JOBS[name]
    tables = Tables(spark, data_dir)
    for table in job_class.streamed:
        rows = pq.read_table(f"{data_dir}/{table}.parquet")
        (tmp_path / table).mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                rows.take(list(range(part, len(rows), 3))),
                tmp_path / table / f"{part}.parquet",
            )

    applied_batch_ids = []

    class CrashingJob(job_class):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            applied_batch_ids.append(batch_id)
            if applied_batch_ids == [0, 1]:
                raise InterruptedError(
                    "after the tables took the batch, but before Spark noted it"
                )

    def run_job():
        job = CrashingJob(
            Warehouse(spark, tmp_path / "out"),
            *(tables[table] for table in job_class.static),
        )
        return job.catch_up(
            *(read_inbox(spark, tmp_path / table, table, 1) for table in job.streamed)
        )

    with pytest.raises(StreamingQueryException, match="before Spark noted it"):
        run_job()
    result = run_job()
    expected = sorted(getattr(BruteForceReference(data_dir), name)(), key=repr)
    assert sorted(collect_tuples(result), key=repr) == expected
    assert applied_batch_ids == [0, 1, 1, 2]

    table_dir = re.match(rf".*/streams/{name}/\w+", result.inputFiles()[0])[0]
    assert (
        sorted(
            collect_tuples(
                spark.read.parquet(unquote(table_dir)).select(*result.columns)
            ),
            key=repr,
        )
        == expected
    )


def apply_micro_batch(spark, job, batch_id, *rows_per_table):
    """Apply one micro-batch without starting a stream and return the job's output rows as sorted strings."""
    job.apply(
        job.prepare(
            *(create_df(spark, *source) for source in zip(job.streamed, rows_per_table))
        ),
        batch_id,
    )
    return sorted(collect_as_strings(job.result()))


def test_late_purchase_retracts_abandoned_cart_across_month_boundary(spark, tmp_path):
    job = STREAM_JOBS["abandoned_carts"](Warehouse(spark, tmp_path))
    carts = [
        ("a", 1, "add_to_cart", 3, "2021-01-31 23:30"),
        ("a", 1, "add_to_cart", 3, "2021-01-31 23:29:59"),
    ]
    assert len(apply_micro_batch(spark, job, 0, carts)) == 2
    assert apply_micro_batch(
        spark, job, 1, [("a", 1, "purchase", 5, "2021-02-01 00:30")]
    ) == ["a 2021-01-31 23:29:59 1 -"]


def test_late_event_merges_two_visits(spark, tmp_path):
    job = STREAM_JOBS["customer_visits"](Warehouse(spark, tmp_path))
    initial_events = [
        ("a", 1, "purchase", 5, "2021-01-31 23:40", 7),
        ("b", 1, None, None, "2021-02-01 00:40", 7),
    ]
    assert len(apply_micro_batch(spark, job, 0, initial_events)) == 2
    merged_visits = apply_micro_batch(
        spark, job, 1, [("c", 1, None, None, "2021-02-01 00:10", 7)]
    )
    assert merged_visits == ["7 2021-01-31 23:40:00 2021-02-01 00:40:00 3 True"]


def test_late_event_merges_into_multi_day_visit(spark, tmp_path):
    job = STREAM_JOBS["customer_visits"](Warehouse(spark, tmp_path))
    start = datetime(2021, 1, 1)
    apply_micro_batch(
        spark,
        job,
        0,
        [
            ("a", 1, None, None, start + timedelta(minutes=30 * step), 7)
            for step in range(193)
        ],
    )
    merged_visits = apply_micro_batch(
        spark, job, 1, [("b", 1, None, None, "2020-12-31 23:30", 7)]
    )
    assert merged_visits == ["7 2020-12-31 23:30:00 2021-01-05 00:00:00 194 False"]


def make_daily_rows(day):
    date_key = int(day.replace("-", ""))
    stages = [("add_to_cart", 3, f"{day} 12:00"), ("purchase", 5, f"{day} 09:00")]
    key = int(day[-2:]) << 20
    return {
        "fact_events": [("a", 1, *stage, 7) for stage in stages],
        "fact_orders": [(key, key, 1, date_key, "placed", "5.00")],
        "raw_orders": [(key, 1, 7, "AA", 1, "placed", f"{day} 12:00:00")],
        "raw_payments": [(key, 1, "card", "5", f"{day} 13:00")],
    }


@pytest.mark.parametrize(
    "name",
    [name for name in STREAM_JOBS if name not in ("channel_funnel", "monthly_roas")],
)
def test_micro_batch_prunes_unrelated_time_and_key_range_partitions(
    with_its_siblings, spark, tmp_path, name
):
    def assert_prunes_partitions(name):
        job_class = STREAM_JOBS[name]
        dates = create_df(
            spark, "dim_date", make_calendar_rows("2021-01-01", "2021-01-31")
        )
        job = job_class(
            Warehouse(spark, tmp_path / name), *(dates for _ in job_class.static)
        )
        months = ["02", "01", "03"] if name == "hourly_traffic" else ["01"] * 3
        for batch_id, day in enumerate(
            f"2021-{month}-{day}" for month, day in zip(months, ["15", "05", "25"])
        ):
            corrupt_files(list_parquet_files(tmp_path / name))
            job.apply(
                job.prepare(
                    *(
                        create_df(spark, table, make_daily_rows(day)[table])
                        for table in job.streamed
                    )
                ),
                batch_id,
            )
        assert list_parquet_files(tmp_path / name)

    with_its_siblings(assert_prunes_partitions)


def test_late_payment_replaces_unpaid_row(spark, tmp_path):
    job = STREAM_JOBS["order_payments"](Warehouse(spark, tmp_path))
    order = (1, 1, 7, "AA", 1, "placed", "2021-01-31 12:00:00")
    assert apply_micro_batch(spark, job, 0, [order], []) == [
        "1 2021-01-31 12:00:00 - -"
    ]
    payments = [
        (1, 1, "card", "5", "2021-02-01 12:00"),
        (1, 2, "card", "5", "2021-02-01 12:00:01"),
    ]
    assert apply_micro_batch(spark, job, 1, [], payments) == [
        "1 2021-01-31 12:00:00 1 2021-02-01 12:00:00"
    ]


@pytest.mark.parametrize(
    "name, row, reason",
    [
        ("land_events", (None, 1, "purchase", 5, "2021-01-01"), "missing_session_id"),
        ("land_events", ("a", 1, "purchase", 5, None), "missing_stage_timestamp"),
        (
            "order_upsert",
            (1, 1, 7, "AA", 1, "placed", "2021-02-30 00:00:00"),
            "malformed_purchased_at",
        ),
    ],
)
def test_invalid_row_is_quarantined_once_when_batch_is_replayed(
    spark, tmp_path, name, row, reason
):
    job = STREAM_JOBS[name](Warehouse(spark, tmp_path))
    assert (
        apply_micro_batch(spark, job, 0, [row])
        == apply_micro_batch(spark, job, 0, [row])
        == []
    )
    assert collect_as_strings(job.quarantine.read().select("reason")) == [reason]
