"""Test report edge cases on small inputs against hand-calculated results."""

from typing import NamedTuple

import pytest

from tests.support import make_calendar_rows, collect_tuples, write_tables
from tillwise.directory import BATCH_JOBS

START = "session_start"
VIEW = "product_view"
CART = "add_to_cart"
CHECKOUT = "checkout_start"
BUY = "purchase"
DATES = make_calendar_rows("2021-01-01", "2022-12-31")


class Example(NamedTuple):
    tables: dict[str, list[tuple]]
    rows: list[str]


def make_order(order_id, user_key, order_date, amount="10", channel=1, status="placed"):
    return order_id, user_key, channel, int(order_date.replace("-", "")), status, amount


def make_event(session_id, stage, event_time, channel=1, user_key=None):
    return (
        session_id,
        channel,
        stage,
        None,
        event_time if "-" in event_time else f"2021-01-31 {event_time}",
        user_key,
    )


# Customer 7 has touchpoints 31, 30 and 0 days before the order (two tied on timestamp), and one the day after.
ATTRIBUTION_TABLES = {
    "fact_orders": [
        *[make_order(1, 7, "2021-02-01", "90")] * 2,
        make_order(2, None, "2021-02-01", "5"),
    ],
    "fact_events": [
        make_event("a", START, "2021-01-01 23:59:59", 1, 7),
        *[make_event("b", START, "2021-01-02 00:00:00", 2, 7)] * 2,
        *(
            make_event("c", START, "2021-02-01 23:00:00", channel, 7)
            for channel in (4, 3)
        ),
        make_event("d", START, "2021-02-02 00:00:00", 5, 7),
    ],
}

EXAMPLES = {
    # Session a adds to cart before viewing, so it drops off after the view. Session b has three stages at one timestamp.
    "ordered_funnel": Example(
        {
            "fact_events": [
                *(
                    make_event("a", stage, f"10:0{n}")
                    for n, stage in enumerate([START, CART, VIEW, CHECKOUT])
                ),
                *(make_event("b", stage, "23:59") for stage in (START, VIEW, CART)),
                make_event("b", BUY, "2021-02-01 00:10"),
                make_event("c", VIEW, "10:00"),
            ]
        },
        [
            "2021-01-01 1 1 session_start 2 -",
            "2021-01-01 1 2 product_view 2 1",
            "2021-01-01 1 3 add_to_cart 1 0.5",
            "2021-01-01 1 4 checkout_start 0 0",
            "2021-01-01 1 5 purchase 0 -",
        ],
    ),
    "stage_transitions": Example(
        {
            "fact_events": [
                *(
                    make_event("a", VIEW, time)
                    for time in ("10:01", "10:01", "10:02", "10:03")
                ),
                *(
                    make_event("a", START, "10:00"),
                    make_event("b", START, "10:00"),
                    make_event("b", None, "10:01"),
                ),
            ]
        },
        [
            "product_view - 1 1 0.3333",
            "product_view product_view 2 1 0.6667",
            "session_start - 1 1 0.5",
            "session_start product_view 1 1 0.5",
        ],
    ),
    # The durations are -60, 0.5, 60 and 600 seconds, so the median is the second of four.
    "time_to_purchase_percentiles": Example(
        {
            "fact_events": [
                *(
                    make_event(session, START, "10:00")
                    for session in ("S-0", "S-1", "S-2", "S-3", "S-4", "s-5")
                ),
                *(
                    make_event(f"S-{n}", BUY, time)
                    for n, time in enumerate(["09:59", "10:00:00.5", "10:01", "10:10"])
                ),
                *(make_event("S-1", BUY, "11:00"), make_event("s-5", BUY, "12:00")),
            ]
        },
        ["1 4 0.5 600 600"],
    ),
    "last_touch_attribution": Example(
        ATTRIBUTION_TABLES,
        ["1 2021-02-01 1 90.00 2021-02-01 23:00:00 3", "2 2021-02-01 1 5.00 - -"],
    ),
    "linear_attribution": Example(
        ATTRIBUTION_TABLES,
        [
            "2021-02 - 1 5",
            "2021-02 2 0.3333 30",
            "2021-02 3 0.3333 30",
            "2021-02 4 0.3333 30",
        ],
    ),
    # A touchpoint's weight decays to a quarter after two weeks.
    "time_decay_attribution": Example(
        {
            "fact_orders": [make_order(1, 7, "2021-01-31", "100")],
            "fact_events": [
                make_event("a", START, "2021-01-17 10:00", 1, 7),
                make_event("b", START, "10:00", 2, 7),
            ],
        },
        ["2021-01 1 0.2 20", "2021-01 2 0.8 80"],
    ),
    # Channel 1's cohort breaks even at exactly 30 in March via another channel. A later refund does not reset payback.
    "cac_payback": Example(
        {
            "fact_orders": [
                *(
                    make_order(1, 7, "2021-01-31"),
                    make_order(2, 7, "2021-03-01", "20", 2),
                    make_order(3, 7, "2021-04-01", "-5"),
                ),
                *(
                    make_order(4, 8, "2021-01-05", channel=2),
                    make_order(5, 9, "2021-01-05", channel=3),
                ),
            ],
            "fact_channel_spend": [
                *[(1, "2021-01", "15")] * 2,
                (2, "2021-01", "10.01"),
                (3, "2021-01", "0"),
            ],
        },
        ["1 2021-01 1 30.00 25.00 2", "2 2021-01 1 10.01 10.00 -"],
    ),
    # With three customers, ranking above 0, 1 or 2 others gives a score of 1, 2 or 4.
    "rfm_scores": Example(
        {
            "fact_orders": [
                *(
                    make_order(1, 7, "2021-01-01", "30"),
                    make_order(2, 8, "2021-01-11"),
                    make_order(2, 8, "2021-01-11"),
                ),
                *(
                    make_order(3, 9, "2021-01-02", None),
                    make_order(4, 9, "2021-01-11", None),
                ),
            ]
        },
        ["7 10 1 30.00 1 1 4", "8 0 1 10.00 2 1 2", "9 0 2 0.00 2 4 1"],
    ),
    # Customer 1 reorders on day 0 and customer 2 on day 10, the same day customer 3 is censored.
    "repeat_survival_curve": Example(
        {
            "fact_orders": [
                *(
                    make_order(1, 1, "2021-01-01"),
                    make_order(2, 1, "2021-01-01"),
                    make_order(3, 4, "2021-01-01"),
                ),
                *(
                    make_order(4, 2, "2021-01-11"),
                    make_order(5, 2, "2021-01-21"),
                    make_order(6, 3, "2021-01-11"),
                ),
            ]
        },
        ["1 0 4 1 0 0.75", "1 10 3 1 1 0.5", "1 20 1 0 1 0.5"],
    ),
    # A customer with a null state has one order item in January and one with no matching order.
    "revenue_drilldown": Example(
        {
            "fact_orders": [make_order(1, 7, "2021-01-01", status="canceled")] * 2,
            "fact_order_items": [
                (1, 1, 7, 5, "2"),
                (2, 1, 7, 5, None),
                (1, 2, 7, 99, "50"),
            ],
            "dim_users": [(7, None, None)],
            "dim_products": [(5, "toys")],
        },
        [
            f"{by_state} {by_category} {by_month} - {category} {metrics}"
            for by_state in (False, True)
            for by_category, category in ((False, "-"), (True, "toys"))
            for by_month, metrics in (
                (False, "- 2 1 2.00"),
                (True, "- 1 1 -"),
                (True, "2021-01 1 1 2.00"),
            )
        ],
    ),
    "revenue_bridge": Example(
        {
            "fact_orders": [
                *(
                    make_order(1, 7, "2021-01-01"),
                    make_order(2, 7, "2021-02-01", "25"),
                    make_order(3, 7, "2021-03-01", "20"),
                ),
                *(
                    make_order(4, 8, "2021-01-31", "3"),
                    make_order(5, 8, "2021-03-01", "4"),
                ),
            ]
        },
        [
            "2021-01-01 0.00 13.00 0.00 0.00 0.00 0.00 13.00",
            "2021-02-01 13.00 0.00 0.00 15.00 0.00 -3.00 25.00",
            "2021-03-01 25.00 0.00 4.00 0.00 -5.00 0.00 24.00",
        ],
    ),
    # January's basket rises from 20 to 30 and February's from 40 to 50, so the Fisher index is sqrt(1.5 * 1.25) = 1.3693.
    "price_index": Example(
        {
            "fact_orders": [
                make_order(1, 7, "2021-01-01"),
                make_order(2, 7, "2021-02-01"),
            ],
            "fact_order_items": [
                *(
                    (1, 1, 7, 5, "10"),
                    (1, 2, 7, 6, "10"),
                    (2, 1, 7, 5, "20"),
                    (2, 2, 7, 9, "999"),
                ),
                *((2, line_no, 7, 6, "10") for line_no in (3, 4, 5)),
            ],
        },
        ["2021-01-01 2 0 - 100", "2021-02-01 5 2 1.3693 136.931"],
    ),
    # For 10, 10 and 40, absolute differences sum to 120 over nine pairs, so Gini = (120 / 9) / (2 * mean) = 1/3.
    "revenue_concentration": Example(
        {
            "fact_orders": [
                make_order(n, n, "2021-06-01", amount)
                for n, amount in enumerate(["10", "10", "40", "0"])
            ]
        },
        ["2021 3 60.00 0.3333 0.02 0.2"],
    ),
    "payment_mix": Example(
        {
            "raw_orders": [(1, 1, 7, "AA", 1, "placed", "2021-01-01 12:00:00")],
            "raw_payments": [
                *[(1, 1, "card", "1", "2021-01-02 12:00")] * 2,
                *(
                    (1, 2, "card", "2", "2021-01-03 12:00"),
                    (1, 3, "card", "4", "2021-01-01 11:59"),
                ),
                *(
                    (1, 4, "card", "8,0", "2021-01-01 12:00"),
                    (2, 1, "card", "16", "2021-01-01 12:00"),
                ),
            ],
        },
        ["card 3 7.00 1 50.00 36"],
    ),
    "monthly_scorecard": Example(
        {
            "fact_orders": [
                make_order(1, 7, "2021-01-31", "40"),
                *[make_order(2, 7, "2022-01-01", "50")] * 2,
            ],
            "fact_events": [
                make_event("a", START, "10:00"),
                make_event("a", START, "11:00"),
            ],
            "fact_channel_spend": [
                (1, "2021-01", "10"),
                (2, "2021-01", "6"),
                (1, "2022-01", "20"),
            ],
        },
        [
            "2021-01 1 1 1 40.00 16.00 16.00 2.50 -",
            "2022-01 0 1 0 50.00 20.00 - 2.50 25.00",
        ],
    ),
    "channel_switching": Example(
        {
            "fact_orders": [
                make_order(n, 7, f"2021-01-0{n}", channel=c)
                for n, c in ((1, 1), (2, 1), (5, None), (9, 1))
            ]
        },
        ["- 1 1 4.00 1", "1 - 1 3.00 0.5", "1 1 1 1.00 0.5"],
    ),
    # Conversion rates of 1 and 0 over two sessions each give a standard error of 0.5. The Wilson bound is 2 / (2 + 1.96^2).
    "conversion_significance": Example(
        {
            "fact_events": [
                *(
                    make_event(session, stage, "10:00")
                    for session in "ab"
                    for stage in (START, BUY)
                ),
                *(
                    make_event(session, START, "10:00", channel)
                    for session, channel in zip("cde", (2, 2, 9))
                ),
            ],
            "dim_marketing_channel": [(1, "one", "Paid"), (2, "two", "Paid")],
        },
        ["1 2 2 1 0.3424 1 2", "2 2 0 0 0 0.6576 -2"],
    ),
}


def format_sorted_rows(df):
    def format_value(value):
        return (
            "-"
            if value is None
            else f"{round(value, 4):g}" if isinstance(value, float) else str(value)
        )

    return sorted(" ".join(map(format_value, row)) for row in collect_tuples(df))


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_matches_worked_example(with_its_siblings, spark, tmp_path, name):
    def assert_matches_example(name):
        data_dir = write_tables(
            tmp_path / name, dim_date=DATES, **EXAMPLES[name].tables
        )
        assert format_sorted_rows(BATCH_JOBS[name](spark, data_dir)) == sorted(
            EXAMPLES[name].rows
        )

    with_its_siblings(assert_matches_example)


def test_attribution_includes_pre_login_touchpoint_after_identity_stitching(
    spark, tmp_path
):
    events = [make_event("a", START, "10:00", 2), make_event("a", BUY, "10:05", 2, 7)]
    shared_session_events = [
        make_event("b", START, "11:00", 3),
        make_event("b", VIEW, "11:01", 3, 7),
        make_event("b", VIEW, "11:02", 3, 8),
    ]
    data_dir = write_tables(
        tmp_path,
        dim_date=DATES,
        fact_orders=[make_order(1, 7, "2021-01-31")],
        fact_events=events + shared_session_events,
    )
    assert format_sorted_rows(
        BATCH_JOBS["stitch_customers"](spark, data_dir, data_dir)
        .filter("stitched")
        .select("session_id")
    ) == ["a"]
    assert format_sorted_rows(BATCH_JOBS["linear_attribution"](spark, data_dir)) == [
        "2021-01 - 1 10"
    ]
    expected = {
        "linear_attribution": "2021-01 2 1 10",
        "time_decay_attribution": "2021-01 2 1 10",
        "last_touch_attribution": "1 2021-01-31 1 10.00 2021-01-31 10:00:00 2",
        "markov_attribution": "2 1 1 1",
    }
    for name, row in expected.items():
        assert format_sorted_rows(
            BATCH_JOBS[name](spark, data_dir, stitched_dir=data_dir)
        ) == [row]
