"""Test spelling audits, snapshots and order matching on small synthetic inputs with hand-computed results."""

from tests.support import (
    collect_as_strings,
    make_calendar_rows,
    collect_tuples,
    write_tables,
)
from tillwise.analytics.quality import jobs as quality
from tillwise.analytics.retention.jobs import customer_month_snapshots


def test_spelling_audit_normalizes_case_padding_and_unicode_but_keeps_accents_and_tabs(
    spark, tmp_path
):
    statuses = [
        "canceled",
        " Canceled ",
        " Canceled ",
        "\tcanceled",
        "cancéled",
        "UNAVAILABLE",
        "",
        None,
    ]
    data_dir = write_tables(
        tmp_path,
        dim_date=make_calendar_rows("2021-01-01", "2021-01-01"),
        fact_orders=[
            (n, 1, 1, 20210101, status, "1.00") for n, status in enumerate(statuses)
        ],
        fact_events=[("a", 1, "purchase"), ("a", 1, "PURCHASE"), ("b", 1, "purchase ")],
        dim_products=[(1, "café"), (2, "CAFÉ"), (3, "cafe")],
        fact_order_items=[(1, 1, 1, 2, "2.50")] * 2,
    )
    actual = {
        row[1]: (*row[2:4], str(row[4]), row[5])
        for row in collect_tuples(quality.audit_label_spellings(spark, data_dir))
    }
    assert actual == {
        "canceled": (1, " Canceled ", "1.00", False),
        " Canceled ": (2, " Canceled ", "2.00", True),
        "\tcanceled": (1, "\tcanceled", "1.00", False),
        "cancéled": (1, "cancéled", "1.00", False),
        "UNAVAILABLE": (1, "UNAVAILABLE", "1.00", True),
        "": (1, "", "1.00", False),
        **dict.fromkeys(
            ["purchase", "PURCHASE", "purchase "], (1, "PURCHASE", "None", False)
        ),
        "café": (1, "CAFÉ", "0.00", False),
        "CAFÉ": (1, "CAFÉ", "5.00", False),
        "cafe": (1, "cafe", "0.00", False),
    }
    assert collect_as_strings(quality.leaked_revenue_by_month(spark, data_dir)) == [
        "2021-01 6.00 3 3.00 50.00"
    ]
    assert collect_as_strings(quality.sessions_hidden_by_spelling(spark, data_dir)) == [
        "purchase 1 1"
    ]


def test_snapshot_uses_180_day_lookback_and_counts_distinct_sessions(hostile, tmp_path):
    # Lookback boundary: February 1 is 180 days before July 31, and January 31 is 181 days before it.
    orders = [
        (1, 7, 1, 20210131, "placed", "1.00"),
        *[(2, 7, 1, 20210201, "placed", "-4.00")] * 2,
    ]
    events = [
        ("old", "2020-08-04"),
        ("long", "2021-01-31 23:59"),
        ("long", "2021-02-01"),
        ("late", "2021-09-01"),
    ]
    data_dir = write_tables(
        tmp_path,
        dim_date=make_calendar_rows("2021-01-01", "2021-12-31"),
        fact_orders=[
            *orders,
            (3, 8, 1, 20210801, "placed"),
            (4, None, 1, 20211201, "placed"),
        ],
        fact_events=[
            (session, 1, None, None, event_time, 7) for session, event_time in events
        ],
    )
    assert sorted(
        collect_as_strings(customer_month_snapshots(hostile, data_dir, tmp_path))
    ) == [
        "7 2021-01-31 1 1.00 1 1.00 0 2",
        "7 2021-02-28 2 -3.00 2 -3.00 27 1",
        "7 2021-03-31 2 -3.00 2 -3.00 58 1",
        "7 2021-04-30 2 -3.00 2 -3.00 88 1",
        "7 2021-05-31 2 -3.00 2 -3.00 119 1",
        "7 2021-06-30 2 -3.00 2 -3.00 149 1",
        "7 2021-07-31 2 -3.00 1 -4.00 180 1",
        "7 2021-08-31 2 -3.00 0 0.00 211 0",
        "8 2021-08-31 1 0.00 1 0.00 30 0",
    ]
    assert len(list(tmp_path.glob("customer_month_snapshots/snapshot_date=*"))) == 8


def test_orders_match_purchase_sessions_only_when_one_to_one(spark, tmp_path):
    orders = [(1, 1), (1, 1), (2, 2), (3, 2), (4, 3)]
    purchases = [
        ("S-1", 1, "2021-01-05 23:59"),
        ("S-2", 2, "2021-01-05 08:00"),
        ("S-3", 3, "2021-01-06 00:00"),
    ]
    data_dir = write_tables(
        tmp_path,
        dim_date=make_calendar_rows("2021-01-01", "2021-01-31"),
        fact_orders=[(order, user, 9, 20210105, "placed") for order, user in orders],
        fact_events=[
            (session, 9, "purchase", 5, event_time, user)
            for session, user, event_time in purchases * 2
        ],
    )
    assert sorted(
        collect_as_strings(quality.match_orders_to_sessions(spark, data_dir))
    ) == [
        "- S-2 2 9 2021-01-05 ambiguous",
        "- S-3 3 9 2021-01-06 no_order",
        "1 S-1 1 9 2021-01-05 matched",
        "2 - 2 9 2021-01-05 ambiguous",
        "3 - 2 9 2021-01-05 ambiguous",
        "4 - 3 9 2021-01-05 no_session",
    ]
