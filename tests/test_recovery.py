"""Mending malformed records and loading them. All broken text here is made up for the tests."""

import pytest

from tests.support import (
    collect_as_strings,
    write_raw_csv_files,
    create_df,
    collect_tuples,
    write_tables,
)
from tillwise.plans.imports import load_delivery
from tillwise.sources.tables import Tables
from tillwise.streaming.ingest import ingest_delivery
from tillwise.warehouse.jobs import recover_records
from tillwise.warehouse.recovery import (
    AMOUNT_RULES,
    infer_date_order,
    repair_records,
    get_timestamp_rules,
)


def create_string_df(spark, column, values):
    return create_df(spark, f"{column} STRING", [(value,) for value in values])


def test_amount_repair_normalizes_format_without_rounding_or_guessing(spark):
    repairable = {
        " 12.50\n": ("12.50", "padding"),
        "-¤4,5 ": ("-4.5", "padding,currency_sign,decimal_comma"),
        "3.1400": ("3.14", "surplus_zeros"),
    }
    unrepairable = [
        None,
        "",
        " ",
        "NaN",
        "12.505",
        "1,250",
        "1.250",
        "1.250,00",
        "12.50e2",
        "$5",
        "9" * 13 + ",00",
    ]
    actual = collect_tuples(
        repair_records(
            create_string_df(spark, "price", [*repairable, *unrepairable]),
            "raw_order_items",
            AMOUNT_RULES,
        )
    )
    assert {row[0]: row[1:] for row in actual} == repairable | dict.fromkeys(
        unrepairable, (None, None)
    )


def test_timestamp_repair_produces_only_valid_timestamps(hostile):
    repairable = {
        "2021-03-14T02:30:00": ("2021-03-14 02:30:00", "iso_separator"),
        " 03/04/2024 09:05": ("2024-04-03 09:05:00", "padding,day_first,no_seconds"),
        "2024-02-29": ("2024-02-29 00:00:00", "no_time"),
    }
    unrepairable = [
        None,
        "",
        "2023-02-29",
        "04/13/2024",
        "2024-01-01T24:00:00",
        "2024-01-01T10:00:00+02:00",
        "0000-00-00",
    ]
    timestamps_df = create_string_df(
        hostile, "purchased_at", [*repairable, *unrepairable]
    )
    actual = collect_tuples(
        repair_records(timestamps_df, "raw_orders", get_timestamp_rules("day_first"))
    )
    assert {row[0]: row[1:] for row in actual} == repairable | dict.fromkeys(
        unrepairable, (None, None)
    )


@pytest.mark.parametrize(
    ("dates", "order"),
    [
        (["03/04/2024", "13/04/2024"], "day_first"),
        (["03/04/2024", " 04/13/2024 10:00"], "month_first"),
        (["13/04/2024", "04/13/2024"], None),
        (["03/04/2024", "2024-13-01", None], None),
        ([], None),
    ],
)
def test_date_order_is_inferred_only_when_unambiguous(spark, dates, order):
    assert infer_date_order(create_string_df(spark, "purchased_at", dates)) == order


def test_loading_recovered_records_clears_them_from_quarantine_and_loads_pending_items(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    orders = [
        (1, 1, 7, "AA", 1, "placed", "2021-01-05T10:00:00"),
        (2, 1, 8, "AA", 1, "placed", "2021-01-06 10:00:00"),
    ]
    records = {
        "raw_orders": orders,
        "raw_payments": [
            (1, 1, "card", "5"),
            (2, 1, "card", "10"),
            (2, 2, "card", "2,50"),
            (2, 3, "card", "NaN"),
        ]
        * 2,
        "raw_order_items": [(1, 1, 5, "5.00")],
    }
    load_delivery(spark, write_tables(tmp_path / "first", **records), output_dir)
    assert collect_as_strings(Tables(spark, output_dir)["fact_orders"]) == [
        "2 8 1 20210106 placed 10.00"
    ]

    assert recover_records(spark, output_dir, output_dir).count() == 3
    load_delivery(spark, output_dir / "recovered", output_dir)
    # Redelivering the malformed records must not overwrite the repaired versions.
    assert sorted(
        collect_as_strings(
            load_delivery(
                spark, write_tables(tmp_path / "again", **records), output_dir
            )
        )
    ) == [
        "raw_order_items 1 1 1 loaded 2",
        "raw_orders 1 1 2 loaded 2",
        "raw_orders 2 1 1 loaded 1",
        "raw_payments 1 1 1 loaded 2",
        "raw_payments 2 1 1 loaded 1",
        "raw_payments 2 2 2 loaded 2",
        "raw_payments 2 3 1 malformed -",
    ]
    star = Tables(spark, output_dir)
    assert sorted(collect_as_strings(star["fact_orders"])) == [
        "1 7 1 20210105 placed 5.00",
        "2 8 1 20210106 placed 12.50",
    ]
    assert collect_as_strings(star["fact_order_items"]) == ["1 1 7 5 5.00"]
    assert collect_as_strings(recover_records(spark, output_dir)) == [
        "raw_payments 2 3 NaN - -"
    ]


def test_recovers_only_otherwise_valid_records_from_landed_files(spark, tmp_path):
    orders_csv = "1,1,7,AA,2,placed,03/04/2021,\nx,1,7,AA,2,placed,2021-03-04,\n3,,7,AA,2,placed,2021-03-04,\n"
    write_raw_csv_files(tmp_path / "inbox", "monday.csv", raw_orders=orders_csv)
    ingest_delivery(spark, tmp_path / "inbox", tmp_path)
    assert collect_as_strings(recover_records(spark, tmp_path / "landed")) == [
        "raw_orders 1 1 03/04/2021 - -"
    ]
    recover_records(spark, tmp_path / "landed", tmp_path, date_order="month_first")
    assert collect_as_strings(Tables(spark, tmp_path / "recovered")["raw_orders"]) == [
        "1 1 7 AA 2 placed 2021-03-04 00:00:00 -"
    ]
