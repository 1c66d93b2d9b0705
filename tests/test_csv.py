"""Tests for CSV readers, exports and ingestion. All malformed files are synthetic test data."""

from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    collect_as_strings,
    assert_same_rows,
    make_calendar_rows,
    list_parquet_files,
    write_raw_csv_files,
    create_df,
    collect_tuples,
    write_file,
    write_tables,
)
from tillwise.analytics.retention.jobs import order_churn_summary
from tillwise.directory import BATCH_JOBS
from tillwise.sources.csv_files import (
    CsvExport,
    ExportError,
    read_channels,
    read_translations,
)
from tillwise.sources.schemas import STAR_TABLES
from tillwise.sources.tables import Tables
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.ingest import LandCsv, ingest_delivery
from tillwise.warehouse.jobs import build_fact_orders, export_star_csv

CHANNEL_HEADER = (
    "channel_id,channel_name,channel_type,avg_cost_per_session,acquisition_weight\n"
)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_channels_casts_types_and_preserves_text(spark, tmp_path, line_end):
    text = CHANNEL_HEADER + '1," a, ""b"" ",,0,0.5\n2,é\\,x,3.1,\n'
    path = write_file(tmp_path / "c.csv", text.replace("\n", line_end))
    assert collect_as_strings(read_channels(spark, path)) == [
        '1  a, "b"  - 0.00 0.50',
        "2 é\\ x 3.10 -",
    ]


@pytest.mark.parametrize(
    "number", ["abc", '"1,5"', "1.005", "1e3", " 1", "NaN", "9" * 20]
)
def test_rejects_file_with_malformed_number(spark, tmp_path, number):
    path = write_file(
        tmp_path / "c.csv", f"{CHANNEL_HEADER}1,a,b,1,1\n2,a,b,{number},1\n"
    )
    with pytest.raises(Exception, match="avg_cost_per_session is not a decimal"):
        read_channels(spark, path)


@pytest.mark.parametrize(
    "header", ["name,english", "product_category_name", "product_category_name,x,y"]
)
def test_rejects_file_with_invalid_header(spark, tmp_path, header):
    with pytest.raises(Exception, match="header"):
        read_translations(spark, write_file(tmp_path / "t.csv", f"{header}\na,b\n"))


def test_handles_byte_order_mark_and_missing_trailing_newline(spark, tmp_path):
    text = (
        "\ufeffproduct_category_name,product_category_name_english\nlivros,boks\npc,pc"
    )
    lookup_df = read_translations(spark, write_file(tmp_path / "t.csv", text))
    assert (lookup_df.columns[0], collect_tuples(lookup_df)) == (
        "product_category_name",
        [("livros", "boks"), ("pc", "pc")],
    )


def test_churn_export_overwrites_single_sorted_file(spark, tmp_path, empty_shop):
    def read_export_text():
        (file,) = (tmp_path / "out/exports/order_churn_summary").rglob("*.csv")
        assert file.name == "order_churn_summary.csv"
        return file.read_text()

    orders = [
        (1, 1, 1, 20210301, "placed"),
        (2, 1, 1, 20210105, "placed"),
        (3, 2, 1, 20210106, "placed"),
    ]
    data_dir = write_tables(
        tmp_path / "shop",
        fact_orders=orders,
        dim_date=make_calendar_rows("2021-01-01", "2021-03-31"),
    )
    header = "cohort_month,orders,churned_after,churn_rate_pct\n"
    order_churn_summary(spark, data_dir, tmp_path / "out")
    assert (
        read_export_text() == header + "2021-01-01,2,1,50.00\n2021-03-01,1,1,100.00\n"
    )
    order_churn_summary(spark, empty_shop, tmp_path / "out")
    assert read_export_text() == header


EXPORT_PATHS = {
    "order_churn_summary": "exports/order_churn_summary",
    "export_aov_trend": "exports/aov_trend",
    "export_star_csv": "exports/dim_date",
    "dashboard_line_extract": "dashboard_lines",
    "store_daily_revenue": "daily_revenue",
}


@pytest.mark.parametrize("name", EXPORT_PATHS)
def test_direct_read_returns_only_latest_run_output(
    with_its_siblings, spark, awkward_shop, data_root, tmp_path, name
):
    def check(name):
        job = BATCH_JOBS[name]
        output_dir = f"{tmp_path}/{EXPORT_PATHS[name]}"
        data_dir = str(data_root / "sf0.001")
        job(spark, awkward_shop, tmp_path)
        result_df = job(spark, data_dir, tmp_path)
        expected_df = (
            Tables(spark, data_dir)["dim_date"]
            if name == "export_star_csv"
            else result_df
        )
        actual_df = (
            spark.read.csv(output_dir, header=True)
            if "exports" in output_dir
            else spark.read.parquet(output_dir)
        )
        assert actual_df.drop("order_month").columns == expected_df.columns
        assert sorted(collect_as_strings(actual_df.drop("order_month"))) == sorted(
            collect_as_strings(expected_df)
        )

    with_its_siblings(check)


def test_exported_tables_round_trip_with_empty_strings_as_null(
    hostile, awkward_shop, tmp_path
):
    export_star_csv(hostile, awkward_shop, tmp_path)
    for name in STAR_TABLES:
        exported_df = Warehouse(hostile, tmp_path).export(name).read()
        assert_same_rows(
            exported_df, Tables(hostile, awkward_shop)[name].replace("", None)
        )


def test_export_with_special_characters_is_published_with_control_totals(
    spark, tmp_path
):
    texts = [None, "", " ", '"', '""', ",", "\\", '\\"', "#a", "a\nb", "a\r\nb", "\r"]
    texts += ["a\x00b", "\x00", "\ufeffa", "🙂"]
    df = create_df(
        spark,
        "note STRING, price DECIMAL(18,2)",
        [(text, "0.10") for text in texts] + [(None, None)],
    )
    export = Warehouse(spark, tmp_path).export("notes").replace(df)
    assert_same_rows(export.read(), df.replace("", None))
    assert export.control_totals()._replace(checksum=0) == (
        17,
        4,
        0,
        {"price": Decimal("1.60")},
    )


@pytest.mark.parametrize("damage", [("b,2.00\n", ""), ("2.00", "2.01"), ("b,", "c,")])
def test_corrupted_export_is_not_published(spark, tmp_path, damage):
    class CorruptedCsvExport(CsvExport):
        def _write(self, df, staging_dir):
            super()._write(df, staging_dir / "_whole")
            (file,) = Path(staging_dir.path).glob("_whole/*.csv")
            write_file(
                Path(staging_dir.path) / file.name, file.read_text().replace(*damage)
            )

    prices_df = create_df(
        spark, "name STRING, price DECIMAL(18,2)", [("a", "1.00"), ("b", "2.00")]
    ).coalesce(1)
    CsvExport(spark, tmp_path, "prices").replace(prices_df.limit(1))
    with pytest.raises(ExportError):
        CorruptedCsvExport(spark, tmp_path, "prices").replace(prices_df)
    assert (tmp_path / "prices/prices.csv").read_text() == "name,price\na,1.00\n"


def test_ingests_each_file_exactly_once(hostile, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    write_raw_csv_files(
        input_dir,
        "monday.csv",
        raw_orders='1,1,7,AA,2,placed,2021-03-14 02:30:00," a ""b"",\nc\\"\n2,1,7,AA,2,placed,14/03/2021,\nx,1\n',
        raw_payments="1,1,card,12.5,2021-03-14 02:31:00\n1,2,card,,\n",
    )
    first_run_df = ingest_delivery(hostile, input_dir, output_dir)
    assert sorted(collect_as_strings(first_run_df)) == [
        "raw_orders - 1 - - - True",
        'raw_orders 1 1 2021-03-14 02:30:00 -  a "b",\nc\\ False',
        "raw_orders 2 1 - - - True",
        "raw_payments 1 1 - 12.50 - False",
        "raw_payments 1 2 - - - True",
    ]
    quarantine_df = hostile.read.parquet(f"{output_dir}/landed/quarantine/raw_orders")
    assert sorted(
        collect_as_strings(
            quarantine_df.select("reason", "purchased_at", "unreadable_record", "file")
        )
    ) == [
        "malformed_purchased_at 14/03/2021 - monday.csv",
        "unreadable_record - x,1 monday.csv",
    ]
    assert_same_rows(ingest_delivery(hostile, input_dir, output_dir), first_run_df)

    write_raw_csv_files(input_dir, "tuesday.csv", raw_payments="1,3,card,-4,\n")
    assert ingest_delivery(hostile, input_dir, output_dir).count() == 6
    assert collect_as_strings(build_fact_orders(hostile, output_dir / "landed")) == [
        "1 7 2 20210314 placed 8.50"
    ]


@pytest.mark.parametrize(
    "not_yet_written", [["commits"], ["commits", "_spark_metadata"]]
)
def test_direct_read_returns_each_record_once_after_crash_recovery(
    spark, tmp_path, not_yet_written
):
    def ingest_file(file_name, lines):
        write_raw_csv_files(tmp_path / "inbox", file_name, raw_order_items=lines)
        for is_quarantine in (False, True):
            LandCsv(
                Warehouse(spark, tmp_path), tmp_path / "inbox", "raw_order_items"
            ).catch_up(is_quarantine)

    ingest_file("monday.csv", "1,1,5,2.50\n1,1,5,2.50\n2,1,5,free\n")
    # Simulate a crash after the data files are written: the commit log entry, and optionally the sink metadata, is missing.
    for log_file in [
        file for log_dir in not_yet_written for file in tmp_path.rglob(f"{log_dir}/*0*")
    ]:
        log_file.unlink()
    ingest_file("tuesday.csv", "3,1,5,4\n")
    for name, expected_ids in (
        ("raw_order_items", ["1", "1", "3"]),
        ("quarantine/raw_order_items", ["2"]),
    ):
        assert (
            sorted(
                collect_as_strings(
                    spark.read.parquet(f"{tmp_path}/landed/{name}").select("order_id")
                )
            )
            == expected_ids
        )
    assert len(list_parquet_files(tmp_path / "landed/raw_order_items")) == 1 + len(
        not_yet_written
    )


def test_invalid_header_rejects_entire_batch(spark, tmp_path):
    write_raw_csv_files(
        tmp_path / "inbox",
        "good.csv",
        raw_orders="1,1,7,AA,2,placed,2021-03-14 02:30:00,\n",
    )
    swapped_csv = "revision,order_id,user_key,customer_state,channel_id,order_status,purchased_at,note\n1,2,,,,,,\n"
    write_file(tmp_path / "inbox" / "raw_orders" / "swapped.csv", swapped_csv)
    with pytest.raises(Exception, match="header"):
        ingest_delivery(spark, tmp_path / "inbox", tmp_path / "out")
    assert Tables(spark, tmp_path / "out/landed")["raw_orders"].isEmpty()


def test_quarantines_records_with_missing_key(spark, tmp_path):
    write_raw_csv_files(
        tmp_path / "inbox",
        "lines.csv",
        raw_order_items=",1,5,2.50\n1,,5,2.50\n1,1,,2.50\n",
    )
    assert (
        ingest_delivery(spark, tmp_path / "inbox", tmp_path / "out")
        .filter("NOT quarantined")
        .count()
        == 1
    )
    quarantine_df = spark.read.parquet(
        f"{tmp_path}/out/landed/quarantine/raw_order_items"
    )
    assert sorted(collect_as_strings(quarantine_df.select("reason"))) == [
        "missing_line_no",
        "missing_order_id",
    ]
