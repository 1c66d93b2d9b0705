from pyspark.sql.functions import col

from tests.awkward_shop import BAD_AMOUNTS, BAD_TIMES
from tests.support import collect_as_strings, create_df
from tillwise.functions.dates import (
    date_key,
    micros_between,
    format_year_month,
    calendar_months_between,
    time_bucket_date,
    time_bucket,
)
from tillwise.functions.parsing import parse_amount, parse_time


def parse_all(spark, parser, texts):
    return collect_as_strings(
        create_df(spark, "text STRING", [(text,) for text in texts]).select(
            parser("text")
        )
    )


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(hostile):
    valid_times = ["2024-02-29 23:59:59", "2021-03-14 02:30:00", "0001-01-01 00:00:00"]
    assert parse_all(hostile, parse_time, valid_times + BAD_TIMES) == valid_times + [
        "-"
    ] * len(BAD_TIMES)


def test_parse_amount_accepts_only_plain_decimals(spark):
    parsed = parse_all(
        spark, parse_amount, ["12", "12.5", "-4.00", "007", *BAD_AMOUNTS]
    )
    assert parsed == ["12.00", "12.50", "-4.00", "7.00"] + ["-"] * len(BAD_AMOUNTS)


def test_micros_between_ignores_dst_and_preserves_fractional_seconds(hostile):
    df = create_df(
        hostile,
        "a TIMESTAMP_NTZ, b TIMESTAMP_NTZ",
        [("2021-03-14 02:30", "2021-03-14 03:10:00.000001")],
    )
    assert collect_as_strings(
        df.select(micros_between("a", "b"), micros_between("b", "a"))
    ) == ["2400000001 -2400000001"]


def test_calendar_functions(hostile):
    df = create_df(
        hostile, "a TIMESTAMP_NTZ, b DATE", [("2023-12-31 23:59:59", "2024-02-01")]
    )
    assert collect_as_strings(
        df.select(
            date_key("a"), format_year_month("a"), calendar_months_between("a", "b")
        )
    ) == ["20231231 2023-12 2"]


def test_time_bucket_handles_pre_epoch_timestamps(hostile):
    df = create_df(
        hostile,
        "at TIMESTAMP_NTZ",
        [("1969-12-31 23:59",), ("1970-01-01 00:29:59",), ("1970-01-02",)],
    )
    buckets_df = df.select(time_bucket("at", 30).alias("slot")).select(
        "slot", time_bucket_date(col("slot"), 30)
    )
    assert collect_as_strings(buckets_df) == [
        "-1 1969-12-31",
        "0 1970-01-01",
        "48 1970-01-02",
    ]
