"""Tests for deduplication, quarantine and file listing during event stream ingestion."""

from tests.support import collect_as_strings, create_df
from tillwise.sources.files import Folder
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.base import read_inbox
from tillwise.streaming.events import LandEvents


def test_deduplicates_events_without_state_store(spark, tmp_path):
    first_event = ("a", None, "purchase", 5, "2021-01-01 10:00")
    null_timestamp_event = ("a", 1, "purchase", 5, None)
    second_event = ("a", 5, "purchase", None, "2021-01-01 10:00")
    for rows in (
        [first_event, first_event, null_timestamp_event],
        [second_event, null_timestamp_event],
        [first_event, second_event],
    ):
        create_df(spark, "fact_events", rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
    job = LandEvents(Warehouse(spark, tmp_path / "out"))
    query = job.start(read_inbox(spark, tmp_path / "inbox", "fact_events", 1))
    query.awaitTermination()
    assert [progress.stateOperators for progress in query.recentProgress] == [
        [],
        [],
        [],
    ]
    assert sorted(collect_as_strings(job.result())) == [
        "a - purchase 5 2021-01-01 10:00:00 - 2021-01-01",
        "a 5 purchase - 2021-01-01 10:00:00 - 2021-01-01",
    ]
    assert collect_as_strings(job.quarantine.read()) == [
        "a 1 purchase 5 - - missing_stage_timestamp"
    ]


def test_append_does_not_list_date_partitions_individually(
    spark, tmp_path, monkeypatch
):
    def create_events(session_id):
        return create_df(
            spark,
            "fact_events",
            [
                (session_id, 1, "purchase", 5, f"2021-01-{day:02}")
                for day in range(1, 31)
            ],
        )

    job = LandEvents(Warehouse(spark, tmp_path))
    listed_patterns = []
    original_names = Folder.names
    job.apply(create_events("a"), 0)
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder, pattern: listed_patterns.append(pattern)
        or original_names(folder, pattern),
    )
    job.apply(create_events("b"), 1)
    assert len(listed_patterns) < 15
    assert job.result().count() == 60


def test_batch_with_invalid_rows_is_scanned_only_twice(hostile, tmp_path):
    rows = [
        ("a", 1, "purchase", 5, "2021-01-01 10:00"),
        (None, 1, "purchase", 5, "2021-01-02 10:00"),
    ]
    create_df(hostile, "fact_events", rows).write.parquet(str(tmp_path / "inbox"))
    job = LandEvents(Warehouse(hostile, tmp_path / "out"))
    query = job.start(read_inbox(hostile, tmp_path / "inbox", "fact_events"))
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * len(
        rows
    )


def test_quarantines_invalid_rows_once_and_preserves_fields(spark, tmp_path):
    all_null_event = (None,) * 6
    null_session_event = (None, 1, "purchase", 5, "2021-01-02 10:00", 7)
    null_timestamp_event = ("b", None, None, None, None, 7)
    min_date_event = ("", None, None, None, "0001-01-01 10:00", None)
    job = LandEvents(Warehouse(spark, tmp_path))
    for batch_id, rows in enumerate(
        [
            [],
            [all_null_event, all_null_event],
            [min_date_event] * 2,
            [
                min_date_event,
                all_null_event,
                null_session_event,
                null_timestamp_event,
                null_timestamp_event,
            ],
        ]
    ):
        job.apply(create_df(spark, "fact_events", rows), batch_id)
    assert collect_as_strings(job.result()) == [
        " - - - 0001-01-01 10:00:00 - 0001-01-01"
    ]
    assert sorted(collect_as_strings(job.quarantine.read())) == [
        "- - - - - - missing_session_id",
        "- 1 purchase 5 2021-01-02 10:00:00 7 missing_session_id",
        "b - - - - 7 missing_stage_timestamp",
    ]
