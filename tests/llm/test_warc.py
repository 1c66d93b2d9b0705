"""Test that WARC archives round-trip their pages and are written deterministically."""

import gzip
import http.client
import io
import re

import duckdb
import pytest

from tests.llm.support import TextGenerator, collect_by_id, add_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_tuples
from tillwise.llm import jobs
from tillwise.llm.warc import ArchiveLayout, _write_file, read_archive, write_archive
from tillwise.llm.warc_records import (
    CorruptArchiveError,
    build_page_record,
    read_records,
)
from tillwise.plain_sql import get_job_sql
from tillwise.sources.files import Folder

SCHEMA = "page_id BIGINT, url STRING, html STRING"
SMALL_FILES = ArchiveLayout(file_bytes=8000, least_shard_bytes=40_000)


@pytest.fixture
def pages(spark):
    generator = TextGenerator()
    duplicate_html = generator.text(100)
    rows = [
        (n, f"http://example.com/{n}", generator.text(100) if n % 3 else duplicate_html)
        for n in range(200)
    ]
    return create_df(spark, SCHEMA, rows)


def read_archive_files(folder):
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def test_archive_pages_matches_sql_on_sample_pages(spark, large_shop):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{large_shop}/pages.parquet").create_view("pages")
        expected = connection.sql(get_job_sql(jobs.archive_pages)).to_arrow_table()
    assert_same_rows(jobs.archive_pages(spark, large_shop), expected)


def test_edge_case_pages_round_trip(hostile, tmp_path):
    # Page 3 has a synthetic URL and body that mimic WARC headers, to test for header injection.
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a/é b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n"),
    ]
    rows += [(4, "u", "x" * 5_000_000)]
    rows += [
        (5, "u", "é" * 50),
        (-6, "v", "é" * 50),
        (7, "u", "y" * 99),
        (8, "u", "y" * 99),
    ]
    pages_df = add_conflicting_columns(
        create_df(hostile, SCHEMA, [*rows, rows[4], (None, "u", "no id")]),
        "payload shard size",
    )
    write_archive(pages_df, f"{tmp_path}/an archive")
    actual = collect_by_id(read_archive(hostile, f"{tmp_path}/an archive"), "page_id")
    assert {page_id: row["payload"] for page_id, row in actual.items()} == {
        page_id: None if page_id == 5 else (html or "").encode()
        for page_id, _, html in rows
    }
    assert [
        actual[5][name] for name in ("record_type", "refers_to", "payload_bytes")
    ] == ["revisit", -6, 100]
    assert actual[5]["payload_digest"] == actual[-6]["payload_digest"]
    assert (actual[1]["url"], actual[3]["url"]) == (
        "urn:page:1",
        "http://a/%C3%A9%20b%0D%0AWARC-Type:%20x",
    )


def test_archive_parses_with_stdlib_and_keeps_max_html_per_id(spark, tmp_path):
    rows = [
        (1, "u", "a" * 100),
        (1, "u", "é" * 100),
        (2, "v", "é" * 100),
        (3, "w", "short\r\n\r\n"),
    ]
    write_archive(create_df(spark, SCHEMA, rows), str(tmp_path))
    stream = io.BytesIO(
        gzip.decompress(b"".join(read_archive_files(tmp_path).values()))
    )
    records = []
    while version := stream.readline():
        headers = http.client.parse_headers(stream)
        block = stream.read(int(headers["Content-Length"]))
        assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
        records.append(
            (
                headers["WARC-Type"],
                headers["WARC-Target-URI"],
                block.partition(b"\r\n\r\n")[2].decode(),
            )
        )
    page_records = [record for record in records if record[0] != "warcinfo"]
    assert page_records == [
        ("response", "u", "é" * 100),
        ("revisit", "v", ""),
        ("response", "w", "short\r\n\r\n"),
    ]


def test_files_are_sorted_size_limited_and_independent_of_partitioning(pages, tmp_path):
    manifest = (
        write_archive(pages, f"{tmp_path}/one", SMALL_FILES).orderBy("file").collect()
    )
    write_archive(pages.repartition(7), f"{tmp_path}/other", SMALL_FILES)
    files = read_archive_files(tmp_path / "one")
    assert files == read_archive_files(tmp_path / "other") and not list(
        tmp_path.rglob("*.tmp")
    )
    assert {row.file: row.bytes for row in manifest} == {
        name: len(content) for name, content in files.items()
    }
    assert (
        1 < len({row.shard for row in manifest}) < len(files)
        and max(map(len, files.values())) <= 8000
    )

    text = gzip.decompress(b"".join(files.values())).decode()
    assert re.findall(r"\nWARC-Page-ID: (\d+)", text) == [
        str(page_id) for page_id in range(200)
    ]
    (original_id,) = set(re.findall(r"WARC-Refers-To: (\S+)", text))
    assert (
        f"WARC-Type: response\r\nWARC-Record-ID: {original_id}" in text
        and text.count("WARC-Type: revisit") == 66
    )


def test_interrupted_write_is_not_visible_and_succeeds_on_retry(
    spark, pages, tmp_path, monkeypatch
):
    def fail_publish(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish", fail_publish)
        write_archive(pages, str(tmp_path), SMALL_FILES)
    uncommitted_files = read_archive_files(tmp_path)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_archive(spark, str(tmp_path))
    write_archive(pages, str(tmp_path), SMALL_FILES)
    assert (
        read_archive_files(tmp_path) == uncommitted_files
        and read_archive(spark, str(tmp_path)).count() == 200
    )
    with pytest.raises(FileExistsError):
        write_archive(pages, str(tmp_path))


def test_detects_corrupt_records():
    record = build_page_record(
        1, "http://example.com/", b"<p>intact</p>", "2024-01-01T00:00:00Z"
    )
    # Deliberately corrupt the record in two ways: a modified payload and truncation.
    for corrupt_record in (record.replace(b"intact", b"broken"), record[:-6]):
        with pytest.raises(CorruptArchiveError):
            list(read_records(io.BytesIO(corrupt_record)))


def test_rejects_valid_file_that_does_not_match_manifest(spark, pages, tmp_path):
    write_archive(pages, str(tmp_path))
    ((name, content),) = read_archive_files(tmp_path).items()
    # Deliberately change the mtime in the first gzip header, which no checksum inside the file covers.
    (tmp_path / name).write_bytes(content[:4] + b"\x01" + content[5:])
    with pytest.raises(Exception, match="that the manifest lists"):
        collect_tuples(read_archive(spark, str(tmp_path)))


def test_failure_mid_write_leaves_no_temp_file(tmp_path):
    def generate_members_then_fail():
        yield from [(0, None, b"info"), (0, 1, b"page")]
        raise ConnectionError

    with pytest.raises(ConnectionError):
        _write_file(f"file:{tmp_path}", 0, 0, generate_members_then_fail())
    assert not list(tmp_path.iterdir())


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert (
        collect_tuples(write_archive(create_df(spark, SCHEMA, []), str(tmp_path))) == []
    )
    assert collect_tuples(read_archive(spark, str(tmp_path))) == []
