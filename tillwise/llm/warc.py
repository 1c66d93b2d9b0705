"""Read and write web pages as a folder of byte-for-byte reproducible WARC files.

Pages are range-partitioned by ID into shards of similar size, and each shard rolls over to a new file at a compressed
size limit. Tasks write to a temporary file and rename it using its content hash, so retries are idempotent. The
manifest listing the files is published last, atomically, and is the only source of truth for readers.

The folder must be on a file system that both Spark and PyArrow can access from every node.
"""

import gzip
import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
)

from tillwise.llm.frames import hash_bucket, deduplicate_by_key, with_group_totals
from tillwise.llm.tasks import map_records
from tillwise.llm.warc_records import (
    CorruptArchiveError,
    gzip_member,
    build_info_record,
    build_page_record,
    read_records,
)
from tillwise.sources.files import Folder
from tillwise.sources.scratch import materialize, release

MANIFEST = "manifest"
_MANIFEST_SCHEMA = "file STRING, shard INT, records LONG, bytes LONG, sha256 STRING, first_page_id LONG, last_page_id LONG"
_RECORD_SCHEMA = """page_id LONG, url STRING, record_type STRING, refers_to LONG, payload_bytes LONG, payload_digest STRING,
    payload BINARY, file STRING"""
# Approximate size of a record, excluding its payload.
_HEADER_BYTES = 500
# Shard boundaries are quantiles of the sampled page IDs. These limits cap the collected sample at about a million IDs.
_DRAWS_PER_SHARD, _MAX_SHARDS = 16, 1 << 16


@dataclass(frozen=True)
class ArchiveLayout:
    """Settings that, together with the pages, fully determine an archive's bytes. Session config has no effect.

    Files are limited to ``file_bytes`` unless a single record exceeds it. Shards target ``shard_bytes`` uncompressed,
    but shrink to as little as ``least_shard_bytes`` if there would otherwise be fewer than ``min_shards``.
    """

    date: str = "1970-01-01T00:00:00Z"
    file_bytes: int = 10**9
    shard_bytes: int = 8 * 10**9
    least_shard_bytes: int = 10**6
    min_shards: int = 64
    min_revisit_bytes: int = 100
    gzip_level: int = 4

    def shards(self, total_bytes: int) -> int:
        min_parallelism = min(self.min_shards, total_bytes // self.least_shard_bytes)
        return min(
            max(math.ceil(total_bytes / self.shard_bytes), min_parallelism, 1),
            _MAX_SHARDS,
        )


def write_archive(
    pages: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write a WARC record for each row of ``page_id``, ``url`` and ``html``, and return the manifest.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest ID gets a response record and the rest get revisit records
    referring to it. Rows with a null ID are dropped, and rows are deduplicated by ID, keeping the greatest HTML.

    Empty input produces an empty manifest. Raises FileExistsError if the folder already has a manifest. An
    interrupted write to the same folder is resumed.
    """
    spark = pages.sparkSession
    target = Folder(spark, folder)
    if target.names(MANIFEST):
        raise FileExistsError(f"{target.path} holds an archive already")
    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
    )
    pages = deduplicate_by_key(pages, "page_id", "payload")
    size = length("payload")
    digest = unhex(sha2("payload", 256))
    index = materialize(
        pages.select("page_id", "url", size.alias("size"), digest.alias("digest"))
    )

    # Union in revisit markers and sort each just before its page, so payloads are shuffled only once.
    records = pages.unionByName(_find_revisits(index, layout), allowMissingColumns=True)
    boundaries = _compute_shard_boundaries(index, layout)

    @arrow_udf("int")
    def assign_shard(page_ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(boundaries, page_ids.to_numpy()), pa.int32())

    sorted_df = (
        records.withColumn("shard", assign_shard("page_id"))
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("page_id", col("payload").isNotNull())
    )
    target.make()
    temp_name = f"_{MANIFEST}-{uuid.uuid4().hex}.tmp"
    files = map_records(
        sorted_df,
        partial(_write_shards, folder=target.uri, layout=layout),
        _MANIFEST_SCHEMA,
    )
    files.repartition(1).sortWithinPartitions("first_page_id").write.json(
        f"{target.path}/{temp_name}"
    )
    target.publish(MANIFEST, temp_name)
    release(index)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's manifest: one row per ``file`` with its record count, size, checksum and page ID range."""
    return spark.read.schema(_MANIFEST_SCHEMA).json(
        f"{folder}/{MANIFEST}", mode="FAILFAST"
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all page records in an archive, with the fields of :class:`~.warc_records.Record` and the source ``file``.

    Files are streamed. The read fails if a record has an invalid digest or a file does not match the manifest.
    """
    manifest = read_manifest(spark, folder)
    num_partitions = max(manifest.count(), 1)
    return map_records(
        manifest.repartition(num_partitions),
        partial(_read_files, folder=Folder(spark, folder).uri),
        _RECORD_SCHEMA,
    )


def _find_revisits(index: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Return the ``page_id`` of each revisit, with the ID and URL of its ``original``."""
    eligible_df = index.filter(col("size") >= layout.min_revisit_bytes)
    with_original_df = with_group_totals(
        eligible_df, "digest", "page_id", original=F.min(struct("page_id", "url"))
    )
    return with_original_df.filter(col("page_id") != col("original.page_id")).select(
        "page_id", "original"
    )


def _compute_shard_boundaries(index: DataFrame, layout: ArchiveLayout) -> np.ndarray:
    """Return the highest page ID in every shard except the last.

    Spark's range partitioner resamples on each run. Here pages are sampled by ID hash, weighted by size, so the
    boundaries are deterministic for a given set of pages.
    """
    weight = col("size") + _HEADER_BYTES
    total_bytes = index.agg(F.sum(weight)).first()[0] or 0
    num_shards = layout.shards(total_bytes)
    bytes_per_sample = max(total_bytes // (num_shards * _DRAWS_PER_SHARD), 1)
    sampled_df = index.filter(
        hash_bucket(lit(bytes_per_sample), "page_id") < weight
    ).select("page_id")
    page_ids = np.sort(sampled_df.toArrow()["page_id"].to_numpy())
    return (
        np.unique(page_ids[np.arange(1, num_shards) * len(page_ids) // num_shards])
        if len(page_ids)
        else page_ids
    )


def _write_shards(
    rows: Iterable[dict], folder: str, layout: ArchiveLayout
) -> Iterator[tuple]:
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        for file_index, members in groupby(
            _roll_files(_build_gzip_members(shard_rows, layout), shard, layout),
            itemgetter(0),
        ):
            yield _write_file(folder, shard, file_index, members)


def _build_gzip_members(
    rows: Iterable[dict], layout: ArchiveLayout
) -> Iterator[tuple[int, bytes]]:
    """Yield each page's ID and gzip-compressed record."""
    original = None
    for row in rows:
        if row["payload"] is None:
            original = row["original"]["page_id"], row["original"]["url"]
            continue
        record = build_page_record(
            row["page_id"], row["url"], row["payload"], layout.date, original
        )
        yield row["page_id"], gzip_member(record, layout.gzip_level)
        original = None


def _roll_files(
    members: Iterable[tuple[int, bytes]], shard: int, layout: ArchiveLayout
) -> Iterator[tuple]:
    """Yield ``(file_index, page_id, member)``, starting each file with a warcinfo record that has no page ID."""
    file_index, file_size = -1, layout.file_bytes
    for page_id, member in members:
        if file_size + len(member) > layout.file_bytes:
            warcinfo = gzip_member(
                build_info_record(f"{shard} {page_id}", layout.date), layout.gzip_level
            )
            file_index = file_index + 1
            file_size = len(warcinfo)
            yield file_index, None, warcinfo
        file_size += len(member)
        yield file_index, page_id, member


def _write_file(
    folder: str, shard: int, file_index: int, members: Iterator[tuple]
) -> tuple:
    """Write and commit one file, and return its manifest row. The temporary file is deleted on failure."""
    filesystem, path = _open(folder)
    temp_path = f"{path}/_{uuid.uuid4().hex}.tmp"
    warcinfo = next(members)
    first_page = next(members)
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            writer = _HashingStream(stream)
            for num_records, (_, last_page_id, member) in enumerate(
                chain((warcinfo, first_page), members)
            ):
                writer.write(member)
        name = f"pages-{shard:05d}-{file_index:05d}-{writer.sha256[:16]}.warc.gz"
        if filesystem.get_file_info(f"{path}/{name}").type == FileType.NotFound:
            filesystem.move(temp_path, f"{path}/{name}")
    finally:
        with suppress(FileNotFoundError):
            filesystem.delete_file(temp_path)
    return (
        name,
        shard,
        num_records,
        writer.bytes,
        writer.sha256,
        first_page[1],
        last_page_id,
    )


def _read_files(manifest: Iterable[dict], folder: str) -> Iterator[tuple]:
    filesystem, path = _open(folder)
    for entry in manifest:
        with filesystem.open_input_stream(
            f"{path}/{entry['file']}", compression=None
        ) as stream:
            reader, num_records = _HashingStream(stream), 0
            for num_records, record in enumerate(read_records(gzip.open(reader)), 1):
                yield *record, entry["file"]
        if (num_records, reader.bytes, reader.sha256) != (
            entry["records"],
            entry["bytes"],
            entry["sha256"],
        ):
            raise CorruptArchiveError(
                f"{entry['file']} does not have the records, size and digest that the manifest lists"
            )


class _HashingStream:
    """Stream wrapper that tracks the size (``bytes``) and checksum (``sha256``) of all data read or written."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self._digest = hashlib.sha256()
        self.bytes = 0

    @property
    def sha256(self) -> str:
        return self._digest.hexdigest()

    def read(self, size: int) -> bytes:
        return self._note(self._stream.read(size))

    def write(self, content: bytes) -> None:
        self._stream.write(self._note(content))

    def _note(self, content: bytes) -> bytes:
        self._digest.update(content)
        self.bytes += len(content)
        return content


def _open(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and the folder's path within it."""
    scheme = urlsplit(folder).scheme
    if scheme == "file":
        return LocalFileSystem(), folder.removeprefix("file:")
    return FileSystem.from_uri(
        f"s3:{folder.partition(':')[2]}" if scheme == "s3a" else folder
    )
