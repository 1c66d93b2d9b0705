"""Read and write WARC 1.1 response and revisit records, each compressed as a separate gzip member."""

import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Version line and revisit profile URI defined by the WARC specification.
_VERSION = "WARC/1.1"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Non-alphanumeric characters allowed in a URI.
_URI_SAFE_CHARS = "!#$%&'()*+,-./:;=?@[]_~"
_TERMINATOR = b"\r\n\r\n"
_GZIP_WINDOW_BITS = 31


class Record(NamedTuple):
    """An archived page. Revisit records have no ``payload``, only its size and digest."""

    page_id: int
    url: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


class CorruptArchiveError(ValueError):
    """Raised when an archive's contents do not match its headers or manifest."""


def build_page_record(
    page_id: int,
    url: str | None,
    payload: bytes,
    date: str,
    original: tuple | None = None,
) -> bytes:
    """Build a response record, or a revisit record if ``original`` gives the (id, URL) of an identical page.

    The output is deterministic because all headers are derived from the arguments.
    """
    digest = _digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(f"{page_id} {digest}"),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page_id, url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if not original:
        return _serialize_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(f"{original[0]} {digest}"),
        "WARC-Refers-To-Target-URI": _target_uri(*original),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original[0],
    }
    return _serialize_record(headers | revisit_headers, http_headers)


def build_info_record(label: str, date: str) -> bytes:
    """Build the warcinfo record that starts each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{label} {date}"),
        "WARC-Date": date,
    }
    description = b"software: tillwise\r\nformat: WARC File Format 1.1\r\n"
    return _serialize_record(
        headers | {"Content-Type": "application/warc-fields"}, description
    )


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record as a gzip member with no timestamp in its header."""
    return zlib.compress(record, level, _GZIP_WINDOW_BITS)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield page records from an uncompressed stream. Raise :class:`CorruptArchiveError` on a digest mismatch."""
    while version := stream.readline():
        if version.rstrip() != _VERSION.encode():
            raise CorruptArchiveError(f"A record begins with {version[:40]!r}")
        headers = _parse_headers(
            b"\r\n".join(iter(lambda: stream.readline().rstrip(), b""))
        )
        block = stream.read(int(headers.get("Content-Length", 0)))
        if stream.read(len(_TERMINATOR)) != _TERMINATOR or _digest(
            block
        ) != headers.get("WARC-Block-Digest"):
            raise CorruptArchiveError(
                f"Record {headers.get('WARC-Record-ID')} does not match its length and digest"
            )
        if headers["WARC-Type"] != "warcinfo":
            yield _parse_page(headers, block)


def _parse_page(headers: Mapping[str, str], block: bytes) -> Record:
    http_headers, _, payload = block.partition(_TERMINATOR)
    page_fields = (
        int(headers["WARC-Page-ID"]),
        headers["WARC-Target-URI"],
        headers["WARC-Type"],
    )
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    if headers["WARC-Type"] == "revisit":
        return Record(
            *page_fields,
            int(headers["WARC-Refers-To-Page-ID"]),
            int(_parse_headers(http_headers)["Content-Length"]),
            digest,
            None,
        )
    if _digest(payload) != headers["WARC-Payload-Digest"]:
        raise CorruptArchiveError(
            f"The payload of record {headers['WARC-Record-ID']} does not match its digest"
        )
    return Record(*page_fields, None, len(payload), digest, payload)


def _serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    return (
        _serialize_headers(
            _VERSION,
            {
                **headers,
                "WARC-Block-Digest": _digest(block),
                "Content-Length": len(block),
            },
        )
        + block
        + _TERMINATOR
    )


def _serialize_headers(first_line: str, headers: Mapping[str, object]) -> bytes:
    return (
        "\r\n".join(
            [first_line, *(f"{name}: {value}" for name, value in headers.items())]
        ).encode()
        + _TERMINATOR
    )


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    return dict(
        line.split(": ", 1)
        for line in raw_headers.decode().split("\r\n")
        if ": " in line
    )


def _digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page_id: int, url: str | None) -> str:
    """Percent-encode the URL for safe use in a header, falling back to a page id URN if it is missing."""
    return quote(url, _URI_SAFE_CHARS) if url else f"urn:page:{page_id}"
