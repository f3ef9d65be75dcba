"""WARC 1.1 response and revisit records, each compressed as a separate gzip member."""

from __future__ import annotations

import re
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator
from hashlib import sha1
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for a null URL, since every response requires a target URI.
UNKNOWN_URL = "urn:x-unknown"
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, payload binary, stated_digest string, "
    "refers_to bigint, refers_to_url string"
)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**16


class WarcRecord(NamedTuple):
    """A WARC record. A revisit has no payload and references the page that stores it.

    ``stated_digest`` is the hex SHA-1 of the full payload, as declared in the record header.
    """

    page_id: int | None
    url: str | None
    record_type: str
    payload: bytes | None
    stated_digest: str | None
    refers_to: int | None
    refers_to_url: str | None


def compress_record(record: WarcRecord, date: str) -> bytes:
    """Serialize a response or revisit as a gzip member, storing page ids in extension fields."""
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
    block = http_header + _BLANK_LINE + (record.payload or b"")
    digest = record.stated_digest
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(record.page_id, record.url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(record.url),
        "WARC-Page-ID": record.page_id,
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(digest)),
        "WARC-Block-Digest": _format_digest(sha1(block).digest()),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if record.record_type == "revisit":
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                record.refers_to, record.refers_to_url, digest, date
            ),
            "WARC-Refers-To-Target-URI": _escape_url(record.refers_to_url),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": record.refers_to,
        }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    warc_header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        warc_header + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_WBITS
    )


def decompress_member(member: bytes) -> bytes:
    """Decompress one gzip member and verify its checksum."""
    return zlib.decompress(member, _GZIP_WBITS)


def parsed_record(data: bytes) -> WarcRecord:
    """Parse one uncompressed record of any type, raising ``ValueError`` if it is malformed."""
    warc_header, _, body = data.partition(_BLANK_LINE)
    version, *lines = warc_header.decode(errors="replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or length < 0 or body[length:] != _BLANK_LINE:
        raise ValueError(f"Not a complete WARC record: {data[:80]!r}")
    payload = body[:length]
    record_type = fields.get("warc-type", "")
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    digest_match = re.fullmatch(
        "sha1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "")
    )

    def parse_page_ref(id_field: str, url_field: str) -> tuple[int | None, str | None]:
        raw_id = fields.get(id_field)
        url = fields.get(url_field)
        return int(raw_id) if raw_id else None, None if url == UNKNOWN_URL else url

    return WarcRecord(
        *parse_page_ref("warc-page-id", "warc-target-uri"),
        record_type,
        None if record_type == "revisit" else payload,
        b32decode(digest_match[1]).hex() if digest_match else None,
        *parse_page_ref("warc-refers-to-page-id", "warc-refers-to-target-uri"),
    )


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield each gzip member's offset, compressed length and content, buffering one at a time."""
    offset, pending = 0, stream.read(_READ_BYTES)
    while pending:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not pending:
                raise ValueError(
                    f"The archive ends within the record at byte {offset}."
                )
            chunks.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data or stream.read(_READ_BYTES)
        yield offset, length, b"".join(chunks)
        offset += length


def _escape_url(url: str | None) -> str:
    """Percent-encode whitespace and control characters to prevent header injection."""
    return (
        UNKNOWN_URL
        if url is None
        else re.sub(r"[\x00-\x20]", lambda match: quote(match[0]), url)
    )


def _record_id(page_id: int | None, url: str | None, digest: str, date: str) -> str:
    """Build a deterministic id, so a revisit can reference a record written by another task."""
    return f"<{uuid5(NAMESPACE_URL, f'{date} {page_id} {digest} {url}').urn}>"


def _format_digest(digest: bytes) -> str:
    return f"sha1:{b32encode(digest).decode()}"
