"""Encode and decode WARC 1.1 (ISO 28500) records. Each record is compressed separately to allow random access."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from datetime import datetime
from typing import NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for pages without a URL, since the format requires a target URI.
NO_URL = "urn:x-page:no-url"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7F]")


class WarcRecord(NamedTuple):
    """A parsed WARC record. A revisit has no ``payload`` but carries the size and digest of the referenced payload."""

    record_type: str | None = None
    record_id: str | None = None
    page_id: int | None = None
    url: str | None = None
    refers_to: int | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    payload: bytes | None = None


def target_uri(url: str | None) -> str:
    """Return a header-safe URI, with spaces and control characters percent-encoded."""
    return (
        NO_URL
        if url is None
        else _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url)
    )


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: dict | None,
    fetched_at: datetime,
) -> bytes:
    """Encode a gzipped response record, or a revisit record if ``original`` is given.

    ``original`` holds the ``id`` and ``url`` of the page whose response record stores the same payload.
    """
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _header_block("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": target_uri(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["id"], original["url"], digest),
            "WARC-Refers-To-Target-URI": target_uri(original["url"]),
            "WARC-Refers-To-Date": headers["WARC-Date"],
            "WARC-Refers-To-Page-ID": original["id"],
        }
    return zlib.compress(
        _header_block("WARC/1.1", headers) + block + _BLANK_LINE,
        level=4,
        wbits=_GZIP_WBITS,
    )


def decode_record(data: bytes) -> WarcRecord:
    """Decode a gzipped or uncompressed record. Raises ``ValueError`` on corrupt data or a payload digest mismatch."""
    try:
        data = (
            zlib.decompress(data, _GZIP_WBITS) if data.startswith(b"\x1f\x8b") else data
        )
    except zlib.error as error:
        raise ValueError(f"Damaged compression: {error}") from error
    headers, body = _split_headers(data)
    block = body[: (content_length := int(headers.get("content-length", -1)))]
    if not data.startswith(b"WARC/") or len(block) != content_length:
        raise ValueError("Not a whole WARC record")
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = _split_headers(block) if is_http else ({}, block)
    algorithm, _, declared_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    url = headers.get("warc-target-uri")
    record = WarcRecord(
        record_type=headers.get("warc-type"),
        record_id=headers.get("warc-record-id"),
        page_id=_parse_int(headers.get("warc-page-id")),
        url=None if url == NO_URL else url,
        refers_to=_parse_int(headers.get("warc-refers-to-page-id")),
    )
    if record.record_type == "revisit":
        return record._replace(
            payload_bytes=_parse_int(http_headers.get("content-length")),
            payload_digest=declared_digest or None,
        )
    digest = payload_digest(payload)
    if (
        algorithm == "sha1"
        and len(declared_digest) == len(digest)
        and declared_digest.upper() != digest
    ):
        raise ValueError("The payload does not match its digest")
    return record._replace(
        payload_bytes=len(payload), payload_digest=digest, payload=payload
    )


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri(url)} {page_id} {digest}').urn}>"


def _header_block(first_line: str, headers: dict) -> bytes:
    header_lines = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return "\r\n".join([first_line, *header_lines]).encode() + _BLANK_LINE


def _split_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lowercase name, and its body. The first line is skipped."""
    raw_headers, _, body = data.partition(_BLANK_LINE)
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
