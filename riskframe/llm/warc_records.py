"""Serialize and parse individual WARC 1.1 records."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any
from urllib.parse import quote

RESPONSE = "response"
REVISIT = "revisit"
RECORD_SCHEMA = (
    "record_id string, record_type string, page_id string, url string, captured_at string, "
    "payload_digest string, refers_to string, payload binary"
)

_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "urn:x-unknown"
_BLANK_LINE = b"\r\n\r\n"


def _escape_header_value(value: str) -> str:
    """Percent-encode whitespace and control characters that would break a header."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), value)


def format_record(page: Mapping[str, Any], captured_at: str) -> bytes:
    """Serialize a page as a response record, or a revisit (no payload) if ``refers_to`` is set."""
    is_revisit = page["refers_to"] is not None
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b"
        % (page["size"], b"" if is_revisit else page["payload"])
    )
    headers = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": (
            _NO_URL if page["url"] is None else _escape_header_value(page["url"])
        ),
        "WARC-Page-ID": page["page_id"] and _escape_header_value(page["page_id"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{page['refers_to']}>" if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return b"".join(
        ["\r\n".join([_VERSION, *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def parse_record(record: bytes) -> dict[str, Any]:
    """Parse a record into the fields of ``RECORD_SCHEMA``. Revisit records have a null payload."""
    header_bytes, _, body = record.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    if version != _VERSION or body[int(headers["Content-Length"]) :] != _BLANK_LINE:
        raise ValueError("Not a whole WARC record")
    record_type = headers["WARC-Type"]
    url = headers["WARC-Target-URI"]
    payload = body[body.index(_BLANK_LINE) + len(_BLANK_LINE) : -len(_BLANK_LINE)]
    return {
        "record_id": headers["WARC-Record-ID"].strip("<>"),
        "record_type": record_type,
        "page_id": headers.get("WARC-Page-ID"),
        "url": None if url == _NO_URL else url,
        "captured_at": headers["WARC-Date"],
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha256:"),
        "refers_to": (
            headers["WARC-Refers-To"].strip("<>") if record_type == REVISIT else None
        ),
        "payload": payload if record_type == RESPONSE else None,
    }
