"""Serialisation and parsing of WARC 1.1 response and revisit records."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"


class WarcRecord(NamedTuple):
    """A captured page. For a revisit, ``payload`` is None and ``refers_to`` is the original page's id."""

    id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_digest: str
    payload_bytes: int
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32, following web archive convention."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def build_record(
    page_id: int | None, url: str | None, payload: bytes, refers_to: int | None
) -> WarcRecord:
    """Build a revisit record if ``refers_to`` is set, otherwise a response record."""
    record_type, stored_payload = (
        (RESPONSE, payload) if refers_to is None else (REVISIT, None)
    )
    return WarcRecord(
        page_id,
        url,
        record_type,
        refers_to,
        payload_digest(payload),
        len(payload),
        stored_payload,
    )


def format_record(record: WarcRecord, date: str) -> bytes:
    """Serialise a record. Spaces, control characters and non-ASCII in its URL are percent-encoded."""
    block = _HTTP_HEADER_TEMPLATE % record.payload_bytes + (record.payload or b"")
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(record.id, record.payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            record.url or _PLACEHOLDER_URL, safe=string.punctuation
        ),
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "Page-ID": record.id,
    }
    if record.record_type == REVISIT:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(record.refers_to, record.payload_digest)
        fields["Refers-To-Page-ID"] = record.refers_to
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        _VERSION,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""])


def parse_record(data: bytes) -> WarcRecord:
    """Parse the output of :func:`format_record`, raising ``ValueError`` on a length or digest mismatch."""
    header, _, body = data.partition(_BLANK_LINE)
    fields = _fields(header)
    if (
        not header.startswith(_VERSION.encode())
        or body[int(fields["Content-Length"]) :] != _BLANK_LINE
    ):
        raise ValueError("This is not one whole WARC record.")
    http_header, _, payload = body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)
    page_id = int(fields["Page-ID"]) if "Page-ID" in fields else None
    url = (
        None
        if fields["WARC-Target-URI"] == _PLACEHOLDER_URL
        else fields["WARC-Target-URI"]
    )
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == REVISIT:
        size = int(_fields(http_header)["Content-Length"])
        return WarcRecord(
            page_id, url, REVISIT, int(fields["Refers-To-Page-ID"]), digest, size, None
        )
    record = build_record(page_id, url, payload, None)
    if record.payload_digest != digest:
        raise ValueError(f"The payload of page {page_id} does not match its digest.")
    return record


def _fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"
