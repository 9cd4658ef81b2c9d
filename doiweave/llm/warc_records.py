"""Serialize and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member.

Output is deterministic: every field is derived from the page, never from a clock or a random source. Two extension
fields store the page's id and, for a revisit, the id of the page it refers to.
"""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID = "WARC-Page-ID"
_REFERRED_PAGE_ID = "WARC-Refers-To-Page-ID"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_INFLATE_CHUNK_BYTES = 1 << 14


def _compute_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _make_record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"


def _encode_uri(url: str) -> str:
    """Percent-encode everything except printable ASCII to prevent header injection through a URL."""
    return quote(url, safe=string.punctuation)


def _serialize_headers(start_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _build_gzip_member(fields: dict, block: bytes) -> bytes:
    header = _serialize_headers(
        _VERSION,
        fields
        | {"WARC-Block-Digest": _compute_digest(block), "Content-Length": len(block)},
    )
    return zlib.compress(header + block + _BLANK_LINE, wbits=_GZIP_WBITS)


def build_warcinfo_member(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts a file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: doiweave\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_member(
    page_id: int | None,
    copy_no: int,
    url: str,
    date: str,
    payload: bytes,
    original: dict | None,
) -> bytes:
    """Build a ``response`` record, or a ``revisit`` with no payload if given an ``original`` with the same payload."""
    payload_digest = _compute_digest(payload)
    http_header = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page_id, copy_no, url, date, payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(url),
        _PAGE_ID: page_id,
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _build_gzip_member(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(
            original["page_id"], 0, original["url"], original["date"], payload_digest
        ),
        "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
        "WARC-Refers-To-Date": original["date"],
        _REFERRED_PAGE_ID: original["page_id"],
        "WARC-Truncated": "length",
    }
    return _build_gzip_member(fields | revisit_fields, http_header)


def inflate_members(data: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Yield the start offset, stop offset and decompressed content of each concatenated gzip member."""
    start = position = 0
    while start < len(data):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        while not decompressor.eof:
            if position == len(data):
                raise ValueError("A record is cut off.")
            chunks.append(
                decompressor.decompress(
                    data[position : position + _INFLATE_CHUNK_BYTES]
                )
            )
            position = min(position + _INFLATE_CHUNK_BYTES, len(data)) - len(
                decompressor.unused_data
            )
        yield start, position, b"".join(chunks)
        start = position


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def parse_record(record: bytes) -> dict | None:
    """Parse a response or revisit into page fields, validating lengths and digests. Return None for other types."""
    fields, body = _parse_headers(record)
    block = body[: int(fields["Content-Length"])]
    if (
        body[len(block) :] != _BLANK_LINE
        or _compute_digest(block) != fields["WARC-Block-Digest"]
    ):
        raise ValueError(
            f"The block of {fields['WARC-Record-ID']} does not match its length or digest."
        )
    if fields["WARC-Type"] not in ("response", "revisit"):
        return None
    (http_fields, payload), is_response = (
        _parse_headers(block),
        fields["WARC-Type"] == "response",
    )
    if is_response and _compute_digest(payload) != fields["WARC-Payload-Digest"]:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest."
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in (_PAGE_ID, _REFERRED_PAGE_ID)
    )
    return {
        "page_id": page_id,
        "payload_bytes": int(http_fields["Content-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "url": fields["WARC-Target-URI"],
        "date": fields["WARC-Date"],
        "payload": payload if is_response else None,
    }
