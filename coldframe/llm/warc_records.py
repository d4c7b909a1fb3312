"""Serialization and parsing of individual WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import gzip
import hashlib
import io
import string
import uuid
from collections.abc import Iterator
from urllib.parse import quote

PAGE_ID_HEADER = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


def format_record(record: dict, date: str) -> bytes:
    """Serialize a response or revisit record with newly generated headers. Revisits have HTTP headers but no payload."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record["payload_bytes"],
    }
    block = _head("HTTP/1.1 200 OK", http_headers) + (record["payload"] or b"")
    digest = record["payload_digest"]
    warc_headers = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": _record_id(record["page_id"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target(record["page_id"], record["url"]),
        PAGE_ID_HEADER: record["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
    }
    if record["record_type"] == "revisit":
        warc_headers["WARC-Profile"] = _REVISIT_PROFILE
        warc_headers["WARC-Refers-To"] = _record_id(record["refers_to"], digest, date)
        warc_headers["WARC-Refers-To-Target-URI"] = _target(
            record["refers_to"], record["refers_to_url"]
        )
        warc_headers["WARC-Refers-To-Date"] = date
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _head("WARC/1.1", warc_headers) + block + _BLANK_LINE


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, payload)`` for each record in a plain or gzipped archive. Header names are lowercased."""
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(archive))
        if archive.startswith(_GZIP_MAGIC)
        else io.BytesIO(archive)
    )
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a record, found {line[:40]!r}")
        headers, name = {}, ""
        while (line := stream.readline().decode(errors="replace")).strip():
            if line[0] in " \t":
                headers[name] = f"{headers.get(name, '')} {line.strip()}"
            else:
                name, _, value = line.partition(":")
                headers[name := name.lower()] = value.strip()
        length = int(headers.get("content-length", -1))
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
        is_http = headers.get("content-type", "").startswith("application/http")
        yield headers, block.partition(_BLANK_LINE)[2] if is_http else block


def _head(start_line: str, headers: dict) -> bytes:
    return (
        "\r\n".join(
            [start_line, *(f"{name}: {value}" for name, value in headers.items())]
        ).encode()
        + _BLANK_LINE
    )


def _record_id(page_id: int, digest: str, date: str) -> str:
    """Build a deterministic id, so revisits can reference their original and retried tasks write identical bytes."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest} {date}').urn}>"


def _target(page_id: int, url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"
