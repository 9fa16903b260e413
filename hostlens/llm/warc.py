"""Read, serialize and compute digests for WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif, regexp_extract

from hostlens.llm.archive_files import (
    DECOMPRESSION_ERRORS,
    open_archive,
    read_archives,
    read_up_to,
)
from hostlens.llm.frames import flat_map
from hostlens.sources.text_files import Paths

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_LENGTH_PATTERN = re.compile("[0-9]{1,18}")
_IDENTITY_HEADERS = (
    "warc-record-id",
    "warc-type",
    "warc-target-uri",
    "warc-date",
    "warc-refers-to",
)
_RECORD_SCHEMA = (
    "path string, record_id string, record_type string, url string, date string, refers_to string,"
    " http_head string, payload binary, payload_digest string, intact boolean"
)


def sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest in WARC header format, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its head, including the blank line, and payload. Non-HTTP content is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _HEADER_END_PATTERN.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def serialize_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, adding its content length and block digest and omitting empty headers."""
    headers = {
        **headers,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": str(len(block)),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value
    )
    return b"".join([f"WARC/1.1\r\n{header_lines}\r\n".encode(), block, b"\r\n\r\n"])


def extract_http_header(name: str) -> Column:
    """Extract a header value from ``http_head``, or null if it is missing or empty."""
    return nullif(
        regexp_extract("http_head", rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def read_warc(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the plain or gzipped WARC files under ``paths``, one row per record.

    The columns are ``path``, ``record_id``, ``record_type``, ``url``, ``date``, ``refers_to``,
    ``http_head``, ``payload``, the declared ``payload_digest``, and ``intact``, which is false if the
    record doesn't match its declared length or SHA-1 digests. Revisit records have an empty payload.

    Corrupt files don't fail the job. A record without a valid length has no payload, and parsing
    resumes at the next record. A decompression error ends the file with a row containing only the
    ``path``. In both cases ``intact`` is false.
    """
    return flat_map(read_archives(spark, paths), _iter_records, _RECORD_SCHEMA)


def _iter_records(path: str, content: bytes) -> Iterator[tuple]:
    stream = open_archive(content)
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield path, *_read_record(stream)
    except DECOMPRESSION_ERRORS:
        yield path, *[None] * len(_IDENTITY_HEADERS), None, None, None, False


def _read_record(stream: BinaryIO) -> tuple:
    headers = _read_headers(stream)
    length_match = _LENGTH_PATTERN.fullmatch(headers.get("content-length", ""))
    length = int(length_match[0]) if length_match else None
    block = read_up_to(stream, length or 0)
    is_http = headers.get("content-type", "").startswith("application/http")
    head, payload = split_http_response(block) if is_http else (b"", block)
    payload_digest = headers.get("warc-payload-digest")
    is_intact = (
        len(block) == length
        and _digest_matches(headers.get("warc-block-digest"), block)
        and (
            headers.get("warc-type") == "revisit"
            or _digest_matches(payload_digest, payload)
        )
    )
    return (
        *map(headers.get, _IDENTITY_HEADERS),
        head.decode("latin-1"),
        payload,
        payload_digest,
        is_intact,
    )


def _read_headers(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse headers up to the next blank line, keyed by lowercase name. Indented lines continue the previous header."""
    headers, name = {}, None
    for line in (line.decode(errors="replace") for line in lines):
        if line.isspace():
            break
        if name and line[0] in " \t":
            value = f"{headers[name.lower()]} {line.strip()}"
        else:
            name, _, value = line.partition(":")
        headers[name.lower()] = value.strip()
    return headers


def _digest_matches(expected: str | None, data: bytes) -> bool:
    return not (expected or "").startswith("sha1:") or expected == sha1_digest(data)
