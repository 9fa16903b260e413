"""Conversion of legacy ARC files to WARC, with payload deduplication."""

import string
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    isnull,
    min_by,
    struct,
    when,
)

from hostlens.llm.arc import DESCRIPTION_SCHEME, ArcRecord, read_arc
from hostlens.llm.archive_files import (
    compress_gzip_member,
    read_archives,
    write_archives,
)
from hostlens.llm.frames import flat_map
from hostlens.llm.tables import store
from hostlens.llm.warc import serialize_record, sha1_digest, split_http_response
from hostlens.plans.joins import lookup_join
from hostlens.sources.text_files import Paths

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# ARC version 2 fields with no WARC equivalent, mapped to the extension headers that preserve them.
_EXTENSION_HEADERS = {
    "result_code": "ARC-Result-Code",
    "checksum": "ARC-Checksum",
    "location": "ARC-Location",
}
_NULL_PLACEHOLDERS = ("", "-", "0.0.0.0", "no-type")
_INDEX_SCHEMA = (
    "path string, offset bigint, problem string, record_id string, record_type string, url string, date string,"
    " payload_digest string, payload_bytes bigint, http_head string"
)


def convert_arc_to_warc(
    spark: SparkSession,
    paths: Paths,
    output: str,
    precedence: Column | str = "date",
    min_revisit_bytes: int = 0,
    compression_level: int = 3,
) -> DataFrame:
    """Convert the ARC files under ``paths`` to ``.warc.gz`` files in the new directory ``output``.

    A ``filedesc://`` record becomes a ``warcinfo`` record, an HTTP or DNS capture a ``response``, and
    anything else a ``resource``. Record IDs are name-based UUIDs of the file path and offset, so they
    are stable across reruns. Responses with identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the first by ``precedence`` is kept and the rest become ``revisit`` records that refer
    to it. Deduplication runs on an index of digests, so the records themselves are never shuffled.

    Returns the index: ``path``, ``offset``, ``problem``, ``record_id``, ``record_type``, ``url``,
    ``date``, ``payload_digest``, ``payload_bytes`` and ``refers_to``. ``precedence`` may reference the
    index columns and ``http_head``; nulls sort last, and ties are broken by path and offset.

    Empty payloads get no special treatment, and large ones are not truncated. A missing URL defaults to
    ``about:blank``. A truncated record is converted and marked as such; an unreadable byte range
    appears only in the index, with its ``problem``. Empty input produces no records.
    """
    files_df = read_archives(spark, paths)
    sort_key = struct(isnull(precedence), precedence, "path", "offset")
    index_df = store(
        flat_map(files_df, _iter_index_rows, _INDEX_SCHEMA)
        .withColumn("rank", sort_key)
        .drop("http_head")
    )
    revisits_df = store(_find_revisit_records(index_df, min_revisit_bytes))

    revisit_line = concat_ws(
        " ", "offset", "refers_to", "original_url", "original_date"
    )
    file_revisits_df = store(
        revisits_df.groupBy("path").agg(
            array_join(collect_list(revisit_line), "\n").alias("revisits")
        )
    )
    joined_df = lookup_join(files_df, file_revisits_df, ["path"], "left").select(
        "path", "content", "revisits"
    )
    write_archives(
        flat_map(
            joined_df,
            partial(_convert_arc_file, level=compression_level),
            "member binary",
        ),
        output,
        ".warc.gz",
    )

    record_type = when(col("refers_to").isNotNull(), "revisit").otherwise(
        col("record_type")
    )
    references_df = revisits_df.select("path", "offset", "refers_to")
    return (
        index_df.drop("rank")
        .join(references_df, ["path", "offset"], "left")
        .withColumn("record_type", record_type)
    )


def _find_revisit_records(index_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``path`` and ``offset`` of each duplicate response, with the ID, URL and date of its original."""
    is_complete_response = (col("record_type") == "response") & col("problem").isNull()
    responses_df = index_df.filter(
        is_complete_response & (col("payload_bytes") >= min_bytes)
    )
    payload_keys = ["payload_digest", "payload_bytes"]
    original_ref = struct(
        col("record_id").alias("refers_to"),
        col("url").alias("original_url"),
        col("date").alias("original_date"),
    )
    originals_df = responses_df.groupBy(*payload_keys).agg(
        min_by(original_ref, "rank").alias("original"), count("*").alias("n")
    )
    duplicate_payloads_df = store(
        originals_df.filter(col("n") > 1).select(*payload_keys, "original.*")
    )
    matched_df = lookup_join(
        responses_df.select(*payload_keys, "path", "offset", "record_id"),
        duplicate_payloads_df,
        payload_keys,
    )
    return matched_df.filter(col("record_id") != col("refers_to")).drop(
        *payload_keys, "record_id"
    )


def _iter_index_rows(path: str, content: bytes) -> Iterator[tuple]:
    header_names = (
        "WARC-Record-ID",
        "WARC-Type",
        "WARC-Target-URI",
        "WARC-Date",
        "WARC-Payload-Digest",
    )
    for record in read_arc(content):
        headers, http_head, payload = (
            _to_warc_parts(path, record) if record.fields else ({}, b"", b"")
        )
        yield path, record.offset, record.problem, *map(headers.get, header_names), len(
            payload
        ), http_head.decode("latin-1")


def _convert_arc_file(
    path: str, content: bytes, revisits: str | None, level: int
) -> Iterator[tuple[bytes]]:
    originals_by_offset = {
        int(offset): original
        for offset, *original in map(str.split, (revisits or "").splitlines())
    }
    for record in read_arc(content):
        if not record.fields:
            continue
        headers, http_head, payload = _to_warc_parts(path, record)
        if original := originals_by_offset.get(record.offset):
            headers.update(
                zip(
                    (
                        "WARC-Refers-To",
                        "WARC-Refers-To-Target-URI",
                        "WARC-Refers-To-Date",
                    ),
                    original,
                )
            )
            headers.update({"WARC-Type": "revisit", "WARC-Profile": _REVISIT_PROFILE})
            payload = b""
        yield (
            compress_gzip_member(serialize_record(headers, http_head + payload), level),
        )


def _to_warc_parts(
    path: str, record: ArcRecord
) -> tuple[dict[str, str | None], bytes, bytes]:
    """Convert an ARC record to its WARC headers, HTTP header block and payload."""

    def encode_field(name: str, extra_safe_chars: str = "") -> str | None:
        value = record.fields.get(name, "")
        return (
            None
            if value in _NULL_PLACEHOLDERS
            else quote(
                value, string.punctuation + extra_safe_chars, errors="surrogateescape"
            )
        )

    url = encode_field("url") or "about:blank"
    common_headers = {
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{record.offset}').urn}>",
        "WARC-Date": record.date,
    }
    if url.startswith(DESCRIPTION_SCHEME):
        lines = [b"format: WARC File Format 1.1", b"converted-from: " + url.encode()]
        lines += [
            b"arc-description: " + line for line in record.content.splitlines() if line
        ]
        headers = {
            "WARC-Type": "warcinfo",
            **common_headers,
            "Content-Type": "application/warc-fields",
        }
        return headers, b"", b"".join(line + b"\r\n" for line in lines)
    http_head, payload = split_http_response(record.content)
    content_type = encode_field("content_type", " ") or "application/octet-stream"
    headers = {
        "WARC-Type": "response" if http_head or url.startswith("dns:") else "resource",
        **common_headers,
        "WARC-Target-URI": url,
        "WARC-IP-Address": encode_field("address"),
        "WARC-Payload-Digest": sha1_digest(payload),
        "WARC-Truncated": "unspecified" if record.problem else None,
        "Content-Type": (
            "application/http; msgtype=response" if http_head else content_type
        ),
        **{header: encode_field(name) for name, header in _EXTENSION_HEADERS.items()},
    }
    return headers, http_head, payload
