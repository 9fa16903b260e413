"""Tests that convert handcrafted ARC files to WARC and read them back."""

import base64
import gzip
import hashlib
import re

import pytest

from hostlens.llm.arc import read_arc
from hostlens.llm.arc_conversion import convert_arc_to_warc
from hostlens.llm.warc import extract_http_header, read_warc, serialize_record
from hostlens.session import BROADCAST_BYTES, overridden
from tests.support import rows

# Contains every byte value, plus lines that look like ARC and WARC record headers.
EDGE_CASE_PAYLOAD = (
    bytes(range(256))
    + b"\nhttp://inner.example/ 192.0.2.9 20010101000000 text/html 3\n\r\n\r\nWARC/1.1\r\n"
)


def make_http_response(payload, note="x"):
    return f"HTTP/1.0 200 OK\r\nX-Note: {note}\r\n\r\n".encode() + payload


def make_arc_records(version, *captures):
    version_block = (
        "filedesc://old.arc",
        "19960923142103",
        f"{version} 0 Example\nURL and so on\n".encode(),
    )
    v2_fields = " 200 c0ffee - 77 old.arc" if version == 2 else ""
    return [
        f"{url} 192.0.2.1 {timestamp} text/html{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
        for url, timestamp, content in (version_block, *captures)
    ]


@pytest.fixture
def crawl(tmp_path):
    """Write an uncompressed ARC v1 file and a gzipped ARC v2 file with some duplicate payloads."""
    v1_records = make_arc_records(
        1,
        (
            "http://a.example/two words",
            "20020304050607",
            make_http_response(EDGE_CASE_PAYLOAD, "a"),
        ),
        ("ftp://a.example/file", "200203040506", EDGE_CASE_PAYLOAD),
        ("http://a.example/empty", "20020304050607", make_http_response(b"")),
    )
    v2_records = make_arc_records(
        2,
        (
            "http://b.example/é",
            "19991231235959",
            make_http_response(EDGE_CASE_PAYLOAD, "b"),
        ),
        ("-", "20030101000000", make_http_response(b"")),
    )
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "first.arc").write_bytes(b"".join(v1_records))
    (tmp_path / "arc" / "second.arc.gz").write_bytes(
        b"".join(map(gzip.compress, v2_records))
    )
    return tmp_path / "arc"


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_converts_arc_v1_and_v2_to_equivalent_warc_records(
    spark, crawl, tmp_path, broadcast_bytes
):
    with overridden(spark, {BROADCAST_BYTES: broadcast_bytes}):
        index_df = convert_arc_to_warc(spark, crawl, f"{tmp_path}/warc")
    records_df = read_warc(spark, f"{tmp_path}/warc")
    common_cols = (
        "record_id",
        "record_type",
        "url",
        "date",
        "payload_digest",
        "refers_to",
    )
    assert rows(records_df, *common_cols) == rows(index_df, *common_cols)

    by_url = {row.url: row for row in records_df.collect()}
    assert {
        url: (row.record_type, row.date, row.payload)
        for url, row in by_url.items()
        if url
    } == {
        "http://a.example/two%20words": ("revisit", "2002-03-04T05:06:07Z", b""),
        "ftp://a.example/file": ("resource", "2002-03-04T05:06:00Z", EDGE_CASE_PAYLOAD),
        "http://a.example/empty": ("response", "2002-03-04T05:06:07Z", b""),
        "http://b.example/%C3%A9": (
            "response",
            "1999-12-31T23:59:59Z",
            EDGE_CASE_PAYLOAD,
        ),
        "about:blank": ("revisit", "2003-01-01T00:00:00Z", b""),
    }
    revisit = by_url["http://a.example/two%20words"]
    assert revisit.refers_to == by_url["http://b.example/%C3%A9"].record_id
    assert (
        revisit.payload_digest
        == f"sha1:{base64.b32encode(hashlib.sha1(EDGE_CASE_PAYLOAD).digest()).decode()}"
    )
    assert by_url[None].record_type == "warcinfo" and all(
        row.intact for row in by_url.values()
    )


def test_output_is_valid_warc_and_deterministic(spark, crawl, tmp_path):
    def convert_and_read_headers(output_dir):
        convert_arc_to_warc(
            spark,
            crawl,
            str(output_dir),
            precedence=extract_http_header("x-note"),
            min_revisit_bytes=1,
        )
        data = b"".join(
            gzip.decompress(path.read_bytes()) for path in output_dir.glob("*.warc.gz")
        )
        parsed_headers = []
        while data:
            header, _, data = data.partition(b"\r\n\r\n")
            length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and data[length : length + 4] == b"\r\n\r\n"
            )
            assert re.search(rb"WARC-Record-ID: <urn:uuid:[0-9a-f-]{36}>", header)
            parsed_headers.append(header)
            data = data[length + 4 :]
        return sorted(parsed_headers)

    headers = convert_and_read_headers(tmp_path / "one")
    assert len(headers) == 7 and headers == convert_and_read_headers(tmp_path / "two")
    [revisit] = [header for header in headers if b"WARC-Type: revisit" in header]
    assert (
        b"WARC-Refers-To-Target-URI: http://a.example/two%20words" in revisit
        and b"ARC-Checksum: c0ffee" in revisit
    )


def test_read_arc_reports_corrupt_records_and_reads_valid_ones():
    version_block, *valid_records = make_arc_records(
        1,
        *(
            (f"http://{name}/", "20020304050607", make_http_response(b"body"))
            for name in "abc"
        ),
    )
    # Deliberately corrupted: an invalid date, a length past the end of the file, and a truncated gzip stream.
    invalid_date_record = b"http://x/ 192.0.2.1 20021399000000 text/html 4\njunk\n"
    truncated_record = (
        b"http://y/ 192.0.2.1 20020304050607 text/html 999999999999999\nshort"
    )
    records = read_arc(
        version_block
        + valid_records[0]
        + invalid_date_record
        + valid_records[1]
        + truncated_record
    )
    assert [
        (record.fields and record.fields["url"], record.problem) for record in records
    ][1:] == [
        ("http://a/", None),
        (None, "no header"),
        ("http://b/", None),
        ("http://y/", "truncated"),
    ]
    truncated_gzip = b"".join(map(gzip.compress, [version_block, *valid_records]))[:-30]
    assert [record.problem for record in read_arc(truncated_gzip)] == [
        None,
        None,
        None,
        "damaged compression",
    ]


@pytest.mark.parametrize("version", [1, 2])
def test_read_arc_skips_megabyte_line_of_timestamp_like_tokens(version):
    version_block, valid_record = make_arc_records(
        version, ("http://a/", "20020304050607", make_http_response(b"body"))
    )
    # Synthetic corrupt line in which every other token looks like a header timestamp.
    records = read_arc(version_block + b"x 20020304 " * 100_000 + b"\n" + valid_record)
    assert [record.problem for record in records] == [None, "no header", None]


def test_record_larger_than_16_mb_round_trips(spark, tmp_path):
    payload = b"0123456789abcdef" * 1_100_000
    records = make_arc_records(
        1, ("http://a/", "20020304050607", make_http_response(payload))
    )
    (tmp_path / "large.arc").write_bytes(b"".join(records) + b"?")
    index_df = convert_arc_to_warc(spark, tmp_path / "large.arc", f"{tmp_path}/warc")
    assert rows(index_df.select("problem").dropna()) == [("no header",)]
    assert (
        read_warc(spark, f"{tmp_path}/warc")
        .filter("record_type = 'response' AND intact")
        .first()
        .payload
        == payload
    )


def test_modified_record_fails_integrity_check(spark, tmp_path):
    (tmp_path / "changed.warc").write_bytes(
        serialize_record({"WARC-Type": "resource"}, b"true").replace(b"true", b"fake")
    )
    assert rows(read_warc(spark, tmp_path), "intact") == [(False,)]


def test_read_warc_reports_corrupt_records_and_reads_valid_ones(spark, tmp_path):
    valid_record = serialize_record({"WARC-Type": "\r\n resource"}, b"body")
    # Deliberately corrupted: a non-numeric length, a missing length, and a truncated gzip stream.
    invalid_length_records = valid_record.replace(
        b"Length: 4", b"Length: four"
    ) + valid_record.replace(b"Content-Length", b"Other")
    (tmp_path / "unsized.warc").write_bytes(invalid_length_records + valid_record)
    (tmp_path / "cut.warc.gz").write_bytes((gzip.compress(valid_record) * 2)[:-30])
    expected = (
        [("resource", b"", False)] * 2
        + [("resource", b"body", True)] * 2
        + [(None, None, False)]
    )
    assert (
        rows(read_warc(spark, tmp_path), "record_type", "payload", "intact") == expected
    )


def test_empty_input_directory_yields_no_records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    assert convert_arc_to_warc(spark, tmp_path / "arc", f"{tmp_path}/warc").count() == 0
    assert read_warc(spark, f"{tmp_path}/warc").count() == 0
