"""Tests for reading and writing log files."""

import bz2
import gzip

import pytest
from pyspark.errors import AnalysisException

from hostlens.session import overridden
from hostlens.sources.log_files import (
    SCAN_ORDER,
    read_logs,
    read_written_logs,
    scan_logs,
    write_logs,
)
from tests.support import make_logs, rows, stored_columns
from tests.two_hosts import read_saved_lines, write_lines

LINES = ["first", "", "first", " \tpadded\xa0", 'zoë 📈 "quoted" \\ \x85 \x0b', ""]


def test_read_logs_handles_compression_and_line_endings(spark, tmp_path):
    log_dir = tmp_path / "web"
    write_lines(log_dir / "plain", LINES)
    write_lines(log_dir / "day=1" / "nested", LINES)
    crlf_bytes = "".join(f"{line}\r\n" for line in LINES).encode()
    (log_dir / "crlf").write_bytes(crlf_bytes)
    (log_dir / "zipped.1.gz").write_bytes(gzip.compress(crlf_bytes))
    (log_dir / "a b+%41.bz2").write_bytes(bz2.compress(crlf_bytes))
    names = ["a b+%41", "crlf", "day=1/nested", "plain", "zipped.1"]
    expected = [
        ("web", name, line_no, line)
        for name in names
        for line_no, line in enumerate(LINES, start=1)
    ]
    assert rows(read_logs(spark, log_dir)) == expected


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [f"line {number}" for number in range(1, 3_001)]
    path = write_lines(tmp_path / "web", lines)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        assert scan_logs(spark, path).select("split_start").distinct().count() > 20
        with stored_columns() as materialized_columns:
            numbered = read_logs(spark, [path])
        assert rows(numbered, "line_no", "line") == list(enumerate(lines, start=1))
    assert rows(numbered.filter("line LIKE '%999'"), "line_no") == [
        (999,),
        (1999,),
        (2999,),
    ]
    assert materialized_columns and "line" not in materialized_columns


def test_colliding_file_names_fail_read_logs_but_stay_separate_on_write(
    spark, tmp_path
):
    write_lines(tmp_path / "web" / "messages.1", ["a1", "a2"])
    (tmp_path / "web" / "messages.1.gz").write_bytes(gzip.compress(b"b1\nb2\n"))
    with pytest.raises(ValueError, match="would count as the same file"):
        read_logs(spark, tmp_path / "web")
    write_logs(scan_logs(spark, tmp_path / "web"), str(tmp_path / "out"), SCAN_ORDER)
    assert read_saved_lines(tmp_path / "out", "web") == ["a1", "a2", "b1", "b2"]


def test_scan_logs_rejects_hidden_file_but_reads_hidden_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="_gateway"):
        scan_logs(spark, write_lines(tmp_path / "_gateway", ["line"]))
    write_lines(tmp_path / "_relay" / "messages", ["line"])
    assert rows(scan_logs(spark, tmp_path / "_relay"), "host", "line") == [
        ("_relay", "line")
    ]


def test_read_logs_handles_colon_in_file_name_and_leading_bom(spark, tmp_path):
    write_lines(
        tmp_path / "web" / "messages-08:00", ["\ufeff\ufefffirst", "\ufeffsecond"]
    )
    assert rows(read_logs(spark, tmp_path / "web"), "file_name", "line") == [
        ("messages-08:00", "\ufefffirst"),
        ("messages-08:00", "\ufeffsecond"),
    ]


def test_host_label_is_taken_verbatim_from_input_path(spark, tmp_path):
    hosts = [
        "007",
        "50%",
        "Web",
        "a b",
        "a,b",
        "db.x+y",
        "fe80::1",
        "h=1",
        "web",
        "web-1",
        "w*[1]{2}",
        "zoë",
    ]
    for host in hosts:
        write_lines(tmp_path / host / "messages", [host])
    paths = [
        f"file://{tmp_path}/{hosts[0]}",
        *(f"{tmp_path}/./{host}//" for host in hosts[1:]),
    ]
    assert rows(scan_logs(spark, paths), "host", "line") == sorted(
        (host, host) for host in hosts
    )


def test_duplicate_or_missing_labels_require_explicit_host_names(spark, tmp_path):
    first = write_lines(tmp_path / "a" / "log", ["1"])
    second = write_lines(tmp_path / "b" / "log", ["2"])
    for invalid_paths in ([first, second], [first, first], ["/"]):
        with pytest.raises(ValueError, match="name their hosts"):
            read_logs(spark, invalid_paths)
    logs = scan_logs(
        spark, {"a": first, "both": [first, second], "folder": tmp_path / "b"}
    )
    assert rows(logs, "host", "line") == [
        ("a", "1"),
        ("both", "1"),
        ("both", "2"),
        ("folder", "2"),
    ]


def test_scan_logs_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(AnalysisException):
        scan_logs(spark, [tmp_path / "absent"])


def test_write_logs_round_trip(spark, tmp_path):
    logs = make_logs(
        spark,
        dict.fromkeys(["007", "1.50", "Web", "web", "a=b:c%41", "2024-01-01"], LINES),
    )
    write_logs(logs, str(tmp_path / "out"))
    assert rows(read_written_logs(spark, str(tmp_path / "out"))) == rows(
        logs, "host", "line"
    )


def test_skewed_host_is_written_in_order_across_part_files(spark, tmp_path):
    lines = [f"line {number}" for number in range(5_000)]
    write_logs(
        make_logs(spark, {"busy": lines, "calm": ["x"]}).repartition(5),
        str(tmp_path / "out"),
    )
    assert len(list((tmp_path / "out" / "host=busy").glob("part-*"))) > 3
    assert read_saved_lines(tmp_path / "out", "busy") == lines


def test_write_logs_overwrites_only_host_partitions_in_input(spark, tmp_path):
    path = str(tmp_path / "out")
    write_logs(make_logs(spark, {"a": ["old", "old"], "b": ["kept"]}), path)
    for _ in range(2):
        write_logs(make_logs(spark, {"a": ["new"]}), path)
        assert rows(read_written_logs(spark, path)) == [("a", "new"), ("b", "kept")]
