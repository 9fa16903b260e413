"""Tests for mapping saved pseudonyms back to user names, using synthetic logs."""

import pytest

from hostlens.jobs.anonymization import (
    write_anonymized_logs,
    read_anonymized,
    deanonymize_pseudonyms,
)
from hostlens.operators.anonymize import FIRST_MATCH_RULE, WHOLE_WORD_RULE
from hostlens.operators.pseudonyms import fleet_mapping, user_mapping
from hostlens.session import TASK_BYTES, overridden
from tests.support import make_logs, rows, rows_read

LOGIN_TEMPLATE = "systemd: Starting Session 1 of user {}."


@pytest.fixture(scope="module")
def logs(spark):
    host_a_lines = [
        LOGIN_TEMPLATE.format("amy"),
        LOGIN_TEMPLATE.format("amyx"),
        "amy and amy",
        "user-01 user-12 USER-1",
    ]
    return make_logs(
        spark, {"a": host_a_lines, "b": [LOGIN_TEMPLATE.format("bob"), "amy"]}
    )


def test_deanonymize_counts_lines_per_host_without_modifying_output(
    spark, logs, tmp_path
):
    write_anonymized_logs(logs, user_mapping(logs), FIRST_MATCH_RULE, str(tmp_path))
    original_mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    expected = [
        ("a", "user-0", "amy", 3),
        ("a", "user-1", "amyx", 0),
        ("b", "user-0", "bob", 1),
    ]
    assert rows(deanonymize_pseudonyms(spark, str(tmp_path))) == expected
    assert rows(deanonymize_pseudonyms(spark, str(tmp_path), ["b"])) == expected[2:]
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    } == original_mtimes


def test_fleet_wide_pseudonym_is_counted_across_hosts(spark, logs, tmp_path):
    write_anonymized_logs(logs, fleet_mapping(logs), WHOLE_WORD_RULE, str(tmp_path))
    deanonymized_df = deanonymize_pseudonyms(spark, str(tmp_path))
    assert rows(deanonymized_df, "user_name", "n_lines") == [
        ("amy", 3),
        ("amyx", 1),
        ("bob", 1),
    ]


def test_write_scans_logs_once_for_range_bounds_and_once_for_lines(spark, tmp_path):
    make_logs(
        spark, {"a": [LOGIN_TEMPLATE.format("amy"), *["mail for amy"] * 4_999]}
    ).write.parquet(f"{tmp_path}/logs")
    parquet_logs = spark.read.parquet(f"{tmp_path}/logs")
    output = f"{tmp_path}/out"
    mapping = user_mapping(parquet_logs)
    with rows_read(spark) as read_counts:
        write_anonymized_logs(
            parquet_logs, mapping, FIRST_MATCH_RULE, output, ("file_name", "line_id")
        )
    assert rows(deanonymize_pseudonyms(spark, output)) == [
        ("a", "user-0", "amy", 5_000)
    ]
    assert sum(read_counts) // 5_000 == 2


def test_null_and_duplicate_rows_are_written_and_counted(spark, tmp_path):
    base_logs = make_logs(
        spark,
        {"a": [LOGIN_TEMPLATE.format("amy"), None, "", "amy"], None: ["amy", None]},
    )
    duplicated_logs = base_logs.union(base_logs.replace("messages", None, "file_name"))
    with overridden(spark, {TASK_BYTES: 8_000}):
        write_anonymized_logs(
            duplicated_logs,
            user_mapping(duplicated_logs),
            FIRST_MATCH_RULE,
            str(tmp_path),
            ("file_name", "line_id"),
        )
    assert read_anonymized(spark, str(tmp_path)).count() == 12
    assert rows(deanonymize_pseudonyms(spark, str(tmp_path))) == [
        ("a", "user-0", "amy", 4)
    ]
