"""Tests for the column expressions that parse individual log lines. The malformed lines are synthetic."""

from datetime import datetime

from pyspark.sql.functions import col, when

from hostlens.functions import syslog
from hostlens.functions.clock import (
    epoch_to_timestamp,
    has_valid_timestamp,
    parse_epoch_seconds,
)
from hostlens.functions.text import path_label
from hostlens.operators import errors, parsing, sessions
from tests.support import make_logs, rows
from tests.two_hosts import NORTH_LINES, SOUTH_LINES


def assert_expression_results(spark, expression, expected, host="web.1"):
    results = make_logs(spark, {host: list(expected)}).select(
        "line", expression(col("line"))
    )
    assert dict(results.collect()) == expected


def test_session_user_is_extracted_by_position(spark):
    expected = {
        "of user bob.": "bob",
        "of user bob. \t\xa0": "bob",
        "of user bob": "bo",
        "of user user1.": "1",
        "of user ec2-user.": "",
        "of user": "",
        "OF USER BOB.": "OF USER BOB",
        "of user zoë.": "zoë",
        "of user bob📈": "bob",
    }
    assert_expression_results(spark, syslog.session_user, expected)


def test_error_message_is_text_between_first_and_second_host_occurrence(spark):
    expected = {
        "12:00 web.1 app: error": " app: error",
        "📈 web.1 error at web.12 again": " error at ",
        "error on web.1": "",
        "webx1 error": None,
        "WEB.1 error": None,
    }
    assert_expression_results(
        spark, lambda line: syslog.extract_error_message(line, col("host")), expected
    )


def test_mask_numbers_includes_adjacent_ascii_letters(spark):
    expected = {
        " app[41]: error on sdb1": " app[#]: error on #",
        "é1é a_2 x": "é#é a_# x",
        "a" * 50_000: "a" * 50_000,
    }
    assert_expression_results(spark, syslog.mask_numbers, expected)


def test_process_name_is_token_before_first_colon(spark):
    expected = {
        "10:00:00 h sshd[7]: a: b": "sshd",
        "cron: x": "cron",
        "no colon:": "",
        "a : b": "",
    }
    assert_expression_results(spark, syslog.process_name, expected)


def test_path_label_is_last_path_segment(spark):
    expected = {
        "/a/b": "b",
        "a/b//": "b",
        "b": "b",
        "s3://x/b c": "b c",
        "/": None,
        "": None,
    }
    assert_expression_results(spark, path_label, expected)


def test_only_valid_timestamps_are_parsed(spark):
    def make_timestamp_parser(year):
        return lambda line: when(
            has_valid_timestamp(line, year),
            epoch_to_timestamp(parse_epoch_seconds(line, year)),
        )

    expected = {
        "Feb 29 08:00:05 x": datetime(2024, 2, 29, 8, 0, 5),
        "Mar  1 00:00:00": datetime(2024, 3, 1),
        "Mar 10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "Dec 31 23:59:59": datetime(2024, 12, 31, 23, 59, 59),
    }
    invalid = [
        "Feb 30 08:00:05",
        "Apr 31 08:00:05",
        "FEB 28 08:00:05",
        "Mar 1 08:00:05 ",
        "Mar  1 24:00:00",
    ]
    assert_expression_results(
        spark, make_timestamp_parser(2024), expected | dict.fromkeys(invalid)
    )
    assert_expression_results(
        spark,
        make_timestamp_parser(2023),
        {"Feb 29 08:00:05": None, "Mar 01 08:00:05": datetime(2023, 3, 1, 8, 0, 5)},
    )


def test_marker_keyword_and_user_pattern_are_configurable(spark):
    logs = make_logs(
        spark,
        {"h": ["h systemd[1]: Started Session 4 of user user1.", "h disk: FAILED"]},
    )
    session_starts = sessions.filter_session_starts(logs, marker="started session")
    assert rows(
        sessions.extract_session_users(session_starts, pattern=r"of user (\S+)\."),
        "user_name",
    ) == [("user1",)]
    assert rows(errors.error_messages(logs, keyword="Failed"), "message") == [
        (" disk: FAILED",)
    ]


def test_every_line_is_parsed_or_rejected_with_reason(spark):
    timestamp = "Feb 29 08:00:05"
    malformed = {
        "\t": "blank",
        "Feb 30 08:00:05 h app: x": "bad_time",
        f"{timestamp} h app[]: x": "bad_header",
    }
    logs = make_logs(
        spark,
        {
            "h": [
                f"{timestamp} other app[007]:  a: b ",
                f"{timestamp} h app: ",
                *malformed,
            ]
        },
    )
    assert rows(
        parsing.parse_syslog(logs),
        "line_id",
        "logged_host",
        "process",
        "pid",
        "message",
    ) == [
        (1, "other", "app", 7, " a: b "),
        (2, "h", "app", None, ""),
    ]
    assert dict(rows(parsing.malformed_lines(logs), "line", "reason")) == malformed
    assert parsing.parse_syslog(logs, year=2023).isEmpty()


def test_union_inputs_can_differ_in_case_sensitivity(spark):
    north = sessions.filter_session_starts_exact(
        make_logs(spark, {"north": NORTH_LINES})
    )
    south = sessions.filter_session_starts(make_logs(spark, {"south": SOUTH_LINES}))
    host_users = sessions.union_host_users(
        *map(sessions.extract_session_users, (north, south))
    )
    assert rows(sessions.multi_host_users(host_users)) == [("root",)]
    assert ("hector", "south") in rows(sessions.single_host_users(host_users))
