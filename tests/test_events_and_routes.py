"""Tests for multiline events, host hops and network address activity, using synthetic log lines."""

import ipaddress
import random
from collections import Counter
from contextlib import suppress
from datetime import datetime

from hostlens.operators.events import multiline_events
from hostlens.operators.network import host_hops, network_address_activity
from tests.support import make_logs, rows


def test_indented_lines_merge_into_previous_event_in_same_file(spark):
    logs = make_logs(
        spark,
        {"a": [" x", "\ty", "crash", "", "  ", "\tIOError", "\xa0own"], "b": ["\tz"]},
    )
    assert rows(multiline_events(logs), "line_id", "n_lines", "text", "is_error") == [
        (1, 2, " x\n\ty", False),
        (3, 2, "crash\n\tIOError", True),
        (7, 1, "\xa0own", False),
        (8, 1, "\tz", False),
    ]


def test_events_are_not_split_at_block_boundaries(spark):
    sizes = [1, 700, 2, 1, 1, 33, 64, 250, 1]
    events = [
        [f"event {size}", *(f"\tat frame {depth}" for depth in range(size - 1))]
        for size in sizes
    ]
    events_df = multiline_events(
        make_logs(spark, {"a": [line for event in events for line in event]})
    )
    assert [row[1:] for row in rows(events_df, "line_id", "n_lines", "text")] == [
        (len(e), "\n".join(e)) for e in events
    ]


def test_host_hops_pair_consecutive_logins_per_user(spark):
    def make_login(time, user):
        return f"Mar  1 {time} h systemd: Starting Session 1 of user {user}."

    logs = make_logs(
        spark,
        {
            "a": [
                *[make_login("08:30:00", "amy")] * 2,
                make_login("10:30:01", "amy"),
                make_login("12:00:00", "bo"),
            ],
            "b": [
                make_login("09:30:00", "amy"),
                make_login("12:00:00", "bo"),
                make_login("12:00:09", "bo"),
                make_login("25:00:00", "bo"),
            ],
        },
    )
    assert rows(host_hops(logs)) == [("a", "b", 2, 2)]
    assert rows(host_hops(logs, max_gap=3601)) == [("a", "b", 2, 2), ("b", "a", 1, 1)]


def test_addresses_match_whole_tokens_after_header_and_count_once_per_line(spark):
    logs = make_logs(
        spark,
        {
            "a": [
                "Mar  1 08:00:00 192.0.2.9 sshd: ERROR 192.0.2.1:22 and 192.0.2.1.",
                "192.0.2.8 has no header",
            ],
            "b": [
                "x: 192.0.2.1 [2001:DB8:0:0:0:0:0:01]:80 2001:db8::1...",
                "x: v192.0.2.2 192.0.2.256 192.0.02.3 192.0.2.4.5 192.0.2.5.:80 ::ffff:192.0.2.6 08:00:00 std::map",
            ],
        },
    )
    seen_at = datetime(2024, 3, 1, 8)
    assert rows(network_address_activity(logs)) == [
        ("192.0.2.1", 2, 2, 1, seen_at, seen_at),
        ("2001:db8::1", 1, 1, 0, None, None),
    ]


def test_ipv6_validation_and_compression_match_stdlib(spark):
    rng = random.Random(1)
    groups = ["0", "0", "0", "0000", "", "1", "00aB", "F00", "10", "12345"]
    candidates = [
        ":".join(rng.choices(groups, k=rng.randint(2, 10))) for _ in range(6000)
    ] + ["::", "1:2:3:4:5:6:7::"]
    expected = Counter()
    for candidate in candidates:
        with suppress(ValueError):
            expected[ipaddress.IPv6Address(candidate).compressed] += 1
    activity_df = network_address_activity(
        make_logs(spark, {"a": [f"x: {candidate}" for candidate in candidates]})
    )
    assert (
        len(expected) > 300
        and dict(rows(activity_df, "address", "n_lines")) == expected
    )
