"""Boundary tests for time-based reports, using synthetic logs and hand-computed expected results."""

from datetime import date, datetime, timedelta

from hostlens.operators import session_times, timeline
from tests.support import make_logs, rows

# Start 30 seconds before midnight so that most cases cross minute, hour and day boundaries.
START_TIME = datetime(2024, 2, 29, 23, 59, 30)
SECONDS_PER_DAY = 86_400


def timestamp_at(seconds):
    return START_TIME + timedelta(seconds=seconds)


def error(seconds):
    return f"{timestamp_at(seconds):%b %d %H:%M:%S} h app: error"


def start(seconds, session_id=1, user="amy"):
    return f"{timestamp_at(seconds):%b %d %H:%M:%S} h systemd: Starting Session {session_id} of user {user}."


def end(seconds, session_id=1):
    return f"{timestamp_at(seconds):%b %d %H:%M:%S} h systemd-logind: Removed session {session_id}."


def test_error_burst_splits_only_on_gaps_over_120_seconds(spark):
    logs = make_logs(
        spark,
        {"h": [error(offset) for offset in (240, 0, 120, 361, 361, 482, 600, 600)]},
    )
    assert rows(timeline.error_bursts(logs)) == [
        ("h", timestamp_at(0), timestamp_at(240), 3),
        ("h", timestamp_at(482), timestamp_at(600), 3),
    ]


def test_log_silence_requires_gap_over_one_hour(spark):
    logs = make_logs(spark, {"h": [error(0), error(3_600), error(7_201)]})
    assert rows(timeline.log_silences(logs)) == [
        ("h", timestamp_at(3_600), timestamp_at(7_201), 3_601)
    ]


def test_error_spike_lookback_window_is_exactly_24_hours(spark):
    def make_host_lines(n_prior_errors, hours_before):
        return [error(30 - hours_before * 3_600)] * n_prior_errors + [error(30)] * 5

    logs = make_logs(
        spark,
        {
            "equal": make_host_lines(24, 24),
            "above": make_host_lines(23, 24),
            "forgotten": make_host_lines(24, 25),
        },
    )
    spikes = rows(timeline.error_spikes(logs))
    assert [spike for spike in spikes if spike[1] == timestamp_at(30)] == [
        ("above", timestamp_at(30), 5, 23),
        ("forgotten", timestamp_at(30), 5, 0),
    ]


def test_hourly_activity_zero_fills_missing_hours(spark):
    logs = make_logs(spark, {"h": [start(0), error(3_630)]})
    assert rows(timeline.hourly_host_activity(logs)) == [
        ("h", timestamp_at(30 - 3_600), 1, 1, 0),
        ("h", timestamp_at(30), 0, 0, 0),
        ("h", timestamp_at(3_630), 1, 0, 1),
    ]


def test_error_is_attributed_to_latest_login_within_300_seconds(spark):
    logins = [start(0), start(100, user="bob"), start(100, user="cy")]
    logs = make_logs(
        spark,
        {"h": [*logins, *map(error, (-1, 99, 100, 400, 401))], "other": [error(1)]},
    )
    assert rows(
        session_times.errors_after_login(logs), "line_id", "user_name", "seconds_after"
    ) == [
        (5, "amy", 99),
        (6, "cy", 0),
        (7, "cy", 300),
    ]


def test_session_end_closes_only_immediately_preceding_start(spark):
    lines = [
        start(0),
        start(50),
        start(50),
        end(80),
        end(90),
        end(200),
        start(200),
        start(200, user="bob"),
        end(0, 2),
    ]
    durations = session_times.session_durations(make_logs(spark, {"h": lines}))
    assert dict(rows(durations, "line_id", "duration_seconds")) == {
        1: None,
        2: 30,
        7: None,
        8: 0,
    }


def test_peak_concurrency_carries_sessions_across_days_with_exclusive_end_times(spark):
    intervals = [
        (0, 3 * SECONDS_PER_DAY),
        (10, 20),
        (20, 25),
        (2 * SECONDS_PER_DAY, 2 * SECONDS_PER_DAY + 9),
        (2 * SECONDS_PER_DAY + 5, 2 * SECONDS_PER_DAY + 6),
        (15, 15),
    ]
    lines = [
        line
        for session_id, (start_offset, end_offset) in enumerate(intervals)
        for line in (start(start_offset, session_id), end(end_offset, session_id))
    ]
    assert rows(
        session_times.peak_concurrent_sessions(make_logs(spark, {"h": lines}))
    ) == [("h", 3, timestamp_at(2 * SECONDS_PER_DAY + 5))]


def test_weekly_active_users_use_seven_day_rolling_window(spark):
    logs = make_logs(
        spark,
        {
            "h": [
                start(0),
                start(6 * SECONDS_PER_DAY, user="bob"),
                start(7 * SECONDS_PER_DAY, user="bob"),
            ]
        },
    )
    assert rows(
        session_times.daily_active_users(logs), "log_date", "n_new_users", "n_users_7d"
    ) == [
        (date(2024, 2, 29), 1, 1),
        (date(2024, 3, 6), 1, 2),
        (date(2024, 3, 7), 0, 1),
    ]


def test_reboot_detection_spans_idle_days_and_ignores_small_session_id_decreases(spark):
    logs = make_logs(
        spark,
        {
            "h": [
                start(0, 41),
                start(1, 40),
                start(3 * SECONDS_PER_DAY, 1),
                start(3 * SECONDS_PER_DAY + 1, 2),
            ]
        },
    )
    assert rows(session_times.host_reboots(logs)) == [
        ("h", timestamp_at(1), timestamp_at(3 * SECONDS_PER_DAY), 40, 1)
    ]
