"""DuckDB reference queries for the output of each streaming report after all input is processed."""

from hostlens.queries.common_sql import (
    ERRORS,
    IS_ERROR,
    IS_SESSION,
    IS_USER_SESSION,
    LOGGED_AT,
    SCORED_RATINGS,
    SESSION_EVENTS,
    SESSIONS,
)

HOST_COUNTERS = f"""
SELECT host, count(*) AS n_lines, count(*) FILTER ({IS_SESSION}) AS n_sessions,
       count(*) FILTER ({IS_USER_SESSION}) AS n_achille_sessions, count(*) FILTER ({IS_ERROR}) AS n_errors
FROM host_logs GROUP BY host"""

ERROR_WINDOWS = f"""
SELECT host, time_bucket(INTERVAL 5 MINUTE, logged_at) - to_minutes(earlier) AS window_start, count(*) AS n_errors
FROM {ERRORS}, (VALUES (0), (5)) offsets(earlier)
WHERE logged_at IS NOT NULL GROUP BY ALL HAVING n_errors >= 5"""

SECOND_HOST_ALERTS = f"""
SELECT user_name, first_host, arg_min(host, line_id) AS second_host, min(line_id) AS line_id
FROM (SELECT *, first_value(host) OVER (PARTITION BY user_name ORDER BY line_id) AS first_host FROM {SESSIONS})
WHERE host <> first_host GROUP BY user_name, first_host"""

OPEN_SESSIONS = f"""
SELECT host, session_no, user_name, logged_at AS started_at FROM {SESSION_EVENTS}
QUALIFY NOT is_end
    AND row_number() OVER (PARTITION BY host, session_no ORDER BY logged_at DESC, is_end DESC, last_line_id DESC) = 1"""

UNIQUE_LINES = f"""
SELECT line_id, host, line FROM host_logs
QUALIFY {LOGGED_AT} IS NULL OR line_id = min(line_id) OVER (PARTITION BY host, line)"""

DAILY_MODEL_ERROR = f"""
SELECT rated_at::DATE AS rated_on, count(*) AS n_ratings, count(prediction) AS n_scored,
       avg((rating - prediction) ^ 2) AS mse
FROM {SCORED_RATINGS} WHERE rated_at IS NOT NULL GROUP BY rated_on"""
