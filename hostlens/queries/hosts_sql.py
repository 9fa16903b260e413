"""DuckDB reference queries for the host reports."""

from hostlens.queries.common_sql import (
    IS_ERROR,
    IS_SESSION,
    LOGGED_AT,
    SESSION_EVENTS,
    TIMESTAMPED_LINES,
    TRIMMED_LINE,
)

HOST_LABELS = """
SELECT source_id, log_path, host,
       CASE WHEN host IS NULL THEN 'no_label'
            WHEN count(*) OVER (PARTITION BY host) > 1 THEN 'duplicate' ELSE 'ok' END AS status
FROM (SELECT *, nullif(string_split(rtrim(log_path, '/'), '/')[-1], '') AS host FROM log_sources)"""

PARSED_LINES = rf"""
SELECT line_id, host, logged_at, parts.logged_host, parts.process, TRY_CAST(parts.pid AS INTEGER) AS pid, parts.message
FROM (SELECT *, regexp_extract(substr(line, 16), '^ ([^ ]+) ([^ :\[]+)(?:\[([0-9]{{1,9}})\])?: (.*)$',
                               ['logged_host', 'process', 'pid', 'message']) AS parts
      FROM {TIMESTAMPED_LINES})
WHERE parts.process <> ''"""

HOURLY_HOST_ACTIVITY = f"""
WITH lines AS (SELECT host, line, date_trunc('hour', logged_at) AS hour_start FROM {TIMESTAMPED_LINES}),
hours AS (SELECT host, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
          FROM lines GROUP BY host)
SELECT host, hour_start, count(line) AS n_lines,
       count(*) FILTER ({IS_SESSION}) AS n_sessions, count(*) FILTER ({IS_ERROR}) AS n_errors
FROM hours LEFT JOIN lines USING (host, hour_start) GROUP BY host, hour_start"""

LOG_SILENCES = f"""
SELECT *, date_diff('second', silent_from, silent_until) AS gap_seconds
FROM (SELECT host, lag(logged_at) OVER (PARTITION BY host ORDER BY logged_at) AS silent_from, logged_at AS silent_until
      FROM {TIMESTAMPED_LINES})
WHERE gap_seconds > 3600"""

HOST_REBOOTS = f"""
SELECT host, lag(logged_at) OVER by_time AS last_login_at, logged_at AS next_login_at,
       lag(max(number)) OVER by_time AS last_session_no, min(number) AS next_session_no
FROM (SELECT *, TRY_CAST(session_no AS BIGINT) AS number FROM {SESSION_EVENTS} WHERE NOT is_end AND number IS NOT NULL)
GROUP BY host, logged_at
WINDOW by_time AS (PARTITION BY host ORDER BY logged_at)
QUALIFY last_session_no > 0 AND next_session_no <= last_session_no // 2"""

RESENT_LINES = f"""
SELECT host, count(*) AS n_lines, count(*) FILTER (is_copy) AS n_resent,
       count(*) FILTER (is_copy AND {IS_SESSION}) AS n_resent_sessions,
       count(*) FILTER (is_copy AND {IS_ERROR}) AS n_resent_errors
FROM (SELECT *, row_number() OVER (PARTITION BY host, line) > 1 AS is_copy FROM {TIMESTAMPED_LINES})
GROUP BY host"""

MULTILINE_EVENTS = f"""
SELECT min(line_id) AS line_id, host, file_name, count(*) AS n_lines,
       string_agg(line, chr(10) ORDER BY line_id) AS text, bool_or({IS_ERROR}) AS is_error
FROM (SELECT *, count(*) FILTER (left(line, 1) NOT IN (' ', chr(9)))
                OVER (PARTITION BY host, file_name ORDER BY line_id) AS event
      FROM host_logs WHERE {TRIMMED_LINE} <> '')
GROUP BY host, file_name, event"""

NETWORK_ADDRESS_ACTIVITY = rf"""
WITH words AS (
    SELECT *, rtrim(unnest(regexp_extract_all(substr(line, instr(line, ': ') + 2), '[A-Za-z0-9.:]+')), '.') AS word
    FROM host_logs WHERE contains(line, ': ')),
ipv4 AS (
    SELECT line_id, host, line, split_part(word, ':', 1) AS address FROM words
    WHERE regexp_full_match(address || '.', '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){{4}}')),
halves AS (
    SELECT *, [[regexp_replace(part, '^0+(.)', '\1') FOR part IN string_split(half, ':') IF part <> '']
               FOR half IN string_split(lower(word), '::')] AS sides, len(flatten(sides)) AS n_groups
    FROM words WHERE regexp_full_match(word, replace('G(:G){{7}}|(G(:G)*)?::(G(:G)*)?', 'G', '[0-9A-Fa-f]{{1,4}}'))),
spelled AS (
    SELECT *, ':' || array_to_string(flatten([sides[1], ['0' FOR n IN range(8 - n_groups)], sides[2]]), ':') || ':'
              AS in_full, list_max(regexp_extract_all(in_full, ':(0:){{2,}}')) AS zeros
    FROM halves WHERE len(sides) = 1 OR n_groups < 8),
ipv6 AS (
    SELECT line_id, host, line,
           coalesce(trim(left(in_full, instr(in_full, zeros)), ':') || '::'
                    || trim(substr(in_full, instr(in_full, zeros) + length(zeros)), ':'), trim(in_full, ':'))
    FROM spelled)
SELECT address, count(*) AS n_lines, count(DISTINCT host) AS n_hosts, count(*) FILTER ({IS_ERROR}) AS n_errors,
       min({LOGGED_AT}) AS first_at, max({LOGGED_AT}) AS last_at
FROM (FROM ipv4 UNION FROM ipv6) GROUP BY address"""
