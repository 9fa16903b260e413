"""DuckDB reference queries for the error reports."""

from hostlens.queries.common_sql import ERRORS, IS_ERROR, PROCESS

ERROR_LINES = f"SELECT line_id, host, line FROM host_logs WHERE {IS_ERROR}"

ERROR_MESSAGES = f"SELECT line_id, host, message FROM {ERRORS}"

HOST_MESSAGES = f"SELECT host, message FROM {ERRORS}"

ERROR_FREQUENCIES = (
    f"SELECT host, message, count(*) AS n FROM {ERRORS} GROUP BY host, message"
)

TOP_ERRORS = f"""
SELECT *, row_number() OVER (PARTITION BY host ORDER BY n DESC, message NULLS LAST) AS error_rank
FROM ({ERROR_FREQUENCIES}) QUALIFY error_rank <= 5"""

ERROR_CONTEXT = f"""
SELECT line_id, host, file_name, line,
       CASE WHEN is_error THEN 0
            WHEN lag(is_error, 1) OVER file OR lead(is_error, 1) OVER file THEN 1
            WHEN lag(is_error, 2) OVER file OR lead(is_error, 2) OVER file THEN 2 END AS distance
FROM (SELECT *, {IS_ERROR} AS is_error FROM host_logs)
WINDOW file AS (PARTITION BY host, file_name ORDER BY line_id)
QUALIFY distance IS NOT NULL"""

PROCESS_ERROR_ROLLUP = f"""
SELECT host, process, count(*) AS n_lines, count(*) FILTER ({IS_ERROR}) AS n_errors, n_errors / n_lines AS error_rate
FROM (SELECT *, {PROCESS} AS process FROM host_logs) GROUP BY CUBE (host, process)"""

FLEET_ERROR_PATTERNS = f"""
SELECT pattern, sum(on_host)::BIGINT AS n, count(*) AS n_hosts,
       first(host ORDER BY on_host DESC, host) AS top_host, max(on_host) AS top_host_n
FROM (SELECT pattern, host, count(*) AS on_host FROM {ERRORS} WHERE pattern IS NOT NULL GROUP BY ALL)
GROUP BY pattern"""

NEW_ERROR_PATTERNS = f"""
WITH seen AS (SELECT * FROM {ERRORS} WHERE pattern IS NOT NULL AND logged_at IS NOT NULL)
SELECT host, pattern, min(logged_at) AS first_at, count(*) AS n,
       pattern NOT IN (SELECT pattern FROM seen WHERE logged_at < TIMESTAMP '2024-03-04') AS new_to_fleet
FROM seen GROUP BY host, pattern HAVING first_at >= TIMESTAMP '2024-03-04'"""

CO_OCCURRING_ERRORS = f"""
WITH seen AS (SELECT DISTINCT host, time_bucket(INTERVAL 5 MINUTE, logged_at) AS slot, pattern
              FROM {ERRORS} WHERE pattern IS NOT NULL AND logged_at IS NOT NULL),
sized AS (SELECT *, count(*) OVER (PARTITION BY pattern) AS n FROM seen)
SELECT a.pattern AS pattern_a, b.pattern AS pattern_b, count(*) AS n_together,
       count(*) * (SELECT count(DISTINCT (host, slot)) FROM seen) / (a.n * b.n) AS lift
FROM sized a JOIN sized b ON a.host = b.host AND a.slot = b.slot AND a.pattern < b.pattern
GROUP BY a.pattern, b.pattern, a.n, b.n HAVING count(*) >= 2"""

ERROR_SPIKES = f"""
WITH hours AS (SELECT host, date_trunc('hour', logged_at) AS hour_start, count(*) AS n_errors
               FROM {ERRORS} WHERE logged_at IS NOT NULL GROUP BY ALL)
SELECT h.host, h.hour_start, h.n_errors, coalesce(sum(b.n_errors), 0)::BIGINT AS n_before
FROM hours h
LEFT JOIN hours b ON b.host = h.host AND b.hour_start >= h.hour_start - INTERVAL 24 HOUR AND b.hour_start < h.hour_start
GROUP BY ALL HAVING h.n_errors >= 5 AND 24 * h.n_errors > 5 * n_before"""

ERROR_BURSTS = f"""
WITH gaps AS (SELECT host, logged_at,
                     logged_at - lag(logged_at) OVER (PARTITION BY host ORDER BY logged_at)
                         > INTERVAL 120 SECOND AS opens
              FROM {ERRORS} WHERE logged_at IS NOT NULL)
SELECT host, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS n_errors
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY host ORDER BY logged_at) AS burst FROM gaps)
GROUP BY host, burst HAVING n_errors >= 3"""
