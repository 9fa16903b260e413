"""DuckDB SQL queries for the session and user-switch (su) reports."""

from hostlens.queries.common_sql import (
    ERRORS,
    IS_EXACT_SESSION,
    IS_SESSION,
    IS_USER_SESSION,
    SESSION_EVENTS,
    SESSIONS,
    TRIMMED_LINE,
    USER_NAME,
)

USER_SESSION_LINES = (
    f"SELECT line_id, host, line FROM host_logs WHERE {IS_USER_SESSION}"
)

USER_SESSION_RECORDS = f"SELECT * FROM host_logs WHERE {IS_USER_SESSION}"

SESSION_LINES = f"SELECT line_id, host, line FROM host_logs WHERE {IS_SESSION}"

EXACT_SESSION_LINES = (
    f"SELECT line_id, host, line FROM host_logs WHERE {IS_EXACT_SESSION}"
)

SESSION_STARTS = (
    f"SELECT line_id, host, user_name, {IS_EXACT_SESSION} AS exact_case FROM {SESSIONS}"
)

SESSION_USERS = f"SELECT host, user_name FROM {SESSIONS}"

HOST_USERS = f"SELECT DISTINCT host, user_name FROM {SESSIONS}"

HOSTS_PER_USER = f"""
SELECT user_name, list(host ORDER BY host) AS hosts, count(*) AS n_hosts FROM ({HOST_USERS}) GROUP BY user_name"""

HOST_PAIR_USER_OVERLAP = f"""
WITH users AS (SELECT *, count(*) OVER (PARTITION BY host) AS n FROM ({HOST_USERS}))
SELECT a.host AS host_a, b.host AS host_b, count(*) AS n_both, a.n - n_both AS n_only_a, b.n - n_both AS n_only_b,
       n_both / (n_both + n_only_a + n_only_b) AS jaccard
FROM users a JOIN users b ON a.user_name = b.user_name AND a.host < b.host
GROUP BY a.host, b.host, a.n, b.n"""

SESSION_MARKER_AUDIT = f"""
SELECT host, count(*) FILTER (contains(lower(line), 'starting session')) AS n_candidates,
       count(*) FILTER ({IS_EXACT_SESSION}) AS n_exact,
       count(*) FILTER ({IS_SESSION}) - n_exact AS n_other_case,
       n_candidates - n_exact - n_other_case AS n_missed,
       count(*) FILTER ({IS_SESSION} AND ({USER_NAME} = ''
                        OR NOT ends_with({TRIMMED_LINE}, 'of user ' || {USER_NAME} || '.'))) AS n_misread
FROM host_logs GROUP BY host"""

SESSION_DURATIONS = f"""
SELECT line_id, host, session_no, user_name, logged_at AS started_at, ended_at,
       date_diff('second', started_at, ended_at) AS duration_seconds
FROM (SELECT *, lead(CASE WHEN is_end THEN logged_at END)
                OVER (PARTITION BY host, session_no ORDER BY logged_at, is_end, line_id) AS ended_at
      FROM {SESSION_EVENTS})
WHERE NOT is_end"""

PEAK_CONCURRENT_SESSIONS = f"""
WITH sessions AS (SELECT * FROM ({SESSION_DURATIONS}) WHERE duration_seconds > 0)
SELECT m.host, count(*) AS peak_sessions, m.started_at AS peak_at
FROM (SELECT DISTINCT host, started_at FROM sessions) m
JOIN sessions s ON s.host = m.host AND s.started_at <= m.started_at AND m.started_at < s.ended_at
GROUP BY m.host, m.started_at
QUALIFY row_number() OVER (PARTITION BY m.host ORDER BY peak_sessions DESC, peak_at) = 1"""

DAILY_ACTIVE_USERS = f"""
WITH logins AS (SELECT user_name, logged_at::DATE AS seen_on, min(seen_on) OVER (PARTITION BY user_name) AS first_on
                FROM {SESSIONS} WHERE logged_at IS NOT NULL)
SELECT log_date, count(*) FILTER (seen_on = log_date) AS n_sessions,
       count(DISTINCT user_name) FILTER (seen_on = log_date) AS n_users,
       count(DISTINCT user_name) FILTER (first_on = log_date) AS n_new_users,
       count(DISTINCT user_name) AS n_users_7d
FROM (SELECT DISTINCT seen_on AS log_date FROM logins) JOIN logins ON seen_on BETWEEN log_date - 6 AND log_date
GROUP BY log_date"""

ERRORS_AFTER_LOGIN = f"""
SELECT e.line_id, e.host, s.line_id AS session_line_id, s.user_name,
       date_diff('second', s.logged_at, e.logged_at) AS seconds_after
FROM {ERRORS} e
JOIN {SESSIONS} s ON e.host = s.host AND s.logged_at BETWEEN e.logged_at - INTERVAL 300 SECOND AND e.logged_at
QUALIFY row_number() OVER (PARTITION BY e.line_id ORDER BY s.logged_at DESC, s.line_id DESC) = 1"""

_SWITCHES = r"""(
SELECT host, accounts.actor, accounts.target
FROM (SELECT host, regexp_extract(line, ' su: \(to ([^ ()]+)\) ([^ ()]+) on ', ['target', 'actor']) AS accounts
      FROM host_logs)
WHERE accounts.actor <> '')"""

USER_SWITCHES = f"""
SELECT *, EXISTS (SELECT 1 FROM {SESSIONS} s WHERE s.host = c.host AND s.user_name = c.actor) AS actor_has_session
FROM (SELECT host, actor, target, count(*) AS n_switches FROM {_SWITCHES} GROUP BY ALL) c"""

REFUSED_SWITCHES = f"""
SELECT *, (SELECT count(*) FROM {_SWITCHES} g WHERE g.actor = r.actor AND g.target = r.target) AS n_granted
FROM (SELECT actor, target, count(*) AS n_refused, count(DISTINCT host) AS n_hosts
      FROM {_SWITCHES.replace(" su: ", " su: REFUSED ")} GROUP BY ALL) r"""

SWITCH_PATHS_TO_ROOT = f"""
WITH RECURSIVE links AS (SELECT DISTINCT actor, target FROM {_SWITCHES} WHERE actor <> 'root'),
paths(user_name, hops, next_account) USING KEY (user_name) AS (
    SELECT actor, 1, target FROM links WHERE target = 'root'
    UNION ALL
    SELECT actor, min(hops) + 1, min(target) FROM links JOIN paths ON target = user_name
    WHERE actor NOT IN (SELECT user_name FROM recurring.paths) GROUP BY actor)
SELECT * FROM paths"""

LINKED_ACCOUNT_GROUPS = f"""
WITH RECURSIVE kept AS (SELECT actor, target FROM {_SWITCHES} WHERE 'root' NOT IN (actor, target) AND actor <> target),
links AS (SELECT actor, target FROM kept UNION SELECT target, actor FROM kept),
reach(user_name, other) AS (
    SELECT actor, actor FROM links UNION SELECT user_name, target FROM reach JOIN links ON other = actor)
SELECT user_name, min(other) AS group_name, count(*) AS group_size FROM reach GROUP BY user_name"""

HOST_HOPS = f"""
SELECT host AS from_host, to_host, count(*) AS n_hops, count(DISTINCT user_name) AS n_users
FROM (SELECT *, lead(host) OVER by_time AS to_host, lead(logged_at) OVER by_time AS next_at
      FROM {SESSIONS} WHERE logged_at IS NOT NULL
      WINDOW by_time AS (PARTITION BY user_name ORDER BY logged_at, host))
WHERE to_host <> host AND date_diff('second', logged_at, next_at) <= 3600
GROUP BY ALL"""
