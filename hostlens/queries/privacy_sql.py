"""DuckDB reference queries for the pseudonym mappings and anonymized logs."""

from hostlens.queries.common_sql import IS_EXACT_SESSION, SESSIONS

SORTED_USERS = f"SELECT DISTINCT host, user_name FROM {SESSIONS} WHERE {IS_EXACT_SESSION} AND user_name <> ''"

USER_MAPPING = f"""
SELECT *, row_number() OVER (PARTITION BY host ORDER BY user_name) - 1 AS user_index, 'user-' || user_index AS pseudonym
FROM ({SORTED_USERS})"""

_FLEET_MAPPING = f"""
SELECT * FROM (SELECT DISTINCT host FROM host_logs),
              (SELECT user_name, 'user-' || (row_number() OVER (ORDER BY user_name) - 1) AS pseudonym
               FROM (SELECT DISTINCT user_name FROM {SESSIONS} WHERE user_name <> ''))"""

STABLE_PSEUDONYMS = f"""
SELECT *, row_number() OVER (PARTITION BY host ORDER BY added_on NULLS LAST, user_name) - 1 AS user_index,
       'user-' || user_index AS pseudonym
FROM (SELECT host, user_name, min(received_at::DATE) AS added_on
      FROM {SESSIONS} WHERE {IS_EXACT_SESSION} AND user_name <> '' GROUP BY ALL)"""

_FIRST_MATCH_PASS = """(
SELECT line_id, l.host, coalesce(replace(line, min(user_name), arg_min(pseudonym, user_name)), line) AS line
FROM {lines} l LEFT JOIN mapping m ON l.host = m.host AND contains(line, user_name) AND contains(line, '{marker}')
GROUP BY line_id, l.host, l.line)"""
_ONE_PASS = _FIRST_MATCH_PASS.format(lines="host_logs", marker="")
_TWO_PASSES = _FIRST_MATCH_PASS.format(lines=_ONE_PASS, marker="su:")

_WHOLE_WORD_MATCHES = r"""(
SELECT line_id, host, user_name, pseudonym, start, start + length(user_name) AS stop
FROM (SELECT line_id, l.host, line, user_name, pseudonym, unnest(range(1, length(line) + 1)) AS start
      FROM {lines} l JOIN mapping m ON l.host = m.host AND contains(line, user_name))
WHERE CASE WHEN substr(line, start, length(user_name)) = user_name
           THEN NOT regexp_matches(substr(' ' || line, start, 1) || substr(line, start + length(user_name), 1),
                                   '[\pL\pN_-]') END)"""

_WHOLE_WORD_REWRITE = f"""
WITH RECURSIVE mapping AS ({{mapping}}),
hits AS MATERIALIZED {_WHOLE_WORD_MATCHES.format(lines="host_logs")},
scan(line_id, done, resume) AS (
    SELECT line_id, '', 1::BIGINT FROM host_logs
    UNION ALL
    SELECT line_id, done || substr(line, resume, start - resume) || pseudonym, stop
    FROM (SELECT line_id, done, resume, unnest(arg_min(struct_pack(start, stop, pseudonym), [start, -stop]))
          FROM scan JOIN hits USING (line_id) WHERE hits.start >= resume GROUP BY line_id, done, resume)
    JOIN host_logs USING (line_id))
SELECT line_id, host, arg_max(done, resume) || substr(host_logs.line, max(resume)) AS line
FROM host_logs JOIN scan USING (line_id) GROUP BY line_id, host, host_logs.line"""

FIRST_USER_REPLACED = f"WITH mapping AS ({USER_MAPPING}) SELECT * FROM {_ONE_PASS}"

FIRST_MATCH_ANONYMIZED = f"WITH mapping AS ({USER_MAPPING}) SELECT * FROM {_TWO_PASSES}"

WHOLE_WORD_ANONYMIZED = _WHOLE_WORD_REWRITE.format(mapping=USER_MAPPING)

FLEET_WIDE_ANONYMIZED = _WHOLE_WORD_REWRITE.format(mapping=_FLEET_MAPPING)

LEAKED_NAMES = f"""
WITH mapping AS ({USER_MAPPING})
SELECT host, user_name, count(DISTINCT line_id) AS n_lines, min(line_id) AS first_line_id
FROM {_WHOLE_WORD_MATCHES.format(lines=_TWO_PASSES)} GROUP BY host, user_name"""
