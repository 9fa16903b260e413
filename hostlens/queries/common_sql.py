"""DuckDB expressions and subqueries shared by the reference queries."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
_INTEGER_PATTERN = r"[\n-\r\x{85}\pZ]*([+-]?[0-9]+)[\n-\r\x{85}\pZ]*"

TRIMMED_LINE = (
    f"regexp_replace(line, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"
)
USER_NAME = f"left(regexp_replace(string_split(line, 'user')[-1], '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g'), -1)"
IS_SESSION = "contains(lower(line), 'systemd: starting session ')"
IS_EXACT_SESSION = "contains(line, 'systemd: Starting Session ')"
IS_USER_SESSION = "(contains(lower(line), 'starting session') AND contains(lower(line), 'user achille'))"
IS_ERROR = "contains(lower(line), 'error')"
PROCESS = """
CASE WHEN contains(line, ': ')
     THEN string_split(string_split(string_split(line, ': ')[1], ' ')[-1], '[')[1] ELSE '' END"""
LOGGED_AT = """
CASE WHEN regexp_matches(line, '^[A-Z][a-z][a-z] [ 0-9][0-9] [0-9][0-9]:[0-9][0-9]:[0-9][0-9]')
     THEN try_strptime('2024 ' || replace(left(line, 15), '  ', ' 0'), '%Y %b %d %H:%M:%S') END"""

TIMESTAMPED_LINES = (
    f"(SELECT *, {LOGGED_AT} AS logged_at FROM host_logs WHERE logged_at IS NOT NULL)"
)
SESSIONS = f"(SELECT *, {USER_NAME} AS user_name, {LOGGED_AT} AS logged_at FROM host_logs WHERE {IS_SESSION})"
ERRORS = f"""(
SELECT *, string_split(line, host)[2] AS message, {LOGGED_AT} AS logged_at,
       regexp_replace(message, '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g') AS pattern
FROM host_logs WHERE {IS_ERROR})"""
SESSION_EVENTS = rf"""(
SELECT *, started = '' AS is_end, {USER_NAME} AS user_name, CASE WHEN is_end THEN ended ELSE started END AS session_no
FROM (SELECT host, line, logged_at, min(line_id) AS line_id, max(line_id) AS last_line_id,
             regexp_extract(lower(line), 'systemd: starting session ([0-9]+) ', 1) AS started,
             regexp_extract(line, 'systemd-logind: Removed session ([0-9]+)\.', 1) AS ended
      FROM {TIMESTAMPED_LINES} GROUP BY host, line, logged_at)
WHERE started <> '' OR ended <> '')"""

RATING_LINES = rf"""(
SELECT line_id, file_name, line,
       TRY_CAST(numbers.u AS INTEGER) AS user_id, TRY_CAST(numbers.p AS INTEGER) AS product_id,
       TRY_CAST(numbers.r AS INTEGER) AS rating,
       user_id IS NOT NULL AND product_id IS NOT NULL AND rating IS NOT NULL AS is_valid
FROM (SELECT *, regexp_extract(line, '^{_INTEGER_PATTERN}\t{_INTEGER_PATTERN}\t{_INTEGER_PATTERN}(?:\t|$)', ['u', 'p', 'r']) AS numbers
      FROM rating_lines))"""
COMPLETE_RATINGS = "(SELECT * FROM ratings WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND rating IS NOT NULL)"
PREDICTION = "list_dot_product(u.features::DOUBLE[], p.features::DOUBLE[])"
SCORED_RATINGS = f"""(
SELECT r.*, {PREDICTION} AS prediction
FROM {COMPLETE_RATINGS} r LEFT JOIN user_factors u USING (user_id) LEFT JOIN product_factors p USING (product_id))"""
