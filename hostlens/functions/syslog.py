"""Classify raw syslog lines as logins, errors or ``su`` events, and extract their fields.

These expressions match markers instead of parsing the header, so they also work on lines that are
truncated or have no header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    instr,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substr,
    substring_index,
    when,
)

from hostlens.functions.text import contains_ignore_case, trim_white_space

# Markers that identify each line type, and the default user for reports.
SESSION_MARKER = "systemd: Starting Session "
LOOSE_SESSION_MARKER = "starting session"
ERROR_KEYWORD = "error"
SU_MARKER = "su:"
DEFAULT_USER = "achille"

# Prefixes that ``su`` logs before the account names for granted and refused attempts.
SU_GRANTED = ""
SU_REFUSED = "REFUSED "

_SESSION_START_PATTERN = r"systemd: starting session ([0-9]+) "
_SESSION_REMOVED_PATTERN = r"systemd-logind: Removed session ([0-9]+)\."
_SU_PREFIX_TEMPLATE = " su: {verdict}(to "
_SU_PATTERN_TEMPLATE = r" su: {verdict}\(to ([^ ()]+)\) ([^ ()]+) on "
# The lookbehind and possessive quantifiers keep matching linear-time on very long tokens.
_TOKEN_WITH_DIGIT_PATTERN = r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+"


def is_session_start(line: Column, marker: str = SESSION_MARKER) -> Column:
    """Check whether the line contains the session marker, ignoring case."""
    return contains_ignore_case(line, marker)


def is_user_session(line: Column, user: str = DEFAULT_USER) -> Column:
    """Check whether the line mentions both a session start and ``user``, ignoring case.

    This is looser than ``is_session_start``: any process may have written the line, and longer
    names that start with ``user`` also match.
    """
    return contains_ignore_case(line, f"user {user}") & contains_ignore_case(
        line, LOOSE_SESSION_MARKER
    )


def session_user(line: Column) -> Column:
    """Extract the user from a session start: the trimmed text after the last ``user``, minus its last character.

    The last character is normally the trailing period. Extraction is positional, so ``user bob``
    gives ``bo`` and ``user user1.`` gives ``1``; the session marker audit counts such lines.
    """
    tail = trim_white_space(substring_index(line, "user", -1))
    return left(tail, length(tail) - 1)


def extract_started_session_id(line: Column) -> Column:
    """Extract the session id from a session start line as a string, or null if there is no match."""
    return nullif(regexp_extract(lower(line), _SESSION_START_PATTERN, 1), lit(""))


def extract_removed_session_id(line: Column) -> Column:
    """Extract the session id from a session removal line as a string, or null if there is no match."""
    return nullif(regexp_extract(line, _SESSION_REMOVED_PATTERN, 1), lit(""))


def is_error(line: Column, keyword: str = ERROR_KEYWORD) -> Column:
    """Check whether the line contains the keyword, ignoring case, even inside a longer word."""
    return contains_ignore_case(line, keyword)


def extract_error_message(line: Column, host: Column) -> Column:
    """Extract the message without its timestamp: the text after the hostname, up to its next occurrence or the end.

    Returns null if the line doesn't contain the hostname.
    """
    after_host = substr(line, instr(line, host) + length(host))
    return when(
        line.contains(host), call_function("substring_index", after_host, host, lit(1))
    )


def mask_numbers(text: Column, mask: str = "#") -> Column:
    """Mask each ASCII alphanumeric token that contains a digit, such as ``41`` or ``sdb1``."""
    return regexp_replace(text, _TOKEN_WITH_DIGIT_PATTERN, mask)


def process_name(line: Column) -> Column:
    """Extract the word before the line's first ``": "``, without the PID; empty if there is none."""
    tag = substring_index(substring_index(line, ": ", 1), " ", -1)
    return when(line.contains(": "), substring_index(tag, "[", 1)).otherwise("")


def is_su_event(line: Column, verdict: str = SU_GRANTED) -> Column:
    """Check whether the line records an ``su`` from one account to another with the given verdict."""
    return line.contains(_SU_PREFIX_TEMPLATE.format(verdict=verdict)) & line.rlike(
        _SU_PATTERN_TEMPLATE.format(verdict=verdict)
    )


def extract_su_target_user(line: Column, verdict: str = SU_GRANTED) -> Column:
    """Extract the target user of an ``su`` event."""
    return regexp_extract(line, _SU_PATTERN_TEMPLATE.format(verdict=verdict), 1)


def extract_su_source_user(line: Column, verdict: str = SU_GRANTED) -> Column:
    """Extract the user who invoked ``su``."""
    return regexp_extract(line, _SU_PATTERN_TEMPLATE.format(verdict=verdict), 2)
