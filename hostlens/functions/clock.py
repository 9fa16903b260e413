"""Parse and convert the timestamp at the start of a syslog line.

Syslog timestamps have no year or time zone. They are handled as whole epoch seconds in the hosts'
local time and converted to ``timestamp_ntz`` only for output, so the session time zone has no effect.
"""

import calendar
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    map_from_arrays,
    pmod,
    substring,
    try_element_at,
)

DEFAULT_YEAR = 2024
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
TIMESTAMP_LENGTH = len("Feb 29 08:00:05")

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_DAY_20_PLUS_PATTERNS = {
    28: "2[0-8]",
    29: "2[0-9]",
    30: "2[0-9]|30",
    31: "2[0-9]|3[01]",
}
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def has_valid_timestamp(line: Column, year: int = DEFAULT_YEAR) -> Column:
    """Whether the line begins with a time like ``Feb 29 08:00:05`` that exists in ``year``."""
    date_pattern = "|".join(
        f"{name} (?:[ 0][1-9]|1[0-9]|{_DAY_20_PLUS_PATTERNS[calendar.monthrange(year, month)[1]]})"
        for month, name in enumerate(MONTHS, start=1)
    )
    return substring(line, 1, TIMESTAMP_LENGTH).rlike(
        f"^(?:{date_pattern}) (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    )


def parse_epoch_seconds(line: Column, year: int = DEFAULT_YEAR) -> Column:
    """Parse the line's timestamp as epoch seconds. Only meaningful where ``has_valid_timestamp`` is true."""
    month_starts = map_from_arrays(
        lit(list(MONTHS)),
        lit(
            [
                to_epoch_seconds(datetime(year, month, 1)) // SECONDS_PER_DAY
                for month in range(1, 13)
            ]
        ),
    )
    day, hour, minute, second = (
        substring(line, start, 2).try_cast("long") for start in (5, 8, 11, 14)
    )
    epoch_days = try_element_at(month_starts, substring(line, 1, 3)) + day - 1
    return (
        epoch_days * SECONDS_PER_DAY
        + hour * SECONDS_PER_HOUR
        + minute * SECONDS_PER_MINUTE
        + second
    )


def to_epoch_seconds(timestamp: datetime) -> int:
    """Convert a datetime in the hosts' local time to epoch seconds."""
    return calendar.timegm(timestamp.timetuple())


def floor_to_period(epoch_seconds: Column, period_seconds: int) -> Column:
    """Round ``epoch_seconds`` down to the start of its clock-aligned period of ``period_seconds``."""
    return epoch_seconds - pmod(epoch_seconds, lit(period_seconds))


def epoch_to_timestamp(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz``."""
    return expr(_EPOCH) + epoch_seconds * expr("INTERVAL 1 SECOND")


def epoch_to_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a date."""
    return date_from_unix_date(floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the difference between two ``timestamp_ntz`` values in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")
