"""Strict parsing of syslog lines into their fields."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    length,
    lit,
    regexp_extract,
    substr,
    substring_index,
    when,
)

from hostlens.functions.clock import (
    DEFAULT_YEAR,
    TIMESTAMP_LENGTH,
    epoch_to_timestamp,
    has_valid_timestamp,
)
from hostlens.functions.evaluation import with_pushdown_barrier
from hostlens.functions.text import trim_white_space
from hostlens.operators.timeline import filter_timestamped_lines

# Matches the timestamp, host, process name with an optional PID, and the ": " before the message.
_HEADER_PATTERN = rf"^.{{{TIMESTAMP_LENGTH}}} [^ ]++ [^ :\[]++(?:\[[0-9]{{1,9}}\])?: "


def parse_syslog(logs: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Parse well-formed lines into ``logged_at``, ``logged_host``, ``process``, ``pid`` and ``message``."""
    header, tag = col("header"), col("tag")
    host_and_tag = substr(
        header, lit(TIMESTAMP_LENGTH + 2), length(header) - TIMESTAMP_LENGTH - 3
    )
    pid = substring_index(substring_index(tag, "[", -1), "]", 1)
    return (
        filter_timestamped_lines(logs, year)
        .select(
            "*",
            with_pushdown_barrier(header=regexp_extract("line", _HEADER_PATTERN, 0)),
        )
        .filter(header != "")
        .withColumn("tag", substring_index(host_and_tag, " ", -1))
        .select(
            "line_id",
            "host",
            epoch_to_timestamp(col("second")).alias("logged_at"),
            substring_index(host_and_tag, " ", 1).alias("logged_host"),
            substring_index(tag, "[", 1).alias("process"),
            when(tag.contains("["), pid.try_cast("int")).alias("pid"),
            substr("line", length(header) + 1).alias("message"),
        )
    )


def malformed_lines(logs: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return the lines that ``parse_syslog`` rejects, with a ``reason``: ``blank``, ``bad_time`` or ``bad_header``."""
    line = col("line")
    has_timestamp = has_valid_timestamp(line, year)
    reason = (
        when(trim_white_space(line) == "", "blank")
        .when(~has_timestamp, "bad_time")
        .otherwise("bad_header")
    )
    return logs.filter(~(has_timestamp & line.rlike(_HEADER_PATTERN))).withColumn(
        "reason", reason
    )
