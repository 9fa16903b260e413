"""Error reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hostlens.operators import error_patterns, errors, sketches, timeline
from hostlens.sources.tables import read_table

NEW_PATTERN_CUTOFF = datetime(2024, 3, 4)


def error_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log lines that mention an error."""
    return errors.filter_errors(read_table(spark, data_dir, "host_logs")).select(
        "line_id", "host", "line"
    )


def error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error lines with the timestamp and host prefix stripped."""
    return errors.error_messages(read_table(spark, data_dir, "host_logs")).select(
        "line_id", "host", "message"
    )


def host_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the host and message of each error, the grouping keys for the frequency reports."""
    return errors.extract_error_messages(error_lines(spark, data_dir)).select(
        "host", "message"
    )


def error_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors by host and message, most frequent first."""
    return errors.error_frequencies(read_table(spark, data_dir, "host_logs"))


def error_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each error line with the two preceding and two following lines from the same file."""
    return errors.error_context(read_table(spark, data_dir, "host_logs"))


def process_error_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line and error counts by process, per host and fleet-wide."""
    return errors.process_error_rollup(read_table(spark, data_dir, "host_logs"))


def fleet_error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group errors by pattern (the message with numbers masked) and count occurrences and affected hosts."""
    return error_patterns.summarize_fleet_error_patterns(
        read_table(spark, data_dir, "host_logs")
    )


def new_error_patterns(
    spark: SparkSession, data_dir: str, since: datetime = NEW_PATTERN_CUTOFF
) -> DataFrame:
    """Return the error patterns first seen on each host at or after ``since``."""
    return error_patterns.find_new_error_patterns(
        read_table(spark, data_dir, "host_logs"), since
    )


def co_occurring_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of error patterns that co-occur on a host within the same five-minute window."""
    return error_patterns.co_occurring_errors(read_table(spark, data_dir, "host_logs"))


def error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a host's error count far exceeds its trailing 24-hour average."""
    return timeline.error_spikes(read_table(spark, data_dir, "host_logs"))


def error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group closely spaced errors on each host into incidents."""
    return timeline.error_bursts(read_table(spark, data_dir, "host_logs"))


def approx_frequent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which messages account for at least 0.5% of fleet-wide errors, using a fixed-size sketch."""
    return sketches.approx_frequent_errors(read_table(spark, data_dir, "host_logs"))
