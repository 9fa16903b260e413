"""Reports on hosts and their overall log activity."""

from pyspark.sql import DataFrame, SparkSession

from hostlens.jobs.log_tables import write_parsed_logs
from hostlens.operators import (
    clustering,
    events,
    hosts,
    network,
    session_times,
    sketches,
    templates,
    timeline,
)
from hostlens.plans.scratch import new_scratch_path
from hostlens.sources.tables import read_table


def label_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a host label from each log path, flagging paths with a missing or duplicate label."""
    return hosts.label_hosts(read_table(spark, data_dir, "log_sources"))


def parse_syslog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines into fields and write them partitioned by date; quarantine malformed lines with a reason."""
    logs = read_table(spark, data_dir, "host_logs")
    return write_parsed_logs(logs, new_scratch_path(spark, "parsed-logs")).drop(
        "log_date"
    )


def hourly_host_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly line, session start and error counts per host, filling missing hours with zeros."""
    return timeline.hourly_host_activity(read_table(spark, data_dir, "host_logs"))


def log_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than one hour in each host's logs."""
    return timeline.log_silences(read_table(spark, data_dir, "host_logs"))


def host_reboots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer host reboots from session number resets between consecutive logins."""
    return session_times.host_reboots(read_table(spark, data_dir, "host_logs"))


def resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate lines resent by each host's forwarder and how much they inflate session and error counts."""
    return hosts.duplicate_line_stats(read_table(spark, data_dir, "host_logs"))


def approx_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate log delivery latency per host, to determine how long to wait for late data before reporting."""
    return sketches.approx_delivery_delays(read_table(spark, data_dir, "host_logs"))


def host_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts into up to eight clusters by process distribution, with each host's distance to its cluster."""
    return clustering.cluster_hosts(read_table(spark, data_dir, "host_logs"))


def mine_log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract message templates from all log lines and count them per host."""
    return templates.mine_log_templates(read_table(spark, data_dir, "host_logs"))


def multiline_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group log lines into events, appending stack traces and other indented continuation lines to the first line."""
    return events.multiline_events(read_table(spark, data_dir, "host_logs"))


def network_address_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line, host and error counts and first/last seen timestamps for each IP address in the logs."""
    return network.network_address_activity(read_table(spark, data_dir, "host_logs"))
