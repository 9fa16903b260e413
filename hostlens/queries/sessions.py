"""Reports on sessions, users and account switches (``su``)."""

from pyspark.sql import DataFrame, SparkSession

from hostlens.jobs.log_tables import update_user_sketches
from hostlens.operators import login_habits, network, session_times, sessions, switches
from hostlens.plans.scratch import new_scratch_path
from hostlens.sources.tables import read_table


def user_session_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log lines included in the tracked user's session count, as an audit trail."""
    return sessions.filter_user_sessions(
        read_table(spark, data_dir, "host_logs")
    ).select("line_id", "host", "line")


def user_session_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked user's session lines with all columns, including source file and arrival time."""
    return sessions.filter_user_sessions(read_table(spark, data_dir, "host_logs"))


def session_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that contain the session marker (case-insensitive)."""
    return sessions.filter_session_starts(
        read_table(spark, data_dir, "host_logs")
    ).select("line_id", "host", "line")


def exact_session_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that contain the session marker (case-sensitive), used to build pseudonym mappings."""
    logs = read_table(spark, data_dir, "host_logs")
    return sessions.filter_session_starts_exact(logs).select("line_id", "host", "line")


def session_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session start with its user and a flag for a case-sensitive marker match."""
    starts = sessions.session_starts(read_table(spark, data_dir, "host_logs"))
    return starts.select("line_id", "host", "user_name", "exact_case")


def session_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the host and user of each session start."""
    starts = sessions.filter_session_starts(read_table(spark, data_dir, "host_logs"))
    return sessions.extract_session_users(starts).select("host", "user_name")


def host_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who have logged in to each host in the fleet."""
    return sessions.union_host_users(session_users(spark, data_dir))


def hosts_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hosts on which each user has started sessions."""
    return sessions.hosts_per_user(session_users(spark, data_dir))


def host_pair_user_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of hosts, count the users on both hosts and the users on only one."""
    return sessions.host_pair_user_overlap(session_users(spark, data_dir))


def session_marker_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the session lines on each host that marker matching misses or parses incorrectly."""
    return sessions.session_marker_audit(read_table(spark, data_dir, "host_logs"))


def session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session start with its end time and duration."""
    return session_times.session_durations(read_table(spark, data_dir, "host_logs"))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's peak number of concurrent sessions and when it occurred, for capacity planning."""
    return session_times.peak_concurrent_sessions(
        read_table(spark, data_dir, "host_logs")
    )


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet-wide daily active, new and weekly active user counts for each day."""
    return session_times.daily_active_users(read_table(spark, data_dir, "host_logs"))


def errors_after_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each error logged within five minutes after a login on the same host, joined to that login."""
    return session_times.errors_after_login(read_table(spark, data_dir, "host_logs"))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user counts per host and fleet-wide from one persisted sketch per log file."""
    return update_user_sketches(
        read_table(spark, data_dir, "host_logs"),
        new_scratch_path(spark, "user-sketches"),
    )


def unusual_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's affinity for the hosts they log in to, flagging hosts that similar users rarely access."""
    return login_habits.unusual_logins(
        sessions.sessions_per_user(read_table(spark, data_dir, "host_logs"))
    )


def user_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account switches per host, and whether the source user ever logged in to that host."""
    return switches.user_switches(read_table(spark, data_dir, "host_logs"))


def refused_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed switches by user and target account, with the host count and whether any attempt succeeded."""
    return switches.refused_switches(read_table(spark, data_dir, "host_logs"))


def switch_paths_to_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest path to root for each account that can reach it through observed switches."""
    return switches.switch_paths(read_table(spark, data_dir, "host_logs"))


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the account switch graph, excluding root."""
    return switches.linked_account_groups(read_table(spark, data_dir, "host_logs"))


def host_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find host-to-host transitions, where a user's login is followed within an hour by a login on another host."""
    return network.host_hops(read_table(spark, data_dir, "host_logs"))
