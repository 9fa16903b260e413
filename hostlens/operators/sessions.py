"""Session analytics: session start events, per-user counts and user overlap between hosts."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    concat,
    count,
    count_if,
    lit,
    regexp_extract,
    sort_array,
    when,
)

from hostlens.functions.syslog import (
    DEFAULT_USER,
    LOOSE_SESSION_MARKER,
    SESSION_MARKER,
    is_session_start,
    is_user_session,
    session_user,
)
from hostlens.functions.text import contains_ignore_case, trim_white_space
from hostlens.operators.hosts import fill_missing_hosts
from hostlens.plans.overlap import shared_basket_counts
from hostlens.plans.scratch import materialize


def filter_user_sessions(logs: DataFrame, user: str = DEFAULT_USER) -> DataFrame:
    """Return the session start lines that mention ``user``, as counted by ``user_session_counts``."""
    return logs.filter(is_user_session(col("line"), user))


def filter_session_starts(logs: DataFrame, marker: str = SESSION_MARKER) -> DataFrame:
    """Return the lines that contain the session marker (case-insensitive)."""
    return logs.filter(is_session_start(col("line"), marker))


def filter_session_starts_exact(
    logs: DataFrame, marker: str = SESSION_MARKER
) -> DataFrame:
    """Return the lines that contain the session marker (case-sensitive)."""
    return logs.filter(col("line").contains(marker))


def extract_session_users(
    session_lines: DataFrame, pattern: str | None = None
) -> DataFrame:
    """Add a ``user_name`` column, extracted by position or from the first capture group of ``pattern``."""
    line = col("line")
    user_name = (
        session_user(line) if pattern is None else regexp_extract(line, pattern, 1)
    )
    return session_lines.withColumn("user_name", user_name)


def session_starts(logs: DataFrame, marker: str = SESSION_MARKER) -> DataFrame:
    """Return session starts with their ``user_name`` and an ``exact_case`` flag for case-sensitive marker matches."""
    sessions = extract_session_users(filter_session_starts(logs, marker))
    return sessions.withColumn("exact_case", col("line").contains(marker))


def user_session_counts(
    logs: DataFrame, user: str = DEFAULT_USER, hosts: DataFrame | None = None
) -> DataFrame:
    """Count the sessions of ``user`` per host, reporting 0 for hosts with none."""
    counts = logs.groupBy("host").agg(
        count_if(is_user_session(col("line"), user)).alias("n_sessions")
    )
    return fill_missing_hosts(counts, hosts)


def distinct_users(logs: DataFrame) -> DataFrame:
    """Return the distinct ``host`` and ``user_name`` pairs that have a session start."""
    return union_host_users(session_starts(logs))


def sessions_per_user(logs: DataFrame) -> DataFrame:
    """Count session starts per host and user. Duplicate lines are counted separately."""
    return (
        session_starts(logs)
        .groupBy("host", "user_name")
        .agg(count("*").alias("n_sessions"))
    )


def union_host_users(*sessions: DataFrame) -> DataFrame:
    """Union one or more session DataFrames into distinct ``host`` and ``user_name`` pairs."""
    return reduce(
        DataFrame.union, (df.select("host", "user_name") for df in sessions)
    ).distinct()


def hosts_per_user(host_users: DataFrame) -> DataFrame:
    """Return each user's sorted, distinct ``hosts`` and their count. The array is bounded by the fleet size."""
    return (
        host_users.groupBy("user_name")
        .agg(sort_array(collect_set("host")).alias("hosts"))
        .withColumn("n_hosts", array_size("hosts").cast("long"))
    )


def multi_host_users(host_users: DataFrame) -> DataFrame:
    """Return the users who appear on more than one host."""
    return (
        _min_max_host_per_user(host_users)
        .filter(col("host") != col("last_host"))
        .select("user_name")
    )


def single_host_users(host_users: DataFrame) -> DataFrame:
    """Return the users who appear on exactly one host, along with that host."""
    return (
        _min_max_host_per_user(host_users)
        .filter(col("host") == col("last_host"))
        .select("user_name", "host")
    )


def _min_max_host_per_user(host_users: DataFrame) -> DataFrame:
    """Return each user's min and max host, which identifies multi-host users without a distinct count."""
    return host_users.groupBy("user_name").agg(
        F.min("host").alias("host"), F.max("host").alias("last_host")
    )


def host_pair_user_overlap(host_users: DataFrame) -> DataFrame:
    """Compute shared and exclusive user counts and Jaccard similarity for each host pair with a user in common."""
    pairs = shared_basket_counts(
        materialize(union_host_users(host_users)), ["user_name"], "host"
    )
    n_both = col("n_both")
    return pairs.select(
        col("item_a").alias("host_a"),
        col("item_b").alias("host_b"),
        n_both,
        (col("n_a") - n_both).alias("n_only_a"),
        (col("n_b") - n_both).alias("n_only_b"),
        (n_both / (col("n_a") + col("n_b") - n_both)).alias("jaccard"),
    )


def session_marker_audit(logs: DataFrame) -> DataFrame:
    """Compute per-host data quality metrics for session parsing.

    Candidate session start lines are classified as exact marker matches, matches in a different
    case, or missed by the marker. ``n_misread`` counts the matched lines that don't end in
    ``of user <name>.``, where ``<name>`` is the extracted user name.
    """
    line = col("line")
    user_name = session_user(line)
    is_valid_parse = (user_name != "") & trim_white_space(line).endswith(
        concat(lit("of user "), user_name, lit("."))
    )
    flags = logs.select(
        "host",
        contains_ignore_case(line, LOOSE_SESSION_MARKER).alias("candidate"),
        is_session_start(line).alias("matched"),
        line.contains(SESSION_MARKER).alias("exact"),
        when(is_session_start(line), ~is_valid_parse).alias("misread"),
    )
    return flags.groupBy("host").agg(
        count_if("candidate").alias("n_candidates"),
        count_if("exact").alias("n_exact"),
        count_if(col("matched") & ~col("exact")).alias("n_other_case"),
        count_if(col("candidate") & ~col("matched")).alias("n_missed"),
        count_if("misread").alias("n_misread"),
    )
