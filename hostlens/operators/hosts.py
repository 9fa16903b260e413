"""Host labels and per-host log volume metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from hostlens.functions.clock import DEFAULT_YEAR, has_valid_timestamp
from hostlens.functions.syslog import (
    DEFAULT_USER,
    is_error,
    is_session_start,
    is_user_session,
)
from hostlens.functions.text import path_label
from hostlens.plans.joins import join_aggregated


def label_hosts(sources: DataFrame, path_column: str = "log_path") -> DataFrame:
    """Add each path's ``host`` label and a ``status``: ``ok``, ``no_label`` or ``duplicate``."""
    labelled = sources.withColumn("host", path_label(col(path_column)))
    label_counts = labelled.groupBy("host").agg(count("*").alias("_uses"))
    status = (
        when(col("host").isNull(), "no_label")
        .when(col("_uses") > 1, "duplicate")
        .otherwise("ok")
    )
    return join_aggregated(labelled, label_counts, ["host"], "left").select(
        *labelled.columns, status.alias("status")
    )


def fill_missing_hosts(counts: DataFrame, hosts: DataFrame | None) -> DataFrame:
    """Add a zero-filled row to the per-host ``counts`` for each missing ``host`` listed in ``hosts``."""
    if hosts is None:
        return counts
    expected_hosts = hosts.select("host").filter(col("host").isNotNull()).distinct()
    return counts.join(expected_hosts, "host", "full").fillna(0)


def line_counts(logs: DataFrame, hosts: DataFrame | None = None) -> DataFrame:
    """Count lines per host, including blanks and duplicates. Any ``hosts`` with no lines get a count of 0."""
    return fill_missing_hosts(
        logs.groupBy("host").agg(count("*").alias("n_lines")), hosts
    )


def host_counters(logs: DataFrame, user: str = DEFAULT_USER) -> DataFrame:
    """Count lines, session starts, sessions of ``user`` and errors per host. Supports streaming DataFrames."""
    line = col("line")
    return logs.groupBy("host").agg(
        count("*").alias("n_lines"),
        count_if(is_session_start(line)).alias("n_sessions"),
        count_if(is_user_session(line, user)).alias("n_user_sessions"),
        count_if(is_error(line)).alias("n_errors"),
    )


def duplicate_line_stats(logs: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Count duplicate timestamped lines per host, and how much they inflate its session and error counts."""
    line = col("line")
    n_duplicates = col("copies") - 1
    distinct_lines = (
        logs.filter(has_valid_timestamp(line, year))
        .groupBy("host", line)
        .agg(count("*").alias("copies"))
    )

    def count_duplicates(condition: Column) -> Column:
        return F.sum(when((n_duplicates > 0) & condition, n_duplicates).otherwise(0))

    return distinct_lines.groupBy("host").agg(
        F.sum("copies").alias("n_lines"),
        F.sum(n_duplicates).alias("n_resent"),
        count_duplicates(is_session_start(line)).alias("n_resent_sessions"),
        count_duplicates(is_error(line)).alias("n_resent_errors"),
    )
