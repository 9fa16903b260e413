"""Fleet-wide error pattern analysis. A pattern is an error message with its numbers masked."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, struct

from hostlens.functions.clock import (
    DEFAULT_YEAR,
    SECONDS_PER_MINUTE,
    epoch_to_timestamp,
    floor_to_period,
    to_epoch_seconds,
)
from hostlens.functions.syslog import mask_numbers
from hostlens.operators.errors import error_messages
from hostlens.operators.timeline import filter_timestamped_lines
from hostlens.plans.overlap import shared_basket_counts
from hostlens.plans.scratch import materialize


def extract_error_patterns(logs_df: DataFrame) -> DataFrame:
    """Return the error lines that contain their host name, with a ``pattern`` column added."""
    lines_with_host_df = logs_df.filter(col("line").contains(col("host")))
    return error_messages(lines_with_host_df).withColumn(
        "pattern", mask_numbers(col("message"))
    )


def summarize_fleet_error_patterns(logs_df: DataFrame) -> DataFrame:
    """Return each pattern's total count, number of affected hosts and the host that logs it most often."""
    per_host_df = (
        extract_error_patterns(logs_df)
        .groupBy("pattern", "host")
        .agg(count("*").alias("n"))
    )
    top_host = F.min(struct((-col("n")).alias("rarity"), "host"))
    return per_host_df.groupBy("pattern").agg(
        F.sum("n").alias("n"),
        count("*").alias("n_hosts"),
        top_host["host"].alias("top_host"),
        F.max("n").alias("top_host_n"),
    )


def find_new_error_patterns(logs_df: DataFrame, since: datetime) -> DataFrame:
    """Find the patterns a host first logged at or after ``since``, flagging those that are ``new_to_fleet``.

    Lines are assumed to be from the same year as ``since``.
    """
    is_new = col("first") >= to_epoch_seconds(since)
    per_host_df = (
        filter_timestamped_lines(extract_error_patterns(logs_df), since.year)
        .groupBy("host", "pattern")
        .agg(F.min("second").alias("first"), count("*").alias("n"))
    )
    # Each pattern has one row per host here, so window partition size is bounded by the number of hosts.
    return (
        per_host_df.withColumn(
            "new_to_fleet", bool_and(is_new).over(Window.partitionBy("pattern"))
        )
        .filter(is_new)
        .select(
            "host",
            "pattern",
            epoch_to_timestamp(col("first")).alias("first_at"),
            "n",
            "new_to_fleet",
        )
    )


def co_occurring_errors(
    logs_df: DataFrame,
    window_minutes: int = 5,
    min_together: int = 2,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Find pattern pairs that co-occur on a host in at least ``min_together`` clock-aligned tumbling windows.

    Such pairs may share a root cause. ``lift`` is the ratio of observed co-occurrences to the number
    expected if the patterns were independent.
    """
    window_key = ["host", "window"]
    occurrences_df = materialize(
        filter_timestamped_lines(extract_error_patterns(logs_df), year)
        .select(
            "host",
            floor_to_period(col("second"), window_minutes * SECONDS_PER_MINUTE).alias(
                "window"
            ),
            "pattern",
        )
        .distinct()
    )
    n_windows = occurrences_df.select(*window_key).distinct().count()
    return shared_basket_counts(
        occurrences_df, window_key, "pattern", min_together
    ).select(
        col("item_a").alias("pattern_a"),
        col("item_b").alias("pattern_b"),
        col("n_both").alias("n_together"),
        (
            col("n_both") * float(n_windows) / (col("n_a").cast("double") * col("n_b"))
        ).alias("lift"),
    )
