"""Per-host time series analysis: hourly activity, error spikes, error bursts and logging gaps.

Lines are pre-aggregated into clock-aligned periods. Window functions then see one row per period,
so their partition size depends on the time range rather than on a host's log volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from hostlens.functions.clock import (
    DEFAULT_YEAR,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    epoch_to_timestamp,
    has_valid_timestamp,
    parse_epoch_seconds,
    floor_to_period,
)
from hostlens.functions.syslog import is_error, is_session_start
from hostlens.operators.errors import filter_errors


def filter_timestamped_lines(logs: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return the lines that begin with a valid timestamp, adding it as epoch seconds in ``second``."""
    line = col("line")
    # Coalesce makes the column non-nullable, so the optimizer doesn't parse it again for a null check.
    return logs.filter(has_valid_timestamp(line, year)).withColumn(
        "second", coalesce(parse_epoch_seconds(line, year), lit(0))
    )


def hourly_host_activity(logs: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Count lines, session starts and errors for every hour from each host's first line to its last."""
    line, hour = col("line"), col("hour")
    count_aggs = {
        "n_lines": F.count("*"),
        "n_sessions": count_if(is_session_start(line)),
        "n_errors": count_if(is_error(line)),
    }
    active_hours = (
        filter_timestamped_lines(logs, year)
        .groupBy("host", floor_to_period(col("second"), SECONDS_PER_HOUR).alias("hour"))
        .agg(*(count.alias(name) for name, count in count_aggs.items()))
    )
    # Fill gaps by exploding each active hour into itself and the empty hours that follow it.
    fill_until = coalesce(
        lead(hour).over(Window.partitionBy("host").orderBy(hour)) - SECONDS_PER_HOUR,
        hour,
    )
    return (
        active_hours.withColumn("last_covered", fill_until)
        .withColumn(
            "covered", explode(sequence(hour, "last_covered", lit(SECONDS_PER_HOUR)))
        )
        .select(
            "host",
            epoch_to_timestamp(col("covered")).alias("hour_start"),
            *(
                when(col("covered") == hour, col(name)).otherwise(0).alias(name)
                for name in count_aggs
            ),
        )
    )


def error_spikes(
    logs: DataFrame,
    min_errors: int = 5,
    factor: float = 5,
    lookback_hours: int = 24,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Find hours with at least ``min_errors`` errors and more than ``factor`` times the host's trailing hourly mean."""
    hourly_errors = (
        filter_timestamped_lines(filter_errors(logs), year)
        .groupBy("host", floor_to_period(col("second"), SECONDS_PER_HOUR).alias("hour"))
        .agg(F.count("*").alias("n_errors"))
    )
    lookback_window = (
        Window.partitionBy("host")
        .orderBy("hour")
        .rangeBetween(-lookback_hours * SECONDS_PER_HOUR, -SECONDS_PER_HOUR)
    )
    n_errors = col("n_errors")
    return (
        hourly_errors.withColumn(
            "n_before", coalesce(F.sum(n_errors).over(lookback_window), lit(0))
        )
        .filter(
            (n_errors >= min_errors)
            & (n_errors * lookback_hours > col("n_before") * factor)
        )
        .select(
            "host",
            epoch_to_timestamp(col("hour")).alias("hour_start"),
            n_errors,
            "n_before",
        )
    )


def error_windows(
    logs: DataFrame,
    min_errors: int = 5,
    window_minutes: int = 10,
    slide_minutes: int = 5,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Find the sliding windows in which a host logs at least ``min_errors`` errors. Supports streaming input."""
    errors = filter_timestamped_lines(filter_errors(logs), year).select(
        "host", epoch_to_timestamp(col("second")).alias("logged_at")
    )
    window = F.window(
        "logged_at",
        f"{window_minutes * SECONDS_PER_MINUTE} seconds",
        f"{slide_minutes * SECONDS_PER_MINUTE} seconds",
    )
    return (
        errors.groupBy("host", window)
        .agg(F.count("*").alias("n_errors"))
        .filter(col("n_errors") >= min_errors)
        .select("host", col("window.start").alias("window_start"), "n_errors")
    )


def error_bursts(
    logs: DataFrame, max_gap: int = 120, min_errors: int = 3, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Sessionize each host's errors into bursts of at least ``min_errors``, with gaps of at most ``max_gap`` seconds."""
    periods = _aggregate_active_periods(
        filter_timestamped_lines(filter_errors(logs), year), max_gap
    )
    is_new_burst = col("first") - col("previous") > max_gap
    return (
        periods.withColumn(
            "burst",
            count_if(is_new_burst).over(Window.partitionBy("host").orderBy("first")),
        )
        .groupBy("host", "burst")
        .agg(
            epoch_to_timestamp(F.min("first")).alias("started_at"),
            epoch_to_timestamp(F.max("last")).alias("ended_at"),
            F.sum("n_lines").alias("n_errors"),
        )
        .filter(col("n_errors") >= min_errors)
        .drop("burst")
    )


def log_silences(
    logs: DataFrame, max_gap: int = SECONDS_PER_HOUR, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Find gaps of over ``max_gap`` seconds between a host's consecutive lines, which indicate outages or lost files."""
    return (
        _aggregate_active_periods(filter_timestamped_lines(logs, year), max_gap)
        .select(
            "host",
            epoch_to_timestamp(col("previous")).alias("silent_from"),
            epoch_to_timestamp(col("first")).alias("silent_until"),
            (col("first") - col("previous")).alias("gap_seconds"),
        )
        .filter(col("gap_seconds") > max_gap)
    )


def _aggregate_active_periods(lines: DataFrame, max_gap: int) -> DataFrame:
    """Aggregate lines into periods too short to contain a gap of more than ``max_gap`` seconds.

    Each row has the period's ``first`` and ``last`` event time in epoch seconds, and ``previous``,
    the last event time of the host's preceding active period.
    """
    return (
        lines.groupBy(
            "host", floor_to_period(col("second"), max_gap + 1).alias("period")
        )
        .agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            F.count("*").alias("n_lines"),
        )
        .withColumn(
            "previous", lag("last").over(Window.partitionBy("host").orderBy("first"))
        )
    )
