"""Network activity: IP addresses mentioned in logs and user hops between hosts."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    instr,
    lead,
    struct,
    substr,
    when,
)

from hostlens.functions.addresses import extract_ip_addresses
from hostlens.functions.clock import (
    DEFAULT_YEAR,
    SECONDS_PER_HOUR,
    epoch_to_timestamp,
    has_valid_timestamp,
    parse_epoch_seconds,
    floor_to_period,
)
from hostlens.functions.syslog import is_error, session_user
from hostlens.operators.sessions import filter_session_starts
from hostlens.operators.timeline import filter_timestamped_lines
from hostlens.plans.neighbours import filter_by_neighbours

_HEADER_DELIMITER = ": "


def network_address_activity(logs: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Count the lines, hosts and errors that mention each IP address, with its first and last seen times.

    Only the text after a line's first ``": "`` is searched, and a line counts once per address.
    Lines without a valid timestamp count too; the times are null for an address that has only such lines.
    """
    line = col("line")
    message = substr(line, instr(line, _HEADER_DELIMITER) + len(_HEADER_DELIMITER))
    mentions = logs.filter(line.contains(_HEADER_DELIMITER)).select(
        explode(extract_ip_addresses(message)).alias("address"),
        "host",
        is_error(line).alias("is_error"),
        when(has_valid_timestamp(line, year), parse_epoch_seconds(line, year)).alias(
            "second"
        ),
    )
    return mentions.groupBy("address").agg(
        count("*").alias("n_lines"),
        count_distinct("host").alias("n_hosts"),
        count_if("is_error").alias("n_errors"),
        epoch_to_timestamp(F.min("second")).alias("first_at"),
        epoch_to_timestamp(F.max("second")).alias("last_at"),
    )


def host_hops(
    logs: DataFrame, max_gap: int = SECONDS_PER_HOUR, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count hops and distinct users per host pair. A hop is a user's consecutive logins on two different hosts.

    The logins must be at most ``max_gap`` seconds apart. Logins in the same second are ordered by host.
    Each user's logins are sorted in hourly buckets, so a very active account doesn't skew a single task.
    """
    second, host = col("second"), col("host")
    logins = (
        filter_timestamped_lines(filter_session_starts(logs), year)
        .select(session_user(col("line")).alias("user_name"), second, host)
        .distinct()
        .withColumns(
            {
                "hour": floor_to_period(second, SECONDS_PER_HOUR),
                "moment": struct(second, host),
            }
        )
    )

    def get_next_host(user_window: WindowSpec) -> Column:
        next_login = lead("moment").over(user_window)
        return when(
            (next_login["host"] != host) & (next_login["second"] - second <= max_gap),
            next_login["host"],
        )

    return (
        filter_by_neighbours(
            logins, ["user_name"], "hour", "moment", 1, get_next_host, "to_host"
        )
        .groupBy(host.alias("from_host"), "to_host")
        .agg(count("*").alias("n_hops"), count_distinct("user_name").alias("n_users"))
    )
