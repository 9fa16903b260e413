"""Time-based session metrics: durations, peak concurrency, reboots, active users and errors after login."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from hostlens.functions.clock import (
    SECONDS_PER_DAY,
    DEFAULT_YEAR,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    epoch_to_date,
    epoch_to_timestamp,
    floor_to_period,
)
from hostlens.functions.evaluation import with_pushdown_barrier
from hostlens.functions.syslog import (
    extract_removed_session_id,
    session_user,
    extract_started_session_id,
)
from hostlens.functions.text import contains_ignore_case
from hostlens.operators.errors import filter_errors
from hostlens.operators.sessions import filter_session_starts, session_starts
from hostlens.operators.timeline import filter_timestamped_lines
from hostlens.plans.neighbours import filter_by_neighbours
from hostlens.plans.scratch import materialize

SESSION_KEY = ("host", "session_no")


def session_events(logs: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return the timestamped lines that start or end a numbered session, with ``session_no`` and ``is_start``."""
    line = col("line")
    started_session_no = col("_started")
    # Prefilter with substring checks, which are much cheaper than the regexes and keep every line they can match.
    candidates = logs.filter(
        contains_ignore_case(line, "starting session")
        | line.contains("Removed session")
    )
    session_no = coalesce(started_session_no, extract_removed_session_id(line))
    return (
        filter_timestamped_lines(candidates, year)
        .withColumn("_started", extract_started_session_id(line))
        .select(
            "*",
            with_pushdown_barrier(
                session_no=session_no, is_start=started_session_no.isNotNull()
            ),
        )
        .filter(col("session_no").isNotNull())
        .drop("_started")
    )


def _match_session_events(events: DataFrame) -> DataFrame:
    """Return ``host``, ``line_id``, ``started`` and ``ended`` for each start event directly followed by an end.

    Within a second, starts sort before ends, so only the last start in that second can be matched. Events are
    therefore aggregated to one row per second before sorting.
    """
    second = col("second")
    last_start_id = col("line_id")
    events_by_second = events.groupBy(
        *SESSION_KEY, floor_to_period(second, SECONDS_PER_HOUR).alias("hour"), second
    ).agg(
        F.max(when(col("is_start"), col("line_id"))).alias("line_id"),
        bool_or(~col("is_start")).alias("has_end"),
    )

    def get_end_time(session_window: WindowSpec) -> Column:
        next_end = lead(when(last_start_id.isNull(), second)).over(session_window)
        return when(
            last_start_id.isNotNull(), when(col("has_end"), second).otherwise(next_end)
        )

    closed_sessions = filter_by_neighbours(
        events_by_second, SESSION_KEY, "hour", "second", 1, get_end_time, "ended"
    )
    return closed_sessions.select("host", "line_id", second.alias("started"), "ended")


def session_durations(logs: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return every session start with its end time and duration, both null unless the session's next event is an end.

    Session numbers reset after a reboot, so events are matched in time order. Resent lines are deduplicated.
    """
    events = materialize(
        session_events(logs, year)
        .groupBy(*SESSION_KEY, "second", "is_start", "line")
        .agg(F.min("line_id").alias("line_id"))
        .withColumn("user_name", when(col("is_start"), session_user(col("line"))))
        .drop("line")
    )
    return (
        events.filter("is_start")
        .join(
            _match_session_events(events).select("line_id", "ended"), "line_id", "left"
        )
        .select(
            "line_id",
            *SESSION_KEY,
            "user_name",
            epoch_to_timestamp(col("second")).alias("started_at"),
            epoch_to_timestamp(col("ended")).alias("ended_at"),
            (col("ended") - col("second")).alias("duration_seconds"),
        )
    )


def peak_concurrent_sessions(logs: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return each host's peak number of concurrent sessions and the earliest time it was reached.

    The running count is computed within each day, then offset by the cumulative total of the previous days.
    """
    sessions = _match_session_events(session_events(logs, year)).filter(
        col("ended") > col("started")
    )
    start_delta = struct(col("started").alias("second"), lit(1).alias("change"))
    end_delta = struct(col("ended").alias("second"), lit(-1).alias("change"))
    deltas = (
        sessions.select("host", inline(array(start_delta, end_delta)))
        .groupBy("host", "second")
        .agg(F.sum("change").alias("change"))
        .withColumn("day", floor_to_period(col("second"), SECONDS_PER_DAY))
    )
    peak_aggs = [
        F.max("level").alias("level"),
        min_by("second", struct(-col("level"), "second")).alias("second"),
    ]
    daily_peaks = (
        deltas.withColumn(
            "level",
            F.sum("change").over(Window.partitionBy("host", "day").orderBy("second")),
        )
        .groupBy("host", "day")
        .agg(*peak_aggs, F.sum("change").alias("change"))
    )
    open_at_midnight = F.sum("change").over(
        Window.partitionBy("host").orderBy("day")
    ) - col("change")
    return (
        daily_peaks.withColumn("level", col("level") + open_at_midnight)
        .groupBy("host")
        .agg(*peak_aggs)
        .select(
            "host",
            col("level").alias("peak_sessions"),
            epoch_to_timestamp(col("second")).alias("peak_at"),
        )
    )


def host_reboots(logs: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Detect reboots, where a host's session number drops to half or less between consecutive logins.

    A smaller decrease is treated as a clock adjustment.
    """
    session_no = col("number")
    second = col("second")
    min_session_no = col("lowest")
    logins_by_second = (
        session_events(filter_session_starts(logs), year)
        .withColumn("number", col("session_no").try_cast("long"))
        .filter(col("is_start") & session_no.isNotNull())
        .groupBy(
            "host", floor_to_period(second, SECONDS_PER_HOUR).alias("hour"), second
        )
        .agg(F.min(session_no).alias("lowest"), F.max(session_no).alias("highest"))
    )

    def get_login_before_reboot(host_window: WindowSpec) -> Column:
        previous = lag(struct(second, "highest")).over(host_window)
        return when(
            (previous["highest"] > 0)
            & (min_session_no <= previous["highest"] - min_session_no),
            previous,
        )

    return filter_by_neighbours(
        logins_by_second,
        ["host"],
        "hour",
        "second",
        1,
        get_login_before_reboot,
        "previous",
    ).select(
        "host",
        epoch_to_timestamp(col("previous.second")).alias("last_login_at"),
        epoch_to_timestamp(second).alias("next_login_at"),
        col("previous.highest").alias("last_session_no"),
        min_session_no.alias("next_session_no"),
    )


def daily_active_users(logs: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Count fleet-wide sessions and active, new and rolling seven-day active users for each day with a session."""
    day = col("day")
    week_seconds = 7 * SECONDS_PER_DAY
    user_days = (
        filter_timestamped_lines(session_starts(logs), year)
        .groupBy(
            "user_name", floor_to_period(col("second"), SECONDS_PER_DAY).alias("day")
        )
        .agg(count("*").alias("n_sessions"))
    )
    # Expand each active day to seven days, stopping before the user's next active day to avoid double counting.
    user_window = Window.partitionBy("user_name").orderBy(day)
    expanded_days = user_days.withColumns(
        {
            "is_first": lag(day).over(user_window).isNull(),
            "until": least(lead(day).over(user_window), day + week_seconds),
        }
    ).withColumn(
        "covered",
        explode(sequence(day, col("until") - SECONDS_PER_DAY, lit(SECONDS_PER_DAY))),
    )
    is_active = col("covered") == day
    return (
        expanded_days.groupBy(epoch_to_date(col("covered")).alias("log_date"))
        .agg(
            F.sum(when(is_active, col("n_sessions"))).alias("n_sessions"),
            count_if(is_active).alias("n_users"),
            count_if(is_active & col("is_first")).alias("n_new_users"),
            count("*").alias("n_users_7d"),
        )
        .filter(col("n_users") > 0)
    )


def errors_after_login(
    logs: DataFrame, max_gap: int = 300, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Join each error to the latest login on its host, if that login was at most ``max_gap`` seconds earlier.

    This as-of join is implemented as an equi-join on host and minute. Each login gets the interval during
    which it is the latest, so errors never need sorting by time, however many share a timestamp.
    """
    second = col("second")
    logins = (
        filter_timestamped_lines(session_starts(logs), year)
        .groupBy("host", second.alias("login"))
        .agg(
            F.max("line_id").alias("session_line_id"),
            max_by("user_name", "line_id").alias("user_name"),
        )
    )
    login_time, hour = col("login"), col("hour")
    next_login_time = lead(login_time).over(
        Window.partitionBy("host", hour).orderBy(login_time)
    )
    login_intervals = (
        logins.withColumn(
            "hour",
            explode(
                sequence(
                    floor_to_period(login_time, SECONDS_PER_HOUR),
                    login_time + max_gap,
                    lit(SECONDS_PER_HOUR),
                )
            ),
        )
        .withColumn(
            "until",
            least(
                next_login_time - 1, login_time + max_gap, hour + SECONDS_PER_HOUR - 1
            ),
        )
        .filter(col("until") >= hour)
        .withColumn(
            "minute",
            explode(
                sequence(
                    floor_to_period(greatest(login_time, hour), SECONDS_PER_MINUTE),
                    "until",
                    lit(SECONDS_PER_MINUTE),
                )
            ),
        )
    )
    errors = filter_timestamped_lines(filter_errors(logs), year).select(
        "line_id",
        "host",
        second,
        floor_to_period(second, SECONDS_PER_MINUTE).alias("minute"),
    )
    return (
        errors.join(login_intervals, ["host", "minute"])
        .filter(second.between(login_time, col("until")))
        .select(
            "line_id",
            "host",
            "session_line_id",
            "user_name",
            (second - login_time).alias("seconds_after"),
        )
    )
