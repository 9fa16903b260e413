"""Streaming jobs that track open sessions and alert when a user logs in to a second host."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lag, lit, struct, when

from hostlens.functions.clock import DEFAULT_YEAR, epoch_to_timestamp
from hostlens.functions.syslog import session_user
from hostlens.operators.session_times import SESSION_KEY, session_events
from hostlens.operators.sessions import session_starts
from hostlens.plans.ranking import top_k
from hostlens.sources.stored import CompactedTable, UpsertTable
from hostlens.streaming.job import StreamJob


class OpenSessions(StreamJob):
    """Track sessions that have started but not yet ended.

    The state holds the latest event per session key by event time, so an end event that arrives
    before its start still closes the session. End events delete the session from the output table,
    so read cost scales with the number of open sessions rather than with the full history.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, year: int = DEFAULT_YEAR):
        super().__init__(spark, folder)
        self._year = year
        schema = "host string, session_no string, is_end boolean, user_name string, second bigint"
        self._open = UpsertTable(
            spark, self.table_path, schema, keys=SESSION_KEY, deleted="is_end"
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        is_start = col("is_start")
        user = when(is_start, session_user(col("line")))
        event = struct(
            "second", (~is_start).alias("is_end"), "line_id", user.alias("user_name")
        )
        latest_df = (
            session_events(source_df, self._year)
            .groupBy(*SESSION_KEY)
            .agg(F.max(event).alias("event"))
        )
        return latest_df.select(*SESSION_KEY, "event.*")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._open.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._open.read().select(
            *SESSION_KEY,
            "user_name",
            epoch_to_timestamp(col("second")).alias("started_at")
        )


class SecondHostAlerts(StreamJob):
    """Emit one alert per user on their first session on a second host. Lines must arrive in ``line_id`` order.

    The table records each user's first two hosts. The first row is the user's permanent state and
    the second is the alert, so state and alerts are committed by the same write. The table is compacted as
    it grows, so a micro-batch reads at most two rows per user from a few directories, regardless of stream age.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "user_name string, previous_host string, host string, line_id bigint"
        self._sightings = CompactedTable(spark, self.table_path, schema)

    def transform(self, source_df: DataFrame) -> DataFrame:
        return session_starts(source_df).select("user_name", "host", "line_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_hosts_df = batch_df.groupBy("user_name", "host").agg(
            F.min("line_id").alias("line_id"), lit(True).alias("is_new")
        )
        known_hosts_df = self._sightings.read(before=batch_id).join(
            batch_hosts_df, "user_name", "left_semi"
        )
        user_hosts_df = (
            batch_hosts_df.unionByName(
                known_hosts_df.drop("previous_host").withColumn("is_new", lit(False))
            )
            .groupBy("user_name", "host")
            .agg(bool_and("is_new").alias("is_new"), F.min("line_id").alias("line_id"))
        )
        order_cols = ["is_new", "line_id"]
        first_two_hosts_df = top_k(
            user_hosts_df, ["user_name"], order_cols, 2, "place"
        ).withColumn(
            "previous_host",
            lag("host").over(Window.partitionBy("user_name").orderBy(*order_cols)),
        )
        self._sightings.append(batch_id, first_two_hosts_df.filter("is_new"))

    def result(self) -> DataFrame:
        alerts_df = self._sightings.read().filter(col("previous_host").isNotNull())
        return alerts_df.withColumnsRenamed(
            {"previous_host": "first_host", "host": "second_host"}
        )
