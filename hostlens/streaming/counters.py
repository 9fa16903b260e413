"""Streaming aggregations of line and error counts.

No watermark is set, so late data is always counted. The trade-off is unbounded state: one counter
is retained for every key seen.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlens.functions.clock import DEFAULT_YEAR
from hostlens.functions.syslog import DEFAULT_USER
from hostlens.operators.errors import DEFAULT_TOP_K, message_counts, rank_messages
from hostlens.operators.hosts import host_counters
from hostlens.operators.timeline import error_windows
from hostlens.sources.stored import SnapshotTable, UpsertTable
from hostlens.streaming.job import StreamJob


class HostCounters(StreamJob):
    """Maintains running counts of lines, session starts, sessions of ``user`` and errors per host."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, user: str = DEFAULT_USER):
        super().__init__(spark, folder)
        self._user = user
        schema = "host string, n_lines bigint, n_sessions bigint, n_user_sessions bigint, n_errors bigint"
        self._counters = UpsertTable(spark, self.table_path, schema, keys=["host"])

    def transform(self, source: DataFrame) -> DataFrame:
        return host_counters(source, self._user)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counters.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._counters.read()


class TopErrors(StreamJob):
    """Maintains the ``k`` most frequent error messages per host."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, k: int = DEFAULT_TOP_K):
        super().__init__(spark, folder)
        self._k = k
        schema = "host string, message string, n bigint, error_rank bigint"
        self._ranking = SnapshotTable(spark, self.table_path, schema)

    def transform(self, source: DataFrame) -> DataFrame:
        return message_counts(source)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Counts never decrease, so the new top k must come from the previous top k or this batch's updates.
        candidates = batch_df.unionByName(
            self._ranking.read(before=batch_id).drop("error_rank")
        )
        counts = candidates.groupBy("host", "message").agg(F.max("n").alias("n"))
        self._ranking.replace(batch_id, rank_messages(counts, self._k))

    def result(self) -> DataFrame:
        return self._ranking.read()


class ErrorAlerts(StreamJob):
    """Tracks 10-minute windows, sliding every 5 minutes, in which a host logs at least ``min_errors`` errors."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_errors: int = 5,
        year: int = DEFAULT_YEAR,
    ):
        super().__init__(spark, folder)
        self._min_errors, self._year = min_errors, year
        schema = "host string, window_start timestamp_ntz, n_errors bigint"
        self._alerts = UpsertTable(
            spark, self.table_path, schema, keys=["host", "window_start"]
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return error_windows(source, self._min_errors, year=self._year)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._alerts.read()
