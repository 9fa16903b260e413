"""Stored tables that are updated incrementally as new logs arrive."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from hostlens.operators.pseudonyms import first_seen_users, assign_new_pseudonyms
from hostlens.operators.sessions import session_starts
from hostlens.plans.scratch import materialize
from hostlens.sources.log_files import LogPaths, list_log_files, scan_listed_files
from hostlens.sources.stored import AppendTable, CompactedTable, SnapshotTable
from hostlens.sources.text_files import validate_unique_file_keys


class IncrementalSessionCounts:
    """Session counts per user and host, with each log file counted exactly once.

    Files are keyed by host and name, so a file isn't recounted after it has been moved or
    compressed. Only pass files that are complete. A run with two files that share a host
    and name is rejected.
    """

    def __init__(self, spark: SparkSession, store: str):
        self._spark = spark
        self._files = AppendTable(
            spark, f"{store}/files", "host string, file_name string, file_uri string"
        )
        self._counts = SnapshotTable(
            spark,
            f"{store}/counts",
            "host string, user_name string, n_sessions bigint, n_files bigint",
        )

    def add_files(self, paths: LogPaths) -> None:
        """Count sessions in the unprocessed files under ``paths``; processed files aren't opened.

        The batch is committed when its counts are written. Until then its file list is ignored,
        and the next run overwrites it.
        """
        batch_id = self._counts.next_batch()
        file_key = ["host", "file_name"]
        input_files = materialize(list_log_files(self._spark, paths).distinct())
        validate_unique_file_keys(input_files, file_key)
        new_files = self._files.append(
            batch_id,
            input_files.join(self._files.read(before=batch_id), file_key, "left_anti"),
        )
        if new_files.isEmpty():
            return
        new_counts = (
            session_starts(scan_listed_files(new_files))
            .groupBy(*file_key, "user_name")
            .agg(count("*").alias("n_sessions"), lit(1).alias("n_files"))
            .drop("file_name")
        )
        merged = (
            new_counts.unionByName(self._counts.read(before=batch_id))
            .groupBy("host", "user_name")
            .agg(
                F.sum("n_sessions").alias("n_sessions"),
                F.sum("n_files").alias("n_files"),
            )
        )
        self._counts.replace(batch_id, merged)

    def counted_files(self) -> DataFrame:
        """Return the files included in the committed counts."""
        return self._files.read(before=self._counts.next_batch())

    def read(self) -> DataFrame:
        """Return ``n_sessions`` per host and user, with the number of files those sessions came from."""
        return self._counts.read()


class PseudonymStore:
    """Stable per-host pseudonyms: new users are numbered after those already stored."""

    def __init__(self, spark: SparkSession, store: str):
        schema = "host string, user_name string, added_on date, user_index bigint, pseudonym string"
        self._entries = CompactedTable(spark, store, schema)

    def extend(self, logs: DataFrame) -> None:
        """Add new users, ordered by the date they were first received. This is idempotent."""
        self._add(first_seen_users(logs))

    def backfill(self, logs: DataFrame, runs: int = 3) -> None:
        """Backfill a long history in up to ``runs`` batches of whole days, committing each as it completes.

        Lines without ``received_at`` are treated as one final day. The result doesn't depend on ``runs``.
        """
        first_seen = materialize(first_seen_users(logs))
        day = coalesce("added_on", lit(date.max))
        days = sorted(row[0] for row in first_seen.select(day).distinct().collect())
        days_per_run = max(1, math.ceil(len(days) / runs))
        for start in range(0, len(days), days_per_run):
            self._add(first_seen.filter(day.isin(days[start : start + days_per_run])))

    def read(self) -> DataFrame:
        """Return the pseudonym mapping in the format that ``anonymize_tokens`` accepts."""
        return self._entries.read()

    def _add(self, first_seen: DataFrame) -> None:
        self._entries.append(
            self._entries.next_batch(),
            assign_new_pseudonyms(first_seen, self._entries.read()),
        )
