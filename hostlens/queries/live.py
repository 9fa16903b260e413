"""Streaming reports. Each reads a table as a stream, processes all available data and returns the stored output."""

from pyspark.sql import DataFrame, SparkSession

from hostlens.functions.syslog import DEFAULT_USER
from hostlens.operators.pseudonyms import user_mapping
from hostlens.plans.scratch import new_scratch_path
from hostlens.sources.models import FactorModel
from hostlens.sources.tables import read_table, stream_table
from hostlens.streaming.counters import ErrorAlerts, HostCounters, TopErrors
from hostlens.streaming.lines import AnonymizedLines, UniqueLines
from hostlens.streaming.model_error import DailyModelError
from hostlens.streaming.sessions import OpenSessions, SecondHostAlerts

_FILES_PER_BATCH = 1_000


def _stream_in_batches(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_table(spark, data_dir, name, _FILES_PER_BATCH)


def _stream_as_single_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the backlog as one micro-batch so the job can order it, since files may not be in ``line_id`` order."""
    return stream_table(spark, data_dir, "host_logs")


def stream_host_counters(
    spark: SparkSession, data_dir: str, user: str = DEFAULT_USER
) -> DataFrame:
    """Count lines, sessions and errors per host, with a separate session count for ``user``."""
    job = HostCounters(spark, new_scratch_path(spark, "host-counters"), user)
    counters = job.catch_up(_stream_in_batches(spark, data_dir, "host_logs"))
    return counters.withColumnRenamed("n_user_sessions", f"n_{user}_sessions")


def stream_top_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent error messages per host."""
    return TopErrors(spark, new_scratch_path(spark, "top-errors")).catch_up(
        _stream_in_batches(spark, data_dir, "host_logs")
    )


def stream_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each ten-minute sliding window with at least five errors on a host, including late data."""
    return ErrorAlerts(spark, new_scratch_path(spark, "alerts")).catch_up(
        _stream_in_batches(spark, data_dir, "host_logs")
    )


def stream_multi_host_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per user, for their first login on a second host."""
    return SecondHostAlerts(spark, new_scratch_path(spark, "alerts")).catch_up(
        _stream_as_single_batch(spark, data_dir)
    )


def stream_open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions that have started but not yet ended."""
    return OpenSessions(spark, new_scratch_path(spark, "sessions")).catch_up(
        _stream_in_batches(spark, data_dir, "host_logs")
    )


def stream_dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the logs by dropping resent lines."""
    return UniqueLines(spark, new_scratch_path(spark, "lines")).catch_up(
        _stream_as_single_batch(spark, data_dir)
    )


def stream_anonymize_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each host's known user names with pseudonyms and append the output, partitioned by host."""
    mapping = user_mapping(read_table(spark, data_dir, "host_logs"))
    job = AnonymizedLines(spark, new_scratch_path(spark, "anonymized"), mapping)
    return job.catch_up(_stream_in_batches(spark, data_dir, "host_logs"))


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's daily MSE and prediction coverage."""
    job = DailyModelError(
        spark, new_scratch_path(spark, "model-error"), FactorModel.load(spark, data_dir)
    )
    return job.catch_up(_stream_in_batches(spark, data_dir, "ratings"))
