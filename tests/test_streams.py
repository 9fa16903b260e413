"""Tests that streaming jobs match their batch results regardless of micro-batch boundaries and restarts."""

import os
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from hostlens.operators.pseudonyms import user_mapping
from hostlens.queries import errors_sql, live_sql, privacy_sql
from hostlens.session import BROADCAST_BYTES, TASK_BYTES, overridden
from hostlens.sources.models import FactorModel
from hostlens.sources.stored import AppendTable
from hostlens.sources.tables import read_table, stream_table
from hostlens.streaming.counters import ErrorAlerts, HostCounters, TopErrors
from hostlens.streaming.lines import AnonymizedLines, UniqueLines
from hostlens.streaming.model_error import DailyModelError
from hostlens.streaming.sessions import OpenSessions, SecondHostAlerts
from tests.awkward_data import generate_edge_case_tables, write_table
from tests.support import assert_matches_sql, rows, stopping_at
from tests.two_hosts import make_login_line

SQL_BY_JOB = {
    HostCounters: live_sql.HOST_COUNTERS,
    TopErrors: errors_sql.TOP_ERRORS,
    ErrorAlerts: live_sql.ERROR_WINDOWS,
    OpenSessions: live_sql.OPEN_SESSIONS,
    SecondHostAlerts: live_sql.SECOND_HOST_ALERTS,
    UniqueLines: live_sql.UNIQUE_LINES,
    AnonymizedLines: privacy_sql.WHOLE_WORD_ANONYMIZED,
    DailyModelError: live_sql.DAILY_MODEL_ERROR,
}


def write_input_file(data_dir, table, file_index, table_rows):
    """Add a Parquet file to a table and set its modification time, which determines the streaming read order."""
    path = data_dir / f"{table}.parquet" / f"part-{file_index}.parquet"
    path.parent.mkdir(exist_ok=True)
    write_table(path, table, table_rows)
    os.utime(path, (1_700_000_000 + file_index, 1_700_000_000 + file_index))


@pytest.mark.parametrize("job_class", SQL_BY_JOB)
def test_micro_batch_replay_is_idempotent(spark, awkward_dir, tmp_path, job_class):
    table, job_args = "host_logs", []
    if job_class is DailyModelError:
        table, job_args = "ratings", [FactorModel.load(spark, awkward_dir)]
    if job_class is AnonymizedLines:
        job_args = [user_mapping(read_table(spark, awkward_dir, table))]

    def run_job():
        job = job_class(spark, str(tmp_path / "job"), *job_args)
        return job.catch_up(
            stream_table(spark, str(tmp_path), table, files_per_batch=1)
        )

    input_rows = generate_edge_case_tables()[table]
    split_size = len(input_rows) // 3
    write_input_file(tmp_path, table, 0, input_rows[:split_size])
    write_input_file(tmp_path, table, 1, input_rows[split_size:-split_size])
    with stopping_at(job_class, "store", call=2, after=True), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_job()
    write_input_file(tmp_path, table, 2, input_rows[-split_size:])
    result = run_job().withColumnRenamed("n_user_sessions", "n_achille_sessions")
    assert_matches_sql(result, SQL_BY_JOB[job_class], awkward_dir, min_rows=1)


def test_running_stream_retains_counts_for_messages_outside_top_k(spark, tmp_path):
    def make_error_rows(*messages):
        return [
            (0, "h", "messages", None, f"h error {message}") for message in messages
        ]

    job = TopErrors(spark, str(tmp_path / "job"), k=1)
    write_input_file(tmp_path, "host_logs", 0, make_error_rows("a", "a", "a", "b", "b"))
    query = job.start(
        stream_table(spark, str(tmp_path), "host_logs"), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert rows(job.result()) == [("h", " error a", 3, 1)]
        write_table(tmp_path / "next", "host_logs", make_error_rows("b", "b"))
        os.link(tmp_path / "next", tmp_path / "host_logs.parquet" / "part-1.parquet")
        query.processAllAvailable()
        assert rows(job.result()) == [("h", " error b", 4, 1)]
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("job_class", "expected"), [(UniqueLines, [*range(8), 9]), (SecondHostAlerts, [9])]
)
def test_long_running_stream_retains_first_batch_state_and_reads_few_directories(
    spark, tmp_path, job_class, expected
):
    logins = [*(("web", f"u{i}") for i in range(8)), ("web", "u0"), ("db", "u0")]
    for i, (host, user) in enumerate(logins):
        write_input_file(
            tmp_path,
            "host_logs",
            i,
            [(i, host, "messages", None, make_login_line(user))],
        )
    job = job_class(spark, str(tmp_path / "job"))
    with mock.patch.object(
        AppendTable, "_read", autospec=True, side_effect=AppendTable._read
    ) as read_spy:
        job.start(
            stream_table(spark, str(tmp_path), "host_logs", files_per_batch=1)
        ).awaitTermination()
    assert max(len(call.args[1]) for call in read_spy.call_args_list) == 4
    assert rows(job.result(), "line_id") == [(line_id,) for line_id in expected]


def test_user_first_seen_in_later_batch_is_anonymized(spark, tmp_path):
    for i, lines in enumerate(
        [
            [make_login_line("zed")],
            ["mail for amy", make_login_line("amy")],
            ["amy and zed"],
        ]
    ):
        write_input_file(
            tmp_path,
            "host_logs",
            i,
            [(i, "web", "messages", None, line) for line in lines],
        )
    job = AnonymizedLines(spark, str(tmp_path / "job"))
    anonymized_df = job.catch_up(
        stream_table(spark, str(tmp_path), "host_logs", files_per_batch=1)
    )
    expected = [
        (0, make_login_line("user-0")),
        (1, make_login_line("user-1")),
        (1, "mail for user-1"),
        (2, "user-1 and user-0"),
    ]
    assert rows(anonymized_df, "line_id", "line") == expected


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["broadcast", "chunks"])
def test_large_micro_batch_is_written_in_task_sized_range_partitions(
    spark, tmp_path, broadcast_bytes
):
    logs = spark.range(20_000).selectExpr(
        "id AS line_id", "'web' AS host", "rpad('amy', 1000) AS line"
    )
    logs.write.parquet(f"{tmp_path}/host_logs.parquet")
    mapping = spark.sql(
        "SELECT 'web' AS host, 'amy' AS user_name, 'user-0' AS pseudonym"
    )
    with overridden(spark, {BROADCAST_BYTES: broadcast_bytes, TASK_BYTES: 1 << 20}):
        job = AnonymizedLines(spark, str(tmp_path / "job"), mapping)
        anonymized_df = job.catch_up(stream_table(spark, str(tmp_path), "host_logs"))
    assert rows(
        anonymized_df.selectExpr("trim(line) AS line").groupBy("line").count()
    ) == [("user-0", 20_000)]
    ids_by_file = (
        anonymized_df.selectExpr("input_file_name() AS file", "line_id")
        .toPandas()
        .groupby("file")
        .line_id
    )
    assert ids_by_file.size().max() < 2_000
    assert (ids_by_file.max() - ids_by_file.min() + 1 == ids_by_file.size()).all()
