"""Tests for batching lines into blocks when logs are anonymized and written, using synthetic logs."""

from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace

from hostlens.jobs.anonymization import write_anonymized_logs
from hostlens.jobs.questions import run_all_questions
from hostlens.operators.anonymize import FIRST_MATCH_RULE, WHOLE_WORD_RULE
from hostlens.plans.joins import estimate_row_bytes
from hostlens.session import BROADCAST_BYTES, overridden
from hostlens.sources.log_files import SCAN_ORDER, scan_logs
from hostlens.sources.tables import create_small_table
from tests.support import rows
from tests.two_hosts import make_login_line, read_saved_lines, write_lines

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 4_000,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
}


@pytest.fixture(
    autouse=True, params=[{}, {BROADCAST_BYTES: 0}], ids=["broadcast", "chunks"]
)
def strategy(spark, request):
    with overridden(spark, request.param):
        yield


@contextmanager
def shuffled_line_bytes(spark):
    """Record the estimated size in bytes of each DataFrame with a `line` column that is repartitioned by ID or range."""
    sizes, df_class = [], type(spark.range(0))

    def record_size(repartition):
        def wrapper(df, *args):
            if "line" in df.columns:
                sizes.append(df.agg(F.sum(estimate_row_bytes(df.schema))).first()[0])
            return repartition(df, *args)

        return wrapper

    methods = {
        name: record_size(getattr(df_class, name))
        for name in ("repartitionById", "repartitionByRange")
    }
    with mock.patch.multiple(df_class, **methods):
        yield sizes


def test_run_all_questions_shuffles_fewer_bytes_than_input_size(spark, tmp_path):
    def make_lines(user):
        return [
            make_login_line(user),
            *(
                f"Mar  1 08:00:00 web cron[{number}]: mail for {user}"
                for number in range(20_000)
            ),
        ]

    with shuffled_line_bytes(spark) as sizes:
        run_all_questions(
            spark, [write_lines(tmp_path / "web", make_lines("amy"))], f"{tmp_path}/out"
        )
    assert read_saved_lines(tmp_path / "out" / "anonymized", "web") == make_lines(
        "user-0"
    )
    assert 0 < sum(sizes) < (tmp_path / "web").stat().st_size / 3


def test_blocks_preserve_raw_bytes_and_isolate_hosts_sharing_a_file(spark, tmp_path):
    # The synthetic input deliberately contains invalid UTF-8.
    content = b"".join(
        b"\n\n%d amy \xff\xc3\n\x00\xc3\xa9\n\n" % number for number in range(600)
    )
    (tmp_path / "messages").write_bytes(content)
    entries = [("a", "amy", "first"), ("b", "amy", "second")]
    mapping = create_small_table(
        spark, entries, "host string, user_name string, pseudonym string"
    )
    with overridden(spark, SMALL_SPLITS_CONF):
        logs = scan_logs(spark, dict.fromkeys("abc", tmp_path / "messages"))
        write_anonymized_logs(
            logs, mapping, FIRST_MATCH_RULE, f"{tmp_path}/out", SCAN_ORDER
        )
    for host, name in {"a": b"first", "b": b"second", "c": b"amy"}.items():
        parts = sorted(tmp_path.glob(f"out/anonymized/host={host}/part-*"))
        assert b"".join(part.read_bytes() for part in parts) == content.replace(
            b"amy", name
        )


def test_write_anonymized_logs_returns_one_row_per_line_with_position(spark, tmp_path):
    write_lines(
        tmp_path / "web" / "messages-1", [f"{number} amy" for number in range(2_000)]
    )
    write_lines(tmp_path / "web" / "messages-2", [""])
    write_lines(tmp_path / "web" / "messages-3", ["", "amy", ""])
    mapping = create_small_table(
        spark, [("amy", "user-0")], "user_name string, pseudonym string"
    )
    with overridden(spark, SMALL_SPLITS_CONF):
        logs = scan_logs(spark, tmp_path / "web")
        anonymized = write_anonymized_logs(
            logs, mapping, WHOLE_WORD_RULE, f"{tmp_path}/out", SCAN_ORDER
        )
        assert rows(anonymized) == rows(
            logs.withColumn("line", regexp_replace("line", "amy", "user-0"))
        )
