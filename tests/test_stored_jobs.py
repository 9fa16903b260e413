"""Tests for jobs that persist tables across runs, including recovery from interrupted runs."""

import gzip
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from hostlens.jobs.incremental import IncrementalSessionCounts, PseudonymStore
from hostlens.jobs.log_tables import write_parsed_logs, update_user_sketches
from hostlens.jobs.rating_store import RatingStore
from hostlens.queries import privacy_sql
from hostlens.sources.rating_files import scan_rating_files
from hostlens.sources.stored import (
    AppendTable,
    CompactedTable,
    SnapshotTable,
    UpsertTable,
)
from hostlens.sources.tables import SCHEMAS, read_table, create_small_table
from tests.support import Stopped, assert_matches_sql, make_logs, rows, stopping_at
from tests.two_hosts import LINES_BY_HOST, make_login_line, write_lines


def test_append_table_ignores_uncommitted_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.append(0, spark.range(2))
    uncommitted_writer = spark.range(7, 9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    uncommitted_writer.parquet(f"{tmp_path}/batch=1")
    assert (table.next_batch(), rows(table.read())) == (1, [(0,), (1,)])
    table.append(1, spark.range(2, 3))
    assert rows(table.read()) == [(0,), (1,), (2,)]
    assert rows(table.read(before=0)) == []


def test_upserts_are_periodically_compacted_into_full_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(UpsertTable, "FULL_EVERY", 3)
    table = UpsertTable(spark, str(tmp_path), "key string, value int", keys=["key"])
    expected = {}
    for batch_id, keys in enumerate(["ab", "bc", "", "ad", "c"]):
        table.upsert(
            batch_id,
            create_small_table(
                spark, [(key, batch_id) for key in keys], "key string, value int"
            ),
        )
        expected |= dict.fromkeys(keys, batch_id)
        assert rows(table.read()) == sorted(expected.items())
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch=3",
        "batch=4",
    }


def test_deleted_key_is_dropped_from_next_snapshot_and_can_be_reinserted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(UpsertTable, "FULL_EVERY", 2)
    schema = "key string, gone boolean"
    table = UpsertTable(spark, str(tmp_path), schema, keys=["key"], deleted="gone")
    changes = [("abc", "z", "abc"), ("", "a", "bc"), ("d", "b", "cd"), ("a", "", "acd")]
    for batch_id, (added, removed, expected) in enumerate(changes):
        table.upsert(
            batch_id,
            create_small_table(
                spark, [(key, key in removed) for key in added + removed], schema
            ),
        )
        assert rows(table.read(), "key") == [(key,) for key in expected]
    assert rows(spark.read.parquet(str(tmp_path / "batch=2"))) == [
        ("c", False),
        ("d", False),
    ]


def test_compacted_table_reads_few_directories_and_replay_is_idempotent(
    spark, tmp_path
):
    table = CompactedTable(spark, str(tmp_path), "id bigint", sort_by=["id"])
    for batch_id in [*range(16), *range(15, 21)]:
        table.append(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
    for before, expected_batch_ids in [
        (3, {0, 1, 2}),
        (14, {3, 7, 11, 12, 13}),
        (21, {15, 19, 20}),
    ]:
        assert rows(table.read(before)) == [(i,) for i in range(before)]
        assert {path.split("/")[-2] for path in table.read(before).inputFiles()} == {
            f"batch={n}" for n in expected_batch_ids
        }


def test_duplicate_file_names_are_rejected_unless_parent_directory_is_given(
    spark, tmp_path
):
    counts = IncrementalSessionCounts(spark, str(tmp_path / "store"))
    for month, user in [("jan", "amy"), ("feb", "bob")]:
        write_lines(tmp_path / "web" / month / "messages", [make_login_line(user)])
    with pytest.raises(ValueError, match="folder above both"):
        counts.add_files({"web": [tmp_path / "web" / "jan", tmp_path / "web" / "feb"]})
    counts.add_files(tmp_path / "web")
    assert rows(counts.read()) == [("web", "amy", 1, 1), ("web", "bob", 1, 1)]


def test_log_files_are_counted_exactly_once_across_failures_and_reruns(spark, tmp_path):
    def ingest(*paths):
        IncrementalSessionCounts(spark, str(tmp_path / "store")).add_files(paths)

    counts = IncrementalSessionCounts(spark, str(tmp_path / "store"))
    write_lines(
        tmp_path / "web" / "day 1", [make_login_line("amy"), make_login_line("amy")]
    )
    ingest(tmp_path / "web")

    # This user would appear in the counts if an already processed file were read again.
    write_lines(tmp_path / "web" / "day 1", [make_login_line("never.read")])
    write_lines(
        tmp_path / "web" / "day 2", [make_login_line("amy"), make_login_line("bob")]
    )
    write_lines(tmp_path / "db" / "day 1", ["no sessions"])
    with stopping_at(SnapshotTable, "replace"), pytest.raises(Stopped):
        ingest(tmp_path / "web", tmp_path / "db")
    assert rows(counts.read()) == [("web", "amy", 2, 1)]
    assert counts.counted_files().count() == 1

    ingest(tmp_path / "web", tmp_path / "db")
    (tmp_path / "web" / "day 2.gz").write_bytes(
        gzip.compress((tmp_path / "web" / "day 2").read_bytes())
    )
    with pytest.raises(ValueError, match="would count as the same file"):
        ingest(tmp_path / "web")
    (tmp_path / "web" / "day 2").unlink()
    ingest(tmp_path / "web")
    assert rows(counts.read()) == [("web", "amy", 3, 2), ("web", "bob", 1, 1)]
    assert rows(counts.counted_files(), "host", "file_name") == [
        ("db", "day 1"),
        ("web", "day 1"),
        ("web", "day 2"),
    ]


def test_new_users_do_not_change_existing_pseudonyms(spark, tmp_path):
    def make_daily_logs(day, *users):
        logs = make_logs(spark, {"web": [make_login_line(user) for user in users]})
        return logs.withColumn(
            "received_at", lit(f"2024-03-0{day} 23:59:59").cast("timestamp_ntz")
        )

    for logs in (
        make_daily_logs(1, "zed", "max"),
        make_daily_logs(2, "zed", "amy"),
        make_daily_logs(2, "zed", "amy"),
    ):
        PseudonymStore(spark, str(tmp_path)).extend(logs)
    assert rows(
        PseudonymStore(spark, str(tmp_path)).read(),
        "pseudonym",
        "user_name",
        "added_on",
    ) == [
        ("user-0", "max", date(2024, 3, 1)),
        ("user-1", "zed", date(2024, 3, 1)),
        ("user-2", "amy", date(2024, 3, 2)),
    ]


def test_backfill_restarted_with_different_run_count_produces_same_mapping(
    spark, awkward_dir, tmp_path
):
    logs = read_table(spark, awkward_dir, "host_logs")
    store = PseudonymStore(spark, str(tmp_path))
    with stopping_at(AppendTable, "append", call=3), pytest.raises(Stopped):
        store.backfill(logs, runs=20)
    store.backfill(logs, runs=2)
    assert_matches_sql(store.read(), privacy_sql.STABLE_PSEUDONYMS, awkward_dir)


def test_interrupted_ratings_merge_can_be_rerun(spark, tmp_path):
    history = [
        (1, 1, 2, datetime(2024, 1, 2)),
        (1, 1, 5, None),
        (1, 2, 3, None),
        (1, 2, 4, None),
        (None, 3, 1, None),
    ]
    write_lines(
        tmp_path / "uploads" / "a.tsv", ["1\t1\t3", "2\t2\t1", "2\t2\t2", "oops"]
    )
    write_lines(tmp_path / "uploads" / "b.tsv", ["1\t1\t4", "1\t2\t4"])
    uploads = scan_rating_files(spark, [tmp_path / "uploads"])
    store = RatingStore(spark, str(tmp_path / "store"))

    store.initialize(create_small_table(spark, history, SCHEMAS["ratings"]))
    with stopping_at(SnapshotTable, "replace"), pytest.raises(Stopped):
        store.merge(uploads)
    assert rows(store.read(), "user_id", "product_id", "rating") == [
        (1, 1, 2),
        (1, 2, 4),
    ]

    store.merge(uploads)
    assert rows(store.read()) == [
        (1, 1, 4, "updated"),
        (1, 2, 4, "unchanged"),
        (2, 2, 2, "inserted"),
    ]
    assert rows(store.rejects()) == [("a.tsv", "oops", "short")]

    store.initialize(create_small_table(spark, history, SCHEMAS["ratings"]))
    store.merge(uploads)
    assert rows(store.read()) == [
        (1, 1, 4, "unchanged"),
        (1, 2, 4, "unchanged"),
        (2, 2, 2, "unchanged"),
    ]


def test_write_parsed_logs_partitions_by_date_and_is_idempotent(spark, tmp_path):
    for _ in range(2):
        parsed_df = write_parsed_logs(
            make_logs(spark, LINES_BY_HOST), str(tmp_path), year=2021
        )
    assert sorted(path.name for path in (tmp_path / "parsed").glob("log_date=*")) == [
        "log_date=2021-02-28",
        "log_date=2021-03-01",
    ]
    assert parsed_df.count() == 18
    assert rows(spark.read.parquet(f"{tmp_path}/malformed"), "line_id", "reason") == [
        (10, "blank")
    ]


def test_new_file_sketches_merge_with_stored_sketches(spark, tmp_path):
    def make_file_logs(file_name, *users):
        return make_logs(
            spark, {"web": [make_login_line(user) for user in users]}
        ).withColumn("file_name", lit(file_name))

    for logs in (
        make_file_logs("a", "amy", ""),
        make_file_logs("b", "amy"),
        make_file_logs("b", "amy", "bob"),
    ):
        estimates = update_user_sketches(logs, str(tmp_path))
    assert rows(estimates) == [("web", 4, 3), (None, 4, 3)]
