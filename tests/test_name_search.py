"""Tests for name search with a mapping that is too large to broadcast, using synthetic logs."""

import os
import pickle
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, split, when

from hostlens.operators.anonymize import WHOLE_WORD_RULE
from hostlens.plans.name_matching import LineBatch, Matcher
from hostlens.plans.name_search import NameSearch, RewritePass
from hostlens.session import BROADCAST_BYTES, overridden
from hostlens.sources.tables import create_small_table
from tests.support import make_logs, rows

MAPPING_SCHEMA = "host string, user_name string, pseudonym string"
ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def make_matcher(names):
    return Matcher.of(
        pa.table(
            {
                "_scope": ["h"] * len(names),
                "user_name": names,
                "pseudonym": ["p"] * len(names),
            }
        )
    )


def test_serialized_matcher_has_bounded_size_overhead():
    rng = random.Random(1)
    names = [rng.randbytes(20).hex() for _ in range(100_000)]
    assert len(pickle.dumps(tuple(make_matcher(names)))) < 6 * sum(map(len, names))


@pytest.mark.parametrize("longest_line", [0, 3, 60])
def test_matcher_finds_all_occurrences_for_any_name_length(longest_line):
    rng = random.Random(2)

    def random_text(min_length, max_length):
        return "".join(
            rng.choices("aaaaaaaab\0é", k=rng.randint(min_length, max_length))
        )

    names = sorted({random_text(1, 20) for _ in range(300)})
    matcher = make_matcher(names)
    for n_lines in (0, 1, 50):
        texts = [random_text(0, longest_line) for _ in range(n_lines)]
        lines = LineBatch(pa.array(texts, pa.string()))
        matches = matcher.find(
            lines, pa.array(["h"] * n_lines, pa.string()), whole_words=False
        )
        assert sorted(
            zip(
                matches.rows,
                matches.starts - lines.offsets[matches.rows],
                matches.entries,
            )
        ) == [
            (row, start, entry)
            for row, line in enumerate(map(str.encode, texts))
            for start in range(len(line))
            for entry, name in enumerate(names)
            if line.startswith(name.encode(), start)
        ]


def test_batch_of_long_lines_is_searched_in_slices(spark):
    def report_slice_bytes(lines, matches, matcher):
        return pa.array([str(len(lines.data))] * (len(lines.offsets) - 1))

    logs = spark.range(300, numPartitions=1).selectExpr(
        "'h' AS host", "repeat('amy ', 5000) AS line"
    )
    search = NameSearch(
        create_small_table(spark, [("h", "amy", "user-0")], MAPPING_SCHEMA)
    )
    sizes = [
        int(size)
        for (size,) in rows(
            search.rewrite(logs, [RewritePass(report_slice_bytes, None)]), "line"
        )
    ]
    assert len(sizes) == 300
    assert max(sizes) < 1 << 20


def test_worker_memory_stays_bounded_across_batches(spark):
    def report_memory_usage(lines, matches, matcher):
        return pa.array(
            [f"{os.getpid()} {pa.total_allocated_bytes()} ".ljust(200)]
            * (len(lines.offsets) - 1)
        )

    logs = spark.range(100_000).select(
        lit("h").alias("host"), col("id").cast("string").alias("line")
    )
    with overridden(spark, {BROADCAST_BYTES: 0, ARROW_BATCH_SIZE_KEY: 500}):
        search = NameSearch(
            create_small_table(spark, [("h", "amy", "user-0")], MAPPING_SCHEMA)
        )
        fields = split("line", " ")
        usage_df = search.rewrite(
            logs, [RewritePass(report_memory_usage, None)]
        ).withColumn("used", fields[1].cast("long"))
        worker_stats = (
            usage_df.groupBy(fields[0])
            .agg(count("*"), F.max("used") - F.min("used"))
            .collect()
        )
    assert sum(n_lines for _, n_lines, _ in worker_stats) == 100_000
    assert max(growth for _, _, growth in worker_stats) < 1 << 20


@pytest.mark.usefixtures("large_dictionary")
def test_hosts_without_names_or_lines_do_not_affect_other_hosts(spark):
    entries = [
        (host, name, f"{host}-{name}")
        for host in "bcdf"
        for name in ("amy", "bob", "cy")
    ]
    logs = make_logs(
        spark, {host: ["amy bob cy", None] * 20 for host in (None, "a", "d", "e")}
    )
    with overridden(spark, {ARROW_BATCH_SIZE_KEY: 2}):
        search = NameSearch(create_small_table(spark, entries, MAPPING_SCHEMA))
        rewritten = rows(search.rewrite_in_ranges(logs, WHOLE_WORD_RULE, ["line_id"]))
        assert rows(search.rewrite(logs.limit(0), WHOLE_WORD_RULE)) == []
    expected_line = when(
        (col("host") == "d") & col("line").isNotNull(), "d-amy d-bob d-cy"
    ).otherwise(col("line"))
    assert rewritten == rows(logs.withColumn("line", expected_line))


@pytest.mark.usefixtures("large_dictionary")
def test_chunk_count_follows_actual_range_partition_count(spark):
    logs = spark.range(1_000).selectExpr("'h' AS host", "0 AS place", "'amy' AS line")
    search = NameSearch(
        create_small_table(spark, [("h", "amy", "user-0")], MAPPING_SCHEMA)
    )
    rewritten = search.rewrite_in_ranges(logs, WHOLE_WORD_RULE, ["place"])
    assert rewritten.rdd.getNumPartitions() <= 2
    assert rows(rewritten, "line") == [("user-0",)] * 1_000
