"""Test that the external shuffle preserves all rows, balances shards, and is uniform and deterministic."""

import zlib
from collections import Counter

import numpy as np
import pytest

from hostlens.llm.queries import shard_manifest
from hostlens.llm.sharding import (
    fisher_yates_permutation,
    shuffle_into_shards,
    write_shards,
)
from hostlens.llm.tables import read_corpus_table
from hostlens.session import BROADCAST_BYTES, overridden
from tests.llm.corpus import EDGE_CASE_ROWS, add_extra_columns, documents
from tests.support import assert_same_rows, rows, sample_dir


def assert_balanced_and_contiguous(assignments, num_shards):
    base_size, remainder = divmod(len(assignments), num_shards)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(base_size + (shard < remainder))
    ]


def test_fisher_yates_permutations_are_uniformly_distributed():
    counts = Counter(
        tuple(fisher_yates_permutation(4, seed * 7_919))
        for seed in range(-6_000, 6_000)
    )
    assert len(counts) == 24
    assert sum((count - 500) ** 2 / 500 for count in counts.values()) < 50


def test_shuffle_order_is_random_and_depends_only_on_rows_and_seed(spark):
    df = documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(5_003)])
    baseline, repartitioned, reseeded = (
        rows(
            shuffle_into_shards(input_df, 7, seed, bucket_bytes=1_000),
            "doc_id",
            "shard",
            "slot",
        )
        for input_df, seed in [(df, 1), (df.repartition(3), 1), (df, 2)]
    )
    assert baseline == repartitioned != reseeded
    assert_balanced_and_contiguous([row[1:] for row in baseline], 7)
    assert np.abs(np.corrcoef(np.array(baseline).T)[0, 1:]).max() < 0.05


def test_duplicate_rows_are_distributed_evenly_across_shards(spark):
    df = documents(
        spark, [(1, "again")] * 3_000 + [(doc_id, "once") for doc_id in range(2, 3_002)]
    )
    sharded_rows = rows(shuffle_into_shards(df, 6), "doc_id", "shard", "slot")
    assert_balanced_and_contiguous([row[1:] for row in sharded_rows], 6)
    assert all(
        430 < count < 570
        for count in Counter(
            shard for doc_id, shard, _ in sharded_rows if doc_id == 1
        ).values()
    )
    with overridden(spark, {BROADCAST_BYTES: 0}):
        assert (
            rows(shuffle_into_shards(df, 6), "doc_id", "shard", "slot") == sharded_rows
        )


@pytest.mark.parametrize(
    "listed",
    [[*EDGE_CASE_ROWS, (1, "a", None, "b"), (1, "a", "b", None)], []],
    ids=["odd", "empty"],
)
def test_write_round_trip_handles_edge_case_rows_and_column_name_collisions(
    spark, tmp_path, listed
):
    sharded_df = shuffle_into_shards(
        add_extra_columns(documents(spark, listed), "Shard", "bucket", "position"), 24
    )
    saved_df = write_shards(sharded_df, str(tmp_path / "shards"))
    expected = [(*row, "extra") for row in listed]
    assert_same_rows(
        saved_df.select("doc_id", "text", "lang", "source", "bucket").collect(),
        expected,
    )
    assert_balanced_and_contiguous(rows(saved_df, "shard", "slot"), 24)


def test_manifest_describes_every_document(spark):
    texts = rows(
        read_corpus_table(spark, sample_dir("sf0.001"), "documents"), "doc_id", "text"
    )
    manifest_df = shard_manifest(spark, sample_dir("sf0.001"))
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts
    ]
    assert (
        rows(manifest_df, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert_balanced_and_contiguous(rows(manifest_df, "shard", "slot"), 24)
