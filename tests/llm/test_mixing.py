"""Test source mixing: water-filling targets, consistency with the ledger, and the sampling distribution."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from hostlens.llm.hypergeometric import sample_multivariate_hypergeometric, split_quotas
from hostlens.llm.mixing import MixConfig, mix_sources
from hostlens.llm.queries import source_mix
from hostlens.llm.tables import read_corpus_table
from hostlens.sources.tables import create_small_table
from tests.llm.corpus import EDGE_CASE_ROWS, add_extra_columns, documents
from tests.support import physical_plan, rows, sample_dir


def compute_water_filling_targets(sizes, weights, volume, max_epochs):
    targets, budget, uncapped = (
        dict.fromkeys(sizes, 0.0),
        volume * sum(sizes.values()),
        set(filter(weights.get, sizes)),
    )
    while uncapped:
        targets |= {
            source: budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not capped:
            break
        targets, budget, uncapped = (
            targets | capped,
            budget - sum(capped.values()),
            uncapped - set(capped),
        )
    return targets


def assert_meets_targets(ledger, input_rows, weights, volume, max_epochs):
    word_counts = defaultdict(list)
    for _, text, _, source in input_rows:
        word_counts[source].append(len((text or "").encode().split()))
    targets = compute_water_filling_targets(
        {source: sum(counts) for source, counts in word_counts.items()},
        weights,
        volume,
        max_epochs,
    )
    assert len(ledger) == len(input_rows)
    for source, sizes in word_counts.items():
        source_rows = [row for row in ledger if row.source == source]
        assert sorted(row.size for row in source_rows) == sorted(sizes)
        assert all(
            (row.source_size, row.target)
            == (sum(sizes), pytest.approx(targets[source]))
            for row in source_rows
        )
        assert all(row.taken <= math.ceil(max_epochs) * row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(sizes) / 2 + 1
        )


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    counts, draws, trials = [3, 0, 5, 2, 4], 6, 20_000
    sample_col = sample_multivariate_hypergeometric(
        lit(counts).cast("array<bigint>"), 5, lit(draws).cast("long"), col("id")
    )
    observed = Counter(
        tuple(row[0]) for row in spark.range(trials).select(sample_col).collect()
    )
    expected = {
        outcome: trials
        * math.prod(map(math.comb, counts, outcome))
        / math.comb(14, draws)
        for outcome in observed
    }
    assert (
        all(sum(outcome) == draws for outcome in observed)
        and sum(expected.values()) > 0.999 * trials
    )
    assert sum(
        (observed[outcome] - count) ** 2 / count for outcome, count in expected.items()
    ) < 1.7 * len(observed)


@pytest.mark.parametrize("shards", [1, 70])
def test_splits_quotas_exactly_into_disjoint_ranges_across_balanced_shards(
    spark, shards
):
    quotas = [7_000_003, 0, 1, 2_100_000, 40]
    quotas_df = create_small_table(
        spark, enumerate(quotas), "source_no int, quota bigint"
    )
    allocations = np.array(
        rows(split_quotas(quotas_df, len(quotas), shards, seed=3))
    ).reshape(len(quotas), shards, 4)
    offsets = allocations[:, :, 2]
    counts = allocations[:, :, 3]
    assert counts.sum(axis=1).tolist() == quotas
    assert (offsets == counts.cumsum(axis=1) - counts).all()
    assert np.ptp(counts.sum(axis=0)) <= 1
    expected_std = math.sqrt(
        quotas[0] / shards * (1 - quotas[0] / sum(quotas)) * (1 - 1 / shards)
    )
    assert counts[0].std() == pytest.approx(expected_std, rel=0.3)


def test_mixes_sample_data_with_cyclic_weights(spark):
    input_rows = rows(
        read_corpus_table(spark, sample_dir("sf0.01"), "documents").drop("n_chars")
    )
    weights = {
        source: (3, 1, 2)[index % 3]
        for index, source in enumerate(sorted({row[3] for row in input_rows}))
    }
    assert_meets_targets(
        source_mix(spark, sample_dir("sf0.01")).collect(), input_rows, weights, 1.5, 2
    )


def test_mix_is_deterministic_and_matches_ledger_per_shard(spark):
    sources = ("hot", "hot", "calm", "unwanted")
    input_rows = [
        (doc_id, "w " * (1 + doc_id % 19), "ka", sources[doc_id % 4])
        for doc_id in range(4_000)
    ]
    input_rows += [(5_000, "the same row", "ka", "copies")] * 3_000
    config = MixConfig(
        {"hot": 1, "calm": 2, "copies": 1.3},
        volume=1.0,
        max_epochs=3,
        shards=5,
        block_words=40,
    )
    mix, rerun = (
        mix_sources(documents(spark, input_rows).repartition(num_partitions), config)
        for num_partitions in (2, 5)
    )
    ledger = mix.ledger.collect()
    output_rows = mix.placed.collect()
    assert_meets_targets(ledger, input_rows, config.weights, 1.0, 3)
    assert (
        output_rows
        == rerun.placed.collect()
        == sorted(output_rows, key=lambda row: (row.mix_shard, row.mix_order))
    )
    expected_assignments = Counter(
        (row.doc_id, shard) for row in ledger for shard in row.mix_shards
    )
    assert (
        Counter((row.doc_id, row.mix_shard) for row in output_rows)
        == expected_assignments
    )
    word_counts = Counter()
    for row in output_rows:
        word_counts[row.mix_shard, row.source] += len(row.text.split())
    targets = {row.source: row.target for row in ledger}
    assert len(word_counts) == 15
    assert all(
        count == pytest.approx(targets[source] / 5, rel=0.35)
        for (_, source), count in word_counts.items()
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(mix.placed)
    )


@pytest.mark.parametrize(
    "listed", [[*EDGE_CASE_ROWS, (1, "", "ka", "wordless")], []], ids=["odd", "empty"]
)
def test_handles_edge_case_rows_and_column_name_collisions(spark, listed):
    df = add_extra_columns(documents(spark, listed), "size", "epoch", "target")
    mix = mix_sources(df, MixConfig([3, 1, 2], volume=1.5, max_epochs=2))
    assert_meets_targets(
        mix.ledger.collect(),
        listed,
        {"books": 3, "web": 1, "wordless": 2, None: 3},
        1.5,
        2,
    )
    assert mix.documents.columns == df.columns
    assert all(
        row.epoch in (0, 1) and row.size == "extra" for row in mix.placed.collect()
    )
