"""Tests for the distributed primitives against in-memory reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from hostlens.plans import graphs, scratch
from hostlens.plans.graphs import connected_components, shortest_paths
from hostlens.plans.joins import fits_broadcast, lookup_join, repeat_rows
from hostlens.plans.neighbours import filter_by_neighbours, with_quantile_blocks
from hostlens.plans.overlap import shared_basket_counts
from hostlens.plans.ranking import number_rows
from hostlens.plans.vector_search import find_top_k_matches
from hostlens.session import BROADCAST_BYTES, TASK_BYTES, run_in_parallel, overridden
from hostlens.sources.tables import create_small_table
from tests.support import assert_same_rows, physical_plan, rows

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_number_rows_splits_skewed_group_without_gaps(spark):
    values = random.Random(1).sample(range(10**9), 6_000)
    groups = {"hot": values[:5_900], "cold": values[5_900:]}
    df = create_small_table(
        spark,
        [(group, value) for group in groups for value in groups[group]],
        "g string, v bigint",
    )
    numbered = number_rows(df, ["g"], ["v"], "n", start=1)
    expected = [
        (group, value, n)
        for group in groups
        for n, value in enumerate(sorted(groups[group]), start=1)
    ]
    assert_same_rows(numbered.collect(), expected)
    assert largest_partition_fraction(numbered) < 0.5


@pytest.mark.parametrize("radius", [1, 3])
def test_filter_by_neighbours_matches_window_across_varying_block_sizes(spark, radius):
    rng = random.Random(6)
    sizes = [rng.randrange(1, 20) for _ in range(200)]
    blocks = [block for block, size in enumerate(sizes) for _ in range(size)]
    data = [
        (rng.choice("aaab"), block, position, rng.randrange(9))
        for position, block in enumerate(blocks)
    ]
    df = create_small_table(spark, data, "g string, block int, place int, value int")

    def rolling_sum_if_divisible(window):
        total = F.sum("value").over(window.rowsBetween(-radius, radius))
        return when(total % 3 == 0, total)

    expected = df.withColumn(
        "total", rolling_sum_if_divisible(Window.partitionBy("g").orderBy("place"))
    ).dropna()
    assert rows(
        filter_by_neighbours(
            df, ["g"], "block", "place", radius, rolling_sum_if_divisible, "total"
        )
    ) == rows(expected)


def test_quantile_blocks_stay_balanced_with_id_gaps(spark):
    ids = spark.range(4_000).select(
        when(col("id") < 3_990, col("id")).otherwise(col("id") * 2**50).alias("id")
    )
    blocks = [block for _, block in rows(with_quantile_blocks(ids, "id", "block"))]
    assert blocks == sorted(blocks)
    assert max(Counter(blocks).values()) < 400


@pytest.mark.usefixtures("nothing_fits")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_salts_hot_keys_when_too_large_to_broadcast(spark, how):
    key = (
        when(col("id") < 1_500, 0)
        .when(col("id") < 2_900, -1)
        .when(col("id") < 2_990, col("id"))
    )
    facts = spark.range(3_000).withColumn("key", key)
    lookup_df = spark.range(0, 3_000, 2).select(
        col("id").alias("key"), (col("id") * 7).alias("value")
    )
    with overridden(spark, NO_COALESCING):
        joined = lookup_join(facts, lookup_df, ["key"], how)
        assert rows(joined) == rows(facts.join(lookup_df, "key", how))
        assert largest_partition_fraction(joined) < 0.35


@pytest.mark.usefixtures("nothing_fits")
def test_lookup_join_spreads_duplicate_rows_across_partitions(spark):
    duplicates = spark.range(20_000, numPartitions=16).select(
        lit(1).cast("long").alias("id")
    )
    with overridden(spark, NO_COALESCING):
        assert (
            largest_partition_fraction(lookup_join(duplicates, spark.range(5), ["id"]))
            < 0.4
        )


def test_lookup_join_broadcasts_small_table(spark):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "BroadcastHashJoin" in physical_plan(
            lookup_join(spark.range(100), spark.range(5), ["id"])
        )


@pytest.mark.parametrize(
    "nested",
    ["array(sequence(id, 2000))", "struct(space(16000))", "map(id, space(16000))"],
)
def test_nested_values_count_towards_the_broadcast_limit(spark, nested):
    df = spark.range(1).selectExpr(f"{nested} AS value")
    for limit in (15_000, 17_000):
        with overridden(spark, {BROADCAST_BYTES: limit}):
            assert fits_broadcast(df) == (limit > 16_000)


def test_repeat_rows_spreads_large_counts_across_partitions(spark):
    counts = {"one": 1, "whole chunk": 10, "many": 1_003}
    repeated = repeat_rows(
        create_small_table(spark, counts.items(), "name string, n bigint"),
        "n",
        chunk=10,
    )
    assert Counter(row.name for row in repeated.collect()) == counts
    assert largest_partition_fraction(repeated) < 0.35


@pytest.mark.parametrize("task_bytes", [10**6, 1_000])
def test_shared_basket_counts_across_blocks_and_shards(spark, task_bytes):
    rng = random.Random(2)
    baskets = [
        list(range(40)),
        *(sorted({0, *rng.sample(range(45), rng.randrange(8))}) for _ in range(80)),
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    basket_items = create_small_table(
        spark,
        [(key, item) for key, basket in enumerate(baskets) for item in basket],
        "b int, i bigint",
    )
    with overridden(spark, {TASK_BYTES: task_bytes}):
        actual = shared_basket_counts(
            basket_items, ["b"], "i", min_shared=2, block_size=9
        ).collect()
    assert_same_rows(
        actual,
        [
            (a, b, item_counts[a], item_counts[b], n)
            for (a, b), n in pair_counts.items()
            if n >= 2
        ],
    )


def test_top_k_matches_across_blocks_with_ties_and_exclusions(spark):
    rng = np.random.default_rng(3)
    queries = rng.integers(-2, 3, (30, 3)).astype(float)
    candidates = rng.integers(-2, 3, (40, 3)).astype(float)
    excluded = (
        {(0, c) for c in range(40)}
        | {(1, c) for c in range(38)}
        | {(q, q) for q in range(30)}
        | {(2, 99)}
    )
    expected = []
    for query, scores in enumerate(queries @ candidates.T):
        top_k = sorted(
            (-score, c) for c, score in enumerate(scores) if (query, c) not in excluded
        )[:4]
        expected += [
            (query, c, -float(score), rank)
            for rank, (score, c) in enumerate(top_k, start=1)
        ]

    def make_vector_df(matrix, id_col):
        data = [(0, index, vector) for index, vector in enumerate(matrix.tolist())]
        return create_small_table(
            spark, data, f"cell int, {id_col} bigint, vector array<double>"
        )

    excluded_df = create_small_table(
        spark, excluded, "query_id bigint, candidate_id bigint"
    )
    matches = find_top_k_matches(
        make_vector_df(queries, "query_id"),
        make_vector_df(candidates, "candidate_id"),
        excluded_df,
        4,
        block_size=7,
    )
    assert_same_rows(matches.collect(), expected)


@pytest.fixture
def links():
    """Return edges for a long chain to the goal, a disconnected chain, a cycle, a hub and a random subgraph."""
    rng = random.Random(4)
    chain = [f"c{number}" for number in rng.sample(range(1_000), 300)]
    disconnected_chain = [f"o{number}" for number in rng.sample(range(1_000), 100)]
    subgraph_nodes = [*(f"t{number}" for number in range(60)), "goal", chain[100]]
    return [
        *zip(chain, [*chain[1:], "goal"]),
        *zip(disconnected_chain, disconnected_chain[1:]),
        *[("x", "y"), ("y", "z"), ("z", "x"), ("alone", "alone"), ("goal", "x")],
        *((f"spoke{number}", "t0") for number in range(50)),
        *(
            (rng.choice(subgraph_nodes[:-1]), rng.choice(subgraph_nodes))
            for _ in range(110)
        ),
    ] * 2


def test_shortest_paths_match_breadth_first_search(spark, links):
    visited, frontier, hops = {"goal": None}, {"goal"}, 0
    while frontier:
        hops += 1
        frontier_edges = sorted(
            (edge for edge in links if edge[1] in frontier and edge[0] not in visited),
            reverse=True,
        )
        visited |= {source: (source, hops, target) for source, target in frontier_edges}
        frontier = {source for source, _ in frontier_edges}
    assert hops > 300
    paths = shortest_paths(
        create_small_table(spark, links, "source string, target string"), "goal"
    )
    assert_same_rows(paths.collect(), filter(None, visited.values()))


def test_shortest_paths_converge_in_few_iterations_on_bidirectional_chain(spark):
    chain = [
        "goal",
        *(f"c{number}" for number in random.Random(7).sample(range(1_000), 300)),
    ]
    edges = create_small_table(
        spark,
        [*zip(chain, chain[1:]), *zip(chain[1:], chain)],
        "source string, target string",
    )
    with mock.patch.object(graphs, "_shorten", wraps=graphs._shorten) as shorten_spy:
        paths = shortest_paths(edges, "goal").collect()
    assert_same_rows(
        paths, [(chain[hops], hops, chain[hops - 1]) for hops in range(1, 301)]
    )
    assert shorten_spy.call_count <= 16


def test_connected_components_match_in_memory_set_union(spark, links):
    groups = defaultdict(set)
    for source, target in links:
        merged = groups[source] | groups[target] | {source, target}
        groups |= dict.fromkeys(merged, merged)
    components = connected_components(
        create_small_table(spark, links, "source string, target string")
    )
    assert_same_rows(
        components.collect(),
        [(node, min(group)) for node, group in groups.items() if len(group) > 1],
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with overridden(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overridden(spark, {scratch.CHECKPOINT_DIR: tmp_path}):
            materialized = scratch.materialize(spark.range(3))
    assert all(
        Path(path.removeprefix("file:")).is_relative_to(tmp_path)
        for path in materialized.inputFiles()
    )
    assert materialized.count() == 3


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def materialize_to_file(num_rows):
        return Path(
            scratch.materialize(spark.range(num_rows))
            .inputFiles()[0]
            .removeprefix("file:")
        )

    existing_file = materialize_to_file(1)
    with scratch.scratch_scope(spark):
        scoped_files = [
            materialize_to_file(1),
            *run_in_parallel(spark, materialize_to_file, [2, 3]),
        ]
        assert all(file.exists() for file in scoped_files)
    assert existing_file.exists() and not any(
        file.parent.exists() for file in scoped_files
    )


def test_checkpoint_dir_has_no_local_fallback_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_DIR", "spark.hostlens.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.get_checkpoint_dir(spark)
