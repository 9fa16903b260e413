"""Graph algorithms as iterative joins. Long directed or bidirectional chains converge in O(log n) iterations."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from hostlens.plans.joins import join_aggregated
from hostlens.plans.scratch import materialize

# Shortcut edges around a cycle double in length every iteration. No shortest path contains one this long.
_MAX_PATH_LENGTH = 1 << 60


def shortest_paths(input_edges: DataFrame, goal: str) -> DataFrame:
    """Find the shortest path to ``goal`` from each ``node`` that can reach it over ``source`` to ``target`` edges.

    ``hops`` is the path length and ``next_node`` is the next hop, with ties broken by the smallest node.
    """
    input_edges = materialize(
        input_edges.select("source", "target")
        .filter((col("source") != goal) & (col("source") != col("target")))
        .distinct()
    )
    edges = input_edges.withColumn("length", lit(1).cast("long"))
    totals = None
    for iteration in itertools.count(1):
        edges = materialize(_shorten(edges, goal, iteration))
        goal_edges = edges.filter(col("target") == goal)
        # An iteration can only add nodes or lower their distances, so unchanged totals mean convergence.
        previous_totals = totals
        totals = goal_edges.agg(count("*"), F.sum("length")).first()
        if totals == previous_totals:
            break

    distances = goal_edges.select(col("source").alias("target"), "length")
    direct_edges = input_edges.filter(col("target") == goal).withColumn(
        "length", lit(0)
    )
    first_hops = (
        input_edges.filter(col("target") != goal)
        .join(distances, "target")
        .unionByName(direct_edges)
    )
    path = struct((col("length") + 1).alias("hops"), col("target").alias("next_node"))
    return (
        first_hops.groupBy(col("source").alias("node"))
        .agg(F.min(path).alias("way"))
        .select("node", "way.*")
    )


def _shorten(edges: DataFrame, goal: str, number: int) -> DataFrame:
    """Run iteration ``number`` of Bellman-Ford, also adding shortcuts that bypass nodes with a low out-degree.

    An edge to ``goal`` holds the best distance known so far. Distances to ``goal`` are preserved.
    A distance of at most ``number + 1`` is final, so that node's other edges are pruned to shrink the table.

    Nodes with one non-goal out-edge are always bypassed. Of those with two, as in a bidirectional chain, a
    random third are bypassed, never two neighbours, so that the edges leading into a chain don't multiply.
    """
    is_goal_edge = col("target") == goal
    out_edge = struct("target", "length")
    out_edge_summary = edges.groupBy(col("source").alias("via")).agg(
        F.min(when(is_goal_edge, out_edge)).alias("known"),
        count_if(~is_goal_edge).alias("n_others"),
        F.min(when(~is_goal_edge, out_edge)).alias("one"),
        F.max(when(~is_goal_edge, out_edge)).alias("other"),
    )
    node_hash, *neighbour_hashes = (
        xxhash64(node, lit(number)) for node in ("via", "one.target", "other.target")
    )
    is_unsettled = coalesce(col("known.length") > number + 1, lit(True))
    is_bypassed = (col("n_others") < 2) | (col("n_others") == 2) & (
        node_hash < least(*neighbour_hashes)
    )

    def extend_edge(edge_col: str) -> Column:
        length = col("length") + col(edge_col)["length"]
        return struct(col(edge_col)["target"].alias("target"), length.alias("length"))

    retained_edge = when(
        is_unsettled & ~is_bypassed, struct(col("via").alias("target"), "length")
    )
    candidate_edges = array(
        extend_edge("known"),
        retained_edge,
        *(
            when(is_unsettled & is_bypassed, extend_edge(name))
            for name in ("one", "other")
        )
    )
    settled_edges = edges.filter(is_goal_edge & (col("length") <= number + 1))
    unsettled_edges = edges.filter(~is_goal_edge).join(
        settled_edges, "source", "left_anti"
    )
    return (
        join_aggregated(
            unsettled_edges.withColumnRenamed("target", "via"),
            out_edge_summary,
            ["via"],
        )
        .select("source", inline(array_compact(candidate_edges)))
        .filter((col("source") != col("target")) & (col("length") < _MAX_PATH_LENGTH))
        .unionByName(edges.filter(is_goal_edge))
        .groupBy("source", "target")
        .agg(F.min("length").alias("length"))
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the smallest node in its connected component.

    Edges have ``source`` and ``target`` columns and are treated as undirected. Implements the alternating
    large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    edges = materialize(_to_undirected_edges(input_edges))
    while True:
        symmetric_edges = edges.select(
            col("high").alias("node"), col("low").alias("neighbour")
        ).union(edges.select("low", "high"))
        nodes = materialize(
            symmetric_edges.groupBy("node").agg(
                least(col("node"), F.min("neighbour")).alias("component"),
                count("*").alias("degree"),
            )
        )
        # The graph has converged to a set of stars once every node with a smaller neighbour has degree 1.
        if nodes.filter(
            (col("component") < col("node")) & (col("degree") > 1)
        ).isEmpty():
            return nodes.select("node", "component")
        large_star = edges.join(nodes, col("low") == col("node")).select(
            "high", col("component").alias("low")
        )
        edges = materialize(_small_star(large_star))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("target"))
    edges_with_min = join_aggregated(edges, min_neighbours, ["high"])
    return _to_undirected_edges(
        edges_with_min.select(explode(array("high", "low")).alias("source"), "target")
    )


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(col("source") != col("target"))
        .select(
            greatest("source", "target").alias("high"),
            least("source", "target").alias("low"),
        )
        .distinct()
    )
