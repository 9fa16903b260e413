"""Cluster hosts by the processes they run, to help detect outliers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    from_json,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from hostlens.functions.syslog import process_name
from hostlens.plans.joins import join_aggregated
from hostlens.plans.ranking import number_rows
from hostlens.plans.scratch import materialize
from hostlens.session import run_in_parallel


def cluster_hosts(
    logs_df: DataFrame, k: int = 8, restarts: int = 4, seed: int = 42
) -> DataFrame:
    """Group hosts into at most ``k`` clusters by each process's share of their log lines.

    Malformed lines produce many distinct process names, so profiles are passed to k-means as sparse
    vectors with one dimension per process. The lowest-cost model of ``restarts`` runs is used.
    ``distance`` is the Euclidean distance from a host's profile to its cluster centroid.
    """
    counts_df = logs_df.groupBy("host", process_name(col("line")).alias("process")).agg(
        count("*").alias("n")
    )
    totals_df = counts_df.groupBy("host").agg(F.sum("n").alias("n_lines"))
    profiles_df = materialize(
        join_aggregated(counts_df, totals_df, ["host"]).withColumn(
            "share", col("n") / col("n_lines")
        )
    )

    vectors_df = materialize(_to_sparse_vectors(profiles_df))
    if vectors_df.isEmpty():
        return _with_centroid_distances(
            vectors_df.select("host", "n_lines", lit(0).alias("cluster_id")),
            profiles_df,
        )
    # Unlike the block solver, the row solver handles fewer than k distinct profiles.
    estimators = [
        KMeans(k=k, seed=seed + attempt, solver="row", predictionCol="cluster_id")
        for attempt in range(restarts)
    ]
    models = run_in_parallel(
        logs_df.sparkSession, lambda estimator: estimator.fit(vectors_df), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return _with_centroid_distances(
        materialize(best_model.transform(vectors_df).drop("features")), profiles_df
    )


def _to_sparse_vectors(profiles_df: DataFrame) -> DataFrame:
    """Convert each host's process shares to sparse ``features``. Spark SQL can only build these by parsing JSON."""
    processes_df = profiles_df.select("process", lit(0).alias("fleet")).distinct()
    vocabulary_df = number_rows(processes_df, ["fleet"], ["process"], "index")
    vector_struct = struct(
        lit(0).alias("type"),
        lit(vocabulary_df.count()).alias("size"),
        col("entries.index").alias("indices"),
        col("entries.share").alias("values"),
    )
    parsed = from_json(
        to_json(struct(vector_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )
    return (
        profiles_df.join(vocabulary_df, "process")
        .groupBy("host", "n_lines")
        .agg(sort_array(collect_list(struct("index", "share"))).alias("entries"))
        .select("host", "n_lines", parsed["vector"].alias("features"))
    )


def _with_centroid_distances(
    assignments_df: DataFrame, profiles_df: DataFrame
) -> DataFrame:
    """Add each host's distance to its cluster centroid, joining only on the processes present on that host."""
    shares_df = profiles_df.select("host", "process", "share").join(
        assignments_df, "host"
    )
    cluster_sizes_df = assignments_df.groupBy("cluster_id").agg(
        count("*").alias("n_hosts")
    )
    centroids_df = (
        shares_df.groupBy("cluster_id", "process")
        .agg(F.sum("share").alias("total"))
        .join(broadcast(cluster_sizes_df), "cluster_id")
        .select(
            "cluster_id", "process", (col("total") / col("n_hosts")).alias("centre")
        )
    )
    centroid, share = col("centre"), col("share")
    squared_norms_df = centroids_df.groupBy("cluster_id").agg(
        F.sum(centroid * centroid).alias("all_squares")
    )
    # Each process missing from the host contributes the square of its centroid value.
    missing_squares = greatest(col("all_squares") - col("own_squares"), lit(0.0))
    return (
        shares_df.join(centroids_df, ["cluster_id", "process"])
        .groupBy("host", "n_lines", "cluster_id")
        .agg(
            F.sum((share - centroid) * (share - centroid)).alias("on_own"),
            F.sum(centroid * centroid).alias("own_squares"),
        )
        .join(broadcast(squared_norms_df), "cluster_id")
        .select(
            "host",
            "n_lines",
            "cluster_id",
            sqrt(col("on_own") + missing_squares).alias("distance"),
        )
    )
