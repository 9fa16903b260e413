"""Approximate aggregations using fixed-size sketches, for fleets where exact results are too expensive."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from hostlens.functions.clock import DEFAULT_YEAR, epoch_to_timestamp, seconds_between
from hostlens.operators.errors import error_messages
from hostlens.operators.sessions import session_starts
from hostlens.operators.timeline import filter_timestamped_lines

# 2 ** 14 HyperLogLog registers take at most 16 KB and give a standard error of 0.8%.
_REGISTER_BITS = 14
# A frequent-items sketch that tracks m items has a count error of at most 3.5 / m of the total.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_FANOUT = 256
_DELAY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def user_sketches(logs: DataFrame) -> DataFrame:
    """Compute the exact ``n_sessions`` and a mergeable HLL ``sketch`` of users per log file with a session start."""
    # Hash the user name first, because the sketch ignores empty strings.
    user_hash = xxhash64("user_name")
    return (
        session_starts(logs)
        .groupBy("host", "file_name")
        .agg(
            count("*").alias("n_sessions"),
            hll_sketch_agg(user_hash, _REGISTER_BITS).alias("sketch"),
        )
    )


def approx_distinct_users(sketches: DataFrame) -> DataFrame:
    """Merge ``user_sketches`` into distinct user estimates per host, plus a fleet-wide row with a null host."""
    merge_aggs = (
        coalesce(F.sum("n_sessions"), lit(0)).alias("n_sessions"),
        hll_union_agg("sketch").alias("sketch"),
    )
    host_sketches = sketches.groupBy("host").agg(*merge_aggs)
    return host_sketches.unionByName(
        host_sketches.agg(*merge_aggs), allowMissingColumns=True
    ).select("host", "n_sessions", hll_sketch_estimate("sketch").alias("approx_users"))


def approx_frequent_errors(
    logs: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the messages that make up at least ``min_share`` of the fleet's errors, in one pass and fixed memory.

    Counts are accurate to within ``error`` times the total. There are no false negatives, and no
    message with a share below ``min_share - 2 * error`` is reported.
    """
    cutoff = min_share - error
    if cutoff <= 0:
        raise ValueError("error must be smaller than min_share")
    top_k = math.ceil(2 / cutoff)
    max_items_tracked = max(top_k, math.ceil(_FREQUENT_ITEMS_ERROR / error))
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("message"), lit(max_items_tracked)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
    )
    frequent_items = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    # Merge the per-task sketches in two stages to bound the number that reach the final task.
    # The second stage groups by a constant because Spark's ungrouped merge fails on an empty partition.
    return (
        error_messages(logs.filter(col("line").contains(col("host"))))
        .withColumn("branch", spark_partition_id() % _MERGE_FANOUT)
        .groupBy("branch")
        .agg(partial_sketch.alias("sketch"), count("*").alias("n_total"))
        .groupBy(lit("fleet"))
        .agg(merged_sketch.alias("sketch"), F.sum("n_total").alias("n_total"))
        .select(inline(frequent_items).alias("message", "approx_n"), "n_total")
        .filter(col("approx_n") >= col("n_total") * cutoff)
    )


def approx_delivery_delays(
    logs: DataFrame, rank_error: float = 0.001, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Estimate each host's p50, p95 and p99 delivery latency to the collector, in seconds."""
    delay = seconds_between(epoch_to_timestamp(col("second")), col("received_at"))
    quantiles = percentile_approx(
        delay, list(_DELAY_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        filter_timestamped_lines(logs.filter(col("received_at").isNotNull()), year)
        .groupBy("host")
        .agg(count("*").alias("n_lines"), quantiles.alias("quantiles"))
        .select(
            "host",
            "n_lines",
            *(
                col("quantiles")[i].alias(name)
                for i, name in enumerate(_DELAY_QUANTILES)
            )
        )
    )
