"""Range partitioning that scales the partition count with the data size, keeping each task's input bounded."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    lit,
    rand,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from hostlens.plans.joins import estimate_row_bytes, repartition_for_fanout
from hostlens.plans.scratch import materialize
from hostlens.session import TASK_BYTES, get_size_limit

WEIGHT_COLUMN = "_weight"

_SAMPLES_PER_RANGE = 200
# When a task sorts its whole range, the largest range must be close to the average, even with few ranges.
_SAMPLES_PER_SORTED_RANGE = 1_000
_SORTED_RANGES_PER_CORE = 2


class _RangeBounds(NamedTuple):
    """The number of ranges and the sorted array of their lower bounds."""

    n_ranges: int
    firsts: Column

    def counted(
        self, df: DataFrame, output_col: str, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        """Add the index of the last range whose lower bound satisfies ``predicate``, or 0, using binary search."""
        df = df.withColumn(output_col, lit(0))
        for power in reversed(range((self.n_ranges - 1).bit_length())):
            probe_index = col(output_col) + 2**power
            bound = get(self.firsts, probe_index)
            df = df.withColumn(
                output_col,
                when(bound.isNotNull() & predicate(bound), probe_index).otherwise(
                    col(output_col)
                ),
            )
        return df

    def placed(self, df: DataFrame, key: Column) -> DataFrame:
        """Add a ``_range`` column with the index of the range that contains each row's key."""
        return self.counted(
            df.withColumn("_key", key), "_range", lambda bound: bound <= col("_key")
        ).drop("_key")


def with_sample_weights(
    df: DataFrame, samples_per_range: int = _SAMPLES_PER_RANGE
) -> DataFrame:
    """Sample rows for computing range bounds.

    ``WEIGHT_COLUMN`` holds the number of bytes that a sampled row represents, and is null for all other rows.
    """
    # A sampled row represents a fixed fraction of a range, or its own size if that is larger.
    row_bytes = estimate_row_bytes(df.schema)
    weight = greatest(
        row_bytes, lit(get_size_limit(df.sparkSession, TASK_BYTES) / samples_per_range)
    )
    return df.withColumn(WEIGHT_COLUMN, when(rand(0) * weight < row_bytes, weight))


def range_partition_by_size(
    df: DataFrame,
    keys: Sequence[str],
    pre_shuffle: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Range-partition ``df`` by ``keys``; a large table gets one partition per ``TASK_BYTES``.

    A single sampling pass before the shuffle determines both the number of ranges and their bounds.
    ``pre_shuffle`` may transform non-key columns before the shuffle, and is not run for the sampling pass.
    """
    key = struct(*keys)
    range_bytes = max(get_size_limit(df.sparkSession, TASK_BYTES), 1 << 20)
    bounds = _compute_range_bounds(
        with_sample_weights(df, _SAMPLES_PER_SORTED_RANGE),
        key,
        range_bytes,
        _SORTED_RANGES_PER_CORE,
    )
    if pre_shuffle is not None:
        df = pre_shuffle(df)
    return (
        bounds.placed(df, key).repartitionById(bounds.n_ranges, "_range").drop("_range")
    )


def range_partition_with_entries(
    df: DataFrame,
    entries: DataFrame,
    group_col: str,
    order_by: Sequence[Column],
    range_bytes: int,
    pack: Callable[[DataFrame], DataFrame] | None = None,
    sample_df: DataFrame | None = None,
) -> DataFrame:
    """Range-partition ``df`` by ``group_col`` and ``order_by``, replicating ``entries`` to their group's ranges.

    The result has the columns of both tables, null where a row's source table lacks them. A range holds about
    ``range_bytes``, excluding replicated entries. The rows are shuffled once and never materialized. Before the
    shuffle, ``pack`` may merge rows that are adjacent in this order into one row with the key of the first.

    Computing the bounds scans ``df``, unless ``sample_df`` already provides the sampled keys and weights.
    """
    key = struct(
        group_col, *(column.alias(f"_order{i}") for i, column in enumerate(order_by))
    )
    unsampled_df = df if sample_df is None else df.limit(0)
    weighted_df = with_sample_weights(
        unsampled_df.unionByName(entries, allowMissingColumns=True)
    )
    if sample_df is not None:
        weighted_df = weighted_df.unionByName(sample_df, allowMissingColumns=True)
    bounds = _compute_range_bounds(weighted_df, key, range_bytes)
    if pack is not None:
        df = pack(df)

    # Wrap the group in a struct so that null compares as the smallest value.
    group_key = struct(group_col)
    replicas = repartition_for_fanout(entries, *entries.columns)
    replicas = bounds.counted(
        replicas,
        "_first",
        lambda bound: struct(bound[group_col].alias(group_col)) < group_key,
    )
    replicas = bounds.counted(
        replicas,
        "_last",
        lambda bound: struct(bound[group_col].alias(group_col)) <= group_key,
    )
    replicas = replicas.select(
        *entries.columns, explode(sequence("_first", "_last")).alias("_range")
    )
    combined_df = bounds.placed(df, key).unionByName(replicas, allowMissingColumns=True)
    return combined_df.repartitionById(bounds.n_ranges, "_range").drop("_range")


def _compute_range_bounds(
    weighted_df: DataFrame, key: Column, range_bytes: int, min_ranges_per_core: int = 1
) -> _RangeBounds:
    """Compute bounds from the sampled rows for ranges of about ``range_bytes``, or smaller to use all cores."""
    spark = weighted_df.sparkSession
    metrics = Observation()
    sample_df = weighted_df.filter(col(WEIGHT_COLUMN).isNotNull()).select(
        key.alias("key"), WEIGHT_COLUMN
    )
    sampled_keys = materialize(
        sample_df.observe(
            metrics, count("*").alias("n_keys"), F.sum(WEIGHT_COLUMN).alias("bytes")
        )
    )
    ranges_for_size = math.ceil((metrics.get["bytes"] or 0) / range_bytes)
    n_ranges = (
        min(
            max(
                ranges_for_size,
                min_ranges_per_core * spark.sparkContext.defaultParallelism,
            ),
            metrics.get["n_keys"],
        )
        or 1
    )
    ranges = sampled_keys.repartitionByRange(n_ranges, "key").withColumn(
        "range", spark_partition_id()
    )
    lower_bounds = ranges.groupBy("range").agg(F.min("key").alias("key"))
    bounds_table = (
        lower_bounds.coalesce(1)
        .agg(sort_array(collect_list("key")).alias("firsts"))
        .toArrow()
    )
    # There may be fewer ranges than requested, for example when there are duplicate keys.
    return _RangeBounds(
        len(bounds_table["firsts"][0]) or 1,
        spark.createDataFrame(bounds_table).scalar(),
    )
