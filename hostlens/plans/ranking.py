"""Rank and number rows within groups without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from hostlens.plans.scratch import materialize


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank in ``output_col``.

    Spark also applies a ``row_number`` filter before the shuffle, so each input partition
    shuffles at most ``k`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return (
        df.withColumn(output_col, rank)
        .filter(col(output_col) <= k)
        .withColumn(output_col, col(output_col).cast("long"))
    )


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 0,
) -> DataFrame:
    """Assign consecutive row numbers within each group. ``order_by`` must have no ties.

    Range partitioning splits large groups into blocks that are sorted in parallel.
    """
    keys = [*group_cols, *order_by]
    sorted_df = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumns(
            {"_block": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    materialized_df = materialize(sorted_df)
    return (
        materialized_df.join(
            compute_block_offsets(
                materialized_df, group_cols, "_block", "_serial", start
            ),
            [*group_cols, "_block"],
        )
        .withColumn(output_col, col("_serial") + col("_shift"))
        .drop("_block", "_serial", "_shift")
    )


def compute_block_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    block_col: str,
    serial: str,
    start: int = 0,
) -> DataFrame:
    """Compute, per group and block, the ``_shift`` that maps consecutive ``serial`` values to group row numbers.

    The running total is computed over one row per block.
    """
    block_sizes = df.groupBy(*group_cols, block_col).agg(
        count("*").alias("_size"), F.min(serial).alias("_first")
    )
    rows_before = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy(block_col)
    ) - col("_size")
    return block_sizes.select(
        *group_cols, block_col, (rows_before - col("_first") + start).alias("_shift")
    )
