"""Evaluate window expressions over neighbouring rows in arbitrarily large groups."""

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lag, lead, when

from hostlens.session import get_shuffle_partitions

_BLOCKS_PER_PARTITION = 4


def filter_by_neighbours(
    df: DataFrame,
    group_cols: Sequence[str],
    block_col: str,
    order_col: str,
    radius: int,
    window_fn: Callable[[WindowSpec], Column],
    output_col: str,
) -> DataFrame:
    """Add ``window_fn(window)`` as ``output_col`` and keep the rows where it is not null.

    Equivalent to one window per group ordered by the unique ``order_col``, provided ``window_fn`` reads
    at most ``radius`` rows in either direction. ``block_col`` splits that order into contiguous blocks.
    Each block is evaluated independently, and only its boundary rows are then re-evaluated across blocks.
    """
    block_window = Window.partitionBy(*group_cols, block_col).orderBy(order_col)

    def is_near_boundary(distance: int) -> Column:
        return (
            lag(order_col, distance).over(block_window).isNull()
            | lead(order_col, distance).over(block_window).isNull()
        )

    # Rows within radius of a boundary have incomplete windows. Recomputing them needs the rows within 2 * radius.
    result = col(output_col)
    is_incomplete = col("_unsure")
    is_context = col("_needed")
    boundary_window = Window.partitionBy(
        *group_cols, when(~is_context, col(block_col))
    ).orderBy(order_col)
    return (
        df.withColumns(
            {
                output_col: window_fn(block_window),
                "_unsure": is_near_boundary(radius),
                "_needed": is_near_boundary(2 * radius),
            }
        )
        .filter(result.isNotNull() | is_context)
        .withColumn(
            output_col,
            when(is_incomplete, window_fn(boundary_window)).otherwise(result),
        )
        .filter(result.isNotNull())
        .drop("_unsure", "_needed")
    )


def with_quantile_blocks(df: DataFrame, order_col: str, output_col: str) -> DataFrame:
    """Bucket a numeric column into contiguous blocks of roughly equal row count, regardless of gaps in its values."""
    n_blocks = _BLOCKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    quantiles = df.approxQuantile(
        order_col, [i / n_blocks for i in range(1, n_blocks)], 0.25 / n_blocks
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=order_col, outputCol=output_col
    ).transform(df)
    # Cast to int: windows and aggregates treat floating-point keys differently, which prevents sharing a shuffle.
    return bucketed_df.withColumn(output_col, col(output_col).cast("int"))
