"""Exact co-occurrence counts computed as a blocked sparse matrix product.

A basket of n items yields n * (n - 1) / 2 pairs, far too many to shuffle as rows. Instead, items are
hashed into blocks and each basket is split into one bounded list per block. A task aggregates the lists
of two blocks into one tile of the count matrix, so it only outputs aggregated cells.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from hostlens.plans.joins import lookup_join, estimate_row_bytes, repartition_for_fanout
from hostlens.plans.scratch import materialize
from hostlens.session import TASK_BYTES, get_size_limit

_ITEMS_PER_BLOCK = 1_024
_INCREMENTS_PER_BATCH = 1 << 21
_MIN_BYTES_PER_TASK = 1 << 18


def shared_basket_counts(
    df: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    min_shared: int = 1,
    block_size: int = _ITEMS_PER_BLOCK,
) -> DataFrame:
    """Count the shared baskets for each pair of items that co-occur in at least ``min_shared`` baskets.

    ``df`` must be unique by basket and item, without nulls, and is scanned more than once. The result
    has ``item_a < item_b``, ``n_both`` and each item's total basket count, ``n_a`` and ``n_b``.
    """
    # A pair that shares two or more baskets also appears outside the largest one. So exclude the largest basket
    # from pair generation, flag its items, and add 1 to the count of each pair whose items are both flagged.
    is_excluded = _in_largest_basket(df, basket_cols) if min_shared > 1 else lit(False)
    basket_items = df.select(
        *basket_cols, col(item_col).alias("item"), is_excluded.alias("set_aside")
    )
    item_counts = materialize(
        basket_items.groupBy("item")
        .agg(count("*").alias("n"), count_if("set_aside").alias("n_aside"))
        .filter(col("n") >= min_shared)
    )
    n_items, list_bytes = (
        item_counts.agg(
            count("*"), F.sum(col("n") * estimate_row_bytes(item_counts.schema))
        )
        .fillna(0)
        .first()
    )
    n_blocks = max(1, math.ceil(n_items / block_size))
    n_shards = _shards_per_tile(
        df.sparkSession, n_blocks, tile_bytes=2 * list_bytes / n_blocks
    )

    tiles = _build_tiles(
        lookup_join(basket_items.filter(~col("set_aside")), item_counts, ["item"]),
        basket_cols,
        n_blocks,
        n_shards,
    )
    item_type = item_counts.schema.simpleString()
    min_tile_count = min_shared if n_shards == 1 else 1
    pair_counts = tiles.applyInArrow(
        lambda key, tile: _count_tile_cooccurrences(
            tile, key[0] == key[1], min_tile_count
        ),
        f"left {item_type}, right {item_type}, counted bigint",
    ).select(
        least("left", "right").alias("a"),
        greatest("left", "right").alias("b"),
        "counted",
    )
    if n_shards > 1:
        pair_counts = pair_counts.groupBy("a", "b").agg(
            F.sum("counted").alias("counted")
        )
    return pair_counts.select(
        col("a.item").alias("item_a"),
        col("b.item").alias("item_b"),
        col("a.n").alias("n_a"),
        col("b.n").alias("n_b"),
        (col("counted") + col("a.n_aside") * col("b.n_aside")).alias("n_both"),
    ).filter(col("n_both") >= min_shared)


def _in_largest_basket(df: DataFrame, basket_cols: Sequence[str]) -> Column:
    largest = df.groupBy(*basket_cols).count().orderBy(desc("count")).first()
    return (
        reduce(and_, (col(key) == largest[key] for key in basket_cols))
        if largest
        else lit(False)
    )


def _shards_per_tile(spark: SparkSession, n_blocks: int, tile_bytes: float) -> int:
    """Return a shard count that fits each shard in a task and uses all cores when there are only a few large tiles."""
    n_tiles = n_blocks * (n_blocks + 1) // 2
    shards_for_parallelism = min(
        spark.sparkContext.defaultParallelism // n_tiles,
        tile_bytes / _MIN_BYTES_PER_TASK,
    )
    return math.ceil(
        max(1, shards_for_parallelism, tile_bytes / get_size_limit(spark, TASK_BYTES))
    )


def _build_tiles(
    basket_items: DataFrame, basket_cols: Sequence[str], n_blocks: int, n_shards: int
) -> GroupedData:
    """Self-join each basket's per-block item lists and group them by block pair, sharded by basket."""
    item_lists = basket_items.groupBy(
        *basket_cols, pmod(xxhash64("item"), lit(n_blocks)).alias("block")
    ).agg(collect_list(struct("item", "n", "n_aside")).alias("items"))
    left = item_lists.withColumnsRenamed({"block": "left_block", "items": "left_items"})
    right = item_lists.withColumnsRenamed(
        {"block": "right_block", "items": "right_items"}
    )
    block_pairs = (
        left.join(right, list(basket_cols))
        .filter(col("left_block") <= col("right_block"))
        .withColumn("shard", pmod(xxhash64(*basket_cols), lit(n_shards)))
        .drop(*basket_cols)
    )
    tile_key = ("left_block", "right_block", "shard")
    return repartition_for_fanout(block_pairs, *tile_key).groupBy(*tile_key)


class _IncidenceMatrix(NamedTuple):
    """A basket-by-item matrix in compressed sparse row (CSR) form, with row lengths instead of offsets."""

    items: pa.Array
    columns: np.ndarray
    lengths: np.ndarray


def _build_incidence_matrix(item_lists: pa.ChunkedArray) -> _IncidenceMatrix:
    item_lists = item_lists.combine_chunks()
    entries = item_lists.flatten()
    codes = (
        entries.field("item").dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    _, first_indices = np.unique(codes, return_index=True)
    return _IncidenceMatrix(
        entries.take(first_indices),
        codes,
        item_lists.value_lengths().to_numpy().astype(np.int64),
    )


def _count_tile_cooccurrences(
    tile: pa.Table, is_diagonal: bool, min_count: int
) -> pa.Table:
    """Multiply the two incidence matrices of a tile and return the cells that can reach ``min_count``."""
    left = _build_incidence_matrix(tile["left_items"])
    right = left if is_diagonal else _build_incidence_matrix(tile["right_items"])
    n_columns = len(right.items)
    counts = np.zeros(len(left.items) * n_columns, dtype=np.int64)

    # For each left entry, add its basket's row of the right matrix to the counts for that entry's item.
    row_starts = np.repeat(np.cumsum(right.lengths) - right.lengths, left.lengths)
    row_lengths = np.repeat(right.lengths, left.lengths)
    batch_ids = np.cumsum(row_lengths) // _INCREMENTS_PER_BATCH
    for entries in np.split(
        np.arange(len(row_lengths)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        lengths = row_lengths[entries]
        right_indices = np.arange(lengths.sum()) + np.repeat(
            row_starts[entries] - np.cumsum(lengths) + lengths, lengths
        )
        cell_indices = (
            np.repeat(left.columns[entries] * n_columns, lengths)
            + right.columns[right_indices]
        )
        counts += np.bincount(cell_indices, minlength=len(counts))

    counts = counts.reshape(-1, n_columns)
    if is_diagonal:
        counts = np.triu(counts, k=1)
    excluded_counts = np.outer(
        left.items.field("n_aside"), right.items.field("n_aside")
    )
    rows, columns = np.nonzero((counts > 0) & (counts + excluded_counts >= min_count))
    return pa.table(
        {
            "left": left.items.take(rows),
            "right": right.items.take(columns),
            "counted": counts[rows, columns],
        }
    )
