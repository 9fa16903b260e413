"""Compute exact near-duplicate counts within groups of similar sets, without materializing a row per pair.

Each group is split into blocks. One task computes the intersection sizes for a pair of blocks (a tile)
as a matrix product.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from hostlens.llm.frames import DIGEST_COLUMNS
from hostlens.llm.tables import store
from hostlens.plans.joins import lookup_join, repartition_for_fanout

_BLOCK_SETS = 512
_SHINGLES_PER_BLOCK = 1 << 18
_MAX_CELLS_PER_BATCH = 1 << 21


def count_near_duplicates(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each member's near-duplicate count as ``linked_copies``.

    This is the sum of ``copies`` over the other members with the same ``label`` whose Jaccard similarity
    to it is at least ``threshold``. Both inputs must be unique on ``DIGEST_COLUMNS``. ``members`` provides
    ``n_shingles``, and ``shingle_sets`` provides ``segments``.
    """

    def count_tile_links(key: tuple, table: pa.Table) -> pa.Table:
        left_mask, right_mask = (
            table["block"].to_numpy() == block.as_py() for block in key[1:]
        )
        sizes = pc.list_value_length(table["shingles"]).to_numpy().astype(np.int64)
        copies = table["copies"].to_numpy()
        intersections = _compute_intersection_sizes(
            pc.list_flatten(table["shingles"]).to_numpy(), sizes, left_mask, right_mask
        )
        unions = sizes[left_mask, None] + sizes[right_mask] - intersections
        adjacency = (
            intersections * threshold.denominator >= unions * threshold.numerator
        )
        if key[1] == key[2]:
            np.fill_diagonal(adjacency, False)
        link_counts = np.zeros(len(table), np.int64)
        link_counts[left_mask], link_counts[right_mask] = (
            adjacency @ copies[right_mask],
            copies[left_mask] @ adjacency,
        )
        return table.select(DIGEST_COLUMNS).append_column(
            "found", pa.array(link_counts)
        )

    num_blocks = ceil(
        greatest(count("*") / _BLOCK_SETS, F.sum("n_shingles") / _SHINGLES_PER_BLOCK)
    )
    members_with_blocks = lookup_join(
        members,
        store(members.groupBy("label").agg(num_blocks.alias("blocks"))),
        ["label"],
    )
    tiles = (
        members_with_blocks.join(
            shingle_sets.select(
                *DIGEST_COLUMNS, flatten("segments").alias("shingles")
            ).hint("merge"),
            DIGEST_COLUMNS,
        )
        .withColumn("block", pmod(DIGEST_COLUMNS[0], "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
    )
    tile_keys = ("label", "low", "high")
    schema = ", ".join(f"{name} bigint" for name in (*DIGEST_COLUMNS, "found"))
    tile_counts = (
        repartition_for_fanout(tiles, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(count_tile_links, schema)
    )
    return store(
        tile_counts.groupBy(*DIGEST_COLUMNS).agg(F.sum("found").alias("linked_copies"))
    )


def _compute_intersection_sizes(
    shingles: np.ndarray,
    sizes: np.ndarray,
    left_mask: np.ndarray,
    right_mask: np.ndarray,
) -> np.ndarray:
    """Return the intersection size of each left set with each right set. ``shingles`` holds the concatenated sets."""
    _, shingle_ids, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[shingle_ids] > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    columns = (np.cumsum(frequencies > 1) - 1)[shingle_ids[is_shared]]
    num_shared = np.count_nonzero(frequencies > 1)
    batch_width = _MAX_CELLS_PER_BATCH // len(sizes)
    intersections = np.zeros((left_mask.sum(), right_mask.sum()), np.int64)
    for start in range(0, num_shared, batch_width):
        in_batch = (columns >= start) & (columns < start + batch_width)
        # Per-batch counts are small enough to be exact in float32.
        incidence = np.zeros(
            (len(sizes), min(batch_width, num_shared - start)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersections += (incidence[left_mask] @ incidence[right_mask].T).astype(
            np.int64
        )
    return intersections
