"""Top-k vector search using tiled matrix multiplication.

Queries and candidates are hash-partitioned into blocks of bounded size. Each task multiplies one
query block by one candidate block and keeps ``k`` candidates per query, so the full score matrix
is never materialized and neither input has to fit on one machine.
"""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_set,
    desc,
    explode,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from hostlens.plans.joins import repartition_for_fanout
from hostlens.plans.ranking import top_k

MAX_CELLS = 65_536

_VECTORS_PER_BLOCK = 16_384
_SCORES_PER_BATCH = 1 << 20
_MIN_SCORES_PER_TASK = 1 << 22
_MATCH_SCHEMA = "query_id bigint, candidate_id bigint, score double"


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    excluded: DataFrame,
    k: int,
    block_size: int = _VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` candidates by dot product for each query, breaking ties by lowest ID.

    ``queries`` has columns ``cell``, ``query_id`` and ``vector``; ``candidates`` has ``cell``,
    ``candidate_id`` and ``vector``. Each query is scored against all candidates in every cell it is
    assigned to, except for the (``query_id``, ``candidate_id``) pairs in ``excluded``. Cell IDs must be
    in ``[0, MAX_CELLS)``, and each candidate must belong to exactly one cell. The result contains both
    IDs, ``score`` and ``match_rank``.
    """
    num_query_blocks, num_candidate_blocks = _count_blocks_per_cell(
        queries, candidates, block_size
    )
    tile_key = ("cell", "query_block", "candidate_block")

    candidates_with_block = candidates.withColumn(
        "candidate_block", pmod(xxhash64("candidate_id"), num_candidate_blocks)
    )
    exclusions_by_block = (
        excluded.join(
            candidates_with_block.select("candidate_id", "cell", "candidate_block"),
            "candidate_id",
        )
        .groupBy("query_id", "cell", "candidate_block")
        .agg(collect_set("candidate_id").alias("barred"))
    )
    query_tiles = (
        queries.withColumn("query_block", pmod(xxhash64("query_id"), num_query_blocks))
        .withColumn("candidate_block", _explode_range(num_candidate_blocks))
        .join(exclusions_by_block, ["query_id", "cell", "candidate_block"], "left")
        .select(*tile_key, "query_id", "vector", "barred")
    )
    candidate_tiles = (
        repartition_for_fanout(candidates_with_block, "candidate_id")
        .withColumn("query_block", _explode_range(num_query_blocks))
        .select(*tile_key, "candidate_id", "vector")
    )
    matches = (
        repartition_for_fanout(query_tiles, *tile_key)
        .groupBy(*tile_key)
        .cogroup(repartition_for_fanout(candidate_tiles, *tile_key).groupBy(*tile_key))
        .applyInArrow(lambda left, right: _search_tile(left, right, k), _MATCH_SCHEMA)
    )
    return top_k(
        matches, ["query_id"], [desc("score"), "candidate_id"], k, "match_rank"
    )


def _count_blocks_per_cell(
    queries: DataFrame, candidates: DataFrame, block_size: int
) -> tuple[Column, Column]:
    """Return column expressions for the number of query blocks and candidate blocks in each row's cell."""
    tagged_cells = queries.select("cell", lit(0).alias("side")).union(
        candidates.select("cell", lit(1))
    )
    counts = tagged_cells.groupBy("side", "cell").count().collect()
    cell_sizes = np.ones((2, 1 + max((row.cell for row in counts), default=0)))
    for side, cell, count in counts:
        cell_sizes[side, cell] = count

    # For parallelism, give a large enough cell one query block per core, even if its queries would fit in fewer.
    num_cores = queries.sparkSession.sparkContext.defaultParallelism
    block_counts = cell_sizes / block_size
    block_counts[0] = np.maximum(
        block_counts[0],
        np.minimum(cell_sizes.prod(axis=0) / _MIN_SCORES_PER_TASK, num_cores),
    )
    lookup = from_json(
        lit(json.dumps(np.ceil(block_counts).astype(int).tolist())),
        "array<array<bigint>>",
    )
    return get(lookup[0], "cell"), get(lookup[1], "cell")


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a float64 matrix."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` matches in a candidate block for each query in a query block."""
    results = [
        pa.table(
            {
                "query_id": np.empty(0, np.int64),
                "candidate_id": np.empty(0, np.int64),
                "score": np.empty(0),
            }
        )
    ]
    if candidates.num_rows:
        candidates = candidates.sort_by("candidate_id")
        ids = np.asarray(candidates["candidate_id"], dtype=np.int64)
        vectors = as_matrix(candidates["vector"])
        step = max(1, _SCORES_PER_BATCH // len(ids))
        results += [
            _search_top_k(queries.slice(start, step), ids, vectors, k)
            for start in range(0, queries.num_rows, step)
        ]
    return pa.concat_tables(results)


def _search_top_k(
    queries: pa.Table, candidate_ids: np.ndarray, candidate_vectors: np.ndarray, k: int
) -> pa.Table:
    query_vectors = as_matrix(queries["vector"])
    scores = query_vectors @ candidate_vectors.T
    excluded = queries["barred"].combine_chunks()
    scores[
        np.asarray(excluded.value_parent_indices()),
        np.searchsorted(candidate_ids, np.asarray(excluded.flatten())),
    ] = -np.inf

    # BLAS does not guarantee summation order, which would make tie-breaking nondeterministic. Recompute
    # in a fixed order every score that is above the k-th highest or within floating-point error of it.
    kth_index = max(0, len(candidate_ids) - k)
    tolerance = (
        1e-12
        * np.linalg.norm(query_vectors, axis=1)
        * np.linalg.norm(candidate_vectors, axis=1).max()
    )
    threshold = np.maximum(
        np.partition(scores, kth_index, axis=1)[:, kth_index] - tolerance,
        np.finfo(np.float64).min,
    )
    rows, columns = np.nonzero(scores >= threshold[:, None])
    final_scores = np.zeros(len(rows))
    for dimension in range(query_vectors.shape[1]):
        final_scores += (
            query_vectors[rows, dimension] * candidate_vectors[columns, dimension]
        )

    order = np.lexsort((columns, -final_scores, rows))
    top_idx = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    query_ids = np.asarray(queries["query_id"], dtype=np.int64)
    return pa.table(
        {
            "query_id": query_ids[rows[top_idx]],
            "candidate_id": candidate_ids[columns[top_idx]],
            "score": final_scores[top_idx],
        }
    )
