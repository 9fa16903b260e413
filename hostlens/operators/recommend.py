"""Top-k recommendations, item-item similarity and nearest-neighbour search over users."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    inline,
    lit,
    sqrt,
    struct,
    xxhash64,
)

from hostlens.functions.vectors import dot, normalize_vector
from hostlens.operators.ratings import rating_pairs
from hostlens.plans.overlap import shared_basket_counts
from hostlens.plans.ranking import top_k
from hostlens.plans.scratch import materialize
from hostlens.plans.vector_search import MAX_CELLS, as_matrix, find_top_k_matches
from hostlens.sources.models import FactorModel, get_vector_length

_SIMILARITIES_PER_BATCH = 1 << 22


def top_products_per_user(
    model: FactorModel, rated: DataFrame, k: int = 10
) -> DataFrame:
    """Return the exact top ``k`` products for every user in the model, excluding the pairs in ``rated``."""
    single_cell = lit(0).alias("cell")
    users = model.users.select(single_cell, "user_id", "features").toDF(
        "cell", "query_id", "vector"
    )
    products = model.products.select(single_cell, "product_id", "features").toDF(
        "cell", "candidate_id", "vector"
    )
    matches = find_top_k_matches(
        users, products, rating_pairs(rated).toDF("query_id", "candidate_id"), k
    )
    return matches.select(
        col("query_id").alias("user_id"),
        col("match_rank").alias("product_rank"),
        col("candidate_id").alias("product_id"),
        col("score").alias("prediction"),
    )


def co_rated_products(
    ratings: DataFrame, k: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return the ``k`` most similar products for each product, by the exact Jaccard index of their raters."""
    user_products = materialize(rating_pairs(ratings).dropna().distinct())
    product_pairs = shared_basket_counts(
        user_products, ["user_id"], "product_id", min_shared
    )
    symmetric_pairs = array(
        struct(
            col("item_a").alias("product_id"), col("item_b").alias("other_product_id")
        ),
        struct(
            col("item_b").alias("product_id"), col("item_a").alias("other_product_id")
        ),
    )
    jaccard = col("n_both") / (col("n_a") + col("n_b") - col("n_both"))
    similarities = product_pairs.select(
        inline(symmetric_pairs), "n_both", jaccard.alias("jaccard")
    )
    return top_k(
        similarities,
        ["product_id"],
        [desc("jaccard"), "other_product_id"],
        k,
        "partner_rank",
    ).select("product_id", "partner_rank", "other_product_id", "n_both", "jaccard")


def approx_similar_users(users: DataFrame, k: int = 10, probes: int = 16) -> DataFrame:
    """Find each user's approximate ``k`` nearest neighbours by cosine similarity of ``features``.

    Uses an inverted file (IVF) index with about sqrt(n) users as landmarks. Each user is indexed in the
    nearest landmark's cell and searches the ``probes`` nearest cells, so more probes improve recall. The
    returned similarities are exact. Self-matches and users with an all-zero vector are excluded.
    """
    rank = get_vector_length(users)
    features = col("features")
    norm = col("norm")
    unit_vectors = (
        users.withColumn("norm", sqrt(dot(features, features, rank)))
        .filter(norm > 0)
        .select("user_id", normalize_vector(features, norm, rank).alias("vector"))
    )
    # Ties go to the lower id, so only the first k + 1 users with an identical vector can be returned as neighbours.
    eligible_users = materialize(
        top_k(unit_vectors, ["vector"], ["user_id"], k + 1, "copy")
    )
    distinct_vectors = eligible_users.filter(col("copy") == 1)
    n_landmarks = min(MAX_CELLS, math.ceil(math.sqrt(distinct_vectors.count())))
    landmarks = (
        distinct_vectors.orderBy(xxhash64("user_id"))
        .limit(n_landmarks)
        .toArrow()["vector"]
    )

    queries = _assign_to_landmarks(unit_vectors, landmarks, probes).withColumnRenamed(
        "user_id", "query_id"
    )
    candidates = _assign_to_landmarks(eligible_users, landmarks, 1).withColumnRenamed(
        "user_id", "candidate_id"
    )
    self_pairs = candidates.select(
        col("candidate_id").alias("query_id"), "candidate_id"
    )
    return find_top_k_matches(queries, candidates, self_pairs, k).select(
        col("query_id").alias("user_id"),
        col("match_rank").alias("neighbour_rank"),
        col("candidate_id").alias("other_user_id"),
        col("score").alias("similarity"),
    )


def _assign_to_landmarks(
    unit_vectors: DataFrame, landmarks: pa.ChunkedArray, n_nearest: int
) -> DataFrame:
    """Return a row for each of a user's ``n_nearest`` landmarks, with the landmark's index as ``cell``."""
    n_nearest = min(n_nearest, len(landmarks))

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            landmark_matrix = as_matrix(landmarks).T
            chunk_size = _SIMILARITIES_PER_BATCH // len(landmarks)
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                nearest = np.argpartition(
                    -as_matrix(chunk["vector"]) @ landmark_matrix, n_nearest - 1, axis=1
                )[:, :n_nearest]
                cells = pa.FixedSizeListArray.from_arrays(
                    nearest.ravel(), n_nearest
                ).cast(pa.list_(pa.int32()))
                yield chunk.append_column("cells", cells)

    schema = "user_id bigint, vector array<double>, cells array<int>"
    assignments = materialize(
        unit_vectors.select("user_id", "vector").mapInArrow(assign_cells, schema)
    )
    return assignments.select(explode("cells").alias("cell"), "user_id", "vector")
