"""Least-squares updates of a factor model, for use cases that Spark's built-in ALS doesn't support.

With the user factors held fixed, each product vector is the solution of a small linear system, and vice versa.
The terms of that system are plain sums over ratings, so Spark aggregates them map-side. This limits skew:
even a product with a third of all ratings is shuffled as only a few partial sums.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from hostlens.operators.ratings import aggregate_rating_pairs
from hostlens.plans.joins import LookupJoiner, lookup_join
from hostlens.plans.scratch import materialize
from hostlens.plans.vector_search import as_matrix
from hostlens.sources.models import FactorModel

DEFAULT_REG = 0.01
SOLUTION_COLUMNS = "features array<double>, n_ratings bigint, squared_error double"


def solve_vectors(pair_stats: DataFrame, key: str, rank: int, reg: float) -> DataFrame:
    """Fit one factor vector per ``key`` by ridge regression of ``mean_rating`` on ``features``.

    ``pair_stats`` holds ``aggregate_rating_pairs`` rows joined to the fixed ``features``. The L2 penalty
    is ``reg`` per rating. The result has ``key`` and the ``SOLUTION_COLUMNS``.
    """
    moments_sql = ", ".join(f"sum(weight * mean_rating * x{i})" for i in range(rank))
    normal_equations = (
        _expand_features(pair_stats, rank)
        .groupBy(col(key).cast("long").alias(key))
        .agg(
            _gram_sums(rank).alias("gram"),
            expr(f"array({moments_sql}) AS moments"),
            expr("sum(n_ratings) AS n_ratings"),
            expr("sum(scatter + weight * mean_rating * mean_rating) AS squares"),
        )
    )

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            a = _to_symmetric_matrices(as_matrix(batch["gram"]), rank)
            b = as_matrix(batch["moments"])
            penalty = reg * batch["n_ratings"].to_numpy()[:, None, None] * np.eye(rank)
            x = np.linalg.solve(a + penalty, b[:, :, None])[:, :, 0]
            error = (
                batch["squares"].to_numpy()
                - 2 * np.einsum("ni,ni->n", x, b)
                + np.einsum("ni,nij,nj->n", x, a, x)
            )
            vectors = pa.FixedSizeListArray.from_arrays(x.ravel(), rank).cast(
                pa.list_(pa.float64())
            )
            yield pa.record_batch(
                {
                    key: batch[key],
                    "features": vectors,
                    "n_ratings": batch["n_ratings"],
                    "squared_error": error,
                }
            )

    return normal_equations.mapInArrow(
        solve_batches, f"{key} bigint, {SOLUTION_COLUMNS}"
    )


def _expand_features(vectors: DataFrame, rank: int) -> DataFrame:
    feature_exprs = (f"double(features[{i}]) AS x{i}" for i in range(rank))
    return vectors.selectExpr("*", "double(n_ratings) AS weight", *feature_exprs)


def _gram_sums(rank: int) -> Column:
    """Return the upper triangle of the Gram matrix, the weighted sum of the vectors' outer products."""
    sums_sql = ", ".join(
        f"sum(weight * x{i} * x{j})" for i, j in zip(*np.triu_indices(rank))
    )
    return expr(f"array({sums_sql})")


def _to_symmetric_matrices(upper_triangles: np.ndarray, rank: int) -> np.ndarray:
    rows, columns = np.triu_indices(rank)
    matrices = np.empty((len(upper_triangles), rank, rank))
    matrices[:, rows, columns] = matrices[:, columns, rows] = upper_triangles
    return matrices


class AlsSolver:
    """Run the user and product steps of alternating least squares over the ratings of the given ``products``."""

    def __init__(self, ratings: DataFrame, products: DataFrame, rank: int, reg: float):
        self._rank, self._reg = rank, reg
        vectors = products.select("product_id", "features")
        pair_stats = lookup_join(
            aggregate_rating_pairs(ratings), vectors, ["product_id"], "left_semi"
        )
        # Range partitioning co-locates each user's pairs to reduce partial aggregates, but still splits skewed users.
        self._terms = materialize(
            pair_stats.repartitionByRange("user_id", "product_id")
        )
        self._lookups = {}

    def solve_users(self, products: DataFrame) -> DataFrame:
        """Solve for every user's vector, holding the product vectors fixed."""
        return self._solve("user_id", "product_id", products)

    def solve_products(self, users: DataFrame) -> DataFrame:
        """Solve for every rated product's vector, holding the user vectors fixed."""
        return self._solve("product_id", "user_id", users)

    def _solve(self, key: str, fixed_key: str, fixed_factors: DataFrame) -> DataFrame:
        vectors = fixed_factors.select(fixed_key, "features")
        if fixed_key not in self._lookups:
            self._lookups[fixed_key] = LookupJoiner(self._terms, vectors, [fixed_key])
        return solve_vectors(
            self._lookups[fixed_key].join(vectors), key, self._rank, self._reg
        )


def fold_in_users(
    ratings: DataFrame, model: FactorModel, reg: float = DEFAULT_REG
) -> DataFrame:
    """Fit vectors for users missing from the model, using their ratings of products that are in the model."""
    new_user_ratings = lookup_join(
        ratings, model.users.select("user_id"), ["user_id"], "left_anti"
    )
    pair_stats = lookup_join(
        aggregate_rating_pairs(new_user_ratings), model.products, ["product_id"]
    )
    return solve_vectors(pair_stats, "user_id", model.rank, reg).drop("squared_error")
