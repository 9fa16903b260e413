"""Train matrix factorization models with alternating least squares (ALS)."""

import math
import warnings
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from hostlens.operators.least_squares import DEFAULT_REG, AlsSolver
from hostlens.operators.ratings import PAIR_KEY, filter_complete_ratings
from hostlens.plans.joins import lookup_join
from hostlens.plans.ranking import number_rows
from hostlens.plans.scratch import enable_checkpoints, materialize
from hostlens.session import TASK_ROWS, get_size_limit
from hostlens.sources.models import FactorModel

_INT32_RANGE = range(-(2**31), 2**31)
_RATINGS_PER_BLOCK_PAIR = 20_000
_RATINGS_PER_BLOCK = 10_000_000
_MAX_BLOCKS_FOR_PARALLELISM = 8

SOLVERS = ("blocks", "sums")


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. ``reg`` is the regularization penalty per rating.

    The ``solver`` is never selected automatically, because the two initialize factors differently and
    so produce different models. ``blocks`` is Spark's ALS, which holds all ratings of a user or product
    in one task. ``sums`` pre-aggregates the same normal equations before the shuffle; it is slower, but
    handles skew, where one product or user has a large share of all ratings.
    """

    rank: int = 10
    iterations: int = 10
    reg: float = DEFAULT_REG
    seed: int = 42
    solver: Literal["blocks", "sums"] = "blocks"

    def __post_init__(self):
        if self.rank < 1 or self.iterations < 1 or self.reg <= 0:
            raise ValueError(f"rank, iterations and reg must be positive: {self}")
        if self.solver not in SOLVERS:
            raise ValueError(f"the solver must be one of {SOLVERS}")


def choose_num_blocks(n_ratings: int) -> int:
    """Choose the number of user and product blocks for Spark's ALS.

    Every iteration sends a factor vector to each block that has one of its ratings, so more blocks mean
    a larger shuffle. Beyond a small cap, blocks are added only as needed for each to fit in a task.
    """
    blocks_for_parallelism = min(
        math.sqrt(n_ratings / _RATINGS_PER_BLOCK_PAIR), _MAX_BLOCKS_FOR_PARALLELISM
    )
    return math.ceil(max(blocks_for_parallelism, n_ratings / _RATINGS_PER_BLOCK))


class TrainingSet:
    """The complete rows of a ratings table, preprocessed once and reusable across fits.

    Spark's ALS supports only 32-bit ids, so wider ids are mapped to dense 32-bit codes.
    """

    def __init__(self, ratings: DataFrame):
        self._ratings = filter_complete_ratings(ratings).select(*PAIR_KEY, "rating")
        self._task_rows = get_size_limit(ratings.sparkSession, TASK_ROWS)
        fits_32_bits = (least(*PAIR_KEY) >= _INT32_RANGE[0]) & (
            greatest(*PAIR_KEY) <= _INT32_RANGE[-1]
        )
        self.size, self.mean, has_wide_ids = self._ratings.agg(
            count("*"), avg("rating"), bool_or(~fits_32_bits)
        ).first()
        # The block count depends only on the data, so a seed gives the same model on any cluster.
        self._n_blocks = choose_num_blocks(self.size)
        self._codes = self._number_ids() if has_wide_ids else {}
        self._encoded = self._ratings
        for key, id_mapping in self._codes.items():
            self._encoded = (
                lookup_join(self._encoded, id_mapping, [key])
                .withColumn(key, col("code"))
                .drop("code")
            )
        self._is_skewed = self.size > self._task_rows and any(
            map(self._overfills_a_block, PAIR_KEY)
        )

    def fit(self, settings: AlsSettings = AlsSettings()) -> FactorModel:
        """Fit a factor model. Duplicate ratings count as separate observations."""
        if self.size == 0:
            null_features = lit(None).cast("array<float>").alias("features")
            return FactorModel(
                *(self._ratings.select(key, null_features) for key in PAIR_KEY),
                settings.rank,
            )
        return (
            self._fit_by_aggregation(settings)
            if settings.solver == "sums"
            else self._fit_in_blocks(settings)
        )

    def _overfills_a_block(self, key: str) -> bool:
        block_sizes = self._encoded.groupBy(pmod(key, lit(self._n_blocks))).count()
        return (
            block_sizes.agg(F.max("count")).first()[0]
            > self.size / self._n_blocks + self._task_rows
        )

    def _number_ids(self) -> dict[str, DataFrame]:
        """Build a lookup table for each id column that maps its ids to a 32-bit ``code``."""
        ids = self._ratings.unpivot([], list(PAIR_KEY), "side", "wide_id").distinct()
        codes = materialize(
            number_rows(ids, ["side"], ["wide_id"], "code", start=_INT32_RANGE[0])
        )
        return {
            key: codes.filter(col("side") == key).select(
                col("wide_id").alias(key), "code"
            )
            for key in PAIR_KEY
        }

    def _fit_in_blocks(self, settings: AlsSettings) -> FactorModel:
        if self._is_skewed:
            warnings.warn(
                "some users or products overfill their block; consider the solver 'sums'",
                stacklevel=2,
            )
        enable_checkpoints(self._encoded.sparkSession)
        als_model = ALS(
            rank=settings.rank,
            maxIter=settings.iterations,
            regParam=settings.reg,
            seed=settings.seed,
            numUserBlocks=self._n_blocks,
            numItemBlocks=self._n_blocks,
            userCol="user_id",
            itemCol="product_id",
        ).fit(self._encoded)
        users = self._decoded("user_id", als_model.userFactors)
        products = self._decoded("product_id", als_model.itemFactors)
        return FactorModel(users, products, settings.rank)

    def _decoded(self, key: str, factors: DataFrame) -> DataFrame:
        if key in self._codes:
            return factors.join(self._codes[key], col("id") == col("code")).select(
                key, "features"
            )
        return factors.select(col("id").cast("long").alias(key), "features")

    def _fit_by_aggregation(self, settings: AlsSettings) -> FactorModel:
        noise = [
            xxhash64("product_id", lit(settings.seed), lit(i)) / 2.0**63
            for i in range(1, settings.rank)
        ]
        # A constant first component lets the first step fit each user's mean, which speeds up convergence.
        initial_features = array(
            lit(1.0), *(component / settings.rank for component in noise)
        )
        products = materialize(
            self._ratings.select("product_id")
            .distinct()
            .withColumn("features", initial_features)
        )
        solver = AlsSolver(self._ratings, products, settings.rank, settings.reg)
        for _ in range(settings.iterations):
            users = solver.solve_users(products)
            products = materialize(solver.solve_products(users))
        float_features = col("features").cast("array<float>")
        users = materialize(users.select("user_id", float_features))
        return FactorModel(
            users, products.select("product_id", float_features), settings.rank
        )


def train_als(ratings: DataFrame, settings: AlsSettings = AlsSettings()) -> FactorModel:
    """Train a factor model on the complete rows of ``ratings``."""
    return TrainingSet(ratings).fit(settings)


def describe_factors(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Return each factor vector's ``side``, ``id``, number of training ratings (``n_ratings``) and ``features``."""

    def describe_side(side: str, factors: DataFrame) -> DataFrame:
        key = f"{side}_id"
        counts = (
            filter_complete_ratings(ratings)
            .groupBy(key)
            .agg(count("*").alias("n_ratings"))
        )
        return counts.join(factors, key).select(
            lit(side).alias("side"), col(key).alias("id"), "n_ratings", "features"
        )

    return describe_side("user", model.users).union(
        describe_side("product", model.products)
    )
