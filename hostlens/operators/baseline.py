"""Baseline rating model with user and product biases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from hostlens.operators.ratings import aggregate_rating_pairs
from hostlens.plans.joins import LookupJoiner
from hostlens.plans.scratch import materialize


def fit_bias_baseline(
    ratings_df: DataFrame, sweeps: int = 10, damping: float = 10.0
) -> DataFrame:
    """Fit a baseline for evaluating factor models: the global mean plus a damped bias per user and product.

    Each sweep refits the product biases, then the user biases. The result has ``side``, ``id``,
    ``n_ratings`` and ``baseline`` (the global mean plus the bias).
    """
    pairs_df = materialize(aggregate_rating_pairs(ratings_df).drop("scatter"))
    weight = col("n_ratings")
    global_mean = (
        pairs_df.agg(
            try_divide(F.sum(weight * col("mean_rating")), F.sum(weight))
        ).first()[0]
        or 0.0
    )
    bias = (
        F.sum(weight * (col("mean_rating") - global_mean - col("bias")))
        / (F.sum(weight) + damping)
    ).alias("bias")
    count = F.sum(weight).alias("count")

    users_df, products_df = (
        pairs_df.groupBy(key).agg(lit(0.0).alias("bias"), count)
        for key in ("user_id", "product_id")
    )
    user_joiner = LookupJoiner(pairs_df, users_df, ["user_id"])
    product_joiner = LookupJoiner(pairs_df, products_df, ["product_id"])
    for _ in range(sweeps):
        products_df = materialize(
            user_joiner.join(users_df).groupBy("product_id").agg(bias, count)
        )
        users_df = product_joiner.join(products_df).groupBy("user_id").agg(bias, count)

    def select_baselines(side: str, biases_df: DataFrame) -> DataFrame:
        return biases_df.select(
            lit(side).alias("side"),
            col(f"{side}_id").alias("id"),
            col("count").alias("n_ratings"),
            (col("bias") + global_mean).alias("baseline"),
        )

    return select_baselines("user", users_df).union(
        select_baselines("product", products_df)
    )
