"""Score user-product pairs with a factor model and compute evaluation metrics."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    element_at,
    least,
    lit,
    log2,
    try_divide,
    when,
)

from hostlens.functions.vectors import dot
from hostlens.operators.ratings import (
    PAIR_KEY,
    filter_complete_ratings,
    aggregate_rating_pairs,
    squared_error,
)
from hostlens.plans.joins import lookup_join, repeat_rows
from hostlens.plans.ranking import top_k
from hostlens.sources.models import FactorModel


def predict_ratings(
    pairs: DataFrame, model: FactorModel, keep_unknown: bool = False
) -> DataFrame:
    """Add the unclipped ``prediction`` to every row.

    Rows whose user or product has no vector are dropped, or get a null prediction if ``keep_unknown`` is set.
    """
    how = "left" if keep_unknown else "inner"
    products = model.products.select("product_id", col("features").alias("_product"))
    users = model.users.select("user_id", col("features").alias("_user"))
    with_vectors = lookup_join(
        lookup_join(pairs, users, ["user_id"], how), products, ["product_id"], how
    )
    return with_vectors.select(
        *pairs.columns,
        dot(col("_user"), col("_product"), model.rank).alias("prediction")
    )


def join_predictions(ratings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Inner join ratings to predictions on user and product. A pair with k rows on each side yields k * k rows.

    Duplicate rows are aggregated to counts before the join, then replicated in parallel.
    """
    rating_counts = (
        filter_complete_ratings(ratings)
        .groupBy(*PAIR_KEY, "rating")
        .agg(count("*").alias("n_rated"))
    )
    prediction_counts = predictions.groupBy(*PAIR_KEY, "prediction").agg(
        count("*").alias("n_predicted")
    )
    joined = rating_counts.join(prediction_counts, list(PAIR_KEY)).select(
        *PAIR_KEY,
        "rating",
        "prediction",
        (col("n_rated") * col("n_predicted")).alias("copies")
    )
    return repeat_rows(joined, "copies")


def join_model_predictions(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Return the same rows as scoring every rating and calling ``join_predictions``, in one scan of the ratings.

    Each pair has as many predictions as ratings, so the rating counts alone determine the number of copies.
    """
    rating_counts = (
        filter_complete_ratings(ratings)
        .groupBy(*PAIR_KEY, "rating")
        .agg(count("*").alias("n_rated"))
    )
    n_copies = col("n_rated") * F.sum("n_rated").over(Window.partitionBy(*PAIR_KEY))
    return repeat_rows(
        predict_ratings(
            rating_counts.select(*PAIR_KEY, "rating", n_copies.alias("copies")), model
        ),
        "copies",
    )


def score_pairs(
    ratings: DataFrame, model: FactorModel, *extra_keys: str | Column
) -> DataFrame:
    """Return ``aggregate_rating_pairs`` rows with ``prediction``, ``n_scored`` and ``squared_error``.

    If the user or product has no vector, ``n_scored`` is 0 and the other two columns are null.
    """
    prediction = col("prediction")
    return predict_ratings(
        aggregate_rating_pairs(ratings, *extra_keys), model, keep_unknown=True
    ).withColumns(
        {
            "n_scored": when(prediction.isNotNull(), col("n_ratings")).otherwise(0),
            "squared_error": squared_error(prediction),
        }
    )


def mean_squared_error(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Compute the model's coverage and mean squared error on the ratings; see ``summarize_errors``."""
    return summarize_errors(score_pairs(ratings, model))


def summarize_errors(scored: DataFrame) -> DataFrame:
    """Aggregate the output of ``score_pairs`` to one row with the coverage and the MSE under two weightings.

    ``mse`` is the mean over the rows of ``join_predictions``, in which each of a pair's k ratings
    counts k times; it is computed from weights, without materializing those rows. ``mse_per_rating``
    counts every rating once.
    """
    k = col("n_scored")
    error = col("squared_error")
    return scored.agg(
        _sum_or_zero(k).alias("n_scored"),
        _sum_or_zero(col("n_ratings") - k).alias("n_unscored"),
        _sum_or_zero(k * k).alias("n_joined"),
        try_divide(F.sum(k * error), F.sum(k * k)).alias("mse"),
        try_divide(F.sum(error), F.sum(k)).alias("mse_per_rating"),
    )


def product_rating_summary(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Return rating statistics per product, with the model's mean prediction and MSE."""
    n_ratings = F.sum("n_ratings")
    n_scored = F.sum("n_scored")
    return (
        score_pairs(ratings, model)
        .groupBy("product_id")
        .agg(
            n_ratings.alias("n_ratings"),
            count("*").alias("n_users"),
            (F.sum(col("n_ratings") * col("mean_rating")) / n_ratings).alias(
                "mean_rating"
            ),
            n_scored.alias("n_scored"),
            try_divide(F.sum(col("n_scored") * col("prediction")), n_scored).alias(
                "mean_prediction"
            ),
            try_divide(F.sum("squared_error"), n_scored).alias("mse"),
        )
    )


def ranking_quality(
    ratings: DataFrame, model: FactorModel, k: int = 10, min_liked_rating: int = 4
) -> DataFrame:
    """Compute hits and NDCG at ``k`` over each user's rated products, treating liked products as relevant."""
    relevance_labels = (
        filter_complete_ratings(ratings)
        .groupBy(*PAIR_KEY)
        .agg((F.max("rating") >= min_liked_rating).alias("liked"))
    )
    scored = predict_ratings(relevance_labels, model)
    totals = scored.groupBy("user_id").agg(
        count("*").alias("n_products"), count_if("liked").alias("n_liked")
    )
    hits = (
        top_k(scored, ["user_id"], [desc("prediction"), "product_id"], k, "place")
        .groupBy("user_id")
        .agg(
            count_if("liked").alias("n_hits"),
            _sum_or_zero(when(col("liked"), 1 / log2(col("place") + 1))).alias("gain"),
        )
    )
    ideal_dcgs = lit(
        list(accumulate(1 / math.log2(position + 1) for position in range(1, k + 1)))
    )
    ndcg = col("gain") / element_at(ideal_dcgs, least("n_liked", lit(k)).cast("int"))
    return (
        totals.filter(col("n_liked") > 0)
        .join(hits, "user_id")
        .select("user_id", "n_products", "n_liked", "n_hits", ndcg.alias("ndcg"))
    )


def _sum_or_zero(values: Column) -> Column:
    return coalesce(F.sum(values), lit(0))
