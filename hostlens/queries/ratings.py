"""Reports on ratings and the saved factor model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from hostlens.jobs.modelling import fold_in_new_users
from hostlens.jobs.rating_store import RatingStore
from hostlens.operators import baseline, ratings, recommend, scoring
from hostlens.plans.scratch import new_scratch_path
from hostlens.sources.models import FactorModel
from hostlens.sources.tables import read_table


def rating_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which uploaded rating files pass strict validation and why the others fail."""
    return ratings.validate_rating_files(read_table(spark, data_dir, "rating_lines"))


def merge_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploaded rating files into the current ratings table and return the result."""
    store = RatingStore(spark, new_scratch_path(spark, "ratings"))
    store.initialize(read_table(spark, data_dir, "ratings"))
    store.merge(read_table(spark, data_dir, "rating_lines"))
    return store.read()


def rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (user, product) pair for each row in the rating history."""
    return ratings.rating_pairs(read_table(spark, data_dir, "ratings"))


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each (user, product) pair in the history for which the saved model has factors."""
    return scoring.predict_ratings(
        rating_pairs(spark, data_dir), FactorModel.load(spark, data_dir)
    )


def join_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ratings to the saved model's predictions on (user, product); duplicate pairs join many-to-many."""
    return scoring.join_model_predictions(
        read_table(spark, data_dir, "ratings"), FactorModel.load(spark, data_dir)
    )


def mean_squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's MSE on the rating history, with and without join fan-out from duplicate pairs."""
    return scoring.mean_squared_error(
        read_table(spark, data_dir, "ratings"), FactorModel.load(spark, data_dir)
    )


def product_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ratings and prediction error per product, to show where the saved model performs poorly."""
    return scoring.product_rating_summary(
        read_table(spark, data_dir, "ratings"), FactorModel.load(spark, data_dir)
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the saved model ranks each user's liked products, using hit count and NDCG."""
    return scoring.ranking_quality(
        read_table(spark, data_dir, "ratings"), FactorModel.load(spark, data_dir)
    )


def top_products_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten unrated products for each user in the saved model."""
    return recommend.top_products_per_user(
        FactorModel.load(spark, data_dir), read_table(spark, data_dir, "ratings")
    )


def co_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar products for each product, by Jaccard similarity of their raters."""
    return recommend.co_rated_products(read_table(spark, data_dir, "ratings"))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbors for each user in the saved model, without comparing all pairs."""
    return recommend.approx_similar_users(read_table(spark, data_dir, "user_factors"))


def fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in users missing from the saved model, save the extended model and return one row per new user and factor."""
    history = read_table(spark, data_dir, "ratings")
    model = FactorModel.load(spark, data_dir)
    return (
        fold_in_new_users(history, model, new_scratch_path(spark, "model"))
        .select(
            "user_id",
            posexplode("features").alias("factor_index", "factor_value"),
            "n_ratings",
        )
        .withColumn("factor_index", col("factor_index") + 1)
    )


def rating_bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline for evaluating factor models: the global mean plus regularized user and product biases."""
    return baseline.fit_bias_baseline(read_table(spark, data_dir, "ratings"))
