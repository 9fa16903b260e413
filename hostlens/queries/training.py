"""Reports that train an ALS model on the ratings table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hostlens.jobs import modelling
from hostlens.plans.scratch import new_scratch_path
from hostlens.sources.tables import read_table

HOLDOUT_CUTOFF = datetime(2024, 2, 23)


def train_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on all ratings, save it and return its user and product factors."""
    return modelling.train_and_save(
        read_table(spark, data_dir, "ratings"), new_scratch_path(spark, "model")
    )


def als_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on all ratings and recommend ten unrated products for each user."""
    return modelling.write_recommendations(
        read_table(spark, data_dir, "ratings"), new_scratch_path(spark, "model")
    )


def als_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start from the stored model and return the training error after each of ten iterations."""
    ratings = read_table(spark, data_dir, "ratings")
    initial_factors = read_table(spark, data_dir, "product_factors")
    return modelling.retrain_with_warm_start(
        ratings, initial_factors, new_scratch_path(spark, "model")
    )


def als_holdout_predictions(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_CUTOFF
) -> DataFrame:
    """Train on the ratings before ``cutoff`` and return predictions for those at or after it."""
    return modelling.evaluate_holdout(
        read_table(spark, data_dir, "ratings"),
        cutoff,
        new_scratch_path(spark, "holdout"),
    )


def als_model_selection(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_CUTOFF
) -> DataFrame:
    """Grid-search two ranks and three regularization values and save the best model.

    Ratings at or after ``cutoff`` form the validation set.
    """
    return modelling.select_model(
        read_table(spark, data_dir, "ratings"), cutoff, new_scratch_path(spark, "model")
    )
