"""Clean, validate and merge ratings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    var_pop,
    when,
)

from hostlens.functions.rating_fields import FIELDS, REJECT_REASONS
from hostlens.plans.joins import join_aggregated
from hostlens.plans.scratch import materialize
from hostlens.sources.rating_files import parse_rating_lines

PAIR_KEY = ("user_id", "product_id")


def filter_complete_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with a non-null user, product and rating."""
    return ratings.filter(
        col("user_id").isNotNull()
        & col("product_id").isNotNull()
        & col("rating").isNotNull()
    )


def rating_pairs(ratings: DataFrame) -> DataFrame:
    """Select the user-product pair of every row, including duplicates, as input for scoring."""
    return ratings.select(*PAIR_KEY)


def aggregate_rating_pairs(ratings: DataFrame, *extra_keys: str | Column) -> DataFrame:
    """Aggregate each user-product pair to ``n_ratings``, ``mean_rating`` and ``scatter`` (sum of squared deviations).

    These are sufficient statistics for squared error, so repeated ratings can be aggregated before any join.
    """
    return (
        filter_complete_ratings(ratings)
        .groupBy(*PAIR_KEY, *extra_keys)
        .agg(
            count("*").alias("n_ratings"),
            avg("rating").alias("mean_rating"),
            (var_pop("rating") * count("*")).alias("scatter"),
        )
    )


def squared_error(prediction: Column) -> Column:
    """Return the sum of squared errors over the ratings in one row of ``aggregate_rating_pairs``."""
    residual = col("mean_rating") - prediction
    return col("scatter") + col("n_ratings") * residual * residual


def split_by_time(ratings: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split complete ratings into those before ``cutoff`` and those at or after it. Undated ratings are dropped."""
    is_before_cutoff = col("rated_at") < lit(cutoff.isoformat()).cast("timestamp_ntz")
    complete_ratings = filter_complete_ratings(ratings)
    return complete_ratings.filter(is_before_cutoff), complete_ratings.filter(
        ~is_before_cutoff
    )


def validate_rating_files(lines: DataFrame) -> DataFrame:
    """Report each raw rating file's line counts by reject reason and the number of its first invalid line."""
    reject_reason = col("problem")
    file_stats = materialize(
        parse_rating_lines(lines)
        .groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            *(
                count_if(reject_reason == reason).alias(f"n_{reason}")
                for reason in REJECT_REASONS
            ),
            count_if(reject_reason.isNull()).alias("n_valid"),
            F.min(when(reject_reason.isNotNull(), col("line_id"))).alias(
                "first_bad_id"
            ),
        )
    )
    # Derive the line number by counting the lines up to and including it, which avoids sorting the file.
    line_numbers = (
        lines.join(file_stats, "file_name")
        .filter(col("line_id") <= col("first_bad_id"))
        .groupBy("first_bad_id")
        .agg(count("*").alias("first_bad_line"))
    )
    return (
        join_aggregated(file_stats, line_numbers, ["first_bad_id"], "left")
        .withColumn("loadable", col("first_bad_id").isNull())
        .drop("first_bad_id")
    )


def get_latest_ratings(history: DataFrame) -> DataFrame:
    """Return the latest rating for each pair. Undated ratings count as oldest, and ties go to the higher rating."""
    latest = F.max(struct("rated_at", "rating"))
    return (
        filter_complete_ratings(history)
        .groupBy(*PAIR_KEY)
        .agg(latest["rating"].alias("rating"))
    )


def merge_ratings(current: DataFrame, uploads: DataFrame) -> DataFrame:
    """Upsert ``uploads`` into the current ratings, using each pair's upload with the highest ``line_id``.

    ``outcome`` says whether the pair was ``inserted``, ``updated`` or left ``unchanged``.
    """
    latest_uploads = uploads.groupBy(
        *(col(key).cast("long").alias(key) for key in PAIR_KEY)
    ).agg(max_by("rating", "line_id").alias("uploaded"))
    stored = col("rating")
    uploaded = col("uploaded")
    outcome = (
        when(stored.isNull(), "inserted")
        .when(uploaded != stored, "updated")
        .otherwise("unchanged")
    )
    return (
        current.select(*FIELDS)
        .join(latest_uploads, list(PAIR_KEY), "full")
        .select(
            *PAIR_KEY,
            coalesce(uploaded, stored).alias("rating"),
            outcome.alias("outcome"),
        )
    )
