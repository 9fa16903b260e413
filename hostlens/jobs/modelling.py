"""Jobs that train, evaluate and publish factor models. Load a saved model with ``FactorModel.load``."""

from collections.abc import Sequence
from dataclasses import astuple
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, try_divide, when

from hostlens.jobs.outputs import overwrite_table
from hostlens.operators.least_squares import (
    DEFAULT_REG,
    SOLUTION_COLUMNS,
    AlsSolver,
    fold_in_users,
)
from hostlens.operators.ratings import (
    PAIR_KEY,
    filter_complete_ratings,
    aggregate_rating_pairs,
    split_by_time,
    squared_error,
)
from hostlens.operators.recommend import top_products_per_user
from hostlens.operators.scoring import predict_ratings, score_pairs, summarize_errors
from hostlens.operators.training import (
    AlsSettings,
    TrainingSet,
    describe_factors,
    train_als,
)
from hostlens.plans.scratch import materialize
from hostlens.session import run_in_parallel
from hostlens.sources.models import FactorModel, get_vector_length
from hostlens.sources.rating_files import read_ratings
from hostlens.sources.stored import SnapshotTable
from hostlens.sources.tables import create_small_table

DEFAULT_CANDIDATES = tuple(
    AlsSettings(rank=rank, reg=reg) for rank in (5, 10) for reg in (0.01, 0.1, 1.0)
)

_SETTINGS_SCHEMA = "rank int, iterations int, reg double, seed bigint, solver string"


def fit_and_score(
    spark: SparkSession,
    paths: Sequence[str],
    output: str,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Train on rating files, score the training pairs and report the mean squared error.

    Writes the model, the invalid lines (``rejected_lines``) and the error (``metrics``) to ``output``.
    Returns each pair with its ``n_ratings``, its ``prediction`` and the overall ``mse``.
    """
    ratings = materialize(read_ratings(spark, paths, output))
    scored = materialize(
        score_pairs(ratings, train_als(ratings, settings).save(output))
    )
    mse = overwrite_table(summarize_errors(scored), f"{output}/metrics").first()["mse"]
    return scored.select(
        *PAIR_KEY, "n_ratings", "prediction", lit(mse).cast("double").alias("mse")
    )


def train_and_save(
    ratings: DataFrame, output: str, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Train on a rating history, save the model to ``output`` and return its factor vectors."""
    return describe_factors(ratings, train_als(ratings, settings).save(output))


def write_recommendations(
    ratings: DataFrame, output: str, settings: AlsSettings = AlsSettings(), k: int = 10
) -> DataFrame:
    """Train and save a model, then overwrite ``<output>/recommendations`` with each user's top ``k`` unrated products."""
    model = train_als(ratings, settings).save(output)
    return overwrite_table(
        top_products_per_user(model, filter_complete_ratings(ratings), k),
        f"{output}/recommendations",
    )


def evaluate_holdout(
    ratings: DataFrame,
    cutoff: datetime,
    output: str,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Train on the ratings before ``cutoff`` and predict the held-out later ratings.

    Cold-start rows (unseen user or product) are flagged ``cold`` and fall back to the training mean.
    ``<output>/metrics`` compares the MSE with a mean-only baseline, separately for cold and other rows.
    """
    train_df, test_df = split_by_time(ratings, cutoff)
    training_set = TrainingSet(train_df)
    mean = lit(training_set.mean).cast("double")
    prediction = col("prediction")
    rating = col("rating")
    predictions = overwrite_table(
        predict_ratings(test_df, training_set.fit(settings), keep_unknown=True).select(
            *PAIR_KEY,
            rating,
            prediction.isNull().alias("cold"),
            coalesce(prediction, mean).alias("prediction"),
        ),
        f"{output}/predictions",
    )
    metrics = predictions.groupBy("cold").agg(
        count("*").alias("n_ratings"),
        avg((rating - prediction) ** 2).alias("mse"),
        avg((rating - mean) ** 2).alias("mse_of_mean"),
    )
    overwrite_table(metrics, f"{output}/metrics")
    return predictions


def select_model(
    ratings: DataFrame,
    cutoff: datetime,
    output: str,
    candidates: Sequence[AlsSettings] = DEFAULT_CANDIDATES,
) -> DataFrame:
    """Train every candidate on the ratings before ``cutoff`` and compare them on the held-out later ratings.

    The candidate with the lowest held-out MSE is flagged ``chosen``, with ties going to the simpler model.
    That model is saved to ``output`` and its settings to ``<output>/settings``.
    """
    spark = ratings.sparkSession
    train_df, test_df = split_by_time(ratings, cutoff)
    training_set = TrainingSet(train_df)
    combined_df = train_df.withColumn("held_out", lit(False)).union(
        test_df.withColumn("held_out", lit(True))
    )
    pairs = materialize(aggregate_rating_pairs(combined_df, "held_out"))

    models = dict(zip(candidates, run_in_parallel(spark, training_set.fit, candidates)))
    results = dict(
        zip(
            models,
            run_in_parallel(
                spark,
                lambda model: _compute_split_metrics(pairs, model),
                list(models.values()),
            ),
        )
    )
    best = min(
        candidates,
        key=lambda settings: (
            results[settings].test_mse or 0.0,
            settings.rank,
            -settings.reg,
        ),
    )
    models[best].save(output)
    overwrite_table(
        create_small_table(spark, [astuple(best)], _SETTINGS_SCHEMA),
        f"{output}/settings",
    )
    return create_small_table(
        spark,
        [
            (settings.rank, settings.reg, *metrics, settings == best)
            for settings, metrics in results.items()
        ],
        "model_rank int, reg double, n_train bigint, n_test bigint, train_mse double, test_mse double, chosen boolean",
    )


def _compute_split_metrics(pairs: DataFrame, model: FactorModel) -> Row:
    """Return the number of ratings the model can score and its MSE, for both the train and test splits."""
    splits = {"train": ~col("held_out"), "test": col("held_out")}
    counts = {
        split: F.sum(when(condition, col("n_ratings")))
        for split, condition in splits.items()
    }
    error_sums = {
        split: F.sum(when(condition, squared_error(col("prediction"))))
        for split, condition in splits.items()
    }
    return (
        predict_ratings(pairs, model)
        .agg(
            *(coalesce(counts[split], lit(0)).alias(f"n_{split}") for split in splits),
            *(
                (error_sums[split] / counts[split]).alias(f"{split}_mse")
                for split in splits
            ),
        )
        .first()
    )


def fold_in_new_users(
    ratings: DataFrame, model: FactorModel, output: str, reg: float = DEFAULT_REG
) -> DataFrame:
    """Save a copy of ``model`` with new users folded in, and return their factor vectors."""
    new_users = materialize(fold_in_users(ratings, model, reg))
    users = model.users.unionByName(
        new_users.select("user_id", col("features").cast("array<float>"))
    )
    FactorModel(users, model.products, model.rank).save(output)
    return new_users


def retrain_with_warm_start(
    ratings: DataFrame,
    initial_factors: DataFrame,
    output: str,
    iterations: int = 10,
    reg: float = DEFAULT_REG,
) -> DataFrame:
    """Warm-start ALS from the product vectors in ``initial_factors`` and save the model to ``output``.

    Each iteration's product vectors are checkpointed under ``<output>/progress``. A rerun resumes after
    the last completed iteration, so different ratings need a different ``output``. Returns the training
    error after each iteration, numbered by ``round_no``.
    """
    spark = ratings.sparkSession
    rank = get_vector_length(initial_factors)
    product_factors = SnapshotTable(
        spark, f"{output}/progress", f"product_id bigint, {SOLUTION_COLUMNS}"
    )
    solver = AlsSolver(ratings, initial_factors, rank, reg)

    def solve_user_factors(iteration: int) -> DataFrame:
        return solver.solve_users(
            product_factors.read(before=iteration) if iteration > 1 else initial_factors
        )

    for iteration in range(max(1, product_factors.next_batch()), iterations + 1):
        product_factors.replace(
            iteration, solver.solve_products(solve_user_factors(iteration))
        )
    FactorModel(
        solve_user_factors(iterations),
        product_factors.read(before=iterations + 1),
        rank,
    ).save(output)

    n_ratings = coalesce(F.sum("n_ratings"), lit(0))
    return (
        product_factors.history()
        .unionByName(
            spark.range(1, iterations + 1).toDF("batch"), allowMissingColumns=True
        )
        .filter(col("batch") <= iterations)
        .groupBy(col("batch").cast("int").alias("round_no"))
        .agg(
            n_ratings.alias("n_ratings"),
            try_divide(F.sum("squared_error"), n_ratings).alias("mse"),
        )
    )
