"""Tests for rating ingestion, model training and evaluation, verified with NumPy. The malformed lines are synthetic."""

from collections import Counter
from datetime import datetime
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql.functions import col, lit, when

from hostlens.jobs import modelling
from hostlens.operators.ratings import filter_complete_ratings, rating_pairs
from hostlens.operators.recommend import top_products_per_user
from hostlens.operators.scoring import (
    join_model_predictions,
    join_predictions,
    mean_squared_error,
    predict_ratings,
)
from hostlens.operators.training import (
    AlsSettings,
    TrainingSet,
    choose_num_blocks,
    train_als,
)
from hostlens.queries import ratings as rating_reports
from hostlens.queries import training as training_reports
from hostlens.session import TASK_ROWS, overridden
from hostlens.sources.models import FactorModel
from hostlens.sources.rating_files import InvalidRatingError, read_ratings
from hostlens.sources.stored import SnapshotTable
from hostlens.sources.tables import read_table
from tests.support import Stopped, assert_same_rows, rows, sample_dir, stopping_at
from tests.two_hosts import write_lines

CUTOFF = datetime(2024, 2, 23)
RATING_LINES = [
    "1\t10\t5",
    "1\t20\t1",
    "2\t10\t4",
    "2\t30\t2",
    "3\t20\t2",
    "3\t30\t5",
    "1\t10\t3",
]


@pytest.fixture(scope="module")
def history(spark):
    return read_table(spark, sample_dir("sf0.01"), "ratings")


def collect_vectors(df):
    return {key: np.array(features) for key, features in df.collect()}


def collect_rating_triples(ratings):
    return rows(filter_complete_ratings(ratings), "user_id", "product_id", "rating")


def compute_mse(triples, users, products):
    return float(
        np.mean(
            [
                (rating - users[user] @ products[product]) ** 2
                for user, product, rating in triples
            ]
        )
    )


def solve_ridge(observations, reg=0.01):
    """Return the ridge regression solution for each key in the (key, vector, rating) observations."""
    solutions = {}
    for key, group in pd.DataFrame(
        observations, columns=["key", "vector", "rating"]
    ).groupby("key"):
        x = np.stack(group.vector)
        solutions[key] = np.linalg.solve(
            x.T @ x + reg * len(x) * np.eye(x.shape[1]), x.T @ group.rating
        )
    return solutions


def test_invalid_rating_lines_fail_strict_read_or_are_quarantined(spark, tmp_path):
    valid_path = write_lines(
        tmp_path / "good.tsv", ["1\t2\t3\t99", "1\t2\t 4 ", "-1\t+02\t2147483647"]
    )
    invalid_path = write_lines(
        tmp_path / "bad.tsv", ["1\t2\t4.5", "1\t2", "", "1\t2\t2147483648"]
    )
    expected = [(-1, 2, 2147483647), (1, 2, 3), (1, 2, 4)]
    assert rows(read_ratings(spark, [valid_path])) == expected
    with pytest.raises(InvalidRatingError, match="bad.tsv"):
        read_ratings(spark, [valid_path, invalid_path])
    assert (
        rows(read_ratings(spark, [valid_path, invalid_path], output=str(tmp_path)))
        == expected
    )
    assert rows(spark.read.parquet(f"{tmp_path}/rejected_lines")) == [
        ("bad.tsv", "", "blank"),
        ("bad.tsv", "1\t2", "short"),
        ("bad.tsv", "1\t2\t2147483648", "bad_number"),
        ("bad.tsv", "1\t2\t4.5", "bad_number"),
    ]


def test_pair_rated_twice_counts_four_times_in_mse(spark, tmp_path):
    path = write_lines(tmp_path / "ratings.tsv", RATING_LINES)
    scored = modelling.fit_and_score(spark, [path], str(tmp_path / "out")).collect()
    assert [row.mse for row in scored] == pytest.approx([4 / 9] * 6, abs=0.01)
    assert [(row.user_id, row.product_id) for row in scored if row.n_ratings == 2] == [
        (1, 10)
    ]

    ratings = read_ratings(spark, [path])
    model = FactorModel.load(spark, str(tmp_path / "out"))
    joined = join_predictions(
        ratings, predict_ratings(rating_pairs(ratings), model)
    ).collect()
    metrics = spark.read.parquet(f"{tmp_path}/out/metrics").first()
    assert len(joined) == metrics.n_joined == 9
    assert_same_rows(join_model_predictions(ratings, model).collect(), joined)
    assert np.mean(
        [(row.rating - row.prediction) ** 2 for row in joined]
    ) == pytest.approx(metrics.mse)


def test_als_factors_fit_training_ratings(spark, history):
    factors = training_reports.train_als(spark, sample_dir("sf0.01"))
    triples = collect_rating_triples(history)
    users, products = (
        factors.where(col("side") == side) for side in ("user", "product")
    )
    assert dict(rows(users, "id", "n_ratings")) == Counter(
        user for user, _, _ in triples
    )
    assert dict(rows(products, "id", "n_ratings")) == Counter(
        product for _, product, _ in triples
    )
    mse = compute_mse(
        triples,
        collect_vectors(users.select("id", "features")),
        collect_vectors(products.select("id", "features")),
    )
    assert mse < np.var([rating for _, _, rating in triples]) / 3


def test_train_als_supports_64_bit_ids(history):
    long_id_ratings = history.withColumns(
        {"user_id": col("user_id") * 2**32, "product_id": -col("product_id") * 2**40}
    )
    baseline_metrics, long_id_metrics = (
        mean_squared_error(df, train_als(df)).first()
        for df in (history, long_id_ratings)
    )
    assert (long_id_metrics.n_scored, long_id_metrics.n_unscored) == (
        baseline_metrics.n_scored,
        0,
    )
    assert long_id_metrics.mse_per_rating == pytest.approx(
        baseline_metrics.mse_per_rating, rel=0.2
    )


def test_als_block_count_is_stable_as_ratings_grow(spark):
    def get_block_counts(n_ratings):
        ratings = spark.range(n_ratings).selectExpr(
            "id div 30 AS user_id", "id % 5000 AS product_id", "3 AS rating"
        )
        with mock.patch.object(
            ALS, "fit", autospec=True, side_effect=Stopped
        ) as mock_fit, pytest.raises(Stopped):
            TrainingSet(ratings).fit()
        estimator = mock_fit.call_args.args[0]
        return estimator.getNumUserBlocks(), estimator.getNumItemBlocks()

    assert get_block_counts(4_800_000) == get_block_counts(1_200_000)


@pytest.mark.parametrize("n_ratings", [1, 10**6, 10**8, 10**10])
def test_choose_num_blocks_caps_ratings_per_block(n_ratings):
    assert n_ratings / choose_num_blocks(n_ratings) <= 10_000_000


def test_hot_keys_warn_without_changing_model(history):
    history = history.union(history.withColumn("product_id", lit(7)))
    baseline_model = train_als(history, AlsSettings(iterations=4))
    with overridden(history.sparkSession, {TASK_ROWS: 50}), pytest.warns(
        UserWarning, match="solver 'sums'"
    ):
        low_limit_model = train_als(history, AlsSettings(iterations=4))
    for apply_model in (
        lambda model: predict_ratings(history, model),
        lambda model: top_products_per_user(model, history),
    ):
        assert rows(apply_model(low_limit_model)) == rows(apply_model(baseline_model))


@pytest.mark.usefixtures("nothing_fits")
def test_sums_solver_fits_training_ratings(history):
    model = train_als(history, AlsSettings(iterations=4, solver="sums"))
    triples = collect_rating_triples(history)
    mse = compute_mse(
        triples, collect_vectors(model.users), collect_vectors(model.products)
    )
    assert mse < np.var([rating for _, _, rating in triples]) / 3


def test_recommendations_are_top_unrated_products_for_saved_model(
    spark, awkward_dir, tmp_path
):
    ratings = read_table(spark, awkward_dir, "ratings")
    recommendations = modelling.write_recommendations(ratings, str(tmp_path))
    model = FactorModel.load(spark, str(tmp_path))
    rated_pairs = {triple[:2] for triple in collect_rating_triples(ratings)}
    products = collect_vectors(model.products)
    expected = []
    for user, user_vector in collect_vectors(model.users).items():
        ranked = sorted(
            (-float(user_vector @ vector), key)
            for key, vector in products.items()
            if (user, key) not in rated_pairs
        )
        expected += [
            (user, rank, key, -score)
            for rank, (score, key) in enumerate(ranked[:10], start=1)
        ]
    assert len(expected) > 300
    assert_same_rows(recommendations.collect(), expected)


def test_holdout_predictions_beat_mean_baseline_without_leakage(
    spark, history, tmp_path
):
    is_holdout = col("rated_at") >= lit("2024-02-23").cast("timestamp_ntz")
    rating = col("rating")
    train_triples = collect_rating_triples(history.where(~is_holdout))
    test_triples = collect_rating_triples(history.where(is_holdout))
    users, products, train_ratings = map(list, zip(*train_triples))
    predictions = modelling.evaluate_holdout(history, CUTOFF, f"{tmp_path}/a")
    assert rows(predictions, "user_id", "product_id", "rating") == test_triples

    pdf = predictions.toPandas()
    warm = pdf[~pdf.cold]
    assert (pdf.cold != (pdf.user_id.isin(users) & pdf.product_id.isin(products))).all()
    assert pdf[pdf.cold].prediction.to_numpy() == pytest.approx(np.mean(train_ratings))
    metrics = spark.read.parquet(f"{tmp_path}/a/metrics").where("NOT cold").first()
    assert metrics.mse == pytest.approx(((warm.rating - warm.prediction) ** 2).mean())
    assert metrics.mse_of_mean == pytest.approx(
        ((warm.rating - np.mean(train_ratings)) ** 2).mean()
    )
    assert metrics.mse < 0.7 * metrics.mse_of_mean

    perturbed = history.withColumn(
        "rating", when(is_holdout, -rating).otherwise(rating)
    )
    columns = ("user_id", "product_id", "prediction")
    assert rows(
        modelling.evaluate_holdout(perturbed, CUTOFF, f"{tmp_path}/b"), *columns
    ) == rows(predictions, *columns)


def test_select_model_saves_model_with_lowest_holdout_mse(spark, history, tmp_path):
    trials = modelling.select_model(history, CUTOFF, str(tmp_path)).toPandas()
    assert len(trials) == 6
    assert list(trials.chosen) == list(trials.test_mse == trials.test_mse.min())
    assert all(
        group.sort_values("reg").train_mse.is_monotonic_increasing
        for _, group in trials.groupby("model_rank")
    )

    best = trials[trials.chosen].iloc[0]
    assert rows(spark.read.parquet(f"{tmp_path}/settings"), "rank", "reg") == [
        (best.model_rank, best.reg)
    ]
    holdout_df = history.where("rated_at >= TIMESTAMP_NTZ '2024-02-23'")
    metrics = mean_squared_error(
        holdout_df, FactorModel.load(spark, str(tmp_path))
    ).first()
    assert (metrics.n_scored, metrics.mse_per_rating) == (
        best.n_test,
        pytest.approx(best.test_mse),
    )
    assert best.test_mse < 0.65 * np.var(
        [rating for _, _, rating in collect_rating_triples(holdout_df)]
    )


def test_fold_in_solves_ridge_for_new_users_and_preserves_existing_factors(
    spark, awkward_dir, tmp_path
):
    ratings = read_table(spark, awkward_dir, "ratings")
    model = FactorModel.load(spark, awkward_dir)
    users = collect_vectors(model.users)
    products = collect_vectors(model.products)
    new_user_triples = [
        triple for triple in collect_rating_triples(ratings) if triple[0] not in users
    ]
    observations = [
        (user, products[product], rating)
        for user, product, rating in new_user_triples
        if product in products
    ]
    solutions = solve_ridge(observations)
    counts = Counter(user for user, _, _ in observations)
    expected = [
        (user, i + 1, float(x), counts[user])
        for user in solutions
        for i, x in enumerate(solutions[user])
    ]
    assert len(expected) == 50
    assert_same_rows(
        rating_reports.fold_in_users(spark, awkward_dir).collect(), expected
    )

    modelling.fold_in_new_users(ratings, model, str(tmp_path))
    with pytest.raises(ValueError, match="own input"):
        FactorModel.load(spark, str(tmp_path)).save(str(tmp_path))
    saved_users = collect_vectors(FactorModel.load(spark, str(tmp_path)).users)
    assert saved_users.keys() == users.keys() | solutions.keys()
    assert all((saved_users[user] == vector).all() for user, vector in users.items())


def test_retraining_resumes_after_interruption_and_matches_numpy(
    spark, awkward_dir, tmp_path
):
    ratings = read_table(spark, awkward_dir, "ratings")
    model = FactorModel.load(spark, awkward_dir)
    products, expected = collect_vectors(model.products), []
    triples = [
        (user, product, rating)
        for user, product, rating in collect_rating_triples(ratings)
        if product in products
    ]
    for iteration in range(1, 5):
        users = solve_ridge(
            [(user, products[product], rating) for user, product, rating in triples]
        )
        products = solve_ridge(
            [(product, users[user], rating) for user, product, rating in triples]
        )
        expected.append(
            (iteration, len(triples), compute_mse(triples, users, products))
        )

    with stopping_at(SnapshotTable, "replace", call=3), pytest.raises(Stopped):
        modelling.retrain_with_warm_start(
            ratings, model.products, str(tmp_path), iterations=4
        )
    # The two remaining iterations write once each. Restarting from scratch would fail on the third write.
    with stopping_at(SnapshotTable, "replace", call=3):
        iteration_metrics = modelling.retrain_with_warm_start(
            ratings, model.products, str(tmp_path), iterations=4
        )
    assert_same_rows(iteration_metrics.collect(), expected)
    saved_model = FactorModel.load(spark, str(tmp_path))
    assert compute_mse(
        triples,
        collect_vectors(saved_model.users),
        collect_vectors(saved_model.products),
    ) == pytest.approx(expected[-1][2], rel=1e-5)
