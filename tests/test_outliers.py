"""Test nearest-neighbour search and outlier scores against brute-force implementations."""

import numpy as np
import pytest
from riskloom.ml.autoencoder import Autoencoder, train_autoencoder
from riskloom.ml.isolation import expected_path_length, isolation_scores
from riskloom.schema import PAYMENT_FEATURES
from riskloom.session import session_settings
from riskloom.sources.tables import create_local_df, read_table
from tests.support import assert_same_rows, distance_matrix


def create_points_df(spark, vectors):
    return create_local_df(
        spark, enumerate(vectors.tolist()), "point_id bigint, vector array<double>"
    )


def exact_outlier_factors(vectors, k=20):
    points, inverse_indices = np.unique(vectors, axis=0, return_inverse=True)
    distances = distance_matrix(points)
    knn_indices = np.argsort(distances)[:, :k]
    knn_distances = np.take_along_axis(distances, knn_indices, axis=1)
    density = 1 / np.maximum(knn_distances, knn_distances[:, -1][knn_indices]).mean(
        axis=1
    )
    return (density[knn_indices].mean(axis=1) / density)[inverse_indices]


def path_lengths(sample, points, depth, rng):
    splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
    if depth == 0 or len(splittable_features) == 0:
        return np.full(len(points), expected_path_length(len(sample)))
    feature = rng.choice(splittable_features)
    split = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
    lengths = np.ones(len(points))
    for compare in (np.less_equal, np.greater):
        mask = compare(points[:, feature], split)
        lengths[mask] += path_lengths(
            sample[compare(sample[:, feature], split)], points[mask], depth - 1, rng
        )
    return lengths


def test_isolation_scores_do_not_depend_on_partitioning(spark, data_dir):
    df = read_table(spark, data_dir, "card_history", PAYMENT_FEATURES)
    assert_same_rows(
        isolation_scores(df, trees=10),
        isolation_scores(df.repartition(5), trees=10),
        tolerance=0,
    )


def test_autoencoder_does_not_depend_on_shuffle_partition_count(spark, large_dir):
    def fit_parameters(num_partitions: int):
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            return train_autoencoder(
                read_table(spark, large_dir, "card_history"), epochs=1
            ).parameters

    assert np.allclose(fit_parameters(4), fit_parameters(200))


def test_autoencoder_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    inputs = rng.normal(size=(6, 3))
    observed_mask = rng.random((6, 3)) < 0.8
    parameters = rng.normal(size=17)

    def build_model(delta=0.0):
        return Autoencoder(np.zeros(3), np.ones(3), (3, 2, 3), parameters + delta)

    def compute_loss(delta):
        return (
            (
                observed_mask
                * (build_model(delta).activations(inputs)[-1] - inputs) ** 2
            ).sum()
            / 2
            / len(inputs)
        )

    numerical_grad = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(parameters))
    ]
    assert np.allclose(
        build_model().gradient(inputs, observed_mask), numerical_grad, atol=1e-6
    )
