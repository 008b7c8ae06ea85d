"""Local surrogate explanations (LIME; Ribeiro, Singh and Guestrin, 2016) for the alerts of any classifier.

Each perturbed sample replaces a few of an alert's features with values from a real payment, so it stays close to the
alert and contains only observed values. The linear model is constrained to predict the original score at the alert.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from riskloom.functions import draws
from riskloom.functions.vectors import feature_name, to_list_array, to_matrix
from riskloom.ml.classifiers import get_model_features
from riskloom.plans.skew import get_shuffle_partitions
from riskloom.policy import ALERT_THRESHOLD, DEFAULT_SEED
from riskloom.schema import SCORE

_MAX_PERTURBED_FEATURES = 4
_ALERT_BATCH_SIZE = 64
_RIDGE_PENALTY = 0.01
_SURROGATE_SCHEMA = "fit_r2 double, feature_no array<int>, weight array<double>"


def explain_with_surrogates(
    model: PipelineModel,
    df: DataFrame,
    n_samples: int = 500,
    terms: int = 8,
    threshold: float = ALERT_THRESHOLD,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a local linear approximation of `model` for each alert and return its top `terms` features.

    `weight` is the change in probability per standard deviation of the feature, `intercept` is the surrogate's
    prediction at the alert, and `fit_r2` is the uncentered R-squared of the score deltas. `model` comes from
    `Examples.fit`. One background payment per sample is drawn from `df`; perturbed vectors are never shuffled.
    """
    features = get_model_features(model)
    n_features = len(features)
    probability = vector_to_array("probability")[1]
    scaled = vector_to_array("features").alias("scaled")
    sample_key = draws.uniform("donor", seed, "row_id")
    background_df = (
        df.filter(sample_key * df.count() < 2 * n_samples + 32)
        .orderBy(sample_key)
        .limit(n_samples)
    )
    background = np.resize(
        to_matrix(
            model.transform(background_df).select(scaled).toArrow()[0], n_features
        ),
        (n_samples, n_features),
    )
    permutations = np.random.default_rng(seed).permuted(
        np.tile(np.arange(n_features), (n_samples, 1)), axis=1
    )
    perturbation_mask = (
        permutations <= np.arange(n_samples)[:, None] % _MAX_PERTURBED_FEATURES
    )

    def generate_samples(alert_vectors: pa.Array) -> np.ndarray:
        return np.where(
            perturbation_mask, background, to_matrix(alert_vectors, n_features)[:, None]
        )

    def perturb_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            row_ids = np.repeat(batch["row_id"].to_numpy(), n_samples)
            sample_ids = np.tile(np.arange(n_samples), batch.num_rows)
            samples = to_list_array(
                generate_samples(batch["scaled"]).reshape(-1, n_features)
            )
            yield pa.record_batch(
                {"row_id": row_ids, "copy_no": sample_ids, "scaled": samples}
            )

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            feature_deltas = (
                generate_samples(batch["scaled"])
                - to_matrix(batch["scaled"], n_features)[:, None]
            )
            score_deltas = (
                to_matrix(batch["responses"], n_samples)
                - batch[SCORE].to_numpy()[:, None]
            )
            r2, top_indices, weights = fit_surrogates(
                feature_deltas, score_deltas, terms
            )
            array_columns = {
                "feature_no": to_list_array(top_indices.astype(np.int32)),
                "weight": to_list_array(weights),
            }
            yield pa.record_batch(
                {
                    "row_id": batch["row_id"],
                    SCORE: batch[SCORE],
                    "fit_r2": r2,
                    **array_columns,
                }
            )

    # Make the join's implied not-null filter explicit so that both uses of `alerts` share one exchange.
    alerts = (
        model.transform(df)
        .select("row_id", probability.alias(SCORE), scaled)
        .filter(col("row_id").isNotNull() & (col(SCORE) > threshold))
        .repartition(get_shuffle_partitions(df.sparkSession), "row_id")
    )
    perturbed = alerts.mapInArrow(
        perturb_batches, "row_id bigint, copy_no bigint, scaled array<double>"
    )
    predictions = model.stages[-1].transform(
        perturbed.withColumn("features", array_to_vector("scaled"))
    )
    sample_scores = sort_array(
        collect_list(struct("copy_no", probability.alias("response")))
    )["response"]
    return (
        predictions.groupBy("row_id")
        .agg(sample_scores.alias("responses"))
        .join(alerts, "row_id")
        .mapInArrow(fit_batches, f"row_id bigint, {SCORE} double, {_SURROGATE_SCHEMA}")
        .select(
            "row_id",
            SCORE,
            "fit_r2",
            "weight",
            posexplode("feature_no").alias("position", "feature_no"),
        )
        .select(
            "row_id",
            feature_name(features),
            SCORE,
            col("weight")[col("position")].alias("weight"),
            (col("position") + 1).alias("rank_no"),
            col(SCORE).alias("intercept"),
            "fit_r2",
        )
    )


def fit_surrogates(
    feature_deltas: np.ndarray, score_deltas: np.ndarray, terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit a ridge regression of `score_deltas` on `feature_deltas` for each alert, without an intercept.

    Their shapes are (alerts, samples) and (alerts, samples, features). Each model is refitted on the `terms` features
    with the largest effect. Returns the R-squared, the feature indices by descending importance, and their weights.
    """

    def solve_ridge(inputs: np.ndarray) -> np.ndarray:
        transposed = inputs.transpose(0, 2, 1)
        return np.linalg.solve(
            transposed @ inputs + _RIDGE_PENALTY * np.eye(inputs.shape[2]),
            transposed @ score_deltas[..., None],
        )

    importances = np.abs(solve_ridge(feature_deltas)[..., 0]) * np.linalg.norm(
        feature_deltas, axis=1
    )
    top_indices = np.argsort(-importances, axis=1, kind="stable")[:, :terms]
    inputs = np.take_along_axis(feature_deltas, top_indices[:, None], axis=2)
    weights = solve_ridge(inputs)
    ss_residual = ((score_deltas - (inputs @ weights)[..., 0]) ** 2).sum(axis=1)
    ss_total = (score_deltas**2).sum(axis=1)
    return (
        1 - ss_residual / np.where(ss_total > 0, ss_total, 1),
        top_indices,
        weights[..., 0],
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, _ALERT_BATCH_SIZE)
        for batch in batches
        for offset in range(0, batch.num_rows, _ALERT_BATCH_SIZE)
    )
