"""Isolation forest (Liu, Ting and Zhou, 2008): anomalous payments take fewer random splits to isolate."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, explode, lit, sequence

from riskloom.functions import draws
from riskloom.functions.vectors import to_list_array, to_matrix
from riskloom.policy import DEFAULT_SEED
from riskloom.schema import PAYMENT_FEATURES

# Each tree's candidate pool averages twice the sample size plus this margin, so it is almost never too small.
_EXTRA_POOL_ROWS = 32
_TREE_SCHEMA = (
    "tree bigint, feature array<bigint>, split array<double>, path_length array<double>"
)


def isolation_scores(
    df: DataFrame,
    features: Sequence[str] = PAYMENT_FEATURES,
    trees: int = 100,
    sample_size: int = 256,
    depth: int = 8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return `row_id` and an `anomaly_score` from 0 to 1 for each row. `features` must be non-null.

    The forest's size depends only on `trees` and `depth`, so it is serialized in the scoring UDF's closure.
    """
    vectors_df = df.select("row_id", F.array(*features).alias("vector"))
    num_features = len(features)
    row_count = df.count()
    forest = (
        _build_forest(
            vectors_df, num_features, row_count, trees, sample_size, depth, seed
        )
        .toArrow()
        .sort_by("tree")
    )
    feature, split, path_length = (
        to_matrix(forest[name], 2**depth)
        for name in ("feature", "split", "path_length")
    )
    expected_total = trees * expected_path_length(min(sample_size, row_count))

    @arrow_udf("double")
    def anomaly_score(batch: pa.Array) -> pa.Array:
        values = to_matrix(batch, num_features).ravel()
        row_offsets = np.arange(len(batch)) * num_features
        total_length = np.zeros(len(batch))
        for tree_id in range(trees):
            node_ids = np.ones(len(batch), dtype=np.int64)
            for _ in range(depth):
                node_ids = 2 * node_ids + (
                    values[row_offsets + feature[tree_id][node_ids]]
                    > split[tree_id][node_ids]
                )
            total_length += path_length[tree_id][node_ids - 2**depth]
        return pa.array(
            2 ** (-total_length / expected_total)
            if expected_total
            else np.full(len(batch), 0.5)
        )

    return vectors_df.select("row_id", anomaly_score("vector").alias("anomaly_score"))


def expected_path_length(num_samples: int) -> float:
    """Return the mean path length of an unsuccessful search in a binary search tree of `num_samples` items."""
    if num_samples <= 2:
        return float(max(num_samples - 1, 0))
    return (
        2 * (math.log(num_samples - 1) + np.euler_gamma)
        - 2 * (num_samples - 1) / num_samples
    )


def _build_forest(
    vectors_df: DataFrame,
    num_features: int,
    row_count: int,
    trees: int,
    sample_size: int,
    depth: int,
    seed: int,
) -> DataFrame:
    """Sample a candidate pool per tree in one pass, then build each tree on an executor from a subsample of its pool."""

    def fit_tree(pool: pa.Table) -> pa.Table:
        tree_id = pool["tree"][0].as_py()
        feature_matrix = to_matrix(pool.sort_by("row_id")["vector"], num_features)
        tree = _build_tree(
            feature_matrix, sample_size, depth, np.random.default_rng([seed, tree_id])
        )
        arrays = [to_list_array(array[None]) for array in tree]
        return pa.table(
            [[tree_id], *arrays], ["tree", "feature", "split", "path_length"]
        )

    def is_sampled(tree_id: Column) -> Column:
        return (
            draws.uniform("pool", seed, "row_id", tree_id) * row_count
            < 2 * sample_size + _EXTRA_POOL_ROWS
        )

    pools_df = vectors_df.withColumn(
        "tree", explode(F.filter(sequence(lit(0), lit(trees - 1)), is_sampled))
    )
    return pools_df.groupBy("tree").applyInArrow(fit_tree, _TREE_SCHEMA)


def _build_tree(
    pool: np.ndarray, sample_size: int, depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a complete binary tree in which node i has the children 2i and 2i + 1.

    Nodes below a leaf always branch left, so every row takes `depth` steps and traversal can be vectorized.
    """
    num_leaves = 2**depth
    feature = np.zeros(num_leaves, dtype=np.int64)
    split = np.full(num_leaves, np.inf)
    path_length = np.zeros(num_leaves)
    stack = [(1, 0, pool[rng.permutation(len(pool))[:sample_size]])]
    while stack:
        node_id, level, samples = stack.pop()
        splittable_features = np.flatnonzero((samples != samples[:1]).any(axis=0))
        if level == depth or len(splittable_features) == 0:
            path_length[(node_id << (depth - level)) - num_leaves] = (
                level + expected_path_length(len(samples))
            )
            continue
        feature[node_id] = splittable_features[rng.integers(len(splittable_features))]
        values = samples[:, feature[node_id]]
        split[node_id] = rng.uniform(values.min(), values.max())
        goes_right = values > split[node_id]
        stack += [
            (2 * node_id, level + 1, samples[~goes_right]),
            (2 * node_id + 1, level + 1, samples[goes_right]),
        ]
    return feature, split, path_length
