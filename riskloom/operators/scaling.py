"""Feature scaling to unit standard deviation, using statistics that can be stored and applied to new data."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, posexplode

from riskloom.functions.stats import stable_mean, stable_std
from riskloom.functions.vectors import unpivot_features


def compute_stddevs(df: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Return each feature's sample standard deviation, or 0 where it is undefined."""
    long_df = unpivot_features(df, features)
    stddev_by_index = dict(
        long_df.groupBy("feature_no").agg(stable_std("value")).collect()
    )
    return {
        name: stddev_by_index.get(index) or 0.0 for index, name in enumerate(features)
    }


def scaled_vector(stddevs: Mapping[str, float]) -> Column:
    """Return an array of features divided by their standard deviations. Zero-variance features become 0."""
    return array(
        *[col(name) / std if std else lit(0.0) for name, std in stddevs.items()]
    )


def mean_and_scale(vectors: DataFrame, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and scale that standardise each dimension of the array column `vector`.

    The scale is 1 where the standard deviation is zero or undefined.
    """
    mean, scale = np.zeros(n_dims), np.ones(n_dims)
    by_position = vectors.select(
        posexplode("vector").alias("position", "value")
    ).groupBy("position")
    for position, avg, std in by_position.agg(
        stable_mean("value"), stable_std("value")
    ).collect():
        mean[position], scale[position] = avg or 0, std or 1
    return mean, scale
