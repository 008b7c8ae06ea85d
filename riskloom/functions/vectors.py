"""Convert feature columns between wide format, long format and NumPy matrices."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode


def unpivot_features(
    df: DataFrame, features: Sequence[str], *id_cols: Column | str
) -> DataFrame:
    """Unpivot to one row per non-null feature value, with `id_cols`, `feature_no` and `value`.

    Integer indices are faster to group and shuffle than names. `id_cols` are evaluated before the explode.
    """
    projected = df.select(*id_cols, array(*features).alias("_values"))
    exploded = projected.select("*", posexplode("_values").alias("feature_no", "value"))
    return exploded.drop("_values").filter("value IS NOT NULL")


def feature_name(features: Sequence[str]) -> Column:
    """Map `feature_no` back to its name, aliased as `feature`."""
    return lit(list(features))[col("feature_no")].alias("feature")


def to_matrix(vectors: pa.Array | pa.ChunkedArray, vector_size: int) -> np.ndarray:
    """Convert equal-length Arrow lists to the rows of a matrix; null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), vector_size)
    )


def to_list_array(matrix: np.ndarray, mask: np.ndarray | None = None) -> pa.ListArray:
    """Convert each matrix row to an Arrow list, optionally filtering elements with a boolean `mask`."""
    if mask is None:
        lengths = np.full(len(matrix), matrix.shape[1])
        values = matrix.ravel()
    else:
        lengths, values = mask.sum(axis=1), matrix[mask]
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values))


def sum_vectors(df: DataFrame, column: str, vector_size: int) -> np.ndarray:
    """Sum an array column element-wise on the executors, collecting only the `vector_size` sums to the driver."""
    elements = df.select(posexplode(column).alias("position", "element"))
    sums = elements.groupBy("position").agg(F.sum("element").alias("sum")).toArrow()
    return np.bincount(
        sums["position"].to_numpy(), sums["sum"].to_numpy(), minlength=vector_size
    )
