"""Vectorized scoring with a saved random forest, one tree at a time.

MLlib evaluates all trees for one row before moving to the next, so a large forest has poor cache locality, and every
task deserializes its own copy. This module evaluates a batch of rows against one tree while that tree is in the CPU
cache. It performs the same arithmetic in the same order as MLlib, so the scores are identical.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import PipelineModel
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    get,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from riskloom.functions.vectors import to_matrix

_BATCH_SIZE = 5_000


class Tree(NamedTuple):
    """A decision tree as arrays indexed by node ID. `children` holds (right, left) pairs; a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    class_shares: np.ndarray


@dataclass(frozen=True)
class Forest:
    """The broadcast trees of a saved pipeline, with their input features and scaling factors."""

    features: Sequence[str]
    scale: np.ndarray
    depth: int
    trees: Broadcast

    @classmethod
    def read(cls, spark: SparkSession, model: PipelineModel, path: str) -> "Forest":
        """Read the forest of `model`, which was loaded from `path`. PySpark exposes tree nodes only in saved files."""
        assembler, scaler, forest = model.stages
        nodes_df = spark.read.parquet(f"{path}/stages/2_{forest.uid}/data").select(
            "treeID", "nodeData.*"
        )
        weights = col("impurityStats")
        is_leaf = col("leftChild") < 0
        nodes_df = nodes_df.select(
            "treeID",
            "id",
            when(is_leaf, 0)
            .otherwise(col("split.featureIndex"))
            .cast("long")
            .alias("feature"),
            zeroifnull(get("split.leftCategoriesOrThreshold", 0)).alias("threshold"),
            when(is_leaf, array("id", "id"))
            .otherwise(array("rightChild", "leftChild"))
            .alias("children"),
            transform(
                weights, lambda w: zeroifnull(try_divide(w, weights[0] + weights[1]))
            ).alias("shares"),
        )
        table = nodes_df.toArrow().sort_by(
            [("treeID", "ascending"), ("id", "ascending")]
        )
        columns = (
            table["feature"].to_numpy(),
            table["threshold"].to_numpy(),
            to_matrix(table["children"], 2).astype(np.intp),
            to_matrix(table["shares"], 2),
        )
        root_indices = np.flatnonzero(table["id"].to_numpy() == 0)
        trees = list(
            map(Tree, *(np.split(column, root_indices[1:]) for column in columns))
        )
        scale = np.array([1 / std if std else 0.0 for std in scaler.std])
        return cls(
            assembler.getInputCols(),
            scale,
            forest.getMaxDepth(),
            spark.sparkContext.broadcast(trees),
        )

    def probability(self) -> Column:
        """Return the fraud probability column. As in the MLlib pipeline, a null or NaN feature raises an error."""

        @arrow_udf("double")
        def forest_probability(vectors: pa.Array) -> pa.Array:
            feature_matrix = to_matrix(vectors, len(self.features))
            if np.isnan(feature_matrix).any():
                raise ValueError("A row with a null or NaN feature cannot be scored.")
            batches = np.split(
                feature_matrix, range(_BATCH_SIZE, len(feature_matrix), _BATCH_SIZE)
            )
            normal_votes, fraud_votes = np.concatenate(
                [self._votes(batch) for batch in batches]
            ).T
            return pa.array(fraud_votes / (normal_votes + fraud_votes))

        return forest_probability(
            array(*[col(name).cast("double") for name in self.features])
        )

    def _votes(self, batch: np.ndarray) -> np.ndarray:
        values = (batch * self.scale).T.ravel()
        row_indices = np.arange(len(batch))
        votes = np.zeros((len(batch), 2))
        for tree in self.trees.value:
            feature_offsets = tree.feature * len(batch)
            node_ids = np.zeros_like(row_indices)
            for _ in range(self.depth):
                goes_left = values.take(
                    feature_offsets.take(node_ids) + row_indices
                ) <= tree.threshold.take(node_ids)
                node_ids = tree.children.take(2 * node_ids + goes_left)
            votes += tree.class_shares.take(node_ids, axis=0)
        return votes
