"""Exact Shapley values of boosted trees (Lundberg et al., 2020), in log-odds.

When a feature is excluded, a row follows both branches in proportion to their training weight. A leaf's
contribution then depends only on which of its few path conditions the row satisfies. Contributions are
precomputed for every combination, so explaining a row takes one lookup per leaf.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    desc,
    lit,
    posexplode,
    row_number,
)

from riskloom.functions.vectors import feature_name, to_list_array, to_matrix
from riskloom.ml.classifiers import get_model_features
from riskloom.schema import SCORE
from riskloom.workspace import new_temp_path, materialize

# A leaf's lookup table doubles in size with each level of depth.
MAX_DEPTH = 8


@dataclass(frozen=True)
class PathCondition:
    """A path's bounds on one feature, `low < value <= high`, and the fraction of training weight satisfying them."""

    low: float = -math.inf
    high: float = math.inf
    share: float = 1.0


@dataclass(frozen=True)
class Leaf:
    """A leaf's log-odds and its path conditions, keyed by feature index."""

    value: float
    conditions: Mapping[int, PathCondition]

    def expected_value(self) -> float:
        return self.value * math.prod(
            condition.share for condition in self.conditions.values()
        )

    def shapley_table(self) -> np.ndarray:
        """Return Shapley contributions by condition (rows) and bitmask (columns); bit j means condition j is met."""
        fractions = np.array(
            [condition.share for condition in self.conditions.values()]
        )
        num_conditions = len(fractions)
        is_met = (
            np.arange(2**num_conditions)[:, None] >> np.arange(num_conditions)
        ) & 1
        # A Shapley value is the marginal contribution integrated over the other features' inclusion probability.
        # The contribution is a polynomial in that probability, so Gaussian quadrature gives the exact integral.
        nodes, weights = np.polynomial.legendre.leggauss(num_conditions)
        factors = fractions + (is_met - fractions) * (nodes[:, None, None] + 1) / 2
        leave_one_out = factors.prod(axis=2, keepdims=True) / factors
        return (
            self.value
            * (is_met - fractions)
            * np.tensordot(weights / 2, leave_one_out, axes=1)
        ).T.copy()


def read_leaves(spark: SparkSession, model: GBTClassificationModel) -> list[Leaf]:
    """List the leaves of all trees. PySpark exposes tree nodes only through a saved model's files."""
    if model.getMaxDepth() > MAX_DEPTH:
        raise ValueError(
            f"Trees may be at most {MAX_DEPTH} deep, got {model.getMaxDepth()}."
        )
    path = new_temp_path(spark, "trees")
    model.save(path)
    nodes = sorted(
        spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    )
    weights = model.treeWeights
    leaves = []
    for tree_id, tree_nodes in groupby(nodes, key=lambda row: row["treeID"]):
        # The model's log-odds are twice the weighted sum of its tree predictions.
        leaves += _iter_leaves(
            {row["id"]: row for row in tree_nodes}, 0, {}, 2 * weights[tree_id]
        )
    return leaves


def shapley_values(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Return one Shapley value per input row and feature, with features ranked by mean absolute Shapley value.

    `model` must be a boosted trees pipeline from `Examples.fit`. A row's values plus `base_value` sum to its log-odds.
    """
    features = get_model_features(model)
    leaves = read_leaves(df.sparkSession, model.stages[-1])
    tables = [
        (leaf.conditions, leaf.shapley_table()) for leaf in leaves if leaf.conditions
    ]

    @arrow_udf("array<double>")
    def explain(vectors: pa.Array) -> pa.Array:
        return to_list_array(
            _lookup_shapley_values(to_matrix(vectors, len(features)), tables)
        )

    probability = vector_to_array("probability")[1].alias(SCORE)
    shapley_array = explain(vector_to_array("features")).alias("values")
    explained_df = materialize(
        model.transform(df).select("row_id", probability, shapley_array), "shapley"
    )
    shapley_df = explained_df.select(
        "row_id", SCORE, posexplode("values").alias("feature_no", "shapley_value")
    )
    importance_df = (
        shapley_df.groupBy("feature_no")
        .agg(avg(F.abs("shapley_value")).alias("mean_abs_shapley"))
        .select("*", feature_name(features))
        .withColumn(
            "feature_rank",
            row_number().over(Window.orderBy(desc("mean_abs_shapley"), "feature")),
        )
    )
    base_value = lit(math.fsum(leaf.expected_value() for leaf in leaves)).alias(
        "base_value"
    )
    return shapley_df.join(broadcast(importance_df), "feature_no").select(
        "row_id",
        "feature",
        SCORE,
        base_value,
        "shapley_value",
        "mean_abs_shapley",
        "feature_rank",
    )


def _iter_leaves(
    tree: Mapping[int, Row],
    node_id: int,
    conditions: Mapping[int, PathCondition],
    scale: float,
) -> Iterator[Leaf]:
    node = tree[node_id]
    if node["leftChild"] < 0:
        yield Leaf(scale * node["prediction"], conditions)
        return
    feature, (threshold,) = (
        node["split"]["featureIndex"],
        node["split"]["leftCategoriesOrThreshold"],
    )
    parent_condition = conditions.get(feature, PathCondition())
    child_bounds = {
        node["leftChild"]: (
            parent_condition.low,
            min(parent_condition.high, threshold),
        ),
        node["rightChild"]: (
            max(parent_condition.low, threshold),
            parent_condition.high,
        ),
    }
    weights = {
        child_id: tree[child_id]["impurityStats"][0] for child_id in child_bounds
    }
    for child_id, (low, high) in child_bounds.items():
        child_condition = PathCondition(
            low,
            high,
            parent_condition.share * weights[child_id] / sum(weights.values()),
        )
        yield from _iter_leaves(
            tree, child_id, {**conditions, feature: child_condition}, scale
        )


def _lookup_shapley_values(
    batch: np.ndarray, tables: Sequence[tuple[Mapping[int, PathCondition], np.ndarray]]
) -> np.ndarray:
    columns = np.ascontiguousarray(batch.T)
    values = np.zeros_like(columns)
    for conditions, table in tables:
        bitmask = np.zeros(len(batch), dtype=np.intp)
        for bit, (feature, condition) in enumerate(conditions.items()):
            bitmask += (
                (columns[feature] > condition.low)
                & (columns[feature] <= condition.high)
            ) << bit
        for feature, contributions in zip(conditions, table, strict=True):
            values[feature] += contributions[bitmask]
    return values.T
