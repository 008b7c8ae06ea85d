"""Train/test splitting and class imbalance handling for labelled data.

Rows must have a unique `row_id` and a non-null `fraud_class`. Random draws depend only on the seed and the ID.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from riskloom.functions import draws
from riskloom.functions.stats import interpolate
from riskloom.plans.neighbours import nearest_neighbours
from riskloom.plans.skew import salted_join
from riskloom.plans.timelines import Extent, Timelines, running_count
from riskloom.policy import DEFAULT_SEED
from riskloom.schema import COMPONENTS, LABEL, PAYMENT_FEATURES, WEIGHT
from riskloom.workspace import materialize

TEST_SHARE = 0.2


@dataclass(frozen=True)
class ClassCounts:
    """Row counts for the normal and fraud classes."""

    normal: int
    fraud: int

    @classmethod
    def of(cls, labelled: DataFrame) -> "ClassCounts":
        return cls(
            *labelled.agg(count_if(col(LABEL) == 0), count_if(col(LABEL) == 1)).first()
        )

    @property
    def total(self) -> int:
        return self.normal + self.fraud

    @property
    def weights(self) -> dict[str, float | None]:
        """Balanced class weights, giving both classes the same total weight; None for an empty class."""
        sizes = {"normal": self.normal, "fraud": self.fraud}
        return {
            name: self.total / (2 * size) if size else None
            for name, size in sizes.items()
        }

    def row_weight(self) -> Column:
        return (
            when(col(LABEL) == 1, self.weights["fraud"])
            .otherwise(self.weights["normal"])
            .cast("double")
        )


def with_class_weights(labelled: DataFrame) -> DataFrame:
    """Add a `weight` column that gives both classes the same total weight."""
    return labelled.withColumn(WEIGHT, ClassCounts.of(labelled).row_weight())


def is_test_row(test_fraction: float = TEST_SHARE, seed: int = DEFAULT_SEED) -> Column:
    """Assign each row to the test set independently with probability `test_fraction`."""
    return draws.uniform("split", seed, "row_id") < test_fraction


def stratified_split(
    labelled: DataFrame, test_fraction: float = TEST_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `side` (`train` or `test`), assigning `test_fraction` of each class to test, rounded to the nearest row."""
    position = col("_position")
    # Select a row whenever the rounded cumulative target of test rows increases.
    is_test = floor((position + 1) * test_fraction + 0.5) > floor(
        position * test_fraction + 0.5
    )
    ranked = _with_random_rank(labelled, "stratify", seed)
    return ranked.withColumn("side", when(is_test, "test").otherwise("train")).drop(
        "_position"
    )


def stratified_folds(
    labelled: DataFrame, n_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a zero-based `fold` column, distributing each class evenly across the folds."""
    ranked = _with_random_rank(labelled, "fold", seed)
    return ranked.withColumn("fold", (col("_position") % n_folds).cast("int")).drop(
        "_position"
    )


def undersample(labelled: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep all fraud rows and randomly downsample normal rows to about the same count."""
    counts = ClassCounts.of(labelled)
    sample_fraction = counts.fraud / max(counts.normal, 1)
    return labelled.filter(
        (col(LABEL) == 1)
        | (draws.uniform("undersample", seed, "row_id") < sample_fraction)
    )


def synthetic_frauds(
    labelled: DataFrame,
    n_neighbours: int = 5,
    recall: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return SMOTE rows (Chawla et al., 2002) that oversample fraud to about the number of normal rows.

    Each row is interpolated at fraction `mix` between a real fraud row (its parent) and one of the parent's
    nearest fraud neighbours in PCA space. The neighbour search finds at least the fraction `recall` of true
    neighbours. `PAYMENT_FEATURES` must be non-null.
    """
    counts = ClassCounts.of(labelled)
    n_copies = counts.normal // max(counts.fraud, 1) - 1
    frauds = materialize(
        labelled.filter((col(LABEL) == 1) & lit(n_copies > 0)).select(
            col("row_id").alias("point_id"), array(*PAYMENT_FEATURES).alias("values")
        ),
        "frauds",
    )
    points = frauds.select(
        "point_id", F.slice("values", 1, len(COMPONENTS)).alias("vector")
    )
    knn_graph = nearest_neighbours(points, len(COMPONENTS), n_neighbours, recall)
    edges = knn_graph.select("point_id", explode("ids").alias("neighbour_id"))
    # Collect neighbours once per parent, so rows are exploded only after the last shuffle.
    parents = (
        salted_join(
            edges,
            frauds.withColumnRenamed("point_id", "neighbour_id"),
            ["neighbour_id"],
            "point_id",
        )
        .groupBy("point_id")
        .agg(
            sort_array(collect_list(struct("neighbour_id", "values"))).alias("nearest")
        )
        .join(frauds, "point_id")
    )
    sampled_neighbour = col("nearest")[
        draws.choice("neighbour", seed, F.size("nearest"), "point_id", "copy_no")
    ]
    interpolated = [
        interpolate(
            col("values")[index], col("towards.values")[index], col("mix")
        ).alias(name)
        for index, name in enumerate(PAYMENT_FEATURES)
    ]
    return (
        parents.withColumn("copy_no", explode(sequence(lit(1), lit(n_copies))))
        .withColumns(
            {
                "towards": sampled_neighbour,
                "mix": draws.uniform("mix", seed, "point_id", "copy_no"),
            }
        )
        .select(
            col("point_id").alias("parent_id"),
            "copy_no",
            "towards.neighbour_id",
            "mix",
            *interpolated
        )
    )


def _with_random_rank(labelled: DataFrame, namespace: str, seed: int) -> DataFrame:
    with_sort_key = labelled.withColumn(
        "_draw", draws.shuffle_key(namespace, seed, "row_id")
    )
    by_class = Timelines.of(with_sort_key, [LABEL], ["_draw", "row_id"])
    return by_class.running({"_position": running_count(Extent.BEFORE_ROW)}).rows.drop(
        "_draw"
    )
