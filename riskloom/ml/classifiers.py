"""The three fraud classifiers, which share the same feature assembly and scaling stages."""

import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from types import MappingProxyType

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays
from pyspark.sql.types import NumericType

from riskloom.ml.forest import Forest
from riskloom.ml.linear import PLAIN_FEATURE_SET, LinearModel, Term
from riskloom.operators.sampling import ClassCounts, is_test_row
from riskloom.policy import DECISION_THRESHOLD, DEFAULT_SEED
from riskloom.schema import LABEL, SCORE, WEIGHT
from riskloom.session import run_in_parallel
from riskloom.sources.files import Folder
from riskloom.sources.tables import drop_null_rows, quoted
from riskloom.workspace import checkpoint

# ID, timestamp, label and weight columns, which must not be used as features.
NON_FEATURE_COLUMNS = (
    "row_id",
    "user_id",
    "merchant_id",
    "time_s",
    "prev_trans_time",
    LABEL,
    WEIGHT,
)

# Hyperparameters of the three classifiers.
LOGISTIC_PARAMS = {"maxIter": 100, "regParam": 0.01, "elasticNetParam": 0.5}
FOREST_PARAMS = {
    "numTrees": 100,
    "maxDepth": 10,
    "featureSubsetStrategy": "sqrt",
    "subsamplingRate": 0.8,
}
BOOSTING_PARAMS = {
    "maxIter": 50,
    "maxDepth": 5,
    "stepSize": 0.1,
    "subsamplingRate": 0.8,
}

# Caching node IDs avoids traversing each tree from the root at every level and produces the same forest. At depth 10
# the lineage is too short to be worth checkpointing. Shallow boosted trees do not benefit from this cache.
_FOREST_EXECUTION_PARAMS = {"cacheNodeIds": True, "checkpointInterval": -1}

LOGISTIC = "logistic_regression"
CLASSIFIERS: Mapping[str, Callable[[], Estimator]] = MappingProxyType(
    {
        LOGISTIC: lambda: LogisticRegression(family="binomial", **LOGISTIC_PARAMS),
        "random_forest": lambda: RandomForestClassifier(
            seed=DEFAULT_SEED, **FOREST_PARAMS, **_FOREST_EXECUTION_PARAMS
        ),
        "boosted_trees": lambda: GBTClassifier(seed=DEFAULT_SEED, **BOOSTING_PARAMS),
    }
)

_ROWS_PER_TASK_SQUARED = 5_000
_MAX_ROWS_PER_TASK = 1_000_000
_BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_DECISION_FILE = "decision.json"


class NoLabelledRowsError(ValueError):
    """Raised when a feature table has no complete labelled rows to train on or score."""


@dataclass(frozen=True)
class Examples:
    """Weighted, labelled feature vectors and their fitted scaler, reusable across model fits."""

    features: tuple[str, ...]
    vectors: DataFrame
    scaler: StandardScalerModel
    scaled: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str], is_stored: bool = False
    ) -> "Examples":
        """Build examples from rows with a non-null label and `features`. Without a `weight` column, weights are 1.

        The vectors are checkpointed unless `is_stored` indicates that `df` is already materialized.
        """
        columns = [
            # Declaring both classes saves a pass and keeps the model binary even if the data contains only one class.
            col(LABEL).alias("label", metadata=_BINARY_LABEL),
            WEIGHT if WEIGHT in df.columns else lit(1.0).alias(WEIGHT),
            array_to_vector(array(*features).cast("array<double>")).alias("unscaled"),
        ]
        vectors_df = (
            df.select(*columns) if is_stored else checkpoint(df.select(*columns))
        )
        if vectors_df.isEmpty():
            raise ValueError("There are no complete labelled rows to train on.")
        scaler = StandardScaler(inputCol="unscaled", outputCol="features").fit(
            vectors_df
        )
        return cls(
            tuple(features),
            vectors_df,
            scaler,
            scaler.transform(vectors_df).drop("unscaled"),
        )

    def fit(self, classifier: Estimator) -> PipelineModel:
        """Fit a classifier on features scaled to unit variance. The returned pipeline takes raw feature columns."""
        model = classifier.copy({classifier.weightCol: WEIGHT}).fit(self.scaled)
        assembler = VectorAssembler(inputCols=list(self.features), outputCol="unscaled")
        return PipelineModel([assembler, self.scaler, model])

    def fit_all(
        self, classifiers: Mapping[str, Estimator] | None = None
    ) -> dict[str, PipelineModel]:
        """Fit several classifiers in parallel, defaulting to those in `CLASSIFIERS`.

        The scaled vectors are checkpointed once and shared; otherwise each fit would compute them up to three times.
        """
        classifiers = classifiers or {
            name: factory() for name, factory in CLASSIFIERS.items()
        }
        checkpointed = replace(self, scaled=checkpoint(self.scaled))
        fit_jobs = [
            partial(checkpointed.fit, classifier) for classifier in classifiers.values()
        ]
        return dict(
            zip(
                classifiers,
                run_in_parallel(self.vectors.sparkSession, fit_jobs),
                strict=True,
            )
        )

    def fit_logistic(
        self,
        reg_param: float = LOGISTIC_PARAMS["regParam"],
        l1_ratio: float = LOGISTIC_PARAMS["elasticNetParam"],
        version: int = 1,
        feature_set: str = PLAIN_FEATURE_SET,
    ) -> LinearModel:
        """Fit the same logistic regression as `fit` would, and return it as a `LinearModel`."""
        # The solver standardizes features internally before regularizing, so it can read the unscaled vectors.
        params = {
            "featuresCol": "unscaled",
            "weightCol": WEIGHT,
            "regParam": reg_param,
            "elasticNetParam": l1_ratio,
        }
        model = CLASSIFIERS[LOGISTIC]().setParams(**params).fit(self.vectors)
        terms = (
            Term(name, float(coef * std), float(std) or 1.0)
            for name, coef, std in zip(
                self.features,
                model.coefficients.toArray(),
                self.scaler.std,
                strict=True,
            )
        )
        # With a single class the intercept is infinite; +/-1000 gives the same probabilities and is serializable.
        intercept = (
            model.intercept
            if math.isfinite(model.intercept)
            else math.copysign(1000.0, model.intercept)
        )
        return LinearModel(version, feature_set, intercept, tuple(terms))


@dataclass(frozen=True)
class TrainingSet:
    """The complete labelled `rows` of a feature table, with class weights and a random `is_test` flag.

    `examples` holds the training split; the scaler is also fitted on that split only.
    """

    rows: DataFrame
    counts: ClassCounts
    examples: Examples

    @classmethod
    def of(cls, features_df: DataFrame) -> "TrainingSet":
        features = feature_columns(features_df)
        counts = ClassCounts.of(features_df)
        split_df = drop_null_rows(features_df, [LABEL, *features]).select(
            "row_id",
            LABEL,
            *features,
            counts.row_weight().alias(WEIGHT),
            is_test_row().alias("is_test"),
        )
        df = checkpoint(repartition_for_training(split_df, counts.total))
        if df.isEmpty():
            raise NoLabelledRowsError(
                "The feature table has no complete labelled rows."
            )
        return cls(
            df, counts, Examples.of(df.filter("NOT is_test"), features, is_stored=True)
        )

    def held_out_scores(self, models: Mapping[str, PipelineModel]) -> DataFrame:
        """Score the test split with every model in a single pass, so each task deserializes the models once."""
        test_df = self.rows.filter("is_test")
        score_cols = [f"_score_{i}" for i in range(len(models))]
        for score_col, model in zip(score_cols, models.values(), strict=True):
            test_df = (
                score(model, test_df)
                .drop("prediction")
                .withColumnRenamed(SCORE, score_col)
            )
        scores_by_model = map_from_arrays(lit(list(models)), array(*score_cols))
        scores_df = test_df.select(
            "row_id", LABEL, explode(scores_by_model).alias("model_name", SCORE)
        )
        return scores_df.select("model_name", "row_id", LABEL, SCORE)


@dataclass(frozen=True)
class SavedClassifier:
    """A fitted pipeline, including its scaler, and the threshold at or above which a score counts as fraud."""

    model: PipelineModel
    name: str
    threshold: float = DECISION_THRESHOLD

    @property
    def features(self) -> list[str]:
        return get_model_features(self.model)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `fraud_probability` and `is_fraud` to a batch or streaming DataFrame. Drops rows with null features."""
        scored_df = score(self.model, drop_null_rows(df, self.features))
        return scored_df.drop("prediction").withColumn(
            "is_fraud", (col(SCORE) >= self.threshold).cast("int")
        )

    def score_all(self, df: DataFrame) -> DataFrame:
        """Like `score`, but keep rows with null features and leave their outputs null. Scans `df` twice."""
        incomplete_df = df.filter(
            " OR ".join(f"{quoted(name)} IS NULL" for name in self.features)
        )
        return self.score(df).unionByName(incomplete_df, allowMissingColumns=True)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        self.model.write().overwrite().save(f"{model_dir}/model")
        Folder(spark, model_dir).write_json(
            _DECISION_FILE, {"name": self.name, "threshold": self.threshold}
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SavedClassifier":
        return cls(
            PipelineModel.load(f"{model_dir}/model"),
            **Folder(spark, model_dir).read_json(_DECISION_FILE),
        )

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        return _DECISION_FILE in Folder(spark, path).names()


def repartition_for_training(df: DataFrame, row_count: int) -> DataFrame:
    """Partition and sort deterministically from `row_id` and `row_count`, because tree models sample per partition.

    Fitting makes hundreds of short passes, so partition count and size both grow with the square root of `row_count`.
    """
    num_partitions = 1 + max(
        math.isqrt(row_count // _ROWS_PER_TASK_SQUARED), row_count // _MAX_ROWS_PER_TASK
    )
    return df.repartition(num_partitions, "row_id").sortWithinPartitions("row_id")


def feature_columns(
    df: DataFrame, exclude: Collection[str] = NON_FEATURE_COLUMNS
) -> list[str]:
    """List the numeric columns not in `exclude`, so new feature columns are picked up automatically."""
    numeric_cols = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_cols if name not in exclude]


def get_model_features(model: PipelineModel) -> list[str]:
    """Return the input columns of a model from `Examples.fit`, in feature vector order."""
    return model.stages[0].getInputCols()


def score(
    model: PipelineModel, df: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Add `fraud_probability` and `prediction` to a batch or streaming DataFrame. Features must be non-null."""
    scored_df = model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(SCORE)
    )
    return _with_prediction(scored_df, threshold)


def score_with_saved(
    model_dir: str, df: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Load a `SavedClassifier` and `score` a large table with it. A random forest is evaluated one tree at a time."""
    spark = df.sparkSession
    model = SavedClassifier.load(spark, model_dir).model
    if not isinstance(model.stages[-1], RandomForestClassificationModel):
        return score(model, df, threshold)
    forest = Forest.read(spark, model, f"{model_dir}/model")
    return _with_prediction(df.withColumn(SCORE, forest.probability()), threshold)


def _with_prediction(scored_df: DataFrame, threshold: float) -> DataFrame:
    return scored_df.withColumn("prediction", (col(SCORE) > threshold).cast("int"))
