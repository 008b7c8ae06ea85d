"""Logistic models stored as coefficients and scored with column expressions, in both batch and streaming."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    transform,
)

from riskloom.functions.stats import sigmoid
from riskloom.policy import ALERT_THRESHOLD
from riskloom.schema import SCORE, TABLES
from riskloom.sources.tables import create_local_df, quoted

# A plain model uses only the payment's own features; a velocity model may also use the detector's hourly features.
PLAIN_FEATURE_SET = "plain"
VELOCITY_FEATURE_SET = "velocity"


@dataclass(frozen=True)
class Term:
    """A feature's weight, which applies to the feature divided by `std`."""

    feature: str
    weight: float
    std: float

    @property
    def slope(self) -> float:
        return self.weight / self.std


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression model, stored as one row of a `saved_models` table."""

    version: int
    feature_set: str
    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def from_row(cls, row: Row) -> "LinearModel":
        terms = tuple(Term(*term) for term in sorted(row["terms"]))
        return cls(row["model_version"], row["feature_set"], row["intercept"], terms)

    @property
    def features(self) -> list[str]:
        return [term.feature for term in self.terms]

    def log_odds(self) -> Column:
        """Return the log-odds of fraud, or null if any of the model's features is null."""
        products = [f"{term.slope!r}D * {quoted(term.feature)}" for term in self.terms]
        return expr(" + ".join([f"{self.intercept!r}D", *products]))

    def probability(self) -> Column:
        return sigmoid(self.log_odds())

    def score(self, df: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
        """Add `model_version`, `fraud_probability` and `is_fraud`; the last two are null if any feature is null."""
        scored_df = df.withColumns(
            {"model_version": lit(self.version).cast("long"), SCORE: self.probability()}
        )
        return scored_df.withColumn("is_fraud", (col(SCORE) > threshold).cast("int"))

    def save(self, spark: SparkSession, path: str, mode: str = "errorifexists") -> None:
        models_to_dataframe(spark, [self]).write.mode(mode).parquet(path)


def predict_probabilities(models: Collection[LinearModel]) -> Column:
    """Return an array of each model's fraud probability; all are null if a feature of any model is null.

    Coefficients are passed as array literals. One expression per model would generate a method too large for the JVM
    to compile.
    """
    features = sorted({feature for model in models for feature in model.features})

    def to_sql_array(model: LinearModel) -> str:
        coefs = {term.feature: term.slope for term in model.terms}
        values = [model.intercept, *(coefs.get(feature, 0.0) for feature in features)]
        return "array({})".format(", ".join(f"{value!r}D" for value in values))

    log_odds = " + ".join(
        f"_model[{i}] * {value}"
        for i, value in enumerate(["1", *map(quoted, features)])
    )
    return transform(
        expr(
            f"transform(array({', '.join(map(to_sql_array, models))}), _model -> {log_odds})"
        ),
        sigmoid,
    )


def score_with_models(
    df: DataFrame, models: Mapping[object, LinearModel], key_col: str
) -> DataFrame:
    """Return one row per input row and model, with the model's key in `key_col` and its `fraud_probability`."""
    scores_by_model = map_from_arrays(
        lit(list(models)), predict_probabilities(models.values())
    )
    return df.select("*", explode(scores_by_model).alias(key_col, SCORE))


def models_to_dataframe(
    spark: SparkSession, models: Sequence[LinearModel]
) -> DataFrame:
    return create_local_df(spark, map(astuple, models), TABLES["saved_models"])


def read_models(spark: SparkSession, path: str) -> DataFrame:
    """Read a `saved_models` table, or recursively read all such tables under a directory."""
    return spark.read.schema(TABLES["saved_models"]).parquet(
        path, recursiveFileLookup=True
    )


def load_model(
    spark: SparkSession, path: str, feature_set: str | None = None
) -> LinearModel:
    """Load the highest model version saved at `path`, optionally filtered by feature set."""
    models_df = read_models(spark, path)
    if feature_set:
        models_df = models_df.filter(col("feature_set") == feature_set)
    latest_row = models_df.orderBy(desc("model_version")).first()
    if latest_row is None:
        raise LookupError(f"No {feature_set or 'saved'} model at {path}.")
    return LinearModel.from_row(latest_row)
