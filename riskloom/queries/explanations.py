"""Model explainability queries."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskloom.ml import attribution
from riskloom.ml.classifiers import CLASSIFIERS, TrainingSet
from riskloom.ml.linear import PLAIN_FEATURE_SET, LinearModel, load_model
from riskloom.ml.shapley import shapley_values
from riskloom.ml.surrogates import explain_with_surrogates
from riskloom.queries.inputs import feature_table
from riskloom.schema import LABEL, PAYMENT_FEATURES
from riskloom.sources.tables import drop_null_rows, read_table, table_path
from riskloom.workspace import materialize


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature score contributions for each alert from the saved plain model."""
    transactions = read_table(spark, data_dir, "card_txns", PAYMENT_FEATURES)
    return attribution.explain_alerts(transactions, _load_plain_model(spark, data_dir))


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in the saved plain model's ROC AUC when each feature is permuted."""
    labelled_history = read_table(
        spark, data_dir, "card_history", [LABEL, *PAYMENT_FEATURES]
    )
    return attribution.permutation_importance(
        labelled_history, _load_plain_model(spark, data_dir)
    )


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved plain model's mean fraud probability over a grid of values for each feature."""
    history = read_table(spark, data_dir, "card_history", PAYMENT_FEATURES)
    return attribution.partial_dependence(history, _load_plain_model(spark, data_dir))


def tree_shapley_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees and return Shapley values for every scorable payment, with feature ranks."""
    return shapley_values(*_fit_boosted_trees_with_rows(spark, data_dir))


def local_surrogate_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees and explain each alert with a local linear surrogate model."""
    return explain_with_surrogates(*_fit_boosted_trees_with_rows(spark, data_dir))


def _load_plain_model(spark: SparkSession, data_dir: str) -> LinearModel:
    return load_model(spark, table_path(data_dir, "saved_models"), PLAIN_FEATURE_SET)


def _fit_boosted_trees_with_rows(
    spark: SparkSession, data_dir: str
) -> tuple[PipelineModel, DataFrame]:
    features_df = materialize(feature_table(spark, data_dir), "features")
    examples = TrainingSet.of(features_df).examples
    return examples.fit(CLASSIFIERS["boosted_trees"]()), drop_null_rows(
        features_df, examples.features
    )
