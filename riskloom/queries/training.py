"""Queries for training data preparation, model training, model selection and retraining.

If the history has no complete labelled rows, score outputs are empty and reports have zero counts.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import training
from riskloom.jobs.features import build_training_matrix, split_history
from riskloom.ml.classifiers import NoLabelledRowsError
from riskloom.ml.linear import PLAIN_FEATURE_SET, load_model
from riskloom.ml.online import update_daily
from riskloom.ml.registry import ModelRegistry
from riskloom.ml.selection import compare_imbalance_strategies
from riskloom.operators import drift, sampling
from riskloom.queries.inputs import BASELINE_END, HISTORY_START, feature_table
from riskloom.schema import LABEL, PAYMENT_FEATURES, SCORE
from riskloom.sources.tables import (
    create_local_df,
    publish_table,
    read_scores,
    read_table,
    table_path,
)
from riskloom.workspace import new_temp_path


def weighted_scaled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training matrix with balanced class weights and features scaled to unit standard deviation."""
    return build_training_matrix(
        read_table(spark, data_dir, "card_history"), new_temp_path(spark, "matrix")
    )


def undersample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all fraudulent payments and randomly sample about the same number of normal payments."""
    labelled_df = read_table(spark, data_dir, "card_history", [LABEL])
    return sampling.undersample(labelled_df).select("row_id", LABEL, "amount")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled payments 80/20 into train and test sets, stratified by label."""
    split_df = split_history(
        read_table(spark, data_dir, "card_history"), new_temp_path(spark, "split")
    )
    return split_df.select("row_id", LABEL, "side", "side_fraud_rate")


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate enough synthetic fraud rows to balance the classes by interpolating between neighbouring frauds."""
    return sampling.synthetic_frauds(
        read_table(spark, data_dir, "card_history", [LABEL, *PAYMENT_FEATURES])
    )


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression and score every complete labelled payment."""
    return _train(spark, data_dir, "logistic_regression")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and score every complete labelled payment."""
    return _train(spark, data_dir, "random_forest")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees and score every complete labelled payment."""
    return _train(spark, data_dir, "boosted_trees")


def model_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for the three classifiers, identifying the best model and its minimum-cost threshold."""
    work_dir = new_temp_path(spark, "training")
    publish_table(feature_table(spark, data_dir), work_dir, "features")
    try:
        return training.train_and_select(
            spark, f"{work_dir}/features", f"{work_dir}/best", f"{work_dir}/report"
        )
    except NoLabelledRowsError:
        return training.default_leaderboard(spark)


def cross_validated_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated ROC AUC for each logistic regression regularisation setting."""
    return training.tune_logistic(
        read_table(spark, data_dir, "card_history"), new_temp_path(spark, "tuned")
    )


def imbalance_strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test metrics across class imbalance strategies: none, class weights, undersampling and SMOTE."""
    return compare_imbalance_strategies(
        read_table(spark, data_dir, "card_history", [LABEL, *PAYMENT_FEATURES])
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a newly trained challenger against the saved plain model and report which is live afterwards."""
    return training.retrain_and_promote(
        read_table(spark, data_dir, "card_history"), _build_registry(spark, data_dir)
    )


def triggered_retraining_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a champion/challenger evaluation for each degradation alert date and report the resulting live version."""
    degradation_df = drift.model_degradation(
        read_scores(spark, data_dir, [SCORE, LABEL, "event_time"]), BASELINE_END
    )
    history_df = read_table(spark, data_dir, "card_history")
    return training.retrain_on_degradation(
        degradation_df, history_df, HISTORY_START, _build_registry(spark, data_dir)
    )


def mini_batch_model_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved plain model's weights after one gradient step per day of labelled payments."""
    model = load_model(spark, table_path(data_dir, "saved_models"), PLAIN_FEATURE_SET)
    labelled_df = read_table(
        spark, data_dir, "card_history", [LABEL, "time_s", *PAYMENT_FEATURES]
    )
    return update_daily(model, labelled_df, new_temp_path(spark, "updates"))


def _build_registry(spark: SparkSession, data_dir: str) -> ModelRegistry:
    registry = ModelRegistry(spark, new_temp_path(spark, "registry"))
    registry.adopt(read_table(spark, data_dir, "saved_models"))
    return registry


def _train(spark: SparkSession, data_dir: str, classifier: str) -> DataFrame:
    try:
        return training.train_classifier(
            feature_table(spark, data_dir), classifier, new_temp_path(spark, "model")
        )
    except NoLabelledRowsError:
        return create_local_df(
            spark,
            [],
            f"row_id bigint, {LABEL} int, is_test boolean, {SCORE} double, prediction int",
        )
