"""Queries that evaluate the fraud classification performance of the models in the score table."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import comparison, evaluation, model_cards
from riskloom.schema import LABEL, SCORE
from riskloom.sources.tables import deduplicate_scores, read_scores, read_table

_EVALUATION_COLUMNS = (LABEL, SCORE)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per model and class, with averages and accuracy."""
    return evaluation.classification_report(
        read_scores(spark, data_dir, _EVALUATION_COLUMNS)
    )


def confusion_and_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and misclassification cost at the decision and alert thresholds."""
    return evaluation.compute_confusion_matrix(
        read_scores(spark, data_dir, _EVALUATION_COLUMNS)
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC and average precision, and flag the best model by ROC AUC."""
    metrics_df = evaluation.ranking_metrics(
        read_scores(spark, data_dir, _EVALUATION_COLUMNS)
    )
    return evaluation.mark_best(metrics_df, "roc_auc", "model_name")


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves."""
    return evaluation.curves(read_scores(spark, data_dir, _EVALUATION_COLUMNS))


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's score distribution for legitimate and fraudulent payments."""
    scores_df = read_table(spark, data_dir, "model_scores", _EVALUATION_COLUMNS)
    return evaluation.score_density(
        deduplicate_scores(scores_df), ranging_like=scores_df
    )


def threshold_cost_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's misclassification cost at 100 thresholds and identify the lowest-cost threshold."""
    return evaluation.threshold_costs(read_scores(spark, data_dir, _EVALUATION_COLUMNS))


def adaptive_daily_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cost of a threshold tuned daily on the preceding week with that of the fixed alert threshold."""
    return evaluation.adaptive_thresholds(
        read_scores(spark, data_dir, [*_EVALUATION_COLUMNS, "event_time"])
    )


def focal_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's focal loss and log loss."""
    return evaluation.focal_loss(read_scores(spark, data_dir, _EVALUATION_COLUMNS))


def voting_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each transaction's scores into ensemble decisions using soft and hard voting."""
    return comparison.compute_ensemble_votes(read_scores(spark, data_dir, [SCORE]))


def ab_test_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare error rates of logistic regression (arm A) and boosted trees (arm B) on a 50/50 user split."""
    scores_df = read_table(
        spark, data_dir, "model_scores", [*_EVALUATION_COLUMNS, "user_id"]
    )
    assigned_scores_df = comparison.filter_to_assigned_arm(
        scores_df, "logistic_regression", "boosted_trees"
    )
    return comparison.ab_test(deduplicate_scores(assigned_scores_df))


def model_card_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's alert metrics and ROC AUC by amount bin, time of day and customer segment."""
    cardholders_df = read_table(spark, data_dir, "cardholders")
    return model_cards.performance_by_slice(
        read_scores(spark, data_dir, _EVALUATION_COLUMNS), cardholders_df
    )
