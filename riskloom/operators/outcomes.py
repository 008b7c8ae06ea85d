"""Delayed ground-truth labels for scored payments, and evaluation of decisions against them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    max_by,
    struct,
)

from riskloom.functions.clock import to_date
from riskloom.functions.stats import safe_divide
from riskloom.operators.evaluation import (
    compute_confusion_matrix,
    confusion_counts,
    precision_recall_f1,
    ranking_metrics,
)
from riskloom.policy import DECISION_THRESHOLD, DEFAULT_COSTS, MisclassificationCosts
from riskloom.schema import LABEL, SCORE


def get_latest_outcomes(reports: DataFrame) -> DataFrame:
    """Return the latest non-null `fraud_class` for each message, breaking ties by highest `outcome_id`."""
    latest_label = max_by(LABEL, struct("reported_at", "outcome_id"))
    return (
        reports.filter(isnotnull(LABEL))
        .groupBy("message_id")
        .agg(latest_label.alias(LABEL))
    )


def daily_quality(
    decisions: DataFrame, costs: MisclassificationCosts = DEFAULT_COSTS
) -> DataFrame:
    """Evaluate `is_fraud` against `fraud_class` per event date. Unlabelled rows are counted but not evaluated."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    counts = count("*").alias("n_messages"), count_if(isnull(LABEL)).alias(
        "n_unresolved"
    )
    metrics = {
        "false_positive_rate": safe_divide(fp, fp + tn),
        "total_cost": costs.total(fn, fp),
    }
    by_day = _decision_as_score(decisions).groupBy(
        to_date("event_time").alias("event_date")
    )
    return by_day.agg(*counts, *confusion_counts(DECISION_THRESHOLD)).withColumns(
        precision_recall_f1(tp, fp, fn) | metrics
    )


def serving_quality(
    labelled: DataFrame, score_columns: Sequence[str] = (SCORE,)
) -> DataFrame:
    """Return ranking metrics for each score column.

    The `fraud_probability` row also includes the confusion matrix and cost of the `is_fraud` decisions.
    """
    score_map = map_from_arrays(lit(list(score_columns)), array(*score_columns))
    metrics = ranking_metrics(
        labelled.select(LABEL, explode(score_map).alias("score_name", SCORE)),
        ["score_name"],
    )
    decisions = _decision_as_score(labelled).withColumn("score_name", lit(SCORE))
    confusion_matrix = compute_confusion_matrix(
        decisions, [DECISION_THRESHOLD], by=["score_name"]
    ).drop("threshold")
    return metrics.join(confusion_matrix, "score_name", "left")


def _decision_as_score(decisions: DataFrame) -> DataFrame:
    return decisions.withColumn(SCORE, col("is_fraud"))
