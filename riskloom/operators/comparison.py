"""Ensemble voting and A/B testing of models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    conv,
    count,
    count_distinct,
    count_if,
    lit,
    md5,
    sqrt,
    substring,
    when,
)

from riskloom.functions.stats import indicator, safe_divide
from riskloom.operators.evaluation import confusion_counts
from riskloom.policy import ALERT_THRESHOLD, DECISION_THRESHOLD
from riskloom.schema import SCORE
from riskloom.sources.tables import create_local_df


def compute_ensemble_votes(
    scores: DataFrame, row_key: str = "record_id", threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Combine a payment's scores by their mean (soft vote) and by majority (hard vote; a tie means normal)."""
    n_models, mean_score = count("*"), avg(SCORE)
    fraud_votes = count_if(col(SCORE) > threshold)
    return scores.groupBy(row_key).agg(
        n_models.cast("int").alias("n_models"),
        mean_score.alias("soft_probability"),
        indicator(mean_score > threshold).alias("soft_vote"),
        fraud_votes.cast("int").alias("n_fraud_votes"),
        indicator(2 * fraud_votes > n_models).alias("hard_vote"),
    )


def experiment_arm(user_id: Column) -> Column:
    """Assign a user to arm A or B by the MD5 hash of their ID, so that other systems can reproduce the assignment."""
    user_hash = conv(substring(md5(user_id.cast("string")), 1, 8), 16, 10).cast("long")
    return when(user_hash % 2 == 0, "A").when(user_hash % 2 == 1, "B")


def filter_to_assigned_arm(scores: DataFrame, model_a: str, model_b: str) -> DataFrame:
    """Add each user's `arm` and keep only the scores from the model assigned to that arm."""
    arm = col("arm")
    with_arm = scores.withColumn("arm", experiment_arm(col("user_id")))
    assigned_model = when(arm == "A", model_a).when(arm == "B", model_b)
    return with_arm.filter(
        col("model_name").isin(model_a, model_b) & (col("model_name") == assigned_model)
    )


def ab_test(
    assigned_scores: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compare the arms' error rates with a two-proportion z-test.

    `assigned_scores` comes from `filter_to_assigned_arm`. A positive `z_score` means B has the higher error rate.
    """
    arm = col("arm")
    arm_counts = assigned_scores.groupBy("arm").agg(
        count_distinct("user_id").alias("n_users"),
        count("*").alias("n_rows"),
        *confusion_counts(threshold)
    )
    arms = (
        create_local_df(assigned_scores.sparkSession, [("A",), ("B",)], "arm string")
        .join(arm_counts, "arm", "left")
        .fillna(0)
    )

    global_window = Window.partitionBy()
    errors = col("fp") + col("fn")
    error_rate = safe_divide(errors, "n_rows")
    rate_a, rate_b = (
        F.max(when(arm == name, error_rate)).over(global_window) for name in "AB"
    )
    pooled_rate = safe_divide(
        F.sum(errors).over(global_window), F.sum("n_rows").over(global_window)
    )
    standard_error = sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * F.sum(safe_divide(lit(1), "n_rows")).over(global_window)
    )
    return arms.select("arm", "n_users", "n_rows", "fp", "fn").withColumns(
        {
            "error_rate": error_rate,
            "z_score": safe_divide(rate_b - rate_a, standard_error),
        }
    )
