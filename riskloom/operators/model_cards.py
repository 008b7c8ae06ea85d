"""Model card metrics: each model's performance across transaction and cardholder segments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, hour, inline, lit, struct, when

from riskloom.functions import risk
from riskloom.functions.stats import safe_divide
from riskloom.operators.behaviour import UNKNOWN_PEER_GROUP, peer_groups
from riskloom.operators.evaluation import (
    confusion_counts,
    precision_recall_f1,
    ranking_metrics,
)
from riskloom.plans.skew import salted_join
from riskloom.policy import ALERT_THRESHOLD
from riskloom.schema import LABEL, SCORE
from riskloom.workspace import materialize


def performance_by_slice(
    labelled_scores: DataFrame,
    cardholders: DataFrame,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Return each model's alert metrics and ROC AUC, overall and by amount bin, time of day and peer group.

    Good overall metrics can hide a segment with low recall or a high false positive rate. Within a `dimension`,
    each row belongs to exactly one `slice`, which is `unknown` if the value is missing.
    """
    scores = materialize(labelled_scores.drop("transaction_id", "scored_at"), "scores")
    is_night = risk.is_outside_hours(hour("event_time"), risk.NIGHT_HOUR)
    dimensions = {
        "overall": lit("all"),
        "amount_bin": risk.amount_bin(col("amount")),
        "time_of_day": when(is_night, "night").when(~is_night, "day"),
        "peer_group": col("peer_group"),
    }
    slice_structs = [
        struct(
            lit(name).alias("dimension"),
            coalesce(value, lit(UNKNOWN_PEER_GROUP)).alias("slice"),
        )
        for name, value in dimensions.items()
    ]
    with_groups = salted_join(
        scores, peer_groups(cardholders), ["user_id"], "record_id"
    )
    sliced = with_groups.select(
        "model_name", LABEL, SCORE, inline(array(*slice_structs))
    )

    group_keys = ["model_name", "dimension", "slice"]
    metrics = precision_recall_f1(col("tp"), col("fp"), col("fn"))
    return (
        sliced.groupBy(*group_keys)
        .agg(*confusion_counts(threshold))
        .join(ranking_metrics(sliced, group_keys), group_keys)
        .withColumns({**metrics, "false_positive_rate": safe_divide("fp", "n_normal")})
        .select(
            *group_keys,
            "n_normal",
            "n_fraud",
            *metrics,
            "false_positive_rate",
            "roc_auc"
        )
    )
