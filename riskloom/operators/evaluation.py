"""Exact evaluation metrics for fraud classifiers.

`scores` must have non-null `fraud_class` and `fraud_probability` columns. Results are grouped by the `by` columns.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc_nulls_last,
    expr,
    greatest,
    inline,
    lit,
    log,
    posexplode,
    rint,
    row_number,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from riskloom.functions.clock import to_date
from riskloom.functions.stats import indicator, safe_divide
from riskloom.functions.vectors import sum_vectors, to_list_array, to_matrix
from riskloom.plans.distributions import cumulative_counts, equal_width_bin, histogram
from riskloom.plans.skew import broadcast_if_small
from riskloom.policy import (
    ALERT_THRESHOLD,
    DECISION_THRESHOLD,
    DEFAULT_COSTS,
    MisclassificationCosts,
)
from riskloom.schema import LABEL, SCORE

MODEL_KEYS = ("model_name",)
THRESHOLD_STEPS = 100

# 32 MB of doubles.
MAX_BROADCAST_SCORES = 1 << 22

_MIN_PROBABILITY = 1e-15


def confusion_counts(threshold: float) -> list[Column]:
    """Return `tp`, `fp`, `fn` and `tn` aggregates, where a score strictly above `threshold` predicts fraud."""
    is_flagged = col(SCORE) > threshold
    is_fraud = col(LABEL) == 1
    outcomes = {
        "tp": is_flagged & is_fraud,
        "fp": is_flagged & ~is_fraud,
        "fn": ~is_flagged & is_fraud,
        "tn": ~is_flagged & ~is_fraud,
    }
    return [count_if(outcome).alias(name) for name, outcome in outcomes.items()]


def precision_recall_f1(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Return precision, recall and F1 for one class; each is null where its denominator is zero."""
    return {
        "precision_score": safe_divide(tp, tp + fp),
        "recall_score": safe_divide(tp, tp + fn),
        "f1_score": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def compute_confusion_matrix(
    scores: DataFrame,
    thresholds: Sequence[float] = (DECISION_THRESHOLD, ALERT_THRESHOLD),
    costs: MisclassificationCosts = DEFAULT_COSTS,
    by: Sequence[str] = MODEL_KEYS,
) -> DataFrame:
    """Return the confusion matrix, misclassification cost and fraud recall at each threshold."""
    matrices = [
        struct(lit(threshold).alias("threshold"), *confusion_counts(threshold))
        for threshold in thresholds
    ]
    return (
        scores.groupBy(*by)
        .agg(array(*matrices).alias("matrices"))
        .select(*by, inline("matrices"))
        .select(*by, "threshold", "tn", "fp", "fn", "tp")
        .withColumn("total_cost", costs.total(col("fn"), col("fp")))
        .withColumn("caught_share", safe_divide("tp", col("tp") + col("fn")))
    )


def classification_report(
    scores: DataFrame,
    threshold: float = DECISION_THRESHOLD,
    by: Sequence[str] = MODEL_KEYS,
) -> DataFrame:
    """Return precision, recall and F1 for each class, with macro and support-weighted averages.

    Undefined metrics default to 0.
    """
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    normal_metrics = precision_recall_f1(tn, fn, fp)
    fraud_metrics = precision_recall_f1(tp, fp, fn)
    n_normal, n_fraud = tn + fp, tp + fn
    n_rows = n_normal + n_fraud

    def build_report_row(
        name: str, fraud_weight: Column | float, support: Column
    ) -> Column:
        weighted_metrics = [
            (
                (1 - fraud_weight) * zeroifnull(normal_metrics[key])
                + fraud_weight * zeroifnull(fraud_metrics[key])
            ).alias(key)
            for key in fraud_metrics
        ]
        return struct(
            lit(name).alias("report_line"), *weighted_metrics, support.alias("support")
        )

    report_rows = array(
        build_report_row("normal", 0.0, n_normal),
        build_report_row("fraud", 1.0, n_fraud),
        build_report_row("macro_avg", 0.5, n_rows),
        build_report_row("weighted_avg", n_fraud / n_rows, n_rows),
    )
    confusion_df = scores.groupBy(*by).agg(*confusion_counts(threshold))
    return confusion_df.select(
        *by, inline(report_rows), ((tp + tn) / n_rows).alias("accuracy")
    )


def curves(scores: DataFrame, by: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Return the ROC and precision-recall curves, using each distinct score as an inclusive threshold."""
    return _cumulative_counts_by_score(scores, by).select(
        *by,
        col(SCORE).alias("threshold"),
        "tp",
        "fp",
        safe_divide("tp", "frauds_total").alias("tpr"),
        safe_divide("fp", "normals_total").alias("fpr"),
        "precision_score",
    )


def ranking_metrics(scores: DataFrame, by: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Return the exact ROC AUC (tied pairs count as 0.5) and average precision; each is null where undefined."""
    n_fraud = F.sum("frauds")
    n_normal = F.sum("normals")
    concordant_pairs = F.sum(col("normals") * (col("tp") - col("frauds") / 2))
    return (
        _cumulative_counts_by_score(scores, by)
        .groupBy(*by)
        .agg(
            n_fraud.alias("n_fraud"),
            n_normal.alias("n_normal"),
            safe_divide(concordant_pairs, n_fraud.cast("double") * n_normal).alias(
                "roc_auc"
            ),
            safe_divide(F.sum(col("frauds") * col("precision_score")), n_fraud).alias(
                "average_precision"
            ),
        )
    )


def roc_areas(
    rows: DataFrame, width: int, max_broadcast: int = MAX_BROADCAST_SCORES
) -> list[float | None]:
    """Return the exact ROC AUC for each of the `width` candidates in the `scores` array column.

    If the fraud rows hold at most `max_broadcast` scores in total, those are broadcast and normal rows are ranked
    by binary search, which avoids a shuffle. Otherwise, all scores are sorted as in `ranking_metrics`.
    """
    n_fraud, n_normal = rows.agg(*_class_counts().values()).first()
    if n_fraud == 0 or n_normal == 0:
        return [None] * width
    if n_fraud * width > max_broadcast:
        metrics = ranking_metrics(
            rows.select(LABEL, posexplode("scores").alias("rival", SCORE)), by=["rival"]
        )
        return [auc for _, auc in sorted(metrics.select("rival", "roc_auc").collect())]

    normal_df, fraud_df = (
        rows.filter(col(LABEL) == label).select("scores") for label in (0, 1)
    )
    broadcast_scores = rows.sparkSession.sparkContext.broadcast(
        np.sort(to_matrix(fraud_df.toArrow()[0], width).T.copy())
    )

    def count_discordant_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((1, width))
        for batch in batches:
            for i, scores in enumerate(np.sort(to_matrix(batch["scores"], width).T)):
                fraud_scores = broadcast_scores.value[i]
                counts[0, i] += (
                    fraud_scores.searchsorted(scores)
                    + fraud_scores.searchsorted(scores, "right")
                ).sum() / 2
        yield pa.record_batch({"lost": to_list_array(counts)})

    discordant_pairs = sum_vectors(
        normal_df.mapInArrow(count_discordant_pairs, "lost array<double>"),
        "lost",
        width,
    )
    broadcast_scores.unpersist()
    return (1 - discordant_pairs / n_fraud / n_normal).tolist()


def mark_best(
    candidates: DataFrame, metric: str, *tie_breakers: Column | str
) -> DataFrame:
    """Add `is_best`, flagging the row with the highest `metric`. Expects one row per model or configuration."""
    rank_window = Window.orderBy(desc_nulls_last(metric), *tie_breakers)
    return candidates.withColumn("is_best", row_number().over(rank_window) == 1)


def score_density(
    scores: DataFrame,
    bins: int = 50,
    by: Sequence[str] = MODEL_KEYS,
    ranging_like: DataFrame | None = None,
) -> DataFrame:
    """Return a density histogram over each class's score range; a zero-width range is padded by 0.5 on each side.

    If `scores` is expensive to compute, pass a cheaper DataFrame with the same min and max scores as `ranging_like`.
    """
    group_cols = [*by, LABEL]
    padding = 0.5 * indicator(F.min(SCORE) == F.max(SCORE))
    bounds = (F.min(SCORE) - padding).alias("low"), (F.max(SCORE) + padding).alias(
        "high"
    )
    ranges = (
        (scores if ranging_like is None else ranging_like)
        .groupBy(*group_cols)
        .agg(*bounds)
    )
    low, high = col("low"), col("high")
    bin_width = (high - low) / bins
    bin_index = equal_width_bin(col(SCORE), low, high, bins)
    with_bounds = scores.join(broadcast_if_small(ranges, ranges.count()), group_cols)
    bin_counts = histogram(
        with_bounds, ranges.columns, bin_index, bins, {"n_rows": count("*")}
    )
    return bin_counts.select(
        *group_cols,
        "bin",
        (low + col("bin") * bin_width).alias("bin_low"),
        "n_rows",
        safe_divide(
            "n_rows", F.sum("n_rows").over(Window.partitionBy(*group_cols)) * bin_width
        ).alias("density"),
    )


def threshold_costs(
    scores: DataFrame,
    costs: MisclassificationCosts = DEFAULT_COSTS,
    steps: int = THRESHOLD_STEPS,
    by: Sequence[str] = MODEL_KEYS,
) -> DataFrame:
    """Return the cost of flagging scores at or above each of `steps` evenly spaced thresholds from 0 to 1.

    `is_optimal` marks the lowest threshold with minimum cost. Scores are scanned once: each is binned at the
    highest threshold it meets, and error counts are derived from cumulative sums over the bins.
    """
    last_step = steps - 1
    nearest_step = rint(col(SCORE) * last_step).cast("int")
    bin_index = nearest_step - indicator(col(SCORE) < nearest_step / last_step)
    bin_counts = histogram(
        scores, by, bin_index, steps, _class_counts()
    ).withColumnRenamed("bin", "step")

    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("step").rowsBetween(
        Window.unboundedPreceding, -1
    )
    fn = zeroifnull(F.sum("frauds").over(preceding_window))
    fp = F.sum("normals").over(group_window) - zeroifnull(
        F.sum("normals").over(preceding_window)
    )
    threshold = col("step") / last_step
    return (
        bin_counts.select(
            *by, "step", threshold.alias("threshold"), fn.alias("fn"), fp.alias("fp")
        )
        .withColumn("total_cost", costs.total(col("fn"), col("fp")))
        .withColumn(
            "is_optimal",
            row_number().over(group_window.orderBy("total_cost", "step")) == 1,
        )
    )


def adaptive_thresholds(
    scores: DataFrame,
    lookback_days: int = 7,
    fixed_threshold: float = ALERT_THRESHOLD,
    costs: MisclassificationCosts = DEFAULT_COSTS,
) -> DataFrame:
    """Select each day's threshold by minimum cost over the prior `lookback_days`; compare with `fixed_threshold`."""
    by = [*MODEL_KEYS, "event_date"]
    with_date = scores.withColumn("event_date", to_date("event_time"))
    lookback_window = (
        Window.partitionBy(*MODEL_KEYS, "step")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-lookback_days, -1)
    )
    best_thresholds = (
        threshold_costs(with_date, costs, by=by)
        .withColumn("past_cost", F.sum("total_cost").over(lookback_window))
        .filter("past_cost IS NOT NULL")
        .groupBy(*by)
        .agg(F.min(struct("past_cost", "threshold", "total_cost")).alias("cheapest"))
    )
    return best_thresholds.join(
        compute_confusion_matrix(with_date, [fixed_threshold], costs, by), by
    ).select(
        *by,
        "cheapest.threshold",
        expr("tp + fp + fn + tn").alias("n_rows"),
        col("cheapest.total_cost").alias("adaptive_cost"),
        col("total_cost").alias("fixed_cost"),
    )


def focal_loss(
    scores: DataFrame,
    fraud_weight: float = 0.25,
    gamma: float = 2,
    by: Sequence[str] = MODEL_KEYS,
) -> DataFrame:
    """Return the focal loss (Lin et al., 2017), which down-weights easy examples, and the unweighted log loss."""
    is_fraud = col(LABEL) == 1
    true_class_prob = greatest(
        when(is_fraud, col(SCORE)).otherwise(1 - col(SCORE)), lit(_MIN_PROBABILITY)
    )
    class_weight = when(is_fraud, fraud_weight).otherwise(1 - fraud_weight)
    cross_entropy = -log(true_class_prob)
    return scores.groupBy(*by).agg(
        count("*").alias("n_rows"),
        avg(class_weight * F.pow(1 - true_class_prob, gamma) * cross_entropy).alias(
            "focal_loss"
        ),
        avg(cross_entropy).alias("log_loss"),
    )


def _class_counts() -> dict[str, Column]:
    return {"frauds": count_if(col(LABEL) == 1), "normals": count_if(col(LABEL) == 0)}


def _cumulative_counts_by_score(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return class counts for each distinct score, plus cumulative counts (`tp`, `fp`) at or above it."""
    tp = col("frauds_below") + col("frauds")
    fp = col("normals_below") + col("normals")
    cumulative_df = cumulative_counts(
        scores.withColumn("negated", -col(SCORE)), by, "negated", _class_counts()
    )
    return cumulative_df.withColumns(
        {
            SCORE: 0.0 - col("negated"),
            "tp": tp,
            "fp": fp,
            "precision_score": tp / (tp + fp),
        }
    )
