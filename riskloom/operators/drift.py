"""Data drift and model degradation detection. The baseline period covers the dates before `baseline_end`."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    stddev_samp,
    unix_date,
    when,
)

from riskloom.functions.clock import to_date
from riskloom.functions.stats import sum_columns, indicator, null_as_false, stable_mean
from riskloom.functions.vectors import feature_name, unpivot_features
from riskloom.operators.evaluation import ranking_metrics
from riskloom.plans.distributions import histogram, value_at, value_ranks
from riskloom.schema import PAYMENT_FEATURES

DRIFT_BINS = 10

# Lower bound on bin fractions, which keeps the logarithms finite for empty bins.
_MIN_BIN_FRACTION = 0.0001


def control_chart(
    transactions: DataFrame, baseline_end: date, n_sigmas: float = 3
) -> DataFrame:
    """Compare each day's mean amount with control limits derived from the baseline's daily means."""
    daily_stats = transactions.groupBy(to_date("event_time").alias("event_date")).agg(
        count("*").alias("n_txns"), stable_mean("amount").alias("mean_amount")
    )
    global_window = Window.partitionBy()
    baseline = when(col("event_date") < baseline_end, col("mean_amount"))
    margin = n_sigmas * stddev_samp(baseline).over(global_window)
    center = when(margin == 0, F.min(baseline).over(global_window)).otherwise(
        avg(baseline).over(global_window)
    )
    is_out_of_control = ~col("mean_amount").between(
        col("lower_limit"), col("upper_limit")
    )
    limits = {
        "center": center,
        "lower_limit": center - margin,
        "upper_limit": center + margin,
    }
    return daily_stats.withColumns(limits).withColumn(
        "out_of_control", null_as_false(is_out_of_control)
    )


def feature_drift(
    transactions: DataFrame,
    baseline_end: date,
    features: Sequence[str] = PAYMENT_FEATURES,
    max_psi: float = 0.2,
) -> DataFrame:
    """Return each feature's daily population stability index (PSI) and KL divergence from the baseline.

    Both metrics compare the fraction of values in each of ten bins, with edges at the baseline's exact deciles.
    """
    baseline = unpivot_features(
        transactions.filter(to_date("event_time") < baseline_end), features
    )
    decile_ranks = [
        ceil(step * col("n_total") / DRIFT_BINS) - 1 for step in range(1, DRIFT_BINS)
    ]
    edges_per_feature = (
        value_ranks(
            baseline,
            ["feature_no"],
            "value",
            [step / DRIFT_BINS for step in range(1, DRIFT_BINS)],
        )
        .groupBy("feature_no")
        .agg(array(*[value_at("value", rank) for rank in decile_ranks]).alias("edges"))
    )
    feature_values = unpivot_features(
        transactions, features, _date_or_baseline(baseline_end)
    )
    with_edges = feature_values.join(broadcast(edges_per_feature), "feature_no")
    bin_index = sum_columns(
        indicator(col("edges")[i] < col("value")) for i in range(DRIFT_BINS - 1)
    )
    bin_counts = histogram(
        with_edges,
        ["feature_no", "event_date"],
        bin_index,
        DRIFT_BINS,
        {"n": count("*")},
    )

    actual = col("share")
    expected = col("expected")
    in_baseline = col("event_date") < baseline_end
    n_values = F.sum("n").over(Window.partitionBy("feature_no", "event_date"))
    return (
        bin_counts.withColumn(
            "share", greatest(col("n") / n_values, lit(_MIN_BIN_FRACTION))
        )
        .withColumn(
            "expected",
            F.max(when(in_baseline, actual)).over(
                Window.partitionBy("feature_no", "bin")
            ),
        )
        .filter(~in_baseline)
        .groupBy(feature_name(features), "event_date")
        .agg(
            F.sum("n").alias("n_values"),
            F.sum((actual - expected) * log(actual / expected)).alias("psi"),
            F.sum(actual * log(actual / expected)).alias("kl_divergence"),
        )
        .withColumn("is_drifted", col("psi") > max_psi)
    )


def model_degradation(
    labelled_scores: DataFrame,
    baseline_end: date,
    tolerance: float = 0.02,
    consecutive_days: int = 3,
) -> DataFrame:
    """Flag the days on which a model's ROC AUC is more than `tolerance` below its baseline.

    `needs_retraining` is true once the model has been degraded for `consecutive_days` calendar days in a row.
    """
    with_date = labelled_scores.select("*", _date_or_baseline(baseline_end))
    model_window = Window.partitionBy("model_name")
    in_baseline = col("event_date") < baseline_end
    trailing_window = model_window.orderBy(unix_date("event_date")).rangeBetween(
        1 - consecutive_days, 0
    )
    return (
        ranking_metrics(with_date, by=["model_name", "event_date"])
        .withColumn(
            "baseline_auc", F.max(when(in_baseline, col("roc_auc"))).over(model_window)
        )
        .filter(~in_baseline)
        .select("model_name", "event_date", "baseline_auc", "roc_auc")
        .withColumn(
            "is_degraded",
            null_as_false(col("baseline_auc") - col("roc_auc") > tolerance),
        )
        .withColumn(
            "needs_retraining",
            count_if("is_degraded").over(trailing_window) == consecutive_days,
        )
    )


def _date_or_baseline(baseline_end: date) -> Column:
    """Return the event date, mapping all baseline rows to the last baseline date so that they form one group."""
    return greatest(to_date("event_time"), lit(baseline_end - timedelta(days=1))).alias(
        "event_date"
    )
