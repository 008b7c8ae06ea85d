"""Tables for the monitoring dashboard. `scores` inputs have one row per record and model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
    row_number,
    unix_date,
    when,
    zeroifnull,
)

from riskloom.functions.clock import (
    HOUR,
    MINUTE,
    to_date,
    from_micros,
    millis_between,
    period_index,
    to_micros,
)
from riskloom.functions.stats import approximate_quantiles, safe_divide, total
from riskloom.operators.evaluation import confusion_counts, precision_recall_f1
from riskloom.plans.distributions import equal_width_bin, histogram
from riskloom.plans.skew import broadcast_if_small
from riskloom.policy import ALERT_THRESHOLD
from riskloom.schema import SCORE

# Scores above which an alert is blocked automatically or sent for analyst review, respectively.
BLOCK_THRESHOLD = 0.9
REVIEW_THRESHOLD = 0.8

# Dollars saved per fraud caught, and spent per payment scored.
SAVING_PER_FRAUD = 100.0
COST_PER_PAYMENT = 0.0001


def compute_hourly_kpis(
    scores: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return each model's hourly throughput, alert rate, mean risk score and amount prevented.

    Changes are hour over hour (relative for throughput, otherwise absolute), and null if the prior hour has no data.
    """
    by_hour = scores.groupBy("model_name", _event_period(HOUR).alias("hour"))
    return with_hourly_changes(by_hour.agg(*tallies(col(SCORE) > threshold)))


def tallies(is_alert: Column) -> list[Column]:
    """Return the additive aggregates `n_rows`, `n_alerts`, `risk_sum` and `amount_prevented`."""
    return [
        count("*").alias("n_rows"),
        count_if(is_alert).alias("n_alerts"),
        F.sum(SCORE).alias("risk_sum"),
        total(when(is_alert, col("amount"))).alias("amount_prevented"),
    ]


def with_hourly_changes(hourly_totals: DataFrame) -> DataFrame:
    """Derive the `compute_hourly_kpis` output from `tallies` per `model_name` and `hour` (hours since the epoch)."""
    rates = {
        "fraud_rate": safe_divide("n_alerts", "n_rows"),
        "avg_risk_score": safe_divide("risk_sum", "n_rows"),
    }
    hour = col("hour")
    return hourly_totals.withColumns(rates).select(
        "model_name",
        from_micros(hour * HOUR).alias("hour_start"),
        (col("n_rows") / 60).alias("txns_per_minute"),
        "fraud_rate",
        "avg_risk_score",
        "amount_prevented",
        (col("n_rows") / _previous_period_value("n_rows", hour) - 1).alias(
            "txns_change"
        ),
        _change("fraud_rate", hour).alias("fraud_rate_change"),
        _change("avg_risk_score", hour).alias("avg_risk_change"),
        _change("amount_prevented", hour).alias("prevented_change"),
    )


def minute_statistics(scored: DataFrame) -> DataFrame:
    """Return per-minute payment and alert counts, mean risk and amounts from one model's scores and `is_fraud`."""
    is_alert = col("is_fraud") == 1
    start = _event_period(MINUTE) * MINUTE
    return scored.groupBy(
        from_micros(start).alias("window_start"),
        from_micros(start + MINUTE).alias("window_end"),
    ).agg(
        count("*").alias("total_transactions"),
        count_if(is_alert).alias("fraud_count"),
        avg(SCORE).alias("avg_risk_score"),
        total("amount").alias("total_amount"),
        total(when(is_alert, col("amount"))).alias("fraud_amount"),
    )


def merge_minute_statistics(partials: DataFrame) -> DataFrame:
    """Merge partial `minute_statistics` computed over disjoint sets of payments."""
    mean = F.sum(col("avg_risk_score") * col("total_transactions")) / F.sum(
        "total_transactions"
    )
    aggregates = [
        (mean if name == "avg_risk_score" else F.sum(name)).alias(name)
        for name in partials.columns[2:]
    ]
    return partials.groupBy("window_start", "window_end").agg(*aggregates)


def latest_scores(scores: DataFrame, minutes: int = 60) -> DataFrame:
    """Filter to each model's last `minutes` of scores, which is all `recent_throughput` needs."""
    end_times = scores.groupBy("model_name").agg(F.max("event_time").alias("_end"))
    is_recent = to_micros("_end") - to_micros("event_time") < minutes * MINUTE
    return (
        scores.join(broadcast_if_small(end_times, end_times.count()), "model_name")
        .filter(is_recent)
        .drop("_end")
    )


def recent_throughput(
    scores: DataFrame, minutes: int = 60, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return each model's per-minute payment and alert counts for the last `minutes` of data, zero-filling gaps."""
    per_minute = scores.groupBy(
        "model_name", _event_period(MINUTE).alias("minute")
    ).agg(
        count("*").alias("n_transactions"),
        count_if(col(SCORE) > threshold).alias("n_frauds"),
    )
    # Pruning per model is safe: the range ends at the latest minute overall, so only a model's latest rows fall in it.
    latest_first = Window.partitionBy("model_name").orderBy(desc("minute"))
    candidates = per_minute.withColumn("age", row_number().over(latest_first)).filter(
        col("age") <= minutes
    )
    with_start = candidates.withColumn(
        "first_minute", F.max("minute").over(Window.partitionBy()) - minutes + 1
    )

    offset = greatest(col("minute") - col("first_minute"), lit(-1)).cast("int")
    counts = {name: F.sum(name) for name in ("n_transactions", "n_frauds")}
    minute_start = from_micros((col("first_minute") + col("bin")) * MINUTE)
    throughput = histogram(
        with_start, ["model_name", "first_minute"], offset, minutes, counts
    )
    return throughput.select("model_name", minute_start.alias("minute_start"), *counts)


def risk_histogram(
    scores: DataFrame, bins: int = 50, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Count each model's scores and alerts in equal-width bins from 0 to 1."""
    counts = {"n_rows": count("*"), "n_alerts": count_if(col(SCORE) > threshold)}
    bin_index = equal_width_bin(col(SCORE), lit(0.0), lit(1.0), bins)
    return histogram(scores, ["model_name"], bin_index, bins, counts).select(
        "model_name",
        "bin",
        (col("bin") / bins).alias("bin_low"),
        ((col("bin") + 1) / bins).alias("bin_high"),
        *counts,
    )


def latest_alerts(
    scores: DataFrame, limit: int = 5, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return each model's latest alerts with a handling status based on the score."""
    # Spark pushes the row number limit below the shuffle, so each model's task receives few rows.
    rank = row_number().over(
        Window.partitionBy("model_name").orderBy(desc("event_time"), desc("record_id"))
    )
    return (
        scores.filter(col(SCORE) > threshold)
        .select(
            "model_name",
            rank.alias("rank_no"),
            "record_id",
            "event_time",
            "user_id",
            "amount",
            SCORE,
        )
        .filter(col("rank_no") <= limit)
        .withColumn("status", handling_status())
    )


def handling_status() -> Column:
    score = col(SCORE)
    return (
        when(score > BLOCK_THRESHOLD, "Blocked")
        .when(score > REVIEW_THRESHOLD, "Under Review")
        .otherwise("Flagged")
    )


def quality_cards(
    labelled_scores: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return the daily precision, recall and F1 of each model's alerts, with day-over-day changes."""
    metrics = precision_recall_f1(col("tp"), col("fp"), col("fn"))
    daily = (
        _group_by_model_and_day(labelled_scores)
        .agg(*confusion_counts(threshold))
        .withColumns(metrics)
    )
    changes = [
        _change(name, unix_date("event_date")).alias(name.replace("_score", "_change"))
        for name in metrics
    ]
    return daily.select("model_name", "event_date", *metrics, *changes)


def business_metrics(
    scores: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    saving_per_fraud: float = SAVING_PER_FRAUD,
    cost_per_payment: float = COST_PER_PAYMENT,
) -> DataFrame:
    """Return each model's daily detections, false positive rate, savings, processing cost and cumulative net gain."""
    daily = _group_by_model_and_day(scores).agg(
        count("*").alias("n_txns"), *confusion_counts(threshold)
    )
    savings = float(saving_per_fraud) * col("tp")
    cost = float(cost_per_payment) * col("n_txns")
    return daily.select(
        "model_name",
        "event_date",
        "n_txns",
        col("tp").alias("frauds_caught"),
        safe_divide("tp", col("tp") + col("fn")).alias("detection_rate"),
        safe_divide("fp", col("fp") + col("tn")).alias("false_positive_rate"),
        savings.alias("savings"),
        cost.alias("processing_cost"),
        F.sum(savings - cost)
        .over(Window.partitionBy("model_name").orderBy("event_date"))
        .alias("net_to_date"),
    )


def scoring_latency(
    scores: DataFrame, percents: Sequence[int] = (50, 95, 99), rank_error: float = 0.001
) -> DataFrame:
    """Return each model's daily mean and approximate percentiles of payment-to-score latency."""
    latency = millis_between("event_time", "scored_at")
    quantiles = approximate_quantiles(
        latency, [percent / 100 for percent in percents], rank_error
    )
    return _group_by_model_and_day(scores).agg(
        count("*").alias("n_rows"),
        avg(latency).alias("mean_ms"),
        *[
            quantiles[index].alias(f"p{percent}_ms")
            for index, percent in enumerate(percents)
        ],
    )


def latest_logged_alerts(log: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest valid lines of a parsed alert log, ranked newest first."""
    newest_first = [desc("logged_at"), desc("line_id")]
    rank = row_number().over(Window.orderBy(*newest_first))
    latest = log.filter("is_valid").orderBy(*newest_first).limit(limit)
    return latest.select(
        rank.alias("rank_no"), "line_id", "logged_at", "transaction_id", "risk"
    )


def reconcile_log(log: DataFrame, transactions: DataFrame) -> DataFrame:
    """Reconcile a parsed alert log with stored transactions by transaction ID.

    Reports payment-to-alert latency, duplicate alerts, and IDs that match multiple users or none.
    """
    logged = (
        log.filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(count("*").alias("n_lines"), F.min("logged_at").alias("first_logged_at"))
    )
    # Aggregate both sides to one row per ID first, so duplicate join keys don't cause fan-out.
    stored = transactions.groupBy("transaction_id").agg(
        count("*").alias("n_records"),
        count_distinct("user_id").alias("n_users"),
        F.min("event_time").alias("first_paid_at"),
    )
    return logged.join(stored, "transaction_id", "left").select(
        *logged.columns,
        zeroifnull("n_records").alias("n_records"),
        zeroifnull("n_users").alias("n_users"),
        millis_between("first_paid_at", "first_logged_at").alias("delay_ms"),
    )


def _event_period(duration: int) -> Column:
    return period_index(to_micros("event_time"), duration)


def _group_by_model_and_day(scores: DataFrame) -> GroupedData:
    return scores.groupBy("model_name", to_date("event_time").alias("event_date"))


def _previous_period_value(metric: str, period: Column) -> Column:
    return F.max(metric).over(
        Window.partitionBy("model_name").orderBy(period).rangeBetween(-1, -1)
    )


def _change(metric: str, period: Column) -> Column:
    return col(metric) - _previous_period_value(metric, period)
