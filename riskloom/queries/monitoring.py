"""Monitoring dashboard and drift detection queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.jobs.dashboard import refresh_dashboard
from riskloom.operators import drift, monitoring
from riskloom.policy import ALERT_THRESHOLD
from riskloom.queries.inputs import BASELINE_END
from riskloom.schema import LABEL, SCORE
from riskloom.sources.alerts import parse_log
from riskloom.sources.tables import deduplicate_scores, read_scores, read_table
from riskloom.workspace import new_temp_path

_SCORE_AND_TIME = (SCORE, "event_time")


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all dashboard panels and return hourly KPIs per model with hour-over-hour changes."""
    return refresh_dashboard(spark, data_dir, new_temp_path(spark, "dashboard"))[
        "headline"
    ]


def flow_last_60_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions and alerts per model and minute over the latest hour."""
    recent_scores = monitoring.latest_scores(
        read_table(spark, data_dir, "model_scores", _SCORE_AND_TIME)
    )
    return monitoring.recent_throughput(deduplicate_scores(recent_scores))


def risk_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin score histogram for each model, with alert counts per bin."""
    return monitoring.risk_histogram(read_scores(spark, data_dir, [SCORE]))


def alert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's five latest alerts with their triage status."""
    alerts = read_table(spark, data_dir, "model_scores", _SCORE_AND_TIME).filter(
        col(SCORE) > ALERT_THRESHOLD
    )
    return monitoring.latest_alerts(deduplicate_scores(alerts))


def model_quality_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily precision, recall and F1 of each model's alerts, with day-over-day changes."""
    return monitoring.quality_cards(
        read_scores(spark, data_dir, [*_SCORE_AND_TIME, LABEL])
    )


def business_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily detected fraud, false positive rate, savings and processing cost per model."""
    return monitoring.business_metrics(read_scores(spark, data_dir, _SCORE_AND_TIME))


def scoring_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily median and tail latency from payment to score for each model."""
    return monitoring.scoring_latency(read_scores(spark, data_dir, ["event_time"]))


def recent_logged_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest alerts from the text log."""
    return monitoring.latest_logged_alerts(
        parse_log(read_table(spark, data_dir, "alert_lines"))
    )


def alert_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the alert log against stored transactions by transaction ID."""
    alert_log = parse_log(read_table(spark, data_dir, "alert_lines"))
    return monitoring.reconcile_log(alert_log, read_table(spark, data_dir, "card_txns"))


def amount_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily mean amount with three-sigma control limits from the baseline week."""
    return drift.control_chart(
        read_table(spark, data_dir, "card_txns", ["event_time", "amount"]), BASELINE_END
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's daily population stability index and KL divergence against the baseline week."""
    return drift.feature_drift(
        read_table(spark, data_dir, "card_txns", ["event_time"]), BASELINE_END
    )


def degradation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's daily ROC AUC with the baseline week and flag when retraining is needed."""
    return drift.model_degradation(
        read_scores(spark, data_dir, [*_SCORE_AND_TIME, LABEL]), BASELINE_END
    )
