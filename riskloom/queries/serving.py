"""End-to-end training, serving, audit and monitoring jobs, run to completion on a replay of the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.jobs import serving
from riskloom.jobs.audit import DECISION_COLUMNS, audit_topic
from riskloom.jobs.dashboard import LiveDashboard
from riskloom.jobs.detector import ENSEMBLE, train_and_serve
from riskloom.jobs.quality import QualityTracker
from riskloom.jobs.training import train_and_select
from riskloom.ml.ensemble import MEMBER_SCORES
from riskloom.operators.outcomes import get_latest_outcomes
from riskloom.queries.inputs import (
    HISTORY_START,
    feature_table,
    saved_model_detector,
    topic_replay,
)
from riskloom.schema import LABEL, SCORE
from riskloom.sources.tables import publish_table, read_table, table_path
from riskloom.streaming.replay import REPORT_ORDER, Replay
from riskloom.workspace import new_temp_path


def serve_best_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train models and score the topic with the best one and its lowest-cost threshold, on the same 45 features."""
    work_dir = new_temp_path(spark, "best")
    publish_table(feature_table(spark, data_dir), work_dir, "features")
    train_and_select(
        spark, f"{work_dir}/features", f"{work_dir}/model", f"{work_dir}/report"
    )
    with topic_replay(spark, data_dir) as topic:
        paths = (f"{work_dir}/{name}" for name in ("model", "progress", "output"))
        scores = serving.serve_trained_model(
            topic.release(), HISTORY_START, *paths
        ).result()
    serving.report_quality(
        scores, _read_latest_outcomes(spark, data_dir), f"{work_dir}/output"
    )
    feature_cols = ["time_since_last_trans", "trans_in_last_hour", "amount_zscore"]
    return scores.select(
        "message_id", *feature_cols, "model_name", "threshold", SCORE, "is_fraud"
    )


def stream_ensemble_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an ensemble of the three classifiers, then return its scores and votes for the topic."""
    history = read_table(spark, data_dir, "card_history")
    work_dir = new_temp_path(spark, "ensemble")
    with topic_replay(spark, data_dir) as topic:
        outputs = ["scores", "alerts", "set_aside"]
        detector = train_and_serve(
            history, HISTORY_START, topic.release(), work_dir, outputs, ENSEMBLE
        )
    scores = detector.scores()
    member_score_cols = MEMBER_SCORES.values()
    serving.report_quality(
        scores,
        _read_latest_outcomes(spark, data_dir),
        detector.output_dir,
        [*member_score_cols, SCORE],
    )
    prediction_cols = [
        col(SCORE).alias("soft_probability"),
        "is_fraud",
        "n_fraud_votes",
        "hard_vote",
    ]
    return scores.select(
        "message_id",
        "amount_zscore",
        "high_velocity_flag",
        *member_score_cols,
        *prediction_cols,
    )


def profile_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model that includes user profile and merchant risk features, then score the transaction stream."""
    work_dir = new_temp_path(spark, "profiles")
    serving.train_profile_model(
        read_table(spark, data_dir, "card_history"), f"{work_dir}/model"
    )
    with Replay(
        read_table(spark, data_dir, "card_txns").drop("transaction_id", "country")
    ) as replay:
        paths = (f"{work_dir}/{name}" for name in ("model", "progress", "output"))
        scores = serving.serve_profile_model(replay.release(), *paths).result()
    outcomes = (
        read_table(spark, data_dir, "model_scores", [LABEL])
        .groupBy("record_id")
        .agg(F.max(LABEL).alias(LABEL))
    )
    serving.report_quality(scores, outcomes, f"{work_dir}/output")
    return scores


def live_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the live detector's daily precision, recall, false positives and cost using each message's latest label."""
    tracker = QualityTracker(saved_model_detector(spark, data_dir, ["scores"]))
    outcomes = read_table(spark, data_dir, "message_outcomes")
    with topic_replay(spark, data_dir) as topic, Replay(
        outcomes, REPORT_ORDER
    ) as outcome_replay:
        tracker.run(topic.release(), outcome_replay.release())
    return tracker.figures()


def live_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's hourly, per-minute, risk and alert panels from the live detector's scores."""
    dashboard = LiveDashboard(
        saved_model_detector(spark, data_dir, ["scores", "alerts"]),
        new_temp_path(spark, "screen"),
    )
    with topic_replay(spark, data_dir) as topic:
        dashboard.run(topic.release())
    return dashboard.overview()


def live_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged decision for each topic message, made by the model deployed at its arrival time."""
    work_dir = new_temp_path(spark, "audit")
    table_paths = (
        table_path(data_dir, name) for name in ("saved_models", "model_rollouts")
    )
    with topic_replay(spark, data_dir) as topic:
        audit_log = audit_topic(
            topic.release(), *table_paths, f"{work_dir}/progress", work_dir
        ).result()
    return audit_log.select("message_id", *DECISION_COLUMNS)


def _read_latest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_outcomes(read_table(spark, data_dir, "message_outcomes"))
