"""Test streaming model serving and the live detector's monitoring jobs."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from riskloom.jobs import serving as jobs
from riskloom.jobs.audit import audit_topic, audited_alerts
from riskloom.jobs.dashboard import LiveDashboard
from riskloom.jobs.detector import message_alerts
from riskloom.jobs.quality import QualityTracker
from riskloom.jobs.training import retrain_on_degradation
from riskloom.ml.classifiers import CLASSIFIERS, LOGISTIC, SavedClassifier, TrainingSet
from riskloom.ml.ensemble import MEMBER_SCORES
from riskloom.ml.registry import ModelRegistry
from riskloom.operators.monitoring import compute_hourly_kpis
from riskloom.operators.profiles import with_past_merchant_risk
from riskloom.queries import serving, serving_sql
from riskloom.queries.inputs import (
    HISTORY_START,
    feature_table,
    saved_model_detector,
    topic_replay,
)
from riskloom.schema import LABEL, SCORE
from riskloom.sources.tables import create_local_df, read_table
from riskloom.streaming.replay import REPORT_ORDER, Replay
from tests.support import (
    assert_same_rows,
    column,
    get_file_mtimes,
    delete_last_commit,
    to_indexed_pandas,
    pairwise_roc_auc,
    run_sql,
    create_table_df,
)


def auc_against_outcomes(scores, data_dir: str) -> float:
    outcomes = to_indexed_pandas(
        run_sql(data_dir, serving_sql.LATEST_OUTCOMES), "message_id"
    ).join(scores.dropna(), how="inner")
    return pairwise_roc_auc(outcomes[LABEL], outcomes[scores.name])


def test_best_model_is_served_with_saved_threshold(spark, data_dir):
    result_df = serving.serve_best_model_job(spark, data_dir)
    expected = run_sql(data_dir, serving_sql.MESSAGE_TRAINING_FEATURES)
    assert_same_rows(result_df.select(expected.column_names), expected)
    scored = to_indexed_pandas(result_df, "message_id").dropna()
    assert (scored["is_fraud"] == (scored[SCORE] >= scored["threshold"])).all()
    assert auc_against_outcomes(scored[SCORE], data_dir) > 0.8


def test_streaming_training_features_recover_after_crash(spark, awkward_dir, tmp_path):
    model = TrainingSet.of(feature_table(spark, awkward_dir)).examples.fit(
        CLASSIFIERS[LOGISTIC]().setMaxIter(3)
    )
    SavedClassifier(model, LOGISTIC, threshold=0.2).save(spark, f"{tmp_path}/model")
    job_args = (
        HISTORY_START,
        f"{tmp_path}/model",
        f"{tmp_path}/progress",
        str(tmp_path),
    )
    with topic_replay(spark, awkward_dir) as topic:
        jobs.serve_trained_model(topic.release(2), *job_args).result()
        delete_last_commit(f"{tmp_path}/progress/checkpoint")
        scores_df = jobs.serve_trained_model(topic.release(), *job_args).result()
    expected = run_sql(awkward_dir, serving_sql.MESSAGE_TRAINING_FEATURES)
    assert_same_rows(scores_df.select(expected.column_names), expected)
    alerts_df = message_alerts(str(tmp_path)).read(spark)
    assert_same_rows(
        alerts_df.select("message_id"),
        scores_df.where(col(SCORE) >= 0.2).select("message_id"),
    )


def test_served_model_alerts_are_derived_from_persisted_scores(
    spark, awkward_dir, tmp_path, alert_sources
):
    model = TrainingSet.of(feature_table(spark, awkward_dir)).examples.fit(
        CLASSIFIERS[LOGISTIC]().setMaxIter(1)
    )
    SavedClassifier(model, LOGISTIC).save(spark, f"{tmp_path}/model")
    paths = (f"{tmp_path}/model", f"{tmp_path}/progress", str(tmp_path))
    with topic_replay(spark, awkward_dir) as topic:
        jobs.serve_trained_model(topic.release(1), HISTORY_START, *paths).result()
    assert alert_sources and all(
        f"{tmp_path}/scores/" in path for path in alert_sources
    )


def test_ensemble_and_members_detect_reported_fraud(spark, data_dir):
    scored = to_indexed_pandas(
        serving.stream_ensemble_job(spark, data_dir), "message_id"
    )
    member_scores = scored[list(MEMBER_SCORES.values())]
    assert np.allclose(scored["soft_probability"], member_scores.mean(axis=1))
    assert (scored["is_fraud"] == (scored["soft_probability"] > 0.7)).all()
    assert (scored["n_fraud_votes"] == (member_scores > 0.5).sum(axis=1)).all()
    assert (scored["hard_vote"] == (scored["n_fraud_votes"] >= 2)).all()
    # Boosted trees underperform when trained on fewer than 100 fraud examples; ensemble voting compensates.
    assert all(
        auc_against_outcomes(scored[name], data_dir) > 0.7 for name in member_scores
    )
    assert auc_against_outcomes(scored["soft_probability"], data_dir) > 0.9


@pytest.mark.usefixtures("eager_splitting")
def test_streaming_profiles_recover_after_crash(spark, awkward_dir, tmp_path):
    paths = [f"{tmp_path}/{name}" for name in ("model", "progress", "output")]
    jobs.train_profile_model(read_table(spark, awkward_dir, "card_history"), paths[0])
    with Replay(read_table(spark, awkward_dir, "card_txns")) as replay:
        jobs.serve_profile_model(replay.release(2), *paths).result()
        delete_last_commit(f"{tmp_path}/progress/checkpoint")
        scores_df = jobs.serve_profile_model(replay.release(), *paths).result()
    expected = run_sql(awkward_dir, serving_sql.PROFILE_FEATURES)
    assert_same_rows(scores_df.select(expected.column_names), expected)


def test_profile_model_detects_fraud(spark, data_dir):
    labels = run_sql(
        data_dir,
        "SELECT DISTINCT record_id, fraud_class FROM model_scores WHERE fraud_class IS NOT NULL",
    )
    scored = (
        to_indexed_pandas(serving.profile_scoring_job(spark, data_dir), "record_id")
        .join(to_indexed_pandas(labels, "record_id"))
        .dropna()
    )
    assert pairwise_roc_auc(scored[LABEL], scored[SCORE]) > 0.88


def test_merchant_risk_for_training_uses_only_earlier_labels(spark):
    payments = [(1, 0.0, 1), (2, 0.0, 0), (1, 5.0, 1), (1, 5.0, 0), (None, 9.0, 1)]
    rows = [
        dict(zip(["row_id", "merchant_id", "time_s", LABEL], (i, *payment)))
        for i, payment in enumerate(payments)
    ]
    risks = column(
        with_past_merchant_risk(create_table_df(spark, "card_history", rows)),
        "merchant_risk",
        "row_id",
    )
    assert risks == [None, None, 11 / 21, 11 / 21, 0.5]


def test_quality_report_evaluates_scores_and_decisions_separately(spark, tmp_path):
    rows = [
        (1, 0.9, 1),
        (2, 0.4, 1),
        (3, 0.2, 0),
        (4, 0.1, 0),
        (5, None, None),
        (6, 0.5, 1),
    ]
    scores_df = create_local_df(
        spark, rows, f"message_id bigint, {SCORE} double, is_fraud int"
    )
    outcomes_df = create_local_df(
        spark,
        [(1, 1), (2, 0), (3, 1), (4, 0), (5, 1)],
        f"message_id bigint, {LABEL} int",
    )
    assert tuple(
        jobs.report_quality(scores_df, outcomes_df, tmp_path)
        .select("roc_auc", "total_cost")
        .first()
    ) == (0.75, 101)


def test_quality_tracker_and_dashboard_handle_interleaved_streams_and_restarts(
    spark, awkward_dir, tmp_path
):
    detector = saved_model_detector(spark, awkward_dir, ["scores", "alerts"])
    tracker = QualityTracker(detector)
    dashboard = LiveDashboard(detector, str(tmp_path))
    outcomes_df = read_table(spark, awkward_dir, "message_outcomes")
    dashboard.refresh()
    assert dashboard.overview().isEmpty() and dashboard.panel("logged_alerts").isEmpty()
    with topic_replay(spark, awkward_dir) as topic, Replay(
        outcomes_df, REPORT_ORDER
    ) as reports:
        for message_batches, report_batches in ((1, 2), (None, 0), (0, None)):
            tracker.run(topic.release(message_batches), reports.release(report_batches))
            dashboard.refresh()
            delete_last_commit(f"{detector.progress_dir}/reports/checkpoint")

    assert_same_rows(tracker.figures(), run_sql(awkward_dir, serving_sql.DAILY_QUALITY))
    assert_same_rows(
        dashboard.overview(), run_sql(awkward_dir, serving_sql.LIVE_PANELS)
    )
    batch_kpis_df = compute_hourly_kpis(
        detector.scores().withColumn("model_name", lit("live"))
    )
    assert_same_rows(dashboard.panel("headline"), batch_kpis_df.drop("model_name"))
    assert dashboard.panel("logged_alerts").count() == 10


def test_audit_reflects_rollback_and_preserves_logged_decisions(
    spark, awkward_dir, tmp_path
):
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    registry.adopt(read_table(spark, awkward_dir, "saved_models"))
    registry.promote(1, threshold=0.3, live_from=HISTORY_START)
    registry.promote(5, threshold=0.6, live_from=HISTORY_START)
    paths = (
        f"{registry.path}/models",
        f"{registry.path}/rollouts",
        f"{tmp_path}/progress",
        str(tmp_path),
    )
    with topic_replay(spark, awkward_dir) as topic:
        initial_log = audit_topic(topic.release(1), *paths).result().toArrow()
        delete_last_commit(f"{tmp_path}/progress/checkpoint")
        registry.roll_back(live_from=HISTORY_START)
        audit_df = audit_topic(topic.release(), *paths).result()

    assert_same_rows(audit_df.where("model_version = 5"), initial_log)
    assert_same_rows(
        audit_df.select("message_id"),
        read_table(spark, awkward_dir, "topic_messages").select("message_id"),
    )
    alerts_df = (
        audited_alerts(str(tmp_path))
        .read(spark)
        .select("message_id", "model_version", "threshold")
    )
    assert_same_rows(
        alerts_df, audit_df.where("decision = 'alert'").select(alerts_df.columns)
    )
    assert set(alerts_df.drop("message_id").collect()) == {(5, 0.6), (1, 0.3)}


def test_retraining_is_idempotent_and_winning_challenger_goes_live_next_day(
    spark, data_dir, awkward_dir, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path))
    history_df = read_table(spark, data_dir, "card_history")
    registry.adopt(
        read_table(spark, awkward_dir, "saved_models").where("model_version <> 5")
    )
    flags = [
        (date(2025, 3, day), retrain)
        for day, retrain in ((4, True), (19, False), (20, True), (20, True))
    ]
    degradation_df = create_local_df(
        spark, flags, "event_date date, needs_retraining boolean"
    )
    skipped, promoted = retrain_on_degradation(
        degradation_df, history_df, HISTORY_START, registry
    ).collect()

    assert (
        skipped["n_train"],
        skipped["challenger_version"],
        skipped["live_version"],
    ) == (0, None, 1)
    assert (
        promoted.n_triggers,
        promoted.champion_version,
        promoted.challenger_version,
        promoted.live_version,
    ) == (2, 1, 10, 10)
    non_null_df = history_df.drop("user_id", "merchant_id").dropna()
    assert (
        promoted["n_test"]
        == non_null_df.where("floor(time_s / 86400) IN (15, 16, 17)").count()
    )
    assert registry.rollouts().where("model_version = 10").first()[
        "live_from"
    ] == datetime(2025, 3, 21)
    mtimes_before = get_file_mtimes(tmp_path)
    assert retrain_on_degradation(
        degradation_df, history_df, HISTORY_START, registry
    ).collect() == [skipped, promoted]
    assert get_file_mtimes(tmp_path) == mtimes_before
