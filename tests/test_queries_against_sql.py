"""Test every query expressible in plain SQL against its reference SQL implementation."""

import pytest

from riskloom.queries import (
    behaviour,
    behaviour_sql,
    compliance,
    compliance_sql,
    evaluation,
    evaluation_sql,
    explanations,
    explanations_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    monitoring,
    monitoring_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    ingestion.topic_parse: ingestion_sql.PARSED_MESSAGES,
    ingestion.alert_log_parse: ingestion_sql.PARSED_ALERT_LOG,
    ingestion.history_store_load: ingestion_sql.STORED_PAYMENTS_PER_DATE,
    exploration.exploration_job: exploration_sql.CLASS_SUMMARY,
    exploration.class_correlations: exploration_sql.LABEL_CORRELATIONS,
    exploration.class_histograms: exploration_sql.CLASS_HISTOGRAMS,
    exploration.amount_boxplot: exploration_sql.AMOUNT_BOXPLOT,
    exploration.feature_means_by_class: exploration_sql.FEATURE_MEANS_BY_CLASS,
    features.batch_feature_job: features_sql.TRAINING_FEATURES,
    features.feature_library_job: features_sql.FEATURE_SET,
    features.rolling_amount_percentiles: features_sql.ROLLING_PERCENTILES,
    features.trailing_velocity: features_sql.TRAILING_VELOCITY,
    features.velocity_window_matches: features_sql.SLIDING_WINDOW_JOIN,
    features.velocity_per_hour_day: features_sql.ACTIVITY_PER_PERIOD,
    features.velocity_backfill_scores: features_sql.BACKFILL_SCORES,
    behaviour.user_running_baseline: behaviour_sql.RUNNING_BASELINE,
    behaviour.temporal_behaviour_features: behaviour_sql.TEMPORAL_FEATURES,
    behaviour.user_spending_rhythm: behaviour_sql.SPENDING_PERIODICITY,
    behaviour.geo_anomaly: behaviour_sql.GEO_ANOMALIES,
    behaviour.merchant_risk: behaviour_sql.MERCHANT_RISK,
    behaviour.peer_group_zscore: behaviour_sql.PEER_COMPARISON,
    behaviour.burst_attacks: behaviour_sql.BURSTS,
    behaviour.fraud_pattern_tags: behaviour_sql.PATTERN_TAGS,
    behaviour.rule_score_backtest: behaviour_sql.RULE_BACKTEST,
    training.weighted_scaled_vectors: training_sql.TRAINING_MATRIX,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.confusion_and_cost: evaluation_sql.CONFUSION,
    evaluation.ranking_metrics: evaluation_sql.RANKING_METRICS,
    evaluation.roc_pr_curves: evaluation_sql.CURVES,
    evaluation.score_density: evaluation_sql.SCORE_DENSITY,
    evaluation.threshold_cost_sweep: evaluation_sql.THRESHOLD_COSTS,
    evaluation.adaptive_daily_threshold: evaluation_sql.ADAPTIVE_THRESHOLDS,
    evaluation.focal_loss: evaluation_sql.FOCAL_LOSS,
    evaluation.voting_ensemble: evaluation_sql.VOTES,
    evaluation.ab_test_comparison: evaluation_sql.AB_TEST,
    evaluation.model_card_slices: evaluation_sql.PERFORMANCE_BY_SLICE,
    streams.stream_alert_job: streams_sql.DETECTOR_ALERTS,
    streams.stream_instant_alerts: streams_sql.EARLY_WARNINGS,
    streams.stream_stats_job: streams_sql.MINUTE_STATISTICS,
    streams.stream_alert_restart: streams_sql.FORMATTED_ALERTS,
    streams.stream_sliding_velocity: streams_sql.SLIDING_WINDOWS,
    streams.stream_velocity_features: streams_sql.LIVE_FEATURES,
    streams.stream_trailing_velocity: streams_sql.VELOCITY_ON_ARRIVAL,
    streams.stream_late_rows: streams_sql.DIVERTED_ROWS,
    streams.stream_dedup: streams_sql.DEDUPLICATED_TRANSACTIONS,
    streams.stream_burst_sessions: streams_sql.BURST_SESSIONS,
    streams.stream_user_profiles: streams_sql.USER_PROFILES,
    streams.stream_baseline_merge: streams_sql.HOURLY_BASELINES,
    serving.live_quality_job: serving_sql.DAILY_QUALITY,
    serving.live_dashboard_job: serving_sql.LIVE_PANELS,
    serving.live_audit_job: serving_sql.MESSAGE_DECISIONS,
    monitoring.dashboard_refresh_job: monitoring_sql.HOURLY_KPIS,
    monitoring.flow_last_60_minutes: monitoring_sql.RECENT_THROUGHPUT,
    monitoring.risk_histogram: monitoring_sql.RISK_HISTOGRAM,
    monitoring.alert_table: monitoring_sql.LATEST_ALERTS,
    monitoring.model_quality_cards: monitoring_sql.QUALITY_CARDS,
    monitoring.business_kpis: monitoring_sql.BUSINESS_METRICS,
    monitoring.recent_logged_alerts: monitoring_sql.LATEST_LOGGED_ALERTS,
    monitoring.alert_log_reconciliation: monitoring_sql.LOG_RECONCILIATION,
    monitoring.amount_control_chart: monitoring_sql.CONTROL_CHART,
    monitoring.feature_drift: monitoring_sql.FEATURE_DRIFT,
    monitoring.degradation_alerts: monitoring_sql.MODEL_DEGRADATION,
    explanations.linear_attribution: explanations_sql.ALERT_CONTRIBUTIONS,
    explanations.partial_dependence: explanations_sql.PARTIAL_DEPENDENCE,
    compliance.decision_audit_log: compliance_sql.DECISIONS,
    compliance.pseudonymized_export: compliance_sql.PSEUDONYMIZED_TRANSACTIONS,
    compliance.erase_users: compliance_sql.ERASURE_COUNTS,
    compliance.retention_purge: compliance_sql.RETAINED_TRANSACTIONS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_supplied_data(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, SQL_BY_QUERY[query]))


@parametrize_queries
@pytest.mark.usefixtures("eager_splitting")
def test_matches_sql_on_edge_cases_with_hot_key_splitting(spark, awkward_dir, query):
    expected = run_sql(awkward_dir, SQL_BY_QUERY[query])
    assert expected.num_rows > 0
    assert_same_rows(query(spark, awkward_dir), expected)
