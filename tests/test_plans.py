"""Test performance-critical properties of physical query plans."""

import re

import pytest

from riskloom.operators.features import FeatureSet, training_features
from riskloom.queries import behaviour, evaluation, features, monitoring
from riskloom.session import session_settings
from riskloom.sources.tables import read_table
from riskloom.sources.topic import parse_messages
from tests.support import get_query_plan


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.mark.parametrize("add_features", [training_features, FeatureSet().transform])
def test_all_features_share_one_shuffle_and_one_sort(spark, tiny_dir, add_features):
    operators = get_plan_operators(
        add_features(read_table(spark, tiny_dir, "card_history", ["user_id", "time_s"]))
    )
    assert (
        operators.count("Scan"),
        operators.count("Exchange"),
        operators.count("Sort"),
    ) == (1, 1, 1)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = get_query_plan(behaviour.user_spending_rhythm(spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(event_time)]" in plan
    assert "ReadSchema: struct<user_id:bigint,event_time:timestamp_ntz>" in plan


def test_threshold_sweep_uses_single_scan(spark, tiny_dir):
    assert (
        get_plan_operators(evaluation.threshold_cost_sweep(spark, tiny_dir)).count(
            "Scan"
        )
        == 1
    )


def test_latest_alerts_apply_window_group_limit_before_shuffle(spark, tiny_dir):
    assert (
        get_plan_operators(monitoring.alert_table(spark, tiny_dir)).count(
            "WindowGroupLimit"
        )
        == 2
    )


def test_score_filters_are_pushed_down_below_deduplication(spark, tiny_dir):
    assert "GreaterThan(fraud_probability,0.7)" in get_query_plan(
        monitoring.alert_table(spark, tiny_dir)
    )
    assert "In(model_name" in get_query_plan(
        evaluation.ab_test_comparison(spark, tiny_dir)
    )


@pytest.mark.parametrize(
    "query", [evaluation.score_density, monitoring.flow_last_60_minutes]
)
def test_per_model_score_joins_use_broadcast_hash_join(spark, tiny_dir, query):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert [
            op for op in get_plan_operators(query(spark, tiny_dir)) if "Join" in op
        ] == ["BroadcastHashJoin"]


def test_message_filters_do_not_duplicate_json_parsing(spark, tiny_dir):
    valid_df = parse_messages(read_table(spark, tiny_dir, "topic_messages")).filter(
        "status = 'ok' AND amount > 1"
    )
    assert get_query_plan(valid_df).count("from_json(") == 1


@pytest.mark.usefixtures("eager_splitting")
@pytest.mark.parametrize(
    "query",
    [
        features.velocity_window_matches,
        behaviour.temporal_behaviour_features,
        behaviour.merchant_risk,
        behaviour.fraud_pattern_tags,
        monitoring.alert_log_reconciliation,
    ],
)
def test_unbounded_tables_use_equi_joins_without_broadcast_hints(
    spark, tiny_dir, query
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        operators = get_plan_operators(query(spark, tiny_dir))
    assert not [op for op in operators if re.search("Broadcast|Cartesian|Python", op)]
