"""Tests for evaluation and monitoring metrics against hand-calculated values."""

import math

import pytest
from pyspark.sql.functions import col, lit

from riskloom.operators import comparison, evaluation, model_cards, monitoring
from riskloom.plans.distributions import value_at, value_ranks
from riskloom.schema import LABEL, SCORE
from tests.support import at, column, records, create_table_df


@pytest.fixture(scope="module")
def scores(spark):
    """Five scores over two hours: one TP, one FP, one FN and two TNs, one of which ties with the FN."""
    payments = [
        (0, 0.95, 1, 100.0),
        (0, 0.75, 0, 20.0),
        (1, 0.25, 1, 5.0),
        (1, 0.25, 0, 5.0),
        (1, 0.1, 0, None),
    ]
    rows = [
        {
            "record_id": record_id,
            "model_name": "m",
            "user_id": 1,
            "event_time": at(hours=hour, minutes=record_id),
        }
        | {SCORE: score, LABEL: label, "amount": amount}
        for record_id, (hour, score, label, amount) in enumerate(payments)
    ]
    return create_table_df(spark, "model_scores", rows)


def only(df, *columns: str) -> tuple:
    (row,) = df.select(*columns).collect()
    return tuple(row)


def test_confusion_matrix_and_ranking_metrics(scores):
    assert only(
        evaluation.compute_confusion_matrix(scores, [0.7]),
        "tp",
        "fp",
        "fn",
        "tn",
        "total_cost",
    ) == (1, 1, 1, 2, 101)
    assert only(evaluation.ranking_metrics(scores), "roc_auc", "average_precision") == (
        4.5 / 6,
        (1 + 2 / 4) / 2,
    )


def test_optimal_threshold_is_first_step_above_lowest_score(scores):
    assert only(
        evaluation.threshold_costs(scores).filter("is_optimal"), "step", "total_cost"
    ) == (10, 2)


def test_log_loss(scores):
    likelihood = 0.95 * 0.25 * 0.25 * 0.75 * 0.9
    assert only(evaluation.focal_loss(scores), "log_loss") == pytest.approx(
        [-math.log(likelihood) / 5]
    )


def test_ensemble_votes(scores):
    assert only(
        comparison.compute_ensemble_votes(scores, "user_id"),
        "soft_probability",
        "n_fraud_votes",
    ) == pytest.approx((0.46, 2))


def test_dashboard_metrics(scores):
    second_hour = records(monitoring.compute_hourly_kpis(scores), "hour_start")[1]
    changes = [
        second_hour[f"{name}_change"]
        for name in ("txns", "fraud_rate", "avg_risk", "prevented")
    ]
    assert changes == pytest.approx([0.5, -1, 0.2 - 0.85, -120])
    assert column(monitoring.latest_alerts(scores), "status", "rank_no") == [
        "Flagged",
        "Blocked",
    ]
    assert only(
        monitoring.business_metrics(scores), "detection_rate", "net_to_date"
    ) == pytest.approx((0.5, 99.9995))


def test_model_card_slice_metrics(spark, scores):
    slices_df = model_cards.performance_by_slice(
        scores, create_table_df(spark, "cardholders", [])
    )
    for name, expected in {"all": (0.5, 0.5, 0.75), "very_low": (None, 0, 0.5)}.items():
        assert (
            only(
                slices_df.filter(col("slice") == name),
                "precision_score",
                "recall_score",
                "roc_auc",
            )
            == expected
        )


def test_exact_quantiles_sort_only_a_small_subset_of_values(spark):
    df = spark.range(50_001, numPartitions=5).selectExpr(
        "0 AS key", "double(id * 7919 % 50001) AS value"
    )
    ranks_df = value_ranks(df, ["key"], "value", [0, 0.3, 0.5, 1])
    positions = [0, 15_000, 25_000, 25_001, 50_000]
    assert (
        list(
            ranks_df.agg(
                *[value_at("value", lit(position)) for position in positions]
            ).first()
        )
        == positions
    )
    assert ranks_df.count() < 2000
