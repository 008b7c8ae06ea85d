"""Operator tests using small, hand-verifiable datasets and non-default parameters."""

import pytest

from riskloom.operators import evaluation
from riskloom.operators.features import FeatureSet, recent_behaviour
from riskloom.policy import MisclassificationCosts
from riskloom.schema import LABEL, SCORE
from riskloom.sources.tables import read_table
from tests.support import assert_same_rows, column, create_table_df


@pytest.fixture
def history(spark):
    payments = enumerate([(0.0, 10.0), (100.0, 20.0), (100.0, 20.0), (9000.0, 5.0)])
    rows = [
        {"row_id": row_id, "user_id": 1, "time_s": time, "amount": amount}
        for row_id, (time, amount) in payments
    ]
    return create_table_df(spark, "card_history", rows)


@pytest.fixture
def scores(spark):
    outcomes = [(0.2, 0), (0.3, 1), (0.3, 0), (0.6, 0), (0.75, 1)]
    return create_table_df(
        spark,
        "model_scores",
        [{"model_name": "m", SCORE: p, LABEL: label} for p, label in outcomes],
    )


def test_payments_with_tied_timestamps_share_short_gap_count(history):
    features_df = FeatureSet().velocity(history)
    assert column(features_df, "time_since_last_trans", "row_id") == [
        999999,
        100,
        0,
        8900,
    ]
    assert column(features_df, "trans_in_last_1h", "row_id") == [0, 2, 2, 2]
    assert column(recent_behaviour(history), "trans_in_last_hour", "row_id") == [
        None,
        0,
        1,
        2,
    ]


def test_zscore_is_zero_for_zero_variance_lookback(history):
    features_df = FeatureSet(lookbacks=[2]).statistics(history)
    assert column(features_df, "mean_amount_last_2", "row_id") == [None, 10, 15, 20]
    assert column(features_df, "amount_zscore_2", "row_id") == pytest.approx(
        [0, 0, 0.5**0.5, 0]
    )


@pytest.mark.parametrize("lookbacks", [[], [5, 0]])
def test_lookbacks_must_be_positive(lookbacks):
    with pytest.raises(ValueError, match="positive"):
        FeatureSet(lookbacks)


@pytest.mark.usefixtures("eager_splitting")
def test_each_feature_group_matches_full_transform(spark, awkward_dir):
    feature_set = FeatureSet(lookbacks=[3])
    df = read_table(spark, awkward_dir, "card_history", ["user_id", "time_s"])
    all_features = feature_set.transform(df).toArrow()
    for group_df in (
        feature_set.velocity(df),
        feature_set.statistics(df),
        feature_set.patterns(df),
    ):
        assert_same_rows(group_df, all_features.select(group_df.columns))


def test_ranking_metrics_handle_tied_scores_across_classes(scores):
    metrics = evaluation.ranking_metrics(scores).first()
    assert (metrics["roc_auc"], metrics["average_precision"]) == (
        4.5 / 6,
        (1 + 2 / 4) / 2,
    )


@pytest.mark.parametrize(
    ("costs", "cheapest"),
    [
        (MisclassificationCosts(100, 1), (0.25, 2)),
        (MisclassificationCosts(1, 5), (0.75, 1)),
    ],
)
def test_optimal_threshold_minimises_misclassification_cost(scores, costs, cheapest):
    sweep_df = evaluation.threshold_costs(scores, costs, steps=5)
    assert sweep_df.filter("is_optimal").select(
        "threshold", "total_cost"
    ).collect() == [cheapest]
