"""Tests for model explanation methods against their mathematical definitions."""

import math
from itertools import permutations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from riskloom.ml.attribution import partial_dependence, permutation_importance
from riskloom.ml.classifiers import Examples, score
from riskloom.ml.linear import PLAIN_FEATURE_SET, LinearModel, Term, load_model
from riskloom.ml.shapley import read_leaves, shapley_values
from riskloom.ml.surrogates import explain_with_surrogates, fit_surrogates
from riskloom.operators.evaluation import roc_areas
from riskloom.queries import explanations
from riskloom.schema import LABEL, PAYMENT_FEATURES, SCORE
from riskloom.sources.tables import create_local_df, read_table, table_path
from tests.support import to_indexed_pandas, read_history_pandas, pairwise_roc_auc

FEATURES = ["raises", "lowers", "noise", "constant"]


@pytest.fixture(scope="module")
def payments(spark):
    values = np.random.default_rng(3).normal(size=(400, 3)).tolist()
    rows = [
        (row_id, int(2 * a - b > 1), a, b, c, 1.0)
        for row_id, (a, b, c) in enumerate(values)
    ]
    columns = [
        "row_id bigint",
        f"{LABEL} int",
        *(f"{name} double" for name in FEATURES),
    ]
    return create_local_df(spark, rows, ", ".join(columns)).coalesce(1)


@pytest.fixture(scope="module")
def trees(payments):
    return Examples.of(payments, FEATURES).fit(
        GBTClassifier(maxIter=4, maxDepth=4, seed=1)
    )


def expected_log_odds(leaves, point, known_features):
    """Return the model's expected log-odds given only the `known_features` of `point`."""

    def branch_probability(feature, condition):
        return (
            condition.low < point[feature] <= condition.high
            if feature in known_features
            else condition.share
        )

    return sum(
        leaf.value
        * math.prod(branch_probability(*entry) for entry in leaf.conditions.items())
        for leaf in leaves
    )


def test_shapley_values_equal_mean_marginal_contributions(spark, payments, trees):
    shapley_pdf = to_indexed_pandas(
        shapley_values(trees, payments), "row_id", "feature"
    )
    leaves = read_leaves(spark, trees.stages[-1])
    orders = list(permutations(range(len(FEATURES))))
    for row in trees.transform(payments).take(8):
        contributions = np.zeros(len(FEATURES))
        for order in orders:
            coalition_values = [
                expected_log_odds(leaves, row["features"], order[:size])
                for size in range(len(order) + 1)
            ]
            contributions[list(order)] += np.diff(coalition_values) / len(orders)
        assert np.allclose(
            shapley_pdf.loc[row["row_id"]].loc[FEATURES, "shapley_value"], contributions
        )
    assert list(shapley_pdf.loc[0].loc[FEATURES[:2], "feature_rank"]) == [1, 2]


def test_base_and_shapley_values_sum_to_predicted_log_odds(spark, awkward_dir):
    by_payment = to_indexed_pandas(
        explanations.tree_shapley_attribution(spark, awkward_dir), "row_id", "feature"
    ).groupby("row_id")
    log_odds = by_payment["base_value"].first() + by_payment["shapley_value"].sum()
    assert set(by_payment.size()) == {45}
    assert np.allclose(1 / (1 + np.exp(-log_odds)), by_payment[SCORE].first())


def test_surrogate_recovers_linear_coefficients():
    offsets = np.random.default_rng(4).normal(size=(1, 2000, 5))
    r_squared, selected_features, weights = fit_surrogates(
        offsets, offsets @ [0, 0.1, 0, -0.3, 0], terms=2
    )
    assert selected_features.tolist() == [[3, 1]]
    assert np.allclose([*weights[0], *r_squared], [-0.3, 0.1, 1], 0.01)


def test_gbt_surrogates_match_alert_score_and_fit_locally(spark, data_dir):
    alerts_pdf = to_indexed_pandas(
        explanations.local_surrogate_explanations(spark, data_dir).where("rank_no = 1"),
        "row_id",
    )
    assert np.allclose(alerts_pdf["intercept"], alerts_pdf[SCORE])
    assert alerts_pdf["fit_r2"].median() > 0.6


def test_surrogates_cover_every_alert_and_identify_informative_features(
    payments, trees
):
    scores = to_indexed_pandas(score(trees, payments), "row_id")[SCORE]
    weights = to_indexed_pandas(
        explain_with_surrogates(trees, payments, terms=4), "row_id", "feature"
    )["weight"].unstack()
    assert weights.index.equals(scores.index[scores > 0.7])
    assert (
        weights["raises"].mean()
        > -weights["lowers"].mean()
        > 2 * weights["noise"].abs().mean()
    )


@pytest.mark.parametrize("max_broadcast", [0, 10_000])
def test_per_model_roc_auc_is_exact_with_and_without_broadcast(spark, max_broadcast):
    rng = np.random.default_rng(6)
    labels = rng.integers(2, size=300)
    scores = np.column_stack(
        [labels + rng.normal(size=300), rng.integers(3, size=300), np.zeros(300)]
    )
    df = create_local_df(
        spark,
        zip(labels.tolist(), scores.tolist(), strict=True),
        f"{LABEL} int, scores array<double>",
    )
    assert roc_areas(df, 3, max_broadcast) == pytest.approx(
        [pairwise_roc_auc(labels, model_scores) for model_scores in scores.T]
    )
    assert roc_areas(df.where(f"{LABEL} = 0"), 3, max_broadcast) == [None] * 3


def test_permutation_importance_approximates_mean_over_many_permutations(
    spark, any_dir
):
    model = load_model(spark, table_path(any_dir, "saved_models"), PLAIN_FEATURE_SET)
    history_pdf = read_history_pandas(any_dir, [LABEL, *PAYMENT_FEATURES])
    rng = np.random.default_rng(8)
    contributions = {
        term.feature: term.slope * history_pdf[term.feature].to_numpy()
        for term in model.terms
    }
    log_odds = model.intercept + sum(contributions.values())

    def compute_auc(delta):
        return pairwise_roc_auc(
            history_pdf[LABEL], 1 / (1 + np.exp(-(log_odds + delta)))
        )

    result_pdf = to_indexed_pandas(
        explanations.permutation_importance(spark, any_dir), "feature"
    )
    assert np.allclose(result_pdf["baseline_auc"], compute_auc(0))
    for feature, contribution in contributions.items():
        mean_auc = np.mean(
            [
                compute_auc(rng.permutation(contribution) - contribution)
                for _ in range(15)
            ]
        )
        assert abs(
            result_pdf.loc[feature, "shuffled_auc"] - mean_auc
        ) < 0.3 / math.sqrt(history_pdf[LABEL].sum())


def test_constant_feature_has_zero_importance(spark, awkward_dir):
    model = LinearModel(
        1, PLAIN_FEATURE_SET, 0.0, (Term("v2", -1.0, 1.0), Term("v28", 3.0, 1.0))
    )
    labelled_df = read_table(
        spark, awkward_dir, "card_history", [LABEL, *model.features]
    )
    importance = to_indexed_pandas(
        permutation_importance(labelled_df, model), "feature"
    )["importance"]
    assert importance["v28"] == 0
    assert importance["v2"] > 0.2


def test_partial_dependence_is_numerically_stable_with_extreme_amount(spark):
    model = LinearModel(
        1, PLAIN_FEATURE_SET, -3.0, (Term("amount", 1.0, 1.0), Term("v1", 1.0, 1.0))
    )
    df = create_local_df(spark, [(0.0, -1.0), (1e18, -1.0)], "amount double, v1 double")
    lowest_grid_point = to_indexed_pandas(
        partial_dependence(df, model), "feature", "grid_index"
    ).loc[("amount", 0)]
    assert lowest_grid_point["mean_probability"] == pytest.approx(1 / (1 + math.exp(4)))
