"""Tests for model training, selection, persistence and updates, with evaluation on held-out data."""

import json

import numpy as np
import pytest
from pyspark.sql.functions import col, isnotnull

from riskloom.jobs import training as jobs
from riskloom.jobs.features import build_training_matrix
from riskloom.ml.classifiers import (
    CLASSIFIERS,
    LOGISTIC,
    Examples,
    SavedClassifier,
    TrainingSet,
    score,
)
from riskloom.ml.linear import PLAIN_FEATURE_SET, load_model
from riskloom.ml.online import update_daily
from riskloom.ml.registry import ModelRegistry
from riskloom.ml.selection import cross_validate
from riskloom.operators.sampling import is_test_row
from riskloom.queries import features_sql, training
from riskloom.queries.inputs import feature_table
from riskloom.schema import LABEL, PAYMENT_FEATURES, SCORE
from riskloom.session import session_settings
from riskloom.sources.tables import publish_table, read_table, table_path
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    to_indexed_pandas,
    read_history_pandas,
    pairwise_roc_auc,
    run_sql,
)

LABELLED_COLUMNS = [LABEL, *PAYMENT_FEATURES]


@pytest.fixture
def empty_dir(spark, awkward_dir, tmp_path):
    read_table(spark, awkward_dir, "card_history").limit(0).write.parquet(
        table_path(tmp_path, "card_history")
    )
    return str(tmp_path)


@pytest.mark.parametrize(
    "query",
    [
        training.train_logistic_regression,
        training.train_random_forest,
        training.train_boosted_trees,
    ],
)
def test_classifier_meets_minimum_auc_on_test_set(spark, data_dir, query):
    complete_pdf = to_indexed_pandas(
        run_sql(data_dir, features_sql.TRAINING_FEATURES), "row_id"
    ).dropna()
    scored_pdf = to_indexed_pandas(query(spark, data_dir), "row_id")
    test_pdf = scored_pdf[scored_pdf["is_test"]]
    assert scored_pdf.index.equals(complete_pdf.index)
    assert len(test_pdf) / len(scored_pdf) == pytest.approx(0.2, abs=0.03)
    assert (scored_pdf["prediction"] == (scored_pdf[SCORE] > 0.5)).all()
    assert pairwise_roc_auc(test_pdf[LABEL], test_pdf[SCORE]) > 0.7


def test_training_job_saves_best_model_with_lowest_cost_threshold(
    spark, data_dir, tmp_path
):
    features_df = publish_table(feature_table(spark, data_dir), tmp_path, "features")
    paths = [str(tmp_path / name) for name in ("features", "best", "report")]
    leaderboard = to_indexed_pandas(
        jobs.train_and_select(spark, *paths), "model_name"
    ).loc[list(CLASSIFIERS)]
    (best_name,) = leaderboard.index[leaderboard["is_best"]]
    assert best_name == leaderboard["roc_auc"].idxmax()
    assert leaderboard["best_threshold"].notna().equals(leaderboard["is_best"])

    saved_model = SavedClassifier.load(spark, paths[1])
    best = leaderboard.loc[best_name]
    test_pdf = to_indexed_pandas(
        saved_model.score(features_df.where(is_test_row() & isnotnull(LABEL))), "row_id"
    )
    fraud, normal = (test_pdf.loc[test_pdf[LABEL] == label, SCORE] for label in (1, 0))
    costs = [
        100 * (fraud < step / 99).sum() + (normal >= step / 99).sum()
        for step in range(100)
    ]
    assert (saved_model.name, len(saved_model.features)) == (best_name, 45)
    assert saved_model.threshold == best["best_threshold"] == np.argmin(costs) / 99
    assert (best["n_test"], best["tp"], best["fp"]) == (
        len(test_pdf),
        (fraud > 0.5).sum(),
        (normal > 0.5).sum(),
    )
    assert best["roc_auc"] == pytest.approx(
        pairwise_roc_auc(test_pdf[LABEL], test_pdf[SCORE])
    )
    expected_reports = {
        "training.json",
        "sides",
        "classification_report",
        "curves",
        "score_density",
        "threshold_costs",
    }
    assert expected_reports < {path.name for path in (tmp_path / "report").iterdir()}


def test_logistic_pipeline_and_coefficient_model_scores_match(spark, awkward_dir):
    df = read_table(spark, awkward_dir, "card_history", LABELLED_COLUMNS)
    examples = Examples.of(df, PAYMENT_FEATURES)
    pipeline_df = score(examples.fit(CLASSIFIERS[LOGISTIC]()), df)
    linear_df = examples.fit_logistic().score(df)
    assert_same_rows(
        linear_df.select("row_id", SCORE),
        pipeline_df.select("row_id", SCORE),
        tolerance=1e-4,
    )


def test_training_rejects_empty_input(spark, awkward_dir):
    with pytest.raises(ValueError, match="no complete labelled rows"):
        Examples.of(
            read_table(spark, awkward_dir, "card_history").limit(0), PAYMENT_FEATURES
        )


def test_empty_history_returns_no_scores(spark, empty_dir):
    scored_df = training.train_boosted_trees(spark, empty_dir)
    assert (scored_df.count(), scored_df.columns) == (
        0,
        ["row_id", LABEL, "is_test", SCORE, "prediction"],
    )


def test_empty_history_selects_first_model_as_best(spark, empty_dir):
    leaderboard = to_indexed_pandas(
        training.model_training_job(spark, empty_dir), "model_name"
    ).loc[list(CLASSIFIERS)]
    assert not leaderboard[["n_rows", "n_test", "total_cost"]].any(axis=None)
    assert leaderboard["is_best"].tolist() == [True, False, False]
    assert leaderboard["best_threshold"].dropna().to_dict() == {LOGISTIC: 0.0}


@pytest.mark.parametrize(
    ("query", "area", "candidates"),
    [
        (training.cross_validated_tuning, "mean_auc", 9),
        (training.imbalance_strategy_comparison, "roc_auc", 4),
    ],
)
def test_empty_history_returns_all_candidates_with_null_auc(
    spark, empty_dir, query, area, candidates
):
    assert (
        query(spark, empty_dir).select("n_rows", area).collect()
        == [(0, None)] * candidates
    )


def test_training_matrix_reports_class_weights_and_scaling(
    spark, awkward_dir, tmp_path
):
    build_training_matrix(read_table(spark, awkward_dir, "card_history"), tmp_path)
    report = json.loads((tmp_path / "scaling.json").read_text())
    labelled_pdf = read_history_pandas(awkward_dir, [LABEL])
    complete_pdf = read_history_pandas(awkward_dir, LABELLED_COLUMNS)
    assert report["dropped_rows"] == len(labelled_pdf) - len(complete_pdf)
    assert report["class_weights"]["fraud"] == pytest.approx(
        0.5 / labelled_pdf[LABEL].mean()
    )
    assert report["deviations"] == pytest.approx(
        complete_pdf[list(PAYMENT_FEATURES)].std().to_dict()
    )


def test_random_forest_scores_are_independent_of_partition_count(spark, large_dir):
    def train_and_score(num_partitions: int):
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            dataset = TrainingSet.of(
                read_table(spark, large_dir, "card_history").repartition(num_partitions)
            )
            return dataset.held_out_scores(
                {
                    "forest": dataset.examples.fit(
                        CLASSIFIERS["random_forest"]().setNumTrees(3)
                    )
                }
            )

    assert_same_rows(train_and_score(4), train_and_score(200))


def test_tuning_flags_best_hyperparameters_and_saves_model(spark, data_dir, tmp_path):
    grid = to_indexed_pandas(
        jobs.tune_logistic(read_table(spark, data_dir, "card_history"), tmp_path),
        "penalty",
        "l1_share",
    )
    assert len(grid) == 9
    assert set(grid["n_rows"]) == {len(read_history_pandas(data_dir, LABELLED_COLUMNS))}
    assert grid["mean_auc"].between(grid["min_auc"], grid["max_auc"]).all()
    assert list(grid.index[grid["is_best"]]) == [grid["mean_auc"].idxmax()]
    assert grid["mean_auc"].max() > 0.85
    assert sorted(load_model(spark, f"{tmp_path}/model").features) == sorted(
        PAYMENT_FEATURES
    )


def test_cross_validation_returns_null_auc_when_folds_lack_a_class(spark, awkward_dir):
    normal_df = read_table(spark, awkward_dir, "card_history", LABELLED_COLUMNS).where(
        col(LABEL) == 0
    )
    grid = to_indexed_pandas(cross_validate(normal_df), "penalty", "l1_share")
    assert grid["mean_auc"].isna().all()
    assert list(grid.index[grid["is_best"]]) == [(0.001, 0)]


def test_imbalance_strategies_use_same_test_set(spark, data_dir):
    history_pdf = read_history_pandas(data_dir, LABELLED_COLUMNS)
    results = to_indexed_pandas(
        training.imbalance_strategy_comparison(spark, data_dir), "strategy"
    )
    (n_test_fraud,), (n_test_normal,) = set(results["tp"] + results["fn"]), set(
        results["fp"] + results["tn"]
    )
    n_train_fraud = (history_pdf[LABEL] == 1).sum() - n_test_fraud
    n_train_normal = (history_pdf[LABEL] == 0).sum() - n_test_normal
    assert results["n_train"].to_dict() == {
        "none": n_train_fraud + n_train_normal,
        "class_weights": n_train_fraud + n_train_normal,
        "undersample": pytest.approx(2 * n_train_fraud, rel=0.25),
        "smote": pytest.approx(2 * n_train_normal, abs=int(n_train_fraud)),
    }
    assert (results["total_cost"] == 100 * results["fn"] + results["fp"]).all()
    assert (results["roc_auc"] > 0.7).all()


def test_better_challenger_is_promoted_and_can_be_rolled_back(
    spark, data_dir, awkward_dir, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path))
    registry.adopt(
        read_table(spark, awkward_dir, "saved_models").where("model_version <> 5")
    )
    champion = registry.load(1)
    mtimes_before = get_file_mtimes(tmp_path)

    result = jobs.retrain_and_promote(
        read_table(spark, data_dir, "card_history"), registry
    ).first()
    assert (
        result["champion_version"],
        result["challenger_version"],
        result["live_version"],
    ) == (1, 10, 10)
    assert registry.live_model().version == 10
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    with pytest.raises(ValueError, match="already"):
        registry.add(champion)

    registry.roll_back()
    assert registry.live_model() == champion
    with pytest.raises(LookupError):
        registry.roll_back()


def test_empty_history_keeps_champion_live(spark, awkward_dir, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    registry.adopt(read_table(spark, awkward_dir, "saved_models"))
    result_df = jobs.retrain_and_promote(
        read_table(spark, awkward_dir, "card_history").limit(0), registry
    )
    assert result_df.collect() == [(0, 0, 5, None, None, None, 5)]


def test_champion_and_challenger_are_evaluated_on_last_three_days(spark, data_dir):
    history_pdf = read_history_pandas(data_dir, ["time_s", *LABELLED_COLUMNS])
    recent_pdf = history_pdf[
        history_pdf["time_s"] > history_pdf["time_s"].max() - 3 * 86400
    ]
    champion = load_model(
        spark, table_path(data_dir, "saved_models"), PLAIN_FEATURE_SET
    )
    log_odds = sum(term.slope * recent_pdf[term.feature] for term in champion.terms)
    result = training.retrain_and_promote(spark, data_dir).first()
    assert (result["n_train"], result["n_test"]) == (
        len(history_pdf) - len(recent_pdf),
        len(recent_pdf),
    )
    assert result["champion_auc"] == pytest.approx(
        pairwise_roc_auc(recent_pdf[LABEL], log_odds)
    )
    assert (result["live_version"] != champion.version) == (
        result["challenger_auc"] > result["champion_auc"]
    )


def test_daily_updates_match_reference_gradient_descent(spark, any_dir):
    model = load_model(spark, table_path(any_dir, "saved_models"), PLAIN_FEATURE_SET)
    history_pdf = read_history_pandas(any_dir, ["time_s", *LABELLED_COLUMNS]).assign(
        intercept=1.0
    )
    feature_names = ["intercept", *model.features]
    stddevs = [1, *(term.std for term in model.terms)]
    weights = np.array([model.intercept, *(term.weight for term in model.terms)])
    updates = to_indexed_pandas(
        training.mini_batch_model_updates(spark, any_dir), "day_index", "feature"
    )
    daily_batches = history_pdf.groupby(history_pdf["time_s"] // 86400)
    assert len(updates) == len(daily_batches) * len(feature_names)
    for day, batch_pdf in daily_batches:
        inputs = batch_pdf[feature_names].to_numpy() / stddevs
        labels = batch_pdf[LABEL].to_numpy()
        log_odds = inputs @ weights
        weights = weights - 0.1 * (
            np.exp(-np.logaddexp(0, -log_odds)) - labels
        ) @ inputs / len(batch_pdf)
        actual = updates.loc[day].loc[feature_names]
        assert np.allclose(actual["weight"], weights)
        assert np.allclose(
            actual["log_loss"], (np.logaddexp(0, log_odds) - labels * log_odds).mean()
        )
        assert set(actual["n_rows"]) == {len(batch_pdf)}


def test_resumed_updates_skip_already_processed_days(spark, awkward_dir, tmp_path):
    model = load_model(
        spark, table_path(awkward_dir, "saved_models"), PLAIN_FEATURE_SET
    )
    labelled_df = read_table(
        spark, awkward_dir, "card_history", ["time_s", *LABELLED_COLUMNS]
    )
    update_daily(model, labelled_df.where("time_s < 7 * 86400"), tmp_path)
    assert_same_rows(
        update_daily(model, labelled_df, tmp_path),
        training.mini_batch_model_updates(spark, awkward_dir),
    )
    with pytest.warns(UserWarning, match="2 labelled payments"):
        update_daily(model, labelled_df.union(labelled_df.limit(2)), tmp_path)
