"""Tests that candidate classifiers share preprocessing and match independently trained models."""

import pytest
from pyspark.sql.functions import lit

from riskloom.ml.classifiers import CLASSIFIERS, LOGISTIC, Examples, TrainingSet, score
from riskloom.schema import LABEL, SCORE
from riskloom.sources.tables import read_table


@pytest.fixture(scope="module")
def training(spark, awkward_dir):
    return TrainingSet.of(read_table(spark, awkward_dir, "card_history"))


def test_candidates_share_prescaled_vectors(training, monkeypatch, capsys):
    monkeypatch.setattr(Examples, "fit", lambda self, classifier: self.scaled)
    first_df, *other_dfs = training.examples.fit_all().values()
    first_df.explain()
    assert "UDF" not in capsys.readouterr().out
    assert all(df is first_df for df in other_dfs)
    assert (
        first_df.collect()
        == training.examples.scaler.transform(training.examples.vectors)
        .drop("unscaled")
        .collect()
    )


def test_single_pass_scores_match_independently_trained_models(training):
    candidates = {
        LOGISTIC: CLASSIFIERS[LOGISTIC]().setMaxIter(3),
        "random_forest": CLASSIFIERS["random_forest"]().setNumTrees(3),
        "boosted_trees": CLASSIFIERS["boosted_trees"]().setMaxIter(2),
    }
    scores_df = training.held_out_scores(training.examples.fit_all(candidates))
    assert scores_df.rdd.getNumPartitions() == training.rows.rdd.getNumPartitions()

    expected_rows = []
    for name, classifier in candidates.items():
        candidate_df = score(
            training.examples.fit(classifier), training.rows.filter("is_test")
        )
        expected_rows += candidate_df.select(
            lit(name), "row_id", LABEL, SCORE
        ).collect()
    assert sorted(scores_df.collect()) == sorted(expected_rows)
