"""Tests that node ID caching, which avoids re-traversing trees at each level, leaves random forests unchanged."""

import pytest

from riskloom.jobs.training import train_classifier
from riskloom.ml.classifiers import CLASSIFIERS, Examples, SavedClassifier, TrainingSet
from riskloom.sources.tables import read_table
from tests.support import assert_same_rows

FOREST = "random_forest"


@pytest.fixture
def history(spark, awkward_dir):
    return read_table(spark, awkward_dir, "card_history")


def test_node_id_caching_does_not_change_scores(history):
    training_set = TrainingSet.of(history)
    forest = CLASSIFIERS[FOREST]().setNumTrees(10)
    assert forest.getCacheNodeIds()
    models = (
        training_set.examples.fit(classifier)
        for classifier in (forest, forest.copy().setCacheNodeIds(False))
    )
    assert_same_rows(
        *(training_set.held_out_scores({FOREST: model}) for model in models)
    )


def test_only_forest_caches_node_ids_by_default(history, monkeypatch):
    monkeypatch.setattr(Examples, "fit", lambda self, classifier: classifier)
    candidates = TrainingSet.of(history).examples.fit_all()
    assert candidates[FOREST].getCacheNodeIds()
    assert not candidates["boosted_trees"].getCacheNodeIds()


def test_saved_forest_has_expected_hyperparameters_and_node_id_caching(
    spark, history, tmp_path
):
    train_classifier(history, FOREST, str(tmp_path))
    forest = SavedClassifier.load(spark, str(tmp_path)).model.stages[-1]
    assert (
        len(forest.treeWeights),
        forest.getMaxDepth(),
        forest.getSubsamplingRate(),
    ) == (100, 10, 0.8)
    assert forest.getCacheNodeIds()
