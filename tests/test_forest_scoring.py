"""Tests that tree-by-tree scoring of a saved random forest exactly matches its MLlib pipeline."""

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import expr, lit

from riskloom.jobs.training import train_classifier
from riskloom.ml.classifiers import (
    CLASSIFIERS,
    Examples,
    SavedClassifier,
    TrainingSet,
    score,
    score_with_saved,
)
from riskloom.schema import LABEL
from riskloom.sources.tables import read_table

FOREST = "random_forest"
FEATURES = ["wave", "step", "constant"]


@pytest.fixture
def rows(spark):
    label_expr = f"int(sin(id) + cos(7 * id) > 0.4 * (id % 5)) AS {LABEL}"
    return spark.range(0, 12_001, 1, 1).selectExpr(
        "id", "sin(id) AS wave", "id % 5 AS step", "1 AS constant", label_expr
    )


def save_forest(df, model_dir):
    model = Examples.of(df, FEATURES).fit(CLASSIFIERS[FOREST]().setNumTrees(5))
    SavedClassifier(model, FOREST).save(df.sparkSession, str(model_dir))
    return model


def test_vectorized_forest_scores_match_pipeline(spark, awkward_dir, tmp_path, capsys):
    history_df = read_table(spark, awkward_dir, "card_history")
    scored_df = train_classifier(history_df, FOREST, str(tmp_path))
    scored_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    expected_df = score(
        SavedClassifier.load(spark, str(tmp_path)).model,
        TrainingSet.of(history_df).rows,
    )
    assert sorted(scored_df.collect()) == sorted(
        expected_df.select(*scored_df.columns).collect()
    )


@pytest.mark.parametrize("trained_on", ["true", f"{LABEL} = 0", f"{LABEL} = 1"])
def test_scores_match_for_split_thresholds_infinities_and_single_leaf_trees(
    rows, tmp_path, trained_on
):
    model = save_forest(rows.filter(trained_on), tmp_path)
    wave_with_inf = expr(
        "CASE id % 50 WHEN 0 THEN double('inf') WHEN 1 THEN double('-inf') ELSE wave END"
    )
    unseen_df = rows.withColumns({"wave": wave_with_inf, "step": expr("id % 11 / 2")})
    assert (
        score_with_saved(str(tmp_path), unseen_df).collect()
        == score(model, unseen_df).collect()
    )
    assert score_with_saved(str(tmp_path), unseen_df.filter("id < 0")).collect() == []


def test_rejects_nan_features(rows, tmp_path):
    save_forest(rows, tmp_path)
    with pytest.raises(PythonException, match="NaN feature"):
        score_with_saved(
            str(tmp_path), rows.withColumn("wave", lit(float("nan")))
        ).collect()
