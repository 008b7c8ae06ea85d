"""Compare cross-validation results with reference models fitted separately for each fold."""

import numpy as np
import pytest
from pyspark.ml.evaluation import Evaluator
from pyspark.sql.functions import col

from riskloom.ml.classifiers import Examples
from riskloom.ml.selection import cross_validate
from riskloom.operators.sampling import stratified_folds, with_class_weights
from riskloom.schema import LABEL, PAYMENT_FEATURES, SCORE
from riskloom.sources.tables import read_table
from tests.support import to_indexed_pandas, pairwise_roc_auc


def test_cross_validation_computes_exact_auc_without_spark_evaluator(
    spark, awkward_dir, monkeypatch
):
    evaluator_calls = []
    monkeypatch.setattr(
        Evaluator, "evaluate", lambda self, df: evaluator_calls.append(df) or 0.5
    )
    labelled_df = read_table(
        spark, awkward_dir, "card_history", [LABEL, *PAYMENT_FEATURES]
    )
    result = (
        cross_validate(labelled_df, [0.1], [0.0], folds=2)
        .select("mean_auc", "min_auc", "max_auc")
        .first()
    )
    folds_df = with_class_weights(stratified_folds(labelled_df, 2))
    fold_aucs = []
    for is_held_out in (col("fold") == 0, col("fold") == 1):
        model = Examples.of(
            folds_df.where(~is_held_out), PAYMENT_FEATURES
        ).fit_logistic(0.1, 0.0)
        scored_pdf = to_indexed_pandas(
            model.score(folds_df.where(is_held_out)), "row_id"
        )
        fold_aucs.append(pairwise_roc_auc(scored_pdf[LABEL], scored_pdf[SCORE]))
    assert tuple(result) == pytest.approx(
        (np.mean(fold_aucs), min(fold_aucs), max(fold_aucs))
    )
    assert not evaluator_calls
