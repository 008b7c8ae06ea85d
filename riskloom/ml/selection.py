"""Model selection for logistic regression, based on performance on held-out data.

`labelled` DataFrames must have a `row_id`, and non-null `fraud_class` and `PAYMENT_FEATURES`.
"""

import math
from collections.abc import Sequence
from functools import partial
from itertools import product
from statistics import mean

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from riskloom.ml.classifiers import CLASSIFIERS, LOGISTIC, Examples
from riskloom.ml.linear import (
    PLAIN_FEATURE_SET,
    LinearModel,
    Term,
    predict_probabilities,
    score_with_models,
)
from riskloom.operators.evaluation import (
    compute_confusion_matrix,
    mark_best,
    ranking_metrics,
    roc_areas,
)
from riskloom.operators.sampling import (
    ClassCounts,
    stratified_folds,
    stratified_split,
    synthetic_frauds,
    undersample,
    with_class_weights,
)
from riskloom.policy import DECISION_THRESHOLD
from riskloom.schema import LABEL, PAYMENT_FEATURES, SCORE, WEIGHT
from riskloom.session import run_in_parallel
from riskloom.sources.tables import create_local_df
from riskloom.workspace import cached, checkpoint, materialize

REG_PARAMS = (0.001, 0.01, 0.1)
L1_RATIOS = (0.0, 0.5, 1.0)

# Solver iterations are so cheap that scheduling overhead would dominate with many small tasks.
_ROWS_PER_TASK = 400_000
_MIN_TASKS = 4
_TASKS_PER_CORE = 3


def evaluate_candidates(
    candidates_df: DataFrame, scores_df: DataFrame, key_col: str
) -> DataFrame:
    """Add each candidate's confusion matrix, cost and ranking metrics, computed from `scores_df`."""
    confusion_cols = ["tp", "fp", "fn", "tn", "total_cost"]
    return (
        candidates_df.join(
            compute_confusion_matrix(scores_df, [DECISION_THRESHOLD], by=[key_col]),
            key_col,
            "left",
        )
        .join(ranking_metrics(scores_df, by=[key_col]), key_col, "left")
        .select(*candidates_df.columns, *confusion_cols, "roc_auc", "average_precision")
        .fillna(0, confusion_cols)
    )


def cross_validate(
    labelled: DataFrame,
    reg_params: Sequence[float] = REG_PARAMS,
    l1_ratios: Sequence[float] = L1_RATIOS,
    folds: int = 3,
) -> DataFrame:
    """Return the mean, min and max ROC AUC of each parameter combination, and flag the best.

    All combinations use the same stratified folds. The AUCs are null if a class is too rare to appear in every fold.
    Ties go to the weaker regularization.
    """
    counts = ClassCounts.of(labelled)
    param_grid = list(product(reg_params, l1_ratios))
    if min(counts.normal, counts.fraud) >= folds:
        aucs_by_params = _compute_fold_aucs(labelled, counts, param_grid, folds)
        summaries = [(mean(aucs), min(aucs), max(aucs)) for aucs in aucs_by_params]
    else:
        summaries = [(None, None, None)] * len(param_grid)
    results_df = create_local_df(
        labelled.sparkSession,
        [
            (*params, counts.total, *summary)
            for params, summary in zip(param_grid, summaries, strict=True)
        ],
        "penalty double, l1_share double, n_rows bigint, mean_auc double, min_auc double, max_auc double",
    )
    return mark_best(results_df, "mean_auc", "penalty", "l1_share")


def refit_best(labelled: DataFrame, results_df: DataFrame) -> LinearModel:
    """Refit on all rows using the best hyperparameters from `cross_validate`."""
    best = results_df.filter("is_best").first()
    return Examples.of(with_class_weights(labelled), PAYMENT_FEATURES).fit_logistic(
        best["penalty"], best["l1_share"]
    )


def compare_imbalance_strategies(labelled: DataFrame) -> DataFrame:
    """Train one model per class imbalance strategy and evaluate them all on the same unmodified test split.

    If the input is empty, nothing is trained and every strategy has zero counts and a null ROC AUC.
    """
    spark = labelled.sparkSession
    split_df = materialize(
        stratified_split(labelled.select("row_id", LABEL, *PAYMENT_FEATURES)), "sides"
    )
    row_count = split_df.count()
    train_df = split_df.filter("side = 'train'")
    test_df = split_df.filter("side = 'test'")
    strategies = {
        "none": lambda df: df,
        "class_weights": with_class_weights,
        "undersample": undersample,
        "smote": _with_synthetic_frauds,
    }

    def fit(strategy: str) -> tuple[LinearModel, int]:
        prepared_df = strategies[strategy](train_df)
        size = prepared_df.count()
        # Undersampling returns no rows if the training split has no fraud; no strategy can learn from it anyway.
        return (
            Examples.of(
                prepared_df if size else train_df, PAYMENT_FEATURES
            ).fit_logistic(),
            size,
        )

    if row_count:
        models, sizes = zip(
            *run_in_parallel(
                spark, [partial(fit, strategy) for strategy in strategies]
            ),
            strict=True,
        )
        scores_df = score_with_models(
            test_df, dict(zip(strategies, models, strict=True)), "strategy"
        )
    else:
        sizes, scores_df = [0] * len(strategies), create_local_df(
            spark, [], f"strategy string, {LABEL} int, {SCORE} double"
        )
    candidates_df = create_local_df(
        spark,
        [
            (strategy, row_count, size)
            for strategy, size in zip(strategies, sizes, strict=True)
        ],
        "strategy string, n_rows bigint, n_train bigint",
    )
    return evaluate_candidates(candidates_df, scores_df, "strategy").drop(
        "average_precision"
    )


def _compute_fold_aucs(
    labelled: DataFrame,
    counts: ClassCounts,
    param_grid: Sequence[tuple[float, float]],
    folds: int,
) -> list[tuple[float, ...]]:
    """Return the exact ROC AUC on each held-out fold, for each parameter combination.

    Each fold is scored for all combinations in one pass. `CrossValidator` would sort it once per combination.
    """
    spark = labelled.sparkSession
    folds_df = stratified_folds(
        labelled.select("row_id", LABEL, *PAYMENT_FEATURES), folds
    )
    num_partitions = max(_MIN_TASKS, math.ceil(counts.total / _ROWS_PER_TASK))
    df = checkpoint(
        folds_df.repartition(num_partitions, "row_id").sortWithinPartitions("row_id")
    )
    columns = [
        LABEL,
        counts.row_weight().alias(WEIGHT),
        array_to_vector(array(*PAYMENT_FEATURES)).alias("features"),
    ]
    # Each running fit caches its own copy of the data, so limit concurrency to what keeps the cores busy.
    parallelism = 1 + math.ceil(
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism / num_partitions
    )

    def fit(train_df: DataFrame, reg_param: float, l1_ratio: float) -> LinearModel:
        estimator = CLASSIFIERS[LOGISTIC]().setParams(labelCol=LABEL, weightCol=WEIGHT)
        return _to_linear_model(
            estimator.setParams(regParam=reg_param, elasticNetParam=l1_ratio).fit(
                train_df
            )
        )

    scored_folds = []
    for fold in range(folds):
        with cached(df.filter(col("fold") != fold).select(*columns)) as train_df:
            models = run_in_parallel(
                spark,
                [partial(fit, train_df, *params) for params in param_grid],
                parallelism,
            )
        scored_folds.append(
            df.filter(col("fold") == fold).select(
                LABEL, predict_probabilities(models).alias("scores")
            )
        )
    aucs_by_fold = run_in_parallel(
        spark,
        [partial(roc_areas, fold_df, len(param_grid)) for fold_df in scored_folds],
    )
    return list(zip(*aucs_by_fold, strict=True))


def _to_linear_model(model: LogisticRegressionModel) -> LinearModel:
    coefs = zip(PAYMENT_FEATURES, model.coefficients.toArray().tolist(), strict=True)
    return LinearModel(
        0,
        PLAIN_FEATURE_SET,
        model.intercept,
        tuple(Term(name, coef, 1.0) for name, coef in coefs),
    )


def _with_synthetic_frauds(labelled: DataFrame) -> DataFrame:
    synthetic_df = synthetic_frauds(labelled).select(
        lit(1).alias(LABEL), *PAYMENT_FEATURES
    )
    return labelled.select(*synthetic_df.columns).union(synthetic_df)
