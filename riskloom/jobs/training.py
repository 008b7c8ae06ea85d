"""Train models from the stored feature table, save them and write evaluation reports."""

from collections.abc import Mapping
from datetime import datetime, time, timedelta

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, when

from riskloom.functions.clock import SECONDS_PER_DAY
from riskloom.ml.classifiers import (
    CLASSIFIERS,
    Examples,
    SavedClassifier,
    TrainingSet,
    score_with_saved,
)
from riskloom.ml.linear import (
    PLAIN_FEATURE_SET,
    LinearModel,
    load_model,
    score_with_models,
)
from riskloom.ml.registry import ModelRegistry
from riskloom.ml.selection import cross_validate, evaluate_candidates, refit_best
from riskloom.operators import evaluation
from riskloom.operators.sampling import ClassCounts
from riskloom.schema import LABEL, PAYMENT_FEATURES, SCORE, WEIGHT
from riskloom.sources.files import Folder
from riskloom.sources.tables import (
    drop_null_rows,
    create_local_df,
    publish_table,
    publish_tables,
)
from riskloom.workspace import staged

_COMPARISON_SCHEMA = (
    "n_train bigint, n_test bigint, champion_version bigint, champion_auc double, "
    "challenger_version bigint, challenger_auc double, live_version bigint"
)


def train_classifier(feature_table: DataFrame, name: str, model_dir: str) -> DataFrame:
    """Train and save a standard classifier, then score the train and test sets with the reloaded model."""
    spark = feature_table.sparkSession
    training_set = TrainingSet.of(feature_table)
    SavedClassifier(training_set.examples.fit(CLASSIFIERS[name]()), name).save(
        spark, model_dir
    )
    scored = score_with_saved(model_dir, training_set.rows)
    return scored.select("row_id", LABEL, "is_test", SCORE, "prediction")


def train_and_select(
    spark: SparkSession,
    feature_dir: str,
    model_dir: str,
    report_dir: str,
    candidates: Mapping[str, Estimator] | None = None,
) -> DataFrame:
    """Train the candidates, save the best by test ROC AUC with its minimum-cost threshold, and write reports.

    Returns the `leaderboard`, one row per model, with that threshold. Ties go to the candidate listed first.
    Raises `RuntimeError` if the reloaded model doesn't reproduce the test scores used to select it.
    """
    training_set = TrainingSet.of(spark.read.parquet(feature_dir))
    models = training_set.examples.fit_all(candidates)
    with staged(training_set.held_out_scores(models), "scores") as scores:
        leaderboard = _write_reports(training_set, scores, list(models), report_dir)

        best_name = leaderboard.filter("is_best").first()["model_name"]
        best_scores = scores.filter(col("model_name") == best_name)
        costs = publish_table(
            evaluation.threshold_costs(best_scores), report_dir, "threshold_costs"
        )
        optimal_row = costs.filter("is_optimal").first()
        # With no test rows every threshold has zero cost, so default to the lowest.
        threshold = optimal_row["threshold"] if optimal_row else 0.0

        SavedClassifier(models[best_name], best_name, threshold).save(spark, model_dir)
        rescored = training_set.held_out_scores(
            {best_name: SavedClassifier.load(spark, model_dir).model}
        )
        if mismatch_count := rescored.exceptAll(best_scores).count():
            raise RuntimeError(
                f"The model saved in {model_dir} scores {mismatch_count} test rows differently."
            )
    return leaderboard.withColumn("best_threshold", when(col("is_best"), threshold))


def default_leaderboard(spark: SparkSession) -> DataFrame:
    """Return the leaderboard for empty input: zero counts, with ties going to the first model and threshold."""
    scores = create_local_df(
        spark, [], f"model_name string, row_id bigint, {LABEL} int, {SCORE} double"
    )
    return _build_leaderboard(scores, list(CLASSIFIERS), 0).withColumn(
        "best_threshold", when(col("is_best"), 0.0)
    )


def tune_logistic(history: DataFrame, model_dir: str) -> DataFrame:
    """Cross-validate the logistic model's regularization, refit the best model on all rows and save it.

    Returns the grid search results. With no complete labelled rows, they have no AUC values and no model is saved.
    """
    labelled = drop_null_rows(history, [LABEL, *PAYMENT_FEATURES])
    results = cross_validate(labelled)
    if not labelled.isEmpty():
        refit_best(labelled, results).save(
            history.sparkSession, f"{model_dir}/model", "overwrite"
        )
    return results


def retrain_and_promote(
    history: DataFrame, registry: ModelRegistry, test_days: float = 3
) -> DataFrame:
    """Train a challenger, holding out the last `test_days`, and promote it if it beats the champion's test ROC AUC.

    The champion is the live model or, if the registry has no rollouts, the latest `PLAIN_FEATURE_SET` version. The
    challenger is saved either way. Returns one row with both AUCs and the resulting live version. No challenger
    is trained if the training set is empty.
    """
    labelled = drop_null_rows(history, [LABEL, "time_s", *PAYMENT_FEATURES])
    max_time_s = labelled.agg(F.max("time_s")).first()[0] or 0.0
    is_test = col("time_s") > max_time_s - test_days * SECONDS_PER_DAY
    train_df = labelled.filter(~is_test)
    counts = ClassCounts.of(train_df)
    challenger = _train_challenger(train_df, counts, registry) if counts.total else None
    comparison = _evaluate_and_promote(
        labelled.filter(is_test), _get_or_init_champion(registry), challenger, registry
    )
    return create_local_df(
        history.sparkSession, [(counts.total, *comparison)], _COMPARISON_SCHEMA
    )


def retrain_on_degradation(
    degradation: DataFrame,
    history: DataFrame,
    history_start: datetime,
    registry: ModelRegistry,
    test_days: int = 3,
) -> DataFrame:
    """Run a champion/challenger comparison for each date flagged by `model_degradation`, in date order.

    The test set is the `test_days` days ending on that date. The challenger is trained on all earlier rows, provided
    they contain both classes, and goes live the next day if promoted. Each date's result is stored in the registry,
    so reruns skip dates already processed. Returns one row per flagged date.
    """
    trigger_log = Folder(registry.spark, f"{registry.path}/triggers")
    labelled = drop_null_rows(history, [LABEL, "time_s", *PAYMENT_FEATURES])
    outcomes = []
    for day, trigger_count in sorted(
        degradation.filter("needs_retraining").groupBy("event_date").count().collect()
    ):
        if not trigger_log.exists(f"{day}.json"):
            next_day = datetime.combine(day + timedelta(days=1), time.min)
            test_end_s = (next_day - history_start).total_seconds()
            is_train = col("time_s") < test_end_s - test_days * SECONDS_PER_DAY
            train_df = labelled.filter(is_train)
            test_df = labelled.filter(~is_train & (col("time_s") < test_end_s))
            counts = ClassCounts.of(train_df)
            challenger = (
                _train_challenger(train_df, counts, registry)
                if counts.normal and counts.fraud
                else None
            )
            comparison = _evaluate_and_promote(
                test_df,
                _get_or_init_champion(registry, history_start),
                challenger,
                registry,
                next_day,
            )
            trigger_log.write_json(
                f"{day}.json", {"outcome": [counts.total, *comparison]}
            )
        outcomes.append(
            (day, trigger_count, *trigger_log.read_json(f"{day}.json")["outcome"])
        )
    return create_local_df(
        registry.spark,
        outcomes,
        f"trigger_date date, n_triggers bigint, {_COMPARISON_SCHEMA}",
    )


def _get_or_init_champion(
    registry: ModelRegistry, live_from: datetime | None = None
) -> LinearModel:
    """Return the live model, promoting the latest `PLAIN_FEATURE_SET` version if the registry has no rollouts."""
    champion = registry.live_model()
    if champion is None:
        champion = load_model(
            registry.spark, f"{registry.path}/models", PLAIN_FEATURE_SET
        )
        registry.promote(champion.version, live_from=live_from)
    return champion


def _train_challenger(
    train_df: DataFrame, counts: ClassCounts, registry: ModelRegistry
) -> LinearModel:
    examples = Examples.of(
        train_df.withColumn(WEIGHT, counts.row_weight()),
        PAYMENT_FEATURES,
        is_stored=True,
    )
    return examples.fit_logistic(version=registry.next_version())


def _evaluate_and_promote(
    test_df: DataFrame,
    champion: LinearModel,
    challenger: LinearModel | None,
    registry: ModelRegistry,
    live_from: datetime | None = None,
) -> tuple:
    """Save the challenger and promote it if its test AUC is higher. Return `_COMPARISON_SCHEMA` fields from `n_test` on."""
    models = {model.version: model for model in (champion, challenger) if model}
    metrics = evaluation.ranking_metrics(
        score_with_models(test_df, models, "version"), by=["version"]
    )
    auc_by_version = dict(metrics.select("version", "roc_auc").collect())
    new_version = challenger and challenger.version
    old_auc = auc_by_version.get(champion.version)
    new_auc = auc_by_version.get(new_version)
    is_better = new_auc is not None and new_auc > old_auc
    if challenger:
        registry.add(challenger)
    if is_better:
        registry.promote(new_version, live_from=live_from)
    return (
        test_df.count(),
        champion.version,
        old_auc,
        new_version,
        new_auc,
        new_version if is_better else champion.version,
    )


def _write_reports(
    training_set: TrainingSet,
    scores: DataFrame,
    model_names: list[str],
    report_dir: str,
) -> DataFrame:
    """Write the class weights, train/test split summary and per-model metrics, and return the leaderboard."""
    spark = scores.sparkSession
    metadata = {
        "class_weights": training_set.counts.weights,
        "features": training_set.examples.features,
    }
    Folder(spark, report_dir).write_json("training.json", metadata)
    reports = {
        "sides": training_set.rows.groupBy("is_test").agg(
            count("*").alias("n_rows"), avg(LABEL).alias("fraud_rate")
        ),
        "classification_report": evaluation.classification_report(scores),
        "curves": lambda: evaluation.curves(scores),
        "score_density": evaluation.score_density(scores),
        "leaderboard": lambda: _build_leaderboard(
            scores, model_names, training_set.rows.count()
        ),
    }
    return publish_tables(spark, reports, report_dir)["leaderboard"]


def _build_leaderboard(
    scores: DataFrame, model_names: list[str], row_count: int
) -> DataFrame:
    candidates = create_local_df(
        scores.sparkSession, enumerate(model_names), "position int, model_name string"
    )
    ranked = evaluation.mark_best(
        evaluate_candidates(candidates, scores, "model_name"), "roc_auc", "position"
    )
    return ranked.select(
        "model_name",
        lit(row_count).cast("long").alias("n_rows"),
        expr("tp + fp + fn + tn").alias("n_test"),
        *ranked.drop(*candidates.columns).columns,
    )
