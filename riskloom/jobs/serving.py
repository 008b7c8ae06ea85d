"""Serve models that need more than the detector's hourly features, and report on served model performance."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import hour, lit
from pyspark.sql.types import StructType

from riskloom.functions.clock import elapsed_hour_of_day, current_timestamp_ntz
from riskloom.jobs.detector import message_alerts, create_message_intake
from riskloom.ml.classifiers import Examples, SavedClassifier, repartition_for_training
from riskloom.ml.linear import load_model
from riskloom.operators import behaviour
from riskloom.operators.features import TRAINING_FEATURES
from riskloom.operators.outcomes import serving_quality
from riskloom.operators.profiles import (
    PROFILE_FEATURES,
    PROFILE_SCHEMA,
    updated_profiles,
    with_past_merchant_risk,
    with_profile_features,
)
from riskloom.operators.sampling import with_class_weights
from riskloom.schema import LABEL, PAYMENT_FEATURES, SCORE
from riskloom.session import run_in_parallel
from riskloom.sources.files import Folder
from riskloom.sources.tables import drop_null_rows, create_local_df, publish_table
from riskloom.sources.topic import parse_messages
from riskloom.streaming.carried import KeyedTable
from riskloom.streaming.features import make_training_features_handler
from riskloom.streaming.feeds import Feed
from riskloom.streaming.settling import for_each_pane_batch
from riskloom.streaming.sinks import StreamingTable, materialize_batch, write_batch
from riskloom.workspace import cached, checkpoint

_MESSAGE_SCORES_SCHEMA = (
    "message_id bigint, transaction_id string, user_id bigint, event_time timestamp_ntz, amount double, "
    "time_since_last_trans double, trans_in_last_hour bigint, amount_zscore double, model_name string, "
    f"threshold double, {SCORE} double, is_fraud int, scored_at timestamp_ntz"
)
_PROFILE_SCORES_SCHEMA = (
    "record_id bigint, n_prior bigint, profile_zscore double, hour_share double, merchant_risk double, "
    f"{SCORE} double, is_fraud int"
)
_BASE_RATE_FILE = "base_rate.json"


def serve_trained_model(
    messages: Feed,
    history_start: datetime,
    model_dir: str,
    progress_dir: str,
    output_dir: str,
) -> StreamingTable:
    """Score topic messages with the model and threshold saved by `train_and_select`, and return the `scores` table.

    Every valid, on-time message produces a row. Its score is null if the user has too little history for some feature.
    As with the detector, alerts and the `set_aside` dead-letter table are also written to `output_dir`.
    """
    classifier = SavedClassifier.load(messages.spark, model_dir)
    if missing := sorted(
        set(classifier.features) - {*PAYMENT_FEATURES, *TRAINING_FEATURES}
    ):
        raise ValueError(
            f"The model at {model_dir} needs features that the stream lacks: {', '.join(missing)}."
        )
    schema = StructType.fromDDL(_MESSAGE_SCORES_SCHEMA)
    table_dir = f"{output_dir}/scores"
    metadata_columns = {
        "model_name": lit(classifier.name),
        "threshold": lit(classifier.threshold),
        "scored_at": current_timestamp_ntz(),
    }

    def score_batch(features: DataFrame, batch_id: int) -> None:
        with cached(features):
            # Coalesce because each task deserializes the whole model, and cached data keeps even tiny shuffle partitions.
            scored = classifier.score_all(features).coalesce(
                messages.spark.sparkContext.defaultParallelism
            )
            materialized = materialize_batch(
                scored.withColumns(metadata_columns).to(schema), table_dir, batch_id
            )
        message_alerts(output_dir).deliver(
            materialized.filter("is_fraud = 1"), batch_id
        )

    parsed = messages.with_rows(parse_messages(messages.rows))
    input_spec = create_message_intake(f"{output_dir}/set_aside")
    handler = make_training_features_handler(
        "message_id", history_start, progress_dir, score_batch
    )
    query = for_each_pane_batch(parsed, input_spec, progress_dir, handler)
    return StreamingTable.of_files(messages.spark, query, table_dir, schema)


def train_profile_model(history: DataFrame, model_dir: str) -> None:
    """Fit a logistic model on point-in-time `PROFILE_FEATURES` and save it with the merchant risk table."""
    spark = history.sparkSession
    labelled = drop_null_rows(history, [LABEL])
    base_rate = behaviour.overall_fraud_rate(labelled)
    publish_table(
        behaviour.merchant_risk_table(labelled, base_rate), model_dir, "merchant_risk"
    )
    Folder(spark, model_dir).write_json(_BASE_RATE_FILE, {"base_rate": base_rate})

    with_hour = drop_null_rows(history, ["user_id", "time_s"]).withColumn(
        "hour", elapsed_hour_of_day("time_s").cast("int")
    )
    features = with_profile_features(
        with_hour, ["time_s", "row_id"], create_local_df(spark, [], PROFILE_SCHEMA)
    )
    merchant_risks = with_past_merchant_risk(
        drop_null_rows(labelled, ["time_s"])
    ).select("row_id", "merchant_risk")
    complete_rows = drop_null_rows(
        features.join(merchant_risks, "row_id"), PROFILE_FEATURES
    )
    training_data = checkpoint(
        repartition_for_training(
            complete_rows.select("row_id", LABEL, *PROFILE_FEATURES), labelled.count()
        )
    )
    model = Examples.of(
        with_class_weights(training_data), PROFILE_FEATURES, is_stored=True
    ).fit_logistic(feature_set="profile")
    model.save(spark, f"{model_dir}/model", "overwrite")


def serve_profile_model(
    transactions: Feed, model_dir: str, progress_dir: str, output_dir: str
) -> StreamingTable:
    """Score each transaction with a non-null user and event time on arrival, however late; return the `scores` table.

    Each row is compared with a profile of its user's previously received transactions, stored in the `profiles` table.
    """
    spark = transactions.spark
    model = load_model(spark, f"{model_dir}/model")
    merchant_risks = spark.read.parquet(f"{model_dir}/merchant_risk")
    base_rate = Folder(spark, model_dir).read_json(_BASE_RATE_FILE)["base_rate"]
    profiles = KeyedTable(
        f"{output_dir}/profiles", StructType.fromDDL(PROFILE_SCHEMA), "user_id"
    )
    schema = StructType.fromDDL(_PROFILE_SCORES_SCHEMA)
    table_dir = f"{output_dir}/scores"

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch), cached(
            profiles.rows_for(batch, batch_id)
        ) as existing_profiles:
            enriched = behaviour.with_merchant_risk(batch, merchant_risks, base_rate)
            scored = model.score(
                with_profile_features(
                    enriched, ["received_at", "record_id"], existing_profiles
                )
            ).to(schema)
            profile_updates = updated_profiles(batch, existing_profiles)
            writers = [
                lambda: write_batch(scored, table_dir, batch_id),
                lambda: profiles.upsert(profile_updates, batch_id),
            ]
            run_in_parallel(batch.sparkSession, writers)

    valid_transactions = drop_null_rows(
        transactions.rows, ["user_id", "event_time"]
    ).withColumn("hour", hour("event_time"))
    query = (
        transactions.writer(valid_transactions, f"{progress_dir}/checkpoint")
        .foreachBatch(score_batch)
        .start()
    )
    return StreamingTable.of_files(spark, query, table_dir, schema)


def report_quality(
    scores: DataFrame,
    outcomes: DataFrame,
    output_dir: str,
    score_columns: Sequence[str] = (SCORE,),
) -> DataFrame:
    """Evaluate served scores against `outcomes` (a row ID and its `fraud_class`), then write and return `quality`."""
    labelled = drop_null_rows(scores, score_columns).join(
        outcomes, outcomes.drop(LABEL).columns
    )
    return publish_table(
        serving_quality(labelled, score_columns), output_dir, "quality"
    )
