"""Streaming fraud detector that reads topic messages and writes alerts, statistics and scores."""

import math
from collections.abc import Collection
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskloom.functions.clock import current_timestamp_ntz, add_seconds, to_micros
from riskloom.ml.classifiers import (
    CLASSIFIERS,
    LOGISTIC,
    Examples,
    SavedClassifier,
    repartition_for_training,
)
from riskloom.ml.ensemble import VOTE_SCHEMA, Ensemble
from riskloom.ml.linear import (
    PLAIN_FEATURE_SET,
    VELOCITY_FEATURE_SET,
    LinearModel,
    load_model,
)
from riskloom.operators.monitoring import merge_minute_statistics, minute_statistics
from riskloom.operators.sampling import with_class_weights
from riskloom.operators.velocity import LIVE_FEATURES, PANE_DURATION, with_live_features
from riskloom.policy import ALERT_THRESHOLD
from riskloom.schema import LABEL, PAYMENT_FEATURES, SCORE
from riskloom.session import run_in_parallel, repeating
from riskloom.sources.tables import drop_null_rows, publish_table
from riskloom.sources.topic import RAW_MESSAGE_SCHEMA, MESSAGE_FIELDS, parse_messages
from riskloom.streaming.alerts import AlertSink
from riskloom.streaming.carried import SnapshotTable, BatchMetadataLog
from riskloom.streaming.features import make_hourly_features_handler
from riskloom.streaming.feeds import Feed
from riskloom.streaming.settling import (
    InputSpec,
    PaneBatch,
    for_each_pane_batch,
    get_last_committed_batch_id,
)
from riskloom.streaming.sinks import (
    read_batches,
    await_all_queries,
    materialize_batch,
    write_batch,
)
from riskloom.workspace import cached

OUTPUTS = ("alerts", "console", "statistics", "scores", "set_aside")
ENSEMBLE = "ensemble"
CONSOLE_SECONDS = 10

Model = LinearModel | SavedClassifier | Ensemble

_SCORE_SCHEMA = (
    "message_id bigint, transaction_id string, user_id bigint, event_time timestamp_ntz, amount double, "
    f"amount_zscore double, high_velocity_flag int, model_version bigint, {SCORE} double, is_fraud int, "
    f"scored_at timestamp_ntz, {VOTE_SCHEMA}"
)
_STATISTICS_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, total_transactions bigint, fraud_count bigint, "
    "avg_risk_score double, total_amount double, fraud_amount double"
)


@dataclass(frozen=True)
class Detector:
    """Scores each valid, on-time message exactly once, as soon as its hourly features are final.

    `model_path` holds a `SavedClassifier`, an `Ensemble`, or logistic models, in which case the latest velocity model
    is used. `threshold` overrides the model's own threshold. `outputs` selects which outputs to produce, all under
    `output_dir`:

    - `alerts`: CSV files and a text log. `console` also prints them, optionally only the top `console_limit` by risk.
    - `statistics`: a table of per-minute aggregates, including provisional ones for the last hour.
    - `scores`: a table of all scored messages.
    - `set_aside`: a dead-letter table of messages that will not be scored, with the rejection reason.

    Restarting with the same `progress_dir` resumes processing without data loss or duplicates.
    """

    spark: SparkSession
    model_path: str
    progress_dir: str
    output_dir: str
    outputs: Collection[str] = OUTPUTS
    threshold: float | None = None
    console_seconds: float = CONSOLE_SECONDS
    console_limit: int | None = None

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.outputs) - set(OUTPUTS)):
            raise ValueError(f"Unknown outputs {unknown}; choose from {OUTPUTS}.")
        if "console" in self.outputs and "alerts" not in self.outputs:
            raise ValueError(
                "The console shows the written alerts, so it needs the alerts output too."
            )

    def run(self, messages: Feed) -> None:
        """Run until the feed ends or the query is stopped."""
        with (
            repeating(self._print_new_alerts, self.console_seconds)
            if "console" in self.outputs
            else nullcontext()
        ):
            await_all_queries(self.start(messages))

    def start(self, messages: Feed) -> StreamingQuery:
        """Load the model and start a single streaming query that reads and parses the topic for all outputs."""
        model = load_for_serving(self.spark, self.model_path, VELOCITY_FEATURE_SET)
        input_spec = create_message_intake(
            f"{self.output_dir}/set_aside" if "set_aside" in self.outputs else None
        )
        handlers = [
            make_hourly_features_handler(
                "message_id", self._scoring_dir, partial(self._write_final, model)
            )
        ]
        if "statistics" in self.outputs:
            handlers.append(partial(self._write_open_minutes, model))

        def process_batch(pane_batch: PaneBatch, batch_id: int) -> None:
            run_in_parallel(
                self.spark,
                [partial(handler, pane_batch, batch_id) for handler in handlers],
            )

        return for_each_pane_batch(
            messages.with_rows(parse_messages(messages.rows)),
            input_spec,
            self._scoring_dir,
            process_batch,
        )

    def last_batch(self) -> int:
        """Return the ID of the latest batch whose outputs are complete, or -1 if there is none."""
        return get_last_committed_batch_id(self.spark, self._scoring_dir)

    def alerts(self) -> DataFrame:
        return self.alert_outputs.read(self.spark)

    def statistics(self) -> DataFrame:
        """Read the per-minute statistics up to the current minute.

        Until a window is final, its risk scores and alerts are estimated from velocity within each message's own batch.
        """
        provisional = self._open_minutes.latest(self.spark)
        final = read_batches(
            self.spark, f"{self.output_dir}/statistics", _STATISTICS_SCHEMA
        )
        return final.union(provisional.join(final, "window_start", "anti"))

    def scores(self, batches: range | None = None) -> DataFrame:
        return read_batches(
            self.spark, f"{self.output_dir}/scores", _SCORE_SCHEMA, batches
        )

    def set_aside(self) -> DataFrame:
        return read_batches(
            self.spark,
            f"{self.output_dir}/set_aside",
            f"{RAW_MESSAGE_SCHEMA}, reason string",
        )

    @property
    def alert_outputs(self) -> AlertSink:
        return message_alerts(self.output_dir)

    @property
    def _scoring_dir(self) -> str:
        return f"{self.progress_dir}/scoring"

    @property
    def _open_minutes(self) -> SnapshotTable:
        return SnapshotTable(f"{self.output_dir}/open_minutes", _STATISTICS_SCHEMA)

    def _write_final(self, model: Model, features: DataFrame, batch_id: int) -> None:
        scored = _decide(model, features, self.threshold).to(
            StructType.fromDDL(_SCORE_SCHEMA)
        )
        if is_materialized := "scores" in self.outputs:
            scored = materialize_batch(scored, f"{self.output_dir}/scores", batch_id)
        with nullcontext(scored) if is_materialized else cached(scored) as df:
            # Each batch contains complete five-minute panes, so its per-minute statistics are final.
            minute_stats = minute_statistics(df).hint("rebalance")
            writers = {
                "alerts": lambda: self.alert_outputs.deliver(
                    df.filter("is_fraud = 1"), batch_id
                ),
                "statistics": lambda: write_batch(
                    minute_stats, f"{self.output_dir}/statistics", batch_id
                ),
            }
            run_in_parallel(
                df.sparkSession,
                [write for name, write in writers.items() if name in self.outputs],
            )

    def _write_open_minutes(
        self, model: Model, pane_batch: PaneBatch, batch_id: int
    ) -> None:
        new_stats = minute_statistics(
            _decide(
                model,
                with_live_features(pane_batch.waiting, "message_id"),
                self.threshold,
            )
        )
        partial_stats = new_stats.union(
            self._open_minutes.before(new_stats.sparkSession, batch_id)
        )
        is_open = (
            to_micros("window_start") >= pane_batch.first_open_pane * PANE_DURATION
        )
        self._open_minutes.save(
            merge_minute_statistics(partial_stats.filter(is_open)), batch_id
        )

    def _print_new_alerts(self) -> None:
        progress_log = BatchMetadataLog(f"{self.progress_dir}/console")
        last_batch_id = self.last_batch()
        if new_batches := range(
            progress_log.last_batch(self.spark) + 1, last_batch_id + 1
        ):
            self.alert_outputs.show(self.spark, new_batches, self.console_limit)
            progress_log.save(self.spark, last_batch_id)


def load_for_serving(spark: SparkSession, path: str, feature_set: str) -> Model:
    """Load the model at `path`, raising `ValueError` if it requires features outside `feature_set`."""
    if SavedClassifier.is_at(spark, path):
        model = SavedClassifier.load(spark, path)
    elif Ensemble.is_at(spark, path):
        model = Ensemble.load(path)
    else:
        model = load_model(spark, path, feature_set)
    available = (
        LIVE_FEATURES if feature_set == VELOCITY_FEATURE_SET else PAYMENT_FEATURES
    )
    if missing := sorted(set(model.features) - set(available)):
        raise ValueError(
            f"The model at {path} needs features that the stream lacks: {', '.join(missing)}."
        )
    return model


def message_alerts(output_dir: str) -> AlertSink:
    return AlertSink(output_dir, "message_id bigint")


def create_message_intake(dead_letter_dir: str | None) -> InputSpec:
    """Build an input spec that buffers the parsed fields of valid messages and dead-letters the rest in raw form."""
    rejection_reason = nullif(col("status"), lit("ok"))
    return InputSpec(
        ["message_id", *MESSAGE_FIELDS],
        rejection_reason,
        dead_letter_dir,
        StructType.fromDDL(RAW_MESSAGE_SCHEMA).names,
    )


def alert_on_arrival(
    messages: Feed,
    model_path: str,
    progress_dir: str,
    output_dir: str,
    threshold: float | None = None,
) -> StreamingQuery:
    """Score each valid message in the micro-batch it arrives in, however late, and write alerts to `message_alerts`.

    `Detector` waits an hour so that its velocity features include late data. This low-latency query uses a plain
    model instead, so it does not wait, is stateless and shuffles only the alerts.
    """
    model = load_for_serving(messages.spark, model_path, PLAIN_FEATURE_SET)
    alerts = _decide(
        model, parse_messages(messages.rows).filter("status = 'ok'"), threshold
    ).filter("is_fraud = 1")
    writer = messages.writer(alerts, f"{progress_dir}/checkpoint")
    return writer.foreachBatch(message_alerts(output_dir).deliver).start()


def train_live_model(
    history: DataFrame,
    history_start: datetime,
    model_dir: str,
    classifier: str = LOGISTIC,
) -> str:
    """Train a standard classifier or the `ENSEMBLE` on the detector's features and return the saved model's path.

    `time_s` is an offset in seconds from `history_start`. Out-of-range timestamps are treated as null.
    """
    timestamped = history.withColumn("event_time", add_seconds(history_start, "time_s"))
    labelled = drop_null_rows(
        timestamped, [LABEL, "user_id", "event_time", *PAYMENT_FEATURES]
    )
    features = with_live_features(with_class_weights(labelled), "row_id")
    examples = Examples.of(
        repartition_for_training(features, labelled.count()), LIVE_FEATURES
    )
    path = f"{model_dir}/{classifier}"
    if classifier == LOGISTIC:
        examples.fit_logistic(feature_set=VELOCITY_FEATURE_SET).save(
            history.sparkSession, path, "overwrite"
        )
    elif classifier == ENSEMBLE:
        Ensemble.fit(examples).save(path)
    else:
        fitted = examples.fit(CLASSIFIERS[classifier]())
        SavedClassifier(fitted, classifier, math.nextafter(ALERT_THRESHOLD, 1)).save(
            history.sparkSession, path
        )
    return path


def train_and_serve(
    history: DataFrame,
    history_start: datetime,
    messages: Feed,
    work_dir: str,
    outputs: Collection[str] = OUTPUTS,
    classifier: str = LOGISTIC,
) -> Detector:
    """Train and save a model, then run the detector using only the saved model until it is stopped."""
    model_path = train_live_model(
        history, history_start, f"{work_dir}/models", classifier
    )
    detector = Detector(
        history.sparkSession,
        model_path,
        f"{work_dir}/progress",
        f"{work_dir}/output",
        outputs,
    )
    detector.run(messages)
    return detector


def backfill_scores(
    transactions: DataFrame, model_path: str, output_dir: str
) -> DataFrame:
    """Score stored transactions, including late arrivals, with the latest velocity model and write `scores`."""
    model = load_model(transactions.sparkSession, model_path, VELOCITY_FEATURE_SET)
    features = with_live_features(
        drop_null_rows(transactions, ["user_id", "event_time"]), "record_id"
    )
    output_columns = [
        "record_id",
        "trans_count_1h",
        "amount_zscore",
        "high_velocity_flag",
        "model_version",
        SCORE,
        "is_fraud",
    ]
    return publish_table(
        model.score(features).select(*output_columns), output_dir, "scores"
    )


def _decide(model: Model, df: DataFrame, threshold: float | None) -> DataFrame:
    scored = model.score(df).withColumn("scored_at", current_timestamp_ntz())
    return (
        scored
        if threshold is None
        else scored.withColumn("is_fraud", (col(SCORE) > threshold).cast("int"))
    )
