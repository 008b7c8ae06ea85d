"""Card-payment fraud analytics on Apache Spark. Each subcommand runs one job."""

import argparse
import os
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from riskloom import queries
from riskloom.jobs import (
    audit,
    compliance,
    dashboard,
    detector,
    exploration,
    features,
    ingest,
    serving,
    training,
)
from riskloom.jobs.quality import QualityTracker
from riskloom.ml.classifiers import CLASSIFIERS, LOGISTIC, SavedClassifier
from riskloom.ml.registry import ModelRegistry
from riskloom.operators import drift, privacy
from riskloom.schema import LABEL, SCORE, TABLES
from riskloom.session import build_session
from riskloom.sources.exports import read_lines
from riskloom.sources.history_store import HistoryStore
from riskloom.sources.tables import publish_table, read_scores, read_table
from riskloom.sources.topic import RAW_MESSAGE_SCHEMA
from riskloom.streaming import bursts, duplicates, profiles, trailing, windows
from riskloom.streaming.features import live_features
from riskloom.streaming.feeds import (
    DEFAULT_TRIGGER,
    MESSAGES_PER_BATCH,
    Feed,
    mark_end_of_stream,
    folder_feed,
    kafka_feed,
)
from riskloom.streaming.replay import MESSAGE_ORDER, Replay
from riskloom.streaming.sinks import await_all_queries

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]
StreamingJob = Callable[[Feed], object]

_PATH_HELP = {
    "input": "folder to read",
    "output": "folder to write to",
    "data": "folder of the standard tables",
    "features": "feature table written by the features job",
    "history": "Parquet table laid out like card_history",
    "model": "location of the model",
    "report": "folder to write the report to",
    "progress": "folder in which the stream keeps its progress",
    "registry": "folder of the model registry",
    "reports": "folder in which Parquet files of outcome reports arrive",
    "salt-file": "local file that holds the salt",
    "key-file": "local file that holds the 32-byte key",
}

_TRANSACTION_STREAMS = {
    "sliding-velocity": windows.sliding_velocity,
    "features": live_features,
    "trailing-velocity": trailing.trailing_velocity,
    "dedup": duplicates.drop_resent,
    "duplicate-screen": duplicates.screen_duplicates,
    "bursts": bursts.burst_sessions,
    "profiles": profiles.user_profiles,
    "percentiles": windows.amount_percentiles,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession()
    if spark is None:
        spark = build_session(f"riskloom {args.command}", args.master)
        _stop_streams_on_signals(spark)
    args.run(spark, args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add(name: str, handler: Command, *path_options: str) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in path_options:
            command.add_argument(f"--{option}", required=True, help=_PATH_HELP[option])
        return command

    add("explore", _explore, "input", "report")
    add("ingest", _ingest, "input", "output")
    add("features", _features, "input", "output").add_argument(
        "--format", choices=["csv", "parquet"], default="csv"
    )
    add("train", _train, "features", "model", "report")
    add("score", _score, "features", "model", "output")
    add("train-profiles", _train_profiles, "history", "model")
    add("retrain", _retrain, "data", "registry")
    auto_retrain = add("retrain-on-alerts", _retrain_on_alerts, "data", "registry")
    auto_retrain.add_argument(
        "--baseline-end",
        type=date.fromisoformat,
        required=True,
        help="first date after it",
    )
    add("roll-back", _roll_back, "registry")

    stream_paths = ("model", "progress", "output")
    detect = add("detect", _detect, *stream_paths)
    warn = add("warn", _early_warning, *stream_paths)
    detect.add_argument(
        "--console-seconds",
        type=float,
        default=detector.CONSOLE_SECONDS,
        help="pause between prints",
    )
    detect.add_argument(
        "--console-limit",
        type=int,
        help="print only so many of the riskiest new alerts",
    )
    detect.add_argument(
        "--screen",
        metavar="FOLDER",
        help="keep the monitoring panels current in this folder",
    )
    detect.add_argument(
        "--refresh-seconds", type=float, default=dashboard.REFRESH_SECONDS
    )
    serve = add("train-and-serve", _train_and_serve, "history", "output")
    serve_best = add("serve", _serve, *stream_paths)
    serve.add_argument(
        "--classifier", choices=[*CLASSIFIERS, detector.ENSEMBLE], default=LOGISTIC
    )
    serve_best.add_argument(
        "--history", help="first train and choose the model on this labelled history"
    )
    track = add("track-quality", _track_quality, *stream_paths, "reports")
    for command in (detect, warn):
        command.add_argument(
            "--threshold",
            type=float,
            help="alert above this score instead of the model's own",
        )
    for command in (detect, serve):
        command.add_argument(
            "--outputs", nargs="+", choices=detector.OUTPUTS, default=detector.OUTPUTS
        )
    for command in (serve, serve_best, auto_retrain):
        command.add_argument(
            "--history-start",
            type=datetime.fromisoformat,
            required=True,
            help="moment of time_s = 0",
        )
    for command in (
        detect,
        warn,
        serve,
        serve_best,
        track,
        add("decide", _decide, "registry", "progress", "output"),
    ):
        _add_streaming_arguments(command)

    follow = add("follow", _stream_transactions, "input", "progress", "output")
    follow.add_argument("job", choices=list(_TRANSACTION_STREAMS))
    for command in (
        follow,
        add("serve-profiles", _serve_profiles, "input", *stream_paths),
    ):
        command.add_argument(
            "--trigger",
            help="how often to look for files; by default, catch up and stop",
        )
        _add_file_source_arguments(command)
    add("capture", _export_messages, "data", "output")
    add("backfill", _backfill, "data", "model", "output")

    add("dashboard", _dashboard, "input", "output").add_argument(
        "--log", help="a detector's alert_log folder"
    )
    add("load-history", _load_history, "data", "output")
    add("audit", _audit, "data", "output")
    add("pseudonymize", _pseudonymize, "data", "output", "salt-file")
    add("encrypt", _encrypt, "data", "output", "key-file")
    add("erase", _erase, "data", "output")
    retain = add("retain", _apply_retention, "data", "output")
    retain.add_argument("--run-date", type=date.fromisoformat, required=True)
    retain.add_argument("--days", type=int, required=True, help="retention period")

    add("query", _query, "data", "output").add_argument(
        "name", choices=sorted(queries.catalogue())
    )
    return parser


def _stop_streams_on_signals(spark: SparkSession) -> None:
    """Stop streaming queries gracefully on SIGINT or SIGTERM. Exit if none are active or the signal is sent twice."""

    def stop_streams(signum: int) -> None:
        active_queries = spark.streams.active
        for query in active_queries:
            query.stop()
        if not active_queries:
            os.kill(os.getpid(), signum)

    def handle_signal(signum: int, _: object) -> None:
        signal.signal(signum, signal.SIG_DFL)
        # The interrupted thread may be inside a JVM call, so stop the queries from a separate thread.
        threading.Thread(target=stop_streams, args=[signum]).start()

    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, handle_signal)


def _add_streaming_arguments(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--kafka", metavar="SERVERS", help="read the topic from these bootstrap servers"
    )
    source.add_argument(
        "--watch",
        metavar="FOLDER",
        help="read message files as they arrive in a folder",
    )
    source.add_argument(
        "--replay",
        metavar="FOLDER",
        help="play stored messages in order of arrival, then stop",
    )
    parser.add_argument("--topic", default="transactions")
    parser.add_argument(
        "--format",
        choices=["parquet", "json"],
        default="parquet",
        help="format of message files",
    )
    parser.add_argument(
        "--trigger",
        default=DEFAULT_TRIGGER,
        help="how often a batch is scored and written",
    )
    _add_file_source_arguments(parser)


def _add_file_source_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--batch-limit", type=int, help="most files, or Kafka messages, in one batch"
    )
    parser.add_argument(
        "--finished",
        action="store_true",
        help="no more files come: write the last hour and stop",
    )


def _run_message_stream(
    spark: SparkSession, args: Arguments, run_job: StreamingJob
) -> None:
    if args.kafka:
        limit = args.batch_limit or MESSAGES_PER_BATCH
        run_job(
            kafka_feed(
                spark, args.kafka, args.topic, args.trigger, messages_per_batch=limit
            )
        )
    elif args.watch:
        _run_file_stream(
            spark, args, (args.watch, RAW_MESSAGE_SCHEMA, args.format), run_job
        )
    else:
        with Replay(
            spark.read.load(args.replay, args.format, RAW_MESSAGE_SCHEMA), MESSAGE_ORDER
        ) as replay:
            run_job(replay.release())


def _run_file_stream(
    spark: SparkSession, args: Arguments, source: Sequence[str], run_job: StreamingJob
) -> None:
    """Run a job on a (path, schema, format) source. With `--finished`, drain the backlog, then end the stream."""
    status_dir = f"{args.progress}/status"
    trigger = None if args.finished else args.trigger
    create_feed = partial(
        folder_feed, spark, *source, trigger, status_dir, args.batch_limit
    )
    run_job(create_feed())
    if args.finished:
        mark_end_of_stream(spark, status_dir)
        run_job(create_feed())


def _read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TABLES["card_history"]).parquet(path)


def _explore(spark: SparkSession, args: Arguments) -> None:
    """Write a profiling report for raw CSV exports."""
    exploration.explore_export(spark, args.input, args.report).show()


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load raw CSV exports into a typed history table, and quarantine bad lines."""
    ingest.ingest_raw_export(read_lines(spark, args.input), args.output).groupBy(
        "status"
    ).count().show()


def _features(spark: SparkSession, args: Arguments) -> None:
    """Build the feature table from typed history."""
    if args.format == "csv":
        features.build_features_from_csv(spark, args.input, args.output)
    else:
        features.build_feature_table(_read_history(spark, args.input), args.output)


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train three classifiers, and save the best with its minimum-cost threshold."""
    training.train_and_select(spark, args.features, args.model, args.report).show()


def _score(spark: SparkSession, args: Arguments) -> None:
    """Score a feature table with a model saved by the train job."""
    classifier = SavedClassifier.load(spark, args.model)
    publish_table(
        classifier.score(spark.read.parquet(args.features)), args.output, "scores"
    )


def _train_profiles(spark: SparkSession, args: Arguments) -> None:
    """Train a model with added user profile and merchant risk features, and save it with the merchant table."""
    serving.train_profile_model(_read_history(spark, args.history), args.model)


def _open_registry(spark: SparkSession, args: Arguments) -> ModelRegistry:
    registry = ModelRegistry(spark, args.registry)
    registry.adopt(read_table(spark, args.data, "saved_models"))
    return registry


def _retrain(spark: SparkSession, args: Arguments) -> None:
    """Train a new model version, and promote it if it outperforms the live model."""
    history = read_table(spark, args.data, "card_history")
    training.retrain_and_promote(history, _open_registry(spark, args)).show()


def _retrain_on_alerts(spark: SparkSession, args: Arguments) -> None:
    """Retrain once for each date on which the stored scores show sustained degradation."""
    scores = read_scores(spark, args.data, [SCORE, LABEL, "event_time"])
    alerts = drift.model_degradation(scores, args.baseline_end)
    history = read_table(spark, args.data, "card_history")
    training.retrain_on_degradation(
        alerts, history, args.history_start, _open_registry(spark, args)
    ).show()


def _roll_back(spark: SparkSession, args: Arguments) -> None:
    """Roll back the latest model promotion."""
    registry = ModelRegistry(spark, args.registry)
    registry.roll_back()
    print(f"Version {registry.live_model().version} is live.")


def _detect(spark: SparkSession, args: Arguments) -> None:
    """Run the streaming detector, optionally with the monitoring dashboard."""
    paths = (args.model, args.progress, args.output)
    outputs = {*args.outputs, *(["scores"] if args.screen else [])}
    console_settings = (args.console_seconds, args.console_limit)
    live_detector = detector.Detector(
        spark, *paths, outputs, args.threshold, *console_settings
    )
    run_dashboard = partial(
        dashboard.LiveDashboard(live_detector, args.screen).run,
        refresh_seconds=args.refresh_seconds,
    )
    _run_message_stream(
        spark, args, run_dashboard if args.screen else live_detector.run
    )


def _early_warning(spark: SparkSession, args: Arguments) -> None:
    """Emit early warnings with a plain-feature model, in the micro-batch in which each message arrives."""
    settings = (args.model, args.progress, args.output, args.threshold)
    _run_message_stream(
        spark,
        args,
        lambda feed: await_all_queries(detector.alert_on_arrival(feed, *settings)),
    )


def _decide(spark: SparkSession, args: Arguments) -> None:
    """Log a decision for every message using the registry's live model, picking up promotions and rollbacks."""
    paths = (
        f"{args.registry}/models",
        f"{args.registry}/rollouts",
        args.progress,
        args.output,
    )
    _run_message_stream(
        spark, args, lambda feed: audit.audit_topic(feed, *paths).result()
    )


def _track_quality(spark: SparkSession, args: Arguments) -> None:
    """Run the detector, and update its daily precision, recall and cost as outcomes are reported."""
    tracker = QualityTracker(
        detector.Detector(spark, args.model, args.progress, args.output)
    )
    create_outcome_feed = partial(
        folder_feed, spark, args.reports, TABLES["message_outcomes"]
    )
    _run_message_stream(
        spark,
        args,
        lambda feed: tracker.run(feed, create_outcome_feed(trigger=feed.trigger)),
    )
    tracker.figures().orderBy("event_date", ascending=False).show()


def _train_and_serve(spark: SparkSession, args: Arguments) -> None:
    """Train a model or an ensemble with the detector's features, then run the detector with it."""
    history = _read_history(spark, args.history)
    base_dir = args.output
    model = detector.train_live_model(
        history, args.history_start, f"{base_dir}/models", args.classifier
    )
    args.progress = f"{base_dir}/progress"
    live_detector = detector.Detector(
        spark, model, args.progress, f"{base_dir}/output", args.outputs
    )
    _run_message_stream(spark, args, live_detector.run)


def _serve(spark: SparkSession, args: Arguments) -> None:
    """Score topic messages with the train job's best model, at its minimum-cost threshold."""
    if args.history:
        features.build_feature_table(_read_history(spark, args.history), args.output)
        training.train_and_select(
            spark, f"{args.output}/features", args.model, f"{args.output}/report"
        )
    settings = (args.history_start, args.model, args.progress, args.output)
    _run_message_stream(
        spark, args, lambda feed: serving.serve_trained_model(feed, *settings).result()
    )


def _serve_profiles(spark: SparkSession, args: Arguments) -> None:
    """Score transactions as they arrive in a folder, with the model that train-profiles saved."""
    source = (args.input, TABLES["card_txns"], "parquet")
    paths = (args.progress, args.output)
    start_job = serving.serve_profile_model
    _run_file_stream(
        spark, args, source, lambda feed: start_job(feed, args.model, *paths).result()
    )


def _stream_transactions(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job over Parquet files of typed transactions as they arrive in a folder."""
    source = (args.input, TABLES["card_txns"], "parquet")
    start_job = _TRANSACTION_STREAMS[args.job]
    _run_file_stream(
        spark,
        args,
        source,
        lambda feed: start_job(feed, args.progress, args.output).result(),
    )


def _export_messages(spark: SparkSession, args: Arguments) -> None:
    """Export stored transactions as JSON topic messages for replay."""
    ingest.export_topic_messages(read_table(spark, args.data, "card_txns"), args.output)


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Rescore stored transactions with the detector's features and model."""
    detector.backfill_scores(
        read_table(spark, args.data, "card_txns"), args.model, args.output
    )


def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Refresh the monitoring panels from a folder of the standard tables."""
    dashboard.refresh_dashboard(spark, args.input, args.output, args.log)


def _load_history(spark: SparkSession, args: Arguments) -> None:
    """Merge transactions into the history store."""
    HistoryStore(spark, args.output).load(read_table(spark, args.data, "card_txns"))


def _audit(spark: SparkSession, args: Arguments) -> None:
    """Append a decision to the audit log for each transaction not yet logged."""
    tables = [
        read_table(spark, args.data, name)
        for name in ("card_txns", "saved_models", "model_rollouts")
    ]
    audit.log_decisions(*tables, args.output)


def _pseudonymize(spark: SparkSession, args: Arguments) -> None:
    """Export pseudonymized transactions for analysts."""
    tables = [
        read_table(spark, args.data, name) for name in ("card_txns", "cardholders")
    ]
    publish_table(
        privacy.pseudonymize(*tables, Path(args.salt_file).read_text().strip()),
        args.output,
        "export",
    )


def _encrypt(spark: SparkSession, args: Arguments) -> None:
    """Write the cardholder table with its PII columns encrypted."""
    cardholders = read_table(spark, args.data, "cardholders")
    key = Path(args.key_file).read_bytes()
    publish_table(privacy.encrypt_fields(cardholders, key), args.output, "cardholders")


def _erase(spark: SparkSession, args: Arguments) -> None:
    """Apply user erasure requests to the stored table copies, creating the copies if needed."""
    tables = compliance.open_erasable_tables(spark, args.data, args.output)
    compliance.erase_users(
        tables, read_table(spark, args.data, "erasure_requests")
    ).show()
    print(*(table.path for table in tables), sep="\n")


def _apply_retention(spark: SparkSession, args: Arguments) -> None:
    """Purge expired date partitions from a stored copy of the transactions."""
    table = compliance.RetentionTable(
        read_table(spark, args.data, "card_txns"), args.output
    )
    result = table.purge(args.run_date, args.days)
    print(f"Removed {len(result.removed)} dates from {table.path}.")
    if result.left_to_owner:
        raise SystemExit(
            "\n".join(
                [
                    "Remove these expired folders of an earlier run:",
                    *result.left_to_owner,
                ]
            )
        )


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on the standard tables, and write its result as a table of the same name."""
    result = queries.catalogue()[args.name](spark, args.data)
    publish_table(result, args.output, args.name).show()
