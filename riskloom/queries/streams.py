"""Streaming jobs run to completion over a replay of the stored tables. Each returns its final output."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.detector import (
    Detector,
    alert_on_arrival,
    message_alerts,
    train_and_serve,
)
from riskloom.operators.velocity import WINDOW_STAT_COLUMNS
from riskloom.queries.inputs import HISTORY_START, saved_model_detector, topic_replay
from riskloom.schema import PAYMENT_FEATURES, SCORE
from riskloom.sources.tables import read_table, table_path
from riskloom.streaming import (
    bursts,
    duplicates,
    features,
    lateness,
    profiles,
    trailing,
    windows,
)
from riskloom.streaming.alerts import AlertSink, deliver_alerts
from riskloom.streaming.feeds import Feed
from riskloom.streaming.replay import Replay
from riskloom.streaming.sinks import StreamingTable, await_all_queries
from riskloom.workspace import new_temp_path

_SPEND_COLUMNS = ("user_id", "event_time", "amount")


def stream_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised by the streaming detector for the topic's messages."""
    alerts_df = _run_detector(
        spark, data_dir, ["alerts", "console", "set_aside"]
    ).alerts()
    return alerts_df.drop("message", "log_line")


def stream_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming detector's per-minute transaction and alert counts, mean risk score and amounts."""
    return _run_detector(spark, data_dir, ["statistics"]).statistics()


def train_and_serve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression on the history using the detector's features, then score the topic."""
    return _train_and_score_stream(spark, data_dir, "logistic_regression")


def stream_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest, then serve it in the detector to score the topic."""
    return _train_and_score_stream(spark, data_dir, "random_forest")


def stream_instant_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each message on arrival with the saved plain model and return the early-warning alerts."""
    work_dir = new_temp_path(spark, "instant")
    models_path = table_path(data_dir, "saved_models")
    with topic_replay(spark, data_dir) as topic:
        await_all_queries(
            alert_on_arrival(
                topic.release(), models_path, f"{work_dir}/progress", work_dir
            )
        )
    return message_alerts(work_dir).read(spark).drop("message", "log_line")


def stream_alert_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return formatted alerts from the score stream, delivered exactly once across a stop and restart."""
    work_dir = new_temp_path(spark, "alerts")
    sink = AlertSink(work_dir)
    with Replay(
        read_table(spark, data_dir, "model_scores"), order=["scored_at", "record_id"]
    ) as replay:
        for num_batches in (2, None):
            await_all_queries(
                deliver_alerts(
                    replay.release(num_batches), f"{work_dir}/progress", sink
                )
            )
    return sink.read(spark).select("record_id", "model_name", "message", "log_line")


def stream_sliding_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's transaction count and spend over one-hour windows sliding every five minutes."""
    return _run_stream(
        windows.sliding_velocity, _replay_transactions(spark, data_dir, _SPEND_COLUMNS)
    )


def stream_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly velocity, amount z-score and time features for each on-time transaction."""
    features_df = _run_stream(
        features.live_features, _replay_transactions(spark, data_dir, _SPEND_COLUMNS)
    )
    return features_df.select(
        "record_id",
        "hour_of_day",
        "day_of_week",
        "window_end",
        *WINDOW_STAT_COLUMNS,
        "amount_zscore",
        "high_velocity_flag",
    )


def stream_trailing_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 1-minute, 5-minute and 1-hour velocity for each on-time transaction as of its arrival."""
    return _run_stream(
        trailing.trailing_velocity,
        _replay_transactions(spark, data_dir, _SPEND_COLUMNS),
    )


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose event time is null, in the future, or over an hour behind the high-water mark."""
    work_dir = new_temp_path(spark, "lateness")
    paths = (f"{work_dir}/{name}" for name in ("progress", "on_time", "diverted"))
    with Replay(read_table(spark, data_dir, "card_txns")) as replay:
        diverted_df = lateness.route_late_rows(replay.release(), *paths).result()
    return diverted_df.select("record_id", "reason", "event_time", "high_water")


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, keeping the first on-time delivery of each payment."""
    return _run_stream(
        duplicates.drop_resent,
        _replay_transactions(spark, data_dir, ["transaction_id", *_SPEND_COLUMNS]),
    )


def bloom_duplicate_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag possible duplicate payments using a Bloom filter, which has no false negatives."""
    flag_duplicates = partial(
        duplicates.screen_duplicates,
        capacity=read_table(spark, data_dir, "card_txns").count(),
    )
    return _run_stream(
        flag_duplicates,
        _replay_transactions(spark, data_dir, ["transaction_id", "user_id", "amount"]),
    )


def stream_burst_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user sessions with five or more transactions in quick succession."""
    return _run_stream(
        bursts.burst_sessions, _replay_transactions(spark, data_dir, _SPEND_COLUMNS)
    )


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's spending profile at the end of the stream."""
    return _run_stream(
        profiles.user_profiles, _replay_transactions(spark, data_dir, _SPEND_COLUMNS)
    )


def stream_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of transaction amounts per hour."""
    return _run_stream(
        windows.amount_percentiles,
        _replay_transactions(spark, data_dir, ["event_time", "amount"]),
    )


def stream_baseline_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each feature's count, mean, standard deviation, min and max by hour of day."""
    work_dir = new_temp_path(spark, "baselines")
    baselines = profiles.HourlyBaselines(f"{work_dir}/table")
    with _replay_transactions(
        spark, data_dir, ["event_time", *PAYMENT_FEATURES]
    ) as replay:
        await_all_queries(baselines.follow(replay.release(), f"{work_dir}/progress"))
    return baselines.read(spark)


def _replay_transactions(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> Replay:
    return Replay(
        read_table(spark, data_dir, "card_txns").select(
            "record_id", *columns, "received_at"
        )
    )


def _run_stream(
    start_query: Callable[[Feed, str, str], StreamingTable], replay: Replay
) -> DataFrame:
    with replay:
        feed = replay.release()
        work_dir = new_temp_path(feed.spark, "stream")
        return start_query(feed, f"{work_dir}/progress", f"{work_dir}/table").result()


def _run_detector(
    spark: SparkSession, data_dir: str, outputs: Sequence[str]
) -> Detector:
    detector = saved_model_detector(spark, data_dir, outputs)
    with topic_replay(spark, data_dir) as topic:
        detector.run(topic.release())
    return detector


def _train_and_score_stream(
    spark: SparkSession, data_dir: str, classifier: str
) -> DataFrame:
    history_df = read_table(spark, data_dir, "card_history")
    work_dir = new_temp_path(spark, "serve")
    with topic_replay(spark, data_dir) as topic:
        detector = train_and_serve(
            history_df, HISTORY_START, topic.release(), work_dir, ["scores"], classifier
        )
    return detector.scores().select(
        "message_id", "amount_zscore", "high_velocity_flag", SCORE, "is_fraud"
    )
