"""End-to-end tests for the streaming fraud detector."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.sql.functions import col

from riskloom.jobs.detector import Detector, load_for_serving, train_and_serve
from riskloom.ml.linear import (
    PLAIN_FEATURE_SET,
    VELOCITY_FEATURE_SET,
    LinearModel,
    Term,
)
from riskloom.operators.velocity import with_live_features
from riskloom.queries import serving_sql, streams, streams_sql
from riskloom.queries.inputs import HISTORY_START, topic_replay
from riskloom.schema import LABEL, PAYMENT_FEATURES, SCORE
from riskloom.sources.tables import read_table, table_path
from riskloom.sources.topic import RAW_MESSAGE_SCHEMA, encode_messages, parse_messages
from riskloom.streaming.feeds import mark_end_of_stream, folder_feed, is_timely
from tests.support import (
    assert_same_rows,
    delete_last_commit,
    to_indexed_pandas,
    pairwise_roc_auc,
    run_sql,
    create_table_df,
)


def test_outputs_are_complete_after_crash_recovery(
    spark, awkward_dir, tmp_path, capsys
):
    create_detector = partial(
        Detector,
        spark,
        table_path(awkward_dir, "saved_models"),
        f"{tmp_path}/progress",
        tmp_path,
    )
    with topic_replay(spark, awkward_dir) as topic:
        create_detector().run(topic.release(2))
        delete_last_commit(f"{tmp_path}/progress/scoring/checkpoint")
        detector = create_detector()
        detector.run(topic.release())

    assert_same_rows(
        detector.alerts().drop("message", "log_line"),
        run_sql(awkward_dir, streams_sql.DETECTOR_ALERTS),
    )
    assert_same_rows(
        detector.statistics(), run_sql(awkward_dir, streams_sql.MINUTE_STATISTICS)
    )
    processed_df = (
        detector.scores()
        .select("message_id")
        .union(detector.set_aside().select("message_id"))
    )
    assert_same_rows(
        processed_df,
        read_table(spark, awkward_dir, "topic_messages").select("message_id"),
    )
    printed_counts = [
        int(line.split()[0])
        for line in capsys.readouterr().out.splitlines()
        if "new fraud alerts" in line
    ]
    assert sum(printed_counts) == detector.alerts().count()


def test_alerts_use_stored_scores_without_rescoring(
    spark, awkward_dir, tmp_path, alert_sources
):
    model_path = table_path(awkward_dir, "saved_models")
    with topic_replay(spark, awkward_dir) as topic:
        Detector(
            spark, model_path, f"{tmp_path}/progress", tmp_path, ["scores", "alerts"]
        ).run(topic.release(1))
    assert alert_sources and all(
        f"{tmp_path}/scores/" in path for path in alert_sources
    )


def test_running_detector_processes_every_message_from_file_source(
    spark, awkward_dir, tmp_path, capsys
):
    start = datetime(1969, 12, 31, 22)
    input_dir = tmp_path / "inbox"
    status_dir = f"{tmp_path}/status"
    model_path = table_path(awkward_dir, "saved_models")
    detector = Detector(
        spark,
        model_path,
        f"{tmp_path}/progress",
        tmp_path,
        threshold=0,
        console_seconds=0.2,
    )

    def send_message(message_id: int, event_minute: int, arrival_minute: int) -> None:
        times = {
            "event_time": start + timedelta(minutes=event_minute),
            "received_at": start + timedelta(minutes=arrival_minute),
        }
        row = {
            "record_id": message_id,
            "transaction_id": "T1",
            "user_id": 1,
            **dict.fromkeys(PAYMENT_FEATURES, 1.0),
        }
        encode_messages(create_table_df(spark, "card_txns", [row | times])).write.mode(
            "append"
        ).parquet(str(input_dir))
        wait_until(lambda: detector.last_batch() == message_id)

    def wait_until(condition) -> None:
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not detector_future.done()
            time.sleep(0.1)

    input_dir.mkdir()
    create_feed = partial(
        folder_feed, spark, str(input_dir), RAW_MESSAGE_SCHEMA, status_dir=status_dir
    )
    with ThreadPoolExecutor(1) as pool:
        detector_future = pool.submit(detector.run, create_feed(trigger="1 second"))
        try:
            send_message(0, event_minute=0, arrival_minute=0)
            assert (
                detector.scores().isEmpty()
                and detector.statistics().first()["window_start"] == start
            )
            send_message(1, event_minute=90, arrival_minute=90)
            wait_until(lambda: "1 new fraud alerts" in capsys.readouterr().out)
            send_message(2, event_minute=2, arrival_minute=60)
        finally:
            for query in spark.streams.active:
                query.stop()
        detector_future.result()
    assert detector.set_aside().select("message_id", "reason").collect() == [
        (2, "lagging")
    ]
    assert detector.statistics().count() == 2

    mark_end_of_stream(spark, status_dir)
    detector.run(create_feed(trigger=None))
    assert list(to_indexed_pandas(detector.scores(), "message_id").index) == [0, 1]
    assert [row["total_transactions"] for row in detector.statistics().collect()] == [
        1,
        1,
    ]


@pytest.mark.parametrize("classifier", ["logistic_regression", "random_forest"])
def test_streaming_scores_match_saved_model_batch_scores(
    spark, awkward_dir, tmp_path, classifier
):
    history_df = read_table(spark, awkward_dir, "card_history")
    with topic_replay(spark, awkward_dir) as topic:
        detector = train_and_serve(
            history_df, HISTORY_START, topic.release(), tmp_path, ["scores"], classifier
        )

    valid_df = (
        parse_messages(read_table(spark, awkward_dir, "topic_messages"))
        .where("status = 'ok'")
        .where(is_timely())
    )
    batch_df = load_for_serving(spark, detector.model_path, VELOCITY_FEATURE_SET).score(
        with_live_features(valid_df, "message_id")
    )
    expected_df = batch_df.select(
        "message_id",
        "amount_zscore",
        SCORE,
        (col(SCORE) > 0.7).cast("int").alias("is_fraud"),
    )
    assert_same_rows(detector.scores().select(*expected_df.columns), expected_df)


def test_newly_trained_model_ranks_saved_model_alerts_highly(spark, data_dir):
    scores = to_indexed_pandas(
        streams.train_and_serve_job(spark, data_dir), "message_id"
    )[SCORE]
    alert_ids = run_sql(data_dir, streams_sql.DETECTOR_ALERTS)["message_id"].to_pylist()
    assert pairwise_roc_auc(scores.index.isin(alert_ids), scores) > 0.9


def test_served_forest_detects_reported_fraud(spark, data_dir):
    outcomes_pdf = to_indexed_pandas(
        run_sql(data_dir, serving_sql.LATEST_OUTCOMES), "message_id"
    )
    labelled_pdf = to_indexed_pandas(
        streams.stream_forest_scores(spark, data_dir), "message_id"
    ).join(outcomes_pdf, how="inner")
    assert pairwise_roc_auc(labelled_pdf[LABEL], labelled_pdf[SCORE]) > 0.85


@pytest.mark.parametrize(
    ("feature_set", "feature"),
    [(VELOCITY_FEATURE_SET, "pca_magnitude"), (PLAIN_FEATURE_SET, "amount_zscore")],
)
def test_rejects_model_requiring_features_missing_from_stream(
    spark, tmp_path, feature_set, feature
):
    LinearModel(
        1, feature_set, 0.0, (Term("v1", 1.0, 1.0), Term(feature, 1.0, 1.0))
    ).save(spark, f"{tmp_path}/model")
    with pytest.raises(ValueError, match=feature):
        load_for_serving(spark, f"{tmp_path}/model", feature_set)


@pytest.mark.parametrize("outputs", [["pager"], ["console"]])
def test_rejects_invalid_outputs(spark, tmp_path, outputs):
    with pytest.raises(ValueError, match="output"):
        Detector(spark, tmp_path, tmp_path, tmp_path, outputs)
