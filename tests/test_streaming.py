"""Test that streaming results are unaffected by micro-batch boundaries, restarts and retries."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from riskloom.operators.patterns import BURST_GAP
from riskloom.queries import ingestion_sql, streams, streams_sql
from riskloom.session import session_settings
from riskloom.sources.alerts import read_log
from riskloom.sources.tables import read_table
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
from riskloom.streaming.bloom import PAGE_LIMIT, BloomPage
from riskloom.streaming.carried import SnapshotTable, KeyedTable
from riskloom.streaming.ingest import ingest_topic, read_ingested
from riskloom.streaming.replay import MESSAGE_ORDER, Replay
from riskloom.streaming.sinks import await_all_queries
from tests.support import (
    assert_same_rows,
    at,
    get_file_mtimes,
    delete_last_commit,
    to_indexed_pandas,
    run_sql,
    create_table_df,
)

TRUE_DUPLICATES = """
SELECT record_id, row_number() OVER (PARTITION BY transaction_id, user_id, amount ORDER BY received_at, record_id) > 1
    AS is_duplicate
FROM card_txns WHERE transaction_id IS NOT NULL
"""


def run_with_crash_recovery(spark, replay, start_query, progress_dir):
    """Run two micro-batches, delete the last commit to simulate a crash, and resume. Return the completed query."""
    with session_settings(
        spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    ):
        await_all_queries(start_query(replay.release(2)))
    delete_last_commit(f"{progress_dir}/checkpoint")
    query = start_query(replay.release())
    await_all_queries(query)
    return query


def get_table_after_recovery(spark, replay, job, base_dir):
    tables = []

    def start_query(source):
        tables.append(job(source, f"{base_dir}/progress", f"{base_dir}/table"))
        return tables[-1].query

    run_with_crash_recovery(spark, replay, start_query, f"{base_dir}/progress")
    return tables[-1]


def assert_duplicates_flagged(result_df, data_dir):
    flagged = to_indexed_pandas(result_df, "record_id")["maybe_duplicate"]
    is_duplicate = to_indexed_pandas(run_sql(data_dir, TRUE_DUPLICATES), "record_id")[
        "is_duplicate"
    ]
    assert flagged.index.equals(is_duplicate.index)
    assert flagged[is_duplicate].all()
    assert flagged[~is_duplicate].mean() < 0.01


@pytest.fixture
def transactions(spark, awkward_dir):
    with Replay(read_table(spark, awkward_dir, "card_txns"), batches=4) as replay:
        yield replay


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (windows.sliding_velocity, streams_sql.SLIDING_WINDOWS),
        (features.live_features, streams_sql.LIVE_FEATURES),
        (trailing.trailing_velocity, streams_sql.VELOCITY_ON_ARRIVAL),
        (duplicates.drop_resent, streams_sql.DEDUPLICATED_TRANSACTIONS),
        (bursts.burst_sessions, streams_sql.BURST_SESSIONS),
        (profiles.user_profiles, streams_sql.USER_PROFILES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_crash_recovery_preserves_results_with_bounded_state(
    spark, awkward_dir, transactions, tmp_path, job, sql
):
    table = get_table_after_recovery(spark, transactions, job, tmp_path)
    expected = run_sql(awkward_dir, sql)
    assert_same_rows(table.read().select(*expected.column_names), expected)
    state_operators = table.query.lastProgress["stateOperators"]
    assert sum(op["numRowsTotal"] for op in state_operators) < 50
    assert all("rocksdbGetCount" in op["customMetrics"] for op in state_operators)


def test_late_data_routing_writes_each_row_exactly_once(
    spark, awkward_dir, transactions, tmp_path
):
    def start_routing(source, progress_dir, table_dir):
        return lateness.route_late_rows(
            source, progress_dir, f"{tmp_path}/on_time", table_dir
        )

    diverted_df = get_table_after_recovery(
        spark, transactions, start_routing, tmp_path
    ).read()
    expected = run_sql(awkward_dir, streams_sql.DIVERTED_ROWS)
    input_df = read_table(spark, awkward_dir, "card_txns")
    assert_same_rows(diverted_df.select(*expected.column_names), expected)
    combined_df = spark.read.parquet(f"{tmp_path}/on_time").unionByName(
        diverted_df, allowMissingColumns=True
    )
    assert_same_rows(combined_df.select(*input_df.columns), input_df)


def test_baseline_merge_is_idempotent_on_batch_retry(
    spark, awkward_dir, transactions, tmp_path
):
    baselines = profiles.HourlyBaselines(f"{tmp_path}/table")
    run_with_crash_recovery(
        spark, transactions, lambda source: baselines.follow(source, tmp_path), tmp_path
    )
    assert_same_rows(
        baselines.read(spark), run_sql(awkward_dir, streams_sql.HOURLY_BASELINES)
    )


def test_topic_is_ingested_exactly_once(spark, awkward_dir, tmp_path):
    replay = Replay(
        read_table(spark, awkward_dir, "topic_messages").drop("topic_partition"),
        MESSAGE_ORDER,
    )
    run_with_crash_recovery(
        spark, replay, lambda source: ingest_topic(source, tmp_path, tmp_path), tmp_path
    )
    expected = run_sql(awkward_dir, ingestion_sql.PARSED_MESSAGES)
    assert_same_rows(
        read_ingested(spark, tmp_path).select(*expected.column_names), expected
    )


def test_retry_does_not_duplicate_alerts_or_log_lines(spark, awkward_dir, tmp_path):
    sink = AlertSink(str(tmp_path))
    # Replaying by position puts duplicates of a retried score in different micro-batches.
    scores_df = read_table(spark, awkward_dir, "model_scores").withColumn(
        "position", monotonically_increasing_id()
    )
    replay = Replay(scores_df, ["position"])
    run_with_crash_recovery(
        spark, replay, lambda source: deliver_alerts(source, tmp_path, sink), tmp_path
    )
    expected = run_sql(awkward_dir, streams_sql.FORMATTED_ALERTS)
    assert_same_rows(sink.read(spark).select(*expected.column_names), expected)
    log_df = read_log(spark, sink.log_dir).select(col("line_text").alias("log_line"))
    assert_same_rows(log_df, expected.select(["log_line"]))


def test_batches_without_alerts_write_no_files(spark, awkward_dir, tmp_path):
    sink = AlertSink(f"{tmp_path}/out")
    source = Replay(
        read_table(spark, awkward_dir, "model_scores"), ["scored_at"], batches=1
    ).release()
    await_all_queries(deliver_alerts(source, tmp_path, sink, threshold=1))
    assert get_file_mtimes(sink.path) == {}
    assert sink.read(spark).isEmpty()


def test_bloom_filter_has_no_false_negatives(spark, data_dir):
    assert_duplicates_flagged(streams.bloom_duplicate_screen(spark, data_dir), data_dir)


def test_bloom_filter_state_recovers_after_crash(
    spark, awkward_dir, transactions, tmp_path
):
    table = get_table_after_recovery(
        spark, transactions, duplicates.screen_duplicates, tmp_path
    )
    assert_duplicates_flagged(table.read(), awkward_dir)


def test_bloom_page_has_fixed_size_and_rejects_inserts_over_capacity():
    seen, unseen = np.split(
        np.random.default_rng(0).integers(-(2**63), 2**63, 120_000), [PAGE_LIMIT]
    )
    page = BloomPage()
    for batch in np.array_split(seen, 7):
        page = BloomPage(page.to_bytes(), page.n_items)
        page.add(batch)
    assert page.may_contain(seen).all()
    assert page.may_contain(unseen).mean() < 0.01
    assert len(page.to_bytes()) == 2048
    with pytest.raises(OverflowError):
        page.add(unseen[:1])


def test_burst_sessions_merge_across_time_buckets_and_batches(spark, tmp_path):
    gap = timedelta(microseconds=BURST_GAP)
    epsilon = timedelta(microseconds=1)
    bucket_width = bursts.GAPS_PER_TIME_BUCKET * gap
    boundary = at(hours=1) - (at(hours=1) - datetime(1970, 1, 1)) % bucket_width
    times_by_user = {
        1: [boundary + step * gap for step in range(-10, 5000)],
        2: [boundary - epsilon + step * gap for step in range(-2, 3)],
        3: [boundary - gap - epsilon] * 3 + [boundary] * 3,
        4: [boundary] * 5,
    }
    payments = [(user, time) for user in times_by_user for time in times_by_user[user]]
    rows = [
        {"record_id": record_id, "user_id": user, "event_time": time, "amount": 1.0}
        | {"received_at": time + timedelta(minutes=record_id % 3 * 30)}
        for record_id, (user, time) in enumerate(payments)
    ]
    source = Replay(create_table_df(spark, "card_txns", rows), batches=5).release()
    sessions_df = bursts.burst_sessions(
        source, f"{tmp_path}/progress", f"{tmp_path}/table"
    ).result()
    expected_sessions = {user: times_by_user[user] for user in (1, 2, 4)}
    assert sorted(sessions_df.collect()) == [
        (user, times[0], times[-1], len(times), len(times))
        for user, times in expected_sessions.items()
    ]


def test_retried_batch_reads_same_snapshot(spark, tmp_path):
    snapshots = SnapshotTable(str(tmp_path), "id bigint")
    for batch_id in (0, 3, 3, 4):
        assert snapshots.before(spark, batch_id).count() == {0: 0, 3: 1, 4: 4}[batch_id]
        snapshots.save(spark.range(batch_id + 1), batch_id)
    assert snapshots.latest(spark).count() == 5


def test_upserts_preserve_snapshot_isolation_across_compactions_and_retries(
    spark, tmp_path
):
    def create_updates_df(batch_id):
        return spark.range(batch_id, 13, numPartitions=1).withColumn(
            "changed_in", lit(batch_id)
        )

    table = KeyedTable(
        str(tmp_path), create_updates_df(0).schema, "id", compact_every=2
    )
    snapshots = {}
    for batch_id in (0, 1, 2, 3, 3, *range(4, 12)):
        table.upsert(create_updates_df(batch_id), batch_id)
        snapshots[batch_id] = table.read(spark)
    for read_batch_id in (5, 11):
        assert dict(snapshots[read_batch_id].collect()) == {
            key: min(key, read_batch_id) for key in range(13)
        }
    assert (
        len(list(tmp_path.glob("slot-*"))),
        len(get_file_mtimes(tmp_path / "notes")),
    ) == (10, 8)
