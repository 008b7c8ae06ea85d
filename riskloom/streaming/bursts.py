"""Streaming burst attack detection: sessionize each user's rapid payments, regardless of arrival order.

Spark's session window compares all of a key's open sessions with each other, which is quadratic for a hot key.
Sessions are therefore built per user and time bucket, and the few that cross a bucket boundary are merged afterwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    session_window,
    unix_micros,
    when,
)

from riskloom.functions.clock import period_index
from riskloom.functions.stats import total
from riskloom.operators.patterns import (
    BURST_GAP,
    BURST_PAYMENTS,
    session_totals,
    link_partial_sessions,
    filter_burst_sessions,
)
from riskloom.session import run_in_parallel, session_settings
from riskloom.streaming.carried import SnapshotTable
from riskloom.streaming.feeds import EVENT_INSTANT, Feed
from riskloom.streaming.sinks import StreamingTable, write_batch
from riskloom.workspace import cached

GAPS_PER_TIME_BUCKET = 128

# Merging sessions within each partition before the shuffle keeps a hot key's rows from overloading one task.
_LOCAL_SESSION_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def burst_sessions(
    feed: Feed,
    progress_dir: str,
    table_dir: str,
    min_payments: int = BURST_PAYMENTS,
    gap_us: int = BURST_GAP,
) -> StreamingTable:
    """Sessionize each user's on-time rows with a gap of `gap_us` microseconds, and write each burst once it closes."""
    partials = _build_partial_sessions(feed, gap_us).filter(
        col("at_border") | (col("n_payments") >= min_payments)
    )
    open_sessions = SnapshotTable(f"{progress_dir}/unfinished", partials.schema)

    def select_bursts(sessions: DataFrame) -> DataFrame:
        return filter_burst_sessions(sessions, min_payments).withColumnRenamed(
            "n_payments", "n_txns"
        )

    def merge_sessions(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merged = (
            link_partial_sessions(
                batch.union(open_sessions.before(spark, batch_id)), gap_us
            )
            .groupBy("user_id", "at_border", "chain_start")
            .agg(*session_totals(), bool_and("goes_on").alias("goes_on"))
        )
        with cached(merged.select(*batch.columns)) as sessions:
            run_in_parallel(
                spark,
                [
                    lambda: write_batch(
                        select_bursts(sessions.filter("NOT goes_on")),
                        table_dir,
                        batch_id,
                    ),
                    lambda: open_sessions.save(sessions.filter("goes_on"), batch_id),
                ],
            )

    with session_settings(feed.spark, _LOCAL_SESSION_MERGE_SETTINGS):
        query = (
            feed.writer(partials, f"{progress_dir}/checkpoint")
            .foreachBatch(merge_sessions)
            .start()
        )
    return StreamingTable.of_files(
        feed.spark, query, table_dir, select_bursts(partials).schema
    )


def _build_partial_sessions(feed: Feed, gap_us: int) -> DataFrame:
    """Return the closed sessions per user and time bucket; `goes_on` flags those that continue in the next bucket.

    A row just after a boundary is also replicated to the previous bucket, where it is not counted. The session it
    joins there is flagged `goes_on`, and closes no later than its continuation in the next bucket.
    """
    bucket_width = GAPS_PER_TIME_BUCKET * gap_us
    event_us = unix_micros(EVENT_INSTANT)
    event_bucket = period_index(event_us, bucket_width)
    is_original = col("stretch") == event_bucket
    return (
        feed.timely_rows(filled=["user_id"])
        .withColumn(
            "stretch",
            explode(
                sequence(period_index(event_us - gap_us, bucket_width), event_bucket)
            ),
        )
        .withColumns(
            {
                "own_us": when(is_original, event_us),
                "amount": when(is_original, col("amount")),
            }
        )
        .groupBy(
            "user_id",
            "stretch",
            session_window(EVENT_INSTANT, f"{gap_us} microseconds"),
        )
        .agg(
            F.min("own_us").alias("first_us"),
            F.max("own_us").alias("last_us"),
            count("own_us").alias("n_payments"),
            total("amount").alias("total_amount"),
            bool_or(isnull("own_us")).alias("goes_on"),
        )
        .filter("n_payments > 0")
        .withColumn(
            "at_border", col("goes_on") | (pmod("first_us", lit(bucket_width)) < gap_us)
        )
        .drop("stretch", "session_window")
    )
