"""Detect and divert late rows that a watermark would drop silently."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, when
from pyspark.sql.types import StructType

from riskloom.functions.clock import DAY, period_index, to_micros
from riskloom.plans.timelines import Extent, Timelines, running_max
from riskloom.session import run_in_parallel
from riskloom.streaming.carried import SnapshotTable
from riskloom.streaming.feeds import MAX_DELAY, Feed
from riskloom.streaming.sinks import StreamingTable, write_batch
from riskloom.workspace import cached

_HIGH_WATER_MARK_SCHEMA = "received_at timestamp_ntz, event_time timestamp_ntz"


def route_late_rows(
    feed: Feed, progress_dir: str, on_time_dir: str, diverted_dir: str
) -> StreamingTable:
    """Route each row to the on-time or diverted table. Return the diverted table, which has a `reason` column."""
    high_water_marks = SnapshotTable(
        f"{progress_dir}/high_water", _HIGH_WATER_MARK_SCHEMA
    )

    def route(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous_marks = high_water_marks.before(spark, batch_id)
        with cached(batch):
            timestamps = batch.select("record_id", *previous_marks.columns)
            # Classification shuffles only the timestamps. Counting materializes the result, giving Spark the size
            # statistics it uses to decide whether to broadcast it in the joins below.
            classified = (
                classify_lateness(timestamps, previous_marks)
                .filter("reason IS NOT NULL")
                .drop(*previous_marks.columns)
            )
            with cached(classified) as diverted:
                diverted.count()
                writes = [
                    lambda: write_batch(
                        batch.join(diverted, "record_id", "anti"), on_time_dir, batch_id
                    ),
                    lambda: write_batch(
                        batch.join(diverted, "record_id"), diverted_dir, batch_id
                    ),
                    lambda: high_water_marks.save(
                        _compute_high_water_marks(
                            timestamps.drop("record_id").union(previous_marks)
                        ),
                        batch_id,
                    ),
                ]
                run_in_parallel(spark, writes)

    query = (
        feed.writer(feed.rows, f"{progress_dir}/checkpoint").foreachBatch(route).start()
    )
    lateness_schema = StructType.fromDDL("high_water timestamp_ntz, reason string")
    return StreamingTable.of_files(
        feed.spark,
        query,
        diverted_dir,
        StructType([*feed.rows.schema, *lateness_schema]),
    )


def classify_lateness(df: DataFrame, previous_marks: DataFrame) -> DataFrame:
    """Add `high_water`, the latest valid event time received before the row, and a `reason` to divert it.

    The reasons are `no_time`, `future` (event time after arrival time, which is invalid), and `late` (more
    than `MAX_DELAY` behind the high-water mark). The reason is null for an on-time row.
    """
    with_marks = df.unionByName(
        previous_marks.withColumn("_is_mark", lit(True)), allowMissingColumns=True
    )
    with_day = with_marks.withColumn(
        "_day", period_index(to_micros("received_at"), DAY)
    )
    prior_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    daily_marks = with_day.groupBy("_day").agg(
        F.max(F.max(_valid_event_time())).over(prior_days).alias("_until_today")
    )
    timelines = Timelines.of(
        with_day.withColumn("_arrival", to_micros("received_at")),
        ["_day"],
        ["_arrival", "record_id"],
    )
    intraday = timelines.running_with_ties(
        {"_today": running_max(_valid_event_time(), Extent.BEFORE_ROW)}
    ).rows

    event_time = col("event_time")
    high_water_mark = greatest("_until_today", "_today")
    reason = (
        when(event_time.isNull(), "no_time")
        .when(event_time > col("received_at"), "future")
        .when(to_micros(event_time) < to_micros(high_water_mark) - MAX_DELAY, "late")
    )
    return (
        intraday.filter("_is_mark IS NULL")
        .join(broadcast(daily_marks), "_day")
        .select(
            *df.columns, high_water_mark.alias("high_water"), reason.alias("reason")
        )
    )


def _valid_event_time() -> Column:
    return when(col("event_time") <= col("received_at"), col("event_time"))


def _compute_high_water_marks(df: DataFrame) -> DataFrame:
    """Aggregate `df` to two rows that yield the same high-water mark for all later arrivals.

    The next batch may have rows that tie with this batch's latest `received_at`, so it is aggregated separately.
    """
    max_received_at = df.agg(F.max("received_at")).scalar()
    return (
        df.withColumn("_is_last", col("received_at") == max_received_at)
        .groupBy("_is_last")
        .agg(
            F.max("received_at").alias("received_at"),
            F.max(_valid_event_time()).alias("event_time"),
        )
        .drop("_is_last")
    )
