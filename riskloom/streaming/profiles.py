"""Streaming user profiles and feature baselines. No watermark is applied, so late rows are always included."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    collect_list,
    count,
    count_if,
    struct,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskloom.functions import moments
from riskloom.functions.stats import stable_std
from riskloom.functions.vectors import feature_name, unpivot_features
from riskloom.schema import PAYMENT_FEATURES
from riskloom.sources.tables import drop_null_rows
from riskloom.streaming.carried import SnapshotTable, KeyedTable
from riskloom.streaming.feeds import Feed
from riskloom.streaming.sinks import StreamingTable

_PROFILE_SCHEMA = (
    "user_id bigint, n_txns bigint, mean_amount double, std_amount double, max_amount double, "
    "first_seen timestamp_ntz, last_seen timestamp_ntz, last_amount double, usual_hour int"
)


def profile_table(path: str) -> KeyedTable:
    """Return the table maintained by `user_profiles`, for other jobs to read."""
    return KeyedTable(path, StructType.fromDDL(_PROFILE_SCHEMA), "user_id")


def user_profiles(feed: Feed, progress_dir: str, table_dir: str) -> StreamingTable:
    """Maintain one profile per user for scoring joins: spend statistics, first and last payment, most common hour.

    The state store holds a fixed number of running aggregates per user, and each batch upserts the users it
    changed. Rows are totals rather than increments, so the writes are idempotent.
    """
    hourly_counts = array(*[count_if(col("hour") == hour) for hour in range(24)])
    profiles_df = (
        drop_null_rows(feed.rows, ["user_id", "event_time"])
        .withColumn("hour", F.hour("event_time"))
        .groupBy("user_id")
        .agg(
            count("*").alias("n_txns"),
            avg("amount").alias("mean_amount"),
            stable_std("amount").alias("std_amount"),
            F.max("amount").alias("max_amount"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.max(struct("event_time", "record_id", "amount"))["amount"].alias(
                "last_amount"
            ),
            (array_position(hourly_counts, array_max(hourly_counts)) - 1)
            .cast("int")
            .alias("usual_hour"),
        )
    )
    table = profile_table(table_dir)
    query = (
        feed.writer(profiles_df, f"{progress_dir}/checkpoint")
        .outputMode("update")
        .foreachBatch(table.upsert)
        .start()
    )
    return StreamingTable(query, lambda: table.read(feed.spark))


@dataclass(frozen=True)
class HourlyBaselines:
    """Persisted summary statistics per feature and hour of day, updated incrementally with each batch."""

    path: str
    features: Sequence[str] = PAYMENT_FEATURES

    def follow(self, feed: Feed, progress_dir: str) -> StreamingQuery:
        """Start a streaming query that merges each batch of the feed into the baselines."""
        return (
            feed.writer(feed.rows, f"{progress_dir}/checkpoint")
            .foreachBatch(self.merge)
            .start()
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch with the snapshot that precedes it, so that retries are idempotent."""
        valid_df = drop_null_rows(batch_df, ["event_time"])
        batch_moments_df = (
            unpivot_features(
                valid_df, self.features, F.hour("event_time").alias("hour_of_day")
            )
            .groupBy("feature_no", "hour_of_day")
            .agg(moments.compute_moments("value").alias("summary"))
            .select(feature_name(self.features), "hour_of_day", "summary")
        )
        combined_df = batch_moments_df.union(
            self._stored.before(batch_df.sparkSession, batch_id)
        )
        merged_moments = moments.merge_moments(collect_list("summary")).alias("summary")
        self._stored.save(
            combined_df.groupBy("feature", "hour_of_day").agg(merged_moments), batch_id
        )

    def read(self, spark: SparkSession) -> DataFrame:
        summary = col("summary")
        return self._stored.latest(spark).select(
            "feature",
            "hour_of_day",
            summary["n"].alias("n_values"),
            summary["mean"].alias("mean_value"),
            moments.sample_std(summary).alias("std_value"),
            summary["low"].alias("min_value"),
            summary["high"].alias("max_value"),
        )

    @property
    def _stored(self) -> SnapshotTable:
        return SnapshotTable(
            self.path,
            f"feature string, hour_of_day int, summary {moments.MOMENTS_TYPE}",
        )
