"""Streaming sources: Kafka or a watched directory. To replay a stored table, see `replay`."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, shiftleft, unix_millis
from pyspark.sql.streaming import DataStreamWriter

from riskloom.functions.clock import HOUR, SECOND, from_micros, to_instant, to_micros
from riskloom.sources.files import Folder
from riskloom.sources.tables import drop_null_rows
from riskloom.sources.topic import JSON_TIMESTAMP_OPTIONS

MAX_DELAY = HOUR
DEFAULT_TRIGGER = "5 seconds"
MESSAGES_PER_BATCH = 5_000_000
EVENT_INSTANT = "event_instant"
CLOSED = "closed"

_END_OF_STREAM_TIMESTAMP = "TIMESTAMP '9999-12-31 00:00:00Z'"
_KAFKA_OFFSET_BITS = 47

# Keep streaming state on disk rather than on the heap, and checkpoint only each batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def is_timely() -> Column:
    """Return whether a row was received between zero and `MAX_DELAY` after its event time."""
    return (to_micros("received_at") - to_micros("event_time")).between(0, MAX_DELAY)


@dataclass(frozen=True)
class Feed:
    """A streaming DataFrame in arrival order, and the trigger for queries over it.

    Without a `trigger` interval, a query processes the available data and stops. A bounded feed also has a
    `closing` stream, whose end-of-stream marker advances the watermark past all rows.
    """

    rows: DataFrame
    trigger: str | None = DEFAULT_TRIGGER
    closing: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def with_rows(self, rows: DataFrame) -> "Feed":
        return replace(self, rows=rows)

    def timely_rows(self, filled: Sequence[str] = ()) -> DataFrame:
        """Return the on-time rows with no nulls in the `filled` columns, with a watermark on `EVENT_INSTANT`.

        Measuring delay by arrival time makes the result independent of batch boundaries, and the watermark never
        drops these rows. The watermark delay has an extra second because Spark drops rows exactly at the watermark.
        """
        on_time = drop_null_rows(self.rows, filled).filter(is_timely())
        df = on_time.withColumn(EVENT_INSTANT, to_instant("event_time"))
        if self.closing is not None:
            df = df.unionByName(self.closing, allowMissingColumns=True)
        return df.withWatermark(EVENT_INSTANT, f"{MAX_DELAY + SECOND} microseconds")

    def writer(self, df: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        """Create a stream writer with this feed's trigger. State is kept in RocksDB unless the session overrides it."""
        for key, value in _STATE_STORE_SETTINGS.items():
            self.spark.conf.set(key, self.spark.conf.get(key, value))
        writer = df.writeStream.option("checkpointLocation", checkpoint_dir)
        return (
            writer.trigger(processingTime=self.trigger)
            if self.trigger
            else writer.trigger(availableNow=True)
        )


def kafka_feed(
    spark: SparkSession,
    servers: str,
    topic: str = "transactions",
    trigger: str | None = DEFAULT_TRIGGER,
    options: Mapping[str, str] | None = None,
    messages_per_batch: int = MESSAGES_PER_BATCH,
) -> Feed:
    """Subscribe to a topic. Requires Spark's Kafka connector; `options` are passed through to it."""
    settings = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "maxOffsetsPerTrigger": messages_per_batch,
    }
    settings |= options or {}
    return Feed(
        kafka_records_to_messages(spark.readStream.load(format="kafka", **settings)),
        trigger,
    )


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to topic messages, deriving the id from the partition and offset.

    Timestamps are rounded up to the end of their millisecond; otherwise a message sent immediately would appear to
    arrive before its event time.
    """
    message_id = shiftleft(col("partition").cast("long"), _KAFKA_OFFSET_BITS) + col(
        "offset"
    )
    return records.select(
        message_id.alias("message_id"),
        from_micros(unix_millis("timestamp") * 1000 + 999).alias("received_at"),
        col("value").cast("string").alias("payload"),
    )


def folder_feed(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    trigger: str | None = DEFAULT_TRIGGER,
    status_dir: str | None = None,
    files_per_batch: int | None = None,
) -> Feed:
    """Watch a directory for new Parquet or JSON files. With a `status_dir`, `mark_end_of_stream` can end the feed."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    df = spark.readStream.load(
        path, file_format, schema, **JSON_TIMESTAMP_OPTIONS, **rate_limit
    )
    return Feed(
        df, trigger, read_end_marker_stream(spark, status_dir) if status_dir else None
    )


def mark_end_of_stream(spark: SparkSession, status_dir: str) -> None:
    """Write an end-of-stream marker so a feed's queries flush their last hour. The feed must have caught up."""
    Folder(spark, status_dir).write_text(f"{uuid.uuid4().hex}.txt", CLOSED)


def read_end_marker_stream(spark: SparkSession, status_dir: str) -> DataFrame:
    """Stream one status file per batch, emitting a row with a far-future timestamp for each `CLOSED` marker."""
    status = spark.readStream.option("maxFilesPerTrigger", 1).text(
        Folder(spark, status_dir).create().path
    )
    return status.filter(col("value") == CLOSED).select(
        expr(_END_OF_STREAM_TIMESTAMP).alias(EVENT_INSTANT)
    )
