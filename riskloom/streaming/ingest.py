"""Parse raw topic messages into typed records and quarantine invalid messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from riskloom.session import run_in_parallel
from riskloom.sources.tables import create_local_df, read_or_empty
from riskloom.sources.topic import RAW_MESSAGE_SCHEMA, parse_messages
from riskloom.streaming.feeds import Feed
from riskloom.streaming.sinks import write_batch
from riskloom.workspace import cached


def ingest_topic(messages: Feed, progress_dir: str, output_dir: str) -> StreamingQuery:
    """Append valid messages to `records`, and invalid ones, with their payload and status, to `quarantine`."""

    def route(batch: DataFrame, batch_id: int) -> None:
        is_valid = col("status") == "ok"
        with cached(batch):
            run_in_parallel(
                batch.sparkSession,
                [
                    lambda: write_batch(
                        batch.filter(is_valid).drop("payload"),
                        f"{output_dir}/records",
                        batch_id,
                    ),
                    lambda: write_batch(
                        batch.filter(~is_valid), f"{output_dir}/quarantine", batch_id
                    ),
                ],
            )

    return (
        messages.writer(parse_messages(messages.rows), f"{progress_dir}/checkpoint")
        .foreachBatch(route)
        .start()
    )


def read_ingested(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the union of both `ingest_topic` tables; only quarantined messages have a payload."""
    schema = parse_messages(create_local_df(spark, [], RAW_MESSAGE_SCHEMA)).schema
    records, quarantine = (
        read_or_empty(spark, f"{output_dir}/{name}", schema)
        for name in ("records", "quarantine")
    )
    return records.select(*schema.names).union(quarantine.select(*schema.names))
