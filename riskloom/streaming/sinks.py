"""Idempotent streaming sinks: retries and restarts do not duplicate output."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskloom.session import repeating
from riskloom.sources.files import Folder
from riskloom.sources.tables import create_local_df, read_or_empty
from riskloom.streaming.feeds import Feed

_BATCH_ID_COLUMN = "batch_id"
_DROPPED_ROWS_CHECK_SECONDS = 20


@dataclass(frozen=True)
class StreamingTable:
    """A started query, and a function that reads what it has written so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    @classmethod
    def of_files(
        cls, spark: SparkSession, query: StreamingQuery, path: str, schema: StructType
    ) -> "StreamingTable":
        """Wrap a query that appends Parquet files under `path`."""
        return cls(
            query, lambda: read_or_empty(spark, path, schema).select(*schema.names)
        )

    def result(self) -> DataFrame:
        """Await query termination and read the table. Log a warning for each batch whose watermark drops rows."""
        with repeating(
            partial(_warn_of_dropped_rows, self.query, reported=set()),
            _DROPPED_ROWS_CHECK_SECONDS,
        ):
            await_all_queries(self.query)
        return self.read()


def _warn_of_dropped_rows(query: StreamingQuery, reported: set[int]) -> None:
    for progress in query.recentProgress:
        if progress.batchId not in reported and any(
            op.numRowsDroppedByWatermark for op in progress.stateOperators
        ):
            reported.add(progress.batchId)
            logging.getLogger(__name__).warning(
                "Batch %s dropped rows behind the watermark %s. The source lags; replay them to count them.",
                progress.batchId,
                progress.eventTime.get("watermark"),
            )


def await_all_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop the others too."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def append_to_table(
    feed: Feed, df: DataFrame, progress_dir: str, table_dir: str
) -> StreamingTable:
    """Append using Spark's file sink, whose metadata log provides exactly-once output."""
    query = feed.writer(df, f"{progress_dir}/checkpoint").start(table_dir, "parquet")
    return StreamingTable.of_files(feed.spark, query, table_dir, df.schema)


def batch_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir}/{_BATCH_ID_COLUMN}={batch_id}"


def write_batch(
    rows: DataFrame,
    table_dir: str,
    batch_id: int,
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Write a batch to its own partition. A retry skips a committed partition and overwrites an incomplete one."""
    path = batch_path(table_dir, batch_id)
    if Folder(rows.sparkSession, path).is_committed():
        # Stateful operators upstream save their state only when the batch is evaluated.
        rows.write.save(format="noop", mode="append")
    else:
        rows.write.save(path, file_format, "overwrite", **options)


def batch_paths(spark: SparkSession, table_dir: str, batch_ids: range) -> list[str]:
    """Return the committed partition paths for `batch_ids`, so incremental reads never list the table directory."""
    folder = Folder(spark, table_dir)
    return [
        batch_path(table_dir, batch_id)
        for batch_id in batch_ids
        if folder.is_committed(f"{_BATCH_ID_COLUMN}={batch_id}")
    ]


def materialize_batch(rows: DataFrame, table_dir: str, batch_id: int) -> DataFrame:
    """Write a batch and read it back. Unlike caching, this avoids shipping the scoring model to every task."""
    write_batch(rows, table_dir, batch_id)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        batch_path(table_dir, batch_id)
    )


def read_batches(
    spark: SparkSession, table_dir: str, schema: str, batch_ids: range | None = None
) -> DataFrame:
    """Read the given batches of a Parquet table (all by default)."""
    if batch_ids is None:
        return read_or_empty(spark, table_dir, schema).drop(_BATCH_ID_COLUMN)
    paths = batch_paths(spark, table_dir, batch_ids)
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_df(spark, [], schema)
    )


def get_or_init_stream_setting(
    spark: SparkSession, progress_dir: str, name: str, value: int
) -> int:
    """Return the value persisted on the stream's first run. Use for settings that its stored state depends on."""
    folder = Folder(spark, progress_dir)
    file_name = f"{name}.json"
    if not folder.exists(file_name):
        folder.write_json(file_name, {name: value})
    return folder.read_json(file_name)[name]
