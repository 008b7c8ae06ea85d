"""Streaming model features, with exactly one row per payment.

A payment's features are final once its five-minute pane closes. The pane's rows then go through the same batch code
as training and backfills, together with a small amount of state from earlier panes.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    inline,
    isnotnull,
    isnull,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from riskloom.functions.clock import seconds_since
from riskloom.operators.features import RECENT_PAYMENTS, training_features
from riskloom.operators.velocity import (
    PANE_SCHEMA,
    PANES_PER_WINDOW,
    summarise_panes,
    with_live_features,
)
from riskloom.session import run_in_parallel
from riskloom.sources.tables import create_local_df
from riskloom.streaming.carried import SnapshotTable, KeyedTable
from riskloom.streaming.feeds import Feed
from riskloom.streaming.settling import (
    InputSpec,
    PaneBatch,
    PaneBatchHandler,
    for_each_pane_batch,
)
from riskloom.streaming.sinks import StreamingTable, write_batch
from riskloom.workspace import cached

_RECENT_SCHEMA = "user_id bigint, recent array<struct<time_s: double, row_id: bigint, amount: double>>"

BatchHandler = Callable[[DataFrame, int], None]


def make_hourly_features_handler(
    row_key: str, progress_dir: str, handler: BatchHandler
) -> PaneBatchHandler:
    """Build a callback that applies `with_live_features` to released rows and calls `handler(df, batch_id)`.

    Batches that close no pane are skipped. `row_key` is a unique column. The state holds only the aggregates of the
    last hour's closed panes.
    """
    recent_panes = SnapshotTable(f"{progress_dir}/panes", PANE_SCHEMA)

    def add_features(pane_batch: PaneBatch, batch_id: int) -> None:
        if not pane_batch.closes_panes:
            return
        with cached(pane_batch.released) as df:
            panes = summarise_panes(df).unionByName(
                recent_panes.before(df.sparkSession, batch_id)
            )
            retained_panes = panes.filter(
                col("pane") > pane_batch.first_open_pane - PANES_PER_WINDOW
            )
            steps = [
                lambda: handler(with_live_features(df, row_key, panes), batch_id),
                lambda: recent_panes.save(retained_panes, batch_id),
            ]
            run_in_parallel(df.sparkSession, steps)

    return add_features


def live_features(
    feed: Feed, progress_dir: str, table_dir: str, row_key: str = "record_id"
) -> StreamingTable:
    """Append on-time rows with their features to a table. Rejected rows go to `set_aside` in `progress_dir`."""
    columns = feed.rows.columns
    reject_reason = when(isnull("user_id"), "incomplete")
    handler = make_hourly_features_handler(
        row_key, progress_dir, lambda df, batch_id: write_batch(df, table_dir, batch_id)
    )
    input_spec = InputSpec(columns, reject_reason, f"{progress_dir}/set_aside", columns)
    query = for_each_pane_batch(feed, input_spec, progress_dir, handler)
    schema = with_live_features(
        create_local_df(feed.spark, [], feed.rows.schema), row_key
    ).schema
    return StreamingTable.of_files(feed.spark, query, table_dir, schema)


def make_training_features_handler(
    row_key: str, history_start: datetime, progress_dir: str, handler: BatchHandler
) -> PaneBatchHandler:
    """Build a callback that adds `training_features` to released rows and calls `handler(df, batch_id)`.

    The features match those computed over the whole stream. `time_s` is measured from `history_start`. Each user's
    last few payments are kept in state and never expire.
    """
    last_payments = KeyedTable(
        f"{progress_dir}/last_payments", StructType.fromDDL(_RECENT_SCHEMA), "user_id"
    )
    recency_rank = row_number().over(
        Window.partitionBy("user_id").orderBy(desc("time_s"), desc("row_id"))
    )

    def add_features(pane_batch: PaneBatch, batch_id: int) -> None:
        if not pane_batch.closes_panes:
            return
        order_columns = {
            "row_id": col(row_key),
            "time_s": seconds_since(history_start, "event_time"),
        }
        new_payments = pane_batch.released.withColumns(order_columns)
        history = last_payments.rows_for(new_payments, batch_id).select(
            "user_id", inline("recent")
        )
        with cached(
            new_payments.unionByName(history, allowMissingColumns=True)
        ) as combined:
            features = training_features(combined).filter(isnotnull(row_key))
            # Keep one extra row to compute the time gap before the oldest recent payment.
            latest = (
                combined.withColumn("age", recency_rank)
                .filter(col("age") <= RECENT_PAYMENTS + 1)
                .groupBy("user_id")
            )
            recent = latest.agg(
                collect_list(struct("time_s", "row_id", "amount")).alias("recent")
            )
            steps = [
                lambda: handler(features, batch_id),
                lambda: last_payments.upsert(recent, batch_id),
            ]
            run_in_parallel(new_payments.sparkSession, steps)

    return add_features
