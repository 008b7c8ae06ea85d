"""Buffer rows until their event-time pane closes, and track every rejected row.

A watermark could do the buffering, but it silently drops rows from a lagging source and does not expose pending
rows. Here pending rows are stored in Parquet directories, one per batch that has any, with no state on executors.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.stats import null_as_false
from riskloom.operators.velocity import PANE_DURATION, pane_number
from riskloom.session import run_in_parallel
from riskloom.sources.tables import create_local_df
from riskloom.streaming.carried import BatchMetadataLog
from riskloom.streaming.feeds import EVENT_INSTANT, MAX_DELAY, Feed, is_timely
from riskloom.streaming.sinks import write_batch
from riskloom.workspace import cached

_MIN_PANE_SENTINEL = -(2**32)


@dataclass(frozen=True)
class InputSpec:
    """Validation rule and column selection for the rows of a feed.

    `fault` is null for a valid row, and otherwise the rejection reason. The `columns` of valid rows are buffered.
    Rejected rows go to the dead-letter table `set_aside_dir`, if set, with their `set_aside_columns` and a `reason`:
    the `fault` value, `untimely`, or `lagging` for an on-time row that was read after its pane had closed.
    """

    columns: Sequence[str]
    fault: Column
    set_aside_dir: str | None = None
    set_aside_columns: Sequence[str] = ()


@dataclass(frozen=True)
class PaneBatch:
    """A batch's newly buffered rows, and all rows of any five-minute panes that it closes."""

    waiting: DataFrame
    released: DataFrame
    first_open_pane: int
    closes_panes: bool


PaneBatchHandler = Callable[[PaneBatch, int], None]


def for_each_pane_batch(
    feed: Feed, input_spec: InputSpec, progress_dir: str, handler: PaneBatchHandler
) -> StreamingQuery:
    """Call `handler(pane_batch, batch_id)` for each batch. After a failure, the call is retried with the same rows.

    A pane closes once a row arrives with an event time `MAX_DELAY` past its end. All panes close when the feed ends.
    """
    commit_log = _get_commit_log(progress_dir)
    slot_prefix = f"{progress_dir}/held/slot"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        prev_state = commit_log.before(spark, batch_id)
        prev_first_open = prev_state.get("first_open_pane", _MIN_PANE_SENTINEL)
        slots = prev_state.get("held", [])
        late_reason = when(~null_as_false(is_timely()), "untimely").when(
            pane_number() < prev_first_open, "lagging"
        )
        with cached(
            batch_df.withColumn("reason", coalesce(input_spec.fault, late_reason))
        ) as tagged_df:
            is_data_row = isnull(EVENT_INSTANT)
            pane = when(isnull("reason"), pane_number())
            min_pane, max_pane, has_end_marker, has_rejected_rows = tagged_df.agg(
                F.min(pane),
                F.max(pane),
                bool_or(~is_data_row),
                bool_or(is_data_row & isnotnull("reason")),
            ).first()
            latest_pane = max(
                [
                    prev_first_open - 1,
                    *(last for _, _, last in slots),
                    -math.inf if max_pane is None else max_pane,
                ]
            )
            first_open = (
                latest_pane + 1
                if has_end_marker
                else max(prev_first_open, latest_pane - MAX_DELAY // PANE_DURATION)
            )

            valid_df = tagged_df.filter("reason IS NULL").select(*input_spec.columns)
            due_paths = [
                f"{slot_prefix}-{slot}"
                for slot, first, _ in slots
                if max(first, prev_first_open) < first_open
            ]
            buffered_df = (
                spark.read.schema(valid_df.schema).parquet(*due_paths)
                if due_paths
                else create_local_df(spark, [], valid_df.schema)
            )
            released_df = valid_df.union(buffered_df).filter(
                pane_number().between(prev_first_open, first_open - 1)
            )
            pending_df = valid_df.filter(pane_number() >= first_open)

            actions = [
                lambda: handler(
                    PaneBatch(
                        pending_df,
                        released_df,
                        first_open,
                        first_open > prev_first_open,
                    ),
                    batch_id,
                )
            ]
            retained_slots = [entry for entry in slots if entry[-1] >= first_open]
            if max_pane is not None and max_pane >= first_open:
                # A retry needs the slots that this batch frees, so they cannot be reused until the next batch.
                free_slot = next(
                    slot
                    for slot in count()
                    if all(slot != used_slot for used_slot, _, _ in slots)
                )
                retained_slots.append((free_slot, min_pane, max_pane))
                actions.append(
                    lambda: pending_df.write.parquet(
                        f"{slot_prefix}-{free_slot}", "overwrite"
                    )
                )
            if has_rejected_rows and input_spec.set_aside_dir:
                rejected_df = tagged_df.filter(
                    is_data_row & isnotnull("reason")
                ).select(*input_spec.set_aside_columns, "reason")
                actions.append(
                    lambda: write_batch(rejected_df, input_spec.set_aside_dir, batch_id)
                )
            run_in_parallel(spark, actions)
        commit_log.save(
            spark, batch_id, {"first_open_pane": first_open, "held": retained_slots}
        )

    stream_df = feed.rows.withColumn(EVENT_INSTANT, lit(None).cast("timestamp"))
    if feed.closing is not None:
        stream_df = stream_df.unionByName(feed.closing, allowMissingColumns=True)
    return (
        feed.writer(stream_df, f"{progress_dir}/checkpoint")
        .foreachBatch(process_batch)
        .start()
    )


def get_last_committed_batch_id(spark: SparkSession, progress_dir: str) -> int:
    """Return the ID of the latest fully processed batch, or -1 if there is none."""
    return _get_commit_log(progress_dir).last_batch(spark)


def _get_commit_log(progress_dir: str) -> BatchMetadataLog:
    return BatchMetadataLog(f"{progress_dir}/ledger")
