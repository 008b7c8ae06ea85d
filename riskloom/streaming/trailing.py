"""Low-latency velocity features: each payment's trailing count and spend as of its arrival time."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    lag,
    length,
    lit,
    sequence,
)
from pyspark.sql.types import StructType

from riskloom.functions.clock import HOUR, MINUTE, period_index, to_micros
from riskloom.functions.stats import indicator
from riskloom.plans.skew import find_split_points
from riskloom.plans.timelines import Extent, Timelines, running_sum
from riskloom.plans.trailing import get_digit_exponents, trailing_totals
from riskloom.session import run_in_parallel
from riskloom.sources.tables import drop_null_rows
from riskloom.streaming.carried import SnapshotTable
from riskloom.streaming.feeds import MAX_DELAY, Feed, is_timely
from riskloom.streaming.sinks import StreamingTable, write_batch
from riskloom.workspace import cached

LIVE_WINDOW_DURATIONS = MappingProxyType({"1m": MINUTE, "5m": 5 * MINUTE, "1h": HOUR})

_SAME_RUN_LEVEL = -1
_LOOKBACKS_PER_TIME_BUCKET = 3


def trailing_velocity(
    feed: Feed,
    progress_dir: str,
    table_dir: str,
    durations: Mapping[str, int] = LIVE_WINDOW_DURATIONS,
) -> StreamingTable:
    """Write `count_<window>` and `amount_<window>` for every on-time row, in the batch in which it arrives."""
    events_df = (
        drop_null_rows(feed.rows, ["user_id"])
        .filter(is_timely())
        .select(
            "record_id",
            "user_id",
            "amount",
            to_micros("event_time").alias("event_us"),
            to_micros("received_at").alias("received_us"),
        )
    )
    history_table = SnapshotTable(f"{progress_dir}/recent", events_df.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with cached(batch_df):
            max_received_us = batch_df.agg(F.max("received_us")).first()[0]
            if max_received_us is None:
                return
            history_df = history_table.before(spark, batch_id)
            retained_df = history_df.union(batch_df).filter(
                col("event_us") >= max_received_us - _max_lookback(durations)
            )
            run_in_parallel(
                spark,
                [
                    lambda: write_batch(
                        compute_velocity_on_arrival(batch_df, history_df, durations),
                        table_dir,
                        batch_id,
                    ),
                    lambda: history_table.save(retained_df, batch_id),
                ],
            )

    columns = [
        "record_id bigint",
        *(f"count_{label} bigint, amount_{label} double" for label in durations),
    ]
    query = (
        feed.writer(events_df, f"{progress_dir}/checkpoint")
        .foreachBatch(process_batch)
        .start()
    )
    return StreamingTable.of_files(
        feed.spark, query, table_dir, StructType.fromDDL(", ".join(columns))
    )


def compute_velocity_on_arrival(
    new_df: DataFrame, history_df: DataFrame, durations: Mapping[str, int]
) -> DataFrame:
    """Return the trailing totals for each row of `new_df`, excluding rows that arrived after it.

    A user's rows are split, in arrival order, into runs of increasing event time. Within a run, ordinary trailing
    totals are correct. The runs before run r are covered by one block per set bit of r, as in a Fenwick tree, and
    arrival order is irrelevant within those blocks. Each row is thus replicated a logarithmic number of times, with
    no self-join. Run numbering restarts in each arrival-time bucket, which keeps the replication factor small.
    """
    group_keys = ["user_id", "stretch"]
    combined_df = new_df.withColumn("is_new", lit(True)).union(
        history_df.withColumn("is_new", lit(False))
    )
    timelines = (
        Timelines.of(
            _assign_time_buckets(combined_df, _max_lookback(durations)),
            group_keys,
            ["asks", "received_us", "record_id"],
            depth=1,
        )
        .look_back(_with_run_breaks, reads=["event_us"])
        .running(
            {
                "run": running_sum("breaks_run"),
                "last_run": running_sum("breaks_run", Extent.WHOLE_KEY),
            }
        )
    )
    block_keys = [*group_keys, "level", "block"]
    blocks_df = _explode_into_run_blocks(timelines.rows)
    # A block is a subset of a group, so it can be oversized only if a group is.
    split_points = find_split_points(blocks_df, block_keys) if timelines.cuts else None
    totals_df = trailing_totals(
        blocks_df,
        block_keys,
        durations,
        split_points,
        col("counted"),
        col("asks"),
        get_digit_exponents(combined_df),
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in totals_df.drop(*block_keys, "record_id").columns
    ]
    return totals_df.groupBy(*group_keys, "record_id").agg(*sum_exprs).drop(*group_keys)


def _max_lookback(durations: Mapping[str, int]) -> int:
    """Return how long before an on-time row's arrival a payment can occur and still contribute to its totals."""
    return MAX_DELAY + max(durations.values())


def _assign_time_buckets(rows: DataFrame, lookback_us: int) -> DataFrame:
    """Assign each row to its arrival-time bucket, and also to the next if it can contribute to totals there.

    `asks` flags the rows that need totals: new rows in their own arrival bucket.
    """
    bucket_width = _LOOKBACKS_PER_TIME_BUCKET * lookback_us
    arrival_bucket = period_index("received_us", bucket_width)
    last_bucket = period_index(col("event_us") + lookback_us, bucket_width)
    exploded_df = rows.withColumn(
        "stretch", explode(sequence(arrival_bucket, last_bucket))
    )
    return exploded_df.withColumn(
        "asks", col("is_new") & (col("stretch") == arrival_bucket)
    )


def _with_run_breaks(rows: DataFrame, arrival_window: WindowSpec) -> DataFrame:
    """Flag rows where event time stops increasing. Rows with `asks` false sort first and belong to the first run."""
    is_run_break = lag("asks").over(arrival_window) & (
        col("event_us") <= lag("event_us").over(arrival_window)
    )
    return rows.withColumn("breaks_run", indicator(is_run_break))


def _explode_into_run_blocks(rows: DataFrame) -> DataFrame:
    """Replicate each row to its own run and to one block of runs per level.

    Rows in the first half of a block contribute to the totals of rows in its second half.
    """
    levels = sequence(lit(_SAME_RUN_LEVEL), length(F.bin("last_run")) - 1)
    is_same_run = col("level") == _SAME_RUN_LEVEL
    half_index = _shifted("run", col("level"))
    is_first_half = half_index % 2 == 0
    has_second_half = half_index < _shifted("last_run", col("level"))
    block_columns = {
        "block": _shifted("run", col("level") + 1),
        "counted": is_same_run | (is_first_half & has_second_half),
        "asks": col("asks") & (is_same_run | ~is_first_half),
    }
    return (
        rows.withColumn("level", explode(levels))
        .withColumns(block_columns)
        .filter("counted OR asks")
    )


def _shifted(column_name: str, num_bits: Column) -> Column:
    return call_function("shiftright", col(column_name), num_bits)
