"""Event-time windows over on-time rows. Each is emitted once, when the watermark closes it, and its state is evicted."""

from collections.abc import Sequence

from pyspark.sql.functions import col, count, window

from riskloom.functions.clock import HOUR, from_instant
from riskloom.functions.stats import approximate_quantiles
from riskloom.operators.velocity import (
    PANE_DURATION,
    WINDOW_STAT_COLUMNS,
    window_aggregates,
)
from riskloom.streaming.feeds import EVENT_INSTANT, Feed
from riskloom.streaming.sinks import StreamingTable, append_to_table


def sliding_velocity(feed: Feed, progress_dir: str, table_dir: str) -> StreamingTable:
    """Write each user's count and spend in hourly windows that slide by five minutes."""
    windows_df = (
        feed.timely_rows(filled=["user_id"])
        .groupBy(
            "user_id",
            window(
                EVENT_INSTANT, f"{HOUR} microseconds", f"{PANE_DURATION} microseconds"
            ),
        )
        .agg(*window_aggregates())
        .select(
            "user_id",
            from_instant("window.start").alias("window_start"),
            from_instant("window.end").alias("window_end"),
            *WINDOW_STAT_COLUMNS,
        )
    )
    return append_to_table(feed, windows_df, progress_dir, table_dir)


def amount_percentiles(
    feed: Feed,
    progress_dir: str,
    table_dir: str,
    percentiles: Sequence[int] = (50, 95, 99),
    rank_error: float = 0.001,
) -> StreamingTable:
    """Write approximate amount percentiles per one-hour tumbling window. The state is one sketch per open window."""
    quantiles = approximate_quantiles(
        "amount", [percentile / 100 for percentile in percentiles], rank_error
    )
    hourly_df = (
        feed.timely_rows(filled=["amount"])
        .groupBy(window(EVENT_INSTANT, f"{HOUR} microseconds"))
        .agg(count("*").alias("n_txns"), quantiles.alias("quantiles"))
        .select(
            from_instant("window.start").alias("hour_start"),
            "n_txns",
            *[
                col("quantiles")[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )
    return append_to_table(feed, hourly_df, progress_dir, table_dir)
