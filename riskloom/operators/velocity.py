"""Per-user transaction velocity features. Input rows must have a non-null `user_id` and `event_time`.

The hourly features are built from five-minute panes. Panes are pre-aggregated before any shuffle, and a user
has at most 288 per day regardless of volume. Training, backfills and the live detector all share this
definition.
"""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    dayofweek,
    hour,
    inline,
    inline_outer,
    lit,
    sequence,
    struct,
    transform,
)

from riskloom.functions import moments
from riskloom.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    from_micros,
    period_index,
    period_start,
    to_micros,
)
from riskloom.functions.stats import indicator, stable_std, total, zscore
from riskloom.plans.skew import find_split_points, salted_join
from riskloom.plans.trailing import trailing_totals
from riskloom.schema import PAYMENT_FEATURES

PANE_DURATION = 5 * MINUTE
PANES_PER_WINDOW = HOUR // PANE_DURATION
PANE_SCHEMA = (
    f"user_id bigint, pane bigint, n_rows bigint, amounts {moments.MOMENTS_TYPE}"
)

# The velocity flag is set when the hourly payment count exceeds this threshold.
HIGH_VELOCITY = 10

LIVE_FEATURES = (
    *PAYMENT_FEATURES,
    "hour_of_day",
    "day_of_week",
    "amount_zscore",
    "high_velocity_flag",
)
WINDOW_STAT_COLUMNS = (
    "trans_count_1h",
    "sum_amount_1h",
    "avg_amount_1h",
    "std_amount_1h",
)
TRAILING_SPANS = MappingProxyType(
    {"1m": MINUTE, "5m": 5 * MINUTE, "1h": HOUR, "6h": 6 * HOUR, "24h": DAY}
)


def trailing_velocity(
    transactions: DataFrame, spans: Mapping[str, int] = TRAILING_SPANS
) -> DataFrame:
    """Return, per record, the user's payment count and spend over each trailing window (inclusive bounds)."""
    events = transactions.select(
        "record_id", "user_id", "amount", to_micros("event_time").alias("event_us")
    )
    totals = trailing_totals(
        events, ["user_id"], spans, find_split_points(events, ["user_id"])
    )
    return totals.select("record_id", *totals.drop("record_id").columns)


def pane_number() -> Column:
    return period_index(to_micros("event_time"), PANE_DURATION)


def summarise_panes(transactions: DataFrame) -> DataFrame:
    """Return one `PANE_SCHEMA` row per user and non-empty five-minute pane."""
    return transactions.groupBy("user_id", pane_number().alias("pane")).agg(
        count("*").alias("n_rows"), moments.compute_moments("amount").alias("amounts")
    )


def with_live_features(
    transactions: DataFrame,
    row_key: str,
    panes: DataFrame | None = None,
    velocity_threshold: int = HIGH_VELOCITY,
) -> DataFrame:
    """Add the detector's features: hour of day, day of week, `WINDOW_STAT_COLUMNS`, a z-score and a velocity flag.

    A row's window is the hour ending at `window_end`, the first pane boundary after its event time, and includes
    the row itself. `panes` must cover all of these windows; by default it is computed from `transactions`.
    """
    panes = summarise_panes(transactions) if panes is None else panes
    hour_window = (
        Window.partitionBy("user_id")
        .orderBy("pane")
        .rangeBetween(1 - PANES_PER_WINDOW, 0)
    )
    window_stats = panes.select(
        "user_id",
        "pane",
        F.sum("n_rows").over(hour_window).alias("trans_count_1h"),
        moments.merge_moments(collect_list("amounts").over(hour_window)).alias(
            "amounts"
        ),
    ).select("user_id", "pane", *_window_stats_from_panes())
    features = {
        "hour_of_day": hour("event_time"),
        "day_of_week": dayofweek("event_time"),
        "window_end": from_micros((col("pane") + 1) * PANE_DURATION),
        "amount_zscore": zscore("amount", "avg_amount_1h", "std_amount_1h"),
        "high_velocity_flag": indicator(col("trans_count_1h") > velocity_threshold),
    }
    joined = salted_join(
        transactions.withColumn("pane", pane_number()),
        window_stats,
        ["user_id", "pane"],
        row_key,
    )
    return joined.withColumns(features).drop("pane")


def window_aggregates() -> list[Column]:
    """Return aggregates that compute `WINDOW_STAT_COLUMNS` for a group of payments."""
    aggregates = (count("*"), F.sum("amount"), avg("amount"), stable_std("amount"))
    return [
        aggregate.alias(name)
        for aggregate, name in zip(aggregates, WINDOW_STAT_COLUMNS, strict=True)
    ]


def join_sliding_windows(transactions: DataFrame) -> DataFrame:
    """Join each record to all of its user's sliding one-hour windows that contain it (inclusive bounds).

    This yields twelve rows per record, or thirteen if it falls exactly on the end of a non-empty window.
    Each pane's windows are merged from neighbouring panes, so rows are exploded only after the last shuffle.
    """
    frame = (
        Window.partitionBy("user_id")
        .orderBy("pane")
        .rangeBetween(-PANES_PER_WINDOW, PANES_PER_WINDOW - 1)
    )
    nearby = (
        collect_list(struct("pane", "n_rows", "amounts")).over(frame).alias("nearby")
    )

    def build_window(first_pane: Column) -> Column:
        window_panes = F.filter(
            "nearby",
            lambda pane: (pane["pane"] - first_pane).between(0, PANES_PER_WINDOW - 1),
        )
        n_rows = F.aggregate(
            window_panes["n_rows"], lit(0).cast("long"), lambda acc, x: acc + x
        )
        amounts = moments.merge_moments(window_panes["amounts"])
        return struct(
            first_pane.alias("first_pane"),
            n_rows.alias("trans_count_1h"),
            amounts.alias("amounts"),
        )

    window_array = transform(
        sequence(col("pane") - PANES_PER_WINDOW, "pane"), build_window
    ).alias("windows")
    windows = (
        summarise_panes(transactions)
        .select("user_id", "pane", nearby)
        .select("user_id", "pane", window_array)
    )
    is_on_boundary = (to_micros("event_time") % PANE_DURATION == 0).alias("on_mark")
    events = transactions.select(
        "record_id", "user_id", pane_number().alias("pane"), is_on_boundary
    )
    is_in_window = col("on_mark") | (col("first_pane") > col("pane") - PANES_PER_WINDOW)
    start = col("first_pane") * PANE_DURATION
    bounds = from_micros(start).alias("window_start"), from_micros(start + HOUR).alias(
        "window_end"
    )
    return (
        salted_join(events, windows, ["user_id", "pane"], "record_id")
        .select("record_id", "pane", "on_mark", inline_outer("windows"))
        .filter(is_in_window & (col("trans_count_1h") > 0))
        .select("record_id", *bounds, *_window_stats_from_panes())
    )


def activity_per_period(transactions: DataFrame) -> DataFrame:
    """Return each user's payment count, spend and distinct merchant count at hourly and daily `grain`."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            period_start("event_time", duration).alias("period_start"),
        )
        for grain, duration in (("hour", HOUR), ("day", DAY))
    ]
    return (
        transactions.select("user_id", "amount", "merchant_id", inline(array(*periods)))
        .groupBy("user_id", "grain", "period_start")
        .agg(
            count("*").alias("n_txns"),
            total("amount").alias("total_amount"),
            F.max("amount").alias("max_amount"),
            count_distinct("merchant_id").alias("n_merchants"),
        )
    )


def _window_stats_from_panes() -> list[Column]:
    """Derive `WINDOW_STAT_COLUMNS` from a window's `trans_count_1h` and its `amounts` moments."""
    amounts = col("amounts")
    stats = (
        col("trans_count_1h"),
        amounts["sum"],
        amounts["mean"],
        moments.sample_std(amounts),
    )
    return [
        stat.alias(name) for stat, name in zip(stats, WINDOW_STAT_COLUMNS, strict=True)
    ]
