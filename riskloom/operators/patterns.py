"""Detectors for known card fraud patterns: high amounts, rapid bursts and unusual hours."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    explode,
    floor,
    lag,
    lit,
    pmod,
    when,
)

from riskloom.functions import risk
from riskloom.functions.clock import (
    DAY,
    HOUR,
    SECOND,
    elapsed_days,
    elapsed_hour_of_day,
    from_micros,
    period_index,
    to_micros,
)
from riskloom.functions.stats import approximate_quantiles, null_as_false, total
from riskloom.operators.evaluation import confusion_counts
from riskloom.operators.features import recent_behaviour
from riskloom.plans.skew import limit_partitions, salted_join
from riskloom.policy import (
    ALERT_THRESHOLD,
    DEFAULT_COSTS,
    HIGH_AMOUNT,
    MisclassificationCosts,
)
from riskloom.schema import LABEL, PAYMENT_KEY, SCORE
from riskloom.sources.tables import drop_null_rows

# A burst is at least five payments by one user, each within two seconds of the previous one.
BURST_PAYMENTS = 5
BURST_GAP = 2 * SECOND

# The dollar range typical of fraud at unusual hours.
UNUSUAL_TIME_AMOUNTS = (100, 500)

_SLOTS_PER_BUCKET = 4096


def filter_high_amounts(
    transactions: DataFrame, quantile: float = 0.99, rank_error: float = 0.0001
) -> DataFrame:
    """Keep the rows whose amount exceeds `cutoff`, an approximate quantile of all amounts."""
    # Collect once so the filter and the reported cutoff agree; the result depends on sketch merge order.
    cutoff = (
        limit_partitions(transactions)
        .agg(approximate_quantiles("amount", [quantile], rank_error)[0])
        .first()[0]
    )
    return transactions.withColumn("cutoff", lit(cutoff).cast("double")).filter(
        "amount > cutoff"
    )


def bursts(
    transactions: DataFrame, min_payments: int = BURST_PAYMENTS, gap: int = BURST_GAP
) -> DataFrame:
    """Return one row per user session of at least `min_payments` payments, at most `gap` microseconds apart.

    Duplicate payments are counted once.
    """
    sessions = (
        _find_partial_sessions(transactions, min_payments, gap)
        .groupBy("user_id", "chain_start")
        .agg(*session_totals())
    )
    return filter_burst_sessions(sessions, min_payments)


def tag_patterns(
    transactions: DataFrame, min_payments: int = BURST_PAYMENTS, gap: int = BURST_GAP
) -> DataFrame:
    """Add the first matching fraud `pattern`, and `pca_shift_score`, the PCA components' shift towards fraud."""
    session_size = F.sum("n_payments").over(
        Window.partitionBy("user_id", "chain_start")
    )
    burst_slots = (
        _find_partial_sessions(transactions, min_payments, gap)
        .withColumn("in_burst", session_size >= min_payments)
        .filter("in_burst")
        .select("user_id", explode("slots").alias("slot"), "in_burst")
    )
    df = transactions.withColumns(
        {
            "slot": period_index(to_micros("event_time"), gap),
            "pca_shift_score": risk.component_shift(),
        }
    )
    amount = col("amount")
    is_unusual_hour = risk.is_outside_hours(
        pmod(to_micros("event_time"), lit(DAY)) / HOUR, risk.UNUSUAL_HOUR
    )
    pattern = (
        when(amount > HIGH_AMOUNT, "high_amount")
        .when(col("in_burst"), "velocity")
        .when(amount.between(*UNUSUAL_TIME_AMOUNTS) & is_unusual_hour, "unusual_time")
        .otherwise("none")
    )
    tagged = salted_join(df, burst_slots, ["user_id", "slot"], "record_id").withColumn(
        "pattern", pattern
    )
    return tagged.select(*transactions.columns, "pattern", "pca_shift_score")


def backtest_rule(
    history: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    costs: MisclassificationCosts = DEFAULT_COSTS,
) -> DataFrame:
    """Return the daily confusion counts and cost of `risk.rule_based_score` on labelled history.

    Unlabelled rows contribute to user history features but are excluded from evaluation.
    """
    score = risk.rule_based_score(
        col("amount_zscore"), floor(elapsed_hour_of_day("time_s"))
    )
    return (
        drop_null_rows(recent_behaviour(history).withColumn(SCORE, score), [LABEL])
        .groupBy(elapsed_days("time_s").alias("day_index"))
        .agg(*confusion_counts(threshold), avg(SCORE).alias("avg_score"))
        .withColumn("total_cost", costs.total(col("fn"), col("fp")))
    )


def link_partial_sessions(partial_sessions: DataFrame, gap: int) -> DataFrame:
    """Assign the same `chain_start` to all parts of a session.

    A partial session is the part of a session within one time bucket. Only those at a bucket boundary
    (`at_border`), at most two per user and bucket, share a per-user window partition.
    """
    keyed = partial_sessions.withColumn(
        "whole_chain", when(~col("at_border"), col("first_us"))
    )
    return _with_session_start(keyed, ["user_id", "whole_chain"], gap).drop(
        "whole_chain"
    )


def session_totals() -> list[Column]:
    """Return aggregates that merge the time range, payment count and amount of partial sessions."""
    return [
        F.min("first_us").alias("first_us"),
        F.max("last_us").alias("last_us"),
        F.sum("n_payments").alias("n_payments"),
        total("total_amount").alias("total_amount"),
    ]


def filter_burst_sessions(sessions: DataFrame, min_payments: int) -> DataFrame:
    """Return the `session_totals` rows with enough payments to qualify as bursts."""
    return sessions.filter(col("n_payments") >= min_payments).select(
        "user_id",
        from_micros("first_us").alias("burst_start"),
        from_micros("last_us").alias("burst_end"),
        "n_payments",
        "total_amount",
    )


def _find_partial_sessions(
    transactions: DataFrame, min_payments: int, gap: int
) -> DataFrame:
    """Find candidate bursts as partial sessions linked by `chain_start`, without sorting a user's full history.

    Time is split into slots of width `gap`, so a slot's payments belong to one session and can be pre-aggregated
    into one row. Slots are sessionized within buckets of a few thousand, then linked across buckets.
    """
    payments = (
        drop_null_rows(transactions, ["user_id", "event_time"])
        .select(*PAYMENT_KEY)
        .distinct()
    )
    micros = to_micros("event_time")
    slots = (
        payments.select(
            "user_id",
            period_index(micros, gap).alias("slot"),
            micros.alias("first_us"),
            micros.alias("last_us"),
            lit(1).alias("n_payments"),
            col("amount").alias("total_amount"),
        )
        .groupBy("user_id", "slot")
        .agg(*session_totals())
        .withColumn("stretch", period_index("slot", _SLOTS_PER_BUCKET))
    )
    is_boundary_slot = pmod("slot", lit(_SLOTS_PER_BUCKET)).isin(
        0, _SLOTS_PER_BUCKET - 1
    )
    partial_sessions = (
        _with_session_start(slots, ["user_id", "stretch"], gap)
        .groupBy("user_id", "stretch", "chain_start")
        .agg(
            *session_totals(),
            bool_or(is_boundary_slot).alias("at_border"),
            collect_list("slot").alias("slots")
        )
        .filter(col("at_border") | (col("n_payments") >= min_payments))
    )
    return link_partial_sessions(partial_sessions, gap)


def _with_session_start(
    partial_sessions: DataFrame, keys: Sequence[str], gap: int
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first_us")
    continues_session = null_as_false(
        col("first_us") - lag("last_us").over(window) <= gap
    )
    with_starts = partial_sessions.withColumn(
        "chain_start", when(~continues_session, col("first_us"))
    )
    return with_starts.withColumn("chain_start", F.max("chain_start").over(window))
