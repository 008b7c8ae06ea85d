"""Behavioural baselines for users, peer groups and merchants, and features that compare payments with them."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    count,
    dayofweek,
    hour,
    hypot,
    inline,
    least,
    lit,
    lower,
    pmod,
    sin,
    struct,
    upper,
    zeroifnull,
)

from riskloom.functions import moments
from riskloom.functions.clock import DAY, HOUR, to_micros
from riskloom.functions.stats import (
    indicator,
    null_as_false,
    safe_divide,
    stable_mean,
    stable_std,
    zscore,
)
from riskloom.functions.text import trim_to_null
from riskloom.plans.skew import salted_join
from riskloom.plans.timelines import Extent, Timelines, running_count
from riskloom.schema import LABEL
from riskloom.workspace import materialize

SUNDAY, SATURDAY = 1, 7
UNKNOWN_PEER_GROUP = "unknown"
MERCHANT_PRIOR_ROWS = 20

# 1970-01-05, from which weekly phases are measured.
_FIRST_MONDAY_OFFSET = 4 * DAY


def running_baseline(transactions: DataFrame) -> DataFrame:
    """Compare each record's amount with running statistics of the user's prior amounts, without look-ahead."""
    prior = col("prior")
    return (
        _user_timelines(transactions)
        .prior_moments("prior", "amount")
        .rows.select(
            "record_id",
            zeroifnull(prior["n"]).alias("n_prior"),
            prior["mean"].alias("prior_mean"),
            moments.sample_std(prior).alias("prior_std"),
            prior["high"].alias("prior_max"),
            zscore("amount", prior["mean"], moments.sample_std(prior)).alias(
                "amount_zscore"
            ),
        )
    )


def temporal_features(transactions: DataFrame) -> DataFrame:
    """Return calendar and cyclical time features per record, including the rarity of its hour for that user."""
    calendar_df = transactions.select(
        "record_id",
        "user_id",
        hour("event_time").alias("hour_of_day"),
        dayofweek("event_time").alias("day_of_week"),
    )
    hourly_counts = (
        calendar_df.groupBy("user_id", "hour_of_day")
        .agg(count("*").alias("hour_count"))
        .withColumn(
            "hour_share",
            col("hour_count") / F.sum("hour_count").over(Window.partitionBy("user_id")),
        )
    )
    return salted_join(
        calendar_df, hourly_counts, ["user_id", "hour_of_day"], "record_id"
    ).select(
        "record_id",
        "hour_of_day",
        "day_of_week",
        indicator(col("day_of_week").isin(SUNDAY, SATURDAY)).alias("is_weekend"),
        *_encode_cyclical("hour", col("hour_of_day"), 24),
        *_encode_cyclical("weekday", col("day_of_week") - 1, 7),
        "hour_count",
        "hour_share",
        (1 - col("hour_share")).alias("hour_rarity"),
    )


def spending_periodicity(
    transactions: DataFrame, periods_in_hours: Sequence[int] = (12, 24, 168)
) -> DataFrame:
    """Return the Fourier coefficient of each user's payment times per period, with phase 0 on Monday 00:00.

    An `amplitude` of 1 means that the user always pays at the same phase; near 0 means no single dominant phase.
    """
    micros_since_monday = to_micros("event_time") - _FIRST_MONDAY_OFFSET

    def compute_coefficient(hours: int) -> Column:
        angle = math.tau * pmod(micros_since_monday, lit(hours * HOUR)) / (hours * HOUR)
        return struct(
            lit(hours).alias("period_hours"),
            count("*").alias("n_txns"),
            avg(cos(angle)).alias("cos_mean"),
            avg(sin(angle)).alias("sin_mean"),
        )

    return (
        transactions.groupBy("user_id")
        .agg(array(*map(compute_coefficient, periods_in_hours)).alias("coefficients"))
        .select("user_id", inline("coefficients"))
        .withColumn("amplitude", least(hypot("cos_mean", "sin_mean"), lit(1.0)))
    )


def geo_anomalies(
    transactions: DataFrame,
    cardholders: DataFrame,
    min_history: int = 10,
    rarity_threshold: float = 0.05,
) -> DataFrame:
    """Flag payments made in a foreign country that is rare among the user's prior payments.

    Rows without a country are dropped. Users with an unknown home country can still be flagged.
    """
    with_country = transactions.withColumn(
        "country", upper(trim_to_null("country"))
    ).filter("country IS NOT NULL")
    prior_counts = (
        _user_timelines(with_country)
        .running({"n_prior": running_count(Extent.BEFORE_ROW)})
        .running({"n_prior_here": running_count(Extent.BEFORE_ROW)}, within=["country"])
    )
    home_countries = cardholders.select(
        "user_id", upper(trim_to_null("home_country")).alias("home_country")
    )
    country_share = safe_divide("n_prior_here", "n_prior")
    is_abroad = col("country") != col("home_country")
    is_anomaly = null_as_false(
        (col("n_prior") >= min_history) & (country_share < rarity_threshold)
    ) & ~null_as_false(~is_abroad)
    return salted_join(
        prior_counts.rows,
        home_countries,
        ["user_id"],
        "record_id",
        keyed_like=with_country,
    ).select(
        "record_id",
        "country",
        "n_prior",
        "n_prior_here",
        country_share.alias("country_share"),
        is_abroad.alias("is_abroad"),
        is_anomaly.alias("is_anomaly"),
    )


def overall_fraud_rate(labelled: DataFrame) -> float | None:
    return labelled.agg(avg(LABEL)).first()[0]


def merchant_risk_table(
    labelled: DataFrame,
    base_rate: float | None,
    prior_weight: float = MERCHANT_PRIOR_ROWS,
) -> DataFrame:
    """Return each merchant's fraud rate, smoothed towards `base_rate` with `prior_weight` pseudo-observations."""
    smoothed_rate = (
        col("merchant_frauds") + prior_weight * _rate_literal(base_rate)
    ) / (col("merchant_rows") + prior_weight)
    return (
        labelled.filter("merchant_id IS NOT NULL")
        .groupBy("merchant_id")
        .agg(count("*").alias("merchant_rows"), F.sum(LABEL).alias("merchant_frauds"))
        .withColumn("merchant_risk", smoothed_rate)
    )


def with_merchant_risk(
    transactions: DataFrame, risk_table: DataFrame, base_rate: float | None
) -> DataFrame:
    """Join transactions to the output of `merchant_risk_table`; null and unseen merchants default to `base_rate`."""
    return salted_join(
        transactions, risk_table, ["merchant_id"], "record_id"
    ).withColumns(
        {
            "merchant_rows": zeroifnull("merchant_rows"),
            "merchant_frauds": zeroifnull("merchant_frauds"),
            "merchant_risk": coalesce("merchant_risk", _rate_literal(base_rate)),
        }
    )


def peer_groups(cardholders: DataFrame) -> DataFrame:
    """Return each account's `peer_group`: its trimmed, lowercased segment, or null if it has none."""
    return cardholders.select(
        "user_id", lower(trim_to_null("segment")).alias("peer_group")
    )


def peer_comparison(transactions: DataFrame, cardholders: DataFrame) -> DataFrame:
    """Return z-scores of each user's mean amount and payment count among the users of the same segment."""
    segments = peer_groups(cardholders)
    user_stats = transactions.groupBy("user_id").agg(
        count("*").alias("n_txns"), stable_mean("amount").alias("mean_amount")
    )
    users = materialize(
        user_stats.join(segments, "user_id", "left").fillna(
            {"peer_group": UNKNOWN_PEER_GROUP}
        ),
        "users",
    )
    peer_stats = users.groupBy("peer_group").agg(
        count("*").alias("n_peers"),
        avg("mean_amount").alias("usual_amount"),
        stable_std("mean_amount").alias("amount_spread"),
        avg("n_txns").alias("usual_count"),
        stable_std("n_txns").alias("count_spread"),
    )
    return salted_join(users, peer_stats, ["peer_group"], "user_id").select(
        "user_id",
        "peer_group",
        "n_txns",
        "mean_amount",
        "n_peers",
        zscore("mean_amount", "usual_amount", "amount_spread").alias("amount_zscore"),
        zscore("n_txns", "usual_count", "count_spread").alias("count_zscore"),
    )


def _user_timelines(transactions: DataFrame) -> Timelines:
    return Timelines.of(transactions, ["user_id"], ["event_time", "record_id"])


def _encode_cyclical(name: str, position: Column, period: int) -> list[Column]:
    """Encode a cyclical value as sine and cosine columns, so that the end of the period is adjacent to its start."""
    angles = [math.tau * step / period for step in range(period)]
    # Adding 0.0 turns a rounded -0.0 into 0.0.
    return [
        lit([round(trig_fn(angle), 9) + 0.0 for angle in angles])[position].alias(
            f"{name}_{trig_fn.__name__}"
        )
        for trig_fn in (math.sin, math.cos)
    ]


def _rate_literal(rate: float | None) -> Column:
    return lit(rate).cast("double")
