"""Point-in-time features that compare a payment with prior user and merchant history, without lookahead.

Input rows must have a non-null `user_id` and `hour` (the payment's hour of day).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    zeroifnull,
    zip_with,
)

from riskloom.functions import moments
from riskloom.functions.clock import SECOND
from riskloom.functions.stats import safe_divide, zscore
from riskloom.operators.behaviour import MERCHANT_PRIOR_ROWS
from riskloom.plans.skew import salted_join
from riskloom.plans.timelines import Extent, Timelines, running_count, running_sum
from riskloom.schema import LABEL, PAYMENT_FEATURES

PROFILE_SCHEMA = f"user_id bigint, n_txns bigint, amounts {moments.MOMENTS_TYPE}, hour_counts array<bigint>"
PROFILE_FEATURES = (*PAYMENT_FEATURES, "profile_zscore", "hour_share", "merchant_risk")


def with_profile_features(
    df: DataFrame, order_by: Sequence[str], profiles: DataFrame
) -> DataFrame:
    """Add `n_prior`, `profile_zscore` and `hour_share` from the user's stored profile and preceding rows in `df`.

    The last `order_by` column must be unique.
    """
    timelines = (
        Timelines.of(df, ["user_id"], order_by)
        .prior_moments("prior", "amount")
        .running({"n_before": running_count(Extent.BEFORE_ROW)})
        .running(
            {"n_before_in_hour": running_count(Extent.BEFORE_ROW)}, within=["hour"]
        )
    )
    prior = col("prior")
    n_prior = col("n_before") + zeroifnull("n_txns")
    n_prior_in_hour = col("n_before_in_hour") + zeroifnull(
        col("hour_counts")[col("hour")]
    )
    return (
        salted_join(timelines.rows, profiles, ["user_id"], order_by[-1], keyed_like=df)
        .withColumn("prior", moments.merge(col("amounts"), prior))
        .select(
            *df.columns,
            n_prior.alias("n_prior"),
            zscore("amount", prior["mean"], moments.sample_std(prior)).alias(
                "profile_zscore"
            ),
            zeroifnull(safe_divide(n_prior_in_hour, n_prior)).alias("hour_share"),
        )
    )


def updated_profiles(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Merge the payments in `df` into their users' profiles and return only those profiles."""
    increments = df.groupBy("user_id").agg(
        count("*").alias("n_added"),
        moments.compute_moments("amount").alias("added_amounts"),
        array(*[count_if(col("hour") == hour) for hour in range(24)]).alias(
            "added_hours"
        ),
    )
    hour_counts = zip_with(
        "hour_counts", "added_hours", lambda existing, added: existing + added
    )
    return increments.join(profiles, "user_id", "left").select(
        "user_id",
        (zeroifnull("n_txns") + col("n_added")).alias("n_txns"),
        moments.merge(col("amounts"), col("added_amounts")).alias("amounts"),
        coalesce(hour_counts, "added_hours").alias("hour_counts"),
    )


def with_past_merchant_risk(labelled: DataFrame) -> DataFrame:
    """Add `merchant_risk`, a smoothed fraud rate using only labels with an earlier `time_s`; null if none exist."""
    event_micros = floor(col("time_s") * SECOND + 0.5).alias("moment")
    labels = labelled.select(
        "row_id", "merchant_id", LABEL, event_micros, lit(0).alias("everyone")
    )

    def compute_prior_counts(df: DataFrame, key: str) -> DataFrame:
        frame_end = Extent.BEFORE_ROW
        measures = {
            f"{key}_rows": running_count(frame_end),
            f"{key}_frauds": running_sum(LABEL, frame_end),
        }
        timelines = Timelines.of(df, [key], ["moment", "row_id"])
        return timelines.running_with_ties(measures).rows.select("row_id", *measures)

    base_rate = safe_divide("everyone_frauds", "everyone_rows")
    n_frauds = zeroifnull("merchant_id_frauds")
    n_rows = zeroifnull("merchant_id_rows")
    risk = (n_frauds + MERCHANT_PRIOR_ROWS * base_rate) / (n_rows + MERCHANT_PRIOR_ROWS)
    return (
        labelled.join(compute_prior_counts(labels, "everyone"), "row_id")
        .join(
            compute_prior_counts(
                labels.filter("merchant_id IS NOT NULL"), "merchant_id"
            ),
            "row_id",
            "left",
        )
        .select(*labelled.columns, risk.alias("merchant_risk"))
    )
