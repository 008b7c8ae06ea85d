"""Queries for user and merchant behavioural features and known fraud patterns."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import behaviour, patterns
from riskloom.schema import LABEL, PAYMENT_FEATURES
from riskloom.sources.tables import publish_table, read_table
from riskloom.workspace import new_temp_path

_USER_AND_TIME = ("user_id", "event_time")


def user_running_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each transaction amount with running statistics of the user's prior transactions."""
    return behaviour.running_baseline(
        read_table(spark, data_dir, "card_txns", [*_USER_AND_TIME, "amount"])
    )


def temporal_behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar and cyclical time features, and the rarity of each transaction's hour for its user."""
    return behaviour.temporal_features(
        read_table(spark, data_dir, "card_txns", _USER_AND_TIME)
    )


def user_spending_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the 12-hour, daily and weekly periodicity of each user's payments."""
    return behaviour.spending_periodicity(
        read_table(spark, data_dir, "card_txns", _USER_AND_TIME)
    )


def geo_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments made in a foreign country that is rare for the user."""
    transactions_df = read_table(spark, data_dir, "card_txns", _USER_AND_TIME)
    return behaviour.geo_anomalies(
        transactions_df, read_table(spark, data_dir, "cardholders")
    )


def merchant_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with its merchant's smoothed fraud rate, computed from the labelled history."""
    history_df = read_table(spark, data_dir, "card_history", [LABEL])
    base_rate = behaviour.overall_fraud_rate(history_df)
    risk_df = publish_table(
        behaviour.merchant_risk_table(history_df, base_rate),
        new_temp_path(spark, "risk"),
        "merchant_risk",
    )
    transactions_df = read_table(spark, data_dir, "card_txns")
    return behaviour.with_merchant_risk(transactions_df, risk_df, base_rate).select(
        "record_id", *risk_df.columns
    )


def peer_group_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores of each user's mean amount and transaction count within their customer segment."""
    transactions_df = read_table(spark, data_dir, "card_txns", ["user_id", "amount"])
    return behaviour.peer_comparison(
        transactions_df, read_table(spark, data_dir, "cardholders")
    )


def high_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions above the approximate 99th percentile of all amounts."""
    return patterns.filter_high_amounts(
        read_table(spark, data_dir, "card_txns").select(
            "record_id", "user_id", "amount"
        )
    )


def burst_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of five or more payments by one user with gaps of at most two seconds."""
    return patterns.bursts(read_table(spark, data_dir, "card_txns"))


def fraud_pattern_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each transaction with its matching fraud pattern and score the shift of its PCA components toward fraud."""
    tagged_df = patterns.tag_patterns(read_table(spark, data_dir, "card_txns"))
    return tagged_df.select("record_id", "pattern", "pca_shift_score")


def rule_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the rule-based risk score on the labelled history, returning daily confusion counts and cost."""
    return patterns.backtest_rule(
        read_table(
            spark, data_dir, "card_history", ["user_id", "time_s", *PAYMENT_FEATURES]
        )
    )
