"""Test that approximate quantiles are observed values within their stated rank error."""

import pytest

from riskloom.queries import behaviour, exploration, monitoring, streams
from riskloom.queries.common_sql import IS_ON_TIME
from tests.support import (
    assert_within_rank_error,
    to_indexed_pandas,
    records,
    run_sql,
    read_arrow_table,
)


def test_fraud_quartiles(spark, any_dir):
    amounts = (
        run_sql(any_dir, "SELECT amount FROM card_history WHERE fraud_class = 1")[0]
        .drop_null()
        .to_pylist()
    )
    (result,) = records(exploration.fraud_amount_quartiles(spark, any_dir))
    assert result["n_frauds"] == len(amounts)
    for name, quantile in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
        assert_within_rank_error(result[name], amounts, quantile, 0.0001)


def test_high_amount_outliers_match_amounts_above_cutoff(spark, large_dir):
    amounts = to_indexed_pandas(read_arrow_table(large_dir, "card_txns"), "record_id")[
        "amount"
    ].dropna()
    result = to_indexed_pandas(
        behaviour.high_amount_outliers(spark, large_dir), "record_id"
    )
    (cutoff,) = set(result["cutoff"])
    assert_within_rank_error(cutoff, amounts, 0.99, 0.0001)
    assert result["amount"].equals(amounts[amounts > cutoff])


def test_scoring_latency_percentiles(spark, any_dir):
    sql = """SELECT model_name, event_time::DATE AS day, list((epoch_us(scored_at) - epoch_us(event_time)) / 1000) AS ms
        FROM (SELECT DISTINCT * FROM model_scores) WHERE event_time IS NOT NULL GROUP BY ALL"""
    daily_latencies = records(run_sql(any_dir, sql), "model_name", "day")
    results = records(
        monitoring.scoring_latency_percentiles(spark, any_dir),
        "model_name",
        "event_date",
    )
    for result, expected in zip(results, daily_latencies, strict=True):
        assert (result["event_date"], result["n_rows"]) == (
            expected["day"],
            len(expected["ms"]),
        )
        assert result["mean_ms"] == pytest.approx(
            sum(expected["ms"]) / len(expected["ms"])
        )
        for percentile in (50, 95, 99):
            assert_within_rank_error(
                result[f"p{percentile}_ms"], expected["ms"], percentile / 100, 0.001
            )


def test_streaming_hourly_percentiles(spark, any_dir):
    sql = f"""SELECT date_trunc('hour', event_time) AS start, list(amount) AS amounts FROM card_txns
        WHERE amount IS NOT NULL AND {IS_ON_TIME} GROUP BY ALL"""
    results = records(streams.stream_amount_percentiles(spark, any_dir), "hour_start")
    for result, expected in zip(
        results, records(run_sql(any_dir, sql), "start"), strict=True
    ):
        assert (result["hour_start"], result["n_txns"]) == (
            expected["start"],
            len(expected["amounts"]),
        )
        for percentile in (50, 95, 99):
            assert_within_rank_error(
                result[f"p{percentile}"], expected["amounts"], percentile / 100, 0.001
            )
