"""DuckDB reference SQL for the `features` queries."""

from riskloom.queries.common_sql import (
    AMOUNT_BIN,
    COMPONENTS,
    TIMESTAMPED_TRANSACTIONS,
    sliding_windows,
    with_live_scores,
)

_WITH_TIME_SINCE_PREVIOUS = """(
    SELECT *, lag(time_s) OVER (PARTITION BY user_id ORDER BY time_s, row_id) AS prev_trans_time,
        coalesce(time_s - prev_trans_time, 999999) AS time_since_last_trans,
        (time_s % 86400) / 3600 AS hour_of_day, (floor(time_s / 86400) % 7)::INT AS day_of_week
    FROM card_history WHERE user_id IS NOT NULL AND time_s IS NOT NULL)"""


def last_payments(window_size: int) -> str:
    return f"(PARTITION BY user_id ORDER BY time_s, row_id ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"


TRAINING_FEATURES = f"""
SELECT row_id, user_id, time_s, amount, fraud_class, hour_of_day, day_of_week, prev_trans_time, time_since_last_trans,
    avg(amount) OVER recent AS rolling_mean_amount, list_stddev_samp(list(amount) OVER recent) AS rolling_std_amount,
    count(*) OVER recent AS rolling_count_trans,
    CASE WHEN rolling_std_amount > 0 THEN (amount - rolling_mean_amount) / rolling_std_amount ELSE 0 END
        AS amount_zscore,
    (hour_of_day < 6 OR hour_of_day > 23)::INT AS unusual_hour,
    (sum((time_since_last_trans < 3600)::INT) OVER recent)::BIGINT AS trans_in_last_hour,
    coalesce(amount > 500, false)::INT AS high_amount_flag, coalesce(amount < 1, false)::INT AS very_low_amount_flag,
    abs(v1 + v2) / 2 AS merchant_risk_score, abs(v3 + v4) / 2 AS location_risk_score,
    sqrt({" + ".join(f"{name} ** 2" for name in COMPONENTS)}) AS pca_magnitude,
    amount * trans_in_last_hour AS amount_velocity_interaction, unusual_hour * high_amount_flag AS risk_time_interaction
FROM {_WITH_TIME_SINCE_PREVIOUS}
WINDOW recent AS {last_payments(5)}
"""

_SHORT_GAP_COUNTS = ", ".join(
    f"""count(*) FILTER (time_since_last_trans <= {hours} * 3600) OVER (PARTITION BY user_id ORDER BY time_s)
        AS trans_in_last_{hours}h"""
    for hours in (1, 6, 24)
)
_ROLLING_STATISTICS = ", ".join(
    f"""avg(amount) OVER {last_payments(k)} AS mean_amount_last_{k},
    list_stddev_samp(list(amount) OVER {last_payments(k)}) AS std_amount_last_{k},
    max(amount) OVER {last_payments(k)} AS max_amount_last_{k},
    CASE WHEN std_amount_last_{k} > 0 THEN (amount - mean_amount_last_{k}) / std_amount_last_{k} ELSE 0 END
        AS amount_zscore_{k}""" for k in (5, 10, 30)
)

FEATURE_SET = f"""
SELECT row_id, user_id, prev_trans_time, time_since_last_trans, {_SHORT_GAP_COUNTS}, {_ROLLING_STATISTICS}, hour_of_day,
    (day_of_week IN (5, 6))::INT AS is_weekend, (hour_of_day < 6 OR hour_of_day > 22)::INT AS is_night,
    {AMOUNT_BIN} AS amount_bin
FROM {_WITH_TIME_SINCE_PREVIOUS}
"""

ROLLING_PERCENTILES = f"""
SELECT row_id, count(*) OVER recent AS n_prior,
    quantile_cont(amount, 0.25) OVER recent AS p25, quantile_cont(amount, 0.5) OVER recent AS p50,
    quantile_cont(amount, 0.75) OVER recent AS p75, quantile_cont(amount, 0.95) OVER recent AS p95,
    len(list_filter(list(amount) OVER recent, lambda other: other < amount)) / nullif(n_prior, 0) AS share_below
FROM card_history WHERE user_id IS NOT NULL AND time_s IS NOT NULL AND amount IS NOT NULL
WINDOW recent AS {last_payments(30)}
"""

_SPAN_MINUTES = {"1m": 1, "5m": 5, "1h": 60, "6h": 360, "24h": 1440}
_SPAN_TOTALS = ", ".join(
    f"count(*) OVER last_{span} AS count_{span}, coalesce(sum(amount) OVER last_{span}, 0) AS amount_{span}"
    for span in _SPAN_MINUTES
)
_SPAN_FRAMES = ", ".join(
    f"last_{span} AS (PARTITION BY user_id ORDER BY event_time RANGE INTERVAL {minutes} MINUTE PRECEDING)"
    for span, minutes in _SPAN_MINUTES.items()
)

TRAILING_VELOCITY = f"SELECT record_id, user_id, {_SPAN_TOTALS} FROM {TIMESTAMPED_TRANSACTIONS} WINDOW {_SPAN_FRAMES}"

SLIDING_WINDOW_JOIN = f"""
SELECT record_id, windows.* EXCLUDE (user_id)
FROM {TIMESTAMPED_TRANSACTIONS} JOIN {sliding_windows(TIMESTAMPED_TRANSACTIONS)} windows USING (user_id)
WHERE event_time BETWEEN window_start AND window_end
"""

ACTIVITY_PER_PERIOD = " UNION ALL ".join(
    f"""SELECT user_id, '{grain}' AS grain, date_trunc('{grain}', event_time)::TIMESTAMP AS period_start,
        count(*) AS n_txns, coalesce(sum(amount), 0) AS total_amount, max(amount) AS max_amount,
        count(DISTINCT merchant_id) AS n_merchants
    FROM {TIMESTAMPED_TRANSACTIONS} GROUP BY ALL"""
    for grain in ("hour", "day")
)

BACKFILL_SCORES = f"""
SELECT record_id, trans_count_1h, amount_zscore, high_velocity_flag, model_version, fraud_probability,
    (fraud_probability > 0.7)::INT AS is_fraud
FROM {with_live_scores(TIMESTAMPED_TRANSACTIONS)}
"""
