"""Reference DuckDB SQL for the final results of the `streams` queries."""

from riskloom.queries.behaviour_sql import burst_sessions_sql
from riskloom.queries.common_sql import (
    INPUT_LIST,
    INPUTS,
    IS_ON_TIME,
    SCORES,
    TIMESTAMPED_TRANSACTIONS,
    ON_TIME_TRANSACTIONS,
    log_odds,
    latest_model,
    sliding_windows,
    with_live_features,
    with_live_scores,
)
from riskloom.queries.ingestion_sql import PARSED_MESSAGES

VALID_MESSAGES_CTE = f"""kept AS (
    FROM ({PARSED_MESSAGES}) JOIN topic_messages USING (message_id) WHERE status = 'ok' AND {IS_ON_TIME})"""

DETECTOR_ALERTS = f"""
WITH {VALID_MESSAGES_CTE}
SELECT message_id, transaction_id, user_id, amount, fraud_probability, event_time
FROM {with_live_scores("kept")} WHERE fraud_probability > 0.7
"""

EARLY_WARNINGS = f"""
SELECT message_id, transaction_id, user_id, amount, 1 / (1 + exp(-{log_odds(INPUTS)})) AS fraud_probability, event_time
FROM ({PARSED_MESSAGES}), {latest_model("plain")} WHERE status = 'ok' AND fraud_probability > 0.7
"""

MINUTE_STATISTICS = f"""
WITH {VALID_MESSAGES_CTE}
SELECT date_trunc('minute', event_time) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
    count(*) AS total_transactions, count(*) FILTER (fraud_probability > 0.7) AS fraud_count,
    avg(fraud_probability) AS avg_risk_score, sum(amount) AS total_amount,
    coalesce(sum(amount) FILTER (fraud_probability > 0.7), 0) AS fraud_amount
FROM (SELECT event_time, amount, fraud_probability FROM {with_live_scores("kept")}) GROUP BY window_start
"""

FORMATTED_ALERTS = f"""
SELECT record_id, model_name,
    concat_ws(chr(10), 'FRAUD ALERT', 'Transaction ID: ' || id, 'User ID: ' || coalesce(user_id::VARCHAR, 'None'),
        'Amount: $' || coalesce(amount::VARCHAR::DECIMAL(38, 2)::VARCHAR, 'None'),
        'Fraud Probability: ' || risk || '%',
        'Time: ' || coalesce(strftime(event_time, '%Y-%m-%d %H:%M:%S.%f'), 'None')) AS message,
    strftime(scored_at, '%Y-%m-%d %H:%M:%S.%f') || ': ' || id || ' - Risk: ' || risk || '%' AS log_line
FROM (SELECT *, coalesce(transaction_id, 'None') AS id,
          round(fraud_probability::VARCHAR::DECIMAL(30, 20) * 100, 2)::VARCHAR AS risk
      FROM {SCORES} WHERE fraud_probability > 0.7)
"""

SLIDING_WINDOWS = f"FROM {sliding_windows(ON_TIME_TRANSACTIONS)}"

LIVE_FEATURES = f"""
SELECT record_id, hour_of_day, day_of_week, window_end, trans_count_1h, sum_amount_1h, avg_amount_1h, std_amount_1h,
    amount_zscore, high_velocity_flag
FROM {with_live_features(ON_TIME_TRANSACTIONS)}
"""

_WINDOW_AGGREGATES = ", ".join(
    f"""count(*) FILTER (other.event_time >= this.event_time - INTERVAL {minutes} MINUTE) AS count_{suffix},
    coalesce(sum(other.amount) FILTER (other.event_time >= this.event_time - INTERVAL {minutes} MINUTE), 0)
        AS amount_{suffix}"""
    for suffix, minutes in {"1m": 1, "5m": 5, "1h": 60}.items()
)

VELOCITY_ON_ARRIVAL = f"""
SELECT this.record_id, {_WINDOW_AGGREGATES}
FROM {ON_TIME_TRANSACTIONS} this JOIN {ON_TIME_TRANSACTIONS} other USING (user_id)
WHERE other.event_time BETWEEN this.event_time - INTERVAL 1 HOUR AND this.event_time
    AND (other.received_at, other.record_id) <= (this.received_at, this.record_id)
GROUP BY this.record_id
"""

DIVERTED_ROWS = """
SELECT record_id,
    CASE WHEN event_time IS NULL THEN 'no_time' WHEN event_time > received_at THEN 'future'
        WHEN event_time < high_water - INTERVAL 1 HOUR THEN 'late' END AS reason,
    event_time, high_water
FROM (SELECT *, max(event_time) FILTER (event_time <= received_at)
          OVER (ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
      FROM card_txns)
WHERE reason IS NOT NULL
"""

DEDUPLICATED_TRANSACTIONS = f"""
SELECT record_id, transaction_id, user_id, event_time, amount, received_at FROM card_txns WHERE {IS_ON_TIME}
QUALIFY transaction_id IS NULL
    OR row_number() OVER (PARTITION BY transaction_id, user_id, event_time, amount ORDER BY received_at, record_id) = 1
"""

BURST_SESSIONS = burst_sessions_sql(ON_TIME_TRANSACTIONS, "n_txns")

USER_PROFILES = f"""
SELECT user_id, count(*) AS n_txns, avg(amount) AS mean_amount, stddev_samp(amount) AS std_amount,
    max(amount) AS max_amount, min(event_time) AS first_seen, max(event_time) AS last_seen,
    last(amount ORDER BY event_time, record_id) AS last_amount,
    first(hour(event_time) ORDER BY hour_count DESC, hour(event_time))::INT AS usual_hour
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, hour(event_time)) AS hour_count FROM {TIMESTAMPED_TRANSACTIONS})
GROUP BY user_id
"""

HOURLY_BASELINES = f"""
SELECT feature, hour(event_time)::INT AS hour_of_day, count(*) AS n_values, avg(x) AS mean_value,
    stddev_samp(x) AS std_value, min(x) AS min_value, max(x) AS max_value
FROM (UNPIVOT card_txns ON {INPUT_LIST} INTO NAME feature VALUE x)
WHERE event_time IS NOT NULL GROUP BY ALL
"""
