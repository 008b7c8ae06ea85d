"""DuckDB SQL reference implementations of the `behaviour` queries."""

from riskloom.queries.common_sql import (
    HAS_ALL_INPUTS,
    TIMESTAMPED_TRANSACTIONS,
    confusion_counts,
)
from riskloom.queries.features_sql import last_payments

_PRECEDING_ROWS_FRAME = (
    "ORDER BY event_time, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)
_COMPONENT_SHIFT = "-(v1 + v2 + v3 + v4 + v5 + v9 + v10 + v11 + v12 + v14 + v16 + v17 + v18 + v19) / 14"


def burst_sessions_sql(relation: str, count_col: str) -> str:
    """Build SQL for per-user sessions of at least five rows with gaps of at most two seconds."""
    return f"""
    SELECT user_id, min(event_time) AS burst_start, max(event_time) AS burst_end, count(*) AS {count_col},
        coalesce(sum(amount), 0) AS total_amount
    FROM (SELECT *, count(*) FILTER (gap > INTERVAL 2 SECOND) OVER (PARTITION BY user_id ORDER BY event_time) AS chain
          FROM (SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS gap
                FROM {relation}))
    GROUP BY user_id, chain HAVING count(*) >= 5"""


RUNNING_BASELINE = f"""
SELECT record_id, count(*) OVER earlier AS n_prior, avg(amount) OVER earlier AS prior_mean,
    stddev_samp(amount) OVER earlier * (min(amount) OVER earlier < max(amount) OVER earlier)::INT AS prior_std,
    max(amount) OVER earlier AS prior_max,
    CASE WHEN prior_std > 0 THEN (amount - prior_mean) / prior_std ELSE 0 END AS amount_zscore
FROM {TIMESTAMPED_TRANSACTIONS} WHERE amount IS NOT NULL
WINDOW earlier AS (PARTITION BY user_id {_PRECEDING_ROWS_FRAME})
"""

TEMPORAL_FEATURES = f"""
SELECT record_id, hour(event_time)::INT AS hour_of_day, (dayofweek(event_time) + 1)::INT AS day_of_week,
    (day_of_week IN (1, 7))::INT AS is_weekend,
    round(sin(2 * pi() * hour_of_day / 24), 9) AS hour_sin, round(cos(2 * pi() * hour_of_day / 24), 9) AS hour_cos,
    round(sin(2 * pi() * (day_of_week - 1) / 7), 9) AS weekday_sin,
    round(cos(2 * pi() * (day_of_week - 1) / 7), 9) AS weekday_cos,
    count(*) OVER (PARTITION BY user_id, hour(event_time)) AS hour_count,
    hour_count / count(*) OVER (PARTITION BY user_id) AS hour_share, 1 - hour_share AS hour_rarity
FROM {TIMESTAMPED_TRANSACTIONS}
"""

SPENDING_PERIODICITY = f"""
SELECT user_id, period_hours, count(*) AS n_txns, avg(cos(2 * pi() * hours / period_hours)) AS cos_mean,
    avg(sin(2 * pi() * hours / period_hours)) AS sin_mean, sqrt(cos_mean ** 2 + sin_mean ** 2) AS amplitude
FROM (SELECT user_id, unnest([12, 24, 168]) AS period_hours,
          (epoch_us(event_time) - epoch_us(TIMESTAMP '2025-03-03')) / 3.6e9 AS hours
      FROM {TIMESTAMPED_TRANSACTIONS})
GROUP BY user_id, period_hours
"""

GEO_ANOMALIES = f"""
SELECT record_id, country, count(*) OVER (PARTITION BY user_id {_PRECEDING_ROWS_FRAME}) AS n_prior,
    count(*) OVER (PARTITION BY user_id, country {_PRECEDING_ROWS_FRAME}) AS n_prior_here,
    n_prior_here / nullif(n_prior, 0) AS country_share, country <> nullif(upper(trim(home_country)), '') AS is_abroad,
    n_prior >= 10 AND country_share < 0.05 AND is_abroad IS NOT false AS is_anomaly
FROM (SELECT * REPLACE (upper(trim(country)) AS country) FROM {TIMESTAMPED_TRANSACTIONS})
LEFT JOIN cardholders USING (user_id)
WHERE country <> ''
"""

MERCHANT_RISK = """
SELECT record_id, merchant_id, coalesce(n, 0) AS merchant_rows, coalesce(frauds, 0) AS merchant_frauds,
    (merchant_frauds + 20 * (SELECT avg(fraud_class) FROM card_history)) / (merchant_rows + 20) AS merchant_risk
FROM card_txns
LEFT JOIN (SELECT merchant_id, count(fraud_class) AS n, count(*) FILTER (fraud_class = 1) AS frauds
           FROM card_history GROUP BY merchant_id) USING (merchant_id)
"""

PEER_COMPARISON = """
SELECT *, count(*) OVER peers AS n_peers,
    coalesce((mean_amount - avg(mean_amount) OVER peers) / nullif(stddev_samp(mean_amount) OVER peers, 0), 0)
        AS amount_zscore,
    coalesce((n_txns - avg(n_txns) OVER peers) / nullif(stddev_samp(n_txns) OVER peers, 0), 0) AS count_zscore
FROM (SELECT user_id, coalesce(nullif(lower(trim(segment)), ''), 'unknown') AS peer_group, count(*) AS n_txns,
          avg(amount) AS mean_amount
      FROM card_txns LEFT JOIN cardholders USING (user_id)
      WHERE user_id IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
WINDOW peers AS (PARTITION BY peer_group)
"""

_PAYMENTS = f"(SELECT DISTINCT transaction_id, user_id, event_time, amount FROM {TIMESTAMPED_TRANSACTIONS})"

BURSTS = burst_sessions_sql(_PAYMENTS, "n_payments")

PATTERN_TAGS = f"""
SELECT record_id,
    CASE WHEN amount > 500 THEN 'high_amount' WHEN burst_start IS NOT NULL THEN 'velocity'
        WHEN amount BETWEEN 100 AND 500 AND event_time::TIME NOT BETWEEN '06:00:00' AND '23:00:00' THEN 'unusual_time'
        ELSE 'none' END AS pattern,
    {_COMPONENT_SHIFT} AS pca_shift_score
FROM card_txns
LEFT JOIN ({BURSTS}) bursts ON bursts.user_id = card_txns.user_id AND event_time BETWEEN burst_start AND burst_end
"""

RULE_BACKTEST = f"""
WITH scored AS (
    SELECT *, list(amount) OVER {last_payments(5)} AS recent,
        CASE WHEN list_stddev_samp(recent) > 0 THEN (amount - list_avg(recent)) / list_stddev_samp(recent) ELSE 0 END
            AS z,
        (floor((time_s % 86400) / 3600) NOT BETWEEN 6 AND 22)::INT AS night,
        1 / (1 + exp(-(0.8 * greatest(-10, least(10, z)) + 4 * {_COMPONENT_SHIFT} + 0.5 * night - 1.5)))
            AS fraud_probability
    FROM card_history WHERE user_id IS NOT NULL AND time_s IS NOT NULL AND {HAS_ALL_INPUTS})
SELECT floor(time_s / 86400)::BIGINT AS day_index, {confusion_counts("0.7")}, avg(fraud_probability) AS avg_score,
    100 * fn + fp AS total_cost
FROM scored WHERE fraud_class IS NOT NULL GROUP BY day_index
"""
