"""Reference DuckDB SQL for the `serving` queries. For queries that train a model, only the features are covered."""

from riskloom.queries.common_sql import (
    INPUTS,
    IS_ON_TIME,
    TIMESTAMPED_TRANSACTIONS,
    log_odds,
    confusion_counts,
    with_live_scores,
)
from riskloom.queries.features_sql import TRAINING_FEATURES
from riskloom.queries.ingestion_sql import PARSED_MESSAGES
from riskloom.queries.streams_sql import VALID_MESSAGES_CTE

_SCORED_CTES = f"{VALID_MESSAGES_CTE}, scored AS (FROM {with_live_scores('kept')})"

LATEST_OUTCOMES = """
SELECT message_id, last(fraud_class ORDER BY reported_at, outcome_id) AS fraud_class FROM message_outcomes
WHERE fraud_class IS NOT NULL GROUP BY message_id
"""

DAILY_QUALITY = f"""
WITH {_SCORED_CTES}
SELECT event_time::DATE AS event_date, count(*) AS n_messages, count(*) FILTER (fraud_class IS NULL) AS n_unresolved,
    {confusion_counts("0.7")}, tp / nullif(tp + fp, 0) AS precision_score, tp / nullif(tp + fn, 0) AS recall_score,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1_score, fp / nullif(fp + tn, 0) AS false_positive_rate,
    100 * fn + fp AS total_cost
FROM scored LEFT JOIN ({LATEST_OUTCOMES}) USING (message_id) GROUP BY event_date
"""

LIVE_PANELS = f"""
WITH {_SCORED_CTES}, minutes AS (
    SELECT epoch(date_trunc('minute', max(event_time)))::BIGINT - 60 * unnest(range(60)) AS slot FROM scored
), placed AS (
    SELECT 'headline' AS panel, epoch(date_trunc('hour', event_time))::BIGINT AS slot, fraud_probability, amount
    FROM scored
    UNION ALL SELECT 'flow', slot, fraud_probability, amount
    FROM minutes LEFT JOIN scored ON slot = epoch(date_trunc('minute', event_time))
    UNION ALL SELECT 'risk', slot, fraud_probability, amount
    FROM range(50) bins(slot) LEFT JOIN scored ON slot = least(floor(50 * fraud_probability), 49)
    UNION ALL (SELECT 'alerts', message_id, fraud_probability, amount FROM scored WHERE fraud_probability > 0.7
               ORDER BY event_time DESC, message_id DESC LIMIT 5)
)
SELECT panel, slot, count(fraud_probability) AS n_messages, count(*) FILTER (fraud_probability > 0.7) AS n_alerts,
    avg(fraud_probability) AS avg_risk_score, coalesce(sum(amount) FILTER (fraud_probability > 0.7), 0) AS alert_amount
FROM placed WHERE EXISTS (FROM scored) GROUP BY panel, slot
"""

MESSAGE_DECISIONS = f"""
SELECT message_id, received_at::DATE AS decision_date, rollout_id, model_version, threshold,
    CASE WHEN status = 'ok' AND {IS_ON_TIME} THEN 1 / (1 + exp(-{log_odds(INPUTS)})) END AS fraud_probability,
    CASE WHEN status <> 'ok' THEN 'invalid' WHEN NOT {IS_ON_TIME} THEN 'untimely' WHEN intercept IS NULL THEN 'no_model'
        WHEN fraud_probability > threshold THEN 'alert' ELSE 'pass' END AS decision
FROM (FROM ({PARSED_MESSAGES}) JOIN topic_messages USING (message_id)
      LEFT JOIN model_rollouts ON live_from <= received_at
      QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY live_from DESC, rollout_id DESC) = 1)
LEFT JOIN (FROM saved_models WHERE feature_set = 'plain') USING (model_version)
"""

MESSAGE_TRAINING_FEATURES = f"""
WITH {VALID_MESSAGES_CTE}, card_history AS (
    SELECT *, message_id AS row_id, (epoch_us(event_time) - epoch_us(TIMESTAMP '2025-03-03')) / 1e6 AS time_s,
        NULL::INT AS fraud_class
    FROM kept
)
SELECT row_id AS message_id, time_since_last_trans, trans_in_last_hour, amount_zscore FROM ({TRAINING_FEATURES})
"""

PROFILE_FEATURES = f"""
WITH merchants AS (
    SELECT merchant_id, count(fraud_class) AS n_rows, sum(fraud_class) AS n_frauds FROM card_history GROUP BY ALL
)
SELECT record_id, count(*) OVER earlier AS n_prior,
    CASE WHEN min(amount) OVER earlier < max(amount) OVER earlier
        THEN (amount - avg(amount) OVER earlier) / stddev_samp(amount) OVER earlier ELSE 0 END AS profile_zscore,
    (row_number() OVER (PARTITION BY user_id, hour(event_time) ORDER BY received_at, record_id) - 1)
        / greatest(count(*) OVER earlier, 1) AS hour_share,
    (coalesce(n_frauds, 0) + 20 * (SELECT avg(fraud_class) FROM card_history)) / (coalesce(n_rows, 0) + 20)
        AS merchant_risk
FROM {TIMESTAMPED_TRANSACTIONS} LEFT JOIN merchants USING (merchant_id)
WINDOW earlier AS (
    PARTITION BY user_id ORDER BY received_at, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
