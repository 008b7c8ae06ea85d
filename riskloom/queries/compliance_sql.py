"""DuckDB SQL reference implementations of the `compliance` queries."""

from riskloom.queries.common_sql import AMOUNT_BIN, INPUTS, log_odds

DECISIONS = f"""
SELECT record_id, received_at::DATE AS decision_date, rollout_id, model_version, threshold,
    1 / (1 + exp(-{log_odds(INPUTS)})) AS fraud_probability,
    CASE WHEN intercept IS NULL THEN 'no_model' WHEN fraud_probability IS NULL THEN 'unscored'
        WHEN fraud_probability > threshold THEN 'alert' ELSE 'pass' END AS decision
FROM (FROM card_txns LEFT JOIN model_rollouts ON live_from <= received_at
      QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY live_from DESC, rollout_id DESC) = 1)
LEFT JOIN (FROM saved_models WHERE feature_set = 'plain') USING (model_version)
"""

PSEUDONYMIZED_TRANSACTIONS = f"""
SELECT record_id, sha256('demo-salt:' || user_id) AS user_token,
    sha256('demo-salt:' || nullif(lower(trim(email)), '')) AS email_token,
    lpad(right(digits, 4), length(digits)::INT, '*') AS card_masked, date_trunc('hour', event_time) AS event_hour,
    {AMOUNT_BIN} AS amount_bin
FROM card_txns
LEFT JOIN (SELECT *, nullif(regexp_replace(card_number, '[^0-9]', '', 'g'), '') AS digits FROM cardholders)
    USING (user_id)
"""

ERASURE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS rows_before, count(*) FILTER (asked) AS rows_erased,
        count(DISTINCT user_id) FILTER (asked) AS users_erased, count(*) FILTER (NOT asked) AS rows_kept,
        count(DISTINCT user_id) FILTER (NOT asked) AS users_kept
    FROM (SELECT user_id, coalesce(user_id IN (SELECT user_id FROM erasure_requests), false) AS asked FROM {table})"""
    for table in ("cardholders", "card_txns", "card_history", "model_scores")
)

RETAINED_TRANSACTIONS = """
SELECT record_id, coalesce(event_time, received_at)::DATE AS store_date, user_id, amount FROM card_txns
WHERE store_date >= '2025-03-10'
"""
