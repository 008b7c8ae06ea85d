"""DuckDB reference SQL for the `monitoring` queries."""

from riskloom.queries.common_sql import (
    DATED_SCORES,
    INPUT_LIST,
    SCORES,
    confusion_counts,
    roc_auc_by_group,
)
from riskloom.queries.ingestion_sql import PARSED_ALERT_LOG

HOURLY_KPIS = f"""
WITH hours AS (
    SELECT model_name, date_trunc('hour', event_time) AS hour_start, count(*) / 60 AS txns_per_minute,
        avg((fraud_probability > 0.7)::INT) AS fraud_rate, avg(fraud_probability) AS avg_risk_score,
        coalesce(sum(amount) FILTER (fraud_probability > 0.7), 0) AS amount_prevented
    FROM {DATED_SCORES} GROUP BY ALL)
SELECT this.*, this.txns_per_minute / past.txns_per_minute - 1 AS txns_change,
    this.fraud_rate - past.fraud_rate AS fraud_rate_change,
    this.avg_risk_score - past.avg_risk_score AS avg_risk_change,
    this.amount_prevented - past.amount_prevented AS prevented_change
FROM hours this
LEFT JOIN hours past ON past.model_name = this.model_name AND past.hour_start = this.hour_start - INTERVAL 1 HOUR
"""

RECENT_THROUGHPUT = f"""
WITH timed AS (SELECT *, date_trunc('minute', event_time) AS minute_start FROM {DATED_SCORES})
SELECT model_name, minute_start, count(record_id) AS n_transactions,
    count(*) FILTER (fraud_probability > 0.7) AS n_frauds
FROM (SELECT model_name, (SELECT max(minute_start) FROM timed) - to_minutes(unnest(range(60))) AS minute_start
      FROM (SELECT DISTINCT model_name FROM timed))
LEFT JOIN timed USING (model_name, minute_start)
GROUP BY ALL
"""

RISK_HISTOGRAM = f"""
SELECT model_name, bin::INT AS bin, bin / 50 AS bin_low, (bin + 1) / 50 AS bin_high, count(record_id) AS n_rows,
    count(*) FILTER (fraud_probability > 0.7) AS n_alerts
FROM (SELECT model_name, unnest(range(50)) AS bin FROM (SELECT DISTINCT model_name FROM {SCORES}))
LEFT JOIN (SELECT *, least(floor(50 * fraud_probability), 49) AS bin FROM {SCORES}) USING (model_name, bin)
GROUP BY ALL
"""

LATEST_ALERTS = f"""
SELECT model_name,
    (row_number() OVER (PARTITION BY model_name ORDER BY event_time DESC, record_id DESC))::INT AS rank_no,
    record_id, event_time, user_id, amount, fraud_probability,
    CASE WHEN fraud_probability > 0.9 THEN 'Blocked' WHEN fraud_probability > 0.8 THEN 'Under Review' ELSE 'Flagged'
        END AS status
FROM {DATED_SCORES} WHERE fraud_probability > 0.7 QUALIFY rank_no <= 5
"""

QUALITY_CARDS = f"""
WITH days AS (
    SELECT model_name, event_date, tp / nullif(tp + fp, 0) AS precision_score, tp / nullif(tp + fn, 0) AS recall_score,
        2 * tp / nullif(2 * tp + fp + fn, 0) AS f1_score
    FROM (SELECT model_name, event_date, {confusion_counts("0.7")} FROM {DATED_SCORES}
          WHERE fraud_class IS NOT NULL GROUP BY ALL))
SELECT this.*, this.precision_score - past.precision_score AS precision_change,
    this.recall_score - past.recall_score AS recall_change, this.f1_score - past.f1_score AS f1_change
FROM days this LEFT JOIN days past ON past.model_name = this.model_name AND past.event_date = this.event_date - 1
"""

BUSINESS_METRICS = f"""
SELECT model_name, event_date, n_txns, tp AS frauds_caught, tp / nullif(tp + fn, 0) AS detection_rate,
    fp / nullif(fp + tn, 0) AS false_positive_rate, 100 * tp::DOUBLE AS savings,
    0.0001 * n_txns::DOUBLE AS processing_cost,
    sum(savings - processing_cost) OVER (PARTITION BY model_name ORDER BY event_date) AS net_to_date
FROM (SELECT model_name, event_date, count(*) AS n_txns, {confusion_counts("0.7")} FROM {DATED_SCORES} GROUP BY ALL)
"""

LATEST_LOGGED_ALERTS = f"""
SELECT (row_number() OVER (ORDER BY logged_at DESC, line_id DESC))::INT AS rank_no, * EXCLUDE (is_valid)
FROM ({PARSED_ALERT_LOG}) WHERE is_valid QUALIFY rank_no <= 10
"""

LOG_RECONCILIATION = f"""
SELECT transaction_id, n_lines, first_logged_at, count(record_id) AS n_records, count(DISTINCT user_id) AS n_users,
    (epoch_us(first_logged_at) - epoch_us(min(event_time))) / 1000 AS delay_ms
FROM (SELECT transaction_id, count(*) AS n_lines, min(logged_at) AS first_logged_at FROM ({PARSED_ALERT_LOG})
      WHERE transaction_id IS NOT NULL GROUP BY transaction_id)
LEFT JOIN card_txns USING (transaction_id)
GROUP BY transaction_id, n_lines, first_logged_at
"""

CONTROL_CHART = """
WITH days AS (
    SELECT event_time::DATE AS event_date, count(*) AS n_txns, avg(amount) AS mean_amount FROM card_txns
    WHERE event_time IS NOT NULL AND amount IS NOT NULL GROUP BY event_date)
SELECT *, coalesce(mean_amount NOT BETWEEN lower_limit AND upper_limit, false) AS out_of_control
FROM days, (SELECT avg(mean_amount) AS center, center - 3 * stddev_samp(mean_amount) AS lower_limit,
                center + 3 * stddev_samp(mean_amount) AS upper_limit
            FROM days WHERE event_date < '2025-03-10')
"""

FEATURE_DRIFT = f"""
WITH long AS (
    UNPIVOT (SELECT event_time::DATE AS event_date, {INPUT_LIST} FROM card_txns WHERE event_time IS NOT NULL)
    ON {INPUT_LIST} INTO NAME feature VALUE x),
deciles AS (
    SELECT feature, list_transform(range(1, 10), lambda k: ordered[ceil(k * len(ordered) / 10)::BIGINT]) AS edges
    FROM (SELECT feature, list(x ORDER BY x) AS ordered FROM long WHERE event_date < '2025-03-10' GROUP BY feature)),
binned AS (
    SELECT feature, event_date, len(list_filter(edges, lambda edge: edge < x)) AS own, unnest(range(10)) AS bin
    FROM long JOIN deciles USING (feature))
SELECT feature, event_date, n_values, sum((p - q) * ln(p / q)) AS psi, sum(p * ln(p / q)) AS kl_divergence,
    psi > 0.2 AS is_drifted
FROM (SELECT feature, event_date, bin, count(*) AS n_values, greatest(avg((own = bin)::INT), 0.0001) AS p
      FROM binned WHERE event_date >= '2025-03-10' GROUP BY ALL)
JOIN (SELECT feature, bin, greatest(avg((own = bin)::INT), 0.0001) AS q
      FROM binned WHERE event_date < '2025-03-10' GROUP BY ALL) USING (feature, bin)
GROUP BY feature, event_date, n_values
"""

MODEL_DEGRADATION = f"""
WITH labelled AS (FROM {DATED_SCORES} WHERE fraud_class IS NOT NULL),
days AS (
    SELECT model_name, event_date, baseline.roc_auc AS baseline_auc, daily.roc_auc,
        coalesce(baseline.roc_auc - daily.roc_auc > 0.02, false) AS is_degraded
    FROM {roc_auc_by_group("(FROM labelled WHERE event_date >= '2025-03-10')", "model_name, event_date")} daily
    LEFT JOIN {roc_auc_by_group("(FROM labelled WHERE event_date < '2025-03-10')", "model_name")} baseline USING (model_name))
SELECT *, (SELECT count(*) = 3 FROM days past WHERE past.model_name = this.model_name AND past.is_degraded
           AND this.event_date - past.event_date BETWEEN 0 AND 2) AS needs_retraining
FROM days this
"""
