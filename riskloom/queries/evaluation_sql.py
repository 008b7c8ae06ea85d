"""DuckDB reference SQL for the `evaluation` queries."""

from riskloom.queries.common_sql import (
    AMOUNT_BIN,
    DATED_SCORES,
    LABELLED_SCORES,
    SCORES,
    confusion_counts,
    roc_auc_by_group,
)

_THRESHOLDS = "(SELECT range::INT AS step, range / 99 AS threshold FROM range(100))"
_ERRORS_AT_THRESHOLD = """count(*) FILTER (fraud_class = 1 AND fraud_probability < threshold) AS fn,
    count(*) FILTER (fraud_class = 0 AND fraud_probability >= threshold) AS fp, 100 * fn + fp AS total_cost"""

CLASSIFICATION_REPORT = f"""
WITH per_class AS (
    SELECT model_name, report_line, count(*) FILTER (fraud_class = class AND predicted = class) AS hits,
        count(*) FILTER (fraud_class = class) AS support, avg((predicted = fraud_class)::INT) AS accuracy,
        coalesce(hits / nullif(count(*) FILTER (predicted = class), 0), 0) AS precision_score,
        coalesce(hits / nullif(support, 0), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score
    FROM (SELECT *, (fraud_probability > 0.5)::INT AS predicted, unnest([0, 1]) AS class,
              unnest(['normal', 'fraud']) AS report_line
          FROM {LABELLED_SCORES})
    GROUP BY model_name, report_line)
SELECT model_name, report_line, precision_score, recall_score, f1_score, support, accuracy FROM per_class
UNION ALL
SELECT model_name, 'macro_avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT,
    max(accuracy)
FROM per_class GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted_avg', sum(precision_score * support) / sum(support),
    sum(recall_score * support) / sum(support), sum(f1_score * support) / sum(support), sum(support)::BIGINT,
    max(accuracy)
FROM per_class GROUP BY model_name
"""

CONFUSION = f"""
SELECT model_name, threshold, tn, fp, fn, tp, 100 * fn + fp AS total_cost, tp / nullif(tp + fn, 0) AS caught_share
FROM (SELECT model_name, threshold, {confusion_counts("threshold")}
      FROM (SELECT *, unnest([0.5, 0.7]::DOUBLE[]) AS threshold FROM {LABELLED_SCORES}) GROUP BY ALL)
"""

CURVES = f"""
SELECT DISTINCT model_name, fraud_probability AS threshold,
    count(*) FILTER (fraud_class = 1) OVER flagged AS tp, count(*) FILTER (fraud_class = 0) OVER flagged AS fp,
    tp / nullif(sum(fraud_class) OVER model, 0) AS tpr, fp / nullif(sum(1 - fraud_class) OVER model, 0) AS fpr,
    tp / (tp + fp) AS precision_score
FROM {LABELLED_SCORES}
WINDOW model AS (PARTITION BY model_name), flagged AS (PARTITION BY model_name ORDER BY fraud_probability DESC)
"""

RANKING_METRICS = f"""
SELECT model_name, n_fraud, n_normal, roc_auc, average_precision,
    row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model_name) = 1 AS is_best
FROM (SELECT model_name, max(tp) AS n_fraud, max(fp) AS n_normal, sum(gain * precision_score) AS average_precision
      FROM (SELECT *, tpr - lag(tpr, 1, 0) OVER (PARTITION BY model_name ORDER BY threshold DESC) AS gain
            FROM ({CURVES}))
      GROUP BY model_name)
JOIN {roc_auc_by_group(LABELLED_SCORES, "model_name")} USING (model_name)
"""

SCORE_DENSITY = f"""
WITH ranges AS (
    SELECT model_name, fraud_class, count(*) AS n,
        CASE WHEN min(fraud_probability) = max(fraud_probability) THEN 0.5 ELSE 0 END AS padding,
        min(fraud_probability) - padding AS lo, max(fraud_probability) + padding AS hi, (hi - lo) / 50 AS width
    FROM {LABELLED_SCORES} GROUP BY model_name, fraud_class),
counted AS (
    SELECT model_name, fraud_class, least(floor(50 * (fraud_probability - lo) / (hi - lo)), 49) AS bin, count(*) AS hits
    FROM {LABELLED_SCORES} JOIN ranges USING (model_name, fraud_class) GROUP BY ALL)
SELECT model_name, fraud_class, bin::INT AS bin, lo + bin * width AS bin_low, coalesce(hits, 0) AS n_rows,
    n_rows / (n * width) AS density
FROM (SELECT *, unnest(range(50)) AS bin FROM ranges) LEFT JOIN counted USING (model_name, fraud_class, bin)
"""

THRESHOLD_COSTS = f"""
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY total_cost, step) = 1 AS is_optimal
FROM (SELECT model_name, step, threshold, {_ERRORS_AT_THRESHOLD} FROM {LABELLED_SCORES}, {_THRESHOLDS}
      GROUP BY model_name, step, threshold)
"""

ADAPTIVE_THRESHOLDS = f"""
WITH daily AS (
    SELECT model_name, event_date, threshold, count(*) AS n_rows, {_ERRORS_AT_THRESHOLD},
        sum(CASE WHEN fraud_probability > 0.7 THEN 1 - fraud_class ELSE 100 * fraud_class END)::BIGINT AS fixed_cost
    FROM {DATED_SCORES}, {_THRESHOLDS} WHERE fraud_class IS NOT NULL GROUP BY model_name, event_date, threshold)
SELECT model_name, today.event_date, threshold, today.n_rows, today.total_cost AS adaptive_cost, today.fixed_cost
FROM daily today JOIN daily past USING (model_name, threshold)
WHERE today.event_date - past.event_date BETWEEN 1 AND 7
GROUP BY model_name, today.event_date, threshold, today.n_rows, today.total_cost, today.fixed_cost
QUALIFY row_number() OVER (PARTITION BY model_name, today.event_date ORDER BY sum(past.total_cost), threshold) = 1
"""

FOCAL_LOSS = f"""
SELECT model_name, count(*) AS n_rows, avg(-a * (1 - q) ** 2 * ln(q)) AS focal_loss, avg(-ln(q)) AS log_loss
FROM (SELECT model_name, if(fraud_class = 1, 0.25, 0.75) AS a,
          greatest(if(fraud_class = 1, fraud_probability, 1 - fraud_probability), 1e-15) AS q
      FROM {LABELLED_SCORES})
GROUP BY model_name
"""

VOTES = f"""
SELECT record_id, count(*)::INT AS n_models, avg(fraud_probability) AS soft_probability,
    (soft_probability > 0.5)::INT AS soft_vote, (count(*) FILTER (fraud_probability > 0.5))::INT AS n_fraud_votes,
    (n_fraud_votes > n_models / 2)::INT AS hard_vote
FROM {SCORES} GROUP BY record_id
"""

AB_TEST = f"""
WITH arms AS (
    SELECT arm, count(DISTINCT user_id) AS n_users, count(user_id) AS n_rows, {confusion_counts("0.7")},
        (fp + fn) / nullif(n_rows, 0) AS error_rate
    FROM (VALUES ('A', 0, 'logistic_regression'), ('B', 1, 'boosted_trees')) design(arm, parity, model_name)
    LEFT JOIN (SELECT *, ('0x' || md5(user_id::VARCHAR)[:8])::BIGINT % 2 AS parity FROM {LABELLED_SCORES})
        USING (parity, model_name)
    GROUP BY arm),
test AS (
    SELECT (a.fp + a.fn + b.fp + b.fn) / nullif(a.n_rows + b.n_rows, 0) AS p,
        (b.error_rate - a.error_rate) / nullif(sqrt(p * (1 - p) * (1 / a.n_rows + 1 / b.n_rows)), 0) AS z_score
    FROM arms a, arms b WHERE a.arm = 'A' AND b.arm = 'B')
SELECT arm, n_users, n_rows, fp, fn, error_rate, (SELECT z_score FROM test) AS z_score FROM arms
"""

PERFORMANCE_BY_SLICE = f"""
WITH sliced AS (
    SELECT model_name, fraud_class, fraud_probability, dimension, coalesce(slice, 'unknown') AS slice
    FROM (SELECT *, unnest(['overall', 'amount_bin', 'time_of_day', 'peer_group']) AS dimension,
              unnest(['all', {AMOUNT_BIN},
                  CASE hour(event_time) BETWEEN 6 AND 22 WHEN true THEN 'day' WHEN false THEN 'night' END,
                  nullif(lower(trim(segment, ' ')), '')]) AS slice
          FROM {LABELLED_SCORES} LEFT JOIN cardholders USING (user_id)))
SELECT model_name, dimension, slice, fp + tn AS n_normal, tp + fn AS n_fraud,
    tp / nullif(tp + fp, 0) AS precision_score, tp / nullif(tp + fn, 0) AS recall_score,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1_score, fp / nullif(fp + tn, 0) AS false_positive_rate, roc_auc
FROM (SELECT model_name, dimension, slice, {confusion_counts("0.7")} FROM sliced GROUP BY ALL)
JOIN {roc_auc_by_group("sliced", "model_name, dimension, slice")} USING (model_name, dimension, slice)
"""
