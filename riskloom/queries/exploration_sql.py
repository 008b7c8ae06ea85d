"""DuckDB reference SQL for the `exploration` queries."""

from riskloom.queries.common_sql import INPUTS
from riskloom.queries.features_sql import TRAINING_FEATURES

CLASS_SUMMARY = r"""
WITH split AS (
    SELECT list_transform(regexp_extract_all(regexp_replace(line_text, '\r$', '') || ',', '((?:"[^"]*"|[^,"])*),', 1),
        lambda field: trim(field, ' "')) AS fields
    FROM history_lines),
accepted AS (
    SELECT try_cast(fields[30] AS DOUBLE) AS amount, try_cast(fields[31] AS DOUBLE) AS class FROM split
    WHERE len(fields) = 31 AND coalesce(class IN (0, 1), true)
        AND list_bool_and(list_transform(fields, lambda field: field = '' OR (
            regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND coalesce(isfinite(try_cast(field AS DOUBLE)), false)))))
SELECT CASE class WHEN 0 THEN 'normal' WHEN 1 THEN 'fraud' ELSE 'unlabelled' END AS class_name, count(*) AS n_rows,
    avg(amount) AS avg_amount, stddev_samp(amount) AS std_amount, min(amount) AS min_amount,
    max(amount) AS max_amount, (SELECT count(*) FROM accepted) AS total_rows,
    (SELECT count(*) FROM accepted WHERE class = 1) AS total_frauds,
    (SELECT avg(coalesce(class, 0)) FROM accepted) AS fraud_rate
FROM accepted GROUP BY class
"""

_CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, count(*) AS n_pairs,
        CASE WHEN min({name}) < max({name}) AND min(fraud_class) < max(fraud_class) THEN corr({name}, fraud_class) END
            AS correlation
    FROM card_history WHERE {name} IS NOT NULL AND fraud_class IS NOT NULL"""
    for name in ("time_s", *INPUTS, "fraud_class")
)

LABEL_CORRELATIONS = f"""
SELECT *, (row_number() OVER (ORDER BY correlation DESC NULLS LAST, feature))::INT AS rank_no FROM ({_CORRELATIONS})
"""

CLASS_HISTOGRAMS = """
WITH measured AS (
    SELECT *, min(x) OVER (PARTITION BY feature) AS lo, max(x) OVER (PARTITION BY feature) AS hi
    FROM (SELECT 'amount' AS feature, 30 AS bins, amount AS x, fraud_class FROM card_history
          UNION ALL SELECT 'time_s', 48, time_s, fraud_class FROM card_history)
    WHERE x IS NOT NULL AND fraud_class IS NOT NULL),
binned AS (
    SELECT feature, fraud_class, CASE WHEN lo = hi THEN 0 ELSE least(floor(bins * (x - lo) / (hi - lo)), bins - 1) END
        AS bin
    FROM measured)
SELECT feature, bin::INT AS bin, lo + bin * (hi - lo) / bins AS bin_low, lo + (bin + 1) * (hi - lo) / bins AS bin_high,
    count(*) FILTER (fraud_class = 0) AS n_normal, count(*) FILTER (fraud_class = 1) AS n_fraud
FROM (SELECT *, unnest(range(bins)) AS bin FROM (SELECT DISTINCT feature, bins, lo, hi FROM measured))
LEFT JOIN binned USING (feature, bin)
GROUP BY ALL
"""

AMOUNT_BOXPLOT = """
WITH boxes AS (
    SELECT fraud_class, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
        quantile_cont(amount, 0.75) AS q3
    FROM card_history GROUP BY fraud_class)
SELECT fraud_class, count(*) AS n_rows, q1, median, q3, min(amount) FILTER (inside) AS whisker_low,
    max(amount) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM (SELECT *, amount BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
      FROM card_history JOIN boxes USING (fraud_class) WHERE amount IS NOT NULL)
GROUP BY ALL
"""

_MEANS = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, avg({name}) FILTER (fraud_class = 0) AS mean_normal,
        avg({name}) FILTER (fraud_class = 1) AS mean_fraud FROM featured"""
    for name in (
        "time_since_last_trans",
        "rolling_mean_amount",
        "rolling_std_amount",
        "amount_zscore",
        "unusual_hour",
        "trans_in_last_hour",
        "high_amount_flag",
        "merchant_risk_score",
        "pca_magnitude",
    )
)

FEATURE_MEANS_BY_CLASS = f"WITH featured AS ({TRAINING_FEATURES}) {_MEANS}"
