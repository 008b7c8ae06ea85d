"""DuckDB reference SQL for the `explanations` queries."""

from riskloom.queries.common_sql import (
    HAS_ALL_INPUTS,
    INPUTS,
    log_odds,
    latest_model,
    term_value,
)


def _unnest_model_terms(table: str) -> str:
    return f"""(
    SELECT *, term.feature AS feature, {term_value(INPUTS)} AS x
    FROM (SELECT *, {log_odds(INPUTS)} AS log_odds, unnest(terms) AS term
          FROM {table}, {latest_model("plain")} WHERE {HAS_ALL_INPUTS}))"""


ALERT_CONTRIBUTIONS = f"""
SELECT record_id, feature, 1 / (1 + exp(-log_odds)) AS fraud_probability,
    intercept + sum(term.weight * mean / term.std) OVER (PARTITION BY record_id) AS base_value,
    term.weight * (x - mean) / term.std AS contribution,
    (row_number() OVER (PARTITION BY record_id ORDER BY contribution DESC, feature))::INT AS rank_no
FROM (SELECT *, avg(x) OVER (PARTITION BY feature) AS mean FROM {_unnest_model_terms("card_txns")})
WHERE fraud_probability > 0.7
"""

PARTIAL_DEPENDENCE = f"""
WITH long AS {_unnest_model_terms("card_history")},
grid AS (
    SELECT feature, grid_index::INT AS grid_index, lo + grid_index * (hi - lo) / 10 AS grid_value
    FROM (SELECT feature, min(x) AS lo, max(x) AS hi, unnest(range(11)) AS grid_index FROM long GROUP BY feature))
SELECT feature, grid_index, grid_value,
    avg(1 / (1 + exp(-(log_odds + term.weight * (grid_value - x) / term.std)))) AS mean_probability
FROM long JOIN grid USING (feature) GROUP BY ALL
"""
