"""DuckDB SQL fragments shared by the reference queries."""

COMPONENTS = [f"v{index}" for index in range(1, 29)]
INPUTS = [*COMPONENTS, "amount"]
INPUT_LIST = ", ".join(INPUTS)
HAS_ALL_INPUTS = " AND ".join(f"{name} IS NOT NULL" for name in INPUTS)
LIVE_INPUTS = [
    *INPUTS,
    "hour_of_day",
    "day_of_week",
    "amount_zscore",
    "high_velocity_flag",
]

IS_ON_TIME = "event_time BETWEEN received_at - INTERVAL 60 MINUTE AND received_at"
TIMESTAMPED_TRANSACTIONS = (
    "(FROM card_txns WHERE user_id IS NOT NULL AND event_time IS NOT NULL)"
)
ON_TIME_TRANSACTIONS = f"(FROM card_txns WHERE user_id IS NOT NULL AND {IS_ON_TIME})"

SCORES = "(SELECT DISTINCT * FROM model_scores WHERE fraud_probability IS NOT NULL)"
LABELLED_SCORES = f"(FROM {SCORES} WHERE fraud_class IS NOT NULL)"
DATED_SCORES = f"(SELECT *, event_time::DATE AS event_date FROM {SCORES} WHERE event_time IS NOT NULL)"

AMOUNT_BIN = """CASE WHEN amount < 10 THEN 'very_low' WHEN amount < 50 THEN 'low' WHEN amount < 200 THEN 'medium'
    WHEN amount < 500 THEN 'high' WHEN amount IS NOT NULL THEN 'very_high' END"""

WINDOW_AGGREGATES = """count(*) AS trans_count_1h, sum(other.amount) AS sum_amount_1h, avg(other.amount) AS avg_amount_1h,
    stddev_samp(other.amount) * (min(other.amount) < max(other.amount))::INT AS std_amount_1h"""


def latest_model(feature_set: str) -> str:
    return f"(FROM saved_models WHERE feature_set = '{feature_set}' ORDER BY model_version DESC LIMIT 1)"


def term_value(features: list[str]) -> str:
    """Build a CASE expression that selects the column named by `term.feature`."""
    return (
        "CASE term.feature "
        + " ".join(f"WHEN '{name}' THEN {name}" for name in features)
        + " END"
    )


def log_odds(features: list[str]) -> str:
    """Build the log-odds expression for a row joined with a model's `intercept` and `terms`."""
    contributions = f"list_transform(terms, lambda term: term.weight * {term_value(features)} / term.std)"
    return f"list_reduce(list_prepend(intercept, {contributions}), lambda a, b: a + b)"


def confusion_counts(threshold: str) -> str:
    return f"""count(*) FILTER (fraud_probability > {threshold} AND fraud_class = 1) AS tp,
        count(*) FILTER (fraud_probability > {threshold} AND fraud_class = 0) AS fp,
        count(*) FILTER (fraud_probability <= {threshold} AND fraud_class = 1) AS fn,
        count(*) FILTER (fraud_probability <= {threshold} AND fraud_class = 0) AS tn"""


def sliding_windows(relation: str) -> str:
    return f"""(
    SELECT user_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, {WINDOW_AGGREGATES}
    FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest(range(0, 60, 5))) AS window_start
          FROM {relation}) other
    GROUP BY user_id, window_start)"""


def with_live_features(relation: str) -> str:
    return f"""(
    SELECT *, hour(event_time)::INT AS hour_of_day, (dayofweek(event_time) + 1)::INT AS day_of_week,
        CASE WHEN std_amount_1h > 0 THEN (amount - avg_amount_1h) / std_amount_1h ELSE 0 END AS amount_zscore,
        (trans_count_1h > 10)::INT AS high_velocity_flag
    FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end FROM {relation})
    JOIN {sliding_windows(relation)} USING (user_id, window_end))"""


def with_live_scores(relation: str) -> str:
    return f"""(
    SELECT *, 1 / (1 + exp(-{log_odds(LIVE_INPUTS)})) AS fraud_probability
    FROM {with_live_features(relation)}, {latest_model("velocity")})"""


def roc_auc_by_group(relation: str, group_by: str) -> str:
    """Build SQL that computes ROC AUC per group from the rank sum of the positive (fraud) class."""
    return f"""(
    SELECT {group_by}, (sum(middle_rank * fraud_class) - sum(fraud_class) * (sum(fraud_class) + 1) / 2)
        / nullif(sum(fraud_class) * sum(1 - fraud_class), 0) AS roc_auc
    FROM (SELECT *, (rank() OVER ordered + count(*) OVER ordered) / 2 AS middle_rank FROM {relation}
          WINDOW ordered AS (PARTITION BY {group_by} ORDER BY fraud_probability))
    GROUP BY {group_by})"""
