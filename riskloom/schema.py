"""Column names and table schemas used throughout the library.

Timestamps are timezone-naive and represent UTC. Doubles are finite or null. Labels are 0 (normal), 1 (fraud) or null.
"""

COMPONENTS = tuple(f"v{index}" for index in range(1, 29))
PAYMENT_FEATURES = (*COMPONENTS, "amount")

# Transaction IDs are derived from timestamps and can collide, so a payment needs this four-column composite key.
PAYMENT_KEY = ("transaction_id", "user_id", "event_time", "amount")

LABEL = "fraud_class"
SCORE = "fraud_probability"
WEIGHT = "weight"

_COMPONENT_COLUMNS = ", ".join(f"{name} double" for name in COMPONENTS)

TABLES = {
    "card_txns": (
        "record_id bigint, transaction_id string, user_id bigint, event_time timestamp_ntz, amount double, "
        f"{_COMPONENT_COLUMNS}, merchant_id bigint, country string, received_at timestamp_ntz"
    ),
    "card_history": (
        f"row_id bigint, user_id bigint, merchant_id bigint, time_s double, {_COMPONENT_COLUMNS}, "
        "amount double, fraud_class int"
    ),
    "history_lines": "line_id bigint, file_name string, line_text string",
    "topic_messages": "message_id bigint, topic_partition int, received_at timestamp_ntz, payload string",
    "message_outcomes": "outcome_id bigint, message_id bigint, reported_at timestamp_ntz, fraud_class int",
    "model_scores": (
        "record_id bigint, model_name string, transaction_id string, user_id bigint, "
        "event_time timestamp_ntz, amount double, fraud_probability double, scored_at timestamp_ntz, "
        "fraud_class int"
    ),
    "alert_lines": "line_id bigint, line_text string",
    "cardholders": (
        "user_id bigint, full_name string, email string, card_number string, segment string, "
        "home_country string, support_note string"
    ),
    "erasure_requests": "request_id bigint, user_id bigint, requested_at timestamp_ntz",
    "saved_models": (
        "model_version bigint, feature_set string, intercept double, "
        "terms array<struct<feature: string, weight: double, std: double>>"
    ),
    "model_rollouts": (
        "rollout_id bigint, live_from timestamp_ntz, model_version bigint, threshold double, reason string"
    ),
}
