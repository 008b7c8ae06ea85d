"""DuckDB reference SQL for the `ingestion` queries."""

from riskloom.queries.common_sql import COMPONENTS, HAS_ALL_INPUTS

_NUMBER_KEYS = {"amount": "amount", **{name: name.upper() for name in COMPONENTS}}
_NUMBERS = ", ".join(
    f"""CASE WHEN json_type(body, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        AND isfinite(try_cast(body ->> '$.{key}' AS DOUBLE)) THEN (body ->> '$.{key}')::DOUBLE END AS {name}"""
    for name, key in _NUMBER_KEYS.items()
)

PARSED_MESSAGES = rf"""
WITH bodies AS (
    SELECT message_id, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END
        AS body
    FROM topic_messages),
fields AS (
    SELECT message_id, body,
        CASE WHEN json_type(body, '$.transaction_id') = 'VARCHAR' THEN body ->> '$.transaction_id' END
            AS transaction_id,
        CASE WHEN json_type(body, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN try_cast(body ->> '$.user_id' AS BIGINT)
            END AS user_id,
        CASE WHEN regexp_full_match(body ->> '$.timestamp',
                '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{{1,6}})?')
            THEN try_cast(body ->> '$.timestamp' AS TIMESTAMP) END AS event_time,
        {_NUMBERS}
    FROM bodies)
SELECT message_id,
    CASE WHEN body IS NULL THEN 'malformed'
        WHEN transaction_id IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL AND {HAS_ALL_INPUTS}
        THEN 'ok' ELSE 'incomplete' END AS status,
    * EXCLUDE (message_id, body)
FROM fields
"""

PARSED_ALERT_LOG = r"""
SELECT line_id, logged_at IS NOT NULL AS is_valid, logged_at,
    CASE WHEN is_valid THEN nullif(part.id, 'None') END AS transaction_id,
    CASE WHEN is_valid THEN part.percent::DOUBLE / 100 END AS risk
FROM (
    SELECT line_id,
        regexp_extract(line_text,
            '^(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):\d\d:[0-5]\d(?:\.\d{6})?): ([^ ]+) - Risk: (\d+\.\d\d)%$',
            ['time', 'id', 'percent']) AS part,
        try_cast(part['time'] AS TIMESTAMP) AS logged_at
    FROM alert_lines)
"""

STORED_PAYMENTS_PER_DATE = """
SELECT event_time::DATE AS event_date, count(*) AS n_payments, sum(deliveries)::BIGINT AS n_deliveries,
    count(*) FILTER (first_received::DATE > event_time::DATE) AS n_late, coalesce(sum(amount), 0) AS total_amount
FROM (SELECT event_time, amount, count(*) AS deliveries, min(received_at) AS first_received FROM card_txns
      WHERE transaction_id IS NOT NULL AND event_time IS NOT NULL
      GROUP BY transaction_id, user_id, event_time, amount)
GROUP BY event_date
"""
