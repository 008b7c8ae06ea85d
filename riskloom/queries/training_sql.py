"""Reference DuckDB SQL for the `training` queries that involve no random sampling or model fitting."""

from riskloom.queries.common_sql import HAS_ALL_INPUTS, INPUTS

_SCALED = ", ".join(
    f"coalesce({name} / nullif(stddev_samp({name}) OVER (), 0), 0)" for name in INPUTS
)

TRAINING_MATRIX = f"""
SELECT row_id, fraud_class, weight, [{_SCALED}] AS features
FROM (SELECT *, count(*) OVER () / (2 * count(*) OVER (PARTITION BY fraud_class)) AS weight
      FROM card_history WHERE fraud_class IS NOT NULL)
WHERE {HAS_ALL_INPUTS}
"""
