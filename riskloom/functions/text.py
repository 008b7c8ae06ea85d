"""Column expressions for cleaning free-form text and formatting alerts."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, format_string, lit, nullif, trim, when

from riskloom.functions.clock import format_timestamp
from riskloom.schema import SCORE

# Templates for alert notifications and log lines, and the placeholder both use for nulls.
ALERT_MESSAGE = "FRAUD ALERT\nTransaction ID: %s\nUser ID: %s\nAmount: $%s\nFraud Probability: %s%%\nTime: %s"
ALERT_LOG_LINE = "%s: %s - Risk: %s%%"
NULL_PLACEHOLDER = "None"


def trim_to_null(text: Column | str) -> Column:
    """Trim surrounding spaces and convert empty strings to null."""
    return nullif(trim(text), lit(""))


def format_alert_message() -> Column:
    """Format an alert as a six-line notification for analysts."""
    amount = when(col("amount").isNotNull(), format_string("%.2f", "amount"))
    values = (
        col("transaction_id"),
        col("user_id"),
        amount,
        _score_percent(),
        format_timestamp("event_time"),
    )
    return format_string(ALERT_MESSAGE, *map(_format_value, values))


def format_alert_log_line() -> Column:
    """Format an alert as a single log line, timestamped with `scored_at`."""
    values = (format_timestamp("scored_at"), col("transaction_id"), _score_percent())
    return format_string(ALERT_LOG_LINE, *map(_format_value, values))


def _score_percent() -> Column:
    # Use decimals to round half up, even when 100 * p in floating point falls just below the midpoint.
    return (col(SCORE).cast("decimal(5, 4)") * 100).cast("decimal(5, 2)")


def _format_value(value: Column) -> Column:
    return coalesce(value.cast("string"), lit(NULL_PLACEHOLDER))
