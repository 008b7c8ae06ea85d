"""Time arithmetic on TIMESTAMP_NTZ columns, with microsecond precision.

Spark's built-in `date_trunc`, `date_format` and `unix_micros` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    current_timestamp,
    expr,
    floor,
    lit,
    pmod,
    rint,
    rpad,
    split_part,
    substring_index,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0 00:00:00.000001' DAY TO SECOND"


def to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def to_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function("div", to_column(timestamp) - expr(_EPOCH), expr(_MICROSECOND))


def from_micros(micros: Column | str) -> Column:
    return timestamp_add("MICROSECOND", to_column(micros), expr(_EPOCH))


def period_index(micros: Column | str, period_micros: int) -> Column:
    """Return the index of the fixed-length period since the Unix epoch; negative before the epoch."""
    micros = to_column(micros)
    return call_function(
        "div", micros - pmod(micros, lit(period_micros)), lit(period_micros)
    )


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Truncate a timestamp to the start of its minute, hour or other period."""
    return from_micros(
        period_index(to_micros(timestamp), period_micros) * period_micros
    )


def millis_between(start: Column | str, end: Column | str) -> Column:
    return (to_micros(end) - to_micros(start)) / 1000


def seconds_since(start: datetime, timestamp: Column | str) -> Column:
    return (to_micros(timestamp) - to_micros(_timestamp_literal(start))) / SECOND


def add_seconds(start: datetime, seconds: Column | str) -> Column:
    """Add `seconds` to `start`; return null if the result is on or after 9999-12-31."""
    seconds = to_column(seconds)
    timestamp = timestamp_add(
        "MICROSECOND", rint(seconds * SECOND).cast("long"), _timestamp_literal(start)
    )
    return when(seconds < (datetime(9999, 12, 31) - start).total_seconds(), timestamp)


def current_timestamp_ntz() -> Column:
    return from_instant(current_timestamp())


def to_date(timestamp: Column | str) -> Column:
    return to_column(timestamp).cast("date")


def to_instant(timestamp: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to the TIMESTAMP type that watermarks require."""
    return timestamp_micros(to_micros(timestamp))


def from_instant(instant: Column | str) -> Column:
    return from_micros(unix_micros(instant))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp; return null for an invalid date or time."""
    return when(~text.startswith("0000"), text.try_cast("timestamp_ntz"))


def format_timestamp(timestamp: Column | str) -> Column:
    """Print a timestamp like `2025-03-04 10:11:12.000000`, always with six fraction digits."""
    text = to_column(timestamp).cast("string")
    fraction = rpad(split_part(text, lit("."), lit(2)), 6, "0")
    return concat(substring_index(text, ".", 1), lit("."), fraction)


def elapsed_hour_of_day(seconds: Column | str) -> Column:
    """Return the fractional hour of day, for exports whose elapsed seconds start at midnight."""
    return pmod(seconds, lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR


def elapsed_days(seconds: Column | str) -> Column:
    return floor(to_column(seconds) / SECONDS_PER_DAY)


def elapsed_day_of_week(seconds: Column | str) -> Column:
    """Return the day of week (0 to 6), where 0 is the weekday on which the export starts."""
    return pmod(elapsed_days(seconds), lit(7)).cast("int")


def _timestamp_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
