"""Row-level risk signals computed from a single payment."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit, sqrt, when

from riskloom.functions.stats import sum_columns, indicator, sigmoid
from riskloom.schema import COMPONENTS

# Exclusive upper bound of each amount bin, in dollars. Remaining amounts are `very_high`.
AMOUNT_BANDS = {"very_low": 10, "low": 50, "medium": 200, "high": 500}

# Components with a lower mean in fraudulent payments.
FRAUD_SHIFT_COMPONENTS = tuple(
    f"v{index}" for index in (1, 2, 3, 4, 5, 9, 10, 11, 12, 14, 16, 17, 18, 19)
)

# Hour-of-day boundaries. The night and unusual-hour ranges both end at MORNING_HOUR.
MORNING_HOUR = 6
NIGHT_HOUR = 22
UNUSUAL_HOUR = 23


def amount_bin(amount: Column) -> Column:
    """Return the amount's bin label, or null for a null amount."""
    bins = [
        when(amount < upper_bound, label) for label, upper_bound in AMOUNT_BANDS.items()
    ]
    return coalesce(*bins, when(amount.isNotNull(), "very_high"))


def is_outside_hours(
    hour: Column, end_hour: float, start_hour: float = MORNING_HOUR
) -> Column:
    """Return true if `hour` is strictly before `start_hour` or strictly after `end_hour`."""
    return ~hour.between(start_hour, end_hour)


def component_pair_risk(first_col: str, second_col: str) -> Column:
    """Return the absolute value of the mean of two components, a proxy for anonymised merchant or location data."""
    return F.abs(col(first_col) + col(second_col)) / 2


def component_magnitude() -> Column:
    """Return the Euclidean norm of the component vector."""
    return sqrt(expr(" + ".join(f"{name} * {name}" for name in COMPONENTS)))


def component_shift() -> Column:
    """Return the negated mean of `FRAUD_SHIFT_COMPONENTS`; higher values suggest fraud."""
    return -sum_columns(col(name) for name in FRAUD_SHIFT_COMPONENTS) / len(
        FRAUD_SHIFT_COMPONENTS
    )


def rule_based_score(amount_zscore: Column, hour_of_day: Column) -> Column:
    """Return a heuristic fraud probability with fixed weights. `hour_of_day` is an integer hour.

    The z-score is clipped to [-10, 10], because a history with near-zero variance makes it arbitrarily large.
    """
    clipped_zscore = greatest(lit(-10.0), least(lit(10.0), amount_zscore))
    is_night = indicator(is_outside_hours(hour_of_day, NIGHT_HOUR))
    return sigmoid(0.8 * clipped_zscore + 4 * component_shift() + 0.5 * is_night - 1.5)
