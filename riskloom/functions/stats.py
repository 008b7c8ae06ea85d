"""Numeric column expressions with explicit handling of nulls and zero denominators."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    exp,
    lit,
    percentile_approx,
    stddev_samp,
    try_divide,
    when,
)

from riskloom.functions.clock import to_column


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum columns row-wise; return null if any input is null."""
    return reduce(operator.add, columns)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null for a zero denominator."""
    return try_divide(to_column(numerator), to_column(denominator))


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def zscore(value: Column | str, mean: Column | str, std: Column | str) -> Column:
    """Return the z-score, or 0 if the standard deviation is null or not positive."""
    std = to_column(std)
    return when(std > 0, (to_column(value) - to_column(mean)) / std).otherwise(0.0)


def interpolate(low: Column, high: Column, fraction: Column) -> Column:
    return low + fraction * (high - low)


def total(column: Column | str) -> Column:
    """Return the sum of a group's non-null values, or 0 if there are none."""
    return coalesce(F.sum(column), lit(0.0))


def stable_mean(column: Column | str) -> Column:
    """Return a group's mean, with no floating-point error when all values are equal."""
    return when(F.min(column) == F.max(column), F.min(column)).otherwise(avg(column))


def stable_std(column: Column | str) -> Column:
    """Return a group's sample standard deviation, exactly 0 when all values are equal.

    Merging partial aggregates can otherwise leave a rounding error of about 1e-15, which a z-score would divide by.
    """
    return stddev_samp(column) * indicator(F.min(column) < F.max(column))


def approximate_quantiles(
    column: Column | str, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Return an array of a group's observed values whose relative ranks are within `rank_error` of `probabilities`.

    The sketch uses a quarter of the allowed error, leaving headroom for the error introduced by merging sketches.
    """
    return percentile_approx(column, list(probabilities), round(4 / rank_error))
