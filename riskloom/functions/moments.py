"""Mergeable summary statistics: count, sum, mean, sum of squared deviations (M2), min and max.

A summary is a struct, or null for empty input. Merging follows Chan, Golub and LeVeque (1979), which keeps the
standard deviation accurate when it is tiny relative to the mean, and exactly 0 when all values are equal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    var_pop,
    when,
)

from riskloom.functions.stats import indicator, stable_mean

MOMENTS_TYPE = "struct<n: bigint, sum: double, mean: double, squares: double, low: double, high: double>"


def compute_moments(column: Column | str) -> Column:
    """Aggregate the non-null values into a summary struct."""
    count = F.count(column)
    min_value = F.min(column)
    max_value = F.max(column)
    m2 = var_pop(column) * count * indicator(min_value < max_value)
    return when(
        count > 0,
        summary(count, F.sum(column), stable_mean(column), m2, min_value, max_value),
    )


def summary(
    n: Column,
    total: Column,
    mean: Column,
    m2: Column,
    min_value: Column,
    max_value: Column,
) -> Column:
    fields = {
        "n": n,
        "sum": total,
        "mean": mean,
        "squares": m2,
        "low": min_value,
        "high": max_value,
    }
    return struct(*[value.alias(name) for name, value in fields.items()])


def merge(left: Column, right: Column) -> Column:
    """Merge two summaries, treating null as empty."""
    n = left["n"] + right["n"]
    delta = right["mean"] - left["mean"]
    right_weight = right["n"] / n
    merged = summary(
        n,
        left["sum"] + right["sum"],
        left["mean"] + delta * right_weight,
        left["squares"] + right["squares"] + delta * delta * left["n"] * right_weight,
        least(left["low"], right["low"]),
        greatest(left["high"], right["high"]),
    )
    return when(left.isNull(), right).when(right.isNull(), left).otherwise(merged)


def merge_moments(summaries: Column) -> Column:
    """Merge an array of summaries."""
    return aggregate(summaries, lit(None).cast(MOMENTS_TYPE), merge)


def sample_std(moments: Column) -> Column:
    """Return the sample standard deviation, or null for fewer than two values."""
    return when(moments["n"] > 1, sqrt(moments["squares"] / (moments["n"] - 1)))
