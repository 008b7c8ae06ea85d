"""Exact cumulative distributions and zero-filled histograms."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    floor,
    isnull,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
    zeroifnull,
)

from riskloom.functions.stats import approximate_quantiles
from riskloom.plans.skew import limit_partitions
from riskloom.plans.timelines import Extent, Timelines, running_sum
from riskloom.workspace import materialize

_SKETCH_ERROR = 0.002


def cumulative_counts(
    df: DataFrame, keys: Sequence[str], column: str, counts: Mapping[str, Column]
) -> DataFrame:
    """Return cumulative counts per key and distinct value of `column`, for exact quantiles and ranking curves.

    Each named aggregate in `counts` produces three columns: `<name>` for this value, `<name>_below` for the
    key's smaller values, and `<name>_total` for all of the key's values.
    """
    aggregates = [count.alias(name) for name, count in counts.items()]
    value_counts = materialize(df.groupBy(*keys, column).agg(*aggregates), "tallies")
    measures = {}
    for name in counts:
        measures[f"{name}_below"] = running_sum(name, Extent.BEFORE_ROW)
        measures[f"{name}_total"] = running_sum(name, Extent.WHOLE_KEY)
    return Timelines.of(value_counts, keys, [column]).running(measures).rows


def value_ranks(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Sequence[float]
) -> DataFrame:
    """Return the cumulative counts `n`, `n_below` and `n_total` that `value_at` uses for exact quantiles.

    A quantile sketch gives an interval around each of the `quantiles`. Values outside all intervals are clamped to
    the upper bound of the interval below, which preserves ranks within intervals, so few distinct values are
    shuffled and sorted. The bounds are broadcast, so `keys` must have low cardinality, such as classes or features.
    """
    probabilities = [
        min(max(q + sign * 2 * _SKETCH_ERROR, 0), 1)
        for q in sorted(quantiles)
        for sign in (-1, 1)
    ]
    approx_bounds = approximate_quantiles(
        column, [float(p) for p in probabilities], _SKETCH_ERROR
    )
    # Positions are rounded, so each interval must also extend two rows beyond the sketch's error.
    has_enough_rows = F.count("*") * _SKETCH_ERROR >= 2
    bounds = (
        limit_partitions(df)
        .groupBy(*keys)
        .agg(when(has_enough_rows, approx_bounds).alias("_ends"))
    )

    clamped = when(isnull("_ends"), col(column))
    for index in reversed(range(0, len(probabilities), 2)):
        clamped = clamped.when(
            col(column) >= col("_ends")[index], least(column, col("_ends")[index + 1])
        )
    clamped_df = df.join(broadcast(bounds), list(keys)).select(
        *keys, clamped.otherwise(float("-inf")).alias(column)
    )
    return cumulative_counts(clamped_df, keys, column, {"n": F.count("*")})


def value_at(column: str, position: Column) -> Column:
    """Return an aggregate over `value_ranks` that selects the key's value at the zero-based sorted `position`.

    The position must correspond to one of the quantiles passed to `value_ranks`.
    """
    return F.max(when(col("n_below") <= position, col(column)))


def equal_width_bin(
    value: Column, low: Column, high: Column, bins: Column | int
) -> Column:
    """Return the value's bin index between `low` and `high`, or 0 for an empty range. The last bin includes `high`."""
    bin_index = least(floor(bins * (value - low) / (high - low)), lit(bins - 1))
    return when(high > low, bin_index).otherwise(0).cast("int")


def histogram(
    df: DataFrame,
    keys: Sequence[str],
    bin_index: Column,
    bins: Column | int,
    counts: Mapping[str, Column],
) -> DataFrame:
    """Aggregate `counts` per key and `bin`, zero-filling empty bins for each key present in `df`."""
    counts_struct = struct(*[count.alias(name) for name, count in counts.items()])
    non_empty_bins = df.groupBy(*keys, bin_index.alias("bin")).agg(
        counts_struct.alias("tally")
    )
    counts_by_bin = map_from_entries(collect_list(struct("bin", "tally")))
    return (
        non_empty_bins.groupBy(*keys)
        .agg(counts_by_bin.alias("by_bin"))
        .withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
        .select(
            *keys,
            "bin",
            *[
                zeroifnull(col("by_bin")[col("bin")][name]).alias(name)
                for name in counts
            ],
        )
    )
