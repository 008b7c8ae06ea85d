"""Row counts and amount totals over trailing time windows, computed in linear time.

Spark re-aggregates a sliding range frame for every row, which is quadratic for a hot key. Here each window total is
the difference of two running totals: one at the row's event time and one just before the window starts.
Amounts are summed digit by digit as integers, so the difference is exact regardless of values outside the window.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    floor,
    lit,
    log2,
    when,
    zeroifnull,
)

from riskloom.functions.stats import sum_columns
from riskloom.plans.skew import Cuts
from riskloom.plans.timelines import Timelines, running_sum

# Digits of this width can be summed over half a trillion rows before overflowing a 64-bit integer.
_DIGIT_BITS = 24
# A double has 53 significant bits, with place values ranging from 2^-1074 to 2^1023.
_SIGNIFICANT_BITS = 53
_LOWEST_BIT = -1074
_HIGHEST_BIT = 1023

RunningTotal = Callable[[str, int], Column]


def get_digit_exponents(df: DataFrame) -> list[int]:
    """Return the base-2 exponents of the digits `amount` may need, in descending order (about five, at most 88)."""
    amount_exponents = df.agg(collect_set(floor(log2(F.abs("amount"))))).first()[0]
    candidates = range(_LOWEST_BIT, _HIGHEST_BIT + 1, _DIGIT_BITS)
    return [
        exp
        for exp in reversed(candidates)
        if any(
            -_SIGNIFICANT_BITS - _DIGIT_BITS < exp - msb <= 1
            for msb in amount_exponents
        )
    ]


def trailing_totals(
    df: DataFrame,
    keys: Sequence[str],
    durations_us: Mapping[str, int],
    cuts: Cuts | None,
    agg_filter: Column | bool = True,
    output_filter: Column | bool = True,
    digit_exponents: Sequence[int] | None = None,
) -> DataFrame:
    """Return `keys`, `record_id`, and `count_<label>` and `amount_<label>` for each window in `durations_us`.

    `df` must contain `record_id` (unique within a key), `event_us` and `amount`. Each window covers the key's rows
    from `event_us` minus its duration in microseconds through `event_us`, inclusive. Only rows matching
    `agg_filter` are aggregated, and only rows matching `output_filter` are returned. `cuts` identifies the hot
    keys. If `df` is expensive to compute, pass `digit_exponents` obtained by calling `get_digit_exponents` on a
    cheaper DataFrame with the same amounts.
    """
    digit_exponents = (
        get_digit_exponents(df) if digit_exponents is None else digit_exponents
    )
    amount = when(lit(agg_filter), col("amount"))
    digit_scales = {
        f"_digit{index}": math.ldexp(1, exp)
        for index, exp in enumerate(digit_exponents)
    }
    digits = [
        (amount % (scale * 2**_DIGIT_BITS) / scale).cast("long").alias(name)
        for name, scale in digit_scales.items()
    ]
    flags = lit(output_filter).alias("_wanted"), lit(agg_filter).cast("long").alias(
        "_rows"
    )
    df = df.select(*keys, "record_id", "event_us", *flags, *digits)
    value_cols = ["_rows", *digit_scales]
    if cuts is None:
        totals_df = _totals_via_window_frames(df, keys, durations_us, value_cols)
    else:
        non_skewed_df = _totals_via_window_frames(
            df.filter(~cuts.is_hot()), keys, durations_us, value_cols
        )
        totals_df = non_skewed_df.unionByName(
            _totals_via_probe_rows(
                df.filter(cuts.is_hot()), keys, durations_us, value_cols
            )
        )

    output_cols = []
    for label, duration_us in durations_us.items():
        window_totals = {
            name: col(f"{name}_0") - col(f"{name}_{duration_us + 1}")
            for name in value_cols
        }
        total_amount = sum_columns(
            [
                lit(0.0),
                *(window_totals[name] * scale for name, scale in digit_scales.items()),
            ]
        )
        output_cols += [
            window_totals["_rows"].alias(f"count_{label}"),
            total_amount.alias(f"amount_{label}"),
        ]
    return totals_df.select(*keys, "record_id", *output_cols)


def _totals_via_window_frames(
    df: DataFrame,
    keys: Sequence[str],
    durations_us: Mapping[str, int],
    value_cols: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("event_us")

    def get_total(col_name: str, offset_us: int) -> Column:
        return zeroifnull(
            F.sum(col_name).over(
                window.rangeBetween(Window.unboundedPreceding, -offset_us)
            )
        )

    return (
        df.select(
            *keys,
            "record_id",
            "_wanted",
            *_running_total_columns(get_total, durations_us, value_cols),
        )
        .filter("_wanted")
        .drop("_wanted")
    )


def _totals_via_probe_rows(
    df: DataFrame,
    keys: Sequence[str],
    durations_us: Mapping[str, int],
    value_cols: Sequence[str],
) -> DataFrame:
    """Look up running totals using null-valued probe rows, since a window may start in another segment."""
    offsets = when(col("_wanted"), lit(_lookback_offsets(durations_us))).otherwise(
        lit([0])
    )
    probes_df = df.withColumn("_ago", explode(offsets)).withColumns(
        {
            "event_us": col("event_us") - col("_ago"),
            **{name: when(col("_ago") == 0, col(name)) for name in value_cols},
        }
    )
    timelines = Timelines.of(probes_df, keys, ["event_us", "record_id", "_ago"])
    totals_df = timelines.running_with_ties(
        {f"{name}_so_far": running_sum(name) for name in value_cols}
    ).rows

    def get_total(col_name: str, offset_us: int) -> Column:
        return F.max(when(col("_ago") == offset_us, col(f"{col_name}_so_far")))

    return (
        totals_df.filter("_wanted")
        .groupBy(*keys, "record_id")
        .agg(*_running_total_columns(get_total, durations_us, value_cols))
    )


def _lookback_offsets(durations_us: Mapping[str, int]) -> list[int]:
    return [0, *sorted({duration_us + 1 for duration_us in durations_us.values()})]


def _running_total_columns(
    get_total: RunningTotal, durations_us: Mapping[str, int], value_cols: Sequence[str]
) -> list[Column]:
    return [
        get_total(name, offset_us).alias(f"{name}_{offset_us}")
        for offset_us in _lookback_offsets(durations_us)
        for name in value_cols
    ]
