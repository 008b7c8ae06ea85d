"""Feature engineering for labelled history, where `time_s` is seconds since the export's first midnight.

Each transformation appends columns to a DataFrame with `amount` and non-null `row_id`, `user_id` and `time_s`.
Each user's rows are ordered by time, then by `row_id`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    lag,
    lit,
    size,
    sort_array,
    stddev_samp,
)

from riskloom.functions import risk
from riskloom.functions.clock import (
    SECONDS_PER_HOUR,
    elapsed_day_of_week,
    elapsed_hour_of_day,
)
from riskloom.functions.stats import indicator, interpolate, safe_divide, zscore
from riskloom.plans.timelines import Running, Timelines, running_sum
from riskloom.policy import HIGH_AMOUNT

# Sentinel gap, in seconds, for a user's first payment.
FIRST_PAYMENT_GAP = 999999.0
VERY_LOW_AMOUNT = 1
WEEKEND_DAYS = (5, 6)
RECENT_PAYMENTS = 5

TRAINING_FEATURES = (
    "hour_of_day",
    "day_of_week",
    "prev_trans_time",
    "time_since_last_trans",
    "rolling_mean_amount",
    "rolling_std_amount",
    "rolling_count_trans",
    "amount_zscore",
    "unusual_hour",
    "trans_in_last_hour",
    "high_amount_flag",
    "very_low_amount_flag",
    "merchant_risk_score",
    "location_risk_score",
    "pca_magnitude",
    "amount_velocity_interaction",
    "risk_time_interaction",
)


def training_features(history: DataFrame) -> DataFrame:
    """Add `TRAINING_FEATURES`: recent behaviour, flags, component risk scores and their interactions."""
    amount = col("amount")
    hour = elapsed_hour_of_day("time_s")
    unusual_hour = indicator(risk.is_outside_hours(hour, risk.UNUSUAL_HOUR))
    high_amount = indicator(amount > HIGH_AMOUNT)
    row_features = {
        "hour_of_day": hour,
        "day_of_week": elapsed_day_of_week("time_s"),
        "unusual_hour": unusual_hour,
        "high_amount_flag": high_amount,
        "very_low_amount_flag": indicator(amount < VERY_LOW_AMOUNT),
        "merchant_risk_score": risk.component_pair_risk("v1", "v2"),
        "location_risk_score": risk.component_pair_risk("v3", "v4"),
        "pca_magnitude": risk.component_magnitude(),
        "amount_velocity_interaction": amount * col("trans_in_last_hour"),
        "risk_time_interaction": unusual_hour * high_amount,
    }
    return (
        recent_behaviour(history)
        .withColumns(row_features)
        .select(*history.columns, *TRAINING_FEATURES)
    )


def recent_behaviour(history: DataFrame, lookback: int = RECENT_PAYMENTS) -> DataFrame:
    """Add rolling statistics over the user's previous `lookback` payments, and the current amount's z-score.

    `trans_in_last_hour` counts how many of those payments occurred less than an hour after the preceding one. For
    counts over a time-based window, see `velocity.trailing_velocity`.
    """

    def add_window_features(rows: DataFrame, user_window: WindowSpec) -> DataFrame:
        lookback_window = user_window.rowsBetween(-lookback, -1)
        aggregates = {
            "rolling_mean_amount": avg("amount"),
            "rolling_std_amount": stddev_samp("amount"),
            "rolling_count_trans": count("*"),
            "trans_in_last_hour": F.sum(
                indicator(col("time_since_last_trans") < SECONDS_PER_HOUR)
            ),
        }
        rolling_features = {
            name: aggregate.over(lookback_window)
            for name, aggregate in aggregates.items()
        }
        return _with_time_since_previous(rows, user_window).withColumns(
            rolling_features
        )

    # Look back one extra row to compute the time gap for the oldest payment in the window.
    rows = (
        _user_timelines(history, lookback + 1)
        .look_back(add_window_features, reads=["amount"])
        .rows
    )
    return rows.withColumn(
        "amount_zscore", zscore("amount", "rolling_mean_amount", "rolling_std_amount")
    )


@dataclass(frozen=True)
class FeatureSet:
    """Reusable velocity, statistical and pattern features, computed separately or together in a single shuffle."""

    lookbacks: Sequence[int] = (5, 10, 30)
    gap_hours: Sequence[int] = (1, 6, 24)
    night_hour: float = risk.NIGHT_HOUR

    def __post_init__(self) -> None:
        if not self.lookbacks or min(self.lookbacks) < 1:
            raise ValueError(
                f"Lookbacks must be positive numbers of payments, got {self.lookbacks}."
            )

    def transform(self, history: DataFrame) -> DataFrame:
        """Add all three groups of features."""

        def add_window_features(rows: DataFrame, user_window: WindowSpec) -> DataFrame:
            return self._with_statistics(
                _with_time_since_previous(rows, user_window), user_window
            )

        timelines = _user_timelines(history, max(self.lookbacks)).look_back(
            add_window_features, reads=["amount"]
        )
        rows = self.patterns(timelines.running_with_ties(self._short_gaps()).rows)
        leading_cols = [
            *history.columns,
            "prev_trans_time",
            "time_since_last_trans",
            *self._short_gaps(),
        ]
        return rows.select(*leading_cols, *rows.drop(*leading_cols).columns)

    def velocity(self, history: DataFrame) -> DataFrame:
        """Add the time since the previous payment and `trans_in_last_<H>h`.

        The latter counts the user's payments, up to the current timestamp, made within H hours of the preceding one.
        """
        return (
            _user_timelines(history, 1)
            .look_back(_with_time_since_previous)
            .running_with_ties(self._short_gaps())
            .rows
        )

    def statistics(self, history: DataFrame) -> DataFrame:
        """Add the mean, standard deviation and maximum of the previous K amounts, and the current amount's z-score."""
        timelines = _user_timelines(history, max(self.lookbacks))
        return timelines.look_back(self._with_statistics, reads=["amount"]).rows

    def patterns(self, history: DataFrame) -> DataFrame:
        """Add the hour of day, weekend and night flags, and the amount bin. Assumes the export starts on a Monday."""
        hour = elapsed_hour_of_day("time_s")
        return history.withColumns(
            {
                "hour_of_day": hour,
                "is_weekend": indicator(
                    elapsed_day_of_week("time_s").isin(*WEEKEND_DAYS)
                ),
                "is_night": indicator(risk.is_outside_hours(hour, self.night_hour)),
                "amount_bin": risk.amount_bin(col("amount")),
            }
        )

    def _short_gaps(self) -> dict[str, Running]:
        gap = col("time_since_last_trans")
        return {
            f"trans_in_last_{hours}h": running_sum(
                indicator(gap <= hours * SECONDS_PER_HOUR)
            )
            for hours in self.gap_hours
        }

    def _with_statistics(self, rows: DataFrame, user_window: WindowSpec) -> DataFrame:
        columns = list(rows.columns)
        for lookback in self.lookbacks:
            lookback_window = user_window.rowsBetween(-lookback, -1)
            mean_col, std_col, max_col = (
                f"{stat}_amount_last_{lookback}" for stat in ("mean", "std", "max")
            )
            aggregates = {
                mean_col: avg("amount"),
                std_col: stddev_samp("amount"),
                max_col: F.max("amount"),
            }
            rows = rows.withColumns(
                {
                    name: aggregate.over(lookback_window)
                    for name, aggregate in aggregates.items()
                }
            )
            columns += [
                mean_col,
                std_col,
                max_col,
                zscore("amount", mean_col, std_col).alias(f"amount_zscore_{lookback}"),
            ]
        return rows.select(*columns)


def rolling_percentiles(
    history: DataFrame,
    lookback: int = 30,
    percentiles: Sequence[int] = (25, 50, 75, 95),
) -> DataFrame:
    """Add exact percentiles `p<percentile>` of the user's previous `lookback` amounts, a baseline robust to outliers.

    `n_prior` is the number of those amounts and `share_below` is the fraction strictly below the current amount.
    """

    def add_prior_amounts(rows: DataFrame, user_window: WindowSpec) -> DataFrame:
        recent_amounts = collect_list("amount").over(
            user_window.rowsBetween(-lookback, -1)
        )
        return rows.withColumn("_prior", sort_array(recent_amounts))

    prior_amounts = col("_prior")
    columns = {
        "n_prior": size(prior_amounts).cast("long"),
        **{
            f"p{percentile}": _percentile_of_sorted(prior_amounts, percentile / 100)
            for percentile in percentiles
        },
        "share_below": safe_divide(
            size(F.filter(prior_amounts, lambda x: x < col("amount"))),
            size(prior_amounts),
        ),
    }
    rows = (
        _user_timelines(history, lookback)
        .look_back(add_prior_amounts, reads=["amount"])
        .rows
    )
    return rows.withColumns(columns).drop("_prior")


def _percentile_of_sorted(values: Column, fraction: float) -> Column:
    rank = fraction * (size(values) - 1)
    lower_index = floor(rank).cast("int")
    upper_index = ceil(rank).cast("int")
    return interpolate(
        get(values, lower_index), get(values, upper_index), rank - lower_index
    )


def _user_timelines(history: DataFrame, lookback: int) -> Timelines:
    return Timelines.of(history, ["user_id"], ["time_s", "row_id"], lookback)


def _with_time_since_previous(rows: DataFrame, user_window: WindowSpec) -> DataFrame:
    previous_time = lag("time_s").over(user_window)
    gap = coalesce(col("time_s") - previous_time, lit(FIRST_PAYMENT_GAP))
    return rows.withColumns(
        {"prev_trans_time": previous_time, "time_since_last_trans": gap}
    )
