"""Skew-resistant ordered windows that distribute hot keys across tasks.

A plain `Window.partitionBy(key).orderBy(time)` sorts all rows of a key in one task, and adaptive query execution
cannot split it. `Timelines` splits each hot key into consecutive segments, evaluates the window per segment,
and carries over state from earlier segments: either a few overlapping rows or aggregates of all preceding rows.
Results match those of the plain window, which is used directly when there are no hot keys.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    first,
    greatest,
    lit,
    row_number,
    shiftleft,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from riskloom.functions import moments
from riskloom.functions.clock import to_column
from riskloom.plans.skew import Cuts, find_split_points, get_shuffle_partitions

_SEGMENT = "_segment"
_BLOCK = "_block"
_OVERLAP = "_lead_in"
_CARRY = "_carry"


class Extent(Enum):
    """Upper bound of a window frame that starts at the key's first row."""

    BEFORE_ROW = -1
    THROUGH_ROW = Window.currentRow
    WHOLE_KEY = Window.unboundedFollowing


@dataclass(frozen=True)
class Running:
    """A running aggregate with a function that merges the partial results of two consecutive row ranges."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    extent: Extent

    def over(self, frame: Callable[[int, int], WindowSpec]) -> Column:
        return self.aggregate(self.value).over(
            frame(Window.unboundedPreceding, self.extent.value)
        )

    def continued(self, col_name: str) -> Column:
        """Merge the segment-local result in `col_name` with the aggregate carried over from other segments."""
        carry = col(_CARRY)[col_name]
        if self.extent is Extent.WHOLE_KEY:
            return self.combine(coalesce(carry["reached"], col(col_name)), lit(None))
        return self.combine(carry["earlier"], col(col_name))


def running_sum(value: Column | str, frame_end: Extent = Extent.THROUGH_ROW) -> Running:
    """Return a running sum that evaluates to 0 for an empty frame."""
    return Running(
        to_column(value), F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b), frame_end
    )


def running_count(frame_end: Extent = Extent.THROUGH_ROW) -> Running:
    return running_sum(lit(1), frame_end)


def running_max(value: Column | str, frame_end: Extent = Extent.THROUGH_ROW) -> Running:
    """Return a running maximum that evaluates to null for an empty frame."""
    return Running(to_column(value), F.max, greatest, frame_end)


@dataclass(frozen=True)
class Timelines:
    """Rows partitioned by `keys` and sorted by `order`. Chained operations share one shuffle and one sort."""

    labelled: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    depth: int = 0
    cuts: Cuts | None = None
    is_shuffled: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str], depth: int = 0
    ) -> "Timelines":
        """Detect the hot keys in `df` and split them into segments.

        `order_by` must be unique within a key. `depth` is the number of preceding rows that `look_back` may read.
        """
        split_points = find_split_points(df, keys, order_by, min_piece_rows=depth)
        if split_points:
            segment_id = when(split_points.is_hot(), col(_SEGMENT)).otherwise(
                F.hash(*keys)
            )
            df = split_points.count_passed(df, _SEGMENT).withColumn(
                _SEGMENT, segment_id
            )
        return cls(df, tuple(keys), tuple(order_by), depth, split_points)

    @property
    def rows(self) -> DataFrame:
        return self.labelled.drop(_SEGMENT)

    def look_back(
        self,
        transform: Callable[[DataFrame, WindowSpec], DataFrame],
        reads: Sequence[str] = (),
    ) -> "Timelines":
        """Add columns that depend on at most `depth` preceding rows. Prefer calling this first in a chain.

        `transform` receives the DataFrame and the ordered window to use. From preceding rows it may read only
        the key columns, the sort columns and the columns listed in `reads`.
        """
        window = self._segments().orderBy(*self.order)
        if not self.cuts:
            return self._followed_by(transform(self.labelled, window))
        reverse_row_number = row_number().over(
            self._segments().orderBy(*[desc(name) for name in self.order])
        )
        overlap_df = (
            self.labelled.filter(self.cuts.is_hot())
            .select(
                *self.keys,
                *self.order,
                *reads,
                _SEGMENT,
                reverse_row_number.alias(_OVERLAP)
            )
            .filter(col(_OVERLAP) <= self.depth)
            .withColumn(_SEGMENT, col(_SEGMENT) + 1)
        )
        transformed_df = transform(
            _repartition_by_segment(
                self.labelled.unionByName(overlap_df, allowMissingColumns=True)
            ),
            window,
        )
        return self._followed_by(
            transformed_df.filter(col(_OVERLAP).isNull()).drop(_OVERLAP)
        )

    def running(
        self, aggregates: Mapping[str, Running], within: Sequence[str] = ()
    ) -> "Timelines":
        """Add running aggregates per key, optionally partitioned further by the `within` columns."""
        frame = self._segments(*within).orderBy(*self.order).rowsBetween
        df = self._shuffled().withColumns(
            {name: agg.over(frame) for name, agg in aggregates.items()}
        )
        df = self._with_totals(df, self.labelled, aggregates, [*within, _SEGMENT])
        return self._followed_by(
            df.withColumns(
                {name: agg.continued(name) for name, agg in aggregates.items()}
            )
        )

    def running_with_ties(self, aggregates: Mapping[str, Running]) -> "Timelines":
        """Add running aggregates over a range frame, so rows that tie on the first sort column share a result.

        `Extent.BEFORE_ROW` requires that column to be an integer. If a split point falls among tied rows, they
        form a separate block and their result is computed from block-level aggregates only.
        """
        frame = self._segments().orderBy(self.order[0]).rangeBetween
        is_boundary_block = col(_BLOCK) % 2 == 1
        partial_cols, final_cols = {}, {}
        for name, agg in aggregates.items():
            partial_cols[name] = replace(
                agg, value=when(~is_boundary_block, agg.value)
            ).over(frame)
            boundary_value = agg.combine(col(_CARRY)[name]["reached"], lit(None))
            final_cols[name] = when(is_boundary_block, boundary_value).otherwise(
                agg.continued(name)
            )
        df = self._with_blocks(self._shuffled()).withColumns(partial_cols)
        df = self._with_totals(
            df, self._with_blocks(self.labelled), aggregates, [_BLOCK]
        )
        return self._followed_by(df.withColumns(final_cols).drop(_BLOCK))

    def prior_moments(self, output_col: str, value_col: str) -> "Timelines":
        """Add the `moments` summary of `value_col` over all preceding rows with the same key."""
        prior_window = (
            self._segments()
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        agg_funcs = (count, F.sum, var_pop, F.min, F.max)
        stats = struct(
            *[
                func(value_col).over(prior_window).alias(func.__name__)
                for func in agg_funcs
            ]
        )
        n, total, variance, min_value, max_value = (
            col(output_col)[func.__name__] for func in agg_funcs
        )
        mean = when(min_value == max_value, min_value).otherwise(total / n)
        partial_moments = when(
            n > 0, moments.summary(n, total, mean, variance * n, min_value, max_value)
        )
        df = (
            self._shuffled()
            .withColumn(output_col, stats)
            .withColumn(output_col, partial_moments)
        )
        if self.cuts:
            df = self._with_carry(
                df,
                self.labelled,
                [_SEGMENT],
                moments.compute_moments(value_col),
                _earlier_moments,
            )
            df = df.withColumn(output_col, moments.merge(col(_CARRY), col(output_col)))
        return self._followed_by(df)

    def _followed_by(self, df: DataFrame) -> "Timelines":
        return replace(self, labelled=df.drop(_CARRY), is_shuffled=True)

    def _shuffled(self) -> DataFrame:
        return (
            _repartition_by_segment(self.labelled)
            if self.cuts and not self.is_shuffled
            else self.labelled
        )

    def _segments(self, *within: str) -> WindowSpec:
        return Window.partitionBy(
            *self.keys, *([_SEGMENT] if self.cuts else []), *within
        )

    def _with_blocks(self, df: DataFrame) -> DataFrame:
        """Add a block ID: odd for rows that tie with a split point, even for the ranges between split points."""
        if not self.cuts:
            return df.withColumn(_BLOCK, lit(0))
        segment_id = col(_SEGMENT)
        block_id = coalesce(
            2 * self.cuts.first_tied(segment_id) + 1, shiftleft(segment_id, 1)
        )
        return df.withColumn(_BLOCK, when(self.cuts.is_hot(), block_id).otherwise(0))

    def _with_totals(
        self,
        df: DataFrame,
        source_df: DataFrame,
        aggregates: Mapping[str, Running],
        segment_cols: Sequence[str],
    ) -> DataFrame:
        """Add each aggregate over the preceding segments (`earlier`) and those up to its frame end (`reached`)."""

        def build_carry_struct(
            name: str, preceding_total: Column, frame_total: Column
        ) -> Column:
            return struct(
                preceding_total.alias("earlier"), frame_total.alias("reached")
            ).alias(name)

        def accumulate(totals: Column, window: WindowSpec) -> Column:
            fields = []
            for name, agg in aggregates.items():
                frame_agg = replace(agg, value=totals[name])
                preceding_agg = replace(frame_agg, extent=Extent.BEFORE_ROW)
                fields.append(
                    build_carry_struct(
                        name,
                        preceding_agg.over(window.rowsBetween),
                        frame_agg.over(window.rowsBetween),
                    )
                )
            return struct(*fields)

        if not self.cuts:
            return df.withColumn(
                _CARRY,
                struct(
                    *[
                        build_carry_struct(name, lit(None), lit(None))
                        for name in aggregates
                    ]
                ),
            )
        totals = struct(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        return self._with_carry(df, source_df, segment_cols, totals, accumulate)

    def _with_carry(
        self,
        df: DataFrame,
        source_df: DataFrame,
        segment_cols: Sequence[str],
        agg_expr: Column,
        accumulate: Callable[[Column, WindowSpec], Column],
    ) -> DataFrame:
        """Aggregate each hot-key segment of `source_df`, accumulate across segments, and join the result to `df`.

        The last of `segment_cols` is the segment or block ID; any others are additional grouping columns.
        """
        *partition_cols, order_col = group_cols = [*self.keys, *segment_cols]
        join_key = struct(*group_cols).alias("_address")
        carry_df = (
            source_df.filter(self.cuts.is_hot())
            .groupBy(*group_cols)
            .agg(agg_expr.alias("_summary"))
            .select(
                join_key,
                accumulate(
                    col("_summary"),
                    Window.partitionBy(*partition_cols).orderBy(order_col),
                ).alias(_CARRY),
            )
        )
        # Without extra grouping columns there are at most three rows per split point, so broadcasting is safe.
        lookup_df = broadcast(carry_df) if len(segment_cols) == 1 else carry_df
        return (
            df.select("*", join_key)
            .join(lookup_df, "_address", "left")
            .drop("_address")
        )


def _repartition_by_segment(df: DataFrame) -> DataFrame:
    """Assign consecutive segments to consecutive partitions; hashing could put several large ones in one partition."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), _SEGMENT)


def _earlier_moments(segment: Column, window: WindowSpec) -> Column:
    """Merge the moments of preceding segments, shifting by the first mean to avoid catastrophic cancellation."""
    prior_window = window.rowsBetween(Window.unboundedPreceding, -1)
    origin = first(segment["mean"], ignorenulls=True).over(window)
    offset = segment["mean"] - origin
    n = F.sum(segment["n"]).over(prior_window)
    mean_offset = F.sum(segment["n"] * offset).over(prior_window) / n
    shifted_sum_squares = F.sum(
        segment["squares"] + segment["n"] * offset * offset
    ).over(prior_window)
    merged_moments = moments.summary(
        n,
        F.sum(segment["sum"]).over(prior_window),
        origin + mean_offset,
        greatest(shifted_sum_squares - n * mean_offset * mean_offset, lit(0.0)),
        F.min(segment["low"]).over(prior_window),
        F.max(segment["high"]).over(prior_window),
    )
    return when(n > 0, merged_moments)
