"""Utilities for detecting skewed keys and joining on them with salting."""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from riskloom.functions.stats import indicator

MIN_GROUP_ROWS_SETTING = "spark.riskloom.minRowsToSplit"
DEFAULT_MIN_GROUP_ROWS = 65_536
MAX_BROADCAST_ROWS = 1_000_000

_SEGMENTS_PER_TASK = 4
_SAMPLES_PER_SEGMENT = 32
_SALT = "_salt"
_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce to at most `get_shuffle_partitions` partitions to limit the partial sketches an aggregate merges."""
    return df.coalesce(get_shuffle_partitions(df.sparkSession))


def broadcast_if_small(
    df: DataFrame, row_count: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame of at most `max_rows` rows; leave larger ones to a shuffle join."""
    return broadcast(df) if row_count <= max_rows else df


@dataclass(frozen=True)
class Cuts:
    """Boundaries, in ascending order, that split a table's hot keys into segments.

    Each split point has the schema `layout`: the key columns followed by the sort columns. There are at most
    about four split points per shuffle partition regardless of table size, so they can be inlined in a query plan.
    """

    keys: tuple[str, ...]
    layout: StructType
    positions: tuple[Row, ...]
    key_hashes: tuple[int, ...]
    positions_as_json: tuple[str, ...]

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows whose key has a split point."""
        return xxhash64(*self.keys).isin(sorted(set(self.key_hashes)))

    def pieces(self) -> Column:
        """Return the number of segments for the row's key."""
        entries = ", ".join(
            f"{key_hash}L, {num_splits + 1}"
            for key_hash, num_splits in Counter(self.key_hashes).items()
        )
        return when(
            self.is_hot(), expr(f"map({entries})")[xxhash64(*self.keys)]
        ).otherwise(1)

    def count_passed(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a column with the number of split points at or before each row.

        Uses a binary search with one projection per bit of the result. Unlike a higher-order function, this
        supports whole-stage code generation.
        """
        df = df.withColumns(
            {
                output_col: lit(0),
                "_sought": struct(*self.layout.names).cast(self.layout),
            }
        )
        for bit in reversed(range(len(self.positions).bit_length())):
            midpoints = _struct_array(
                self.positions_as_json[2**bit - 1 :: 2 ** (bit + 1)], self.layout
            )
            in_upper_half = get(midpoints, col(output_col)) <= col("_sought")
            df = df.withColumn(
                output_col, shiftleft(output_col, 1).bitwiseOR(indicator(in_upper_half))
            )
        return df.drop("_sought")

    def first_tied(self, segment_id: Column) -> Column:
        """Return the index of the first split point matching the row's key and first sort column, or null.

        `segment_id` is the column added by `count_passed`. If any split point ties with the row, one of the two
        adjacent ones does, so only those are checked.
        """
        prefix_schema = self.layout[: len(self.keys) + 1]
        index_by_prefix = {}
        indices = [
            index_by_prefix.setdefault(point[: len(prefix_schema)], index)
            for index, point in enumerate(self.positions)
        ]
        prefixes = _struct_array(self.positions_as_json, prefix_schema)
        first_indices = from_json(lit(str(indices)), "array<int>")
        row_prefix = struct(*prefix_schema.names)
        adjacent_indices = (segment_id - 1, segment_id)
        return coalesce(
            *[
                when(get(prefixes, index) == row_prefix, get(first_indices, index))
                for index in adjacent_indices
            ]
        )


def find_split_points(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    min_piece_rows: int = 1,
) -> Cuts | None:
    """Return split points for keys that exceed the target segment size, or None if there are no such keys.

    Sampling only determines the boundaries, so it affects segment balance but never query results. If `order_by`
    is unique within a key, every segment of that key except the last has at least `min_piece_rows` rows.
    """
    spark = df.sparkSession
    row_count = df.count()
    target_segment_rows = max(
        int(spark.conf.get(MIN_GROUP_ROWS_SETTING, str(DEFAULT_MIN_GROUP_ROWS))),
        math.ceil(row_count / (_SEGMENTS_PER_TASK * get_shuffle_partitions(spark))),
    )
    if row_count <= target_segment_rows:
        return None

    stride = max(min(_SAMPLES_PER_SEGMENT, target_segment_rows), min_piece_rows)
    sample_df = df.select(*keys, *order_by).sample(
        min(1.0, stride / target_segment_rows), seed=0
    )
    row_index = (
        row_number().over(Window.partitionBy(*keys).orderBy(*keys, *order_by)) - 1
    )
    position = struct(*keys, *order_by)
    split_rows = (
        sample_df.withColumn("_is_cut", (row_index > 0) & (row_index % stride == 0))
        .filter("_is_cut")
        .select(position, xxhash64(*keys), to_json(position, _LOSSLESS_JSON_OPTIONS))
        .collect()
    )
    if not split_rows:
        return None
    sorted_nulls_first = sorted(
        split_rows, key=lambda row: [(value is not None, value) for value in row[0]]
    )
    return Cuts(
        tuple(keys),
        sample_df.schema.toNullable(),
        *zip(*sorted_nulls_first, strict=True),
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "left",
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a `lookup_df` with few rows per key, salting hot keys to spread them across tasks.

    Adaptive query execution cannot split a skewed join against an aggregate on the same key, the usual case here.
    Rows with hot keys are salted by a hash of `salt_by`, and only their lookup rows are replicated. Spark's own
    size check decides whether to broadcast `lookup_df`. If `df` is expensive to compute, pass a cheaper DataFrame
    with the same keys as `keyed_like` to use for skew detection.
    """
    split_points = find_split_points(
        df if keyed_like is None else keyed_like, join_keys
    )
    if split_points is None:
        return df.join(lookup_df, list(join_keys), how)
    cast_lookup_df = lookup_df.withColumns(
        {key: col(key).cast(split_points.layout[key].dataType) for key in join_keys}
    )
    replicated_df = cast_lookup_df.withColumn(
        _SALT, explode(sequence(lit(0), split_points.pieces() - 1))
    )
    salted_df = df.withColumn(_SALT, pmod(F.hash(salt_by), split_points.pieces()))
    return salted_df.join(replicated_df, [*join_keys, _SALT], how).drop(_SALT)


def _struct_array(json_rows: Sequence[str], schema: StructType) -> Column:
    """Build a constant array of structs with a single `from_json` call, regardless of its length."""
    return from_json(
        lit(f"[{','.join(json_rows)}]"), ArrayType(schema), _LOSSLESS_JSON_OPTIONS
    )
