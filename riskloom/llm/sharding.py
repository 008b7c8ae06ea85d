"""Byte-balanced sharding using histogram sort.

Rows are ordered by a key whose high bits hash the group and whose low bits hash the id. Each splitter is refined
by computing the exact cumulative bytes at 256 probes within its key range, until one probe is close enough to the
target. This search reads only keys and sizes; the full rows are shuffled once.
"""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from riskloom.llm.frames import long_array_literal, unique_column_name, working_tables
from riskloom.plans.skew import get_shuffle_partitions

_GROUP_BITS = 40
_MEMBER_BITS = 22
_PROBE_BITS = 8


class _Splitter(NamedTuple):
    """A boundary key, with the total bytes and row count of all smaller keys."""

    key: int
    size: int
    rows: int


class _KeyRange(NamedTuple):
    low: _Splitter
    high: _Splitter

    def nearest(self, target: Fraction) -> _Splitter:
        return min(self, key=lambda bound: abs(bound.size - target))


def stored_size(text_col: str = "text") -> Column:
    """Return the text's size in UTF-8 bytes (zero if null), plus one byte for the trailing separator."""
    return zeroifnull(octet_length(text_col)).cast("bigint") + 1


def shard_by_bytes(
    docs: DataFrame,
    shards: int = 16,
    tolerance: float = 0.01,
    size: Column | None = None,
    group: Column | str = "text",
) -> DataFrame:
    """Add `shard` and `slot` (a contiguous, zero-based index within the shard), replacing columns of the same name.

    Each shard's total `size` (`stored_size` by default) differs from the mean by at most `tolerance` times the
    mean or the size of the largest row, whichever is greater. Rows in the same `group` are adjacent and share a
    shard unless that would violate this bound. The result is independent of partitioning. `docs` is read twice.

    Null texts form one group. Rows with the same `group` and `doc_id` share a key, so they stay together, get slots
    in arbitrary order and count as a single row for the bound. Small inputs may leave some shards empty.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    spark = docs.sparkSession
    id_hash = shiftrightunsigned(xxhash64("doc_id"), 64 - _MEMBER_BITS)
    key = (
        shiftleft(shiftrightunsigned(xxhash64(group), 64 - _GROUP_BITS), _MEMBER_BITS)
        + id_hash
    )
    size = stored_size() if size is None else zeroifnull(size).cast("bigint")
    with working_tables(spark, "sharding") as materializer:
        key_sizes = materializer(docs.select(key.alias("key"), size.alias("size")))
        shard_starts, partition_starts = _find_splitters(
            key_sizes,
            shards,
            math.ceil(get_shuffle_partitions(spark) / shards),
            tolerance,
        )

    shard_ids = [bisect_right(shard_starts, start) - 1 for start in partition_starts]
    slot_offsets = [
        start.rows - shard_starts[i].rows
        for start, i in zip(partition_starts, shard_ids, strict=True)
    ]
    key_col = unique_column_name(docs, "key")
    partition_col = unique_column_name(docs, "part")
    assigned = _with_range_partition(
        docs.withColumn(key_col, key),
        key_col,
        partition_col,
        [start.key for start in partition_starts[1:]],
    )
    row_index = (
        row_number().over(Window.partitionBy(partition_col).orderBy(key_col, "doc_id"))
        - 1
    )
    shard, slot_offset = (
        long_array_literal(values)[col(partition_col)]
        for values in (shard_ids, slot_offsets)
    )
    shuffled = assigned.repartitionById(len(partition_starts), partition_col)
    return shuffled.withColumns(
        {"shard": shard.cast("int"), "slot": slot_offset + row_index}
    ).drop(key_col, partition_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `shard_by_bytes` to a new Parquet table, partitioned by shard with files in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _find_splitters(
    key_sizes: DataFrame, shards: int, partitions_per_shard: int, tolerance: float
) -> tuple[list[_Splitter], list[_Splitter]]:
    """Return the start boundaries of the shards and of the partitions they are split into for parallelism."""
    total_size, row_count, max_size = (
        value or 0
        for value in key_sizes.agg(F.sum("size"), count("*"), F.max("size")).first()
    )
    num_partitions = shards * partitions_per_shard
    targets = [Fraction(total_size * i, num_partitions) for i in range(num_partitions)]
    # A shard has two boundaries, so each gets half the tolerance. Partitions only need to be roughly balanced.
    max_errors = [
        tolerance * total_size / shards / 2,
        *[total_size / num_partitions / 8] * (partitions_per_shard - 1),
    ] * shards
    range_bits = _GROUP_BITS + _MEMBER_BITS
    key_ranges = [
        _KeyRange(_Splitter(0, 0, 0), _Splitter(2**range_bits, total_size, row_count))
    ] * num_partitions

    def needs_refinement(i: int) -> bool:
        error = abs(key_ranges[i].nearest(targets[i]).size - targets[i])
        return error > max_errors[i] and (
            range_bits > _MEMBER_BITS or error > max_size / 2
        )

    while range_bits and (
        pending := list(filter(needs_refinement, range(num_partitions)))
    ):
        bucket_bits = max(range_bits - _PROBE_BITS, 0)
        histograms = _compute_histograms(
            key_sizes, {key_ranges[i] for i in pending}, range_bits, bucket_bits
        )
        for i in pending:
            key_ranges[i] = next(
                bucket
                for bucket in histograms[key_ranges[i]]
                if bucket.high.size >= targets[i]
            )
        range_bits = bucket_bits
    splitters = [
        key_range.nearest(target)
        for key_range, target in zip(key_ranges, targets, strict=True)
    ]
    return sorted(splitters[::partitions_per_shard]), sorted(set(splitters))


def _compute_histograms(
    key_sizes: DataFrame, key_ranges: set[_KeyRange], range_bits: int, bucket_bits: int
) -> Mapping[_KeyRange, list[_KeyRange]]:
    """Split key ranges of `range_bits` bits into non-empty buckets of `bucket_bits` bits.

    Collects at most 256 rows per splitter.
    """
    by_prefix = {key_range.low.key >> range_bits: key_range for key_range in key_ranges}
    in_range = key_sizes.filter(
        f"shiftright(key, {range_bits}) IN ({', '.join(map(str, by_prefix))})"
    )
    bucket_stats = (
        in_range.groupBy(shiftright("key", bucket_bits))
        .agg(F.sum("size"), count("*"))
        .collect()
    )
    histograms = {key_range: [] for key_range in key_ranges}
    for prefix, size, row_count in sorted(bucket_stats):
        key_range = by_prefix[prefix >> (range_bits - bucket_bits)]
        low = histograms[key_range][-1].high if histograms[key_range] else key_range.low
        high = _Splitter(
            (prefix + 1) << bucket_bits, low.size + size, low.rows + row_count
        )
        histograms[key_range].append(
            _KeyRange(low._replace(key=prefix << bucket_bits), high)
        )
    return histograms


def _with_range_partition(
    df: DataFrame, key_col: str, output_col: str, splitters: Sequence[int]
) -> DataFrame:
    """Add a range partition id (the number of splitters <= the key) by binary search, with one projection per bit."""
    df = df.withColumn(output_col, lit(0))
    for bit in reversed(range(len(splitters).bit_length())):
        midpoint = get(
            long_array_literal(splitters[2**bit - 1 :: 2 ** (bit + 1)]), col(output_col)
        )
        df = df.withColumn(
            output_col,
            2 * col(output_col) + when(midpoint <= col(key_col), 1).otherwise(0),
        )
    return df
