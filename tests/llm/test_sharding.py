"""Shards are balanced by byte size, their slots are contiguous, and only oversized groups are split."""

import pytest
from pyspark.sql.functions import col, repeat, when

from riskloom.llm.queries import balanced_shards
from riskloom.llm.sharding import shard_by_bytes, stored_size, write_shards
from riskloom.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    are_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    to_indexed_pandas,
    get_query_plan,
    records,
    read_arrow_table,
)


def assert_shards_balanced_and_contiguous(rows, num_shards: int) -> None:
    totals = rows.groupby("shard")["size"].sum()
    assert list(totals.index) == list(range(num_shards))
    assert (totals - totals.mean()).abs().max() <= max(
        0.01 * totals.mean(), rows["size"].max()
    )
    assert all(
        sorted(shard_rows["slot"]) == list(range(len(shard_rows)))
        for _, shard_rows in rows.groupby("shard")
    )


def test_sample_documents_are_sharded_evenly_in_one_shuffle(spark, large_dir):
    sharded_df = balanced_shards(spark, large_dir)
    assert get_query_plan(sharded_df).count(") Exchange") == 1
    rows = to_indexed_pandas(sharded_df, "doc_id")
    assert_shards_balanced_and_contiguous(rows, 16)
    texts = to_indexed_pandas(read_arrow_table(large_dir, "documents"), "doc_id")[
        "text"
    ]
    assert list(rows["size"]) == [len(text.encode()) + 1 for text in texts]
    groups = rows.groupby("text_crc32").agg(
        shards=("shard", "nunique"), size=("size", "sum")
    )
    assert (groups["size"][groups["shards"] > 1] > rows["size"].max()).all()


def test_oversized_duplicate_group_is_split_independently_of_partitioning(spark):
    text = when(col("id") % 3 == 0, "the same text").otherwise(
        repeat(col("id").cast("string"), 3)
    )
    docs = (
        spark.range(30_000)
        .select(col("id").alias("doc_id"), text.alias("text"))
        .withColumn("size", stored_size())
    )
    sharded_df = shard_by_bytes(docs, shards=7)
    assert_shards_balanced_and_contiguous(to_indexed_pandas(sharded_df, "doc_id"), 7)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        assert_same_rows(shard_by_bytes(docs.repartition(3), shards=7), sharded_df)


@pytest.mark.parametrize("shards", [1, 50])
def test_edge_case_rows_are_assigned_slots_and_written(spark, tmp_path, shards):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [None, *range(7)] * 2), "slot"
    )
    write_shards(shard_by_bytes(docs, shards), str(tmp_path / "shards"))
    rows = records(spark.read.parquet(str(tmp_path / "shards")))
    assignments = {(row["shard"], row["slot"]) for row in rows}
    assert len(assignments) == 16 and all(
        slot == 0 or (shard, slot - 1) in assignments for shard, slot in assignments
    )
    assert max(assignments)[0] < shards and are_conflicting_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert shard_by_bytes(documents(spark, [])).count() == 0
