"""Source mixing meets its targets, assigns every block exactly once, and is independent of partitioning."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from riskloom.llm.mixing import (
    assign_blocks_to_shards,
    sample_hypergeometric,
    mix_sources,
)
from riskloom.llm.queries import assign_source_weights, source_mix
from riskloom.session import session_settings
from riskloom.sources.tables import create_local_df
from tests.llm.corpus import (
    are_conflicting_columns_preserved,
    documents,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_same_rows,
    to_indexed_pandas,
    get_query_plan,
    records,
    read_arrow_table,
)


def targets_by_redistribution(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[name] for name in capped
        )
        budget_per_weight = remaining_budget / sum(
            weight for name, weight in weights.items() if name not in capped
        )
        targets = {
            name: (
                2 * sizes[name] if name in capped else budget_per_weight * weights[name]
            )
            for name in sizes
        }
        if not (
            over_cap := {name for name in sizes if targets[name] > 2 * sizes[name]}
        ):
            return targets
        capped |= over_cap


def test_each_source_is_within_half_a_document_of_target(spark, data_dir):
    mix = to_indexed_pandas(source_mix(spark, data_dir), "doc_id").join(
        to_indexed_pandas(read_arrow_table(data_dir, "documents"), "doc_id"),
        how="outer",
    )
    assert list(mix["size"]) == [len(split_words(text)) for text in mix["text"]]
    sizes = mix.groupby("source")["size"].sum().to_dict()
    targets = targets_by_redistribution(
        sizes, {name: (3, 1, 2)[i % 3] for i, name in enumerate(sorted(sizes))}
    )
    for name, rows in mix.groupby("source"):
        copies = rows["taken"] / rows["size"]
        assert set(rows["source_size"]) == {sizes[name]}
        assert list(rows["target"]) == pytest.approx([targets[name]] * len(rows))
        assert abs(rows["taken"].sum() - targets[name]) <= rows["size"].max() / 2
        assert copies.max() <= min(2, copies.min() + 1)


def test_samples_follow_hypergeometric_distribution(spark):
    successes, population, draws = (lit(value).cast("bigint") for value in (12, 30, 20))
    counts = dict(
        spark.range(40_000)
        .groupBy(sample_hypergeometric(successes, population, draws, col("id")))
        .count()
        .collect()
    )
    assert set(counts) <= set(range(2, 13))
    for k in range(2, 13):
        probability = math.comb(12, k) * math.comb(18, 20 - k) / math.comb(30, 20)
        assert counts.get(k, 0) / 40_000 == pytest.approx(probability, abs=0.007)


@pytest.mark.parametrize("shards", [1, 7, 100])
def test_each_block_is_assigned_once_and_shards_are_balanced(spark, shards):
    quotas = {1: 5000, 2: 1, 3: 1234}
    assignments = assign_blocks_to_shards(
        create_local_df(spark, quotas.items(), "source_number int, quota bigint"),
        shards,
    ).collect()
    assert sorted(row[:2] for row in assignments) == [
        (source, block) for source in quotas for block in range(quotas[source])
    ]
    sizes = Counter(row["shard"] for row in assignments)
    assert (
        sorted(sizes) == list(range(shards))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )


def test_mix_of_edge_case_rows_is_independent_of_partitioning(spark):
    texts = [
        *(generate_words(seed, 10) for seed in range(300)),
        None,
        "",
        generate_words(1, 50_000),
        generate_words(2, 10),
    ]
    sources = [
        *["big", "big", None] * 100,
        "wordless",
        "wordless",
        "long",
        "unweighted",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, 3, *range(2, 304)], sources), "shard"
    )
    weights = create_local_df(
        spark,
        [("big", 1), (None, 1), ("wordless", 5), ("long", 20)],
        "source string, weight int",
    )
    mixture = mix_sources(docs, weights)
    rows = records(mixture.rows)
    source_counts = Counter(row["source"] for row in rows)
    assert source_counts == {
        "big": pytest.approx((1.5 * 53_010 - 2000) / 21 / 10, abs=1),
        None: 200,
        "long": 1,
    }
    assert are_conflicting_columns_preserved(rows)
    assert not any(
        operator in get_query_plan(mixture.rows) for operator in ("Python", "Arrow")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        assert_same_rows(mix_sources(docs.repartition(3), weights).rows, mixture.rows)


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    weights = assign_source_weights(
        documents(spark, [""] * 5, sources=[None, "é", "a", "Z", "a"])
    )
    assert dict(weights.collect()) == {"Z": 3, "a": 1, "é": 2, None: 3}


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert mix_sources(docs, assign_source_weights(docs)).rows.count() == 0
