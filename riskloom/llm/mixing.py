"""Mix sources to target weights using only Spark SQL functions.

Each document is hashed to a position from 0 to 1, and each source is divided into blocks of equal-width position
ranges. A source's target is converted to an exact block quota. A binary tree over the output shards splits the
quotas with a multivariate hypergeometric sample at each node, so shards are composed as if all blocks had been
globally shuffled and then split. Each shard receives a range of draw indexes, which a permutation maps to blocks
unique to that shard. The texts go through a single Spark shuffle and are randomly ordered within each shard.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from riskloom.functions.draws import shuffle_key, uniform
from riskloom.llm.frames import Materializer, let, working_tables
from riskloom.llm.text import word_count
from riskloom.plans.skew import broadcast_if_small, get_shuffle_partitions
from riskloom.sources.tables import quoted
from riskloom.workspace import materialize

SHARD_WORDS = 2**23
MIN_SHARDS = 16
BLOCKS_PER_SHARD = 256

# A prime larger than any quota, so multiplying by it modulo the quota permutes the draw indexes.
_STRIDE = 2_654_435_761
# A hypergeometric count deviates from its mean by more than this multiple of sqrt(draws) with probability below 1e-21.
_SUPPORT_STDDEVS = 5
_POSITION_EPSILON = 2.0**-53


@dataclass(frozen=True)
class Mixture:
    """`sources` has `source`, `weight`, `source_size` and `target`. `rows` has one row per sampled document copy."""

    sources: DataFrame
    rows: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_epochs: float = 2,
    size: Column | None = None,
    num_shards: int | None = None,
    seed: int = 0,
) -> Mixture:
    """Sample `budget` times the corpus size from its sources in proportion to `weights` (`source`, `weight`).

    Each source is capped at `max_epochs` times its size, and any excess is redistributed to the others by weight.
    Documents are never split and repeat only after their whole source has been used, so a source misses its target
    by at most half a document. `size` defaults to the word count of `text`, and `num_shards` to one per eight
    million words. Output rows have the columns of `docs`, `epoch` (the zero-based copy index) and `shard`, and are
    shuffled within each shard; input columns with these two names are replaced. The same rows and seed produce the
    same mixture on any cluster.

    A null source is treated as a regular source. Sources without a positive weight or without words contribute no
    rows. A null size counts as 0. Rows of one source with the same `doc_id`, including null, are sampled together.
    """
    if budget < 0 or max_epochs <= 0 or (num_shards is not None and num_shards < 1):
        raise ValueError(
            "The budget must not be negative, and epochs and shards must be positive."
        )
    spark = docs.sparkSession
    sampling_cols = struct("source").alias("origin"), uniform(
        "place", seed, "doc_id"
    ).alias("place")
    with working_tables(spark, "mixing") as materialize_temp:
        doc_sizes = materialize_temp(
            docs.select(
                *sampling_cols,
                zeroifnull(word_count("text") if size is None else size).alias("size"),
            )
        )
        sources = materialize(
            _with_epoch_cutoff(
                _compute_source_targets(doc_sizes, weights, budget, max_epochs),
                doc_sizes,
                materialize_temp,
            ),
            "sources",
        )
    source_count, total_target = sources.agg(
        F.count("*"), zeroifnull(F.sum("target"))
    ).first()
    num_shards = num_shards or max(
        MIN_SHARDS, math.ceil(round(total_target) / SHARD_WORDS)
    )
    quotas = _compute_block_quotas(
        sources,
        block_size=max(1, round(total_target) // (num_shards * BLOCKS_PER_SHARD)),
    )
    shard_assignments = materialize(
        assign_blocks_to_shards(quotas, num_shards, seed), "blocks"
    )

    passthrough_cols = [
        name for name in docs.columns if name.lower() not in ("epoch", "shard")
    ]
    copy_count = col("passes") + (col("place") < col("cutoff")).cast("int")
    rows = (
        docs.select(struct(*map(quoted, passthrough_cols)).alias("row"), *sampling_cols)
        .join(broadcast_if_small(quotas, source_count), "origin")
        .filter(copy_count > 0)
        .withColumn("epoch", explode(sequence(lit(0), copy_count - 1)))
        .withColumn(
            "block", col("epoch") * col("blocks") + floor(col("place") * col("blocks"))
        )
        .join(
            broadcast_if_small(shard_assignments, shard_assignments.count()),
            ["source_number", "block"],
        )
        .repartitionById(min(num_shards, get_shuffle_partitions(spark)), "shard")
        .sortWithinPartitions("shard", shuffle_key("order", seed, "place", "epoch"))
    )
    report = sources.select("origin.source", "weight", "source_size", "target")
    return Mixture(report, rows.select("row.*", "epoch", "shard"))


def assign_blocks_to_shards(
    quotas: DataFrame, num_shards: int, seed: int = 0
) -> DataFrame:
    """Assign each source's `quota` of blocks to equal-sized shards, returning `source_number`, `block` and `shard`.

    Each tree node is one row, holding a range of draw indexes for every source with blocks in that node.
    """
    full_range = _draw_range_struct(
        col("source_number"), col("quota"), lit(0).cast("bigint"), col("quota")
    )
    nodes = quotas.agg(sort_array(collect_list(full_range)).alias("ranges"))
    nodes = nodes.select(
        lit(0).alias("shard"), lit(num_shards).alias("width"), "ranges"
    )
    for depth in range(1, (num_shards - 1).bit_length() + 1):
        nodes = nodes.select(inline(_split_node(seed))).filter("width > 0")
        if depth % 6 == 0:
            nodes = nodes.repartition(
                get_shuffle_partitions(quotas.sparkSession), "shard"
            )
    draws = nodes.select("shard", inline("ranges"))
    draws = draws.withColumn(
        "draw", explode(sequence("first", col("first") + col("count") - 1))
    )
    offset = pmod(shuffle_key("turn", seed, "source_number"), "quota")
    return draws.select(
        "source_number",
        ((col("draw") * _STRIDE + offset) % col("quota")).alias("block"),
        "shard",
    )


def sample_hypergeometric(
    successes: Column, population: Column, draws: Column, key: Column
) -> Column:
    """Sample the success count in `draws` draws without replacement from a `population` containing `successes`.

    The result is deterministic for a given `key`. Uses the Gumbel-max trick, accumulating log probabilities from
    the probability ratios of consecutive counts.
    """
    mean = successes.cast("double") * draws / greatest(population, lit(1))
    max_deviation = _SUPPORT_STDDEVS * sqrt(least(successes, draws))
    low = greatest(lit(0), successes + draws - population, floor(mean - max_deviation))
    high = least(successes, draws, ceil(mean + max_deviation))

    def make_state(log_odds: Column, best: Column) -> Column:
        return struct(log_odds.alias("log_odds"), best.alias("best"))

    def make_candidate(value: Column, count: Column) -> Column:
        return struct(value.alias("value"), count.alias("count"))

    def update_state(acc: Column, count: Column) -> Column:
        gumbel_score = acc["log_odds"] - log(-log(uniform("gumbel", 0, key, count)))
        ratio = (
            (successes - count)
            / (count + 1)
            * (draws - count)
            / (population - successes - draws + count + 1)
        )
        return make_state(
            acc["log_odds"] + log(ratio),
            greatest(acc["best"], make_candidate(gumbel_score, count)),
        )

    initial_state = make_state(lit(0.0), make_candidate(lit(-math.inf), low))
    return aggregate(sequence(low, high), initial_state, update_state)["best"]["count"]


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, subject to per-source caps. The global windows cover only one row per source.

    Sources reach their caps in order of size-to-weight ratio. For each source, assuming that only the preceding
    sources are capped gives a candidate allocation per unit of weight. The largest candidate is the correct one.
    """
    source_weights = weights.groupBy(struct("source").alias("origin")).agg(
        F.sum("weight").alias("weight")
    )
    sources = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "origin", "left")
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    weight = col("weight")
    cap = when(weight > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    window = Window.orderBy(try_divide("source_size", weight), "origin")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_caps = zeroifnull(
        F.sum(cap).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(window) + weight
    )
    unit_allocation = try_divide(
        F.sum("source_size").over(full_window) * float(budget) - preceding_caps,
        remaining_weight,
    )
    return sources.withColumn("amount", unit_allocation).select(
        *sources.columns,
        least(cap, weight * F.max("amount").over(full_window)).alias("target"),
        row_number().over(window).alias("source_number"),
    )


def _with_epoch_cutoff(
    sources: DataFrame, doc_sizes: DataFrame, materialize_temp: Materializer
) -> DataFrame:
    """Add each source's full epoch count (`passes`) and the position where a partial epoch meets its target (`cutoff`).

    Size totals per position bucket locate the cutoff's bucket, so only one small bucket per source is sorted.
    """
    full_epochs = zeroifnull(floor(try_divide("target", "source_size"))).cast("int")
    sources = materialize_temp(
        sources.withColumns(
            {
                "passes": full_epochs,
                "wanted": col("target") - full_epochs * col("source_size"),
            }
        )
    )
    doc_sizes = doc_sizes.withColumn(
        "bucket", floor(col("place") * get_shuffle_partitions(doc_sizes.sparkSession))
    )

    def find_cutoff_group(df: DataFrame, group_col: str) -> DataFrame:
        totals = df.groupBy("origin", "wanted", group_col).agg(
            F.sum("size").alias("size")
        )
        preceding_size = F.sum("size").over(
            Window.partitionBy("origin").orderBy(group_col)
        ) - col("size")
        return totals.withColumn("wanted", col("wanted") - preceding_size).filter(
            "wanted > 0 AND wanted <= size"
        )

    buckets = doc_sizes.groupBy("origin", "bucket").agg(F.sum("size").alias("size"))
    cutoff_buckets = materialize_temp(
        find_cutoff_group(buckets.join(sources, "origin"), "bucket").drop("size")
    )
    cutoff_docs = find_cutoff_group(
        doc_sizes.join(
            broadcast_if_small(cutoff_buckets, cutoff_buckets.count()),
            ["origin", "bucket"],
        ),
        "place",
    )
    cutoff = col("place") + when(
        2 * col("wanted") >= col("size"), _POSITION_EPSILON
    ).otherwise(0.0)
    return sources.join(
        cutoff_docs.select("origin", cutoff.alias("cutoff")), "origin", "left"
    ).fillna({"cutoff": 0.0})


def _compute_block_quotas(sources: DataFrame, block_size: int) -> DataFrame:
    num_blocks = ceil(col("source_size") / block_size)
    partial_epoch_blocks = when(
        col("cutoff") > 0, floor(col("cutoff") * num_blocks) + 1
    ).otherwise(0)
    quota = (col("passes") * num_blocks + partial_epoch_blocks).alias("quota")
    quotas = sources.select(
        "origin", "source_number", "passes", "cutoff", num_blocks.alias("blocks"), quota
    )
    return quotas.filter("quota > 0")


def _split_node(seed: int) -> Column:
    """Split a node into two children, sampling the left child's blocks without replacement, one source at a time."""
    shard = col("shard")
    width = col("width")
    ranges = col("ranges")
    left_width = shiftright(width, 1)

    def make_state(
        remaining_blocks: Column, remaining_draws: Column, left_counts: Column
    ) -> Column:
        return struct(
            remaining_blocks.alias("blocks"),
            remaining_draws.alias("wanted"),
            left_counts.alias("drawn"),
        )

    def sample_source(acc: Column, source: Column) -> Column:
        key = shuffle_key("split", seed, shard, width, source["source_number"])
        remaining_blocks = acc["blocks"] - source["count"]
        count = sample_hypergeometric(
            source["count"], acc["blocks"], acc["wanted"], key
        )
        return let(
            count,
            lambda n: make_state(
                remaining_blocks, acc["wanted"] - n, array_append(acc["drawn"], n)
            ),
        )

    def make_node(
        first_shard: Column, node_width: Column, node_ranges: Column
    ) -> Column:
        node_ranges = F.filter(node_ranges, lambda draw_range: draw_range["count"] > 0)
        return struct(
            first_shard.alias("shard"),
            node_width.alias("width"),
            node_ranges.alias("ranges"),
        )

    def get_left_range(source: Column, left_count: Column) -> Column:
        return _draw_range_struct(
            source["source_number"], source["quota"], source["first"], left_count
        )

    def get_right_range(source: Column, left_count: Column) -> Column:
        return _draw_range_struct(
            source["source_number"],
            source["quota"],
            source["first"] + left_count,
            source["count"] - left_count,
        )

    def make_children(left_counts: Column) -> Column:
        left = make_node(
            shard, left_width, zip_with(ranges, left_counts, get_left_range)
        )
        return array(
            left,
            make_node(
                shard + left_width,
                width - left_width,
                zip_with(ranges, left_counts, get_right_range),
            ),
        )

    total = aggregate(
        ranges["count"], lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    initial_state = make_state(
        total, floor(total * left_width / width), array().cast("array<bigint>")
    )
    return let(aggregate(ranges, initial_state, sample_source)["drawn"], make_children)


def _draw_range_struct(
    source_number: Column, quota: Column, start: Column, count: Column
) -> Column:
    fields = {
        "source_number": source_number,
        "quota": quota,
        "first": start,
        "count": count,
    }
    return struct(*[value.alias(name) for name, value in fields.items()])
