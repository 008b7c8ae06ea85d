"""Exact Jaccard self-join of word shingles by partitioning the token universe (based on Deng, Li, Wen and Feng).

Similar sets differ in at most H tokens. If the universe is hashed into more than H segments, they must match on some
segment, either exactly or up to a single token. The join has four stages:

1. Prefiltering. A document with more than H segment subsets unique to it cannot match and is pruned early. This
   covers most of a corpus and keeps those documents out of the much larger one-deletion index.
2. Probing. The remaining sets are deduplicated, and their subsets and one-deletion neighbourhoods are indexed. Each
   set allocates its H + 1 probe steps to the shortest posting lists, which avoids boilerplate.
3. Verification. Probed lists are pooled by their smallest node id, and exact intersections are computed in tiles of
   bounded size. Each tile emits a spanning forest rather than all matching pairs.
4. Merging. If a pool spans several tiles, sets outside its largest component are compared against the whole pool.
   A large cluster of near-duplicates therefore takes linear time, and only the sets outside it cost more.
"""

import hashlib
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    dense_rank,
    desc,
    explode,
    expr,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from riskloom.llm.components import (
    with_component,
    connected_components,
    local_connected_components,
)
from riskloom.llm.frames import Materializer, unique_column_name, working_tables
from riskloom.llm.repeats import (
    ensure_deterministic_order,
    is_repeated,
    mark_local_duplicates,
)
from riskloom.llm.shingles import SegmentScheme, ShingleSets
from riskloom.llm.text import slice_batch, slice_text_batches
from riskloom.workspace import materialize

TILE_TOKENS = 2**19

# Minimum weight of a set, in tokens. This bounds the number of sets per tile.
_MIN_WEIGHT = 512
_POSTING_LIST_KEYS = ["signature", "is_deletion"]
_INDEX_ENTRY_SCHEMA = "node bigint, weight bigint, signature bigint, is_deletion boolean, band int, segment int, spare int"
_SHINGLE_SET_SCHEMA = "doc_id bigint, text_hash bigint, n_shingles bigint, set_digest binary, shingles binary"


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_tokens: int = TILE_TOKENS,
) -> DataFrame:
    """Cluster documents whose shingle sets are linked, directly or transitively, by Jaccard similarity >= `threshold`.

    A shingle set holds the 64-bit hashes of all n-grams of `shingle_words` words, with A-Z lower-cased; a shorter
    text is a single shingle. Returns `doc_id`, `text_hash`, `n_shingles`, `component_id` (the cluster's smallest
    `doc_id`) and `is_representative` (true for the document with that id) for each input row. `tile_tokens` limits
    the tokens a task holds for each side of a comparison and does not affect the result.

    Texts that are null or have no words produce empty sets and never match. Duplicate rows are preserved. A null
    `doc_id` sorts last. Other columns are ignored.
    """
    if shingle_words < 1 or not 0.01 <= threshold <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the threshold must be from 0.01 to 1."
        )
    scheme = SegmentScheme(Fraction(threshold).limit_denominator(10_000))
    with working_tables(docs.sparkSession, "jaccard") as checkpoint:
        texts = ensure_deterministic_order(
            docs.select(col("doc_id").cast("bigint"), "text"), checkpoint
        )
        shingled = checkpoint(
            _build_shingle_sets(texts, scheme, shingle_words, checkpoint)
        )
        candidates = shingled.filter(col("set_digest").isNotNull())
        nodes = checkpoint(
            candidates.groupBy("set_digest").agg(F.min("row").alias("node"))
        )
        sets = checkpoint(
            candidates.select(col("row").alias("node"), "shingles").join(
                nodes, "node", "semi"
            )
        )
        components = _CandidateVerifier(
            sets, scheme, tile_tokens, checkpoint
        ).components(_build_candidate_pools(sets, scheme, checkpoint))

        candidate_nodes = candidates.drop("shingles").join(nodes, "set_digest")
        members = checkpoint(
            with_component(candidate_nodes, components, "node", "component")
        )
        doc_key = struct(isnull("doc_id").alias("is_unnamed"), "doc_id", "text_hash")
        representatives = checkpoint(
            members.groupBy("component").agg(F.min(doc_key).alias("first"))
        )
        pruned_docs = shingled.filter(isnull("set_digest")).withColumn("first", doc_key)
        all_docs = members.join(representatives, "component").unionByName(
            pruned_docs, allowMissingColumns=True
        )
        component_cols = col("first.doc_id").alias("component_id"), (
            col("first") == doc_key
        ).alias("is_representative")
        return materialize(
            all_docs.select("doc_id", "text_hash", "n_shingles", *component_cols),
            "components",
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `jaccard_components` cluster, preserving all columns.

    Rows with the same `doc_id` and `text` are also deduplicated.
    """
    key_col = unique_column_name(docs, "identity")
    duplicates = jaccard_components(docs, shingle_words, threshold).filter(
        ~col("is_representative")
    )
    doc_key = struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )
    return (
        docs.withColumn(key_col, doc_key)
        .dropDuplicates([key_col])
        .join(
            duplicates.select(struct("doc_id", "text_hash").alias(key_col)),
            key_col,
            "anti",
        )
        .drop(key_col)
    )


def _build_shingle_sets(
    texts: DataFrame,
    scheme: SegmentScheme,
    shingle_words: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Compute an id and shingle count per row, plus the shingle set and its digest for rows that pass the prefilter.

    Rows that share a `doc_id` are prefiltered together, which can add candidates but never lose any.
    """
    texts = texts.withColumn("doc", coalesce("doc_id", xxhash64("text")))
    signatures = texts.mapInArrow(
        partial(_compute_segment_signatures, scheme, shingle_words),
        "key bigint, settled boolean, doc bigint, band int, spare int",
    )
    candidates = checkpoint(
        signatures.withColumn("is_shared", is_repeated("key"))
        .filter("is_shared")
        .groupBy("doc", "band")
        .agg((F.count("*") > F.min("spare")).alias("is_suspect"))
        .filter("is_suspect")
        .select("doc", "is_suspect")
        .distinct()
    )
    flagged = texts.join(candidates, "doc", "left").withColumn(
        "text_hash", xxhash64("text")
    )
    shingled = flagged.mapInArrow(
        partial(_shingle_batches, shingle_words), _SHINGLE_SET_SCHEMA
    )
    return shingled.withColumn("row", monotonically_increasing_id())


def _build_candidate_pools(
    sets: DataFrame, scheme: SegmentScheme, checkpoint: Materializer
) -> DataFrame:
    """Return candidate pools as `leader`, `node`, `weight` and `probes`. The pools a set probes hold all its matches."""
    entries = sets.mapInArrow(
        partial(_build_index_entries, scheme), _INDEX_ENTRY_SCHEMA
    )
    is_deletion = col("is_deletion")
    posting_counts = checkpoint(
        entries.groupBy("signature")
        .agg(
            count_if(~is_deletion).alias("subsets"),
            count_if(is_deletion).alias("deletions"),
        )
        .filter("subsets > 0 AND subsets + deletions > 1")
    )
    postings = checkpoint(entries.join(posting_counts, "signature"))
    probes = checkpoint(_select_cheapest_probes(postings))
    # A set with no posting lists to probe has no matches, so it can be dropped from the index.
    indexed = postings.select(*probes.columns).join(
        probes.select("node").distinct(), "node", "semi"
    )
    members = probes.withColumn("probes", lit(True)).unionByName(
        indexed.withColumn("probes", lit(False))
    )
    # Pool by smallest node id: a duplicate cluster's lists are probed by many sets but have few distinct minimums.
    posting_lists = members.groupBy(*_POSTING_LIST_KEYS).agg(
        F.min("node").alias("leader"), F.max("probes").alias("is_probed")
    )
    leaders = checkpoint(posting_lists.filter("is_probed").drop("is_probed"))
    return checkpoint(
        members.join(leaders, _POSTING_LIST_KEYS)
        .groupBy("leader", "node", "weight")
        .agg(F.max("probes").alias("probes"))
    )


def _select_cheapest_probes(postings: DataFrame) -> DataFrame:
    """Select the lowest-cost probe steps for each set and return the non-empty posting lists it must read.

    For each segment, step 1 reads the list of identical subsets. Step 2 also reads the deletions matching its subset
    and the subsets matching its deletions. The cost of step 2 includes step 1. The most expensive steps are skipped.
    """

    def build_probe(step: int, in_deletions: bool, cost: Column) -> Column:
        return struct(
            lit(step).alias("step"),
            lit(in_deletions).alias("is_deletion"),
            cost.alias("cost"),
        )

    subset_probes = array(
        build_probe(1, False, col("subsets") - 1),
        build_probe(2, True, col("deletions")),
    )
    probes = when(
        col("is_deletion"), array(build_probe(2, False, col("subsets")))
    ).otherwise(subset_probes)
    cumulative_window = Window.partitionBy("node", "band", "segment").orderBy("step")
    cost_desc_window = Window.partitionBy("node", "band").orderBy(
        desc("cost_so_far"), "segment", desc("step")
    )
    return (
        postings.select(
            "node", "weight", "band", "segment", "spare", "signature", inline(probes)
        )
        .repartition("node", "band")
        .withColumn("cost_so_far", F.sum("cost").over(cumulative_window))
        .withColumn("is_needed", dense_rank().over(cost_desc_window) > col("spare"))
        .filter("is_needed AND cost > 0")
        .select("node", "weight", *_POSTING_LIST_KEYS)
    )


class _CandidateVerifier:
    """Verifies candidate pools and computes their exact connected components."""

    def __init__(
        self,
        sets: DataFrame,
        scheme: SegmentScheme,
        tile_tokens: int,
        checkpoint: Materializer,
    ):
        self._sets = sets
        self._scheme = scheme
        self._tile_tokens = tile_tokens
        self._keep = checkpoint

    def components(self, pools: DataFrame) -> DataFrame:
        checkpoint = self._keep
        # A duplicate cluster's pools overlap heavily. Merging them into groups (`circle`) shuffles each set fewer times.
        pool_groups = checkpoint(
            pools.groupBy(col("node").alias("leader")).agg(
                F.min("leader").alias("circle")
            )
        )
        pools = checkpoint(pools.join(pool_groups, "leader"))
        group_members = pools.select("circle", "node", "weight").distinct()
        block_counts = checkpoint(
            group_members.groupBy("circle").agg(
                self._blocks_for(col("weight")).alias("blocks")
            )
        )
        initial_components = self._linked(
            _assign_tiles(group_members.join(block_counts, "circle"))
        )

        large_groups = block_counts.filter("blocks > 1")
        if large_groups.count() == 0:
            return initial_components
        merged = self._linked(
            self._stragglers_against_all(
                pools.join(large_groups, "circle", "semi"), initial_components
            )
        )
        relabelled = with_component(
            initial_components, merged, "component", "merged"
        ).select("node", col("merged").alias("component"))
        return checkpoint(relabelled.unionByName(merged))

    def _stragglers_against_all(
        self, pools: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Build tiles that cover every edge still missing from `components`.

        Both endpoints of an edge probe for each other, so probing from the one in the smaller component is enough.
        That endpoint is never in the largest component of the pool where it finds the other. Pools dominated by the
        same component overlap, so they are merged into one partition (`area`).
        """
        checkpoint = self._keep
        labelled = checkpoint(with_component(pools, components, "node", "label"))
        top_label = F.max(struct("count", "label"))["label"]
        pool_areas = checkpoint(
            labelled.groupBy("leader", "label")
            .count()
            .groupBy("leader")
            .agg(top_label.alias("area"))
        )
        grouped_members = labelled.join(pool_areas, "leader").groupBy(
            "area", "node", "weight", "label"
        )
        component_sizes = checkpoint(
            components.groupBy(col("component").alias("label")).count()
        )
        members = checkpoint(
            grouped_members.agg(F.max("probes").alias("probes")).join(
                component_sizes, "label", "left"
            )
        )
        largest_components = checkpoint(
            members.groupBy("area").agg(top_label.alias("greatest"))
        )
        members = members.join(largest_components, "area").withColumn(
            "seeks", expr("probes AND label != greatest")
        )
        grid_sizes = checkpoint(
            members.groupBy("area")
            .agg(
                self._blocks_for(when(col("seeks"), col("weight"))).alias("rows"),
                self._blocks_for(col("weight")).alias("columns"),
            )
            .filter("rows > 0")
        )
        grid_members = checkpoint(members.join(grid_sizes, "area"))
        left = grid_members.filter("seeks").withColumns(
            {"row": _block("rows"), "column": _explode_range("columns")}
        )
        right = grid_members.withColumns(
            {"column": _block("columns"), "row": _explode_range("rows")}
        )
        both_sides = left.withColumn("is_left", lit(True)).unionByName(
            right.withColumn("is_left", lit(False))
        )
        return both_sides.withColumns(
            {"tile": xxhash64("area", "row", "column"), "is_right": ~col("is_left")}
        )

    def _linked(self, tiles: DataFrame) -> DataFrame:
        """Compute connected components over the labels in `tiles`, using the similar pairs in each tile as edges."""
        scheme = self._scheme
        tile_sets = tiles.select("tile", "node", "label", "is_left", "is_right").join(
            self._sets, "node"
        )
        edges = tile_sets.groupBy("tile").applyInArrow(
            lambda tile: _find_spanning_edges(scheme, tile), "a bigint, b bigint"
        )
        return connected_components(edges, self._keep)

    def _blocks_for(self, weight: Column) -> Column:
        return ceil(F.sum(weight) / self._tile_tokens)


def _assign_tiles(group_members: DataFrame) -> DataFrame:
    """Assign one tile per small group. Hash-partition large groups with two salts so components connect across tiles."""
    salted = group_members.withColumn("deal", _explode_range(least("blocks", lit(2))))
    tile = xxhash64("circle", "deal", _block("blocks", "circle", "deal"))
    return salted.withColumns(
        {
            "tile": tile,
            "label": col("node"),
            "is_left": lit(True),
            "is_right": lit(True),
        }
    )


def _block(count_col: str, *salt_cols: str) -> Column:
    return pmod(xxhash64("node", *salt_cols), col(count_col))


def _explode_range(count: Column | str) -> Column:
    return explode(
        sequence(
            lit(0).cast("bigint"), (col(count) if isinstance(count, str) else count) - 1
        )
    )


def _compute_segment_signatures(
    scheme: SegmentScheme, length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        entries = scheme.entries(
            ShingleSets.of_texts(batch["text"], length), with_deletions=False
        )
        marked = mark_local_duplicates(entries["signature"].view(np.uint64))
        docs = batch["doc"].take(entries["owner"])
        yield pa.record_batch(
            {
                "key": marked.key,
                "settled": marked.settled,
                "doc": docs,
                "band": entries["band"],
                "spare": entries["spare"],
            }
        )


def _shingle_batches(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        sets = ShingleSets.of_texts(batch["text"], length)
        candidate_flags = batch["is_suspect"].to_pylist()
        candidate_sets = [
            packed if packed and is_candidate else None
            for packed, is_candidate in zip(sets.pack(), candidate_flags, strict=True)
        ]
        digests = [
            packed and hashlib.blake2b(packed, digest_size=16).digest()
            for packed in candidate_sets
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": sets.sizes,
                "set_digest": pa.array(digests, pa.binary()),
                "shingles": pa.array(candidate_sets, pa.binary()),
            }
        )


def _build_index_entries(
    scheme: SegmentScheme, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for batch in slice_batch(
            input_batch, pc.binary_length(input_batch["shingles"]).to_numpy()
        ):
            sets = ShingleSets.unpack(batch["shingles"])
            entries = scheme.entries(sets, with_deletions=True)
            set_indices = entries.pop("owner")
            weights = np.maximum(sets.sizes, _MIN_WEIGHT)[set_indices]
            yield pa.record_batch(
                {"node": batch["node"].take(set_indices), "weight": weights, **entries}
            )


def _find_spanning_edges(scheme: SegmentScheme, tile: pa.Table) -> pa.Table:
    """Compare a tile's left sets against its right sets and return a spanning forest of the similar pairs."""
    sets = ShingleSets.unpack(tile["shingles"])
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    size_sums = sets.sizes[left, None] + sets.sizes[right]
    left_matches, right_matches = np.nonzero(
        scheme.are_similar(sets.intersections(left, right), size_sums)
    )
    labels, label_indices = np.unique(tile["label"].to_numpy(), return_inverse=True)
    roots = labels[
        local_connected_components(
            len(labels),
            label_indices[left[left_matches]],
            label_indices[right[right_matches]],
        )
    ]
    return pa.table({"a": labels[labels != roots], "b": roots[labels != roots]})
