"""Exact top-k search by inner product over a forest of M-trees.

Vectors are hash-partitioned by id into trees of bounded size, stored as one table row per page. Each task searches
one tree for one bounded block of queries, and the top results from all trees are merged per query.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    row_number,
    sequence,
    transform,
    when,
)

from riskloom.functions.draws import choice
from riskloom.llm.mtree import BestFirstSearch, Page, build_pages
from riskloom.plans.skew import get_shuffle_partitions
from riskloom.workspace import materialize

VECTORS_PER_TREE = 8192
QUERIES_PER_BLOCK = 16_384

_QUERIES_PER_WAVE = 2048
_PAGE_SCHEMA = (
    "tree int, page int, is_leaf boolean, targets array<bigint>, vectors array<bigint>, lifts array<double>, "
    "radii array<double>, parent_distances array<double>"
)
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize each component x to floor(`scale` * x). Return null for a null vector or a null/non-finite component."""
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    return when(
        is_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class VectorIndex:
    """An index backed by a DataFrame of M-tree pages, which can be saved and reloaded like any other table."""

    pages: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, vectors_per_tree: int = VECTORS_PER_TREE
    ) -> "VectorIndex":
        """Build an index from `vec_id` and the integer array `vector`, skipping rows where either is null."""
        valid_df = _select_valid_vectors(vectors)
        tree_count = max(1, math.ceil(valid_df.count() / vectors_per_tree))
        trees = _repartition_by_group(
            valid_df.withColumn("tree", choice("tree", 0, tree_count, "vec_id")),
            "tree",
            tree_count,
        )
        return cls(
            materialize(
                trees.groupBy("tree").applyInArrow(_build_tree, _PAGE_SCHEMA), "pages"
            )
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        exclude_own_id: bool = True,
        queries_per_block: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return up to `k` top matches per query by inner product, as `query_id`, `rank`, `vec_id` and `score`.

        `queries` also needs `vec_id` and `vector`. Rows with a null in either are dropped, and other columns are
        ignored. Ties go to the smaller `vec_id`. Vectors of unequal length are zero-padded, and scores saturate at the
        64-bit limits. Query rows are deduplicated; duplicate indexed rows produce duplicate matches.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        query_df = _select_valid_vectors(queries).distinct()
        tree_count = (self.pages.agg(F.max("tree")).first()[0] or 0) + 1
        block_count = max(1, math.ceil(query_df.count() / queries_per_block))

        def replicate(
            rows: DataFrame, replica_col: str, replica_count: int
        ) -> DataFrame:
            rows = rows.withColumn(
                replica_col, explode(sequence(lit(0), lit(replica_count - 1)))
            )
            rows = rows.withColumn("cell", col("block") * tree_count + col("tree"))
            return _repartition_by_group(rows, "cell", tree_count * block_count)

        blocks = replicate(
            query_df.withColumn("block", choice("block", 0, block_count, "vec_id")),
            "tree",
            tree_count,
        )
        cogrouped = (
            replicate(self.pages, "block", block_count)
            .groupBy("cell")
            .cogroup(blocks.groupBy("cell"))
        )
        hits = cogrouped.applyInArrow(
            lambda pages, block: _search_tree(pages, block, k, exclude_own_id),
            "query_id bigint, vec_id bigint, score bigint",
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    return rows.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    ).dropna()


def _repartition_by_group(
    rows: DataFrame, group_col: str, group_count: int
) -> DataFrame:
    """Repartition evenly by group id. Groups are small but compute-heavy, so partitions should not be coalesced."""
    return rows.repartitionById(
        min(group_count, get_shuffle_partitions(rows.sparkSession)), group_col
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to `width` (default: the longest vector's length)."""
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), max(lengths.max(), width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().fill_null(0).to_numpy()
    )
    return matrix[:, :width]


def _build_tree(rows: pa.Table) -> pa.Table:
    pages = build_pages(rows["vec_id"].to_numpy(), _to_padded_matrix(rows["vector"]))
    flat_pages = [page._replace(vectors=page.vectors.ravel()) for page in pages]
    columns = {
        name: list(values)
        for name, values in zip(
            Page._fields, zip(*flat_pages, strict=True), strict=True
        )
    }
    page_ids = np.arange(len(pages), dtype=np.int32)
    return pa.table(
        {"tree": pa.repeat(rows["tree"][0], len(pages)), "page": page_ids, **columns}
    )


def _read_pages(page_table: pa.Table) -> list[Page]:
    page_table = page_table.sort_by("page")
    arrays = [
        [scalar.values.to_numpy() for scalar in page_table[name]]
        for name in Page._fields[1:]
    ]
    pages = [
        Page(*fields)
        for fields in zip(page_table["is_leaf"].to_pylist(), *arrays, strict=True)
    ]
    return [
        page._replace(vectors=page.vectors.reshape(len(page.targets), -1))
        for page in pages
    ]


def _search_tree(
    page_table: pa.Table, queries: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    hits = [_HIT_SCHEMA.empty_table()]
    pages = _read_pages(page_table) if page_table.num_rows else []
    for start in range(0, queries.num_rows if pages else 0, _QUERIES_PER_WAVE):
        batch = queries.slice(start, _QUERIES_PER_WAVE)
        query_ids = batch["vec_id"].to_numpy()
        vectors = _to_padded_matrix(batch["vector"], pages[0].vectors.shape[1])
        search = BestFirstSearch(
            pages, vectors, k, query_ids if exclude_own_id else None
        ).run()
        hit_idx = np.nonzero(search.is_found)
        hits.append(
            pa.table(
                [query_ids[hit_idx[0]], search.ids[hit_idx], search.scores[hit_idx]],
                schema=_HIT_SCHEMA,
            )
        )
    return pa.concat_tables(hits)
