"""M-tree search matches brute force exactly and prunes most of the work on clustered vectors."""

import numpy as np
import pytest

from riskloom.llm.mtree import PAGE_ENTRIES, BestFirstSearch, build_pages
from riskloom.llm.vector_search import VectorIndex
from riskloom.sources.tables import create_local_df
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id bigint, vector array<bigint>"


def top_k_by_brute_force(
    vectors: np.ndarray, query_id: int, k: int
) -> list[tuple[int, int]]:
    scores = (vectors.astype(object) @ vectors[query_id].astype(object)).tolist()
    ranked = sorted(
        (-score, vec_id) for vec_id, score in enumerate(scores) if vec_id != query_id
    )
    return [(vec_id, -neg_score) for neg_score, vec_id in ranked[:k]]


@pytest.mark.parametrize(("spread", "width"), [(2, 3), (100, 2), (100, 40), (10**9, 4)])
def test_single_tree_matches_brute_force_with_ties_and_duplicates(spread, width):
    vectors = np.random.default_rng(0).integers(-spread, spread, (3000, width))
    vectors[::3], vectors[1] = vectors[0], 0
    pages = build_pages(np.arange(3000), vectors)
    query_ids = np.arange(30)
    assert max(len(page.targets) for page in pages) <= PAGE_ENTRIES
    search = BestFirstSearch(pages, vectors[query_ids], 5, excluded_ids=query_ids).run()
    actual = [
        list(zip(ids, scores))
        for ids, scores in zip(search.ids.tolist(), search.scores.tolist())
    ]
    assert actual == [
        top_k_by_brute_force(vectors, query_id, 5) for query_id in query_ids
    ]


def test_bounds_prune_most_inner_products_on_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.choice([-100, 100], (50, 32)), 160, axis=0) + rng.integers(
        -3, 4, (8000, 32)
    )
    search = BestFirstSearch(
        build_pages(np.arange(8000), vectors), vectors[::80], 5
    ).run()
    assert search.products_computed < 0.2 * 100 * 8000


def test_multiple_trees_and_query_blocks_match_brute_force(spark):
    vectors = np.random.default_rng(1).integers(-4, 5, (1500, 6))
    df = with_conflicting_columns(
        create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    )
    hits = VectorIndex.build(df, vectors_per_tree=400).search(
        df.filter("vec_id < 60"), k=3, queries_per_block=25
    )
    expected = [
        (query_id, rank, *hit)
        for query_id in range(60)
        for rank, hit in enumerate(top_k_by_brute_force(vectors, query_id, 3), 1)
    ]
    assert sorted(hits.collect()) == expected


def test_handles_null_short_overflowing_and_duplicate_vectors(spark):
    df = create_local_df(
        spark,
        [
            (0, [2, 1]),
            (1, None),
            (None, [9]),
            (2, []),
            (3, [4]),
            (3, [4]),
            (4, [2**62]),
        ],
        SCHEMA,
    )
    hits = VectorIndex.build(df).search(df.union(df).filter("vec_id < 2"))
    assert sorted(hits.collect()) == [
        (0, 1, 4, 2**63 - 1),
        (0, 2, 3, 8),
        (0, 3, 3, 8),
        (0, 4, 2, 0),
    ]


def test_returns_no_hits_without_candidates_or_queries(spark):
    empty_df = create_local_df(spark, [], SCHEMA)
    single_row_df = create_local_df(spark, [(0, [1])], SCHEMA)
    for index_df, query_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert VectorIndex.build(index_df).search(query_df).collect() == []
