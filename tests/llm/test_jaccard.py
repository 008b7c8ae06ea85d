"""The partition-based join finds the same connected components as a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from riskloom.llm.components import connected_components, local_connected_components
from riskloom.llm.frames import working_tables
from riskloom.llm.jaccard import TILE_TOKENS, drop_near_duplicates, jaccard_components
from riskloom.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    are_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
)
from tests.support import column, records


def components_by_brute_force(
    texts: list[list[str]], length: int, threshold: float
) -> list[int]:
    shingles = [
        {tuple(words[i : i + length]) for i in range(max(len(words) - length + 1, 1))}
        - {()}
        for words in texts
    ]
    labels, min_similarity = list(range(len(shingles))), Fraction(str(threshold))
    for a, b in combinations(range(len(shingles)), 2):
        if (
            overlap := len(shingles[a] & shingles[b])
        ) and overlap >= min_similarity * len(shingles[a] | shingles[b]):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return labels


def generate_near_duplicates() -> list[list[str]]:
    """Generate near-duplicates around similarity thresholds and size band boundaries, plus a chain and boilerplate."""
    rng, texts = random.Random(0), []
    for size in [*range(1, 30), 43, 64, 66, 95, 143, 210]:
        texts += [
            apply_random_edits(
                generate_words(size, size),
                rng.getrandbits(30),
                rng.randint(0, 1 + size // 25),
            )
            for _ in range(5)
        ]
        texts += [
            generate_words(size, size + extra) for extra in (1, size // 6, size // 4)
        ]
    texts += [
        apply_random_edits(generate_words(500, 120), seed, seed % 6)
        for seed in range(150)
    ]
    texts += [
        generate_words(600, 400)[start : start + 100] for start in range(0, 300, 6)
    ]
    texts += [
        generate_words(700, 80) + generate_words(800 + seed, 3 + seed % 20)
        for seed in range(60)
    ]
    texts += [rng.choices("abc", k=rng.randint(1, 12)) for _ in range(80)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("length", "threshold", "tile_tokens"),
    [(4, 0.85, TILE_TOKENS), (5, 0.8, 4096), (2, 0.5, 8192), (3, 1, 4096)],
)
def test_components_match_brute_force(spark, length, threshold, tile_tokens):
    texts = generate_near_duplicates()
    components_df = jaccard_components(
        documents(spark, texts), length, threshold, tile_tokens
    )
    assert column(components_df, "component_id", "doc_id") == components_by_brute_force(
        texts, length, threshold
    )


def test_threshold_is_inclusive_for_very_long_texts(spark):
    texts = [
        generate_words(1, 50_004),
        generate_words(1, 40_004),
        generate_words(2, 50_004),
        generate_words(2, 40_003),
    ]
    assert column(
        jaccard_components(documents(spark, texts)), "component_id", "doc_id"
    ) == [0, 0, 2, 3]


def test_blank_texts_never_match_and_case_folding_is_ascii_only(spark):
    texts = [*EDGE_CASE_TEXTS, None, "", "ONE", "ünï", "Ünï"]
    rows = records(
        jaccard_components(with_conflicting_columns(documents(spark, texts)), 4),
        "doc_id",
    )
    assert [row["component_id"] for row in rows] == [*range(10), 3, 11, 12]
    assert [row["n_shingles"] for row in rows] == [
        0,
        0,
        0,
        1,
        2,
        1,
        1,
        1,
        0,
        0,
        1,
        1,
        1,
    ]


def test_deduplication_keeps_one_row_per_component(spark):
    texts = [
        generate_words(1, 100),
        generate_words(1, 100),
        generate_words(1, 99),
        generate_words(1, 98),
        generate_words(2, 60),
        generate_words(3, 50),
        None,
    ]
    rows = records(
        drop_near_duplicates(
            with_conflicting_columns(
                documents(spark, texts, [4, 4, 9, None, 9, None, 5])
            )
        )
    )
    assert sorted((row["n_chars"], row["doc_id"]) for row in rows) == [
        (0, 5),
        (349, None),
        (419, 9),
        (699, 4),
    ]
    assert are_conflicting_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(100, 200))]
    expected = [0] * 100 + [100] * 100
    assert local_connected_components(200, *np.array(edges).T).tolist() == expected
    with working_tables(spark, "test") as materialize:
        labels = dict(
            connected_components(
                create_local_df(spark, edges, "a bigint, b bigint"), materialize
            ).collect()
        )
    assert [labels.get(node, node) for node in range(200)] == expected
