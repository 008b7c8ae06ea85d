"""The corpus queries match their brute-force reference SQL on both sample and edge-case tables."""

import math
import random

import pytest

from riskloom.llm import queries, queries_sql
from riskloom.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
)
from tests.support import assert_same_rows, run_sql

CASES = [
    (queries.license_scan, queries_sql.LICENSE_NAMES),
    (queries.nearest_embeddings, queries_sql.TOP_INNER_PRODUCTS),
    (queries.archived_pages, queries_sql.ARCHIVE_RECORDS),
    (queries.quality_verdicts, queries_sql.QUALITY_COUNTS),
    (queries.repeated_passage_removal, queries_sql.SUBSTRING_DEDUP),
    (queries.near_duplicate_groups, queries_sql.SIMILARITY_COMPONENTS),
]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("odd corpus")
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            apply_random_edits(generate_words(1, 150), seed, seed % 4)
            for seed in range(12)
        ),
        "UNDER the\nMIT-License; cc_by_nc cc by nc, under the mit licenses, Apache License (Version 2.0) İcc by nc",
        "la " * 80,
        "same line\nsame line\nsame line\r\n \n \n#*$%&|<> a b c x a b c",
    ]
    vectors = [
        [rng.choice([-0.5, 0.0, 0.25, 0.3]) for _ in range(3)] for _ in range(400)
    ]
    vectors[50], vectors[100], vectors[150], vectors[7] = (
        None,
        [1.0, None, 1.0],
        [math.nan] * 3,
        [math.inf, 0.0, 0.0],
    )
    pages = [
        None,
        "",
        "é" * 500,
        "é" * 500,
        "e" * 999,
        "e" * 999,
        *["WARC/1.1\r\n\r\n" * 100] * 3,
    ]
    tables = {
        "documents": documents(spark, texts),
        "embeddings": create_local_df(
            spark, enumerate(vectors), "vec_id bigint, embedding array<float>"
        ),
        "pages": create_local_df(
            spark,
            [(i - 3, None, html) for i, html in enumerate(pages)],
            queries.TABLE_SCHEMAS["pages"],
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, request, tables, query, sql):
    corpus_dir = request.getfixturevalue(tables)
    expected = run_sql(corpus_dir, sql)
    assert_same_rows(query(spark, corpus_dir).select(expected.column_names), expected)
