"""Each pipeline stage applies its transformation, and clean documents are packed into sequences intact."""

import pytest

import corpus_pipeline
from riskloom.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import records


def test_injected_defects_are_removed_at_expected_stages(spark):
    passage = generate_words(100, 60)
    original = generate_words(101, 300)
    clean = {doc_id: generate_words(doc_id, 80) for doc_id in range(20)}
    injected = {
        20: original,
        21: original,
        22: apply_random_edits(original, seed=1, changes=2),
        23: generate_words(102, 70) + passage,
        24: passage + generate_words(103, 70),
        25: generate_words(104, 10),
        26: None,
    }
    docs = documents(spark, [*clean.values(), *injected.values()], sources=["web"] * 27)
    results = {}
    for name, step in corpus_pipeline.STAGES:
        docs = materialize(step(spark, docs, ""), name)
        results[name] = records(docs, "doc_id")

    assert [row["doc_id"] for row in results["quality_rules"]] == list(range(25))
    assert [row["doc_id"] for row in results["near_duplicates"]] == [*range(21), 23, 24]
    expected = {
        **clean,
        20: original,
        23: generate_words(102, 70),
        24: generate_words(103, 70),
    }
    assert {
        row["doc_id"]: split_words(row["text"]) for row in results["substring_dedup"]
    } == expected
    assert all(row["n_chars"] == len(row["text"]) for row in results["source_mixing"])
    mixed_word_count = sum(
        len(split_words(row["text"])) for row in results["source_mixing"]
    )
    assert mixed_word_count == pytest.approx(
        1.5 * sum(map(len, expected.values())), abs=150
    )
    packed_doc_ids = [row["doc_id"] for row in results["packing"] if row["start"] == 0]
    assert packed_doc_ids == [row["doc_id"] for row in results["source_mixing"]]


@pytest.mark.parametrize(
    ("name", "step"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_case_rows(spark, name, step):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [None, *range(7)] * 2)
    )
    result = step(spark, docs, "")
    expected_counts = {
        "quality_rules": [0],
        "near_duplicates": [8],
        "substring_dedup": [16],
    }
    assert len(result.collect()) in expected_counts.get(name, range(16, 33))
    assert name == "packing" or result.dtypes == documents(spark, []).dtypes


@pytest.mark.parametrize("count", [0, 10])
def test_end_to_end_run_packs_every_clean_document(spark, tmp_path, count):
    documents(spark, [generate_words(seed, 60) for seed in range(count)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert {
        row["doc_id"] for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == set(range(count))
