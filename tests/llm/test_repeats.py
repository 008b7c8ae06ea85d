"""Duplicate detection is exact, avoids hot keys, and reads rows in a deterministic order across task retries."""

import numpy as np

from riskloom.llm.frames import working_tables
from riskloom.llm.repeats import ensure_deterministic_order, mark_local_duplicates
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows


def test_hot_fingerprint_has_one_representative_and_duplicates_are_salted():
    fingerprints = np.array([7] * 10_000 + [8, 9, 9], np.uint64)
    result = mark_local_duplicates(fingerprints)
    assert sorted(result.key[result.is_witness]) == [7, 8, 9]
    assert fingerprints[~result.settled].tolist() == [8]
    assert np.unique(result.key, return_counts=True)[1].max() < 200


def test_materializes_shuffled_input_but_not_file_scans(spark):
    shuffled_df = documents(spark, EDGE_CASE_TEXTS).repartition(3, "doc_id")
    with working_tables(spark, "test") as materialize:
        materialized_df = ensure_deterministic_order(shuffled_df, materialize)
        assert materialized_df.inputFiles()
        assert_same_rows(materialized_df, shuffled_df)
        scanned_df = materialized_df.filter("doc_id > 1").select("text")
        assert ensure_deterministic_order(scanned_df, materialize) is scanned_df
