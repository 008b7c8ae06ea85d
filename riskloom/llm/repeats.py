"""Skew-resistant detection of duplicate fingerprints across a corpus.

Each task first marks the duplicates within each slice of its texts, and only one occurrence per slice uses the
fingerprint as its shuffle key. A slice holds tens of thousands of fingerprints, so even one that appears in every
document makes up a tiny fraction of the shuffle and does not become a hot key.

An occurrence's shuffle key therefore depends on its slice. A task retried after executor loss must produce the same
slices, or occurrences could be lost when some reducers read the original output and others read the retry's.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count

from riskloom.llm.frames import Materializer

_LOCAL_DUPLICATES_PER_KEY = 128


class Occurrences(NamedTuple):
    """Parallel arrays with one entry per fingerprint occurrence in a slice.

    `key` is the shuffle key, `settled` marks fingerprints duplicated within the slice, and `is_witness` marks the
    one representative occurrence that keeps the fingerprint as its key.
    """

    key: np.ndarray
    settled: np.ndarray
    is_witness: np.ndarray


def ensure_deterministic_order(
    texts: DataFrame, materializer: Materializer
) -> DataFrame:
    """Materialize `texts` if its plan has a shuffle, so task retries see the same row order. Scans already do."""
    return (
        materializer(texts)
        if "Exchange" in texts._jdf.queryExecution().executedPlan().toString()
        else texts
    )


def mark_local_duplicates(fingerprints: np.ndarray) -> Occurrences:
    """Mark duplicate fingerprints within one slice. Extra occurrences get synthetic keys that only spread the load."""
    order = np.argsort(fingerprints)
    dup_indices = np.flatnonzero(np.diff(fingerprints[order]) == 0)
    is_representative = np.ones(len(order), bool)
    is_duplicate = np.zeros(len(order), bool)
    is_representative[order[dup_indices + 1]] = False
    is_duplicate[order[dup_indices]] = is_duplicate[order[dup_indices + 1]] = True
    keys = fingerprints.copy()
    keys[~is_representative] = (
        np.arange(len(dup_indices), dtype=np.uint64) // _LOCAL_DUPLICATES_PER_KEY
        + ~fingerprints.sum()
    )
    return Occurrences(keys.view(np.int64), is_duplicate, is_representative)


def is_repeated(*key_cols: str) -> Column:
    """Return whether an occurrence has a duplicate anywhere, given the `mark_local_duplicates` output of all slices."""
    return col("settled") | (count("*").over(Window.partitionBy(*key_cols)) > 1)
