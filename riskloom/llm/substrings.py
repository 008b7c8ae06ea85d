"""Removing passages that repeat, found through difference-cover anchors.

A difference cover modulo v is a set of residues among whose differences every residue occurs. So from any two
word positions, one and the same step below v leads to two cover positions. Two equal windows of w words therefore
hold an equal anchor of w - v + 1 words that begins at a cover position in both texts, and only those positions,
under a quarter of all for windows of 35 words, are compared across the corpus. Each anchor found twice is then
extended to the windows around it, and those are compared in turn. No pairs of occurrences are ever formed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, struct, xxhash64
from pyspark.sql.types import StructType

from riskloom.llm.frames import shuffle_cleanup, working_tables
from riskloom.llm.repeats import (
    ensure_deterministic_order,
    is_repeated,
    mark_local_duplicates,
)
from riskloom.llm.text import WHITESPACE_TABLE, WordBatch, slice_text_batches
from riskloom.sources.tables import quoted
from riskloom.workspace import materialize

# Perfect difference sets, by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# Shorter anchors would often match by chance, and each match costs an extension.
_MIN_ANCHOR_WORDS = 12
_CLEANED_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: int, length: int>>"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Cut from `text` each word in a run of `window` words that also begins anywhere else, in any document.

    All occurrences go, judged on the input. Words are runs of anything but ASCII white space, compared as written
    through 96-bit fingerprints. Every row comes back with its columns, the shortened `text`, `n_words` (before),
    `n_removed` and `removed_spans` (in words); input columns of these names are replaced.

    A null text stays null and has no words. Texts shorter than the window stay as they are, and white space
    outside the cuts is kept. Repeated rows are copies of each other, and `doc_id` may be null or repeat.
    """
    cover = _Cover.for_window(window)
    added = StructType.fromDDL(_CLEANED_SCHEMA)
    others = [name for name in docs.columns if name.lower() not in added.names]
    rows = docs.select(
        xxhash64("doc_id", "text").alias("doc"),
        "text",
        struct(*map(quoted, others)).alias("rest"),
    )

    with shuffle_cleanup(docs.sparkSession), working_tables(
        docs.sparkSession, "passages"
    ) as keep:
        texts = ensure_deterministic_order(rows.drop("rest"), keep)
        anchors = texts.mapInArrow(
            cover.anchors, "key bigint, settled boolean, doc bigint, place int"
        )
        shared = materialize(
            _collect_positions_by_doc(
                anchors.withColumn("wanted", is_repeated("key")), "anchors"
            ),
            "anchors",
        )

    # Both uses of `anchored` read the same columns, so that they share one exchange of the texts.
    anchored = rows.join(shared, "doc", "left")
    windows = anchored.filter(col("anchors").isNotNull()).mapInArrow(
        cover.windows, "key bigint, check int, settled boolean, doc bigint, place int"
    )
    # Nearly all windows around a shared anchor repeat, so the exceptions are what is sent back.
    lone = _collect_positions_by_doc(
        windows.withColumn("wanted", ~is_repeated("key", "check")), "lone_windows"
    )
    cleaned = anchored.join(lone, "doc", "left").mapInArrow(
        cover.cut, StructType([rows.schema["rest"], *added])
    )
    in_order = [
        name for name in docs.columns if name.lower() not in added.names[1:]
    ] + added.names[1:]
    return cleaned.select("rest.*", *added.names).select(*map(quoted, in_order))


def _collect_positions_by_doc(marks: DataFrame, name: str) -> DataFrame:
    return marks.filter("wanted").groupBy("doc").agg(collect_set("place").alias(name))


@dataclass(frozen=True)
class _Cover:
    """The three passes over the texts, for one window length."""

    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> "_Cover":
        if window < 1:
            raise ValueError("The window must hold at least one word.")
        longest = max(1, window - _MIN_ANCHOR_WORDS + 1)
        return cls(
            window, max(period for period in DIFFERENCE_COVERS if period <= longest)
        )

    def anchors(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length = self.window - self.period + 1
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        for batch in slice_text_batches(batches):
            words = WordBatch(batch["text"], WHITESPACE_TABLE)
            firsts = np.flatnonzero(
                in_cover[words.places % self.period] & words.begins_run(length)
            )
            seen = mark_local_duplicates(words.run_hashes(length, firsts))
            yield pa.record_batch(
                {
                    "key": seen.key,
                    "settled": seen.settled,
                    **_word_locations(batch, words, firsts),
                }
            )

    def windows(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = WordBatch(batch["text"], WHITESPACE_TABLE)
            firsts = np.flatnonzero(self._around_anchors(batch, words))
            seen = mark_local_duplicates(words.run_hashes(self.window, firsts))
            firsts, key, settled = (
                column[seen.is_witness] for column in (firsts, seen.key, seen.settled)
            )
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes)])
            check = (sums[firsts + self.window] - sums[firsts]).astype(np.int32)
            yield pa.record_batch(
                {
                    "key": key,
                    "check": check,
                    "settled": settled,
                    **_word_locations(batch, words, firsts),
                }
            )

    def cut(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = WordBatch(batch["text"], WHITESPACE_TABLE)
            repeats = self._around_anchors(batch, words)
            repeats[_to_word_indices(batch["lone_windows"], words)] = False
            firsts = np.flatnonzero(repeats)
            removed = _ranges_to_mask(firsts, firsts + self.window, len(words))
            n_removed = np.bincount(words.owners[removed], minlength=batch.num_rows)
            texts = list(words.texts)
            spans = [[] for _ in words.texts]
            for doc in np.flatnonzero(n_removed):
                texts[doc], spans[doc] = _remove_words(
                    words, doc, removed[words.offsets[doc] : words.offsets[doc + 1]]
                )
            is_null = batch["text"].is_null().to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {
                    "rest": batch["rest"],
                    "text": pa.array(texts, pa.binary(), mask=is_null)
                    .view(pa.string())
                    .cast(batch["text"].type),
                    "n_words": words.counts,
                    "n_removed": n_removed,
                    "removed_spans": pa.array(spans, _SPANS_TYPE),
                }
            )

    def _around_anchors(self, batch: pa.RecordBatch, words: WordBatch) -> np.ndarray:
        """For each word, whether a window begins there that holds one of its document's shared anchors."""
        anchors = _to_word_indices(batch["anchors"], words)
        earliest = anchors - np.minimum(words.places[anchors], self.period - 1)
        return _ranges_to_mask(earliest, anchors + 1, len(words)) & words.begins_run(
            self.window
        )


def _word_locations(
    batch: pa.RecordBatch, words: WordBatch, numbers: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        "doc": batch["doc"].to_numpy()[words.owners[numbers]],
        "place": words.places[numbers].astype(np.int32),
    }


def _to_word_indices(places: pa.ListArray, words: WordBatch) -> np.ndarray:
    """Turn each document's list of places into numbers among all `words`."""
    docs = np.repeat(
        np.arange(len(places)), places.value_lengths().fill_null(0).to_numpy()
    )
    within = places.flatten().to_numpy()
    return (words.offsets[docs] + within)[within < words.counts[docs]]


def _ranges_to_mask(firsts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    opened = np.bincount(firsts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(opened[:length]) > 0


def _remove_words(
    words: WordBatch, doc: int, removed: np.ndarray
) -> tuple[bytes, list[tuple[int, int]]]:
    """A text without its `removed` words and the white space after them, and the spans that they form."""
    edges = np.flatnonzero(np.diff(removed, prepend=False, append=False)).tolist()
    bounds = [0, *(words.byte_offset(doc, place) for place in edges), None]
    kept = b"".join(
        words.texts[doc][first:end]
        for first, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return kept, [
        (first, end - first) for first, end in zip(edges[::2], edges[1::2], strict=True)
    ]
