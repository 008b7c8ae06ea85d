"""Words of texts, as column expressions and as arrays inside tasks."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    trim,
)

_SPACE = ord(" ")

# Byte translations that define what a word is: whatever they turn into a space separates words.
WHITESPACE_TABLE = bytes(
    _SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
)
LOWERCASE_TABLE = WHITESPACE_TABLE.lower()
LOWERCASE_ALNUM_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()

_SLICE_BYTES = 2**21
_ROW_BYTES = 256
_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))


def null_as_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """The runs of characters other than ASCII white space; none for a null text."""
    return regexp_extract_all(null_as_empty(text), lit(r"\S+"), 0)


def word_count(text: Column | str) -> Column:
    return F.size(split_words(text)).cast("bigint")


def normalize_whitespace(text: Column | str) -> Column:
    """The text's words joined by one space each."""
    return trim(regexp_replace(null_as_empty(text), r"\s\s+|[\t-\r]", " "))


def slice_batch(
    batch: pa.RecordBatch, row_bytes: np.ndarray, size: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about `size` bytes, which bounds a task's working arrays."""
    weights = row_bytes.astype(np.int64) + _ROW_BYTES
    numbers = (np.cumsum(weights) - weights) // size
    for first, end in pairwise(
        [*np.flatnonzero(np.diff(numbers, prepend=-1)), len(numbers)]
    ):
        yield batch.slice(first, end - first)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The `slices_of` batches by the size of their column `text`."""
    for batch in batches:
        yield from slice_batch(
            batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy(), size
        )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """The texts as bytes, a null one as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def mix64(numbers: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, one to one."""
    for shift, factor in _MIX_STEPS:
        numbers = numbers ^ (numbers >> np.uint64(shift))
        numbers *= factor
    return numbers ^ (numbers >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs laid end to end begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """For runs laid end to end, each element's place in its own run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


class WordBatch:
    """The words of some texts, numbered through from the first text to the last."""

    def __init__(self, texts: pa.Array, spelling: bytes):
        self.texts = to_utf8_bytes(texts)
        self._bytes = b" ".join([b"", *self.texts, b" " * 8]).translate(spelling)
        in_word = np.frombuffer(self._bytes, np.uint8) != _SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts, self._ends = edges[::2], edges[1::2]
        self._text_starts = 1 + lengths_to_offsets(
            np.array([len(text) + 1 for text in self.texts])
        )
        self.offsets = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self._starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    @cached_property
    def places(self) -> np.ndarray:
        """For each word, how many stand before it in its text."""
        return positions_within_runs(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word. All words are read eight bytes at a time; only very long ones one by one."""
        eights = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))
        lengths = self._ends - self._starts
        hashes = lengths.astype(np.uint64) * _GOLDEN_GAMMA
        unread = slice(None)
        for done in range(0, _LONG_WORD_BYTES, 8):
            part = (
                eights[self._starts[unread] + done]
                & _LOW_BYTE_MASKS[np.minimum(lengths[unread] - done, 8)]
            )
            hashes[unread] = mix64(hashes[unread] ^ part)
            unread = np.flatnonzero(lengths > done + 8)
        for word in unread:
            digest = hashlib.blake2b(
                self._bytes[self._starts[word] : self._ends[word]], digest_size=8
            ).digest()
            hashes[word] = int.from_bytes(digest)
        return hashes

    def begins_run(self, length: int) -> np.ndarray:
        """For each word, whether its text has `length` words from there on."""
        return self.places <= np.repeat(self.counts - length, self.counts)

    def run_hashes(self, length: int, firsts: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the `length` words that begin at each of the words `firsts`."""
        hashes, covered = self.hashes, 1
        while covered < length and len(firsts):
            step = min(covered, length - covered)
            covered += step
            hashes = mix64(
                hashes[:-step] * _GOLDEN_GAMMA + hashes[step:] + np.uint64(covered)
            )
        return hashes[firsts]

    def byte_offset(self, text: int, place: int) -> int:
        """Where a text's word begins in its bytes; the text's length for the place after its last word."""
        if place == self.counts[text]:
            return len(self.texts[text])
        return self._starts[self.offsets[text] + place] - self._text_starts[text]
