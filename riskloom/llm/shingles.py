"""Executor-side shingle set operations: construction, segment signatures and intersection sizes."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from riskloom.llm.text import (
    LOWERCASE_TABLE,
    WordBatch,
    lengths_to_offsets,
    positions_within_runs,
    mix64,
)

_MIN_BAND_SIZE = 8
_MAX_SET_SIZE = 2**31
_BAND_RATIO = Fraction(3, 2)
_SEGMENT_MARGIN = 1.05
_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes, each sorted in ascending order and concatenated into one flat array."""

    tokens: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, length: int) -> "ShingleSets":
        """Build each text's set of distinct shingles of `length` lowercased words.

        A shorter text yields a single shingle, and a text with no words yields none.
        """
        words = WordBatch(texts, LOWERCASE_TABLE)
        is_shingle_start = words.begins_run(length)
        hashes = np.zeros(len(words), np.uint64)
        hashes[is_shingle_start] = words.run_hashes(
            length, np.flatnonzero(is_shingle_start)
        )
        for count in range(1, length):
            starts = words.offsets[:-1][words.counts == count]
            hashes[starts], is_shingle_start[starts] = (
                words.run_hashes(count, starts),
                True,
            )
        tokens = hashes[is_shingle_start]
        set_ids = words.owners[is_shingle_start]
        for set_tokens in np.split(tokens, np.flatnonzero(np.diff(set_ids)) + 1):
            set_tokens.sort()
        is_first = np.ones(len(tokens), bool)
        is_first[1:] = (tokens[1:] != tokens[:-1]) | (set_ids[1:] != set_ids[:-1])
        return cls(
            tokens[is_first], np.bincount(set_ids[is_first], minlength=len(texts))
        )

    @classmethod
    def unpack(cls, packed: pa.Array | pa.ChunkedArray) -> "ShingleSets":
        buffers = packed.to_pylist()
        return cls(
            np.frombuffer(b"".join(buffers), "<u8"),
            np.array([len(buf) // 8 for buf in buffers], np.int64),
        )

    def pack(self) -> list[bytes]:
        return [
            tokens.tobytes()
            for tokens in np.split(
                self.tokens.astype("<u8"), lengths_to_offsets(self.sizes)[1:-1]
            )
        ]

    def intersections(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute exact pairwise intersection sizes between the sets indexed by `left` and `right`.

        Multiplies incidence matrices one column block at a time. Only tokens shared by two or more sets are
        included, so the result is not valid for a set paired with itself.
        """
        order = np.argsort(self.tokens)
        tokens = self.tokens[order]
        set_ids = np.repeat(np.arange(len(self.sizes)), self.sizes)[order]
        equals_previous = np.concatenate([[False], tokens[1:] == tokens[:-1], [False]])
        is_shared = equals_previous[:-1] | equals_previous[1:]
        set_ids = set_ids[is_shared]
        columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1
        column_count = columns[-1] + 1 if len(columns) else 0
        block_width = max(1, min(_MATRIX_CELLS // len(self.sizes), column_count))
        counts = np.zeros((len(left), len(right)), np.int64)
        for start in range(0, column_count, block_width):
            block = slice(*np.searchsorted(columns, [start, start + block_width]))
            incidence = np.zeros((len(self.sizes), block_width), np.float32)
            incidence[set_ids[block], columns[block] - start] = 1
            counts += (incidence[left] @ incidence[right].T).astype(np.int64)
        return counts


class SegmentScheme:
    """Size bands for a Jaccard threshold, each with its own partitioning of the token universe into segments.

    Similar sets are compared in the larger set's band, so a set near its band's upper bound is also indexed in
    the next band.
    """

    def __init__(self, threshold: Fraction):
        self.threshold = threshold
        upper_bounds = [_MIN_BAND_SIZE]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(_BAND_RATIO, 1 / threshold))
            )
        self._tops = np.array(upper_bounds)
        max_differences = self._most_differences(
            self._tops, np.arange(len(upper_bounds))
        )
        self._segments = np.ceil(_SEGMENT_MARGIN * max_differences).astype(np.int64) + 3

    def are_similar(
        self, intersections: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        return (
            intersections * self.threshold.denominator
            >= (size_sums - intersections) * self.threshold.numerator
        )

    def entries(self, sets: ShingleSets, with_deletions: bool) -> dict[str, np.ndarray]:
        """Build index entries: a signature for each segment of each set and, optionally, each single-token deletion.

        Comparing a segment's whole subset is one probe, and comparing its one-deletion neighborhood is a second.
        Each failed probe proves one more differing token. `spare` is the number of probes a set can skip while still
        making one more than the maximum number of tokens by which a similar set can differ.
        """
        set_ids, bands = self._placements(sets.sizes)
        sizes = sets.sizes[set_ids]
        segment_counts = self._segments[bands]
        spare_probes = (
            (1 + with_deletions) * segment_counts
            - self._most_differences(sizes, bands)
            - 1
        )

        tokens = sets.tokens[
            np.repeat(lengths_to_offsets(sets.sizes)[set_ids], sizes)
            + positions_within_runs(sizes)
        ]
        token_segments = (tokens >> np.uint64(32)) * np.repeat(
            segment_counts, sizes
        ).astype(np.uint64) >> np.uint64(32)
        token_slots = np.repeat(
            lengths_to_offsets(segment_counts)[:-1], sizes
        ) + token_segments.astype(np.int64)
        assignments = np.repeat(np.arange(len(set_ids)), segment_counts)
        segments = positions_within_runs(segment_counts)
        signatures = mix64((bands[assignments] << 40 | segments).astype(np.uint64))
        np.add.at(signatures, token_slots, tokens)

        slots = np.arange(len(segments))
        if with_deletions:
            slots = np.concatenate([slots, token_slots])
            signatures = np.concatenate([signatures, signatures[token_slots] - tokens])
        return {
            "owner": set_ids[assignments[slots]],
            "signature": signatures.view(np.int64),
            "is_deletion": np.arange(len(slots)) >= len(segments),
            "band": bands[assignments[slots]].astype(np.int32),
            "segment": segments[slots].astype(np.int32),
            "spare": spare_probes[assignments[slots]].astype(np.int32),
        }

    def _placements(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign each non-empty set to its size band, and also to the next band if that could hold a similar set."""
        bands = np.searchsorted(self._tops, sizes)
        set_ids = np.flatnonzero(sizes)
        boundary_ids = np.flatnonzero(self._largest_partner(sizes) > self._tops[bands])
        return np.concatenate([set_ids, boundary_ids]), np.concatenate(
            [bands[set_ids], bands[boundary_ids] + 1]
        )

    def _largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self.threshold.denominator // self.threshold.numerator

    def _most_differences(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size between each set and a similar set in the given band."""
        difference_ratio = (1 - self.threshold) / (1 + self.threshold)
        max_match_sizes = np.minimum(self._tops[bands], self._largest_partner(sizes))
        return (
            (sizes + max_match_sizes)
            * difference_ratio.numerator
            // difference_ratio.denominator
        )
