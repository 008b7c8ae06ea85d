"""One page of a paged Bloom filter: a small, fixed-size value for use as streaming state."""

import numpy as np

# A page's false positive rate is 0.05% at its capacity and 0.8% at its limit.
PAGE_CAPACITY = 1024
PAGE_LIMIT = 1536

_PAGE_BITS = 14
_NUM_HASHES = 11


class BloomPage:
    """A 2 KB Bloom filter of 64-bit fingerprints. False positives are possible; false negatives are not."""

    def __init__(self, bits: bytes = bytes(2**_PAGE_BITS // 8), n_items: int = 0):
        self._bits = np.unpackbits(np.frombuffer(bits, dtype=np.uint8))
        self.n_items = n_items

    def to_bytes(self) -> bytes:
        return np.packbits(self._bits).tobytes()

    def may_contain(self, fingerprints: np.ndarray) -> np.ndarray:
        return self._bits[_compute_bit_positions(fingerprints)].all(axis=1)

    def add(self, fingerprints: np.ndarray) -> None:
        self.n_items += len(fingerprints)
        if self.n_items > PAGE_LIMIT:
            raise OverflowError(
                "The duplicate screen is too full to stay accurate; start one with more capacity."
            )
        self._bits[_compute_bit_positions(fingerprints)] = 1


def _compute_bit_positions(fingerprints: np.ndarray) -> np.ndarray:
    """Compute each fingerprint's bit positions with the SplitMix64 generator."""
    increments = np.arange(1, _NUM_HASHES + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = fingerprints.astype(np.uint64)[:, None] + increments
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return state >> np.uint64(64 - _PAGE_BITS)
