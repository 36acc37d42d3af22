"""Vectorized word shingling, MinHash signatures and LSH banding for batches of texts."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from vaultmere.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    ragged_range,
    hash_ranges,
)
from vaultmere.llm.texts import TextBatch

# Tolerance in standard deviations. Only one in millions of pairs at the threshold falls below it.
_SIGNATURE_SLACK = 5.5


class ShingleSets(NamedTuple):
    """Sorted, distinct shingle hashes per text. Text `i` has `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts are near-duplicates if their shingle sets have a Jaccard similarity of at least
    `min_percent`. A pair with similarity s shares no band with probability (1 - s^rows)^bands:
    with the defaults, 6e-5 at 0.8, 3e-7 at 0.85 and 3e-11 at 0.9.
    """

    min_percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    rows: int = 6
    seed: int = 0

    def shingle_sets(self, texts: TextBatch) -> ShingleSets:
        """Hash word n-grams after lowercasing A-Z. A text shorter than n words is one shingle."""
        words = texts.words()
        word_counts = np.diff(words.offsets)
        # Zero-pad each text so that shingles do not cross text boundaries.
        padded_offsets = lengths_to_offsets(word_counts + self.shingle_words - 1)
        padded = np.zeros(padded_offsets[-1] + self.shingle_words, np.uint64)
        word_hashes = hash_ranges(texts.lower().data, words.starts, words.ends)
        padded[ragged_range(padded_offsets[:-1], word_counts)] = word_hashes
        rolling = np.zeros(padded_offsets[-1], np.uint64)
        for step in range(self.shingle_words):
            rolling *= GOLDEN_GAMMA
            rolling += padded[step : step + len(rolling)]

        sizes = np.maximum(
            word_counts - self.shingle_words + 1, np.minimum(word_counts, 1)
        )
        shingles = mix64(rolling[ragged_range(padded_offsets[:-1], sizes)])
        offsets = lengths_to_offsets(sizes)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_new = np.ones(len(shingles) + 1, bool)
        is_new[1:-1] = shingles[1:] != shingles[:-1]
        is_new[offsets] = True
        unique_indices = np.flatnonzero(is_new[:-1])
        return ShingleSets(
            shingles[unique_indices], np.searchsorted(unique_indices, offsets)
        )

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Return a row per set with its minima under `bands * rows` hash functions (0 if empty)."""
        non_empty = np.flatnonzero(np.diff(sets.offsets))
        keys = sets.hashes.astype(np.uint32)
        starts = sets.offsets[non_empty]
        hashed = np.empty_like(keys)
        min_hashes = np.zeros(
            (self.bands * self.rows, len(sets.offsets) - 1), np.uint32
        )
        for row, (multiplier, increment) in zip(min_hashes, self._hash_functions):
            np.multiply(keys, multiplier, out=hashed)
            hashed += increment
            row[non_empty] = np.minimum.reduceat(hashed, starts)
        return np.ascontiguousarray(min_hashes.T)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return a row of LSH bucket keys per signature, hashing each band with its index."""
        banded = signatures.reshape(len(signatures), self.bands, self.rows)
        hashes = np.arange(self.bands, dtype=np.uint64) * GOLDEN_GAMMA
        for row in range(self.rows):
            hashes = mix64(hashes + banded[:, :, row])
        return hashes.view(np.int64)

    @cached_property
    def min_agreement(self) -> float:
        """The minimum number of matching signature positions for a pair to be compared exactly."""
        n = self.bands * self.rows
        threshold = self.min_percent / 100
        return (
            n * threshold
            - _SIGNATURE_SLACK * (n * threshold * (1 - threshold)) ** 0.5
            - 1
        )

    @cached_property
    def _hash_functions(self) -> np.ndarray:
        """The odd multiplier and the increment of each universal multiply-add hash function."""
        counters = np.arange(2 * self.bands * self.rows, dtype=np.uint64) + np.uint64(1)
        params = (
            mix64(counters * GOLDEN_GAMMA + np.uint64(self.seed))
            .astype(np.uint32)
            .reshape(-1, 2)
        )
        params[:, 0] |= 1
        return params
