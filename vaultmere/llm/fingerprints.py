"""Similarity digests from statistically improbable features.

See Roussev, "Data Fingerprinting with Similarity Digests" (2010). Each byte window is ranked by the
rarity of its entropy, and is selected as a feature if it ranks first in enough sliding ranges.
Selection depends only on nearby bytes, so shared passages produce the same features at any offset.
Features are inserted in text order into a chain of Bloom filters. Short texts have too few such
windows, so they get an extra narrow-window filter for comparison with other short texts.

Digests are computed and compared within each partition, without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache, cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from vaultmere.llm.arrays import (
    GOLDEN_GAMMA,
    pack_binary,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ragged_range,
    hash_ranges,
    run_bounds,
    sliding_minimum,
    unpack_binary,
)
from vaultmere.llm.corpus import text_of
from vaultmere.llm.texts import TextBatch
from vaultmere.llm.workers import (
    map_batches,
    ship_package,
    apply_text_udf,
    with_struct_fields,
)

WINDOW = 32
ENTROPY_CLASSES = 1001
FILTER_BYTES = 256
FEATURES_PER_FILTER = 160


class _WindowScale(NamedTuple):
    """Selection settings: a window must rank first in `min_votes` ranges of `rivals` windows."""

    window: int
    rivals: int
    min_votes: int


_WIDE = _WindowScale(WINDOW, rivals=32, min_votes=8)
_NARROW = _WindowScale(6, rivals=3, min_votes=1)
_SHORT_TEXT_BYTES = 320
# Windows below this class, such as a row of dashes, match across unrelated texts and rank last.
_MIN_ENTROPY_CLASS = 200
_HASHES_PER_FEATURE = 5
# The last bit of each filter is reserved to flag narrow-window filters.
_FILTER_BITS = 8 * FILTER_BYTES - 1
_FILTER_PAIRS_PER_BATCH = 1 << 12
# Overlaps within this many standard deviations of the expected random overlap count as zero.
_NOISE = 3.0


def _prose_frequencies() -> np.ndarray:
    """Return a Gaussian curve centered on the typical window entropy of alphabetic prose."""
    return np.exp(-0.5 * ((np.arange(ENTROPY_CLASSES) - 715) / 55) ** 2)


@dataclass(frozen=True, eq=False)
class Digester:
    """Builds digests, which are comparable only if they use the same entropy class frequencies."""

    frequencies: np.ndarray = field(default_factory=_prose_frequencies)

    @classmethod
    def fitted_to(cls, docs: DataFrame) -> "Digester":
        """Fit the frequencies on all windows of all documents. Intended for non-prose corpora."""

        def count_classes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(ENTROPY_CLASSES, np.int64)
            for batch in batches:
                for _, texts in TextBatch.of(batch["text"]).chunks():
                    starts = ragged_range(
                        texts.offsets[:-1], _count_windows(texts, WINDOW)
                    )
                    counts += np.bincount(
                        entropy_classes(texts.data)[starts], None, len(counts)
                    )
            yield pa.record_batch(
                {"entropy": np.arange(len(counts)), "windows": counts}
            )

        texts = docs.select(text_of().alias("text"))
        partial_counts = map_batches(
            texts, count_classes, "entropy bigint, windows bigint"
        )
        totals = dict(partial_counts.groupBy("entropy").sum("windows").collect())
        return cls(
            np.array([totals.get(entropy, 0) for entropy in range(ENTROPY_CLASSES)])
        )

    def digests(self, texts: TextBatch) -> pa.Array:
        """Build the Bloom filter chain for each text."""
        features, text_ids = self._features(texts, _WIDE)
        counts = np.bincount(text_ids, minlength=len(texts))
        sizes = np.diff(texts.offsets)
        is_short = (sizes > 0) & (sizes <= _SHORT_TEXT_BYTES)
        offsets = lengths_to_offsets(-(-counts // FEATURES_PER_FILTER) + is_short)
        bits = np.zeros((offsets[-1], 8 * FILTER_BYTES), bool)
        _insert_features(
            bits,
            offsets[text_ids] + ragged_range(0, counts) // FEATURES_PER_FILTER,
            features,
        )
        if is_short.any():
            features, text_ids = self._features(texts.only(is_short), _NARROW)
            narrow_filter_ids = offsets[1:][is_short] - 1
            _insert_features(bits, narrow_filter_ids[text_ids], features)
            bits[narrow_filter_ids, -1] = True
        return pack_binary(np.packbits(bits, axis=1), offsets)

    @cached_property
    def _precedence(self) -> np.ndarray:
        is_low_entropy = np.arange(ENTROPY_CLASSES) < _MIN_ENTROPY_CLASS
        return np.argsort(np.lexsort([self.frequencies, is_low_entropy])) << 32

    def _features(
        self, texts: TextBatch, scale: _WindowScale
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct feature hashes in order, and the text index of each hash."""
        ranks = self._precedence.take(entropy_classes(texts.data, scale.window))
        ranks += np.arange(len(ranks))
        valid_starts = ragged_range(
            texts.offsets[:-1], _count_windows(texts, scale.window + scale.rivals - 1)
        )
        minima = sliding_minimum(ranks, scale.rivals).take(valid_starts)
        bounds = run_bounds(minima)
        starts = minima[bounds[:-1][np.diff(bounds) >= scale.min_votes]] & 0xFFFFFFFF

        counts = np.diff(np.searchsorted(starts, texts.offsets))
        featureless = np.flatnonzero((counts == 0) & (np.diff(texts.offsets) > 0))
        insert_at = np.searchsorted(starts, texts.offsets[featureless])
        ends = np.insert(
            starts + scale.window, insert_at, texts.offsets[featureless + 1]
        )
        starts = np.insert(starts, insert_at, texts.offsets[featureless])
        features = mix64(hash_ranges(texts.data, starts, ends))
        text_ids = np.searchsorted(texts.offsets, starts, "right") - 1
        unique_idx = np.unique(
            features + text_ids.astype(np.uint64) * GOLDEN_GAMMA, return_index=True
        )[1]
        return features[np.sort(unique_idx)], text_ids[np.sort(unique_idx)]


def entropy_classes(data: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Return the Shannon entropy of each window, in thousandths of the maximum entropy."""
    gain_by_count, class_by_sum = _entropy_tables(window)
    # For each byte, count the equal bytes in the window as it enters and as it exits.
    entry_counts, exit_counts = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, window):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        entry_counts[distance:] += is_equal
        exit_counts[:-distance] += is_equal
    deltas = gain_by_count.take(entry_counts)
    deltas[window:] -= gain_by_count.take(exit_counts[:-window])
    return class_by_sum.take(np.cumsum(deltas)[window - 1 :])


def digest_similarity(left: bytes, right: bytes) -> float:
    """Return the containment of the smaller digest in the larger, from 0 to 1.

    Each filter of the smaller digest is scored by its best overlap with the other chain, normalized
    between the expected random overlap and the maximum. A shifted passage spans two adjacent
    filters in that chain, so their overlaps are summed. Identical digests score 1, even if empty.
    """
    return float(digest_similarities(pa.array([left]), pa.array([right]))[0])


def digest_similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute the row-wise `digest_similarity` of two digest columns."""
    scores = pc.equal(left, right).to_numpy(zero_copy_only=False).astype(float)
    # Sort each pair bytewise so that size ties break the same way regardless of argument order.
    ordered = [pc.min_element_wise(left, right), pc.max_element_wise(left, right)]
    filters, starts, ends = _comparable_chains(pa.concat_arrays(ordered))
    popcounts = _popcount(filters)
    sizes = lengths_to_offsets(popcounts)[ends] - lengths_to_offsets(popcounts)[starts]
    order = np.argsort(sizes, axis=0, kind="stable")
    starts, counts = (
        np.take_along_axis(values, order, 0) for values in (starts, ends - starts)
    )
    counts[0, scores == 1] = 0

    all_query_ids = ragged_range(starts[0], counts[0])
    all_rows = offsets_to_segment_ids(lengths_to_offsets(counts[0]))
    batch_bounds = run_bounds(np.cumsum(counts[1, all_rows]) // _FILTER_PAIRS_PER_BATCH)
    for start, end in pairwise(batch_bounds):
        query_ids = all_query_ids[start:end]
        rows = all_rows[start:end]
        overlaps = _best_overlaps(
            filters, popcounts, query_ids, starts[1, rows], counts[1, rows]
        )
        np.add.at(
            scores, rows, overlaps * popcounts[query_ids] / sizes[:, rows].min(axis=0)
        )
    return np.minimum(scores, 1)


def with_fingerprints(docs: DataFrame, digester: Digester = Digester()) -> DataFrame:
    """Add or replace `fingerprint`, the digest of `text`, which is about 6% of a long text's size.

    The digest depends only on the text, and is empty for null or empty text. A text too short or
    too uniform to have a selected window is hashed whole as a single feature.
    """
    return docs.withColumn(
        "fingerprint", apply_text_udf(docs, digester.digests, "binary")
    )


def compare_texts(
    df: DataFrame, other_cols: Sequence[str], digester: Digester = Digester()
) -> DataFrame:
    """Compare `text` with other text columns in the same row, such as earlier revisions.

    Adds or replaces `fingerprint` and, for each other column, `<name>_fingerprint` and
    `near_<name>`, its `digest_similarity` to `text`. Null texts are treated as empty.
    """
    digest_cols = ["fingerprint", *(f"{name}_fingerprint" for name in other_cols)]
    score_cols = [f"near_{name}" for name in other_cols]

    def compare(*columns: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays(columns).dictionary_encode()
        digests = [
            digester.digests(texts)
            for _, texts in TextBatch.of(encoded.dictionary).chunks()
        ]
        digests, size = pa.concat_arrays(digests).take(encoded.indices), len(columns[0])
        base, *others = (
            digests.slice(start, size) for start in range(0, len(digests), size)
        )
        scores = [pa.array(digest_similarities(base, other)) for other in others]
        return pa.StructArray.from_arrays(
            [base, *others, *scores], [*digest_cols, *score_cols]
        )

    ship_package(df.sparkSession)
    fields = [
        *(f"{col} binary" for col in digest_cols),
        *(f"{col} double" for col in score_cols),
    ]
    compare_udf = arrow_udf(compare, ", ".join(fields))
    return with_struct_fields(df, compare_udf(*map(text_of, ["text", *other_cols])))


def _count_windows(texts: TextBatch, width: int) -> np.ndarray:
    return np.maximum(np.diff(texts.offsets) - width + 1, 0)


@cache
def _entropy_tables(window: int) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for the fixed-point sum of c * log2(c) over a window's byte counts.

    Returns the gain from adding a byte, indexed by its current count, and each sum's entropy class.
    """
    terms = np.rint(64 * np.arange(window + 1) * np.log2([1, *range(1, window + 1)]))
    classes = np.linspace(ENTROPY_CLASSES - 1, 0, int(terms[-1]) + 1)
    return np.diff(terms).astype(np.int32), classes.astype(np.int64)


def _insert_features(
    bits: np.ndarray, filter_ids: np.ndarray, features: np.ndarray
) -> None:
    for _ in range(_HASHES_PER_FEATURE):
        features, bit = np.divmod(features, np.uint64(_FILTER_BITS))
        bits[filter_ids, bit] = True


def _comparable_chains(digests: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the filters of two concatenated digest columns, and each chain's start and end offset.

    Uses the narrow-window filter if both digests in a row have one, else the wide-window filters.
    """
    data, offsets = unpack_binary(digests, np.uint8)
    filters = data.reshape(-1, FILTER_BYTES)
    offsets = offsets // FILTER_BYTES
    starts = offsets[:-1].reshape(2, -1)
    ends = offsets[1:].reshape(2, -1)
    is_short = (ends > starts) & (np.append(0, filters[:, -1] & 1)[ends] == 1)
    both_short = is_short.all(axis=0)
    return (
        filters.view(np.uint64),
        np.where(both_short, ends - 1, starts),
        ends - (is_short & ~both_short),
    )


def _popcount(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=1, dtype=np.int64)


def _best_overlaps(
    filters: np.ndarray,
    popcounts: np.ndarray,
    query_ids: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Return each query filter's containment in its chain of `counts` filters from `starts`."""
    left = np.repeat(query_ids, counts)
    right = ragged_range(starts, counts)
    left_bits = popcounts[left]
    right_bits = popcounts[right]
    offsets = lengths_to_offsets(counts)[:-1]
    expected = left_bits * right_bits / _FILTER_BITS
    variance = (
        expected * (1 - left_bits / _FILTER_BITS) * (1 - right_bits / _FILTER_BITS)
    )
    excess = _popcount(filters[left] & filters[right]) - expected
    overlaps = (
        excess
        * (excess > _NOISE * np.sqrt(np.maximum(variance, 1)))
        / (left_bits - expected)
    )
    prev_overlaps = np.roll(overlaps, 1)
    prev_overlaps[offsets] = 0
    return np.minimum(np.maximum.reduceat(overlaps + prev_overlaps, offsets), 1)
