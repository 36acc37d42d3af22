"""Quality filters that drop documents with too much internal repetition.

Words are hashed once, and a rolling hash extends each n-gram by one word to get the next length. An
n-gram can only repeat if its prefix does, so the search exits after a few lengths on typical prose.
Metrics are computed within each partition, with no shuffle.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from vaultmere.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    offsets_to_segment_ids,
    hash_ranges,
    run_bounds,
)
from vaultmere.llm.texts import ByteRanges, TextBatch
from vaultmere.llm.workers import apply_text_udf, with_struct_fields

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
# Ordinary prose repeats short phrases. The thresholds for n >= 5 and for lines come from
# Rae et al., "Scaling Language Models: Methods, Analysis & Insights from Training Gopher" (2021).
_NGRAM_THRESHOLDS = {2: 0.70, 3: 0.40, 4: 0.34, 5: 0.15, 7: 0.13, 10: 0.10}

_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, line_coverage double, ngram_coverage array<double>
"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a document must meet to pass the repetition filter.

    Coverage is the fraction of a document's word characters in lines or word n-grams that already
    occurred earlier in that document. `max_ngram_coverage` maps n-gram length to its threshold.
    """

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_line_coverage: float = 0.20
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=_NGRAM_THRESHOLDS.copy
    )


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and pass/fail flags to each document.

    `n_words`, `word_chars`: number of words (split on ASCII whitespace) and of code points in them.
    `n_symbols`: number of characters from the set `#*$%&|<>`.
    `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    `n_repeat_words`: number of words in repeated trigrams, including their first occurrences.
    `base_failed`: whether the document has too few words or too many repeated words.
    `line_coverage`, `ngram_coverage`: see `RepetitionRules`; the latter is ordered by ascending n.
    `kept`: true if `base_failed` is false and no coverage exceeds its threshold.

    A null or empty text scores zero on every metric and fails the minimum word count. Duplicate
    rows get the same result, and existing columns with these names are overwritten.
    """
    return with_struct_fields(docs, _metrics_column(docs, rules))


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Filter to the rows that `measure_repetition` flags as `kept`, leaving columns unchanged."""
    return docs.filter(_metrics_column(docs, rules)["kept"])


def _metrics_column(docs: DataFrame, rules: RepetitionRules) -> Column:
    return apply_text_udf(docs, partial(_compute_metrics, rules=rules), _METRICS_SCHEMA)


def _compute_metrics(texts: TextBatch, rules: RepetitionRules) -> pa.Array:
    words = texts.words()
    char_offsets = texts.code_points_before()
    doc_indices = offsets_to_segment_ids(words.offsets)
    word_lengths = char_offsets[words.ends] - char_offsets[words.starts]
    cum_word_chars = np.concatenate([[0], np.cumsum(word_lengths, dtype=np.int64)])
    n_words = np.diff(words.offsets)
    word_chars = np.diff(cum_word_chars[words.offsets])

    ngram_sizes = sorted(rules.max_ngram_coverage)
    dup_ngram_chars = np.zeros((len(texts), len(ngram_sizes)))
    n_repeat_words = np.zeros(len(texts), np.int64)
    for n, repeated, duplicates in _find_repeated_ngrams(
        texts, words, max([_REPEAT_WINDOW, *ngram_sizes])
    ):
        if n == _REPEAT_WINDOW:
            covered = _covered_indices(repeated, n, len(doc_indices))
            n_repeat_words = np.bincount(doc_indices[covered], minlength=len(texts))
        if n in ngram_sizes:
            covered = _covered_indices(duplicates, n, len(doc_indices))
            char_counts = np.bincount(
                doc_indices[covered], word_lengths[covered], len(texts)
            )
            dup_ngram_chars[:, ngram_sizes.index(n)] = char_counts
    n_dup_lines, dup_line_chars = _count_duplicate_lines(texts, words, cum_word_chars)

    line_coverage = dup_line_chars / np.maximum(word_chars, 1)
    ngram_coverage = dup_ngram_chars / np.maximum(word_chars, 1)[:, None]
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_word_percent * n_words
    )
    passes_ngram_checks = (
        ngram_coverage <= [rules.max_ngram_coverage[n] for n in ngram_sizes]
    ).all(axis=1)
    metrics = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": texts.count(
            np.any([texts.data == symbol for symbol in _SYMBOLS], axis=0)
        ),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed
        & passes_ngram_checks
        & (line_coverage <= rules.max_line_coverage),
        "line_coverage": line_coverage,
        "ngram_coverage": pa.array(ngram_coverage.tolist(), pa.list_(pa.float64())),
    }
    return pa.record_batch(metrics).to_struct_array()


def _find_repeated_ngrams(
    texts: TextBatch, words: ByteRanges, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (n, all starts, non-first starts) for n-grams repeated within a text, from n = 2."""
    word_hashes = hash_ranges(texts.data, words.starts, words.ends)
    doc_indices = offsets_to_segment_ids(words.offsets)
    text_ends = words.offsets[doc_indices + 1]
    starts = np.arange(len(doc_indices))
    rolling_hashes = _salt_hashes_by_doc(word_hashes, doc_indices)
    for n in range(2, max_n + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        rolling_hashes = (
            rolling_hashes[in_bounds] * GOLDEN_GAMMA + word_hashes[starts + n - 1]
        )
        repeated, duplicates = _find_duplicate_indices(rolling_hashes)
        if not len(repeated):
            return
        yield n, starts[repeated], starts[duplicates]
        starts = starts[repeated]
        rolling_hashes = rolling_hashes[repeated]


def _count_duplicate_lines(
    texts: TextBatch, words: ByteRanges, cum_word_chars: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines that repeat an earlier line, and their word characters."""
    lines = texts.runs(texts.data != ord("\n"))
    doc_indices = offsets_to_segment_ids(lines.offsets)
    _, duplicates = _find_duplicate_indices(
        _salt_hashes_by_doc(
            hash_ranges(texts.data, lines.starts, lines.ends), doc_indices
        )
    )
    first_words, end_words = np.searchsorted(
        words.starts, [lines.starts[duplicates], lines.ends[duplicates]]
    )
    char_counts = cum_word_chars[end_words] - cum_word_chars[first_words]
    return (
        np.bincount(doc_indices[duplicates][char_counts > 0], minlength=len(texts)),
        np.bincount(doc_indices[duplicates], char_counts, len(texts)),
    )


def _salt_hashes_by_doc(hashes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    return hashes + mix64(doc_indices.astype(np.uint64) + GOLDEN_GAMMA)


def _find_duplicate_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices of non-unique keys, and the subset excluding first occurrences."""
    order = np.argsort(keys)
    bounds = run_bounds(keys[order])
    counts = np.diff(bounds)
    indices = order[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    first_indices = np.minimum.reduceat(indices, np.cumsum(counts) - counts)
    return np.sort(indices), indices[indices != np.repeat(first_indices, counts)]


def _covered_indices(starts: np.ndarray, length: int, n_words: int) -> np.ndarray:
    is_covered = np.zeros(n_words, bool)
    for offset in range(length):
        is_covered[starts + offset] = True
    return np.flatnonzero(is_covered)
