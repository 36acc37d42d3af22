"""Detect PII with validated patterns, plus a skip-chain tagger for what they miss.

The tagger labels all tokens of a document jointly. Mentions of the same name or number share
potentials, so one that follows a cue such as "Dr." or "phone" helps identify the others. Documents
are tagged without a shuffle, and the model sent to the executors has a bounded size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vaultmere.llm import skip_chain
from vaultmere.llm.pii_examples import Example
from vaultmere.llm.pii_features import (
    Tokens,
    build_graph,
    feature_count,
    build_vocabulary,
)
from vaultmere.llm.pii_patterns import PII_TYPES, Span, find_pattern_spans
from vaultmere.llm.texts import TextBatch
from vaultmere.llm.workers import map_batches, apply_text_udf

_NUM_LABELS = len(PII_TYPES) + 1
_SPANS_TYPE = "array<struct<kind string, start bigint, end bigint, by_pattern boolean>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        dict(kind=pa.string(), start=pa.int64(), end=pa.int64(), by_pattern=pa.bool_())
    )
)
# Tokens with the same label are merged into one span when separated by exactly one of these.
_GAPS_WITHIN_SPAN = (b" ", b"'", b") ", b" (", b")", b"/")


@dataclass(frozen=True, eq=False)
class Tagger:
    """A trained PII tagger. Label 0 means non-PII, and the rest follow the order of `PII_TYPES`."""

    vocabulary: np.ndarray
    weights: skip_chain.Weights

    @classmethod
    def fit(
        cls, examples: Sequence[Example], vocabulary: np.ndarray | None = None
    ) -> "Tagger":
        """Train locally on labelled examples, building the vocabulary from them by default."""
        texts = _examples_to_texts(examples)
        tokens = Tokens.of(texts)
        vocabulary = build_vocabulary(tokens) if vocabulary is None else vocabulary
        graph = build_graph(
            texts,
            tokens,
            _label_tokens(texts, tokens, _find_pattern_spans(texts)),
            vocabulary,
        )
        labels = _label_tokens(
            texts, tokens, {row: spans for row, (_, spans) in enumerate(examples)}
        )
        shape = feature_count(vocabulary), _NUM_LABELS
        return cls(vocabulary, skip_chain.fit(graph, labels, shape))

    @classmethod
    def fit_in_shards(
        cls, spark: SparkSession, examples: Sequence[Example], num_shards: int = 6
    ) -> "Tagger":
        """Train one model per shard of the shuffled examples on executors and average the weights.

        See Mann et al., "Efficient Large-Scale Distributed Training of Conditional Maximum Entropy
        Models" (2009). Averaging reduces overfitting to any single shard.
        """
        vocabulary = build_vocabulary(
            Tokens.of(_examples_to_texts(examples)), num_shards
        )
        size = -(-len(examples) // num_shards)
        shards = [
            examples[start : start + size] for start in range(0, len(examples), size)
        ]

        def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard_id in chain.from_iterable(
                batch["id"].to_pylist() for batch in batches
            ):
                stacked = np.concatenate(cls.fit(shards[shard_id], vocabulary).weights)
                yield pa.record_batch(
                    {"shard": [shard_id], "weights": [stacked.tobytes()]}
                )

        shard_ids = spark.range(0, len(shards), numPartitions=len(shards))
        models = sorted(
            map_batches(
                shard_ids, train_shards, "shard bigint, weights binary"
            ).collect()
        )
        mean = np.mean(
            [np.frombuffer(row.weights, np.float32) for row in models], axis=0
        )
        weights = np.split(
            mean.reshape(-1, _NUM_LABELS), [-2 * _NUM_LABELS, -_NUM_LABELS]
        )
        return cls(vocabulary, skip_chain.Weights(*weights))

    def spans(self, texts: TextBatch) -> pa.Array:
        """Return each text's pattern spans, plus the predicted spans that do not overlap them."""
        matches = _find_pattern_spans(texts)
        tokens = Tokens.of(texts)
        results = [
            [(*span, True) for span in matches.get(row, ())]
            for row in range(len(texts))
        ]
        if len(tokens.starts):
            pattern_labels = _label_tokens(texts, tokens, matches)
            graph = build_graph(texts, tokens, pattern_labels, self.vocabulary)
            marginals = skip_chain.compute_marginals(self.weights, graph)
            predicted = np.flatnonzero((marginals[0] < 0.5) & (pattern_labels == 0))
            for row, span in _merge_tokens_into_spans(
                texts, tokens, predicted, marginals[1:, predicted].argmax(axis=0)
            ):
                results[row].append((*span, False))
        for spans in results:
            spans.sort(key=lambda span: (PII_TYPES.index(span[0]), span[1]))
        return pa.array(results, _ARROW_SPANS_TYPE)


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add or replace `spans`, an array of structs with `kind`, `start`, `end` and `by_pattern`.

    Offsets are in code points and `end` is exclusive. Spans are sorted by kind, in `PII_TYPES`
    order, then by start. The model only adds spans and never removes a pattern match. Null or empty
    texts have no spans, and duplicate rows get identical results.
    """
    return docs.withColumn("spans", apply_text_udf(docs, tagger.spans, _SPANS_TYPE))


def _examples_to_texts(examples: Sequence[Example]) -> TextBatch:
    return TextBatch.of(pa.array([example.text for example in examples], pa.string()))


def _find_pattern_spans(texts: TextBatch) -> dict[int, list[Span]]:
    """Return pattern spans by row, skipping rows with no digit or "@" as they cannot match."""
    is_digit_or_at = (texts.data - np.uint8(ord("0")) < 10) | (texts.data == ord("@"))
    rows = np.flatnonzero(texts.count(is_digit_or_at)).tolist()
    return {row: find_pattern_spans(texts[row].decode()) for row in rows}


def _character_starts(texts: TextBatch, row: int) -> np.ndarray:
    """Return the byte offset of each code point in a text, followed by the text's end offset."""
    start, end = texts.offsets[row : row + 2]
    return np.append(start + np.flatnonzero(texts.data[start:end] & 0xC0 != 0x80), end)


def _label_tokens(
    texts: TextBatch, tokens: Tokens, spans_by_row: dict[int, Sequence[Span]]
) -> np.ndarray:
    labels = np.zeros(len(tokens.starts), np.int64)
    for row, spans in spans_by_row.items():
        offsets = _character_starts(texts, row)
        for kind, start, end in spans:
            first = tokens.ends.searchsorted(offsets[start], "right")
            labels[first : tokens.starts.searchsorted(offsets[end])] = (
                PII_TYPES.index(kind) + 1
            )
    return labels


def _merge_tokens_into_spans(
    texts: TextBatch, tokens: Tokens, token_indices: np.ndarray, type_ids: np.ndarray
) -> Iterator[tuple[int, Span]]:
    """Merge adjacent selected tokens of the same PII type and yield `(row, span)` pairs."""
    runs_by_row: dict[int, list[list[int]]] = {}
    for token, type_id in zip(token_indices, type_ids):
        runs = runs_by_row.setdefault(tokens.owners[token], [])
        start = tokens.starts[token]
        if runs and runs[-1][0] == type_id:
            if texts.data[runs[-1][2] : start].tobytes() in _GAPS_WITHIN_SPAN:
                start = runs.pop()[1]
        runs.append([type_id, start, tokens.ends[token]])
    for row, runs in runs_by_row.items():
        offsets = _character_starts(texts, row)
        for type_id, *bounds in runs:
            yield row, Span(PII_TYPES[type_id], *offsets.searchsorted(bounds).tolist())
