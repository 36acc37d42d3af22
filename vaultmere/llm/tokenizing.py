"""Tokenize documents and split the token ids into pieces that fit a training sequence.

A BPE tokenizer encodes each word independently, and most words in a corpus are repeats. Texts are
therefore split at word boundaries, and each worker caches the token ids of the resulting fragments
in a fixed-size table. The tokenizer runs only on cache misses.
"""

import base64
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame

from vaultmere.llm.arrays import (
    pack_binary,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ragged_range,
    hash_ranges,
)
from vaultmere.llm.corpus import select_id_and_text
from vaultmere.llm.texts import TextBatch
from vaultmere.llm.workers import map_batches

SEQUENCE_LENGTH = 2048
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization regex for byte-level BPE; rank files do not include it.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_CACHE_SLOTS = 1 << 22
_CACHED_IDS = 1 << 24
_MAX_RUN_LENGTH = 1 << 19

Encoder = Callable[[list[str]], list[list[int]]]


@dataclass(frozen=True)
class Vocabulary:
    """A `tokenizers` JSON file or a `.tiktoken` rank file, and the EOS id that ends each document.

    `file` is opened on the executors, with relative paths resolved against their `TOKENIZER_DIR`.
    Set `splits_words` to False to encode whole texts. This is required if tokens can span word
    boundaries or the tokenizer marks the start of a text.
    """

    file: str
    end_id: int
    splits_words: bool = True


class Pieces(NamedTuple):
    """Piece `i` has tokens `ids[offsets[i]:offsets[i + 1]]` and index `numbers[i]` in its document."""

    doc_ids: pa.Array
    numbers: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each row, append the EOS token, and split the result if it exceeds `max_length`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and
    `ids` as little-endian uint32. Every piece except a document's last has `max_length` tokens. A
    null or empty text yields only the EOS token, and duplicate rows yield duplicate pieces.
    """

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in tokenize_batches(batches, vocabulary, max_length):
            columns = {
                "doc_id": pieces.doc_ids,
                "piece": pieces.numbers.astype(np.int32),
                "start": pieces.numbers * max_length,
                "length": np.diff(pieces.offsets),
                "ids": pack_binary(pieces.ids, pieces.offsets),
            }
            yield pa.record_batch(columns)

    return map_batches(select_id_and_text(docs), split_partition, _PIECE_SCHEMA)


def tokenize_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, max_length: int
) -> Iterator[Pieces]:
    """Tokenize `select_id_and_text` batches on an executor, yielding pieces per chunk of rows."""
    cache = _fragment_cache(
        str(Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), vocabulary.file))
    )
    for batch in batches:
        for rows, texts in TextBatch.of(batch["text"]).chunks():
            if vocabulary.splits_words:
                boundaries = _find_word_boundaries(texts, cache.special_tokens)
            else:
                boundaries = np.unique(texts.offsets)
            ids, token_offsets = cache.encode(texts.data, boundaries)
            doc_offsets = token_offsets[np.searchsorted(boundaries, texts.offsets)]
            ids = np.insert(ids, doc_offsets[1:], vocabulary.end_id)
            doc_offsets += np.arange(len(doc_offsets))
            piece_counts = -(-np.diff(doc_offsets) // max_length)
            doc_indices = offsets_to_segment_ids(lengths_to_offsets(piece_counts))
            piece_numbers = ragged_range(0, piece_counts)
            offsets = np.append(
                doc_offsets[doc_indices] + piece_numbers * max_length, len(ids)
            )
            yield Pieces(
                batch["doc_id"][rows].take(doc_indices), piece_numbers, ids, offsets
            )


def _find_word_boundaries(
    texts: TextBatch, special_tokens: Sequence[bytes]
) -> np.ndarray:
    """Return the offsets of guaranteed word boundaries. Texts with a special token are not split."""
    data = texts.data
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    # In UTF-8, non-ASCII whitespace has a lead byte of 0xC2 or 0xE1 to 0xE3.
    is_non_space = (data > ord(" ")) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & is_non_space[1:]
    for row in range(len(texts)):
        if any(token in texts[row] for token in special_tokens):
            is_boundary[texts.offsets[row] : texts.offsets[row + 1]] = False
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class _FragmentCache:
    """A direct-mapped cache from a fragment's 64-bit hash to its token ids, cleared when full."""

    def __init__(self, encoder: Encoder, special_tokens: Sequence[bytes] = ()):
        self._encoder = encoder
        self.special_tokens = special_tokens
        self._clear(_CACHED_IDS)

    def _clear(self, capacity: int) -> None:
        self._slots = np.zeros(
            _CACHE_SLOTS, [("hash", "u8"), ("start", "i4"), ("count", "i4")]
        )
        self._ids, self._used = np.empty(capacity, "<u4"), 0

    def encode(
        self, data: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the fragments between `boundaries`, and their token offsets."""
        hashes = hash_ranges(data, boundaries[:-1], boundaries[1:])
        slots = (hashes % np.uint64(_CACHE_SLOTS)).view(np.int64)
        entries = self._slots.take(slots)
        misses = np.flatnonzero(entries["hash"] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        raw = data.tobytes()
        byte_ranges = zip(
            boundaries[unique_misses].tolist(), boundaries[unique_misses + 1].tolist()
        )
        encoded = self._encoder([raw[start:end].decode() for start, end in byte_ranges])
        offsets = self._used + lengths_to_offsets(
            np.fromiter(map(len, encoded), np.int64)
        )
        if offsets[-1] > len(self._ids):
            self._clear(max(_CACHED_IDS, offsets[-1] - self._used))
            return self.encode(data, boundaries)

        self._ids[self._used : offsets[-1]] = np.fromiter(
            chain.from_iterable(encoded), np.uint32
        )
        self._used = offsets[-1]
        new_entries = np.empty(len(unique_misses), self._slots.dtype)
        new_entries["hash"], new_entries["start"], new_entries["count"] = (
            hashes[unique_misses],
            offsets[:-1],
            np.diff(offsets),
        )
        self._slots[slots[unique_misses]], entries[misses] = (
            new_entries,
            new_entries[inverse],
        )
        counts = entries["count"].astype(np.int64)
        return self._ids.take(
            ragged_range(entries["start"], counts)
        ), lengths_to_offsets(counts)


@lru_cache(maxsize=1)
def _fragment_cache(path: str) -> _FragmentCache:
    if path.endswith(".tiktoken"):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        bpe = tiktoken.Encoding(
            "", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return _FragmentCache(
            lambda texts: [_encode_by_ranks(bpe, text) for text in texts]
        )
    # Spark allocates one core per task, which the `tokenizers` thread pool would oversubscribe.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    special_tokens = [
        token.content.encode()
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return _FragmentCache(
        lambda texts: [encoding.ids for encoding in encode(texts)], special_tokens
    )


def _encode_by_ranks(bpe: tiktoken.Encoding, text: str) -> list[int]:
    """Encode in chunks (losslessly), since a million spaces would overflow tiktoken's regex stack."""
    ids = bpe.encode_ordinary(text[:_MAX_RUN_LENGTH])
    for start in range(_MAX_RUN_LENGTH, len(text), _MAX_RUN_LENGTH):
        ids += bpe.encode_ordinary(text[start : start + _MAX_RUN_LENGTH])
    return ids
