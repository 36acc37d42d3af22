"""Tokenize documents and pack them into binary token id matrices for training.

Each task packs its own partition in windows of a few thousand documents, so tokens are never
shuffled, memory use does not grow with the input, and a failed task can safely be retried.
"""

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from vaultmere.llm.arrays import (
    pack_binary,
    lengths_to_offsets,
    offsets_to_segment_ids,
    unpack_binary,
)
from vaultmere.llm.best_fit import best_fit_decreasing
from vaultmere.llm.corpus import select_id_and_text
from vaultmere.llm.tokenizing import (
    SEQUENCE_LENGTH,
    Pieces,
    Vocabulary,
    tokenize_batches,
)
from vaultmere.llm.workers import map_batches

_SEQUENCE_SCHEMA = """
    n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>,
    doc_ids array<bigint>, doc_starts array<bigint>, dtype string
"""
_TOKENS_PER_BATCH = 1 << 19


class TokenMatrices(NamedTuple):
    """Packed sequences in model input format. `cu_seqlens` has one array per matrix row."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: list[np.ndarray]


def pack_token_matrices(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    length: int = SEQUENCE_LENGTH,
    dtype: str = "<u2",
    window_tokens: int = 1 << 23,
) -> DataFrame:
    """Pack documents using best-fit decreasing, returning one row per sequence of `length` tokens.

    `input_ids`, `position_ids`: one row of each matrix, as raw integers of numpy type `dtype`.
    Positions reset to 0 at each segment. Everything after the first `n_tokens` tokens is padding,
    which uses the EOS token id and position 0.
    `cu_seqlens`: cumulative segment lengths, from 0 to `n_tokens`.
    `doc_ids`, `doc_starts`: each segment's document id and its token offset within that document.

    Only documents longer than a sequence are split, and concatenating their segments in `doc_starts`
    order recovers every token. A null or empty text yields only the EOS token, duplicate rows are
    each packed, and a null `doc_id` stays null. A token id that overflows `dtype` raises an error.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_per_batch = max(_TOKENS_PER_BATCH // length, 1)
        for window in _iter_windows(
            tokenize_batches(batches, vocabulary, length), window_tokens, dtype
        ):
            bins = best_fit_decreasing(np.diff(window.offsets).tolist(), length)
            for start in range(0, len(bins), rows_per_batch):
                batch_bins = bins[start : start + rows_per_batch]
                yield _build_sequence_batch(
                    window, batch_bins, length, vocabulary.end_id
                )

    if length - 1 > np.iinfo(dtype).max:
        raise ValueError(f"positions up to {length - 1} do not fit {dtype}")
    sequences = map_batches(select_id_and_text(docs), pack_partition, _SEQUENCE_SCHEMA)
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def write_token_matrices(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences as Parquet and read them back. `path` must not already exist."""
    sequences.write.options(**{"parquet.enable.dictionary": "false"}).parquet(path)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path)


def as_matrices(sequences: pa.Table | pa.RecordBatch) -> TokenMatrices:
    """View one or more packed sequences, read with pyarrow, as numpy arrays for a data loader."""
    dtype = sequences["dtype"][0].as_py()
    input_ids, position_ids = (
        unpack_binary(sequences[name], dtype)[0].reshape(len(sequences), -1)
        for name in ("input_ids", "position_ids")
    )
    cu_seqlens = [bounds.values.to_numpy() for bounds in sequences["cu_seqlens"]]
    return TokenMatrices(input_ids, position_ids, cu_seqlens)


def _iter_windows(
    chunks: Iterable[Pieces], window_tokens: int, dtype: str
) -> Iterator[Pieces]:
    buffer, buffered_tokens = [], 0
    for chunk in chunks:
        if chunk.ids.max() > np.iinfo(dtype).max:
            raise ValueError(f"token id {chunk.ids.max()} does not fit {dtype}")
        buffer.append(chunk._replace(ids=chunk.ids.astype(dtype)))
        buffered_tokens += len(chunk.ids)
        if buffered_tokens >= window_tokens:
            yield _concat_pieces(buffer)
            buffer, buffered_tokens = [], 0
    if buffer:
        yield _concat_pieces(buffer)


def _concat_pieces(chunks: list[Pieces]) -> Pieces:
    return Pieces(
        pa.concat_arrays([chunk.doc_ids for chunk in chunks]),
        np.concatenate([chunk.numbers for chunk in chunks]),
        np.concatenate([chunk.ids for chunk in chunks]),
        lengths_to_offsets(
            np.concatenate([np.diff(chunk.offsets) for chunk in chunks])
        ),
    )


def _build_sequence_batch(
    window: Pieces, bins: list[list[int]], length: int, pad_id: int
) -> pa.RecordBatch:
    piece_indices = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_offsets = lengths_to_offsets(np.fromiter(map(len, bins), np.int64))
    rows = offsets_to_segment_ids(bin_offsets)
    src_starts = window.offsets[piece_indices]
    sizes = window.offsets[piece_indices + 1] - src_starts
    token_offsets = lengths_to_offsets(sizes)
    ends = token_offsets[1:] - token_offsets[bin_offsets[rows]]

    dtype = window.ids.dtype
    row_offsets = np.arange(len(bins) + 1)
    input_ids = np.full((len(bins), length), pad_id, dtype)
    position_ids = np.zeros_like(input_ids)
    positions = np.arange(length, dtype=dtype)
    for row, src_start, size, end in np.column_stack(
        [rows, src_starts, sizes, ends]
    ).tolist():
        input_ids[row, end - size : end] = window.ids[src_start : src_start + size]
        position_ids[row, end - size : end] = positions[:size]

    cu_seqlens = np.insert(ends, bin_offsets[:-1], 0).astype(np.int32)
    columns = {
        "n_tokens": np.diff(token_offsets[bin_offsets]).astype(np.int32),
        "input_ids": pack_binary(input_ids, row_offsets),
        "position_ids": pack_binary(position_ids, row_offsets),
        "cu_seqlens": pa.ListArray.from_arrays(bin_offsets + row_offsets, cu_seqlens),
        "doc_ids": pa.ListArray.from_arrays(
            bin_offsets, window.doc_ids.take(piece_indices)
        ),
        "doc_starts": pa.ListArray.from_arrays(
            bin_offsets, window.numbers[piece_indices] * length
        ),
        "dtype": pa.repeat(dtype.str, len(bins)),
    }
    return pa.record_batch(columns)
