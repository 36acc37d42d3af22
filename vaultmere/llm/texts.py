"""Text batches stored as one contiguous UTF-8 byte array for vectorized numpy operations."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from vaultmere.llm.arrays import lengths_to_offsets, ragged_range, unpack_binary

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
_CHUNK_BYTES = 1 << 18


class ByteRanges(NamedTuple):
    """Byte ranges in a batch. The ranges of text `i` are at indices `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts, where text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Create a view of a string or binary column, which must not contain nulls."""
        return cls(*unpack_binary(column, np.uint8))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()

    def chunks(self, max_bytes: int = _CHUNK_BYTES) -> Iterator[tuple[slice, Self]]:
        """Yield (row slice, chunk) pairs of whole texts: up to `max_bytes`, or one longer text."""
        start_row = 0
        while start_row < len(self):
            start_byte = self.offsets[start_row]
            end_row = max(
                int(np.searchsorted(self.offsets, start_byte + max_bytes, "right")) - 1,
                start_row + 1,
            )
            offsets = self.offsets[start_row : end_row + 1]
            yield slice(start_row, end_row), TextBatch(
                self.data[start_byte : offsets[-1]], offsets - start_byte
            )
            start_row = end_row

    def only(self, row_mask: np.ndarray) -> Self:
        """Return a copy of the texts selected by `row_mask`."""
        starts = self.offsets[:-1][row_mask]
        sizes = np.diff(self.offsets)[row_mask]
        return TextBatch(
            self.data[ragged_range(starts, sizes)], lengths_to_offsets(sizes)
        )

    def lower(self) -> Self:
        """Return a copy with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return TextBatch(
            self.data + is_upper.view(np.uint8) * np.uint8(32), self.offsets
        )

    def is_in_word(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace."""
        return (self.data != ord(" ")) & (self.data - np.uint8(ord("\t")) > 4)

    def words(self) -> ByteRanges:
        """Return the byte ranges of words, split on ASCII whitespace."""
        return self.runs(self.is_in_word())

    def runs(self, byte_mask: np.ndarray) -> ByteRanges:
        """Return the maximal runs of bytes selected by `byte_mask`, split at text boundaries."""
        continues_run = np.zeros(len(self.data) + 1, bool)
        np.logical_and(byte_mask[1:], byte_mask[:-1], out=continues_run[1:-1])
        continues_run[self.offsets] = False
        starts = np.flatnonzero(byte_mask & ~continues_run[:-1])
        ends = np.flatnonzero(byte_mask & ~continues_run[1:]) + 1
        return ByteRanges(starts, ends, np.searchsorted(starts, self.offsets))

    def count(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `byte_mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), self.offsets))

    def code_points_before(self) -> np.ndarray:
        """Map each byte offset in the batch, including the end, to its code point offset."""
        char_offsets = np.zeros(len(self.data) + 1, np.int32)
        np.cumsum(self.data & 0xC0 != 0x80, dtype=np.int32, out=char_offsets[1:])
        return char_offsets
