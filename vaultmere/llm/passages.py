"""Split texts into short passages so that identical windows end up in the same collection.

A window is a substring of exactly the minimum duplicate length. Its anchor is its minimizer: the
smallest hash among its substrings of about half that length. Identical windows therefore have the
same anchor. Adjacent windows usually share an anchor too, and each such run forms one passage.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from vaultmere.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sliding_uint64,
    ragged_range,
    run_bounds,
    sliding_minimum,
)
from vaultmere.llm.collection_bwt import (
    BLANK,
    RoundFiles,
    build_index,
    inverse_suffix_array,
)
from vaultmere.llm.corpus import GREATEST_ID
from vaultmere.llm.texts import TextBatch

# Both limits keep the working arrays within the CPU cache.
_WINDOWS_PER_SLICE = 1 << 15
_PASSAGES_PER_COLLECTION = 1 << 12


class Passages(NamedTuple):
    """Runs of `counts` consecutive windows, starting at byte offsets `starts` in a text batch."""

    anchors: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


class Distinct(NamedTuple):
    """Deduplicated `strings`, with the smallest document id for each in `holders`.

    `which` maps each input row to its distinct string, and `is_later` flags rows with a larger id.
    """

    strings: np.ndarray
    holders: np.ndarray
    which: np.ndarray
    is_later: np.ndarray

    @classmethod
    def of(cls, strings: np.ndarray, doc_ids: np.ndarray) -> "Distinct":
        """Deduplicate the rows of a collection."""
        width = strings.shape[1]
        buffer = pa.py_buffer(np.ascontiguousarray(strings).ravel())
        rows = pa.Array.from_buffers(pa.binary(width), len(strings), [None, buffer])
        encoded = rows.dictionary_encode()
        inverse = encoded.indices.to_numpy()
        count = len(encoded.dictionary)
        min_ids = np.full(count, GREATEST_ID)
        unique_rows = np.empty(count, np.int64)
        np.minimum.at(min_ids, inverse, doc_ids)
        unique_rows[inverse] = np.arange(len(inverse))
        return cls(strings[unique_rows], min_ids, inverse, doc_ids > min_ids[inverse])

    def pick(self, values: np.ndarray) -> np.ndarray:
        """Return one value per distinct string, taken from any of its input rows."""
        selected = np.empty(len(self.strings), values.dtype)
        selected[self.which] = values
        return selected

    def spread(self, is_repeat: np.ndarray) -> np.ndarray:
        """Expand the window duplicate mask from distinct strings to all input rows.

        Every window of an `is_later` row counts as a duplicate.
        """
        return is_repeat[self.which] | self.is_later[:, None]


@dataclass(frozen=True)
class Windows:
    """Sizes and operations for sliding windows of `length` bytes, which must be at least 8."""

    length: int

    @property
    def anchor_bytes(self) -> int:
        """Length of the substrings that are hashed to choose the anchor."""
        return 8 * max(self.length // 16, 1)

    @property
    def per_passage(self) -> int:
        """Maximum number of windows in a passage."""
        return self.length - self.anchor_bytes + 1

    @property
    def passage_bytes(self) -> int:
        """Maximum passage length in bytes."""
        return self.length + self.per_passage - 1

    def passages(self, texts: TextBatch) -> Passages:
        """Split the texts into ordered passages that cover each window exactly once."""
        num_windows = max(len(texts.data) - self.length + 1, 0)
        anchors = [np.empty(0, np.uint64)]
        run_starts = [np.empty(0, np.int64)]
        for offset in range(0, num_windows, _WINDOWS_PER_SLICE):
            minimizers = self._anchors(
                texts.data[offset:][: _WINDOWS_PER_SLICE + self.length - 1]
            )
            local_starts = run_bounds(minimizers)[:-1]
            anchors.append(mix64(minimizers[local_starts]))
            run_starts.append(offset + local_starts)
        anchors = np.concatenate(anchors)
        run_starts = np.concatenate(run_starts)

        last_windows = texts.offsets[1:] - self.length
        text_bounds = np.clip(
            np.concatenate([texts.offsets, last_windows + 1]), 0, num_windows
        )
        split_points = np.sort(np.concatenate([run_starts, text_bounds]), kind="stable")
        starts = split_points[:-1]
        counts = np.diff(split_points)
        text_rows = np.searchsorted(texts.offsets[:-1], starts, "right") - 1
        # Only periodic text can have an anchor run longer than one passage.
        num_parts = np.where(
            starts <= last_windows[text_rows], -(-counts // self.per_passage), 0
        )
        part_offsets = ragged_range(0, num_parts) * self.per_passage
        starts = np.repeat(starts, num_parts) + part_offsets
        counts = np.minimum(
            np.repeat(counts, num_parts) - part_offsets, self.per_passage
        )
        return Passages(
            anchors[np.searchsorted(run_starts, starts, "right") - 1], starts, counts
        )

    def strings(
        self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return the passage bytes as a collection of fixed-width rows padded with `BLANK`."""
        width = self.passage_bytes
        padded = np.concatenate([data, np.zeros(width, np.uint8)])
        is_padding = np.arange(width) >= np.arange(self.length - 1, width + 1)[:, None]
        return (
            sliding_window_view(padded, width)[starts]
            | (is_padding * np.uint8(BLANK))[counts]
        )

    def exist_in(self, strings: np.ndarray) -> np.ndarray:
        """Return a mask of the window positions in each passage that contain no padding."""
        return strings[:, self.length - 1 :] != BLANK

    def find_repeats(
        self,
        strings: np.ndarray,
        doc_ids: np.ndarray,
        anchors: np.ndarray,
        files: RoundFiles,
    ) -> np.ndarray:
        """Flag the windows of each passage that also occur in a document with a smaller id."""
        order = np.argsort(anchors)
        bounds = run_bounds(anchors[order])
        target_splits = [*range(0, len(order), _PASSAGES_PER_COLLECTION), len(order)]
        is_repeat = np.zeros((len(order), self.per_passage), bool)
        for start, end in pairwise(
            np.unique(bounds[np.searchsorted(bounds, target_splits)])
        ):
            rows = order[start:end]
            is_repeat[rows] = self._repeats_in_collection(
                strings[rows], doc_ids[rows], files
            )
        return is_repeat

    def _repeats_in_collection(
        self, strings: np.ndarray, doc_ids: np.ndarray, files: RoundFiles
    ) -> np.ndarray:
        # Suffixes starting with the same window are adjacent in the index, with LCP >= `length`.
        index = build_index(strings, files)
        intervals = np.cumsum(index.lcp < self.length, dtype=np.int32)
        window_ids = intervals[
            inverse_suffix_array(strings, index)[:, : self.per_passage]
        ]
        min_doc_ids = np.full(intervals[-1] + 1, GREATEST_ID)
        np.minimum.at(
            min_doc_ids, window_ids.ravel(), np.repeat(doc_ids, self.per_passage)
        )
        return min_doc_ids[window_ids] < doc_ids[:, None]

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        chunk_hashes = sliding_uint64(data) * GOLDEN_GAMMA
        chunk_hashes ^= chunk_hashes >> np.uint64(29)
        hashes = np.zeros(len(data) - self.anchor_bytes + 1, np.uint64)
        for offset in range(0, self.anchor_bytes, 8):
            hashes += chunk_hashes[offset : offset + len(hashes)]
            hashes *= GOLDEN_GAMMA
        return sliding_minimum(hashes, self.per_passage)
