"""Column-wise construction of a string collection's Burrows-Wheeler transform (BWT) and LCP array.

See Bauer, Cox and Rosone, "Lightweight Algorithms for Constructing and Inverting the BWT of String
Collections" (2013), and Cox, Garofalo, Rosone and Sciortino, "Lightweight LCP Construction for Very
Large Collections of Strings" (2016). Suffixes are never compared directly. Each round inserts one
more symbol of every string, from right to left: it reads the partial arrays sequentially from the
previous round's file and writes the extended arrays to a new file.

A collection is a byte matrix with one string per row, right-padded with `BLANK`.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import numpy as np
from pyarrow.fs import FileSystem

# Sentinel byte that never occurs in UTF-8. In the BWT it marks a suffix with no predecessor yet.
BLANK = 0xFF


class SuffixIndex(NamedTuple):
    """Each sorted suffix's preceding symbol and longest common prefix with the previous suffix.

    The empty suffixes come first, in the order of their strings.
    """

    bwt: np.ndarray
    lcp: np.ndarray


class RoundFiles:
    """Per-round scratch files, reusable across index builds. Only the latest file is retained."""

    def __init__(self, file_system: FileSystem, folder: str):
        self._file_system = file_system
        self._folder = folder
        self._round = 0

    def write(self, index: SuffixIndex) -> None:
        """Write the next round's file."""
        self._round += 1
        with self._file_system.open_output_stream(
            self._path, compression=None
        ) as stream:
            stream.write(index.lcp)
            stream.write(index.bwt)

    def take(self, lcp_dtype: np.dtype) -> SuffixIndex:
        """Read and delete the latest file."""
        with self._file_system.open_input_file(self._path) as stream:
            data = np.frombuffer(stream.read_buffer(), np.uint8)
        self._file_system.delete_file(self._path)
        num_suffixes = len(data) // (1 + lcp_dtype.itemsize)
        return SuffixIndex(
            data[-num_suffixes:].copy(), data[:-num_suffixes].view(lcp_dtype)
        )

    @property
    def _path(self) -> str:
        return f"{self._folder}/round-{self._round}"


@contextmanager
def round_files(location: str) -> Iterator[RoundFiles]:
    """Yield `RoundFiles` in a unique temporary folder under `location` to isolate task attempts."""
    file_system, parent = FileSystem.from_uri(
        quote(location.replace("s3a:", "s3:", 1), safe=":/@")
    )
    folder = f"{parent}/{uuid4().hex}"
    file_system.create_dir(folder)
    try:
        yield RoundFiles(file_system, folder)
    finally:
        file_system.delete_dir(folder)


def build_index(strings: np.ndarray, files: RoundFiles) -> SuffixIndex:
    """Index all suffixes of one or more strings, in one round per symbol of the longest string."""
    num_strings, width = strings.shape
    lcp_dtype = np.min_scalar_type(width)
    files.write(
        SuffixIndex(
            np.full(num_strings, BLANK, np.uint8), np.zeros(num_strings, lcp_dtype)
        )
    )
    positions = np.arange(num_strings)
    for symbols in np.ascontiguousarray(strings.T[::-1]):
        active = np.flatnonzero(symbols != BLANK)
        if len(active):
            active = active[np.argsort(-positions[active])]
            index = files.take(lcp_dtype)
            index.bwt[positions[active]] = symbols[active]
            index, positions[active] = _extend_index(
                index, positions[active], num_strings
            )
            files.write(index)
    return files.take(lcp_dtype)


def inverse_suffix_array(strings: np.ndarray, index: SuffixIndex) -> np.ndarray:
    """Return the sorted rank of the suffix that starts at each row and column."""
    num_strings, width = strings.shape
    lf_map = np.empty(len(index.bwt), np.int32)
    lf_map[np.argsort(index.bwt, kind="stable")] = np.arange(
        num_strings, num_strings + len(index.bwt)
    )
    ranks = np.empty((width, num_strings), np.int32)
    current = np.arange(num_strings)
    for column in reversed(range(width)):
        current = np.where(strings[:, column] != BLANK, lf_map[current], current)
        ranks[column] = current
    return ranks.T


def _extend_index(
    index: SuffixIndex, positions: np.ndarray, num_strings: int
) -> tuple[SuffixIndex, np.ndarray]:
    """Insert the one-symbol extensions of the suffixes at `positions` (in descending order).

    Returns the extended index and the positions of the new suffixes in it.
    """
    bwt, lcp = index
    size = len(bwt) + len(positions)
    # LF mapping: a symbol's k-th occurrence in the BWT maps to the k-th suffix starting with it.
    by_symbol = np.argsort(bwt, kind="stable")
    is_extended = np.zeros(len(bwt), bool)
    is_extended[positions] = True
    sorted_ranks = np.flatnonzero(is_extended.take(by_symbol))
    rank_by_position = np.empty(len(bwt), np.int32)
    rank_by_position[by_symbol[sorted_ranks]] = sorted_ranks
    ranks = rank_by_position[positions]

    # The LCP of two suffixes with the same first symbol is one more than the LCP of their tails,
    # which is the range minimum of the LCP array between those tails.
    pred, succ = by_symbol.take([ranks - 1, ranks + 1], mode="wrap")
    has_pred = (pred < positions) & (bwt[pred] == bwt[positions])
    has_succ = (succ > positions) & (bwt[succ] == bwt[positions])
    bounds = [
        np.where(has_pred, pred, positions),
        positions,
        np.where(has_succ, succ, positions),
    ]
    min_lcp = np.minimum.reduceat(np.roll(lcp, -1), np.column_stack(bounds).ravel())

    new_positions = num_strings + ranks
    is_old = np.ones(size, bool)
    is_old[new_positions] = False
    new_bwt = np.full(size, BLANK, np.uint8)
    new_lcp = np.empty(size + 1, lcp.dtype)
    new_bwt[is_old], new_lcp[:-1][is_old] = bwt, lcp
    new_lcp[new_positions + 1] = (min_lcp[1::3] + 1) * has_succ
    new_lcp[new_positions] = (min_lcp[0::3] + 1) * has_pred
    return SuffixIndex(new_bwt, new_lcp[:-1]), new_positions
