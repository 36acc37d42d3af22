"""Vectorized helpers for ragged ranges, sliding windows and hashing."""

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ragged_range(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element, given the segment `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the minimum of each sliding window in log(window_size) passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at each byte offset through `len(data)`, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, deterministic across machines and runs."""
    words = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(words[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * GOLDEN_GAMMA
    long_idx = np.flatnonzero(lengths > 8)
    if len(long_idx):
        counts = (lengths[long_idx] - 1) >> 3
        chunk_idx = ragged_range(1, counts)
        pos = np.repeat(starts[long_idx], counts) + 8 * chunk_idx
        chunks = (
            words[pos]
            & _LOW_BYTE_MASKS[np.minimum(np.repeat(ends[long_idx], counts) - pos, 8)]
        )
        chunks = mix64(mix64(chunks) + chunk_idx.view(np.uint64) * GOLDEN_GAMMA)
        hashes[long_idx] += np.add.reduceat(chunks, lengths_to_offsets(counts)[:-1])
    return hashes


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the rows of `values` into an Arrow binary array, one element per range in `offsets`."""
    values = np.ascontiguousarray(values)
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * row_bytes),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat value array and row offsets. Inverse of `pack_binary`."""
    array = column.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if not len(array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(memoryview(data or b"")[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // np.dtype(dtype).itemsize
