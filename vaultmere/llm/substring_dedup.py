"""Exact substring deduplication across documents, using suffix sorting.

A corpus-wide suffix array does not fit on one machine, and building it column by column would take
one round per byte of the longest document. Instead, documents are split into `passages`, passages
that could share a window are grouped into a collection, and each collection is indexed separately.

Documents are hash-partitioned into fixed-size blocks, and anchors into buckets. Blocks and buckets
then exchange packed arrays in two rounds, with each response in the same order as its request:

1. A block requests the frequency of its anchors. A passage with a unique anchor has no duplicates.
2. It deduplicates and sends the remaining passages, and the suffix index reports which of their
   windows occur in an earlier document. Passages with a hot anchor would skew one collection, so
   they are sent as individual windows, each bucketed by its own hash.

Each block is read three times from one shuffle, and a bucket receives a hot string once per block.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from vaultmere.llm.arrays import (
    pack_binary,
    lengths_to_offsets,
    hash_ranges,
    run_bounds,
)
from vaultmere.llm.collection_bwt import round_files
from vaultmere.llm.corpus import select_id_and_text, dedup_sort_key
from vaultmere.llm.passages import Distinct, Windows
from vaultmere.llm.texts import TextBatch
from vaultmere.llm.workers import ship_package
from vaultmere.session import task_count
from vaultmere.sources.scratch import scratch_location

_MESSAGE_SCHEMA = "block bigint, bucket bigint, content binary"
_CLEANED_SCHEMA = """
    doc_id bigint, n_bytes bigint, kept binary, removed array<struct<start bigint, end bigint>>
"""

_ANCHOR_COUNT = np.dtype([("anchor", "u4"), ("count", "u2")])
_UNIQUE, _SHARED, _CROWDED = range(3)


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    block_bytes: int = 1 << 22,
    crowd: int = 10_000,
    work_dir: str | None = None,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` that also occurs under a smaller `doc_id`.

    Texts are compared as UTF-8 bytes. Matches never span documents, may overlap, and are computed
    on the original input. Each output row has `doc_id`, `n_bytes`, the `kept` bytes (which may split
    a multibyte character), and the maximal `removed` ranges. A null or empty text gives empty output.
    Rows with the same id are not deduplicated against each other, and null ids sort last.

    `block_bytes` is how much text a task holds in memory at once, and `crowd` is the passage count
    above which an anchor is treated as a hot key; neither affects the result. Temporary index files
    go to `work_dir`, which `pyarrow.fs` must be able to open (default: under `spark.checkpoint.dir`).
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    spark = docs.sparkSession
    ship_package(spark)
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_blocks = max(-(-total_bytes // block_bytes), task_count(spark))
    work_dir = work_dir or scratch_location(spark)
    search = _DuplicateSearch(Windows(min_bytes), -(-n_blocks // 2), crowd, work_dir)

    keyed_docs = select_id_and_text(docs).withColumns(
        {"holder": dedup_sort_key(), "version": xxhash64("text")}
    )
    keyed_docs = keyed_docs.withColumn(
        "block", pmod(xxhash64("holder", "version"), lit(n_blocks))
    )

    def cogroup_with_docs(responses: DataFrame):
        return keyed_docs.groupBy("block").cogroup(responses.groupBy("block"))

    anchors = keyed_docs.groupBy("block").applyInArrow(
        lambda block: search.ask(block), _MESSAGE_SCHEMA
    )
    anchor_statuses = anchors.groupBy("bucket").applyInArrow(
        lambda requests: search.count(requests), _MESSAGE_SCHEMA
    )
    passages = cogroup_with_docs(anchor_statuses).applyInArrow(
        lambda left, right: search.send(left, right), _MESSAGE_SCHEMA
    )
    duplicate_flags = passages.groupBy("bucket").applyInArrow(
        lambda requests: search.index(requests), _MESSAGE_SCHEMA
    )
    responses = anchor_statuses.withColumn("is_last", lit(False)).union(
        duplicate_flags.select("*", lit(True))
    )
    return cogroup_with_docs(responses).applyInArrow(
        lambda left, right: search.cut(left, right), _CLEANED_SCHEMA
    )


class _Block:
    """The documents in a block, sorted deterministically so every read sees the same order."""

    def __init__(self, rows: pa.Table, windows: Windows):
        self.rows = rows.sort_by([("holder", "ascending"), ("version", "ascending")])
        self.texts = TextBatch.of(self.rows["text"])
        self.passages = windows.passages(self.texts)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.texts.offsets, positions, "right") - 1


class _IndexRequests:
    """The strings a block sends for indexing, given the status of each anchor in sorted order."""

    def __init__(self, block: _Block, anchor_statuses: np.ndarray, windows: Windows):
        anchors, starts, counts = block.passages
        anchor_statuses = anchor_statuses[np.unique(anchors, return_inverse=True)[1]]
        candidates = np.flatnonzero(anchor_statuses != _UNIQUE)
        self.starts = starts[candidates]
        self._counts = counts[candidates]
        doc_keys = block.rows["holder"].to_numpy()[block.owners(self.starts)]
        distinct_passages = Distinct.of(
            windows.strings(block.texts.data, self.starts, self._counts), doc_keys
        )

        self._is_whole = distinct_passages.pick(anchor_statuses[candidates]) == _SHARED
        self._singled_out = np.nonzero(
            windows.exist_in(distinct_passages.strings) & ~self._is_whole[:, None]
        )
        rows, columns = self._singled_out
        data = distinct_passages.strings.ravel()
        window_starts = rows * windows.passage_bytes + columns
        distinct_windows = Distinct.of(
            windows.strings(data, window_starts, np.ones_like(window_starts)),
            distinct_passages.holders[rows],
        )
        window_hashes = hash_ranges(
            data,
            distinct_windows.pick(window_starts),
            distinct_windows.pick(window_starts) + windows.length,
        )

        self._whole = distinct_passages
        self._single = distinct_windows
        self.keys = np.concatenate(
            [distinct_passages.pick(anchors[candidates])[self._is_whole], window_hashes]
        )
        self.strings = np.concatenate(
            [distinct_passages.strings[self._is_whole], distinct_windows.strings]
        )
        self.holders = np.concatenate(
            [distinct_passages.holders[self._is_whole], distinct_windows.holders]
        )

    @cached_property
    def order(self) -> np.ndarray:
        """The order in which the strings are sent."""
        return np.argsort(self.keys, kind="stable")

    def repeats(self, responses: np.ndarray) -> np.ndarray:
        """Flag each window of the passages at `starts` that also occurs in an earlier document."""
        flags = np.empty_like(responses)
        n_whole_passages = np.count_nonzero(self._is_whole)
        flags[self.order] = responses
        is_duplicate = np.zeros((len(self._is_whole), responses.shape[1]), bool)
        is_duplicate[self._is_whole] = flags[:n_whole_passages]
        is_duplicate[self._singled_out] = self._single.spread(
            flags[n_whole_passages:, :1]
        )[:, 0]
        return self._whole.spread(is_duplicate) & (
            np.arange(responses.shape[1]) < self._counts[:, None]
        )


@dataclass(frozen=True)
class _DuplicateSearch:
    """The five deduplication steps, which alternate between running per block and per bucket."""

    windows: Windows
    buckets: int
    crowd: int
    work_dir: str

    @property
    def _passage_type(self) -> np.dtype:
        width = self.windows.passage_bytes
        return np.dtype([("key", "u4"), ("holder", "i8"), ("string", "u1", (width,))])

    def ask(self, rows: pa.Table) -> pa.Table:
        anchors, counts = np.unique(
            _Block(rows, self.windows).passages.anchors, return_counts=True
        )
        records = np.empty(len(anchors), _ANCHOR_COUNT)
        # Collisions from truncating anchors to 32 bits only cause extra passages to be indexed.
        records["anchor"], records["count"] = anchors, np.minimum(
            counts, np.iinfo("u2").max
        )
        return self._parcels(rows, anchors, records)

    def count(self, requests: pa.Table) -> pa.Table:
        records, offsets = _unpack_messages(requests, _ANCHOR_COUNT)
        inverse = np.unique(records["anchor"], return_inverse=True)[1]
        totals = np.bincount(inverse, records["count"])
        anchor_statuses = np.select(
            [totals == 1, totals <= self.crowd], [_UNIQUE, _SHARED], _CROWDED
        )
        return _pack_responses(
            requests, anchor_statuses.astype(np.uint8)[inverse], offsets
        )

    def send(self, rows: pa.Table, anchor_statuses: pa.Table) -> pa.Table:
        requests = _IndexRequests(
            _Block(rows, self.windows),
            _unpack_in_bucket_order(anchor_statuses),
            self.windows,
        )
        records = np.empty(len(requests.keys), self._passage_type)
        records["key"], records["holder"] = requests.keys, requests.holders
        records["string"] = requests.strings
        return self._parcels(
            rows, requests.keys[requests.order], records.take(requests.order)
        )

    def index(self, requests: pa.Table) -> pa.Table:
        records, offsets = _unpack_messages(requests, self._passage_type)
        distinct = Distinct.of(records["string"], records["holder"].copy())
        with round_files(self.work_dir) as files:
            keys = distinct.pick(records["key"])
            is_duplicate = self.windows.find_repeats(
                distinct.strings, distinct.holders, keys, files
            )
        return _pack_responses(
            requests, np.packbits(distinct.spread(is_duplicate), axis=1), offsets
        )

    def cut(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block(rows, self.windows)
        width = self.windows.per_passage
        is_last_round = responses["is_last"].to_numpy()
        requests = _IndexRequests(
            block,
            _unpack_in_bucket_order(responses.filter(~is_last_round)),
            self.windows,
        )
        bits = _unpack_in_bucket_order(responses.filter(is_last_round)).reshape(
            -1, -(-width // 8)
        )
        is_duplicate = requests.repeats(
            np.unpackbits(bits, axis=1, count=width).view(bool)
        )
        passage_indices, window_offsets = np.nonzero(is_duplicate)
        doc_indices = block.owners(requests.starts)[passage_indices]
        return _remove_windows(
            block,
            requests.starts[passage_indices] + window_offsets,
            doc_indices,
            self.windows.length,
        )

    def _parcels(
        self, rows: pa.Table, keys: np.ndarray, records: np.ndarray
    ) -> pa.Table:
        """Range-partition records by their sorted 64-bit keys, one message per non-empty bucket."""
        bucket_ids = (
            (keys >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)
        ).view("i8")
        offsets = run_bounds(bucket_ids)
        block_ids = pa.repeat(rows["block"][0], len(offsets) - 1)
        routing_keys = pa.table(
            {"block": block_ids, "bucket": bucket_ids[offsets[:-1]]}
        )
        return _pack_responses(routing_keys, records, offsets)


def _pack_responses(
    routing_keys: pa.Table, values: np.ndarray, offsets: Iterable[int]
) -> pa.Table:
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(values[start:end].tobytes()) for start, end in pairwise(offsets)
    ]
    messages = routing_keys.select(["block", "bucket"])
    return messages.append_column("content", pa.array(payloads, pa.binary()))


def _unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    payloads = list(
        map(zstandard.ZstdDecompressor().decompress, messages["content"].to_pylist())
    )
    sizes = np.fromiter(map(len, payloads), np.int64)
    return (
        np.frombuffer(b"".join(payloads), dtype),
        lengths_to_offsets(sizes) // dtype.itemsize,
    )


def _unpack_in_bucket_order(responses: pa.Table) -> np.ndarray:
    return _unpack_messages(responses.sort_by("bucket"), np.dtype("u1"))[0]


def _remove_windows(
    block: _Block, windows: np.ndarray, doc_indices: np.ndarray, length: int
) -> pa.Table:
    """Remove windows from the block's documents. `windows` holds their ascending start offsets."""
    texts = block.texts
    is_gap = np.ones(len(windows) + 1, bool)
    is_gap[1:-1] = (np.diff(windows) > length) | (np.diff(doc_indices) > 0)
    starts = windows[is_gap[:-1]]
    ends = windows[is_gap[1:]] + length
    doc_indices = doc_indices[is_gap[:-1]]
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)

    span_offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    doc_starts = texts.offsets[doc_indices]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    output_offsets = texts.offsets - lengths_to_offsets(ends - starts)[span_offsets]
    columns = {
        "doc_id": block.rows["doc_id"],
        "n_bytes": np.diff(texts.offsets),
        "kept": pack_binary(texts.data[keep_mask], output_offsets),
        "removed": pa.ListArray.from_arrays(span_offsets, spans),
    }
    return pa.table(columns)
