"""Near-duplicate verification within a tile, a set of candidate documents that fits in one task.

Candidate pairs are prefiltered by MinHash signature, then verified on their full shingle sets.
Pairs that are already connected are skipped, so a tile of n documents yields fewer than n edges.
"""

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vaultmere.llm.arrays import lengths_to_offsets
from vaultmere.llm.minhash import MinHash
from vaultmere.llm.texts import TextBatch
from vaultmere.llm.workers import map_batches
from vaultmere.session import task_count

# Role bit flags. Each probe in a tile is compared with each target. A document can be both.
PROBE, TARGET = 1, 2

_LINKS_PER_BATCH = 10_000


class _TileMember(NamedTuple):
    doc_id: int
    roles: int
    shingles: np.ndarray
    signature: np.ndarray


def find_verified_edges(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Link each near-duplicate to the first document of its connected component within a tile.

    `members` has the columns `tile`, `doc_id`, `roles` and `text`.
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = (
            edge
            for _, tile in groupby(_iter_tile_members(batches, minhash), itemgetter(0))
            for edge in _spanning_edges([member for _, member in tile], minhash)
        )
        while edge_batch := list(islice(edges, _LINKS_PER_BATCH)):
            yield pa.record_batch(
                list(np.array(edge_batch, np.int64).T), ["one", "other"]
            )

    candidates = members.select("tile", "doc_id", "roles", "text")
    candidates = candidates.repartition(task_count(members.sparkSession), "tile")
    candidates = candidates.sortWithinPartitions("tile", "doc_id")
    return map_batches(candidates, verify_partition, "one bigint, other bigint")


def _iter_tile_members(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[tuple[int, _TileMember]]:
    for batch in batches:
        tiles, doc_ids, roles = (
            batch[name].to_pylist() for name in ("tile", "doc_id", "roles")
        )
        for rows, texts in TextBatch.of(batch["text"]).chunks():
            sets = minhash.shingle_sets(texts)
            shingles = np.split(sets.hashes, sets.offsets[1:-1])
            members = map(
                _TileMember,
                doc_ids[rows],
                roles[rows],
                shingles,
                minhash.signatures(sets),
            )
            yield from zip(tiles[rows], members)


def _spanning_edges(
    members: list[_TileMember], minhash: MinHash
) -> Iterator[tuple[int, int]]:
    signatures = np.array([member.signature for member in members])
    sizes = np.array([len(member.shingles) for member in members])
    is_target = np.array([bool(member.roles & TARGET) for member in members]) & (
        sizes > 0
    )
    components = np.arange(len(members))
    for i, probe in enumerate(members):
        if not (probe.roles & PROBE and sizes[i]):
            continue
        is_target[i] = False
        candidates = np.flatnonzero(is_target & (components != components[i]))
        agreement = np.count_nonzero(signatures[candidates] == probe.signature, axis=1)
        candidates = candidates[agreement >= minhash.min_agreement]
        if not len(candidates):
            continue
        candidate_shingles = np.concatenate([members[j].shingles for j in candidates])
        nearest = probe.shingles.take(
            probe.shingles.searchsorted(candidate_shingles), mode="clip"
        )
        overlap = np.add.reduceat(
            nearest == candidate_shingles,
            lengths_to_offsets(sizes[candidates])[:-1],
            dtype=np.int64,
        )
        is_match = 100 * overlap >= minhash.min_percent * (
            sizes[i] + sizes[candidates] - overlap
        )
        if is_match.any():
            to_merge = components[np.append(candidates[is_match], i)]
            components[np.isin(components, to_merge)] = to_merge.min()
    for member, root in zip(members, components):
        if members[root] is not member:
            yield member.doc_id, members[root].doc_id
