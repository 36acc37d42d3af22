"""Near-duplicate clustering with MinHash LSH, candidate verification and connected components.

1. Sketch each document map-side, then keep one representative per distinct shingle set.
2. Documents that match in a band share an LSH bucket. Group each document by its `home`, the
   smallest id in any of its buckets, and verify each group's edges in one task, so a text is
   shuffled once rather than once per band. Oversized groups are split into blocks, with the most
   central document replicated to every block, which connects a large cluster in linear time.
3. Exactly resolve the buckets that span several tiles (units of verification work) and still
   contain several components. Shared shingle counts prune the documents that cannot match another
   component, and only the rest are compared, block by block.

Buckets are never truncated or collected in one place, and candidate pairs are never materialized
as rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from vaultmere.llm.arrays import offsets_to_segment_ids
from vaultmere.llm.components import connected_components
from vaultmere.llm.corpus import select_id_and_text, text_of, unique_column_name
from vaultmere.llm.link_tiles import PROBE, TARGET, find_verified_edges
from vaultmere.llm.minhash import MinHash
from vaultmere.llm.texts import TextBatch
from vaultmere.llm.workers import map_batches
from vaultmere.operators.joins import matching, skew_join, without
from vaultmere.sources.scratch import materialize, materialize_with_count

_SKETCH_SCHEMA = """
    doc_id bigint, n_shingles bigint, set_high bigint, set_low bigint, buckets array<bigint>
"""

# When sizing blocks, a long document takes up one slot per this many shingles.
_SHINGLES_PER_SLOT = 2_000


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), *, block_size: int = 256
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the row's connected component of near duplicates, and the
    document with that id is kept. Null texts and texts without words have no shingles and match
    nothing. Rows that share an id count as one document, which can match through any of its texts.
    Rows with a null id match nothing, get a null component and are kept. `block_size` limits how
    many documents a task holds at once and does not affect the result.
    """
    sketches, duplicates = _sketch_and_cluster(docs, minhash, block_size)
    return skew_join(
        sketches.select("doc_id", "n_shingles"), duplicates, "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        isnull("component_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), *, block_size: int = 256
) -> DataFrame:
    """Return the original rows kept by `near_duplicate_groups`, deduplicated by id and text."""
    _, duplicates = _sketch_and_cluster(docs, minhash, block_size)
    drop_ids = duplicates.select(
        col("doc_id").cast(docs.select("doc_id").schema[0].dataType)
    )
    hash_col = unique_column_name(docs, "version")
    retained = without(docs, drop_ids, "doc_id").withColumn(
        hash_col, xxhash64(text_of())
    )
    return retained.dropDuplicates(["doc_id", hash_col]).drop(hash_col)


def _sketch_and_cluster(
    docs: DataFrame, minhash: MinHash, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's sketch, and the `component_id` of each non-root `doc_id`."""
    texts = select_id_and_text(docs)
    sketches = materialize(_compute_sketches(texts, minhash))
    exact_edges, representatives = _collapse_equal_sets(sketches)
    members = materialize(_candidate_buckets(representatives))
    primary_tiles, replicas = _assign_primary_tiles(members, block_size)
    # Always use a shuffle join for texts: the candidate set grows with the corpus, and near
    # duplicates compress so well that file size is a poor estimate of broadcast size.
    texts = materialize(
        texts.join(primary_tiles.hint("shuffle_hash"), "doc_id").distinct()
    )

    def with_texts(tiles: DataFrame) -> DataFrame:
        return texts.drop("tile").join(tiles.hint("shuffle_hash"), "doc_id")

    candidates = texts.unionByName(with_texts(replicas)).withColumn(
        "roles", lit(PROBE | TARGET)
    )
    duplicates = connected_components(
        find_verified_edges(candidates, minhash).union(exact_edges)
    )
    if (
        unresolved := _find_unresolved_members(members, duplicates, texts, minhash)
    ) is not None:
        edges = find_verified_edges(
            with_texts(_cross_component_tiles(unresolved, block_size)), minhash
        )
        duplicates = connected_components(edges.union(duplicates))
    return sketches, duplicates


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in TextBatch.of(batch["text"]).chunks():
                sets = minhash.shingle_sets(chunk)
                digests = map(
                    xxhash.xxh3_128_digest, np.split(sets.hashes, sets.offsets[1:-1])
                )
                digest_halves = np.frombuffer(b"".join(digests), np.int64)
                buckets = minhash.buckets(minhash.signatures(sets))
                bucket_offsets = np.arange(len(chunk) + 1) * minhash.bands
                columns = {
                    "doc_id": batch["doc_id"][rows],
                    "n_shingles": np.diff(sets.offsets),
                    "set_high": digest_halves[0::2],
                    "set_low": digest_halves[1::2],
                    "buckets": pa.ListArray.from_arrays(
                        bucket_offsets, buckets.ravel()
                    ),
                }
                yield pa.record_batch(columns)

    return map_batches(texts, sketch_batches, _SKETCH_SCHEMA)


def _collapse_equal_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate identical shingle sets, using the smallest id as each set's representative.

    Return the edges from duplicates to their representatives, and the representatives' sketches.
    """
    digest_cols = ["set_high", "set_low"]
    eligible = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    unique_sets = eligible.groupBy(*digest_cols).agg(
        F.min("doc_id").alias("first_id"),
        count("*").alias("holders"),
        *(any_value(name).alias(name) for name in ("n_shingles", "buckets")),
    )
    repeated_sets = materialize(
        unique_sets.filter("holders > 1").select(*digest_cols, "first_id")
    )
    edges = skew_join(
        eligible.select("doc_id", *digest_cols), repeated_sets, digest_cols
    )
    return edges.select("doc_id", "first_id"), unique_sets.withColumnRenamed(
        "first_id", "doc_id"
    )


def _slot_count() -> Column:
    return ceil(col("n_shingles") / _SHINGLES_PER_SLOT)


def _assign_block(num_blocks_col: str) -> Column:
    return pmod(xxhash64("doc_id"), num_blocks_col)


def _explode_blocks(num_blocks_col: str) -> Column:
    return explode(sequence(lit(0).cast("bigint"), col(num_blocks_col) - 1))


def _candidate_buckets(representatives: DataFrame) -> DataFrame:
    """Return the members of buckets that contain at least two documents.

    Each row has `doc_id`, `n_shingles`, `bucket`, and the bucket's `size` and minimum id `first`.
    """
    members = representatives.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    size = count("*").alias("size")
    min_id = F.min("doc_id").alias("first")
    bucket_stats = members.groupBy("bucket").agg(size, min_id)
    return skew_join(members, materialize(bucket_stats.filter("size > 1")), "bucket")


def _assign_primary_tiles(
    members: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the primary `tile` of each `doc_id`, and the tile assignments of replicas.

    The most central document of an oversized group is replicated to all of the group's tiles.
    """
    # A cluster's original text appears in more of its large buckets than any derived copy does.
    doc_stats = members.groupBy("doc_id").agg(
        F.min("first").alias("home"),
        F.sum("size").alias("reach"),
        F.max(_slot_count()).alias("places"),
    )
    oversized_groups = materialize(
        doc_stats.groupBy("home")
        .agg(
            ceil(F.sum("places") / block_size).alias("blocks"),
            min_by("doc_id", struct(-col("reach"), "doc_id")).alias("most_typical"),
        )
        .filter("blocks > 1")
    )
    assignments = skew_join(doc_stats, oversized_groups, "home", "left")
    replicas = oversized_groups.withColumn("block", _explode_blocks("blocks"))
    return (
        assignments.select(
            "doc_id", xxhash64("home", _assign_block("blocks")).alias("tile")
        ),
        replicas.select("most_typical", xxhash64("home", "block")).toDF(
            "doc_id", "tile"
        ),
    )


def _find_unresolved_members(
    members: DataFrame, duplicates: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame | None:
    """Return the members of unresolved buckets that could match another component, or None.

    Sets of sizes a and b reach threshold t only if they share (a + b) * t / (1 + t) shingles.
    Shingles that occur in no other component cannot contribute to that overlap.
    """
    labels = texts.join(duplicates, "doc_id", "left").select(
        "doc_id", "tile", coalesce("component_id", "doc_id").alias("component_id")
    )
    if (members := _filter_unresolved_buckets(members.join(labels, "doc_id"))) is None:
        return None
    candidates = members.select("doc_id", "component_id").distinct()
    overlap = _shared_shingle_counts(
        texts.join(candidates.hint("shuffle_hash"), "doc_id"), minhash
    )
    min_percent = minhash.min_percent
    size_sum = col("n_shingles") + col("smallest")
    can_match = (100 + min_percent) * col("n_shared") >= min_percent * size_sum
    return _filter_unresolved_buckets(members.join(overlap, "doc_id").filter(can_match))


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame | None:
    """Return the members of buckets that span several tiles and components, or None.

    Adds `smallest`, the size of the smallest shingle set in the bucket.
    """
    members = materialize(
        members.select("doc_id", "bucket", "n_shingles", "tile", "component_id")
    )
    is_split = (F.min("tile") < F.max("tile")) & (
        F.min("component_id") < F.max("component_id")
    )
    buckets = members.groupBy("bucket").agg(
        when(is_split, F.min("n_shingles")).alias("smallest")
    )
    unresolved, unresolved_count = materialize_with_count(buckets.dropna())
    return skew_join(members, unresolved, "bucket") if unresolved_count else None


def _shared_shingle_counts(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Count, as `n_shared`, the shingles of each `doc_id` that also occur in another component."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in TextBatch.of(batch["text"]).chunks():
                sets = minhash.shingle_sets(chunk)
                ids = batch.select(["doc_id", "component_id"])[rows]
                shingles = pa.array(sets.hashes.view(np.int64))
                yield ids.take(offsets_to_segment_ids(sets.offsets)).append_column(
                    "shingle", shingles
                )

    postings = map_batches(
        docs, explode_shingles, "doc_id bigint, component_id bigint, shingle bigint"
    )
    postings = materialize(postings)
    is_shared = F.min("component_id") < F.max("component_id")
    shared = (
        postings.groupBy("shingle")
        .agg(is_shared.alias("is_shared"))
        .filter("is_shared")
    )
    shared_postings = matching(
        postings.select("doc_id", "shingle"), materialize(shared), "shingle"
    )
    return shared_postings.groupBy("doc_id").agg(count("*").alias("n_shared"))


def _cross_component_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles that pair members outside a bucket's largest component with the whole bucket."""
    sizes = members.groupBy("bucket", "component_id").agg(
        F.sum(_slot_count()).alias("places")
    )
    total_slots = F.sum("places")
    max_slots = F.max("places")
    plans = sizes.groupBy("bucket").agg(
        max_by("component_id", struct("places", "component_id")).alias("largest"),
        ceil(total_slots / block_size).alias("target_blocks"),
        ceil((total_slots - max_slots) / block_size).alias("probe_blocks"),
    )
    planned = skew_join(members, materialize(plans), "bucket")
    targets = planned.select(
        "bucket",
        _explode_blocks("probe_blocks"),
        _assign_block("target_blocks"),
        "doc_id",
        lit(TARGET),
    )
    probes = planned.filter("component_id <> largest").select(
        "bucket",
        _assign_block("probe_blocks"),
        _explode_blocks("target_blocks"),
        "doc_id",
        lit(PROBE),
    )
    tiled = targets.union(probes).toDF(
        "bucket", "probe_block", "target_block", "doc_id", "roles"
    )
    tile = xxhash64("bucket", "probe_block", "target_block").alias("tile")
    return tiled.select(tile, "doc_id", "roles")
