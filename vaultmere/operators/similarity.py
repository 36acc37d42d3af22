"""Similarity self-join for strings within edit distance 2, without comparing all pairs in a block.

Two such strings always share a signature, so an equi-join on signatures generates candidates with
no false negatives. Candidates are then verified by edit distance. There are two signature types:

* Segments. Split the shorter string in three: two edits leave one segment intact, near its
  original position (Li et al., "Pass-Join", 2011). These are few and cheap, but not selective
  when a segment is frequent, such as a common first name.
* Deletions. Both strings become equal after deleting at most two characters from each. These are
  numerous but highly selective, so they are used for short strings in large blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    substr,
    xxhash64,
)

from vaultmere.operators.joins import skew_join
from vaultmere.session import task_count
from vaultmere.sources.scratch import materialize, materialize_if_needed

MAX_EDITS = 2
_SEGMENTS = MAX_EDITS + 1
_SHORT_TEXT_LENGTH = 32

# Segment specs are (length difference from the shorter string, segment index, position shift).
# Some intact segment is preceded by no more edits than segments, and the same holds after it.
_INDEX_SEGMENTS = [(0, segment, 0) for segment in range(_SEGMENTS)]
_PROBE_SEGMENTS = [
    (length_diff, segment, shift)
    for length_diff in range(MAX_EDITS + 1)
    for segment in range(_SEGMENTS)
    for shift in range(-segment, segment + 1)
    if abs(length_diff - shift) <= MAX_EDITS - segment
]


def find_similar_text_pairs(
    df: DataFrame,
    block_keys: Sequence[str],
    text_col: str,
    large_block_threshold: int = 500,
) -> DataFrame:
    """Return the unique pairs of distinct strings in each block that are within edit distance 2.

    The output has the blocking keys, `text`, `other_text` and `distance`. A block is large if it
    has more than `large_block_threshold` distinct strings; this only affects performance.
    """
    texts = materialize_if_needed(
        df.select(*block_keys, col(text_col).alias("text")).distinct()
    )
    multi_text_blocks = texts.groupBy(*block_keys).count().filter("count > 1")
    texts = materialize(skew_join(texts, multi_text_blocks, block_keys))
    length = F.length("text")
    in_large_block = col("count") > large_block_threshold

    def join_on_signature(shorter: DataFrame, longer: DataFrame) -> DataFrame:
        # Size estimates ignore signature fan-out, so hint a sort-merge join to prevent a broadcast.
        longer = longer.withColumnRenamed("text", "other_text").hint("merge")
        return shorter.join(longer, ["_sign", *block_keys]).select(
            *block_keys, "text", "other_text"
        )

    # The two length ranges overlap by MAX_EDITS to cover pairs that straddle the length cutoff.
    deletions = _with_deletion_signatures(
        texts.filter(in_large_block & (length <= _SHORT_TEXT_LENGTH + MAX_EDITS))
    )
    segment_texts = texts.filter(~in_large_block | (length > _SHORT_TEXT_LENGTH))
    segments = (
        _with_segment_signatures(segment_texts, specs)
        for specs in (_INDEX_SEGMENTS, _PROBE_SEGMENTS)
    )
    candidates = join_on_signature(deletions, deletions).union(
        join_on_signature(*segments)
    )

    return (
        candidates.filter("text != other_text")
        .filter(struct(length, "text") < struct(F.length("other_text"), "other_text"))
        .withColumn("distance", levenshtein("text", "other_text", MAX_EDITS))
        .filter("distance >= 0")
        .distinct()
    )


def _with_segment_signatures(
    texts: DataFrame, specs: Sequence[tuple[int, int, int]]
) -> DataFrame:
    """Explode each string into one row per segment spec, with the signature in `_sign`."""
    length_diff, segment, shift = (col("_place")[i] for i in range(3))
    length = F.length("text") - length_diff
    start, end = ((length * n / _SEGMENTS).cast("int") for n in (segment, segment + 1))
    signature = xxhash64(
        length, segment, substr("text", start + shift + 1, end - start)
    )
    exploded = texts.withColumn("_place", explode(lit([[*spec] for spec in specs])))
    return exploded.withColumn("_sign", signature)


def _with_deletion_signatures(texts: DataFrame) -> DataFrame:
    """Explode each string into its variants with up to two deletions, hashed into `_sign`."""

    def delete_char(text: Column | str, position_col: str) -> Column:
        return overlay(text, lit(""), position_col, 1)

    # Deleting just past the end of the string is a no-op.
    length = F.length("text")
    return (
        texts.repartition(task_count(texts.sparkSession), "text")
        .withColumn("_first", explode(sequence(lit(1), length + 1)))
        .withColumn("_second", explode(sequence("_first", greatest("_first", length))))
        .withColumn(
            "_sign", xxhash64(delete_char(delete_char("text", "_first"), "_second"))
        )
    )
