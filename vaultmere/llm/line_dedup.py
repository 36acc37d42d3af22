"""Cross-document line deduplication using only DataFrame operations.

Lines are shuffled as hashes, pre-aggregated to one row per hash and task before the index join.
Duplicates are then found by joining on both hash and document, so a line that occurs in every
document does not become a hot key. Text is shuffled at most once, to join with the lines to drop.
"""

from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    substring,
    transform,
    translate,
    xxhash64,
)

from vaultmere.llm.corpus import (
    GREATEST_ID,
    WHITE_SPACE,
    dedup_sort_key,
    text_of,
    unique_column_name,
)
from vaultmere.llm.line_index import HASH_COLUMNS, LineIndex
from vaultmere.sources.scratch import materialize, scratch_location

MIN_KEY_CHARS = 10


def drop_repeated_lines(
    docs: DataFrame,
    *,
    with_counts: bool = False,
    min_chars: int = MIN_KEY_CHARS,
    batches: int = 3,
    fanout: int = 2,
) -> DataFrame:
    """Remove from `text` every line that also occurs in a document with a smaller `doc_id`.

    Lines are normalized for comparison by trimming ASCII whitespace and lowercasing A-Z. Those with
    fewer than `min_chars` code points after normalization are always kept. The first document that
    contains a line keeps all its occurrences. The corpus is added to a new `LineIndex` in `batches`
    id ranges; batching does not affect the result.

    Every row is returned. `with_counts` adds or replaces `n_lines` (before deduplication) and
    `n_dropped`. Null or empty text counts as one empty line and is returned as an empty string.
    Rows that share an id count as one document, as do rows with a null id, which sort last.
    """
    spark = docs.sparkSession
    lines = materialize(_hash_lines(docs, min_chars))
    index = LineIndex(spark, scratch_location(spark), fanout=fanout)
    for batch_number, predicate in enumerate(_id_range_predicates(lines, batches)):
        index.add(batch_number, lines.filter(predicate))
    return _remove_duplicate_lines(docs, lines, index.holders(), with_counts)


def drop_seen_lines(
    docs: DataFrame,
    index: LineIndex,
    batch_number: int,
    *,
    with_counts: bool = False,
    min_chars: int = MIN_KEY_CHARS,
) -> DataFrame:
    """Apply `drop_repeated_lines` incrementally to a new batch, with earlier batches in `index`.

    Earlier batches take precedence regardless of their ids, which must not recur in this batch.
    Reprocessing a batch is idempotent, so this is safe to use in a streaming `foreachBatch`.
    """
    lines = materialize(_hash_lines(docs, min_chars))
    index.add(batch_number, lines)
    return _remove_duplicate_lines(
        docs, lines, index.holders(batch_number), with_counts
    )


def _split_lines() -> Column:
    return split(text_of(), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return a hash row per line of at least `min_chars`. `version` distinguishes same-id texts."""
    lines = docs.select(
        dedup_sort_key().alias("holder"),
        xxhash64(text_of()).alias("version"),
        _split_lines().alias("lines"),
    ).select("holder", "version", posexplode("lines").alias("number", "line"))
    key = translate(btrim("line", lit(WHITE_SPACE)), ascii_uppercase, ascii_lowercase)
    is_long = (
        length(substring(btrim("line", lit(WHITE_SPACE)), 1, min_chars)) >= min_chars
    )
    hash_cols = [
        xxhash64(lit(seed), "key").alias(name) for seed, name in enumerate(HASH_COLUMNS)
    ]
    keyed_lines = lines.filter(is_long).withColumn("key", key)
    return keyed_lines.select(*hash_cols, "holder", "version", "number")


def _id_range_predicates(lines: DataFrame, batches: int) -> list[Column]:
    """Return predicates that split all ids into ascending ranges with similar line counts."""
    fractions = [i / batches for i in range(1, batches + 1)]
    quantiles = lines.agg(percentile_approx("holder", fractions, 100)).first()[0] or []
    bounds = sorted({*quantiles[:-1], GREATEST_ID})
    doc_key = col("holder")
    return [
        doc_key <= bounds[0],
        *((doc_key > a) & (doc_key <= b) for a, b in pairwise(bounds)),
    ]


def _remove_duplicate_lines(
    docs: DataFrame, lines: DataFrame, first_occurrences: DataFrame, with_counts: bool
) -> DataFrame:
    doc_key_col, version_col, dropped_col, lines_col = (
        unique_column_name(docs, name)
        for name in ("holder", "version", "dropped", "lines")
    )
    lines_to_drop = (
        lines.join(first_occurrences, [*HASH_COLUMNS, "holder"], "left_anti")
        .groupBy(col("holder").alias(doc_key_col), col("version").alias(version_col))
        .agg(collect_set("number").alias(dropped_col))
    )
    # Use a shuffle hash join to avoid sorting the rows that carry the text.
    joined = (
        docs.withColumns(
            {doc_key_col: dedup_sort_key(), version_col: xxhash64(text_of())}
        )
        .join(lines_to_drop.hint("shuffle_hash"), [doc_key_col, version_col], "left")
        .withColumns(
            {
                lines_col: _split_lines(),
                dropped_col: coalesce(dropped_col, array().cast("array<int>")),
            }
        )
    )
    kept_indices = array_except(sequence(lit(0), size(lines_col) - 1), dropped_col)
    output_cols = {
        "text": array_join(transform(kept_indices, lambda i: col(lines_col)[i]), "\n")
    }
    if with_counts:
        output_cols["n_lines"] = size(lines_col).cast("bigint")
        output_cols["n_dropped"] = size(dropped_col).cast("bigint")
    return joined.withColumns(output_cols).drop(
        doc_key_col, version_col, dropped_col, lines_col
    )
