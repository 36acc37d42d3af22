"""Deduplication by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from vaultmere.operators.sieve import sieve
from vaultmere.session import is_small, small_tasks
from vaultmere.sources.scratch import materialize

# A key alone takes about 5 bytes in a shuffle, and about 20 times that during aggregation.
_KEY_BYTES_PER_TASK = 4 * 2**20

# A single task can sort this many rows if they all land in the same partition.
_FEW_REPEATED_ROWS = 250_000


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], latest_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row with the greatest `latest_by` for each key, plus any extra `aggregates`.

    Ties are broken by the greatest remaining columns in table order, with nulls lowest, so the
    result does not depend on input order. Partial aggregation runs before the shuffle, so a
    heavily duplicated key costs no more than any other.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *latest_by)]
    latest = rows.groupBy(*keys).agg(
        F.max(struct(*latest_by, *other_cols)).alias("_row"), *aggregates
    )
    columns = [name if name in keys else f"_row.{name}" for name in rows.columns]
    return latest.select(*columns, *latest.columns[len(keys) + 1 :])


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a materialized DataFrame of the keys that occur more than once.

    Each task holds a counter per key, so larger inputs use more tasks rather than larger ones.
    """
    return _count_duplicate_keys(rows, keys).select(*keys)


def latest_per_key_sparse(
    rows: DataFrame, keys: Sequence[str], latest_by: Sequence[str], count_col: str
) -> DataFrame:
    """Return `latest_per_key` with a row count per key, optimized for mostly unique keys.

    For rows with a unique key, usually only the key is shuffled. The trade-off is that large
    inputs are scanned three times. Tasks stay small regardless of the number of duplicates.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return latest_per_key(df, keys, latest_by, count("*").alias(count_col))

    if is_small(rows):
        return deduplicate(rows)
    deduped, unique = _resolve_duplicates(rows, keys, deduplicate)
    return deduped.unionByName(unique.withColumn(count_col, lit(1).cast("bigint")))


def drop_sparse_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop duplicate rows. Like `latest_per_key_sparse`, avoid shuffling rows with unique `keys`."""
    if is_small(rows):
        return rows.distinct()
    deduped, unique = _resolve_duplicates(
        rows, keys, lambda candidates: candidates.distinct()
    )
    return deduped.unionByName(unique)


def _count_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    key_counts = rows.groupBy(*keys).agg(count("*").alias("_copies"))
    with small_tasks(rows, shuffled_bytes=_KEY_BYTES_PER_TASK):
        return materialize(key_counts.filter("_copies > 1"))


def _resolve_duplicates(
    rows: DataFrame, keys: Sequence[str], deduplicate: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Apply `deduplicate` to candidate duplicates and return (deduplicated rows, unique rows).

    A task holds every candidate it reads in memory. Unless there are few, they are deduplicated
    eagerly in small tasks, because the caller's action would use the session's task size, which
    grows with the input.
    """
    duplicate_keys = _count_duplicate_keys(rows, keys)
    candidates, unique = sieve(rows, duplicate_keys.select(*keys))
    num_duplicate_rows = duplicate_keys.agg(F.sum("_copies")).first()[0] or 0
    if num_duplicate_rows <= _FEW_REPEATED_ROWS:
        return deduplicate(candidates), unique
    with small_tasks(rows):
        return materialize(deduplicate(candidates)), unique
