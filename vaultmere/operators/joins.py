"""Joins that stay parallel when the join keys are skewed.

Adaptive query execution (AQE) splits a skewed partition only if it reaches hundreds of megabytes
and both sides come directly from a shuffle, and it may miss the skew among thousands of
partitions. These joins do not rely on it. Unless the other side is small enough to broadcast,
they first detect hot keys, at the cost of a scan of the key columns, and handle them separately.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from vaultmere.operators.sieve import sieve
from vaultmere.session import fits_broadcast, is_small, is_small_input, task_count
from vaultmere.sources.scratch import materialize

JoinKeys = str | Sequence[str]

_SAMPLE_FRACTION = 0.01

# Any key beyond this limit has under 0.05% of the rows and is processed as a regular key.
_MAX_HOT_KEYS = 2_000

# A single task handles this many output rows quickly, so skew below this size is harmless.
_SMALL_JOIN_PAIRS = 10_000


def find_hot_keys(
    rows: DataFrame,
    on: JoinKeys,
    above_share: float | None = None,
    once_per: Sequence[str] = (),
) -> Column | None:
    """Return a predicate for keys with over `above_share` of the rows, or None if there are none.

    The default threshold is half of one task's share. Rows with the same key and `once_per` values
    count once. The result is a sample-based estimate, used only to choose how rows are processed,
    never which rows are returned.
    """
    key_hash = xxhash64(*_key_names(on))
    sampled = rows.select(key_hash.alias("_key"), *once_per).sample(
        _SAMPLE_FRACTION, seed=0
    )
    if once_per:
        sampled = sampled.distinct()
    # The rollup's grand total has a null key and sorts first.
    top_keys = (
        sampled.rollup("_key").count().orderBy(desc("count")).take(1 + _MAX_HOT_KEYS)
    )
    if not top_keys:
        return None
    share = above_share or 0.5 / task_count(rows.sparkSession)
    threshold = max(share * top_keys[0]["count"], 1)
    hot_hashes = [
        value for value, count in top_keys if value is not None and count > threshold
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
    row_id: Sequence[str] | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of `left`.

    Rows with hot keys are spread across tasks, and matching `right` rows are replicated to each.
    If `left` is expensive to compute, pass a cheaper DataFrame with a similar key distribution as
    `keys_like`. `row_id` lists the columns that distinguish rows within a key, and defaults to the
    first non-key column.
    """
    columns = left.columns
    keys = _key_names(on)
    salt_col = "_salt"
    while salt_col in map(str.lower, [*columns, *right.columns]):
        salt_col += "_"
    if fits_broadcast(right):
        right = broadcast(right)
    elif (is_hot := _hot_keys_to_shuffle(left, right, on, keys_like)) is not None:
        row_id = _non_key_columns(left, on)[:1] if row_id is None else row_id
        left, right = _salt_join_sides(left, right, row_id, is_hot, salt_col)
        keys.append(salt_col)
    else:
        right = _prevent_broadcast(right)
    return _move_columns_first(left.join(right, keys, how).drop(salt_col), columns)


def many_to_many_join(left: DataFrame, right: DataFrame, on: JoinKeys) -> DataFrame:
    """Perform an inner join dominated by output size, spreading high-fanout keys over all tasks.

    This also applies to small inputs. For each key, the larger side is salted and the smaller
    side is replicated.
    """
    columns, keys = left.columns, _key_names(on)
    left_id = _non_key_columns(left, on)
    right_id = _non_key_columns(right, on)
    left_hot_keys, right_hot_keys = _find_high_fanout_keys(left, right, keys)
    key_hash, salt_cols = xxhash64(*keys), []
    if left_hot_keys:
        left, right = _salt_join_sides(
            left, right, left_id, key_hash.isin(left_hot_keys), "_left_salt"
        )
        salt_cols.append("_left_salt")
    if right_hot_keys:
        right, left = _salt_join_sides(
            right, left, right_id, key_hash.isin(right_hot_keys), "_right_salt"
        )
        salt_cols.append("_right_salt")
    if salt_cols:
        # Repartition explicitly, or AQE would coalesce the partitions based on their input size.
        num_partitions = task_count(left.sparkSession)
        left, right = (
            side.repartition(num_partitions, *keys, *salt_cols).hint("merge")
            for side in (left, right)
        )
    return _move_columns_first(
        left.join(right, [*keys, *salt_cols]).drop(*salt_cols), columns
    )


def matching(rows: DataFrame, wanted: DataFrame, on: JoinKeys) -> DataFrame:
    """Left semi join `rows` with `wanted`. Rows with hot keys are not shuffled."""
    return _filter_by_keys(rows, wanted.select(*_key_names(on)), "left_semi")


def without(rows: DataFrame, unwanted: DataFrame, on: JoinKeys) -> DataFrame:
    """Left anti join `rows` with `unwanted`, returning the complement of `matching`."""
    return _filter_by_keys(rows, unwanted.select(*_key_names(on)), "left_anti")


def matching_few(rows: DataFrame, wanted: DataFrame, on: JoinKeys) -> DataFrame:
    """Like `matching`, but optimized for a low match rate. Few unmatched rows are shuffled."""
    return _bloom_filter_join(rows, wanted.select(*_key_names(on)), "left_semi")


def without_few(rows: DataFrame, unwanted: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the complement of `matching_few`. May scan `rows` twice to avoid shuffling them."""
    return _bloom_filter_join(rows, unwanted.select(*_key_names(on)), "left_anti")


def prefiltered(rows: DataFrame, wanted: DataFrame, on: JoinKeys) -> DataFrame:
    """Semi join with `wanted` if its keys can be broadcast; otherwise return `rows` unchanged."""
    keys_df = wanted.select(*_key_names(on))
    return (
        _join_on_keys(rows, keys_df, "left_semi") if fits_broadcast(keys_df) else rows
    )


def _bloom_filter_join(rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    if fits_broadcast(keys_df):
        return _join_on_keys(rows, keys_df, how)
    _require_equal_types(rows, keys_df, keys_df.columns)
    candidates, unmatched = sieve(rows, keys_df)
    # Materialize so hot key detection, the join and each use of its result do not rescan all rows.
    filtered = _filter_by_keys(materialize(candidates), keys_df, how)
    return filtered.union(unmatched) if how == "left_anti" else filtered


def _filter_by_keys(rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    if fits_broadcast(keys_df):
        return _join_on_keys(rows, keys_df, how)
    is_hot = _hot_keys_to_shuffle(rows, keys_df, keys_df.columns)
    if is_hot is None:
        return _join_on_keys(rows, _prevent_broadcast(keys_df), how)
    # At most _MAX_HOT_KEYS keys are broadcast.
    hot_rows = _join_on_keys(
        rows.filter(is_hot), broadcast(keys_df.filter(is_hot).distinct()), how
    )
    return _join_on_keys(
        rows.filter(~is_hot), _prevent_broadcast(keys_df.filter(~is_hot)), how
    ).union(hot_rows)


def _join_on_keys(rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    return _move_columns_first(rows.join(keys_df, keys_df.columns, how), rows.columns)


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Prevent Spark from auto-broadcasting a DataFrame that has many rows but is small on disk."""
    return df.hint("merge") if is_small(df) else df


def _hot_keys_to_shuffle(
    rows: DataFrame, other: DataFrame, on: JoinKeys, keys_like: DataFrame | None = None
) -> Column | None:
    if is_small_input(rows, other):
        return None
    _require_equal_types(rows, other, _key_names(on))
    return find_hot_keys(rows if keys_like is None else keys_like, on)


def _find_high_fanout_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[list[int], list[int]]:
    """Return hashes of keys with over half a task's share of the output, split by larger side."""
    _require_equal_types(left, right, keys)
    key_hash = xxhash64(*keys).alias("key")
    tagged = left.select(key_hash, lit(True).alias("is_left")).union(
        right.select(key_hash, lit(False))
    )
    left_count = count_if("is_left")
    right_count = count_if(~col("is_left"))
    fanout = greatest(left_count, lit(1.0)) * greatest(right_count, lit(1.0))
    key_stats = tagged.groupBy("key").agg(
        fanout.alias("pairs"), (left_count >= right_count).alias("left")
    )
    # Low-fanout keys are summed under the null key.
    top_keys = (
        key_stats.groupBy(
            when(col("pairs") > _SMALL_JOIN_PAIRS, col("key")).alias("key"), "left"
        )
        .agg(F.sum("pairs").alias("pairs"))
        .orderBy(desc("pairs"))
        .take(_MAX_HOT_KEYS)
    )
    threshold = 0.5 * sum(row.pairs for row in top_keys) / task_count(left.sparkSession)
    hot_keys = [
        row for row in top_keys if row.key is not None and row.pairs > threshold
    ]
    return [row.key for row in hot_keys if row.left], [
        row.key for row in hot_keys if not row.left
    ]


def _require_equal_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise TypeError(f"both sides must have the same types for {', '.join(keys)}")


def _salt_join_sides(
    skewed: DataFrame,
    other: DataFrame,
    row_id: Sequence[str],
    is_hot: Column,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    # Hashing the input partition ID spreads exact duplicates. Unlike a random salt, this one is
    # deterministic across task retries.
    row_hash = xxhash64(spark_partition_id(), *row_id)
    num_salts = task_count(skewed.sparkSession)
    row_salt = when(is_hot, pmod(row_hash, num_salts).cast("int")).otherwise(0)
    all_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    # Size estimates account for neither this replication nor how well a hot key compresses, so
    # hint a sort-merge join to prevent a broadcast.
    replicated = other.withColumn(salt_col, explode(all_salts)).hint("merge")
    return skewed.withColumn(salt_col, row_salt), replicated


def _move_columns_first(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    ordered_cols = [*columns, *(name for name in rows.columns if name not in columns)]
    return rows.select(*(f"`{name.replace('`', '``')}`" for name in ordered_cols))


def _non_key_columns(rows: DataFrame, on: JoinKeys) -> list[str]:
    return [name for name in rows.columns if name not in _key_names(on)]


def _key_names(on: JoinKeys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
