"""Exact row numbering, top-fraction filtering and sampling without large single-task sorts."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from vaultmere.sources.literals import literal_table
from vaultmere.sources.scratch import materialize

_SAMPLE_BIN_BITS = 13
_QUANTILE_ERROR = 0.001


def with_global_row_number(
    df: DataFrame, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. `order_by` must not produce ties.

    Rows are range-partitioned and numbered within each partition. They are materialized before
    the partitions are counted, so that recomputation after executor loss cannot reassign them.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    # Only one row per shuffle partition is collected and broadcast, regardless of input size.
    stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    )
    starts = accumulate((size for _, _, size in stats), initial=1)
    offsets = [
        (range_id, start - min_id)
        for (range_id, min_id, _), start in zip(stats, starts)
    ]
    offset_table = literal_table(df.sparkSession, offsets, "_range int, _offset bigint")
    with_offsets = partitioned.join(broadcast(offset_table), "_range")
    return with_offsets.select(
        *df.columns, (col("_id") + col("_offset")).alias(output_col)
    )


def in_top_fraction(df: DataFrame, score: str, key: str, one_in: int) -> Column:
    """Return a predicate matching exactly the top ceil(n / `one_in`) of n rows by `score`.

    Ties are broken by the unique `key`, ascending. An approximate quantile with bounded error
    gives a lower bound on the cutoff score, so only rows at or above it need to be sorted.
    `df` is scanned three times and should be materialized.
    """
    row_count = df.count()
    if row_count == 0:
        return lit(False)
    top_count = -(-row_count // one_in)
    lower_quantile = max(0.0, 1 - top_count / row_count - 2 * _QUANTILE_ERROR)
    (lower_bound,) = df.approxQuantile(score, [lower_quantile], _QUANTILE_ERROR)
    candidates = df.select(score, key).filter(col(score) >= lower_bound)
    ranked = with_global_row_number(candidates, "_position", desc(score), key)
    last = ranked.filter(col("_position") == top_count).first()
    return (col(score) > last[score]) | (col(score) == last[score]) & (
        col(key) <= last[key]
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, one_in: Column, seed: int
) -> DataFrame:
    """Sample exactly ceil(n / `one_in`) rows per stratum, adding `stratum_size` and `sample_size`.

    Selects the rows with the smallest seeded hash of their unique `key`, so the sample is
    independent of input order. Row counts per hash bin identify each stratum's cutoff bin. Only
    bins up to the cutoff are shuffled, and each is sorted independently.
    Strata must be non-null and of bounded cardinality, because one row per stratum is broadcast.
    """
    hashed = df.withColumn("_hash", xxhash64(lit(seed).cast("bigint"), key))
    hashed = hashed.withColumn("_bin", shiftright("_hash", 64 - _SAMPLE_BIN_BITS))
    cutoffs = (
        with_running_counts(hashed.groupBy(*strata, "_bin").count(), strata, "_bin")
        .withColumnsRenamed({"_total": "stratum_size", "_bin": "_last_bin"})
        .withColumn("sample_size", ceil(col("stratum_size") / one_in))
        .withColumn("_from_last_bin", col("sample_size") - col("_before"))
        .filter("_from_last_bin BETWEEN 1 AND count")
    )
    rank_in_bin = row_number().over(
        Window.partitionBy(*strata, "_bin").orderBy("_hash", key)
    )
    return (
        hashed.join(broadcast(cutoffs), [*strata])
        .filter("_bin <= _last_bin")
        .withColumn("_place", rank_in_bin)
        .filter("_bin < _last_bin OR _place <= _from_last_bin")
        .select(*df.columns, "stratum_size", "sample_size")
    )


def with_running_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the exclusive running sum (`_before`) and the total (`_total`) of `count` per key.

    Each key's histogram is processed in one task, so `value_col` must have bounded cardinality.
    """
    window = Window.partitionBy(*keys)
    count_before = F.sum("count").over(window.orderBy(value_col)) - col("count")
    return histogram.withColumns(
        {"_before": count_before, "_total": F.sum("count").over(window)}
    )
