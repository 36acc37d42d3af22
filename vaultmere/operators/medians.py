"""Exact per-key medians that scale to skewed keys.

The median of n values is the value at position ceil(n / 2). Regular keys are sorted in a window.
Hot keys use a histogram instead of a sort: values are counted per bucket first, and then within
the one bucket that contains the median row.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, floor, row_number, when

from vaultmere.operators.joins import find_hot_keys
from vaultmere.operators.ranking import with_running_counts
from vaultmere.session import is_small
from vaultmere.sources.scratch import materialize

_RANGE_WIDTH = 1_000


def with_median_and_mad(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Add each key's `row_count`, `median` and median absolute deviation (`median_deviation`).

    Keys and values must not be null.
    """
    df = materialize(df)
    is_hot = None if is_small(df) else find_hot_keys(df, key)
    if is_hot is None:
        return _medians_by_sorting(df, key, value_col)
    regular_rows = _medians_by_sorting(df.filter(~is_hot), key, value_col)
    return regular_rows.unionByName(
        _medians_by_histogram(df.filter(is_hot), key, value_col)
    )


def _medians_by_sorting(df: DataFrame, key: str, value_col: str) -> DataFrame:
    key_window = Window.partitionBy(key)

    def with_median(values: DataFrame, input_col: str, output_col: str) -> DataFrame:
        median_value = when(col("_place") == ceil(col("row_count") / 2), col(input_col))
        ranked = values.withColumn(
            "_place", row_number().over(key_window.orderBy(input_col))
        )
        return ranked.withColumn(output_col, F.max(median_value).over(key_window)).drop(
            "_place"
        )

    # Use the same ordering for the count and the first median so that they share one sort.
    ordered_window = key_window.orderBy(value_col)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counted = df.withColumn("row_count", count("*").over(full_window))
    deviations = _with_absolute_deviation(
        with_median(counted, value_col, "median"), value_col
    )
    return with_median(deviations, "_deviation", "median_deviation").drop("_deviation")


def _medians_by_histogram(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Add median statistics for hot keys using a histogram.

    Every broadcast has one row per hot key, and `find_hot_keys` caps the number of hot keys.
    """
    histogram = materialize(df.groupBy(key, value_col).count())
    medians = materialize(
        _histogram_median(histogram, key, value_col).withColumnRenamed(
            value_col, "median"
        )
    )
    deviations = _with_absolute_deviation(
        histogram.join(broadcast(medians), key), value_col
    )
    mads = _histogram_median(deviations, key, "_deviation").select(
        key, col("_deviation").alias("median_deviation")
    )
    return df.join(broadcast(materialize(mads.join(broadcast(medians), key))), key)


def _histogram_median(histogram: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return each key's `row_count` and median of `value_col`, given a `count` per value."""

    def find_median_bucket(counts: DataFrame) -> DataFrame:
        rows_before = col("_before")
        return counts.filter(
            col("_middle").between(rows_before + 1, rows_before + col("count"))
        )

    count_sum = F.sum("count").alias("count")
    bucketed = histogram.select(
        key, value_col, "count", floor(col(value_col) / _RANGE_WIDTH).alias("_range")
    )
    buckets = with_running_counts(
        bucketed.groupBy(key, "_range").agg(count_sum), [key], "_range"
    )
    median_bucket = find_median_bucket(
        buckets.withColumn("_middle", ceil(col("_total") / 2))
    ).select(
        key,
        "_range",
        col("_total").alias("row_count"),
        (col("_middle") - col("_before")).alias("_middle"),
    )
    candidates = bucketed.join(broadcast(median_bucket), [key, "_range"])
    values = candidates.groupBy(key, "row_count", "_middle", value_col).agg(count_sum)
    return find_median_bucket(with_running_counts(values, [key], value_col)).select(
        key, "row_count", value_col
    )


def _with_absolute_deviation(df: DataFrame, value_col: str) -> DataFrame:
    return df.withColumn("_deviation", F.abs(col(value_col) - col("median")))
