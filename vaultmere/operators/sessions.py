"""Sessionization of events by key and inactivity gap."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lag,
    timestamp_micros,
    unix_micros,
    when,
)

from vaultmere.functions.utc import to_micros, time_bucket_start
from vaultmere.operators.joins import skew_join
from vaultmere.sources.scratch import materialize


def sessionize(
    events: DataFrame,
    key: str,
    time_col: str,
    gap: timedelta,
    *,
    distinct: str,
    totals: Mapping[str, Column],
) -> DataFrame:
    """Aggregate each key's events into sessions of any size, split by inactivity exceeding `gap`.

    Returns the key, `started_at`, `ended_at`, `distinct_count` (distinct non-null values of the
    column `distinct`) and the `totals`, which must be additive aggregates such as counts and sums.

    Spark's `session_window` sorts all events of a key in one task. Here events are pre-aggregated
    into time slices of width `gap`, so a slice never spans two sessions. Only the slices are
    sorted per key, and their number is bounded by the time range, even for hot keys.
    """
    event_micros = unix_micros(time_col)
    pre_aggregated = materialize(
        events.groupBy(
            key, time_bucket_start(event_micros, gap).alias("_slice"), distinct
        ).agg(
            F.min(event_micros).alias("_first"),
            F.max(event_micros).alias("_last"),
            *(aggregate.alias(name) for name, aggregate in totals.items()),
        )
    )

    window = Window.partitionBy(key).orderBy("_slice")
    idle_time = col("_first") - lag("_last").over(window)
    slice_to_session = (
        pre_aggregated.groupBy(key, "_slice")
        .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
        .withColumn(
            "_start",
            when(idle_time.isNull() | (idle_time > to_micros(gap)), col("_first")),
        )
        .select(key, "_slice", timestamp_micros(F.max("_start").over(window)))
        .toDF(key, "_slice", "started_at")
    )

    return (
        skew_join(pre_aggregated, slice_to_session, [key, "_slice"])
        .groupBy(key, "started_at")
        .agg(
            timestamp_micros(F.max("_last")).alias("ended_at"),
            count_distinct(distinct).alias("distinct_count"),
            *(F.sum(name).alias(name) for name in totals),
        )
    )
