"""Skew-resistant window operations over each key's time-ordered rows.

A window partitioned by key alone would send a hot account's entire history to one task. These
operators partition by key and slice instead, then correct for slice boundaries, so the results
match the plain window exactly. A slice is normally a fixed time bucket. If a single bucket would
still overload a task, for example when a huge batch shares one timestamp, slices are equal-sized
range partitions, which costs an extra shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    explode,
    lag,
    last,
    lead,
    lit,
    sequence,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from vaultmere.functions.utc import to_micros, time_bucket_start
from vaultmere.operators.joins import find_hot_keys
from vaultmere.session import is_small, estimate_shuffle_partitions, task_count
from vaultmere.sources.scratch import materialize

# Windows hash-partition ranges across tasks, so load only balances with several ranges per task.
_RANGES_PER_TASK = 4


@dataclass(frozen=True)
class Timeline:
    """Window operations partitioned by `keys` and ordered by the non-null `time`, then `tiebreak`.

    Slices are time buckets of `slice_width`, or range partitions if it is None.
    """

    keys: Sequence[str]
    time: str
    tiebreak: Sequence[str] = ()
    slice_width: timedelta | None = timedelta(hours=1)

    def fitted_to(self, df: DataFrame) -> "Timeline":
        """Return this timeline, or a range-partitioned copy if `df` has a skewed time slice.

        A slice is skewed if it holds ten tasks' worth of rows or 1/16 of all rows. `df` only needs
        the same distribution as the data to be processed, and may still contain duplicates.
        """
        if is_small(df):
            return self
        threshold = min(10 / task_count(df.sparkSession), 1 / 16)
        order_by = [self.time, *self.tiebreak]
        is_hot_slice = find_hot_keys(
            self._sliced(df), [*self.keys, "_slice"], threshold, order_by
        )
        return self if is_hot_slice is None else replace(self, slice_width=None)

    def closely_preceded(
        self, df: DataFrame, max_gap: timedelta, *columns: str
    ) -> DataFrame:
        """Return the rows whose previous row is at most `max_gap` earlier.

        Adds a `previous` struct with that row's time, tiebreak and the given columns.
        """
        lag_cols = (self.time, *self.tiebreak, *columns)
        if self.slice_width:
            previous = lag(struct(*lag_cols)).over(self._within_slice())
            lagged = self._looking_back(df, max_gap, {"previous": previous})
        else:
            lagged = self.with_previous(df, *lag_cols)
        elapsed = unix_micros(self.time) - unix_micros(f"previous.{self.time}")
        return lagged.filter(elapsed <= to_micros(max_gap))

    def with_trailing_sums(
        self, df: DataFrame, lookback: timedelta, sums: Mapping[str, Column]
    ) -> DataFrame:
        """Add rolling sums per key over the inclusive interval [time - `lookback`, time].

        Each is the difference of two running sums, because Spark recomputes a sliding frame for
        every row, which takes quadratic time on dense data. The tiebreak must not be null.
        """
        if not self.slice_width:
            return self._with_sums_of_steps(df, lookback, sums)
        window = Window.partitionBy(*self.keys, "_slice").orderBy(
            unix_micros(self.time)
        )
        cumulative = window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        expired = window.rangeBetween(
            Window.unboundedPreceding, -to_micros(lookback) - 1
        )
        columns = {
            name: F.sum(value).over(cumulative) - zeroifnull(F.sum(value).over(expired))
            for name, value in sums.items()
        }
        return self._looking_back(df, lookback, columns)

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add a `previous` struct with `columns` from the key's previous row, at any time gap."""
        return self._with_neighbour(df, "previous", lag(struct(*columns)))

    def with_next(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add a `next` struct with `columns` from the key's next row, at any time gap."""
        return self._with_neighbour(df, "next", lead(struct(*columns)))

    def changes_of(self, df: DataFrame, *columns: str) -> DataFrame:
        """Return each key's first row and the rows where `columns` differ from the previous row."""
        unchanged = col("previous").eqNullSafe(struct(*columns))
        return self.with_previous(df, *columns).filter(~unchanged).drop("previous")

    def fill_forward(self, df: DataFrame, column: str) -> DataFrame:
        """Forward-fill nulls in `column` with the key's last non-null value, regardless of age."""
        df = self._with_edges(df)
        # Fill each slice, propagate its last value to later slices' first rows, then fill again.
        for window in (self._within_slice(), self._along_edges(), self._within_slice()):
            df = df.withColumn(
                column, last(column, ignorenulls=True).over(_cumulative_window(window))
            )
        return df.drop("_slice", "_is_edge")

    def _looking_back(
        self, df: DataFrame, lookback: timedelta, columns: Mapping[str, Column]
    ) -> DataFrame:
        """Add window columns, replicating earlier rows within `lookback` into each time slice."""
        width = lit(to_micros(self.slice_width))
        slices = sequence(self._time_slice(), self._time_slice(lookback), width)
        overlapping = self._dealt(df.withColumn("_slice", explode(slices))).withColumns(
            columns
        )
        return overlapping.filter(col("_slice") == self._time_slice()).drop("_slice")

    def _dealt(self, sliced: DataFrame) -> DataFrame:
        """Repartition a large input by key and slice to bound the size of each task's sort."""
        num_partitions = estimate_shuffle_partitions(sliced)
        is_large = num_partitions > sliced.sparkSession.sparkContext.defaultParallelism
        return (
            sliced.repartition(num_partitions, *self.keys, "_slice")
            if is_large
            else sliced
        )

    def _with_sums_of_steps(
        self, df: DataFrame, lookback: timedelta, sums: Mapping[str, Column]
    ) -> DataFrame:
        """Compute rolling sums from deltas that add each value and subtract it after `lookback`.

        Delta rows have a null tiebreak, so they sort before input rows with the same timestamp.
        Each key's deltas sum to zero, so a single running sum can span all keys.
        """
        expiry = timestamp_micros(unix_micros(self.time) + to_micros(lookback) + 1)
        time_by_sign = create_map(lit(1), self.time, lit(-1), expiry)
        deltas = (
            df.select("*", explode(time_by_sign).alias("_sign", "_moment"))
            .groupBy(*self.keys, col("_moment").alias(self.time))
            .agg(
                *(
                    F.sum(value * col("_sign")).alias(name)
                    for name, value in sums.items()
                )
            )
        )
        events = self._sliced(
            df.unionByName(deltas, allowMissingColumns=True).fillna(0, [*sums])
        )

        # The global sort and broadcast cover only one row per range, a few per shuffle partition.
        by_slice = Window.orderBy("_slice")
        prefix_sums = (
            (F.sum(F.sum(name)).over(by_slice) - F.sum(name)).alias(name)
            for name in sums
        )
        offsets = events.groupBy("_slice").agg(struct(*prefix_sums).alias("_carried"))
        window = Window.partitionBy("_slice").orderBy(
            *self.keys, self.time, *self.tiebreak
        )
        totals = {
            n: col("_carried")[n] + F.sum(n).over(_cumulative_window(window))
            for n in sums
        }
        summed = events.join(broadcast(offsets), "_slice").withColumns(totals)
        return summed.dropna(subset=[*self.tiebreak]).select(*df.columns, *sums)

    def _with_neighbour(
        self, df: DataFrame, output_col: str, lag_or_lead: Column
    ) -> DataFrame:
        return (
            self._with_edges(df)
            .withColumn(output_col, lag_or_lead.over(self._within_slice()))
            .withColumn(
                output_col, coalesce(output_col, lag_or_lead.over(self._along_edges()))
            )
            .drop("_slice", "_is_edge")
        )

    def _time_slice(self, offset: timedelta = timedelta(0)) -> Column:
        return time_bucket_start(
            unix_micros(self.time) + to_micros(offset), self.slice_width
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        if self.slice_width:
            return df.withColumn("_slice", self._time_slice())
        # Materialize so that recomputation after executor loss cannot move rows between ranges.
        num_partitions = _RANGES_PER_TASK * task_count(df.sparkSession)
        partitioned = df.repartitionByRange(
            num_partitions, *self.keys, self.time, *self.tiebreak
        )
        return materialize(partitioned.withColumn("_slice", spark_partition_id()))

    def _with_edges(self, df: DataFrame) -> DataFrame:
        """Flag boundary rows: the first and last row of each key in each slice."""
        window = self._within_slice()
        is_edge = (
            lag(self.time).over(window).isNull() | lead(self.time).over(window).isNull()
        )
        return self._sliced(df).withColumn("_is_edge", is_edge)

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy(
            self.time, *self.tiebreak
        )

    def _along_edges(self) -> WindowSpec:
        """Return a window over each key's boundary rows, at most two per slice.

        Interior rows remain partitioned by slice.
        """
        interior_slice = when(~col("_is_edge"), col("_slice"))
        return Window.partitionBy(*self.keys, interior_slice).orderBy(
            self.time, *self.tiebreak
        )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
