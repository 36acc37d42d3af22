"""Helpers for unions, upserts and column defaults."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a `label_col` column with each one's key in `dfs`."""
    return union_all(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def apply_upsert(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the result of upserting `changes` into `target`. `keys` must form a unique key."""
    unchanged = target.join(changes, [*keys], "left_anti").select(*target.columns)
    return unchanged.union(changes.select(*target.columns))


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Fill nulls and add missing columns using the values in `defaults`."""
    filled = {
        name: coalesce(name, defaults[name]) for name in df.columns if name in defaults
    }
    return df.withColumns({**defaults, **filled})
