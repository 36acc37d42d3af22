"""Feature engineering, value counts and score lookups shared by the transaction models."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    floor,
    inline,
    lit,
    log,
    rint,
    sqrt,
    struct,
    trim,
    upper,
    var_pop,
    when,
)

from vaultmere.functions.utc import utc_hour
from vaultmere.operators.joins import skew_join
from vaultmere.sources.scratch import materialize, materialize_if_needed

_PRIOR_ROWS = 3


def extract_features(transactions: DataFrame, *extra_cols: str) -> DataFrame:
    """Select and materialize the transaction-level features and any `extra_cols`."""
    return materialize(
        transactions.select(
            "transaction_id",
            "account_id",
            "amount",
            utc_hour("txn_timestamp").cast("int").alias("hour"),
            "channel",
            "txn_type",
            upper(trim("country")).alias("country"),
            col("is_foreign").eqNullSafe(True).alias("is_foreign"),
            *extra_cols,
        )
    )


def with_account_features(features_df: DataFrame) -> DataFrame:
    """Add features that compare each transaction with its account's overall activity.

    `amount_deviation` is the z-score of the log amount within the account. `origin_share` is the
    fraction of the account's transactions with the same origin (domestic or foreign). Both are
    smoothed towards neutral priors when `account_size` is small.
    """
    count, log_amount = F.count("*"), log("amount")
    variance = (var_pop(log_amount) * count + _PRIOR_ROWS) / (count + _PRIOR_ROWS)
    account_stats = features_df.groupBy("account_id").agg(
        count.alias("account_size"),
        avg(log_amount).alias("_mean"),
        sqrt(variance).alias("_spread"),
        ((count_if("is_foreign") + 0.5) / (count + 1)).alias("_abroad"),
    )
    foreign_share = col("_abroad")
    return skew_join(
        features_df, materialize_if_needed(account_stats), "account_id"
    ).select(
        *features_df.columns,
        "account_size",
        ((log_amount - col("_mean")) / col("_spread")).alias("amount_deviation"),
        when(col("is_foreign"), foreign_share)
        .otherwise(1 - foreign_share)
        .alias("origin_share"),
    )


def categorical_feature(*cols: Column | str) -> Column:
    """Concatenate one or more columns into a non-null categorical string."""
    return concat_ws("|", *cols)


def bucketize(value: Column, width: float) -> Column:
    """Return the bucket index: `value / width` rounded to the nearest integer."""
    return floor(value / width + 0.5)


def value_counts(
    df: DataFrame, feature_cols: Mapping[str, Column], *extra_aggs: Column
) -> DataFrame:
    """Compute `count` and `extra_aggs` per `trait` and `value` in one scan, keeping rare values."""
    structs = (
        struct(lit(name).alias("trait"), v.alias("value"))
        for name, v in feature_cols.items()
    )
    return (
        df.select("*", inline(array(*structs)))
        .groupBy("trait", "value")
        .agg(F.count("*").alias("count"), *extra_aggs)
    )


def with_points(
    df: DataFrame, feature_cols: Mapping[str, Column], lookup_df: DataFrame
) -> DataFrame:
    """Add a `points` array with the points for each feature's value, or 0 for unseen values.

    `lookup_df` is a materialized table of `trait`, `value` and `points`, broadcast only if small.
    """
    scored_df = df
    for name, value in feature_cols.items():
        feature_points = lookup_df.filter(col("trait") == name).select(
            "value", "points"
        )
        keyed_df = scored_df.withColumn("_value", value)
        scored_df = skew_join(
            keyed_df, feature_points.toDF("_value", f"_{name}"), "_value", "left"
        )
    points = array(*(coalesce(f"_{name}", lit(0.0)) for name in feature_cols))
    return scored_df.select(*df.columns, points.alias("points"))


def total_points(feature_cols: Mapping[str, Column]) -> Column:
    """Sum the `points` array added by `with_points`."""
    return sum(col("points")[i] for i in range(len(feature_cols)))


def round_score(score: Column) -> Column:
    """Round a score to six decimals so floating-point summation order does not break ties."""
    return rint(score * 1e6) / 1e6
