"""Single-pass approximate aggregations that shuffle only fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
    when,
)

from vaultmere.functions.money import AMOUNT_TYPE
from vaultmere.functions.utc import utc_date
from vaultmere.session import task_count
from vaultmere.sources.warehouse import Table

DAILY_ACTIVITY = Table(
    "gold",
    "daily_account_sketches",
    "Per UTC day, a HyperLogLog sketch of the active accounts.",
)

QUANTILES_PER_MILLE = [500, 900, 990, 999]

_HLL_BITS = 14  # 16,384 registers, for a standard error of 0.8%
_QUANTILE_ACCURACY = 10_000  # relative rank error is at most 1 / accuracy
_TRACKED_MERCHANTS = 10_000  # count error is at most 0.03% of a channel's transactions
_SPLITS_PER_TASK = 16


def daily_activity(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count and a HyperLogLog sketch of account IDs per UTC day."""
    by_day = _coalesce_input_splits(transactions).groupBy(
        utc_date("txn_timestamp").alias("txn_date")
    )
    return by_day.agg(
        count("*").alias("txn_count"),
        hll_sketch_agg("account_id", _HLL_BITS).alias("accounts"),
    )


def estimate_active_accounts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct active accounts per day, per month and overall from `daily_activity`."""
    day = col("txn_date")
    periods = create_map(
        lit("day"), day, lit("month"), trunc(day, "month"), lit("all"), lit(None)
    )
    return (
        daily_sketches.select("*", explode(periods).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            coalesce("period", F.min(day)).alias("period_start"),
            F.sum("txn_count").alias("txn_count"),
            hll_sketch_estimate(hll_union_agg("accounts")).alias("active_accounts"),
        )
        .drop("period")
    )


def amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate the amount at `QUANTILES_PER_MILLE` by type and origin, without interpolation."""
    is_foreign = col("is_foreign")
    origin = when(is_foreign, "foreign").when(~is_foreign, "home").otherwise("unknown")
    quantiles = [per_mille / 1000 for per_mille in QUANTILES_PER_MILLE]
    # The sketch stores doubles, which represent integer cents exactly.
    cents = percentile_approx(
        (col("amount") * 100).cast("bigint"), quantiles, _QUANTILE_ACCURACY
    )
    return (
        _coalesce_input_splits(transactions)
        .groupBy("txn_type", origin.alias("origin"))
        .agg(count("*").alias("txn_count"), cents.alias("cents"))
        .withColumn("cents", map_from_arrays(lit(QUANTILES_PER_MILLE), "cents"))
        .select(
            "txn_type",
            "origin",
            explode("cents").alias("per_mille", "cents"),
            "txn_count",
        )
        .withColumn(
            "amount", (col("cents").cast("decimal(14,0)") / 100).cast(AMOUNT_TYPE)
        )
        .drop("cents")
    )


def frequent_merchants(transactions: DataFrame) -> DataFrame:
    """Return all merchants with at least 1% of a channel's transactions, and none below 0.5%."""
    # The threshold is midway between 0.5% and 1%, a margin well above the sketch's error bound.
    is_frequent = col("count") >= col("channel_txn_count") * 0.0075
    top_k = call_function("approx_top_k", "merchant", lit(200), lit(_TRACKED_MERCHANTS))
    return (
        _coalesce_input_splits(transactions.filter(isnotnull("merchant")))
        .groupBy("channel")
        .agg(top_k.alias("leaders"), count("*").alias("channel_txn_count"))
        .select("channel", inline("leaders"), "channel_txn_count")
        .filter(is_frequent)
        .withColumnsRenamed({"item": "merchant", "count": "txn_count"})
    )


def _coalesce_input_splits(df: DataFrame) -> DataFrame:
    """Coalesce input splits to build fewer partial sketches while keeping task retries cheap."""
    num_splits = df._jdf.queryExecution().toRdd().getNumPartitions()
    return df.coalesce(max(task_count(df.sparkSession), num_splits // _SPLITS_PER_TASK))
