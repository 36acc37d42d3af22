"""Exact time series and cube aggregations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    grouping_id,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from vaultmere.functions import money
from vaultmere.functions.utc import utc_date, utc_midnight
from vaultmere.sources.scratch import materialize

CUBE_DIMENSIONS = ("risk_segment", "account_type", "channel")


def account_trend(monthly_summary: DataFrame) -> DataFrame:
    """Build a gap-filled series per account, with month-over-month change and running total.

    Each series runs from the account's first month to the last month in the summary. Window
    partitions hold one row per month, regardless of the account's transaction volume.
    """
    months = materialize(
        monthly_summary.select(
            "account_id",
            utc_date("txn_month").alias("month"),
            "txn_count",
            "total_amount",
        )
    )
    last_month = lit(months.agg(F.max("month")).first()[0]).cast("date")

    by_month = Window.partitionBy("account_id").orderBy("month")
    range_end = coalesce(add_months(lead("month").over(by_month), -1), last_month)
    month_range = sequence("month", range_end, expr("INTERVAL 1 MONTH"))
    is_observed_month = col("months_later") == 0
    gap_filled = (
        months.withColumn("stretch", month_range)
        .drop("month")
        .select("*", posexplode("stretch").alias("months_later", "month"))
        .withColumn("txn_count", when(is_observed_month, col("txn_count")).otherwise(0))
        .withColumn(
            "total_amount", when(is_observed_month, col("total_amount")).otherwise(0)
        )
    )

    previous_amount = lag("total_amount").over(by_month)
    change = col("total_amount") - previous_amount
    return gap_filled.select(
        "account_id",
        utc_midnight("month").alias("txn_month"),
        "txn_count",
        "total_amount",
        change.cast(money.TOTAL_TYPE).alias("amount_change"),
        try_divide((change * 100).cast("double"), previous_amount).alias("change_pct"),
        F.sum("total_amount").over(by_month).alias("running_amount"),
    )


def exposure_cube(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Aggregate volume, customer count and flagged amount for every subset of `CUBE_DIMENSIONS`.

    `rollup_level` is the grouping ID, which distinguishes subtotal nulls from nulls in the data.
    Transactions are pre-aggregated before each join to avoid skew from hot accounts or customers.
    """
    per_account = transactions.groupBy("account_id", "channel").agg(
        count("*").alias("txn_count"),
        F.sum("amount").alias("total_amount"),
        F.sum(when(col("is_flagged"), col("amount"))).alias("flagged_amount"),
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("txn_count", "total_amount", "flagged_amount")
    ]
    per_customer = (
        per_account.join(accounts, "account_id")
        .groupBy("customer_id", "account_type", "channel")
        .agg(*sums)
        .repartition("customer_id")
        .join(customers, "customer_id")
    )

    # A customer has one risk segment but can have several account types and channels. Flagging one
    # row per customer in each group turns the distinct counts into sums. The order of the grouping
    # sets must match the two lowest bits of `rollup_level`.
    grouping_sets = [("account_type", "channel"), ("account_type",), ("channel",), ()]
    flags = {
        f"_first_{i}": _is_first_customer_row(*dims)
        for i, dims in enumerate(grouping_sets)
    }
    base_aggregates = (
        per_customer.withColumns(flags)
        .groupBy(*CUBE_DIMENSIONS)
        .agg(*sums, *(count_if(name).alias(name) for name in flags))
    )
    rollup_level = grouping_id().cast("int")
    cube = base_aggregates.cube(*CUBE_DIMENSIONS).agg(
        F.sum("txn_count").alias("txn_count"),
        get(array(*map(F.sum, flags)), rollup_level % len(flags)).alias(
            "customer_count"
        ),
        money.total("total_amount").alias("total_amount"),
        zeroifnull(money.total("flagged_amount")).alias("flagged_amount"),
        rollup_level.alias("rollup_level"),
    )
    return cube.select("rollup_level", *cube.columns[:-1])


def _is_first_customer_row(*dimensions: str) -> Column:
    window = Window.partitionBy("customer_id", *dimensions).orderBy("customer_id")
    return row_number().over(window) == 1
