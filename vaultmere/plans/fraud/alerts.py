"""What the fraud rule flags: by reason, by merchant, by customer, and under other limits."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    isnull,
    lit,
    lower,
    min_by,
    row_number,
    struct,
    trim,
    try_divide,
    when,
)

from vaultmere.functions import money
from vaultmere.functions.masks import mask_column
from vaultmere.functions.utc import utc_month
from vaultmere.operators.ranking import with_global_row_number


def flag_reason_breakdown(transactions: DataFrame) -> DataFrame:
    """Each month's transactions by the rule's reason, `Not flagged` or `Undecided`."""
    unflagged = when(isnull("is_flagged"), "Undecided").otherwise("Not flagged")
    month_total = F.sum("txn_count").over(Window.partitionBy("txn_month"))
    return (
        transactions.groupBy(
            utc_month("txn_timestamp").alias("txn_month"),
            coalesce("flagged_reason", unflagged).alias("verdict"),
        )
        .agg(
            count("*").alias("txn_count"),
            count_distinct("account_id").alias("account_count"),
            money.total("amount").alias("total_amount"),
        )
        .withColumn("txn_pct", money.percent(col("txn_count"), month_total))
    )


def riskiest_merchants(transactions: DataFrame, top: int = 20) -> DataFrame:
    """Each month's `top` merchants by flagged transactions, ignoring case and outer spaces."""
    flagged = col("is_flagged")
    merchants = (
        transactions.withColumn("merchant", lower(trim("merchant")))
        .filter(col("merchant") != "")
        .groupBy(utc_month("txn_timestamp").alias("txn_month"), "merchant")
        .agg(
            count("*").alias("txn_count"),
            count_if(flagged).alias("flagged_count"),
            money.total(when(flagged, col("amount"))).alias("flagged_amount"),
            count_distinct(when(flagged, col("account_id"))).alias(
                "flagged_account_count"
            ),
        )
    )
    # With the rank filter right after it, each task passes only its own top rows to the window.
    ranking = Window.partitionBy("txn_month").orderBy(
        desc("flagged_count"), desc("flagged_amount"), "merchant"
    )
    rank = row_number().over(ranking).alias("risk_rank")
    return (
        merchants.filter("flagged_count > 0")
        .select("txn_month", "merchant", rank, *merchants.columns[2:])
        .filter(col("risk_rank") <= top)
    )


def work_queue(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """One row per customer with alerts, numbered by risk segment and then by amount at stake."""
    per_account = (
        transactions.filter("is_flagged")
        .groupBy("account_id", "flagged_reason")
        .agg(
            count("*").alias("alert_count"),
            F.sum("amount").alias("alert_amount"),
            F.max("txn_timestamp").alias("last_alert_at"),
        )
    )
    added_up = (
        F.sum("alert_count").alias("alert_count"),
        money.total("alert_amount").alias("alert_amount"),
        F.max("last_alert_at").alias("last_alert_at"),
    )
    commonest_first = struct(-col("alert_count"), "flagged_reason")
    cases = (
        per_account.join(accounts, "account_id")
        .groupBy("customer_id", "flagged_reason")
        .agg(*added_up)
        .groupBy("customer_id")
        .agg(*added_up, min_by("flagged_reason", commonest_first).alias("top_reason"))
    )
    masked_phone = mask_column("phone", "phone").alias("masked_phone")
    queue = customers.select("customer_id", "risk_segment", masked_phone).join(
        cases, "customer_id"
    )
    segment = col("risk_segment")
    urgency = when(segment == "high", 0).when(segment == "medium", 1).otherwise(2)
    return with_global_row_number(
        queue, "queue_position", urgency, desc("alert_amount"), "customer_id"
    )


def backtest_limits(
    transactions: DataFrame,
    labels: DataFrame,
    high_limits: Sequence[int] = (2000, 3000, 4000, 5000),
    foreign_limits: Sequence[int] = (250, 500, 1000, 1500),
) -> DataFrame:
    """For each pair of limits: the alerts it would raise, and how they compare with the verdicts.

    Transactions are first counted by the greatest limit they exceed, so trying more pairs costs
    nothing per transaction.
    """
    limits = sorted({*high_limits, *foreign_limits}, reverse=True)
    exceeded = coalesce(*(when(col("amount") > limit, limit) for limit in limits))
    bands = (
        transactions.join(labels, "transaction_id", "left")
        .groupBy(exceeded.alias("exceeded"), "is_foreign", "is_fraud")
        .count()
    )

    def rows_where(condition: str) -> Column:
        return expr(f"coalesce(sum(count) FILTER (WHERE {condition}), 0)")

    def outcome(high_limit: int, foreign_limit: int) -> Column:
        flagged = f"(exceeded >= {high_limit:d} OR is_foreign AND exceeded >= {foreign_limit:d})"
        return struct(
            lit(high_limit).alias("high_limit"),
            lit(foreign_limit).alias("foreign_limit"),
            rows_where(flagged).alias("flagged_count"),
            rows_where(f"{flagged} AND is_fraud").alias("true_positives"),
            rows_where(f"{flagged} AND NOT is_fraud").alias("false_positives"),
            rows_where(f"{flagged} IS NOT TRUE AND is_fraud").alias("false_negatives"),
        )

    outcomes = array(*(outcome(*pair) for pair in product(high_limits, foreign_limits)))
    caught = col("true_positives")
    return (
        bands.agg(outcomes.alias("outcomes"))
        .select(inline("outcomes"))
        .withColumn(
            "alert_precision", try_divide(caught, caught + col("false_positives"))
        )
        .withColumn("fraud_recall", try_divide(caught, caught + col("false_negatives")))
    )
