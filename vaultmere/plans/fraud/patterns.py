"""Fraud pattern detection on silver transactions, deduplicated to the latest record per ID."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, trim, upper

from vaultmere.functions import money
from vaultmere.functions.fraud_rule import STANDARD_RULE
from vaultmere.operators.joins import skew_join
from vaultmere.operators.medians import with_median_and_mad
from vaultmere.operators.sessions import sessionize
from vaultmere.operators.timeline import Timeline
from vaultmere.plans.medallion.silver import deduplicate_transactions
from vaultmere.sources.scratch import materialize_if_needed

IN_PERSON_CHANNELS = ("POS", "ATM")


def find_bursts(
    transactions: DataFrame,
    window_duration: timedelta = timedelta(minutes=10),
    min_count: int = 5,
) -> DataFrame:
    """Find transactions whose account has at least `min_count` transactions in the trailing window."""
    window_sums = {"window_count": lit(1), "window_amount": col("amount")}
    return (
        Timeline(["account_id"], "txn_timestamp", ["transaction_id"])
        .fitted_to(transactions)
        .with_trailing_sums(
            deduplicate_transactions(transactions, through="amount"),
            window_duration,
            window_sums,
        )
        .filter(col("window_count") >= min_count)
        .withColumn("window_amount", col("window_amount").cast(money.TOTAL_TYPE))
        .select("transaction_id", "account_id", "txn_timestamp", *window_sums)
    )


def find_structuring_episodes(
    transactions: DataFrame,
    accounts: DataFrame,
    min_amount: int = 2400,
    max_amount: int = STANDARD_RULE.high_limit,
    max_gap: timedelta = timedelta(hours=24),
    min_count: int = 3,
) -> DataFrame:
    """Find sessions of at least `min_count` near-limit transactions across a customer's accounts."""
    deduplicated = deduplicate_transactions(transactions, through="amount")
    near_limit = materialize_if_needed(
        deduplicated.filter(col("amount").between(min_amount, max_amount))
    )
    episodes = sessionize(
        skew_join(
            near_limit, accounts.select("account_id", "customer_id"), "account_id"
        ),
        "customer_id",
        "txn_timestamp",
        max_gap,
        distinct="account_id",
        totals={"txn_count": count("*"), "total_amount": F.sum("amount")},
    )
    return episodes.filter(col("txn_count") >= min_count).select(
        "customer_id",
        col("started_at").alias("episode_start"),
        col("ended_at").alias("episode_end"),
        "txn_count",
        col("distinct_count").alias("account_count"),
        col("total_amount").cast(money.TOTAL_TYPE),
    )


def find_impossible_travel(
    transactions: DataFrame, max_gap: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Find an account's consecutive in-person transactions in different countries within `max_gap`."""
    is_in_person = col("channel").isin(*IN_PERSON_CHANNELS)
    in_person_txns = (
        deduplicate_transactions(transactions)
        .filter(is_in_person)
        .withColumn("country", upper(trim("country")))
        .filter(col("country") != "")
    )
    return (
        Timeline(
            ["account_id"], "txn_timestamp", ["transaction_id"], slice_width=2 * max_gap
        )
        .fitted_to(transactions.filter(is_in_person))
        .closely_preceded(in_person_txns, max_gap, "country")
        .filter(col("country") != col("previous.country"))
        .select(
            "transaction_id",
            "account_id",
            "txn_timestamp",
            "country",
            col("previous.transaction_id").alias("previous_transaction_id"),
            col("previous.txn_timestamp").alias("previous_timestamp"),
            col("previous.country").alias("previous_country"),
        )
    )


def find_duplicate_charges(
    transactions: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find repeat charges with the same account, merchant, amount and currency within `max_gap`."""
    match_keys = ["account_id", "merchant", "amount", "currency"]
    charges = deduplicate_transactions(transactions, through="merchant").filter(
        isnotnull("merchant")
    )
    return (
        Timeline(match_keys, "txn_timestamp", ["transaction_id"])
        .fitted_to(transactions)
        .closely_preceded(charges, max_gap)
        .select(
            "transaction_id",
            *match_keys,
            "txn_timestamp",
            col("previous.transaction_id").alias("previous_transaction_id"),
            col("previous.txn_timestamp").alias("previous_timestamp"),
        )
    )


def find_amount_outliers(
    transactions: DataFrame, mad_threshold: int = 20, min_count: int = 10
) -> DataFrame:
    """Find amounts more than `mad_threshold` MADs above their account's median.

    Accounts with fewer than `min_count` transactions, or with a median absolute deviation (MAD)
    of zero, are skipped.
    """
    deduplicated = deduplicate_transactions(transactions).select(
        "transaction_id", "account_id", "amount", "is_flagged"
    )
    median = col("median")
    mad = col("median_deviation")
    return (
        with_median_and_mad(deduplicated, "account_id", "amount")
        .filter((col("row_count") >= min_count) & (mad > 0))
        .filter(col("amount") > median + mad * mad_threshold)
        .select(
            "transaction_id",
            "account_id",
            "amount",
            median.alias("median_amount"),
            mad.cast(money.AMOUNT_TYPE),
            "is_flagged",
        )
    )
