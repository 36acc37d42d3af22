"""Entry points for the fraud analysis jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vaultmere.plans.fraud import alerts, identities, patterns
from vaultmere.plans.medallion import silver
from vaultmere.settings import RUN_TIME
from vaultmere.sources.extracts import Source, read_extract


def fraud_rule_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize monthly transactions by fraud rule verdict, including undecided transactions."""
    return alerts.flag_reason_breakdown(silver.TRANSACTIONS.read(spark, source))


def fraud_threshold_sweep(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest 16 fraud rule threshold pairs against the investigators' fraud labels."""
    labels = read_extract(spark, source, "fraud_labels")
    return alerts.backtest_limits(
        silver.read_deduplicated_transactions(spark, source), labels
    )


def merchant_risk_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the top 20 merchants per month by flagged transaction count."""
    return alerts.riskiest_merchants(silver.TRANSACTIONS.read(spark, source))


def investigator_queue(
    spark: SparkSession, source: Source, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build a prioritized queue of all customers with alerts, with phone numbers masked."""
    return alerts.work_queue(*silver.read_all(spark, source, run_time))


def transaction_velocity(spark: SparkSession, source: Source) -> DataFrame:
    """Flag each transaction that is at least the fifth on its account within ten minutes."""
    return patterns.find_bursts(silver.TRANSACTIONS.read(spark, source))


def split_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Detect repeated payments just under the high-value limit across a customer's accounts."""
    transactions = silver.TRANSACTIONS.read(spark, source)
    return patterns.find_structuring_episodes(
        transactions, silver.ACCOUNTS.read(spark, source)
    )


def country_hops(spark: SparkSession, source: Source) -> DataFrame:
    """Find accounts with in-person transactions in two countries within two hours."""
    return patterns.find_impossible_travel(silver.TRANSACTIONS.read(spark, source))


def duplicate_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Find charges duplicated within one minute under a different transaction ID."""
    return patterns.find_duplicate_charges(silver.TRANSACTIONS.read(spark, source))


def amount_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Find unusually high amounts per account and report whether the fraud rule flagged them."""
    return patterns.find_amount_outliers(silver.TRANSACTIONS.read(spark, source))


def customer_identity_clusters(
    spark: SparkSession, source: Source, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Cluster customers by shared identifiers to detect duplicate identities and fraud rings."""
    return identities.cluster_customers(silver.CUSTOMERS.read(spark, source, run_time))


def customer_fuzzy_matches(
    spark: SparkSession, source: Source, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Find likely duplicate customer records using fuzzy name matching."""
    return identities.find_similar_customers(
        silver.CUSTOMERS.read(spark, source, run_time)
    )
