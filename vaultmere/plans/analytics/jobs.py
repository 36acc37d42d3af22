"""Entry points for the analytics reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from vaultmere.functions.utc import utc_month
from vaultmere.operators.ranking import stratified_sample
from vaultmere.plans.analytics import rollups, sketches
from vaultmere.plans.medallion import gold, silver
from vaultmere.settings import RUN_TIME
from vaultmere.sources.extracts import Source
from vaultmere.sources.warehouse import Warehouse


def monthly_account_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Build a gap-filled monthly series per account, with monthly change and running total."""
    accounts = silver.ACCOUNTS.read(spark, source)
    transactions = silver.TRANSACTIONS.read(spark, source)
    return rollups.account_trend(gold.monthly_summary(accounts, transactions))


def risk_exposure_cube(
    spark: SparkSession, source: Source, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build a cube of volume and flagged amount by risk segment, account type and channel."""
    return rollups.exposure_cube(*silver.read_all(spark, source, run_time))


def approx_active_accounts(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Store daily HyperLogLog sketches and merge them to estimate active accounts per period."""
    daily_sketches = sketches.daily_activity(silver.TRANSACTIONS.read(spark, source))
    stored_sketches = Warehouse(spark, output_dir).replace(
        sketches.DAILY_ACTIVITY, daily_sketches
    )
    return sketches.estimate_active_accounts(stored_sketches)


def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate amount percentiles by transaction type and origin to help set fraud thresholds."""
    return sketches.amount_quantiles(silver.TRANSACTIONS.read(spark, source))


def approx_frequent_merchants(spark: SparkSession, source: Source) -> DataFrame:
    """Find each channel's most frequent merchants, with approximate transaction counts."""
    return sketches.frequent_merchants(silver.TRANSACTIONS.read(spark, source))


def compliance_sample(spark: SparkSession, source: Source, seed: int = 0) -> DataFrame:
    """Sample 10% of each month's flagged transactions and 1% of the rest.

    The sample is deterministic for a given seed, so compliance checks are reproducible.
    """
    transactions = silver.read_deduplicated_transactions(spark, source).select(
        "transaction_id",
        "account_id",
        "amount",
        utc_month("txn_timestamp").alias("txn_month"),
        col("is_flagged").eqNullSafe(True).alias("flagged"),
    )
    one_in = when(col("flagged"), 10).otherwise(100)
    return stratified_sample(
        transactions, ["txn_month", "flagged"], "transaction_id", one_in, seed
    )
