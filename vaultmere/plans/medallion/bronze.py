"""The bronze layer: raw extracts, ingested without cleaning or filtering."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, get, lit, posexplode

from vaultmere.session import run_concurrently
from vaultmere.sources.extracts import Source, read_verified_extract
from vaultmere.sources.warehouse import Table, Warehouse

CUSTOMERS = Table(
    "bronze", "customers_raw", "Every version of every customer record received."
)
ACCOUNTS = Table(
    "bronze", "accounts_raw", "Every version of every account record received."
)
TRANSACTIONS = Table("bronze", "transactions_raw", "Every transaction row received.")
TABLES = (CUSTOMERS, ACCOUNTS, TRANSACTIONS)


def ingest(warehouse: Warehouse, source: Source) -> dict[Table, DataFrame]:
    """Overwrite the bronze tables, but only if all three extracts pass schema validation."""
    spark = warehouse.spark
    read_tasks = (
        partial(read_verified_extract, spark, source, table.name) for table in TABLES
    )
    return warehouse.replace_all(dict(zip(TABLES, run_concurrently(spark, read_tasks))))


def count_nulls_per_column(table_name: str, df: DataFrame) -> DataFrame:
    """Return one row per column with its ordinal position, the row count and its null count."""
    counts = df.agg(
        count("*").alias("row_count"), array(*map(count, df.columns)).alias("filled")
    )
    return counts.select(
        "row_count", posexplode("filled").alias("at", "filled")
    ).select(
        lit(table_name).alias("table_name"),
        get(lit(df.columns), "at").alias("column_name"),
        (col("at") + 1).alias("ordinal_position"),
        "row_count",
        (col("row_count") - col("filled")).alias("null_count"),
    )
