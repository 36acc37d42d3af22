"""Entry points for the lineage reports."""

from pyspark.sql import DataFrame, SparkSession

from vaultmere.plans.governance.tags import pii_tables
from vaultmere.plans.lineage import columns, dependencies
from vaultmere.settings import CATALOG
from vaultmere.sources.extracts import Source, read_extract


def lineage_recent(
    spark: SparkSession, source: Source, catalog: str = CATALOG
) -> DataFrame:
    """Report the 200 latest writes into the bank's catalog with their sources, newest first."""
    return dependencies.recent_writes(
        read_extract(spark, source, "table_lineage"), catalog
    )


def stale_downstream_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Find tables that have not been rebuilt since one of their direct sources changed."""
    return dependencies.find_stale_tables(read_extract(spark, source, "table_lineage"))


def lineage_impact(spark: SparkSession, source: Source) -> DataFrame:
    """List all downstream dependents of each table, for impact and root cause analysis."""
    return dependencies.downstream_pairs(read_extract(spark, source, "table_lineage"))


def pii_propagation(spark: SparkSession, source: Source) -> DataFrame:
    """Trace PII downstream to find untagged tables that may contain it."""
    tables = pii_tables(read_extract(spark, source, "catalog_tags"))
    return dependencies.pii_exposure(
        read_extract(spark, source, "table_lineage"), tables
    )


def lineage_build_order(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the topological build order of the tables and identify dependency cycles."""
    return dependencies.build_order(read_extract(spark, source, "table_lineage"))


def column_lineage_masking_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Trace masked columns downstream to find derived columns that lack the source's mask."""
    lineage = read_extract(spark, source, "column_lineage")
    return columns.find_masking_gaps(
        lineage, read_extract(spark, source, "catalog_columns")
    )
