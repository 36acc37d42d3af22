"""The data dictionary: column metadata and classification for the warehouse's SQL tables."""

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lit, split

from vaultmere.operators.combine import union_all
from vaultmere.plans.governance import policies, tags
from vaultmere.plans.medallion.batch import DATA_TABLES
from vaultmere.plans.medallion.bronze import count_nulls_per_column
from vaultmere.session import run_concurrently
from vaultmere.settings import CATALOG
from vaultmere.sources.literals import literal_map
from vaultmere.sources.warehouse import Table, Warehouse

_COLUMN_KEY = ["layer", "table_name", "column_name"]


def build_data_dictionary(warehouse: Warehouse, catalog: str = CATALOG) -> DataFrame:
    """Return one row per data table column, built entirely from stored data and metadata."""
    describe_tasks = (
        partial(_describe_columns, warehouse, table)
        for table in chain(*DATA_TABLES.values())
    )
    column_tags = (
        tags.column_report(warehouse.read(tags.TAGS), catalog)
        .groupBy(col("schema_name").alias("layer"), "table_name", "column_name")
        .pivot("tag_name", [tags.PII_CATEGORY, tags.SENSITIVITY])
        .agg(F.max("tag_value"))
    )
    name_parts = split("table_name", r"\.")
    column_masks = warehouse.read(policies.POLICY_BINDINGS).select(
        name_parts[0], name_parts[1], explode("masks")
    )
    return (
        union_all(run_concurrently(warehouse.spark, describe_tasks))
        .join(column_tags, _COLUMN_KEY, "left")
        .join(column_masks.toDF(*_COLUMN_KEY, "mask_name"), _COLUMN_KEY, "left")
        .withColumn("mask_name", concat(lit("mask_"), "mask_name"))
    )


def _describe_columns(warehouse: Warehouse, table: Table) -> DataFrame:
    sql_name = warehouse.sql_name(table)
    df = warehouse.spark.table(sql_name)
    return count_nulls_per_column(table.name, df).select(
        lit(table.layer).alias("layer"),
        "table_name",
        "column_name",
        "ordinal_position",
        literal_map(dict(df.dtypes), "string")[col("column_name")].alias("data_type"),
        (col("row_count") - col("null_count")).alias("value_count"),
        lit(warehouse.spark.catalog.getTable(sql_name).description).alias(
            "table_comment"
        ),
    )
