"""Data classification tags: tagging policy, tag inheritance and tag-based masking."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    create_map,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    when,
)

from vaultmere.functions.masks import MASKS, mask_column
from vaultmere.operators.dedupe import latest_per_key
from vaultmere.operators.joins import skew_join
from vaultmere.plans.governance import scopes
from vaultmere.plans.governance.scopes import COLUMN_NAME_PARTS
from vaultmere.sources.extracts import SCHEMAS
from vaultmere.sources.literals import literal_map, literal_table
from vaultmere.sources.warehouse import Table

TAGS = Table(
    "governance",
    "tags",
    "One row per object and tag.",
    (*COLUMN_NAME_PARTS, "tag_name"),
)

PII_CATEGORY = "pii_category"
SENSITIVITY = "sensitivity"

# Sensitivity level by PII column name.
PII_COLUMN_SENSITIVITY = {
    "ssn": "restricted",
    "email": "confidential",
    "phone": "confidential",
    "dob": "confidential",
}

# Catalog-, schema- and table-level tags as (schema, table, tag name, tag value).
OBJECT_TAGS = [
    (None, None, "domain", "banking"),
    ("silver", None, "layer", "silver"),
    ("silver", None, "contains_pii", "true"),
    ("gold", None, "layer", "gold"),
    ("governance", None, "purpose", "governance_utilities"),
    ("gold", "fraud_alerts", "data_product", "fraud_alerts"),
    ("gold", "fraud_alerts", SENSITIVITY, "restricted"),
]


def find_pii_columns_by_name(
    spark: SparkSession, catalog: str, tables: Iterable[Table]
) -> DataFrame:
    """Return fully qualified PII column names, assuming each table has all the PII columns."""
    rows = [
        (catalog, t.layer, t.name, column)
        for t in tables
        for column in PII_COLUMN_SENSITIVITY
    ]
    return literal_table(
        spark, rows, ", ".join(f"{name} string" for name in COLUMN_NAME_PARTS)
    )


def policy_tags(columns: DataFrame, catalog: str) -> DataFrame:
    """Return the tags the policy requires on the catalog's objects, given its existing columns."""
    category = lower("column_name")
    sensitivity = literal_map(PII_COLUMN_SENSITIVITY, "string")[category]
    tag_map = create_map(lit(PII_CATEGORY), category, lit(SENSITIVITY), sensitivity)
    pii_columns_df = columns.filter(
        (col("catalog_name") == catalog) & _has_pii_column_name()
    )
    rows = [(catalog, schema, table, None, *tag) for schema, table, *tag in OBJECT_TAGS]
    object_tags = literal_table(columns.sparkSession, rows, SCHEMAS["catalog_tags"])
    return object_tags.union(
        pii_columns_df.select(*COLUMN_NAME_PARTS)
        .distinct()
        .select("*", explode(tag_map))
    )


def merge_tags(current_tags: DataFrame, desired_tags: DataFrame) -> DataFrame:
    """Return all tags with `desired_tags` upserted; `outcome` is inserted, updated or unchanged."""

    def with_join_key(tags: DataFrame, value_alias: str) -> DataFrame:
        return tags.select(
            struct(*TAGS.key).alias("key"), struct("tag_value").alias(value_alias)
        )

    outcome = when(isnull("old"), "inserted").when(col("new") != col("old"), "updated")
    return (
        with_join_key(current_tags, "old")
        .join(with_join_key(desired_tags, "new"), "key", "full")
        .select(
            "key.*",
            coalesce("new", "old")["tag_value"].alias("tag_value"),
            outcome.otherwise("unchanged").alias("outcome"),
        )
    )


def column_report(tags: DataFrame, catalog: str) -> DataFrame:
    """Return the catalog's column-level tags, sorted by table and column name."""
    column_tags = tags.filter(
        (col("catalog_name") == catalog) & isnotnull("column_name")
    )
    return column_tags.orderBy("table_name", "column_name")


def resolve_inherited_tags(columns: DataFrame, tags: DataFrame) -> DataFrame:
    """Return each column's effective tags, taking each tag name from its most specific scope."""
    scoped_tags = tags.select(
        scopes.scope(*COLUMN_NAME_PARTS).alias("scope"), "tag_name", "tag_value"
    )
    column_scopes = scopes.with_enclosing_scopes(
        columns.select(*COLUMN_NAME_PARTS), *COLUMN_NAME_PARTS
    )
    candidates = skew_join(
        column_scopes, scoped_tags, "scope", row_id=COLUMN_NAME_PARTS
    ).drop("scope")
    effective_tags = latest_per_key(candidates, TAGS.key, ["depth"])
    return effective_tags.select(
        *TAGS.key, "tag_value", scopes.level_name("depth").alias("set_on")
    )


def pii_columns(tags: DataFrame) -> DataFrame:
    """Return the column-level `pii_category` tags."""
    return tags.filter(col("tag_name") == PII_CATEGORY).dropna(subset=COLUMN_NAME_PARTS)


def pii_tables(tags: DataFrame) -> DataFrame:
    """Return the `table_full_name` of each table with a column tagged as PII."""
    return pii_columns(tags).select(scopes.table_full_name()).distinct()


def find_unprotected_columns(columns: DataFrame, tags: DataFrame) -> DataFrame:
    """Return PII columns, identified by name or tag, that lack a category, sensitivity or mask."""

    def has_tag_value(tag_name: str) -> Column:
        return bool_or((col("tag_name") == tag_name) & (col("tag_value") != ""))

    tag_coverage = tags.groupBy(*COLUMN_NAME_PARTS).agg(
        bool_or(col("tag_name") == PII_CATEGORY).alias("is_tagged"),
        (~has_tag_value(PII_CATEGORY)).alias("lacks_category"),
        (~has_tag_value(SENSITIVITY)).alias("lacks_sensitivity"),
    )
    violation_flags = ["lacks_category", "lacks_sensitivity", "lacks_mask"]
    return (
        columns.join(tag_coverage, [*COLUMN_NAME_PARTS], "left")
        .filter(col("is_tagged") | _has_pii_column_name())
        .withColumn("lacks_mask", isnull("mask_name"))
        .fillna(True, violation_flags)
        .filter(greatest(*violation_flags))
        .select(*COLUMN_NAME_PARTS, *violation_flags)
    )


def mask_by_tags(
    df: DataFrame, tags: DataFrame, catalog: str, table: Table
) -> DataFrame:
    """Mask every non-key column of `table` that has a `pii_category` tag.

    String columns use their category's mask. Columns with no applicable mask are set to null.
    """
    column_types = {
        name: data_type for name, data_type in df.dtypes if name not in table.key
    }
    pii_tags = pii_columns(tags).filter(
        (col("catalog_name") == catalog)
        & (col("schema_name") == table.layer)
        & (col("table_name") == table.name)
        & col("column_name").isin(*column_types)
    )

    def mask_or_nullify(column: str, category: str | None) -> Column:
        if column_types[column] == "string" and category in MASKS:
            return mask_column(category, column)
        return lit(None).cast(column_types[column])

    # Collects at most one tag per column of `df` to the driver.
    categories = pii_tags.select("column_name", lower("tag_value")).collect()
    return df.withColumns(
        {column: mask_or_nullify(column, category) for column, category in categories}
    )


def _has_pii_column_name() -> Column:
    return lower("column_name").isin(*PII_COLUMN_SENSITIVITY)
