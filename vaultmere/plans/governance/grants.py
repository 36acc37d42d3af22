"""Role grant policy, grant reconciliation and effective privilege resolution."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from vaultmere.operators.combine import union_with_labels
from vaultmere.operators.joins import many_to_many_join
from vaultmere.plans.governance import scopes
from vaultmere.plans.governance.directory import (
    ANALYSTS,
    COMPLIANCE,
    ENGINEERS,
    INVESTIGATORS,
)
from vaultmere.plans.governance.scopes import TABLE_NAME_PARTS
from vaultmere.sources.extracts import SCHEMAS
from vaultmere.sources.literals import literal_table
from vaultmere.sources.warehouse import Table

GRANTS = Table(
    "governance",
    "grants",
    "One row per privilege granted on a catalog, schema or table.",
    key=("grantee", "privilege_type", "table_catalog", "table_schema", "table_name"),
)

USE_CATALOG = "USE CATALOG"
USE_SCHEMA = "USE SCHEMA"
SELECT = "SELECT"
MODIFY = "MODIFY"
ALL_PRIVILEGES = "ALL PRIVILEGES"

# Expected privileges per role on the bank's schemas and tables. Each also gets USE CATALOG.
ROLE_PRIVILEGES = {
    ENGINEERS: {ALL_PRIVILEGES: ["bronze", "silver", "gold", "governance"]},
    COMPLIANCE: {
        USE_SCHEMA: ["silver", "gold", "governance"],
        SELECT: ["silver", "gold"],
    },
    ANALYSTS: {
        USE_SCHEMA: ["gold"],
        SELECT: ["gold.customer_360", "gold.monthly_transaction_summary"],
    },
    INVESTIGATORS: {
        USE_SCHEMA: ["gold"],
        SELECT: [
            "gold.customer_360",
            "gold.monthly_transaction_summary",
            "gold.fraud_alerts",
        ],
    },
}


def policy_grants(
    spark: SparkSession, catalog: str, owner: str | None = None
) -> DataFrame:
    """Return the expected grants per role. An `owner` gets the same privileges as engineers."""
    privileges_by_grantee = ROLE_PRIVILEGES | (
        {owner: ROLE_PRIVILEGES[ENGINEERS]} if owner else {}
    )
    rows = [
        (grantee, USE_CATALOG, catalog, None, None) for grantee in privileges_by_grantee
    ]
    for grantee, privileges in privileges_by_grantee.items():
        for privilege, objects in privileges.items():
            for schema, _, table in (name.partition(".") for name in objects):
                rows.append((grantee, privilege, catalog, schema, table or None))
    return literal_table(spark, rows, SCHEMAS["catalog_grants"])


def merge(current: DataFrame, wanted: DataFrame, catalog: str) -> DataFrame:
    """Merge `wanted` grants into `current` and label each with an `outcome`. Nothing is revoked.

    Grants in `wanted` are `added` or `confirmed`. Other grants are `extra` if they belong to a
    managed role in `catalog`, and `unmanaged` otherwise.
    """
    is_current, is_wanted = (
        bool_or(col("side") == side) for side in ("current", "wanted")
    )
    is_managed = col("grantee").isin(*ROLE_PRIVILEGES) & (
        col("table_catalog") == catalog
    )
    outcome = (
        when(~is_current, "added")
        .when(is_wanted, "confirmed")
        .when(is_managed, "extra")
    )
    all_grants = union_with_labels("side", {"current": current, "wanted": wanted})
    return all_grants.groupBy(*GRANTS.key).agg(
        outcome.otherwise("unmanaged").alias("outcome")
    )


def report(grants: DataFrame, catalog: str) -> DataFrame:
    """Return the catalog's stored grants, sorted by schema, table and grantee."""
    catalog_grants = grants.filter(col("table_catalog") == catalog).drop(
        "table_catalog"
    )
    return catalog_grants.orderBy("table_schema", "table_name", "grantee")


def grants_privilege(privilege: Column | str) -> Column:
    """Check whether a grant includes `privilege`, explicitly or through ALL PRIVILEGES."""
    return col("privilege_type").isin(privilege, ALL_PRIVILEGES)


def granted_scope() -> Column:
    """Return the `scope` of a grant. A grant with a null schema covers the whole catalog."""
    table = when(isnotnull("table_schema"), col("table_name"))
    return scopes.scope("table_catalog", "table_schema", table).alias("scope")


def table_access(grants: DataFrame, columns: DataFrame) -> DataFrame:
    """Resolve SELECT and MODIFY privileges per grantee and existing table.

    Each row includes the number of applicable grants and the level of the most specific one.
    """
    tables = columns.select(*TABLE_NAME_PARTS).distinct()
    granted_privileges = (
        grants.withColumn("privilege", explode(lit([SELECT, MODIFY])))
        .filter(grants_privilege(col("privilege")))
        .select("grantee", "privilege", granted_scope())
    )
    return (
        many_to_many_join(
            scopes.with_enclosing_scopes(tables, *TABLE_NAME_PARTS),
            granted_privileges,
            "scope",
        )
        .groupBy("grantee", *TABLE_NAME_PARTS, "privilege")
        .agg(
            scopes.level_name(F.max("depth")).alias("granted_on"),
            count("*").alias("grant_count"),
        )
    )


def covers_table(catalog: str, table: Table) -> Column:
    """Check whether a grant is on the table, its schema or its catalog."""
    matches_table = isnull("table_name") | (col("table_name") == table.name)
    matches_schema = isnull("table_schema") | (
        (col("table_schema") == table.layer) & matches_table
    )
    return (col("table_catalog") == catalog) & matches_schema


def read_privileges() -> dict[str, Column]:
    """Return a predicate for each of the three privileges required to read a table.

    The predicates assume that the grant covers the table.
    """
    is_catalog_level = isnull("table_schema")
    return {
        "may_use_catalog": grants_privilege(USE_CATALOG) & is_catalog_level,
        "may_use_schema": grants_privilege(USE_SCHEMA)
        & (is_catalog_level | isnull("table_name")),
        "may_select": grants_privilege(SELECT),
    }
