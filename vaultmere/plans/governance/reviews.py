"""Access reviews: effective access per user and role, derived from grants, groups and masks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from vaultmere.operators.combine import union_with_labels
from vaultmere.operators.joins import skew_join
from vaultmere.plans.governance import directory, policies, scopes
from vaultmere.plans.governance.grants import (
    covers_table,
    granted_scope,
    policy_grants,
    read_privileges,
)
from vaultmere.plans.governance.scopes import COLUMN_NAME_PARTS, TABLE_NAME_PARTS
from vaultmere.plans.governance.tags import pii_columns
from vaultmere.sources.warehouse import Table


def user_read_access(
    memberships: DataFrame, grants: DataFrame, catalog: str, table: Table
) -> DataFrame:
    """Return whether each user can read the table, is exempt from masking and is row-filtered.

    Each of the three required privileges may be granted directly or through any of their groups.
    """
    required_privileges = read_privileges()
    grantee_privileges = (
        grants.filter(covers_table(catalog, table))
        .groupBy("grantee")
        .agg(
            *(
                bool_or(is_granted).alias(name)
                for name, is_granted in required_privileges.items()
            )
        )
    )
    user_grantees = memberships.withColumn(
        "grantee", explode(array("user_email", "group_name"))
    )
    group_array = array("group_name")
    return (
        skew_join(user_grantees, grantee_privileges, "grantee", "left")
        .fillna(False, [*required_privileges])
        .groupBy("user_email")
        .agg(
            least(*map(bool_or, required_privileges)).alias("can_read"),
            bool_or(policies.is_mask_exempt(group_array)).alias("sees_clear_pii"),
            bool_or(policies.is_investigator(group_array)).alias("row_filtered"),
        )
    )


def with_visible_row_counts(
    user_access: DataFrame, df: DataFrame, policy: policies.Policy
) -> DataFrame:
    """Add the number of rows in `df` visible to each user to the output of `user_read_access`."""
    counts = df.agg(
        count("*").alias("unfiltered"),
        count_if(policy.shows_row(lit([directory.INVESTIGATORS]))).alias("filtered"),
    ).first()
    visible_count = when(~col("can_read"), 0).when(col("row_filtered"), counts.filtered)
    return user_access.withColumn(
        "visible_rows", visible_count.otherwise(counts.unfiltered).cast("bigint")
    )


def role_matrix(
    grants: DataFrame,
    members: DataFrame,
    columns: DataFrame,
    tags: DataFrame,
    catalog: str,
) -> DataFrame:
    """Compare actual and expected read access for each role and table in the catalog.

    A role has its own grants and inherits those of its ancestor groups. `clear_pii_count` is the
    number of the table's PII columns that the role can read unmasked.
    """
    grants_by_side = {
        "can_read": skew_join(grants, directory.role_grantees(members), "grantee"),
        "should_read": policy_grants(grants.sparkSession, catalog).withColumn(
            "role", col("grantee")
        ),
    }
    required_privileges = read_privileges()
    role_privileges = (
        union_with_labels("side", grants_by_side)
        .groupBy("role", granted_scope(), "side")
        .agg(
            *(
                bool_or(is_granted).alias(name)
                for name, is_granted in required_privileges.items()
            )
        )
    )

    def has_required_privileges(side: str) -> Column:
        matches_side = col("side").eqNullSafe(side)
        return least(
            *(bool_or(matches_side & col(name)) for name in required_privileges)
        ).alias(side)

    tables = _pii_counts_per_table(columns.filter(col("catalog_name") == catalog), tags)
    role_tables = tables.withColumn("role", explode(lit([*directory.ROLES])))
    role_table_scopes = scopes.with_enclosing_scopes(role_tables, *TABLE_NAME_PARTS)
    clear_pii_count = (
        when(~col("can_read"), 0)
        .when(policies.is_mask_exempt(array("role")), col("pii_column_count"))
        .otherwise(col("unmasked_count"))
    )
    return (
        skew_join(
            role_table_scopes,
            role_privileges,
            ["role", "scope"],
            "left",
            row_id=["schema_name", "table_name"],
        )
        .groupBy(*role_tables.columns)
        .agg(*map(has_required_privileges, grants_by_side))
        .withColumn("clear_pii_count", clear_pii_count)
        .select(
            "role",
            "schema_name",
            "table_name",
            *grants_by_side,
            "pii_column_count",
            "clear_pii_count"
        )
    )


def _pii_counts_per_table(columns: DataFrame, tags: DataFrame) -> DataFrame:
    is_pii = isnotnull("tag_name")
    return (
        columns.join(pii_columns(tags), [*COLUMN_NAME_PARTS], "left")
        .groupBy(*TABLE_NAME_PARTS)
        .agg(
            count_if(is_pii).alias("pii_column_count"),
            count_if(is_pii & isnull("mask_name")).alias("unmasked_count"),
        )
    )


def find_orphaned_grants(
    grants: DataFrame, memberships: DataFrame, columns: DataFrame
) -> DataFrame:
    """Find grants that apply to no current user or cover no existing table.

    These grants have no effect now, but become active again if the name is reused.
    """
    grantees = memberships.select(
        explode(array("user_email", "group_name")).alias("grantee")
    )
    object_scopes = scopes.with_enclosing_scopes(columns, *TABLE_NAME_PARTS).select(
        "scope"
    )
    checked_grants = grants.select("*", granted_scope())
    for flag_col, existing in {
        "lacks_holder": grantees,
        "lacks_object": object_scopes,
    }.items():
        lookup = existing.distinct().withColumn(flag_col, lit(False))
        checked_grants = skew_join(
            checked_grants, lookup, existing.columns, "left"
        ).fillna({flag_col: True})
    return checked_grants.filter("lacks_holder OR lacks_object").drop("scope")


def find_role_conflicts(memberships: DataFrame) -> DataFrame:
    """Find users who have both a masked role and a mask-exempt role.

    `clear_hop_count` is 1 for direct members of a mask-exempt role, and higher if it is inherited.
    """
    group = col("group_name")
    masked_roles = sorted({*directory.ROLES} - {*policies.UNMASKED_ROLES})

    def concat_user_roles(roles: list[str]) -> Column:
        return concat_ws(",", *(when(bool_or(group == role), role) for role in roles))

    return (
        memberships.filter(group.isin(*directory.ROLES))
        .groupBy("user_email")
        .agg(
            concat_user_roles(masked_roles).alias("masked_roles"),
            concat_user_roles(sorted(policies.UNMASKED_ROLES)).alias("clear_roles"),
            F.min(when(~group.isin(masked_roles), col("hop_count"))).alias(
                "clear_hop_count"
            ),
        )
        .filter("masked_roles != '' AND clear_roles != ''")
    )
