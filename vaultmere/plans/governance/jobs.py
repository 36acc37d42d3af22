"""Entry points for the governance jobs."""

from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from vaultmere.plans.governance import (
    directory,
    grants,
    policies,
    reviews,
    serving,
    tags,
)
from vaultmere.plans.medallion import batch, gold, silver
from vaultmere.plans.privacy.jobs import retention_purge
from vaultmere.settings import CATALOG, RUN_TIME
from vaultmere.sources.extracts import Source, read_extract
from vaultmere.sources.scratch import materialize, materialize_if_needed
from vaultmere.sources.warehouse import Warehouse


def governance_apply(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write the gold customer table once, bind its policy, and return each role's view of it."""
    warehouse = Warehouse(spark, output_dir)
    policies.bind_policies(warehouse, {gold.CUSTOMER_360: policies.CUSTOMER_POLICY})
    customers = gold.customer_360(*silver.read_all(spark, source, run_time))
    stored_customers = warehouse.replace(gold.CUSTOMER_360, customers)
    policy = policies.get_bound_policy(warehouse, gold.CUSTOMER_360)
    return policy.as_seen_by_each(stored_customers, directory.ROLES)


def role_views_publish(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish masked SQL views per role and report row counts before and after a retention purge.

    This deletes customers who are due for erasure. Use the `publish` command to create the views
    without purging.
    """
    warehouse = Warehouse(spark, output_dir)
    batch.ensure_built(warehouse, source, run_time)
    views = serving.publish_role_views(warehouse, [*chain(*batch.DATA_TABLES.values())])
    before_purge = materialize(
        serving.profile_views(spark, views, ["ssn", "email", "phone"])
    )
    retention_purge(spark, source, warehouse.folder.location, run_time)
    after_purge = serving.profile_views(spark, views).withColumnRenamed(
        "row_count", "rows_after_purge"
    )
    return before_purge.join(after_purge, ["role", "layer", "table_name"])


def governed_aggregate_read(
    spark: SparkSession, source: Source, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Aggregate customers by email domain and risk segment for analysts and investigators.

    The policy is applied before aggregation, so no metric depends on data hidden from the role.
    """
    customers = gold.customer_360(*silver.read_all(spark, source, run_time))
    roles = [directory.ANALYSTS, directory.INVESTIGATORS]
    return (
        policies.CUSTOMER_POLICY.as_seen_by_each(customers, roles)
        .groupBy("role", col("email").alias("masked_email"), "risk_segment")
        .agg(
            count("*").alias("customer_count"),
            count_distinct("ssn").alias("distinct_ssn_count"),
            F.sum("total_txn_amount").alias("total_txn_amount"),
        )
    )


def classification_tags_apply(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    catalog: str = CATALOG,
) -> DataFrame:
    """Upsert the classification policy's tags into the tags table and return each tag's outcome."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.ensure({tags.TAGS: lambda: read_extract(spark, source, "catalog_tags")})
    expected_tags = tags.policy_tags(
        read_extract(spark, source, "catalog_columns"), catalog
    )
    merged = materialize_if_needed(
        tags.merge_tags(warehouse.read(tags.TAGS), expected_tags)
    )
    warehouse.upsert(tags.TAGS, merged.filter("outcome != 'unchanged'").drop("outcome"))
    return merged


def role_grants_apply(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    catalog: str = CATALOG,
) -> DataFrame:
    """Append missing role grants to the grants table and report drift from the policy."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.ensure(
        {grants.GRANTS: lambda: read_extract(spark, source, "catalog_grants")}
    )
    expected_grants = grants.policy_grants(spark, catalog)
    merged = grants.merge(warehouse.read(grants.GRANTS), expected_grants, catalog)
    warehouse.append(grants.GRANTS, merged.filter("outcome = 'added'").drop("outcome"))
    return merged


def column_tags_report(
    spark: SparkSession, source: Source, catalog: str = CATALOG
) -> DataFrame:
    """List all column tags in the bank's catalog."""
    return tags.column_report(read_extract(spark, source, "catalog_tags"), catalog)


def privileges_report(
    spark: SparkSession, source: Source, catalog: str = CATALOG
) -> DataFrame:
    """List the grants on the bank's catalog, its schemas and its tables."""
    return grants.report(read_extract(spark, source, "catalog_grants"), catalog)


def effective_access(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve who can read or modify each table from catalog, schema and table grants."""
    return grants.table_access(
        read_extract(spark, source, "catalog_grants"),
        read_extract(spark, source, "catalog_columns"),
    )


def inherited_tags(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each column's tags, including those inherited from its table, schema and catalog."""
    return tags.resolve_inherited_tags(
        read_extract(spark, source, "catalog_columns"),
        read_extract(spark, source, "catalog_tags"),
    )


def unprotected_pii_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Find PII columns in any catalog that are not fully classified and masked."""
    return tags.find_unprotected_columns(
        read_extract(spark, source, "catalog_columns"),
        read_extract(spark, source, "catalog_tags"),
    )


def tag_driven_masking(
    spark: SparkSession,
    source: Source,
    run_time: datetime = RUN_TIME,
    catalog: str = CATALOG,
) -> DataFrame:
    """Apply tag-based masking to silver customers, so tagging a column is enough to mask it."""
    customers = silver.CUSTOMERS.read(spark, source, run_time).drop("_ingested_at")
    catalog_tags = read_extract(spark, source, "catalog_tags")
    return tags.mask_by_tags(customers, catalog_tags, catalog, silver.CUSTOMERS.table)


def group_membership_closure(spark: SparkSession, source: Source) -> DataFrame:
    """List every group that each user belongs to, directly or through nested groups."""
    return directory.transitive_memberships(
        read_extract(spark, source, "group_members")
    )


def user_visibility(
    spark: SparkSession,
    source: Source,
    run_time: datetime = RUN_TIME,
    catalog: str = CATALOG,
) -> DataFrame:
    """Report each user's read access and visible row count for the gold customer table."""
    memberships = directory.transitive_memberships(
        read_extract(spark, source, "group_members")
    )
    catalog_grants = read_extract(spark, source, "catalog_grants")
    user_access = reviews.user_read_access(
        memberships, catalog_grants, catalog, gold.CUSTOMER_360
    )
    customers = gold.customer_360(*silver.read_all(spark, source, run_time))
    return reviews.with_visible_row_counts(
        user_access, customers, policies.CUSTOMER_POLICY
    )


def role_access_matrix(
    spark: SparkSession, source: Source, catalog: str = CATALOG
) -> DataFrame:
    """Compare actual and expected read access for each role and table in the bank's catalog."""
    return reviews.role_matrix(
        read_extract(spark, source, "catalog_grants"),
        read_extract(spark, source, "group_members"),
        read_extract(spark, source, "catalog_columns"),
        read_extract(spark, source, "catalog_tags"),
        catalog,
    )


def dangling_grants(spark: SparkSession, source: Source) -> DataFrame:
    """Find grants to former users or empty groups, and grants on objects that no longer exist."""
    return reviews.find_orphaned_grants(
        read_extract(spark, source, "catalog_grants"),
        directory.transitive_memberships(read_extract(spark, source, "group_members")),
        read_extract(spark, source, "catalog_columns"),
    )


def conflicting_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Find analysts and investigators who are exempt from masking through another role."""
    members = read_extract(spark, source, "group_members")
    return reviews.find_role_conflicts(directory.transitive_memberships(members))
