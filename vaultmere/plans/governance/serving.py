"""Serve stored tables to SQL users, enforcing grants and table policies."""

import re
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, least, lit

from vaultmere.operators.combine import union_all
from vaultmere.plans.governance import grants, policies
from vaultmere.plans.medallion import gold
from vaultmere.session import run_concurrently
from vaultmere.settings import CATALOG
from vaultmere.sources.literals import literal_table
from vaultmere.sources.warehouse import Table, Warehouse

GOLD_POLICIES = {
    gold.CUSTOMER_360: policies.CUSTOMER_POLICY,
    gold.MONTHLY_SUMMARY: policies.Policy(),
    gold.FRAUD_ALERTS: policies.Policy(),
}
"""Only gold has policies. Other layers are granted only to roles allowed to see unmasked data."""

# Logical plan nodes that scan files or tables, or execute arbitrary user code.
_FORBIDDEN_PLAN_NODES = re.compile(
    r'"class":"[\w.]*(execution\.datasources|HiveTableRelation|Reflect|ScriptTransformation)'
)


class QueryRefusedError(PermissionError):
    """Raised when a statement is not a query or reads anything other than authorized tables."""


def filter_readable_tables(
    grants_df: DataFrame, tables: Sequence[Table], groups: Collection[str], catalog: str
) -> list[Table]:
    """Return the tables that the groups can read with their combined grants in `grants_df`."""

    def is_readable(table: Table) -> Column:
        covers_table = grants.covers_table(catalog, table)
        return (
            least(
                *(count_if(covers_table & p) for p in grants.read_privileges().values())
            )
            > 0
        )

    readable_flags = (
        grants_df.filter(col("grantee").isin(list(groups)))
        .agg(*map(is_readable, tables))
        .first()
    )
    return [table for table, readable in zip(tables, readable_flags) if readable]


def load_authorized_tables(
    warehouse: Warehouse,
    tables: Sequence[Table],
    groups: Collection[str],
    catalog: str = CATALOG,
) -> dict[str, DataFrame]:
    """Load existing tables the groups' stored grants allow, by name and with policies applied."""
    readable_tables = filter_readable_tables(
        warehouse.read(grants.GRANTS), tables, groups, catalog
    )
    return {
        table.name: _resolve_policy(warehouse, table).as_seen_by(
            warehouse.read(table), groups
        )
        for table in filter(warehouse.exists, readable_tables)
    }


def run_query(
    warehouse: Warehouse,
    statement: str,
    tables: Sequence[Table],
    groups: Collection[str],
    catalog: str = CATALOG,
) -> DataFrame:
    """Run a query restricted to the tables returned by `load_authorized_tables`.

    The query is first analyzed against empty placeholder views of those tables. Any scan left in
    the plan, whether through a file path or another view, is therefore unauthorized.
    """
    spark = warehouse.spark
    authorized_tables = load_authorized_tables(warehouse, tables, groups, catalog)
    access_hint = f"These groups may read {', '.join(authorized_tables) or 'nothing'}."
    try:
        # `parseQuery` accepts only queries, whereas `spark.sql` would execute a command eagerly.
        spark._jsparkSession.sessionState().sqlParser().parseQuery(statement)
        for name, df in authorized_tables.items():
            literal_table(spark, [], df.schema.toDDL()).createOrReplaceTempView(name)
        if _FORBIDDEN_PLAN_NODES.search(
            spark.sql(statement)._jdf.queryExecution().analyzed().toJSON()
        ):
            raise QueryRefusedError(
                f"The query reaches beyond the open tables. {access_hint}"
            )
        for name, df in authorized_tables.items():
            df.createOrReplaceTempView(name)
        return spark.sql(statement)
    except AnalysisException as error:
        raise QueryRefusedError(
            f"{str(error).strip().splitlines()[0]}\n{access_hint}"
        ) from error
    finally:
        for name in authorized_tables:
            spark.catalog.dropTempView(name)


def publish_role_views(
    warehouse: Warehouse, tables: Sequence[Table]
) -> dict[tuple[str, Table], str]:
    """Create a schema per role, with a view of each stored table the grant policy lets it read.

    Views reference their tables by SQL name, so they copy no data and reflect every write.
    Republish after binding a different policy. Returns the view name for each role and table.
    """
    spark = warehouse.spark
    catalog = warehouse.catalog
    tables = [table for table in tables if warehouse.exists(table)]
    table_policies = {table: _resolve_policy(warehouse, table) for table in tables}
    columns = {
        table: warehouse.read(table).drop(*table.internal).columns for table in tables
    }
    for table in tables:
        # Without a persistent catalog, tables registered by earlier sessions are not visible.
        if not spark.catalog.tableExists(warehouse.sql_name(table)):
            warehouse.publish(table)

    def publish_for_role(role: str) -> list[Table]:
        location = warehouse.folder.path(f"views/{role}")
        catalog.create_schema(role, f"The warehouse as {role} may see it.", location)
        readable_tables = tables and filter_readable_tables(
            grants.policy_grants(spark, CATALOG), tables, [role], CATALOG
        )
        for table in tables:
            if table in readable_tables:
                view_sql = table_policies[table].as_sql(
                    warehouse.sql_name(table), columns[table], [role]
                )
                catalog.create_view(role, table.name, table.comment, view_sql)
            else:
                catalog.drop_view(role, table.name)
        return readable_tables

    roles = list(grants.ROLE_PRIVILEGES)
    published = zip(
        roles,
        run_concurrently(spark, [partial(publish_for_role, role) for role in roles]),
    )
    return {
        (role, t): catalog.name_of(role, t.name)
        for role, role_tables in published
        for t in role_tables
    }


def profile_views(
    spark: SparkSession,
    views: Mapping[tuple[str, Table], str],
    distinct_columns: Sequence[str] = (),
) -> DataFrame:
    """Return each view's row count and its distinct count for each of `distinct_columns`."""

    def profile_view(role: str, table: Table) -> DataFrame:
        df = spark.table(views[role, table])
        null_bigint = lit(None).cast("bigint")
        counts = (
            count_distinct(name) if name in df.columns else null_bigint
            for name in distinct_columns
        )
        metrics = df.agg(
            *map(lit, (role, table.layer, table.name)), count("*"), *counts
        )
        count_names = (f"{name}_count" for name in distinct_columns)
        return metrics.toDF("role", "layer", "table_name", "row_count", *count_names)

    return union_all(
        run_concurrently(spark, [partial(profile_view, *view) for view in views])
    )


def _resolve_policy(warehouse: Warehouse, table: Table) -> policies.Policy:
    try:
        return policies.get_bound_policy(warehouse, table)
    except policies.NoPolicyError:
        if table in GOLD_POLICIES:
            raise
        return policies.Policy()
