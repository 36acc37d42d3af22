"""Tests for role-based access control and idempotent policy application."""

import pytest

from tests.helpers import (
    account,
    collect_multiset,
    customer,
    transaction,
    collect_tuples,
    write_extracts,
)
from vaultmere.plans.governance import grants, jobs, policies, serving, tags
from vaultmere.plans.medallion import gold, silver
from vaultmere.plans.medallion.batch import ALL_TABLES
from vaultmere.sources.warehouse import Warehouse

# Synthetic PII for customer 1, unmasked and masked.
UNMASKED = ("900001234", "ana1@mail.example", "+1-555-010-0199")
MASKED = ("XXX-XX-1234", "***@mail.example", "XXX-XXX-0199")

ROLLUPS = ["customer_360", "monthly_transaction_summary"]


@pytest.fixture(scope="module")
def governed(spark, tmp_path_factory):
    """Return a governed warehouse with two customers; only the first has a flagged transaction."""
    source = write_extracts(
        tmp_path_factory.mktemp("source"),
        customers_raw=[customer(1), customer(2)],
        accounts_raw=[account(10, 1), account(20, 2)],
        transactions_raw=[transaction(1, 10, "5000.00"), transaction(2, 20)],
    )
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("governed")))
    warehouse.replace_all(gold.build_all(*silver.read_all(spark, source)))
    warehouse.replace(silver.CUSTOMERS.table, silver.CUSTOMERS.read(spark, source))
    warehouse.replace(
        grants.GRANTS, grants.policy_grants(spark, "corebank", owner="the_owner")
    )
    policies.bind_policies(warehouse, serving.GOLD_POLICIES)
    return warehouse


@pytest.mark.parametrize(
    ("groups", "visible_customers", "details"),
    [
        (["data_engineers"], [1, 2], UNMASKED),
        (["compliance_officers"], [1, 2], UNMASKED),
        (["admins"], [1, 2], UNMASKED),
        (["analysts"], [1, 2], MASKED),
        (["fraud_investigators"], [1], MASKED),
        (["fraud_investigators", "admins"], [1], UNMASKED),
        (["Admins"], [1, 2], MASKED),
        ([], [1, 2], MASKED),
    ],
)
def test_masks_and_row_filter_depend_on_group_membership(
    governed, groups, visible_customers, details
):
    visible_df = policies.read_with_policy(governed, gold.CUSTOMER_360, groups)
    rows = sorted(
        collect_tuples(visible_df.select("customer_id", "ssn", "email", "phone"))
    )
    assert [row[0] for row in rows] == visible_customers
    assert rows[0][1:] == details


@pytest.mark.parametrize(
    ("group", "tables"),
    [
        (
            "data_engineers",
            ["customers", *ROLLUPS, "fraud_alerts", "policy_bindings", "grants"],
        ),
        ("compliance_officers", ["customers", *ROLLUPS, "fraud_alerts"]),
        ("fraud_investigators", [*ROLLUPS, "fraud_alerts"]),
        (
            "the_owner",
            ["customers", *ROLLUPS, "fraud_alerts", "policy_bindings", "grants"],
        ),
        ("analysts", ROLLUPS),
        ("admins", []),
    ],
)
def test_grants_control_table_access(governed, group, tables):
    assert list(serving.load_authorized_tables(governed, ALL_TABLES, [group])) == tables


def test_sql_predicates_cannot_reveal_masked_values(governed):
    query = f"WITH found AS (SELECT * FROM customer_360 WHERE ssn = '{UNMASKED[0]}') FROM found"
    assert (
        serving.run_query(governed, query, ALL_TABLES, ["compliance_officers"]).count()
        == 2
    )
    assert serving.run_query(governed, query, ALL_TABLES, ["analysts"]).isEmpty()


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT * FROM fraud_alerts",
        "SELECT ssn FROM parquet.`{folder}/silver/customers`",
        "SELECT (SELECT max(ssn) FROM {view}) FROM customer_360",
        "SELECT ssn FROM IDENTIFIER('{view}')",
        "SELECT java_method('java.lang.System', 'getenv')",
        "DROP VIEW {view}",
        "FROM customer_360 INSERT OVERWRITE DIRECTORY '{folder}/copy' USING csv SELECT ssn",
    ],
)
def test_unauthorized_or_unsafe_statement_is_rejected(spark, governed, statement):
    placeholders = {
        "folder": governed.folder.location,
        "view": governed.sql_name(gold.CUSTOMER_360),
    }
    with pytest.raises(serving.QueryRefusedError):
        serving.run_query(
            governed, statement.format(**placeholders), ALL_TABLES, ["analysts"]
        )
    assert spark.catalog.tableExists(
        placeholders["view"]
    ) and not governed.folder.exists("copy")


def test_role_views_match_policy_enforced_reads(spark, governed):
    views = serving.publish_role_views(governed, gold.TABLES)
    for (role, table), name in views.items():
        assert collect_multiset(spark.table(name)) == collect_multiset(
            policies.read_with_policy(governed, table, [role])
        )
    assert len(views) == 11
    assert not spark.catalog.tableExists(
        governed.catalog.name_of("analysts", "fraud_alerts")
    )


def test_reading_table_without_policy_raises(governed):
    with pytest.raises(policies.NoPolicyError):
        policies.read_with_policy(governed, grants.GRANTS, ["admins"])


@pytest.mark.parametrize(
    "settings", [{"masks": {"ssn": "blur"}}, {"row_filter": "nobody"}]
)
def test_policy_rejects_unknown_mask_or_row_filter(settings):
    with pytest.raises(ValueError, match="no such"):
        policies.Policy(**settings)


@pytest.mark.parametrize(
    ("job", "table", "changes"),
    [
        (
            jobs.classification_tags_apply,
            tags.TAGS,
            "outcome IN ('inserted', 'updated')",
        ),
        (jobs.role_grants_apply, grants.GRANTS, "outcome = 'added'"),
    ],
)
def test_applying_tags_and_grants_is_idempotent(
    spark, awkward_source, warehouse, output, job, table, changes
):
    first_df, second_df = (job(spark, awkward_source, output) for _ in range(2))
    assert not first_df.filter(changes).isEmpty()
    assert second_df.filter(changes).isEmpty()
    assert collect_multiset(warehouse.read(table)) == collect_multiset(
        first_df.drop("outcome")
    )
