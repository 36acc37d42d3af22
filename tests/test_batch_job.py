"""Tests for the batch job: stored output, failure handling, resume and input validation."""

from collections import Counter
from dataclasses import replace
from operator import itemgetter
from pathlib import Path

import pytest

from tests.helpers import (
    account,
    assert_matches_sql,
    collect_multiset,
    customer,
    append_to_extract,
    failing_writes_to,
    collect_dicts,
    get_expected_rows,
    transaction,
    collect_tuples,
    write_extracts,
)
from vaultmere.plans.governance import grants, tags
from vaultmere.plans.medallion import batch, bronze, gold, silver
from vaultmere.plans.medallion.batch import BatchJob, table_inventory
from vaultmere.plans.medallion.jobs import bronze_ingest, warehouse_data_dictionary
from vaultmere.plans.quality.checks import DQ_RESULTS, run_checks
from vaultmere.plans.quality.gate import LoadBlockedError
from vaultmere.plans.quality.jobs import constraint_gate
from vaultmere.settings import RUN_TIME
from vaultmere.sources.catalog import LAYERS
from vaultmere.sources.extracts import SchemaMismatchError, read_extract
from vaultmere.sources.literals import literal_table
from vaultmere.sources.run_log import SUCCEEDED, OutputInUseError, Run
from vaultmere.sources.warehouse import Warehouse

OWN_COLUMN_TAGS = [
    ("corebank", *table, column, *tag)
    for table in [("silver", "customers"), ("gold", "customer_360")]
    for column in ["ssn", "email", "phone", "dob"]
    for tag in [
        ("pii_category", column),
        ("sensitivity", "restricted" if column == "ssn" else "confidential"),
    ]
]


@pytest.fixture(scope="module")
def finished(spark, awkward_source, tmp_path_factory):
    """Return a warehouse after running the batch job twice."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("finished")))
    job = BatchJob(warehouse, awkward_source, schema_prefix="bank")
    job.run()
    job.run()
    return warehouse


@pytest.fixture
def clean_source(spark, tmp_path):
    return write_extracts(
        tmp_path / "source",
        customers_raw=[customer(1)],
        accounts_raw=[account(10, 1)],
        transactions_raw=[transaction(100, 10, "4000.00")],
    )


def get_parquet_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


@pytest.mark.parametrize(
    ("table", "statement"),
    [
        *((entity.table, f"silver_{entity.table.name}") for entity in silver.ENTITIES),
        *((table, table.name) for table in batch.DATA_TABLES["gold"]),
        *(
            (table, table.name)
            for table in (DQ_RESULTS, batch.AUDIT_REPORT, batch.LINEAGE_REPORT)
        ),
    ],
)
def test_stored_table_matches_sql_spec(finished, awkward_source, table, statement):
    assert_matches_sql(finished.read(table), awkward_source, statement)


@pytest.mark.parametrize("table", bronze.TABLES, ids=lambda table: table.name)
def test_bronze_stores_extract_unchanged(spark, finished, awkward_source, table):
    assert collect_multiset(finished.read(table)) == collect_multiset(
        read_extract(spark, awkward_source, table.name)
    )


def test_rejected_rows_are_quarantined_in_full(finished, awkward_source):
    expected_rows = get_expected_rows(awkward_source, "silver_quarantine")
    expected_counts = Counter(row["table_name"] for row in expected_rows)
    for entity in silver.ENTITIES:
        rejected = collect_multiset(finished.read(entity.quarantine).drop("reasons"))
        assert rejected.total() == expected_counts[entity.table.name]
        assert rejected <= collect_multiset(finished.read(entity.raw_table))


@pytest.mark.parametrize(
    ("table", "statement"),
    [(tags.TAGS, "classification_tags_apply"), (grants.GRANTS, "role_grants_apply")],
)
def test_tags_and_grants_are_recorded(finished, awkward_source, table, statement):
    expected = [
        tuple(row.values())[:-1] for row in get_expected_rows(awkward_source, statement)
    ]
    if table == tags.TAGS:
        expected = {row[:-1]: row for row in [*expected, *OWN_COLUMN_TAGS]}.values()
    assert collect_multiset(finished.read(table)) == Counter(expected)


def test_standalone_stages_produce_complete_data_dictionary(spark, clean_source):
    rows = {
        (row["layer"], row["table_name"], row["column_name"]): row
        for row in collect_dicts(warehouse_data_dictionary(spark, clean_source))
    }
    assert len(rows) == 106 and all(row["table_comment"] for row in rows.values())
    tag_names = ["pii_category", "sensitivity"]
    column_tags = [
        ("corebank", *key, tag, row[tag])
        for key, row in rows.items()
        for tag in tag_names
        if row[tag]
    ]
    assert sorted(column_tags) == sorted(OWN_COLUMN_TAGS)
    assert {key: row["mask_name"] for key, row in rows.items() if row["mask_name"]} == {
        ("gold", "customer_360", name): f"mask_{name}"
        for name in ("ssn", "email", "phone")
    }
    get_profile = itemgetter("ordinal_position", "data_type", "value_count")
    assert get_profile(rows["silver", "transactions", "amount"]) == (
        4,
        "decimal(12,2)",
        1,
    )
    assert get_profile(rows["bronze", "transactions_raw", "merchant"]) == (
        6,
        "string",
        0,
    )


def test_layers_and_tables_are_registered_in_catalog_with_comments(spark, finished):
    for layer, comment in LAYERS.items():
        assert spark.catalog.getDatabase(f"bank_{layer}").description == comment
    assert (
        spark.catalog.getTable("bank_bronze.accounts_raw").description
        == bronze.ACCOUNTS.comment
    )
    assert collect_multiset(spark.table("bank_gold.fraud_alerts")) == collect_multiset(
        finished.read(gold.FRAUD_ALERTS)
    )


def test_failure_skips_downstream_stages_and_resume_runs_only_incomplete_stages(
    spark, warehouse, output, clean_source, tmp_path
):
    job = BatchJob(warehouse, clean_source)
    with failing_writes_to(gold.FRAUD_ALERTS):
        job.run()
    assert Run.latest(warehouse.folder).outcomes() == {
        **dict.fromkeys(["setup", "bronze", "silver"], "succeeded"),
        "gold": "failed",
        **dict.fromkeys(["governance", "quality", "reports"], "skipped"),
    }
    assert not warehouse.exists(gold.FRAUD_ALERTS) and not warehouse.exists(DQ_RESULTS)

    upstream_layers = [tmp_path / "warehouse" / layer for layer in ("bronze", "silver")]
    mtimes_before = [get_parquet_mtimes(layer) for layer in upstream_layers]
    run = replace(job, warehouse=Warehouse(spark, output)).run(resume=True)
    assert (
        all(mtimes_before)
        and [get_parquet_mtimes(layer) for layer in upstream_layers] == mtimes_before
    )
    run_by_layer = dict(
        collect_tuples(
            table_inventory(warehouse, run).select("layer", "finished_in_run")
        )
    )
    assert run_by_layer == {"bronze": 1, "silver": 1, "gold": 2, "governance": 2}


def test_completed_stages_are_reused_only_on_resume_with_same_settings(warehouse):
    def run_and_get_reused_stages(settings, resume):
        with Run.start(
            warehouse.folder, settings, resume=resume, take_over=False
        ) as run:
            stages = run.finished_stages()
            if not stages:
                run.record("setup", SUCCEEDED)
            return stages

    assert run_and_get_reused_stages({"day": "1"}, resume=True) == {}
    assert run_and_get_reused_stages({"day": "1"}, resume=True) == {"setup": 1}
    assert run_and_get_reused_stages({"day": "1"}, resume=True) == {"setup": 1}
    assert run_and_get_reused_stages({"day": "2"}, resume=True) == {}
    assert run_and_get_reused_stages({"day": "2"}, resume=False) == {}


def test_concurrent_run_is_rejected_without_takeover(warehouse, clean_source):
    with Run.start(warehouse.folder, {}, resume=False, take_over=False) as first_run:
        with pytest.raises(OutputInUseError):
            BatchJob(warehouse, clean_source).run()
        with Run.start(
            warehouse.folder, {}, resume=False, take_over=True
        ) as second_run:
            second_run.check_not_taken_over()
        with pytest.raises(OutputInUseError):
            first_run.check_not_taken_over()


def test_strict_load_publishes_only_when_all_rows_are_valid(
    spark, warehouse, output, clean_source
):
    assert constraint_gate(spark, clean_source, output).filter("blocks_load").isEmpty()
    assert [df.count() for df in silver.stored(warehouse)] == [1, 1, 1]

    append_to_extract(clean_source, "customers_raw", [customer(2)])
    append_to_extract(clean_source, "transactions_raw", [transaction(101, 10, "0.00")])
    with pytest.raises(LoadBlockedError, match="transactions.chk_transactions_amount"):
        BatchJob(warehouse, clean_source, strict=True).run()
    assert [df.count() for df in silver.stored(warehouse)] == [1, 1, 1]
    assert not warehouse.exists(gold.CUSTOMER_360)


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        (["* EXCEPT (status)"], "status should be string but is missing"),
        (["* EXCEPT (status)", "1 AS status"], "status should be string but is int"),
    ],
)
def test_ingest_writes_nothing_on_extract_schema_mismatch(
    spark, warehouse, output, clean_source, tmp_path, columns, complaint
):
    for table in bronze.TABLES:
        df = read_extract(spark, clean_source, table.name)
        df = df.selectExpr(*columns) if table == bronze.ACCOUNTS else df
        df.write.parquet(f"{tmp_path}/broken/{table.name}.parquet")

    with pytest.raises(SchemaMismatchError, match=complaint):
        bronze_ingest(spark, f"{tmp_path}/broken", output)
    assert not any(map(warehouse.exists, bronze.TABLES))


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        (["* EXCEPT (country)"], "country should be string but is missing"),
        (["* EXCEPT (amount)"], "amount should be decimal.15,2. but is missing"),
        (
            ["* EXCEPT (txn_timestamp)"],
            "txn_timestamp should be timestamp but is missing",
        ),
        (["* EXCEPT (country)", "1 AS country"], "different types"),
    ],
)
def test_ingest_writes_nothing_on_schema_mismatch_in_one_part_file(
    spark, warehouse, output, clean_source, columns, complaint
):
    invalid_df = read_extract(spark, clean_source, "transactions_raw").selectExpr(
        *columns
    )
    invalid_df.write.mode("append").parquet(f"{clean_source}/transactions_raw.parquet")
    with pytest.raises(SchemaMismatchError, match=complaint):
        bronze_ingest(spark, clean_source, output)
    assert not any(map(warehouse.exists, bronze.TABLES))


def test_quality_checks_fail_on_invalid_rows_that_bypass_silver_validation(spark):
    customers = literal_table(
        spark, [(1, None), (1, "a")], "customer_id bigint, email string"
    )
    accounts = literal_table(spark, [], "account_id bigint, customer_id bigint")
    transactions = literal_table(
        spark,
        [(7, 0, None), (7, -1, False), (8, 5000, True)],
        "account_id bigint, amount int, is_flagged boolean",
    )
    results = collect_tuples(run_checks(customers, accounts, transactions, RUN_TIME))
    assert {name: (str(value), status) for name, value, status, _ in results} == {
        "customers_row_count": ("2.00", "PASS"),
        "customers_duplicate_ids": ("1.00", "FAIL"),
        "null_email_customers": ("1.00", "FAIL"),
        "accounts_row_count": ("0.00", "FAIL"),
        "orphan_accounts_missing_customer": ("0.00", "PASS"),
        "transactions_row_count": ("3.00", "PASS"),
        "orphan_transactions_missing_account": ("3.00", "FAIL"),
        "non_positive_amount_transactions": ("2.00", "FAIL"),
        "flagged_transaction_pct": ("33.33", "INFO"),
    }
