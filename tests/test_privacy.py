"""Exports expose only permitted data, and erasure is complete. All secrets are dummy values."""

import hmac
import json
from collections import Counter
from datetime import date

import duckdb
import pytest

from tests.helpers import (
    account,
    collect_multiset,
    customer,
    append_to_extract,
    failing_writes_to,
    collect_dicts,
    get_expected_rows,
    transaction,
    collect_tuples,
    parse_utc,
    write_extracts,
)
from vaultmere.plans.incremental.jobs import medallion_incremental_run
from vaultmere.plans.medallion import gold, silver
from vaultmere.plans.medallion.jobs import medallion_full_run
from vaultmere.plans.privacy import jobs, retention
from vaultmere.settings import RUN_TIME
from vaultmere.sources.extracts import LoadedSource


def index_by(key, rows):
    return {row[key]: row for row in rows}


@pytest.mark.usefixtures("as_if_large")
def test_pseudonymized_export_matches_expected_rows(spark, awkward_source):
    def make_token(entity_type, entity_id):
        return hmac.digest(b"made-up", f"{entity_type}:{entity_id}".encode(), "sha256")[
            :16
        ].hex()

    customers_by_id = index_by(
        "customer_id", get_expected_rows(awkward_source, "silver_customers")
    )
    owners_by_account = {
        row["account_id"]: customers_by_id.get(row["customer_id"])
        for row in get_expected_rows(awkward_source, "silver_accounts")
    }
    expected = [
        {
            "transaction_id": row["transaction_id"],
            "customer_token": make_token("customer", owner["customer_id"]),
            "account_token": make_token("account", row["account_id"]),
            "birth_year": owner["dob"].year,
            "state": owner["state"],
            "risk_segment": owner["risk_segment"],
            "txn_date": row["txn_timestamp"].date(),
            **{name: row[name] for name in ("amount", "channel", "is_flagged")},
        }
        for row in get_expected_rows(awkward_source, "transactions_deduplicated")
        if (owner := owners_by_account.get(row["account_id"]))
    ]

    exported = collect_dicts(
        jobs.pseudonymized_export(spark, awkward_source, secret="made-up")
    )
    assert expected and len(exported) == len(expected)
    assert index_by("transaction_id", exported) == index_by("transaction_id", expected)


def test_pseudonymized_export_requires_secret(
    spark, awkward_source, output, monkeypatch
):
    monkeypatch.delenv(jobs.SECRET_VARIABLE, raising=False)
    with pytest.raises(ValueError, match=jobs.SECRET_VARIABLE):
        jobs.pseudonymized_export(spark, awkward_source, output)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.accounts_test_copy, "silver_accounts"),
        (jobs.transactions_test_copy, "silver_transactions"),
    ],
)
def test_synthetic_copy_preserves_keys_and_derives_attributes_from_id(
    spark, awkward_source, job, statement
):
    synthetic_rows = collect_tuples(job(spark, awkward_source))
    source_keys = (
        tuple(row.values())[:2] for row in get_expected_rows(awkward_source, statement)
    )
    assert Counter(row[:2] for row in synthetic_rows) == Counter(source_keys)
    assert len({(row[0], *row[2:]) for row in synthetic_rows}) == len(
        {row[0] for row in synthetic_rows}
    )


def test_synthetic_account_codes_are_assigned_round_robin(spark, tmp_path):
    source = write_extracts(
        tmp_path, accounts_raw=[account(account_id, 7) for account_id in (-1, 3, 10)]
    )
    synthetic_df = jobs.accounts_test_copy(spark, source)
    assert sorted(
        collect_tuples(synthetic_df.select("account_id", "account_type", "status"))
    ) == [
        (-1, "LOAN", "CLOSED"),
        (3, "LOAN", "DORMANT"),
        (10, "CREDIT_CARD", "ACTIVE"),
    ]
    assert all(
        date(2005, 1, 1) < row["open_date"] <= date(2025, 1, 2)
        for row in collect_dicts(synthetic_df)
    )


def test_synthetic_transactions_cover_every_rule(spark, sample_source):
    synthetic_rows = collect_dicts(jobs.transactions_test_copy(spark, sample_source))
    assert len({(row["txn_type"], row["channel"]) for row in synthetic_rows}) == 25
    assert all(
        parse_utc("2025-01-02") <= row["txn_timestamp"] < RUN_TIME
        for row in synthetic_rows
    )
    boundary_ranges = [(900, 1000), (1000, 1100), (2400, 3000), (3000, 3600)]
    for low, high in [(1, 10), *boundary_ranges, (5000, 20_000)]:
        domestic_flags = {
            row["country"] == "USA"
            for row in synthetic_rows
            if low < row["amount"] <= high
        }
        assert domestic_flags == {True, False}


def test_dossiers_are_written_as_json_lines(spark, tmp_path, output):
    source = write_extracts(
        tmp_path / "source",
        customers_raw=[customer(1, last_name='Two\nLines "É"'), customer(2)],
        accounts_raw=[account(11, 1), account(10, 1)],
        transactions_raw=[transaction(1, 11), transaction(2, 11, "0.50")],
    )
    jobs.customer_dossier_export(spark, source, output)

    files = tmp_path.glob("warehouse/exports/**/*.json")
    dossiers = index_by(
        "customer_id",
        (json.loads(line) for f in files for line in f.read_bytes().splitlines()),
    )
    assert dossiers[1]["last_name"] == 'Two\nLines "É"'
    assert [
        (acct["account_id"], acct["months"]) for acct in dossiers[1]["accounts"]
    ] == [
        (10, []),
        (11, [{"txn_month": "2025-06", "txn_count": 2, "total_amount": 10.5}]),
    ]
    assert dossiers[2]["accounts"] == []


@pytest.fixture
def former_customers(spark, tmp_path):
    """Write extracts in which only customer 1 is eligible for erasure.

    Customer 2 was active at the cutoff, 3 has an open account, and 4 has no accounts.
    """
    closed_status = {"status": "CLOSED"}
    return write_extracts(
        tmp_path / "source",
        customers_raw=[customer(customer_id) for customer_id in (1, 2, 3, 4)],
        accounts_raw=[
            *(
                account(10 * owner_id, owner_id, **closed_status)
                for owner_id in (1, 2, 3, 404)
            ),
            account(31, 3, status="DORMANT"),
        ],
        transactions_raw=[
            transaction(1, 10, "5000.00", at="2025-04-01T23:59:59"),
            transaction(2, 20, "5000.00", at="2025-04-02T00:00:00"),
            transaction(3, 999, at="2025-01-01"),
        ],
    )


def read_stored_ids(warehouse_dir, column, layers=("silver", "gold")):
    files = [
        str(f) for layer in layers for f in warehouse_dir.glob(f"{layer}/**/*.parquet")
    ]
    scan = f"read_parquet({files}, union_by_name = true, hive_partitioning = false)"
    return {
        value for (value,) in duckdb.sql(f"SELECT {column} FROM {scan}").fetchall()
    } - {None}


def test_purge_removes_rows_from_all_silver_and_gold_files(
    spark, former_customers, warehouse, output, tmp_path
):
    erasure_log_df = jobs.retention_purge(spark, former_customers, output)
    assert collect_tuples(erasure_log_df) == [
        (1, 1, 1, parse_utc("2025-04-01T23:59:59"))
    ]
    assert read_stored_ids(tmp_path / "warehouse", "customer_id") == {2, 3, 4, 404}
    assert read_stored_ids(tmp_path / "warehouse", "account_id") == {
        20,
        30,
        31,
        4040,
        999,
    }

    silver_before = [collect_multiset(df) for df in silver.stored(warehouse)]
    jobs.retention_purge(spark, former_customers, output)
    assert [collect_multiset(df) for df in silver.stored(warehouse)] == silver_before
    assert warehouse.read(retention.ERASURE_LOG).count() == 1

    export_df = jobs.customer_dossier_export(
        spark, LoadedSource(former_customers, output)
    )
    assert index_by("customer_id", collect_dicts(export_df)).keys() == {2, 3, 4}


def test_rerun_completes_interrupted_purge(spark, former_customers, warehouse, output):
    alerts_df = gold.fraud_alerts(*silver.read_all(spark, former_customers))
    warehouse.replace(gold.FRAUD_ALERTS, alerts_df)
    with failing_writes_to(gold.FRAUD_ALERTS):
        jobs.retention_purge(spark, former_customers, output)

    erasure_log_df = jobs.retention_purge(spark, former_customers, output)
    assert collect_tuples(
        erasure_log_df.select("customer_id", "transactions_removed")
    ) == [(1, 1)]
    assert collect_tuples(warehouse.read(gold.FRAUD_ALERTS).select("customer_id")) == [
        (2,)
    ]
    assert warehouse.read(silver.ACCOUNTS.table).filter("customer_id = 1").isEmpty()


def test_merges_after_full_run_and_purge_do_not_restore_erased_records(
    spark, former_customers, warehouse, output, tmp_path
):
    medallion_full_run(spark, former_customers, output)
    jobs.retention_purge(spark, former_customers, output)
    cdc_metadata = {"op": "I", "changed_at": RUN_TIME}
    reopened_accounts = [
        account(n, owner_id, change_id=n) for n, owner_id in [(11, 1), (10, 2), (21, 2)]
    ]
    append_to_extract(
        former_customers,
        "account_changes",
        [cdc_metadata | row for row in reopened_accounts],
    )
    # The second line is intentionally malformed.
    lines = ["D|4|10|2025-06-01 00:00:00|4000.00|USD||||USA", "D|5|10|yesterday"]
    file_metadata = {"file_name": "f", "received_at": RUN_TIME}
    feed = [
        file_metadata | {"line_id": line_id, "raw_line": line}
        for line_id, line in enumerate(lines)
    ]
    append_to_extract(former_customers, "transaction_feed", feed)
    medallion_incremental_run(spark, former_customers, output)

    assert read_stored_ids(tmp_path / "warehouse", "customer_id") == {2, 3, 4, 404}
    assert read_stored_ids(tmp_path / "warehouse", "account_id") == {
        20,
        21,
        30,
        31,
        4040,
        999,
    }
    rollups_df = spark.table(warehouse.sql_name(gold.CUSTOMER_360))
    assert dict(collect_tuples(rollups_df.select("customer_id", "account_count"))) == {
        2: 2,
        3: 2,
        4: 0,
    }


def test_verification_finds_subject_rows_before_erasure_and_none_after(
    spark, former_customers, output, tmp_path
):
    append_to_extract(former_customers, "customers_raw", [customer(1, created_at=None)])
    append_to_extract(former_customers, "accounts_raw", [account(None, 1)])
    invalid_transactions = [transaction(4, 10, "0.00"), transaction(5, None)]
    append_to_extract(former_customers, "transactions_raw", invalid_transactions)
    report_df = jobs.erasure_verification(
        spark, former_customers, output, secret="made-up"
    )
    assert {row[:2]: row[2:] for row in collect_tuples(report_df)} == {
        ("bronze", "customers_raw"): (5, 2, 3, 0),
        ("bronze", "accounts_raw"): (6, 2, 4, 0),
        ("bronze", "transactions_raw"): (5, 2, 3, 0),
        ("silver", "customers"): (4, 1, 3, 0),
        ("silver", "accounts"): (5, 1, 4, 0),
        ("silver", "transactions"): (3, 1, 2, 0),
        ("gold", "customer_360"): (4, 1, 3, 0),
        ("gold", "monthly_transaction_summary"): (2, 1, 1, 0),
        ("gold", "fraud_alerts"): (2, 1, 1, 0),
        ("quarantine", "customers"): (0, 0, 0, 0),
        ("quarantine", "accounts"): (1, 1, 0, 0),
        ("quarantine", "transactions"): (2, 1, 1, 0),
        ("stream", "stream_silver_transactions"): (3, 1, 2, 0),
        ("stream", "stream_fraud_alerts"): (2, 1, 1, 0),
        ("export", "customer_dossier_export"): (4, 1, 3, 0),
        ("export", "pseudonymized_export"): (2, 1, 1, 0),
    }
    layers = ("bronze", "silver", "gold", "streams")
    assert 10 not in read_stored_ids(tmp_path / "warehouse", "account_id", layers)
