"""Tests for the number of table scans performed by merges and their underlying joins."""

import pytest

from tests.helpers import (
    account,
    assert_matches_sql,
    collect_multiset,
    customer,
    get_final_plan,
    transaction,
    write_extracts,
)
from vaultmere.operators import joins
from vaultmere.plans.incremental import jobs
from vaultmere.plans.medallion import gold, silver
from vaultmere.settings import RUN_TIME

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def stored(spark, tmp_path):
    """Return Parquet-backed rows with null keys and exact duplicates; a third have key 1."""
    path = str(tmp_path / "stored_rows")
    key_expr = "if(id % 3 = 0, 1, nullif(id % 400, 7)) AS key"
    spark.range(9_000).selectExpr(key_expr, "id % 2 AS version").write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize(
    ("join", "scans"), [(joins.matching_few, 0), (joins.without_few, 1)]
)
def test_candidate_rows_are_materialized_once(
    spark, stored, set_conf, monkeypatch, join, scans
):
    set_conf({"spark.sql.maxMetadataStringLength": "2000"})
    scanned_files = set()
    original_find_hot_keys = joins.find_hot_keys

    def find_hot_keys_spy(df, on):
        scanned_files.update(df.inputFiles())
        return original_find_hot_keys(df, on)

    monkeypatch.setattr(joins, "find_hot_keys", find_hot_keys_spy)
    plan = get_final_plan(join(stored, spark.range(9).toDF("key"), "key"))
    assert scanned_files and scanned_files.isdisjoint(stored.inputFiles())
    assert plan.count("/stored_rows") == scans


@pytest.mark.parametrize(
    ("join", "how"),
    [(joins.matching_few, "left_semi"), (joins.without_few, "left_anti")],
)
@pytest.mark.parametrize("key_count", [0, 60])
def test_matches_plain_join_with_hot_null_duplicate_or_no_keys(
    spark, stored, join, how, key_count
):
    keys_df = spark.range(key_count).selectExpr("nullif(id % 50, 7) AS key")
    assert collect_multiset(join(stored, keys_df, "key")) == collect_multiset(
        stored.join(keys_df, "key", how)
    )
    assert join(stored.limit(0), keys_df, "key").isEmpty()


@pytest.fixture
def source(spark, tmp_path):
    """Write synthetic data: ID 1 is duplicated, updating ID 2 empties April, January is unchanged."""
    lines = [
        "D|2|10|2025-07-01 00:00:00|5000.00|USD||||USA",
        "D||10|damaged on purpose",
    ]
    file_metadata = {"file_name": "f", "received_at": RUN_TIME}
    return write_extracts(
        tmp_path / "source",
        customers_raw=[customer(1)],
        accounts_raw=[account(10, 1)],
        transactions_raw=[
            transaction(1, 10, at="2025-05-01"),
            transaction(1, 10, "4000.00"),
            transaction(2, 10, at="2025-04-01"),
            transaction(3, 10, "3500.00", at="2025-01-05"),
            transaction(4, 10, country=None),
            transaction(5, None),
            transaction(None, 10),
        ],
        transaction_feed=[
            file_metadata | {"line_id": n, "raw_line": line}
            for n, line in enumerate(lines)
        ],
    )


def test_retained_rows_are_computed_once_for_gold_and_silver(
    spark, source, monkeypatch
):
    columns_per_call, original_sieve = [], joins.sieve

    def sieve_spy(df, keys):
        columns_per_call.append(df.columns)
        return original_sieve(df, keys)

    monkeypatch.setattr(joins, "sieve", sieve_spy)
    summary_df = jobs.monthly_summary_refresh(spark, source)
    assert_matches_sql(summary_df, source, "monthly_summary_refresh")
    assert sum("amount" in columns for columns in columns_per_call) == 1


def test_unchanged_partitions_are_preserved_and_included_in_rollups(
    spark, source, warehouse, output
):
    silver.ensure_stored(warehouse, source, RUN_TIME)
    warehouse.replace(gold.CUSTOMER_360, gold.customer_360(*silver.stored(warehouse)))
    january_files = {
        f
        for f in silver.TRANSACTIONS.stored(warehouse).inputFiles()
        if "=2025-01-01" in f
    }

    merged_df = jobs.transactions_upsert(spark, source, output)
    assert_matches_sql(merged_df, source, "transactions_upsert")
    assert january_files and january_files <= set(merged_df.inputFiles())
    rebuilt_df = gold.customer_360(*silver.stored(warehouse))
    assert collect_multiset(warehouse.read(gold.CUSTOMER_360)) == collect_multiset(
        rebuilt_df
    )
