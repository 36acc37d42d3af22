"""Test that the erased-id search scans each table once and the purge can reuse its results."""

from collections import Counter

import pytest

from tests.helpers import collect_multiset, get_final_plan, collect_tuples, parse_utc
from vaultmere.plans.privacy import exports, retention
from vaultmere.sources.literals import literal_table
from vaultmere.sources.warehouse import ERASED_IDS, Table

# Dummy secret for tests only.
SECRET = "made-up"

OWNERS = Table(
    "exports", "owners", "Has both ids, and a deleted key.", key=("account_id",)
)
PAYMENTS = Table("exports", "payments", "Partitioned by month.", time_column="time")
TOKENS = Table("exports", "tokens", "Has tokens in place of ids.")
EMPTY_TABLE = Table("exports", "nothing", "Has no rows.", time_column="time")
TABLES = {
    (table.layer, table.name): table
    for table in (OWNERS, PAYMENTS, TOKENS, EMPTY_TABLE)
}

ID_SCHEMA = "customer_id bigint, account_id bigint"
JANUARY = parse_utc("2025-01-31T23:59:59")
FEBRUARY = parse_utc("2025-02-01")


@pytest.fixture
def search(spark, warehouse):
    """Return a function that searches tables containing nulls and duplicates for erased ids.

    Customer 1 and accounts 10 and 11 are recorded as erased.
    """
    id_pairs = [
        (1, 10),
        (1, 10),
        (1, None),
        (2, 11),
        (None, 10),
        (2, 20),
        (2, 20),
        (None, None),
    ]
    owner_rows = [*((*pair, False) for pair in id_pairs), (2, 21, True), (1, 12, True)]
    warehouse.replace(
        OWNERS, literal_table(spark, owner_rows, f"{ID_SCHEMA}, _deleted boolean")
    )
    token_columns = (
        token.alias(name) for name, token in exports.id_tokens(SECRET).items()
    )
    warehouse.replace(
        TOKENS, literal_table(spark, id_pairs, ID_SCHEMA).select(*token_columns)
    )
    payment_rows = [
        *[(10, JANUARY)] * 1_000,
        (20, JANUARY),
        (20, FEBRUARY),
        (None, FEBRUARY),
    ]
    payments_df = literal_table(
        spark, payment_rows, "account_id bigint, time timestamp"
    )
    warehouse.replace(PAYMENTS, payments_df)
    warehouse.replace(EMPTY_TABLE, payments_df.limit(0))
    warehouse.replace(ERASED_IDS, literal_table(spark, [(1, 10), (1, 11)], ID_SCHEMA))
    return lambda: retention.search_for_traces(warehouse, TABLES, SECRET, "now")


def collect_trace_counts(search_df):
    rows = collect_tuples(search_df.select("table_name", "rows_now", "traces_now"))
    return {name: (row_count, trace_count) for name, row_count, trace_count in rows}


def test_search_scans_each_table_once(search, set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "2000"})
    scans = [
        line for line in get_final_plan(search()).splitlines() if "FileScan" in line
    ]
    for table in (OWNERS, PAYMENTS, TOKENS):
        assert sum(f"/exports/{table.name}/" in scan for scan in scans) == 1


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_search_counts_duplicates_and_ignores_nulls_and_tombstones(
    warehouse, search, set_conf, broadcast_limit
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    before = {
        "owners": (8, 5),
        "payments": (1_003, 1_000),
        "tokens": (8, 5),
        "nothing": (0, 0),
    }
    assert collect_trace_counts(search()) == before

    retention.purge_erased_records(warehouse, TABLES.values(), SECRET)
    after = {
        name: (row_count - trace_count, 0)
        for name, (row_count, trace_count) in before.items()
    }
    assert collect_trace_counts(search()) == after
    assert collect_multiset(
        warehouse.read(OWNERS, with_deleted=True).filter("_deleted")
    ) == {(2, 21, True): 1}


def test_purge_searches_only_tables_without_prior_results(
    warehouse, search, monkeypatch
):
    prior_results = {
        TABLES[row.layer, row.table_name]: row.census for row in search().collect()
    }
    del prior_results[TOKENS]
    february_files = {
        file for file in warehouse.read(PAYMENTS).inputFiles() if "=2025-02-01" in file
    }
    search_counts = Counter()
    original_census = retention._census

    def spy_census(warehouse, table, secret):
        search_counts[table] += 1
        return original_census(warehouse, table, secret)

    monkeypatch.setattr(retention, "_census", spy_census)
    retention.purge_erased_records(warehouse, TABLES.values(), SECRET, prior_results)
    assert search_counts == {TOKENS: 1}
    assert sorted(collect_trace_counts(search()).values()) == [
        (0, 0),
        (3, 0),
        (3, 0),
        (3, 0),
    ]
    assert february_files and february_files <= set(
        warehouse.read(PAYMENTS).inputFiles()
    )
