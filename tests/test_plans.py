"""Tests for the physical plan properties that job performance depends on."""

import re

import pytest

from tests.helpers import get_final_plan
from vaultmere.plans.governance.policies import CUSTOMER_POLICY
from vaultmere.plans.medallion import gold, silver
from vaultmere.plans.quality.checks import run_checks
from vaultmere.registry import JOBS
from vaultmere.settings import RUN_TIME

pytestmark = pytest.mark.usefixtures("as_if_large", "full_plan_text")


@pytest.fixture
def full_plan_text(set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.fixture
def tables(spark, small_source):
    return silver.read_all(spark, small_source)


def find_file_scans(plan, extract_name):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and extract_name in line
    ]


def get_scanned_columns(scan):
    return re.findall(r"(\w+):", scan.partition("ReadSchema:")[2])


def test_customer_360_partially_aggregates_transactions_before_shuffle(tables):
    plan = get_final_plan(gold.customer_360(*tables))
    (scan,) = find_file_scans(plan, "transactions_raw")
    assert "partial_sum(amount" in plan.partition(scan)[0].rpartition("Exchange")[2]
    assert "merchant" not in get_scanned_columns(scan)
    assert "Expand" not in plan


def test_silver_filters_are_pushed_down_to_parquet_scan(tables):
    (scan,) = find_file_scans(
        get_final_plan(tables[2].filter("is_flagged")), "transactions_raw"
    )
    pushed_filters = scan.partition("PushedFilters:")[2]
    assert (
        "IsNotNull(account_id)" in pushed_filters
        and "GreaterThan(amount,3000.00)" in pushed_filters
    )


def test_quality_checks_scan_transactions_once(tables):
    assert (
        len(
            find_file_scans(
                get_final_plan(run_checks(*tables, RUN_TIME)), "transactions_raw"
            )
        )
        == 1
    )


def test_deduplication_partially_aggregates_before_shuffle(tables):
    plan = get_final_plan(silver.deduplicate_transactions(tables[2]))
    assert "partial_max" in plan.partition("Exchange")[2]


def test_privileged_read_plan_omits_column_masks(tables):
    customers_df = gold.customer_360(*tables)
    assert "XXX-XX-" not in get_final_plan(
        CUSTOMER_POLICY.as_seen_by(customers_df, ["admins"])
    )
    assert "XXX-XX-" in get_final_plan(
        CUSTOMER_POLICY.as_seen_by(customers_df, ["analysts"])
    )


@pytest.mark.parametrize("job", ["audit_recent", "lineage_recent"])
def test_recent_row_queries_avoid_global_sort_and_shuffle(spark, small_source, job):
    plan = get_final_plan(JOBS[job](spark, small_source))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "job", ["transaction_velocity", "country_hops", "duplicate_charges"]
)
def test_account_windows_are_partitioned_by_time_slice(spark, small_source, job):
    windows = re.findall(
        r"windowspecdefinition\(.*", get_final_plan(JOBS[job](spark, small_source))
    )
    assert windows and all("_slice" in window for window in windows)


def test_merchant_ranking_uses_partial_window_group_limit(spark, small_source):
    plan = get_final_plan(JOBS["merchant_risk_ranking"](spark, small_source))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
