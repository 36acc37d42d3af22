"""Tests that approximate aggregates and samples stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.awkward_data import generate_edge_case_extracts
from tests.helpers import (
    collect_multiset,
    collect_dicts,
    get_expected_rows,
    collect_tuples,
    write_extracts,
)
from vaultmere.plans.analytics import jobs


@pytest.fixture(params=["sample_source", "awkward_source", "empty_source"])
def source(request):
    return request.getfixturevalue(request.param)


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def test_active_accounts(spark, source):
    rows = get_expected_rows(source, "silver_transactions")
    first_day = min((row["txn_timestamp"].date() for row in rows), default=None)
    accounts_by_period = defaultdict(list)
    for row in rows:
        day = row["txn_timestamp"].date()
        for period in (("day", day), ("month", day.replace(day=1)), ("all", first_day)):
            accounts_by_period[period].append(row["account_id"])

    estimates = collect_tuples(jobs.approx_active_accounts(spark, source))
    assert sorted(row[:2] for row in estimates) == sorted(accounts_by_period)
    for grain, start, txn_count, active_accounts in estimates:
        account_ids = accounts_by_period[grain, start]
        assert txn_count == len(account_ids)
        assert active_accounts == pytest.approx(len(set(account_ids)), rel=0.05, abs=2)


def test_amount_quantiles(spark, source):
    origins = {False: "home", True: "foreign", None: "unknown"}
    rows = get_expected_rows(source, "silver_transactions")
    groups = group_rows(rows, lambda row: (row["txn_type"], origins[row["is_foreign"]]))

    estimates = collect_tuples(jobs.approx_amount_quantiles(spark, source))
    expected_keys = [
        (*group, per_mille) for group in groups for per_mille in (500, 900, 990, 999)
    ]
    assert Counter(row[:3] for row in estimates) == Counter(expected_keys)
    for txn_type, origin, per_mille, txn_count, amount in estimates:
        amounts = sorted(row["amount"] for row in groups[txn_type, origin])
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        tolerance = len(amounts) / 2000 + 1
        assert txn_count == len(amounts) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= math.ceil(txn_count * per_mille / 1000)
            <= max_rank + tolerance
        )


def test_frequent_merchants(spark, source):
    rows = get_expected_rows(source, "silver_transactions")
    merchant_rows = [row for row in rows if row["merchant"] is not None]
    pair_counts = Counter((row["channel"], row["merchant"]) for row in merchant_rows)
    channel_counts = Counter(channel for channel, _ in pair_counts.elements())

    estimates = collect_tuples(jobs.approx_frequent_merchants(spark, source))
    actual_pairs = {row[:2] for row in estimates}
    assert len(actual_pairs) == len(estimates)
    assert actual_pairs >= {
        pair
        for pair, count in pair_counts.items()
        if count >= channel_counts[pair[0]] / 100
    }
    for channel, merchant, txn_count, channel_txn_count in estimates:
        assert (
            channel_txn_count
            == channel_counts[channel]
            <= pair_counts[channel, merchant] * 200
        )
        assert (
            abs(txn_count - pair_counts[channel, merchant]) <= channel_txn_count / 400
        )


def test_compliance_sample_draws_quota_uniformly_from_each_stratum(spark, source):
    rows = get_expected_rows(source, "transactions_deduplicated")
    strata = group_rows(
        rows, lambda row: (f"{row['txn_timestamp']:%Y-%m}", bool(row["is_flagged"]))
    )
    sample = collect_dicts(jobs.compliance_sample(spark, source))
    sample_by_stratum = group_rows(
        sample, lambda row: (f"{row['txn_month']:%Y-%m}", row["flagged"])
    )
    assert sample_by_stratum.keys() == strata.keys()

    lower_half_counts = Counter()
    for (month, flagged), stratum_rows in strata.items():
        quota = math.ceil(len(stratum_rows) / (10 if flagged else 100))
        sizes = [
            (row["stratum_size"], row["sample_size"])
            for row in sample_by_stratum[month, flagged]
        ]
        assert sizes == [(len(stratum_rows), quota)] * quota
        sampled_ids = {
            row["transaction_id"] for row in sample_by_stratum[month, flagged]
        }
        assert (
            len(sampled_ids & {row["transaction_id"] for row in stratum_rows}) == quota
        )
        for column in ("transaction_id", "amount"):
            lower_half = sorted(stratum_rows, key=lambda row: row[column])[
                : len(stratum_rows) // 2
            ]
            lower_half_counts[column] += len(
                sampled_ids & {row["transaction_id"] for row in lower_half}
            )
    if len(sample) >= 400:
        assert all(
            0.4 <= count / len(sample) <= 0.6 for count in lower_half_counts.values()
        )


def test_compliance_sample_depends_on_seed_but_not_row_order(
    spark, awkward_source, tmp_path
):
    reversed_rows = generate_edge_case_extracts(seed=1)["transactions_raw"][::-1]
    reversed_source = write_extracts(tmp_path, transactions_raw=reversed_rows)
    sample = collect_multiset(jobs.compliance_sample(spark, awkward_source, seed=7))
    assert (
        collect_multiset(jobs.compliance_sample(spark, reversed_source, seed=7))
        == sample
    )
    assert (
        collect_multiset(jobs.compliance_sample(spark, reversed_source, seed=8))
        != sample
    )
