"""Model tests: accuracy on held-out labels and valid output on edge-case input."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from tests.awkward_data import generate_edge_case_extracts
from tests.helpers import (
    collect_multiset,
    customer,
    collect_dicts,
    run_sql,
    get_expected_rows,
    collect_tuples,
    parse_utc,
    write_extracts,
)
from vaultmere.plans.medallion import silver
from vaultmere.plans.models import fraud_score, jobs, segments
from vaultmere.plans.models.transaction_anomalies import score_anomalies
from vaultmere.sources.extracts import read_extract


def load_fraud_labels(source):
    return {
        row["transaction_id"]: row
        for row in run_sql(source, "FROM fraud_labels").to_pylist()
    }


def load_transaction_ids(source):
    return sorted(
        row["transaction_id"]
        for row in get_expected_rows(source, "transactions_deduplicated")
    )


def area_under_roc(scores, labels):
    """Compute ROC AUC as the fraction of fraudulent/legitimate pairs ranked correctly."""
    fraud_scores, legitimate_scores = (
        np.array(
            [
                score
                for txn_id, score in scores.items()
                if labels[txn_id]["is_fraud"] == is_fraud
            ]
        )
        for is_fraud in (True, False)
    )
    return (np.sign(np.subtract.outer(fraud_scores, legitimate_scores)).mean() + 1) / 2


def test_fraud_model_outperforms_fixed_rule_on_test_split(
    spark, sample_source, warehouse, output
):
    labels = load_fraud_labels(sample_source)
    scored_df = jobs.fraud_score_model(spark, sample_source, output)
    scores = {
        txn_id: score
        for txn_id, split, score in collect_tuples(scored_df)
        if split == "test"
    }
    fraud_rate = np.mean([labels[txn_id]["is_fraud"] for txn_id in scores])
    assert area_under_roc(scores, labels) >= 0.85
    assert np.mean([*scores.values()]) == pytest.approx(fraud_rate, abs=0.04)

    auc_by_scorer = dict(
        collect_tuples(
            warehouse.read(fraud_score.METRICS).select("scorer", "area_under_roc")
        )
    )
    assert auc_by_scorer["model"] == pytest.approx(area_under_roc(scores, labels))
    assert auc_by_scorer["model"] > auc_by_scorer["fixed_rule"] > 0.5

    examples_df = fraud_score.build_examples(
        silver.read_deduplicated_transactions(spark, sample_source),
        read_extract(spark, sample_source, "fraud_labels"),
        jobs.TEST_VERDICTS_FROM,
    )
    rescored_df = fraud_score.with_fraud_score(
        examples_df, warehouse.read(fraud_score.SCORECARD)
    )
    assert collect_multiset(rescored_df.select(*scored_df.columns)) == collect_multiset(
        scored_df
    )


def make_rare_channel_transactions(spark):
    """Build 100,000 uniform transactions: one with channel ONCE, 50 with RARE, the rest POS."""
    return spark.range(100_000).selectExpr(
        "id AS transaction_id",
        "id % 100 AS account_id",
        "10.00 AS amount",
        "TIMESTAMP '2025-03-01' AS txn_timestamp",
        "CASE WHEN id = 0 THEN 'ONCE' WHEN id <= 50 THEN 'RARE' ELSE 'POS' END AS channel",
        "'PURCHASE' AS txn_type",
        "'USA' AS country",
        "false AS is_foreign",
        "false AS is_flagged",
    )


def test_rarer_values_get_higher_anomaly_scores(spark):
    scores_df = score_anomalies(make_rare_channel_transactions(spark)).filter(
        "transaction_id IN (0, 50, 51)"
    )
    singleton_score, rare_score, common_score = (
        score for _, score, _ in sorted(collect_tuples(scores_df))
    )
    assert (
        singleton_score - rare_score == pytest.approx(math.log(50), abs=1e-5)
        and rare_score > common_score
    )


def test_scorecard_assigns_points_to_rare_fraud_only_value(spark):
    transactions_df = make_rare_channel_transactions(spark)
    is_fraud_expr = "channel = 'RARE' OR transaction_id % 7 = 0 AS is_fraud"
    labels_df = transactions_df.selectExpr(
        "transaction_id", is_fraud_expr, "txn_timestamp AS decided_at"
    )
    scorecard_df = fraud_score.train(
        fraud_score.build_examples(transactions_df, labels_df, jobs.TEST_VERDICTS_FROM)
    )
    assert (
        sum(
            points
            for _, value, points in collect_tuples(scorecard_df)
            if value.startswith("RARE")
        )
        > 2
    )


def test_fraud_model_scores_every_row_without_test_label_leakage(
    spark, awkward_source, tmp_path
):
    scored_rows = collect_tuples(jobs.fraud_score_model(spark, awkward_source))
    assert sorted(txn_id for txn_id, _, _ in scored_rows) == load_transaction_ids(
        awkward_source
    )
    assert all(0 <= score <= 1 for _, _, score in scored_rows)
    splits = {
        txn_id: "train" if label["decided_at"] < jobs.TEST_VERDICTS_FROM else "test"
        for txn_id, label in load_fraud_labels(awkward_source).items()
    }
    assert all(
        split == splits.get(txn_id, "unlabelled") for txn_id, split, _ in scored_rows
    )

    extracts = generate_edge_case_extracts(seed=1)
    for label in extracts["fraud_labels"]:
        label["is_fraud"] ^= splits[label["transaction_id"]] == "test"
    flipped_source = write_extracts(tmp_path, **extracts)
    assert collect_multiset(jobs.fraud_score_model(spark, flipped_source)) == Counter(
        scored_rows
    )


def test_unsupervised_anomaly_scores_detect_fraud(spark, sample_source):
    labels = load_fraud_labels(sample_source)
    rows = collect_tuples(jobs.transaction_anomaly_scores(spark, sample_source))
    assert (
        area_under_roc(
            {txn_id: score for txn_id, score, _ in rows if txn_id in labels}, labels
        )
        >= 0.8
    )


@pytest.mark.usefixtures("as_if_large")
def test_flags_exactly_top_one_percent_as_anomalies(spark, awkward_source):
    rows = collect_tuples(jobs.transaction_anomaly_scores(spark, awkward_source))
    assert sorted(txn_id for txn_id, _, _ in rows) == load_transaction_ids(
        awkward_source
    )
    assert all(math.isfinite(score) for _, score, _ in rows)

    flags = [flag for _, _, flag in sorted(rows, key=lambda row: (-row[1], row[0]))]
    anomaly_count = math.ceil(len(rows) / 100)
    assert flags == [True] * anomaly_count + [False] * (len(rows) - anomaly_count)


@pytest.mark.parametrize("source_name", ["sample_source", "awkward_source"])
def test_segments_are_compact_and_centroids_are_stored(
    spark, request, warehouse, output, source_name
):
    source = request.getfixturevalue(source_name)
    customers = sorted(
        get_expected_rows(source, "customer_360"), key=lambda row: row["customer_id"]
    )
    log_features = np.log1p(
        [
            [float(row[name] or 0) for name in segments.FEATURE_COLUMNS]
            for row in customers
        ]
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    customer_ids, assignments, distances = zip(
        *sorted(collect_tuples(jobs.customer_segments(spark, source, output)))
    )
    assert list(customer_ids) == [row["customer_id"] for row in customers]
    assert set(assignments) == set(range(5))
    centroids = np.array(
        [points[np.equal(assignments, segment)].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[range(len(points)), assignments]
    assert distances == pytest.approx(assigned_sq_distances)
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9) >= 0.95
    assert np.mean(distances) <= 1.2

    stored_centroids = np.array(
        sorted(collect_tuples(warehouse.read(segments.CENTROIDS)))
    )
    assert stored_centroids[:, 1].tolist() == np.bincount(assignments).tolist()
    assert stored_centroids[:, 2:] == pytest.approx(centroids)


def test_identical_customers_form_one_segment(spark, tmp_path):
    source = write_extracts(
        tmp_path, customers_raw=[customer(customer_id) for customer_id in range(9)]
    )
    assert set(
        collect_tuples(jobs.customer_segments(spark, source).drop("customer_id"))
    ) == {(0, 0.0)}


def test_unusual_night_access_outranks_high_volume_service_account(spark, tmp_path):
    # The users and their table reads are synthetic.
    staff = [f"u{i}@staff.example" for i in range(4)]
    start = parse_utc("2025-06-01")
    reads = [
        *(
            (user, 24 * day + 10, table)
            for user in staff
            for day in range(20)
            for table in "ab"
        ),
        *(
            ("service", 24 * day + 2, f"s{table}")
            for day in range(20)
            for table in range(60)
        ),
        *((staff[2], 24 * 12 + 3, f"hr{table}") for table in range(15)),
    ]
    audit_log = [
        {
            "event_id": event_id,
            "event_time": start + timedelta(hours=hour),
            "service_name": "unityCatalog",
            "action_name": "getTable",
            "user_identity": {"email": user},
            "request_params": {"full_name_arg": f"bank.data.{table}"},
        }
        for event_id, (user, hour, table) in enumerate(reads)
    ]
    group_members = [
        {"group_name": "team", "member_name": user, "member_type": "USER"}
        for user in staff
    ]
    source = write_extracts(tmp_path, audit_log=audit_log, group_members=group_members)

    top_row, second_row, *_ = collect_dicts(
        jobs.access_anomaly_scores(spark, source).orderBy("risk_rank")
    )
    assert (top_row["user_email"], top_row["activity_date"].day) == (staff[2], 13)
    assert (top_row["night_event_count"], top_row["unfamiliar_table_count"]) == (15, 15)
    assert top_row["anomaly_score"] > 3 * second_row["anomaly_score"]


def test_every_user_day_is_ranked(spark, awkward_source):
    expected_counts = Counter(
        (event["user_email"], event["event_time"].date())
        for event in get_expected_rows(awkward_source, "audit_events")
        if event["user_email"] is not None
    )
    user_days = collect_dicts(
        jobs.access_anomaly_scores(spark, awkward_source).orderBy("risk_rank")
    )
    actual_counts = {
        (row["user_email"], row["activity_date"]): row["event_count"]
        for row in user_days
    }
    assert actual_counts == expected_counts
    assert [row["risk_rank"] for row in user_days] == list(
        range(1, len(expected_counts) + 1)
    )
    scores = [row["anomaly_score"] for row in user_days]
    assert scores == sorted(scores, reverse=True)


@pytest.mark.parametrize(
    "job",
    [
        jobs.fraud_score_model,
        jobs.transaction_anomaly_scores,
        jobs.customer_segments,
        jobs.access_anomaly_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_source, job):
    assert job(spark, empty_source).isEmpty()
