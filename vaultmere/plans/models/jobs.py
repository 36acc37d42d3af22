"""Entry points for the model training and scoring jobs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from vaultmere.plans.governance.tags import pii_tables
from vaultmere.plans.medallion import gold, silver
from vaultmere.plans.models import (
    access_anomalies,
    fraud_score,
    segments,
    transaction_anomalies,
)
from vaultmere.settings import RUN_TIME
from vaultmere.sources.extracts import Source, read_extract
from vaultmere.sources.warehouse import Warehouse

TEST_VERDICTS_FROM = datetime(2025, 5, 1, tzinfo=UTC)


def fraud_score_model(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    test_from: datetime = TEST_VERDICTS_FROM,
) -> DataFrame:
    """Train a fraud model on labels decided before `test_from`, and score all transactions.

    Saves the model, along with metrics comparing it with the fixed rule on the later labels.
    """
    labels = read_extract(spark, source, "fraud_labels")
    examples = fraud_score.build_examples(
        silver.read_deduplicated_transactions(spark, source), labels, test_from
    )
    scorecard = fraud_score.train_and_store(Warehouse(spark, output_dir), examples)
    return fraud_score.with_fraud_score(examples, scorecard).select(
        "transaction_id", "data_split", "fraud_score"
    )


def transaction_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute an unsupervised anomaly score per transaction and flag the top one percent."""
    return transaction_anomalies.score_anomalies(
        silver.read_deduplicated_transactions(spark, source)
    )


def customer_segments(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    seed: int = 0,
) -> DataFrame:
    """Cluster customers into five segments by activity, and write the segment centroids."""
    customers = gold.customer_360(*silver.read_all(spark, source, run_time))
    assignments = segments.assign_segments(
        segments.standardize_features(customers), seed=seed
    )
    centroids = Warehouse(spark, output_dir).replace(
        segments.CENTROIDS, segments.compute_centroids(assignments)
    )
    return segments.compute_centroid_distances(assignments, centroids)


def access_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Rank user-days by deviation from baseline access patterns to detect insider risk."""
    signals = access_anomalies.compute_daily_signals(
        read_extract(spark, source, "audit_log"),
        read_extract(spark, source, "group_members"),
        pii_tables(read_extract(spark, source, "catalog_tags")),
    )
    return access_anomalies.rank_days(signals)
