"""Unsupervised anomaly detection for transactions.

The score is a negative log-likelihood that assumes independent features, as in the
histogram-based outlier score of Goldstein and Dengel (2012).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log, log1p

from vaultmere.operators.ranking import in_top_fraction
from vaultmere.plans.models import features
from vaultmere.plans.models.features import bucketize, categorical_feature
from vaultmere.sources.scratch import materialize


def score_anomalies(transactions: DataFrame, one_in_n: int = 100) -> DataFrame:
    """Compute each transaction's `anomaly_score` and flag the top 1/`one_in_n` as `is_anomaly`."""
    features_df = features.extract_features(transactions)
    account_deviation = log1p(col("amount_deviation") ** 2) - log("origin_share") / 2
    feature_cols = {
        name: categorical_feature(name)
        for name in ("hour", "channel", "txn_type", "country")
    }
    feature_cols["amount"] = categorical_feature(bucketize(log("amount"), 0.25))
    neg_log_prob = log(features_df.count() / col("count"))
    lookup_df = materialize(
        features.value_counts(features_df, feature_cols).withColumn(
            "points", neg_log_prob
        )
    )
    points_df = features.with_points(
        features.with_account_features(features_df), feature_cols, lookup_df
    )
    score = features.round_score(
        features.total_points(feature_cols) + account_deviation
    )
    scores = materialize(
        points_df.select("transaction_id", score.alias("anomaly_score"))
    )
    is_anomaly = in_top_fraction(scores, "anomaly_score", "transaction_id", one_in_n)
    return scores.withColumn("is_anomaly", is_anomaly)
