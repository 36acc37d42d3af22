"""A scorecard model that predicts fraud probability, trained on investigators' labels.

Feature values are encoded by weight of evidence (WoE), and a logistic regression fits a
coefficient per feature. The result is a points table that investigators can interpret and that
is joined to transactions to score them.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    isnotnull,
    lit,
    log,
    try_divide,
    when,
)

from vaultmere.plans.models import features
from vaultmere.plans.models.features import bucketize, categorical_feature
from vaultmere.sources.literals import literal_map, literal_table
from vaultmere.sources.scratch import materialize
from vaultmere.sources.warehouse import Table, Warehouse

SCORECARD = Table(
    "models", "fraud_scorecard", "The points of the latest fraud model, in log-odds."
)
METRICS = Table(
    "models",
    "fraud_score_metrics",
    "How the latest model and the fixed rule do on test verdicts.",
)

_SCORECARD_COLUMNS = "trait string, value string, points double"
_BASE = "base"
_PRIOR_LABELS = 10


def with_fraud_score(examples: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Add `fraud_score` to rows from `build_examples`.

    The stored scorecard holds the `points` for each `trait` and `value`, plus an intercept that
    applies to every row. Their sum is the log-odds of fraud.
    """
    feature_cols = _feature_columns() | {_BASE: lit("")}
    probability = features.round_score(
        1 / (1 + exp(-features.total_points(feature_cols)))
    )
    points_df = features.with_points(examples, feature_cols, scorecard)
    return points_df.select(*examples.columns, probability.alias("fraud_score"))


def _feature_columns() -> dict[str, Column]:
    log_amount = log("amount")
    return {
        "amount": categorical_feature(bucketize(log_amount, 0.5)),
        "hour": categorical_feature(bucketize(col("hour"), 2)),
        "channel_and_origin": categorical_feature("channel", "is_foreign"),
        "channel_and_type": categorical_feature("channel", "txn_type"),
        "channel_and_amount": categorical_feature("channel", bucketize(log_amount, 1)),
        "amount_deviation": categorical_feature(
            bucketize(col("amount_deviation"), 0.5)
        ),
        "origin_habit": categorical_feature(
            "is_foreign", bucketize(col("origin_share"), 0.25)
        ),
        "account_size": categorical_feature(bucketize(log("account_size"), 2)),
    }


def build_examples(
    transactions: DataFrame, labels: DataFrame, test_from: datetime
) -> DataFrame:
    """Return each transaction's features, label (if any) and `data_split`.

    Labels are split by decision time, so the model is evaluated out of time.
    """
    decided_at = col("decided_at")
    split = when(decided_at < test_from, "train").when(decided_at >= test_from, "test")
    joined_df = transactions.join(labels, "transaction_id", "left")
    joined_df = joined_df.withColumn("data_split", split.otherwise("unlabelled"))
    return features.with_account_features(
        features.extract_features(joined_df, "is_flagged", "is_fraud", "data_split")
    )


def train(train_df: DataFrame) -> DataFrame:
    """Fit a scorecard on labelled rows from `build_examples`, covering all their feature values."""
    feature_cols = _feature_columns()
    woe_df = materialize(_weights_of_evidence(train_df, feature_cols))
    encoded_df = features.with_points(train_df, feature_cols, woe_df)
    # Add an all-zero example per class so the fit is defined even if a class has no real examples.
    neutral_rows = [(label, [0.0] * len(feature_cols)) for label in (0.0, 1.0)]
    input_df = literal_table(
        train_df.sparkSession, neutral_rows, "label double, inputs array<double>"
    )
    input_df = materialize(
        input_df.union(encoded_df.select(col("is_fraud").cast("double"), "points"))
    )

    regression = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4)
    model = regression.fit(
        input_df.withColumn("features", array_to_vector(col("inputs")))
    )
    coefficients = literal_map(
        dict(zip(feature_cols, model.coefficients.toArray().tolist())), "double"
    )
    weighted_df = woe_df.withColumn(
        "points", col("points") * coefficients[col("trait")]
    )
    intercept_df = literal_table(
        train_df.sparkSession, [(_BASE, "", model.intercept)], _SCORECARD_COLUMNS
    )
    return intercept_df.union(weighted_df).withColumn("points", F.round("points", 4))


def _weights_of_evidence(
    train_df: DataFrame, feature_cols: Mapping[str, Column]
) -> DataFrame:
    """Compute each feature value's shift in fraud log-odds, smoothed for values with few labels."""

    def log_odds(probability: Column) -> Column:
        return log(probability / (1 - probability))

    (base_rate,) = train_df.agg((count_if("is_fraud") + 1) / (count("*") + 2)).first()
    counts_df = features.value_counts(
        train_df, feature_cols, count_if("is_fraud").alias("frauds")
    )
    fraud_rate = (col("frauds") + base_rate * _PRIOR_LABELS) / (
        col("count") + _PRIOR_LABELS
    )
    woe = log_odds(fraud_rate) - log_odds(lit(base_rate))
    return counts_df.select("trait", "value", woe.alias("points"))


def compare_with_rule(scorecard: DataFrame, test_df: DataFrame) -> DataFrame:
    """Compute precision, recall and ROC AUC for the scorecard and the fixed rule.

    Labels are aggregated per score, and scores have six decimals, which bounds the window size.
    """
    scores = with_fraud_score(test_df, scorecard).select(
        "is_fraud",
        col("fraud_score").alias("model"),
        col("is_flagged").eqNullSafe(True).cast("double").alias("fixed_rule"),
    )
    positives = col("frauds")
    negatives = col("honest")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("scorer").orderBy("score"))
        - negatives / 2
    )

    def count_alerts(label_count: Column) -> Column:
        return F.sum(when(col("score") >= 0.5, label_count).otherwise(0))

    return (
        scores.unpivot("is_fraud", None, "scorer", "score")
        .groupBy("scorer", "score")
        .agg(
            count_if("is_fraud").alias("frauds"),
            count_if(~col("is_fraud")).alias("honest"),
        )
        .withColumn("ranked_right", positives * negatives_below)
        .groupBy("scorer")
        .agg(
            F.sum(positives + negatives).alias("test_count"),
            try_divide(
                count_alerts(positives), count_alerts(positives + negatives)
            ).alias("alert_precision"),
            try_divide(count_alerts(positives), F.sum(positives)).alias("fraud_recall"),
            try_divide(
                try_divide(F.sum("ranked_right"), F.sum(positives)), F.sum(negatives)
            ).alias("area_under_roc"),
        )
    )


def train_and_store(warehouse: Warehouse, examples: DataFrame) -> DataFrame:
    """Train on the `train` split, then write the scorecard and its metrics on the `test` split."""
    labelled_df = materialize(examples.filter(isnotnull("is_fraud")))
    scorecard = warehouse.replace(
        SCORECARD, train(labelled_df.filter("data_split = 'train'"))
    )
    warehouse.replace(
        METRICS, compare_with_rule(scorecard, labelled_df.filter("data_split = 'test'"))
    )
    return scorecard
