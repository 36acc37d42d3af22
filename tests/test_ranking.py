"""Check row numbering, top fractions, medians and deduplication against Python sorting."""

import math
import random
from collections import Counter
from decimal import Decimal
from statistics import median_low

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tests.helpers import collect_multiset, get_final_plan, collect_tuples
from vaultmere.operators.dedupe import latest_per_key
from vaultmere.operators.medians import with_median_and_mad
from vaultmere.operators.ranking import in_top_fraction, with_global_row_number
from vaultmere.sources.literals import literal_table


def test_global_row_numbers_are_consecutive_across_partitions(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(5000).withColumn("score", col("id") % 7)
    sorted_ids = sorted(range(5000), key=lambda row_id: (-(row_id % 7), row_id))

    numbered_df = with_global_row_number(df, "position", desc("score"), "id")
    assert collect_multiset(numbered_df.select("position", "id")) == Counter(
        enumerate(sorted_ids, start=1)
    )


@pytest.mark.parametrize(
    ("count", "different_scores"), [(0, 1), (1, 1), (700, 1), (20_001, 90)]
)
def test_top_fraction_is_exact_with_ties(spark, count, different_scores):
    df = spark.range(count).withColumn(
        "score", (col("id") % different_scores).cast("double")
    )
    sorted_ids = sorted(
        range(count), key=lambda row_id: (-(row_id % different_scores), row_id)
    )

    top_df = df.filter(in_top_fraction(df, "score", "id", one_in=100))
    assert {row_id for row_id, _ in collect_tuples(top_df)} == set(
        sorted_ids[: math.ceil(count / 100)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_medians_are_exact_for_hot_and_regular_keys(spark):
    rng = random.Random(5)
    cents_by_key = {
        0: [rng.randrange(1, 10 ** rng.randint(1, 12)) for _ in range(6000)],
        1: [rng.choice([99_999, 100_000, 100_001]) for _ in range(5001)],
        **{
            key: [rng.randrange(1, 500) for _ in range(key % 9 + 1)]
            for key in range(2, 800)
        },
    }
    rows, expected = [], []
    for key, values in cents_by_key.items():
        amounts = [Decimal(value).scaleb(-2) for value in values]
        median = median_low(amounts)
        mad = median_low(abs(amount - median) for amount in amounts)
        rows += [(key, amount) for amount in amounts]
        expected += [(key, amount, len(amounts), median, mad) for amount in amounts]

    df = literal_table(spark, rows, "key bigint, amount decimal(12,2)")
    stats_df = with_median_and_mad(df, "key", "amount")
    assert "BroadcastHashJoin" in get_final_plan(
        stats_df
    ), "the hot keys should bypass the window"
    assert collect_multiset(stats_df) == Counter(expected)


def test_latest_per_key_breaks_ties_on_remaining_columns_with_nulls_lowest(spark):
    rows = [
        (1, "z", 1),
        (1, None, 2),
        (1, "", 2),
        (2, "a", None),
        (2, "Z", None),
        (2, "a", None),
    ]
    versions_df = literal_table(spark, rows, "key int, text string, version int")
    latest_df = latest_per_key(
        versions_df, ["key"], ["version"], F.count("*").alias("copies")
    )
    assert sorted(collect_tuples(latest_df)) == [(1, "", 2, 3), (2, "a", None, 3)]
