"""Tests that salted joins match plain joins and distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tests.helpers import collect_multiset, get_final_plan, collect_tuples
from vaultmere.operators.joins import (
    find_hot_keys,
    many_to_many_join,
    matching,
    prefiltered,
    skew_join,
    without,
)
from vaultmere.session import is_small
from vaultmere.sources.scratch import materialize

NUM_ROWS = 48_000


@pytest.fixture
def facts(spark):
    """Return skewed fact rows: a third are exact duplicates with key 7, a third have null keys."""
    return spark.range(0, NUM_ROWS, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS payload",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key",
    )


@pytest.fixture
def dimension(spark):
    return spark.range(NUM_ROWS // 2).selectExpr("id AS key", "-id AS detail")


def max_partition_size(df):
    return max(
        count for _, count in collect_tuples(df.groupBy(spark_partition_id()).count())
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(facts, dimension, how):
    joined_df = skew_join(facts, dimension, "key", how)
    assert joined_df.columns[:2] == facts.columns
    assert collect_multiset(joined_df) == collect_multiset(
        facts.join(dimension, "key", how).select(joined_df.columns)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "listed", ["key % 2 = 0", "key % 2 = 1"], ids=["cold only", "hot too"]
)
def test_semi_and_anti_joins_return_complementary_rows(facts, dimension, listed):
    keys_df = dimension.union(dimension).filter(listed)
    has_match = expr(f"({listed} AND key < {NUM_ROWS // 2}) IS TRUE")
    assert collect_multiset(matching(facts, keys_df, "key")) == collect_multiset(
        facts.filter(has_match)
    )
    assert collect_multiset(without(facts, keys_df, "key")) == collect_multiset(
        facts.filter(~has_match)
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_rows_are_distributed_across_partitions(facts, dimension, set_conf):
    set_conf(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    assert max_partition_size(facts.join(dimension, "key", "left")) > NUM_ROWS / 3
    assert max_partition_size(skew_join(facts, dimension, "key", "left")) < NUM_ROWS / 6
    assert max_partition_size(many_to_many_join(dimension, facts, "key")) < NUM_ROWS / 6


@pytest.mark.usefixtures("as_if_large")
def test_many_to_many_join_handles_skew_on_one_or_both_sides(spark):
    left = spark.range(3000).selectExpr("id AS a", "if(id % 3 = 2, id, id % 3) AS key")
    right = spark.range(3000).selectExpr("id AS b", "if(id % 3 = 0, id, id % 3) AS key")

    def compute_checksums(joined_df):
        return collect_multiset(
            joined_df.groupBy("key").agg(F.count("*"), F.sum(col("a") * col("b")))
        )

    assert compute_checksums(
        many_to_many_join(left, right, "key")
    ) == compute_checksums(left.join(right, "key"))


def test_only_keys_that_overload_a_partition_are_hot(facts, dimension):
    assert set(
        collect_tuples(facts.filter(find_hot_keys(facts, "key")).select("key"))
    ) == {(7,), (None,)}
    assert find_hot_keys(dimension, "key") is None
    assert find_hot_keys(dimension.filter("false"), "key") is None


def test_small_side_is_broadcast_without_salting(facts, dimension):
    plan = get_final_plan(skew_join(facts, dimension, "key"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_duplicates_with_underestimated_size_are_not_broadcast(
    spark, dimension, set_conf
):
    duplicates_df = materialize(
        spark.range(200_000).select(lit(7).cast("bigint").alias("key"))
    )
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    assert is_small(duplicates_df)
    assert "Broadcast" not in get_final_plan(
        skew_join(duplicates_df, dimension, "key").groupBy().count()
    )


@pytest.mark.usefixtures("as_if_large")
def test_mismatched_join_key_types_are_rejected(facts, dimension):
    with pytest.raises(TypeError):
        skew_join(facts, dimension.withColumn("key", col("key").cast("int")), "key")


def test_prefilter_applies_only_when_no_shuffle_is_needed(facts, dimension, set_conf):
    assert (
        prefiltered(facts, dimension.filter("key = 7"), "key").count()
        == NUM_ROWS // 3 + 1
    )
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert prefiltered(facts, dimension, "key") is facts
