"""Customer entity resolution using shared identifiers and fuzzy name matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    posexplode,
    right,
)

from vaultmere.functions.pii import extract_digits
from vaultmere.operators.graph import connected_components
from vaultmere.operators.joins import many_to_many_join, skew_join
from vaultmere.operators.similarity import find_similar_text_pairs
from vaultmere.sources.scratch import materialize


def cluster_customers(customers: DataFrame) -> DataFrame:
    """Cluster customers that are transitively linked by a shared email, SSN or phone number.

    Customers sharing an identifier are linked to the lowest customer ID rather than pairwise,
    so the edge count stays linear even if a third of them have the same phone number.
    """
    identifiers = array(
        "email", extract_digits("ssn"), right(extract_digits("phone"), lit(10))
    )
    normalized = materialize(
        customers.select("customer_id", identifiers.alias("identifiers"))
    )
    exploded = normalized.select(
        "customer_id", posexplode("identifiers").alias("kind", "value")
    )
    exploded = exploded.filter(col("value").rlike("[^0]"))
    shared_identifiers = (
        exploded.groupBy("kind", "value")
        .agg(F.min("customer_id").alias("first_holder"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = skew_join(exploded, shared_identifiers, ["kind", "value"]).select(
        "customer_id", "first_holder"
    )

    non_root_members = connected_components(edges.toDF("src", "dst")).toDF(
        "customer_id", "cluster_id"
    )
    cluster_sizes = non_root_members.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    members = normalized.join(non_root_members, "customer_id", "left").select(
        "customer_id", coalesce("cluster_id", "customer_id").alias("cluster_id")
    )
    members_with_size = skew_join(
        members, cluster_sizes, "cluster_id", "left", keys_like=non_root_members
    )
    return members_with_size.fillna({"cluster_size": 1})


def find_similar_customers(customers: DataFrame) -> DataFrame:
    """Find customer pairs with the same birth date and ZIP code and names within edit distance 2.

    Distinct names are matched first and then joined back to customers, which avoids generating
    customer pairs whose names do not match.
    """
    blocking_keys = ["dob", "zip"]
    normalized = materialize(
        customers.filter(isnotnull("zip")).select(
            *blocking_keys,
            lower(concat_ws(" ", "first_name", "last_name")).alias("text"),
            "customer_id",
            extract_digits("ssn").alias("ssn"),
        )
    )
    duplicate_names = (
        normalized.groupBy(*blocking_keys, "text").count().filter("count > 1")
    )
    name_pairs = materialize(
        find_similar_text_pairs(normalized, blocking_keys, "text").union(
            duplicate_names.select(*blocking_keys, "text", "text", lit(0))
        )
    )

    other_customers = normalized.toDF(
        *blocking_keys, "other_text", "other_id", "other_ssn"
    )
    candidates = skew_join(normalized, name_pairs, [*blocking_keys, "text"])
    customer_pairs = many_to_many_join(
        candidates, other_customers, [*blocking_keys, "other_text"]
    )
    return customer_pairs.filter("distance > 0 OR customer_id < other_id").select(
        least("customer_id", "other_id").alias("customer_id"),
        greatest("customer_id", "other_id").alias("other_customer_id"),
        col("distance").alias("name_distance"),
        (col("ssn") == col("other_ssn")).alias("same_ssn"),
    )
