"""Staff directory roles and nested group membership resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from vaultmere.operators.graph import shortest_paths
from vaultmere.operators.joins import skew_join
from vaultmere.sources.literals import literal_table

ENGINEERS = "data_engineers"
COMPLIANCE = "compliance_officers"
ADMINS = "admins"
ANALYSTS = "analysts"
INVESTIGATORS = "fraud_investigators"
ROLES = (ENGINEERS, COMPLIANCE, ADMINS, ANALYSTS, INVESTIGATORS)


def direct_memberships(members: DataFrame) -> DataFrame:
    """Return `user_email` and `group_name` for each direct user membership."""
    users = members.filter(col("member_type") == "USER")
    return users.select(col("member_name").alias("user_email"), "group_name")


def transitive_memberships(members: DataFrame) -> DataFrame:
    """Return each user's direct and inherited groups, with `hop_count` (1 for direct members).

    Nesting is resolved at group level, starting from groups that have users. Users far outnumber
    groups, so they are joined only once.
    """
    direct = direct_memberships(members)
    ancestor_groups = shortest_paths(
        _group_nesting_edges(members), sources=direct.select("group_name")
    )
    indirect = skew_join(
        direct, ancestor_groups.withColumnRenamed("src", "group_name"), "group_name"
    )
    return (
        direct.withColumn("hop_count", lit(1))
        .union(indirect.select("user_email", "dst", col("hops") + 1))
        .groupBy("user_email", "group_name")
        .agg(F.min("hop_count").alias("hop_count"))
    )


def role_grantees(members: DataFrame) -> DataFrame:
    """Map each `role` to every `grantee` whose grants apply to it: itself and its ancestor groups."""
    roles = literal_table(
        members.sparkSession, [(role,) for role in ROLES], "role string"
    )
    ancestor_groups = shortest_paths(
        _group_nesting_edges(members), sources=roles
    ).select("src", "dst")
    return roles.withColumn("grantee", col("role")).union(ancestor_groups)


def _group_nesting_edges(members: DataFrame) -> DataFrame:
    groups = members.filter(col("member_type") == "GROUP")
    return groups.select("member_name", "group_name").toDF("src", "dst")
