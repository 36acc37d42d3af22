"""Reconciliation of audit log reads against catalog grants."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    get,
    isnotnull,
    isnull,
    size,
    split,
)

from vaultmere.operators.joins import find_hot_keys, matching, skew_join
from vaultmere.operators.timeline import Timeline
from vaultmere.plans.audit import events
from vaultmere.plans.governance import directory
from vaultmere.plans.governance.grants import (
    GRANTS,
    SELECT,
    grants_privilege,
    granted_scope,
)
from vaultmere.plans.governance.scopes import with_enclosing_scopes
from vaultmere.session import is_small_input
from vaultmere.sources.scratch import materialize, materialize_if_needed


def find_unused_grants(
    grants: DataFrame, members: DataFrame, audit_log: DataFrame, since: datetime
) -> DataFrame:
    """Return read grants not used at or after `since`, with the time of their last use, if any."""
    read_grants = grants.filter(grants_privilege(SELECT)).select("*", granted_scope())
    last_reads = (
        _with_scopes(_reads_per_user_and_table(audit_log))
        .groupBy("user_email", "scope")
        .agg(F.max("last_read_at").alias("last_read_at"))
    )
    last_uses = (
        _match_reads_to_grants(materialize(last_reads), read_grants, members)
        .groupBy("grantee", "scope")
        .agg(F.max("last_read_at").alias("last_used_at"))
    )
    return (
        read_grants.join(last_uses, ["grantee", "scope"], "left")
        .filter(isnull("last_used_at") | (col("last_used_at") < since))
        .select(*GRANTS.key, "last_used_at")
    )


def find_reads_without_grants(
    grants: DataFrame, members: DataFrame, audit_log: DataFrame
) -> DataFrame:
    """Return successful reads not covered by a direct or group grant, per user and table."""
    read_grants = grants.filter(grants_privilege(SELECT)).select(
        "grantee", granted_scope()
    )
    reads = materialize(_reads_per_user_and_table(audit_log))
    authorized = _match_reads_to_grants(_with_scopes(reads), read_grants, members)
    known_users = directory.direct_memberships(members).groupBy("user_email").count()
    unauthorized = reads.join(
        authorized, ["user_email", "table_full_name"], "left_anti"
    )
    return skew_join(
        unauthorized, known_users, "user_email", "left", keys_like=reads
    ).select(*reads.columns, isnotnull("count").alias("known_user"))


def privilege_periods(audit_log: DataFrame) -> DataFrame:
    """Replay grant and revoke events to derive the periods in which a principal held a privilege.

    Granting a held privilege or revoking an absent one is a no-op, so consecutive events with the
    same action are deduplicated. The next event after each remaining grant is then its revoke.
    """
    grant_keys = ["object_name", "principal", "privilege"]
    is_change = events.is_catalog_action(
        events.GRANT, events.REVOKE
    ) & events.has_status(events.OK)
    raw_changes = (
        events.flatten(audit_log)
        .filter(is_change)
        .select("*", "request_params.principal", "request_params.privilege")
        .dropna(subset=grant_keys)
    )
    changes = events.deduplicate_events(
        raw_changes, *grant_keys, "action_name", "user_email"
    )

    timeline = Timeline(grant_keys, "event_time", ["event_id"]).fitted_to(raw_changes)
    return (
        timeline.with_next(
            timeline.changes_of(changes, "action_name"), "event_time", "user_email"
        )
        .filter(col("action_name") == events.GRANT)
        .select(
            *grant_keys,
            col("event_id").alias("grant_event_id"),
            col("event_time").alias("granted_at"),
            col("user_email").alias("granted_by"),
            col("next.event_time").alias("revoked_at"),
            col("next.user_email").alias("revoked_by"),
        )
    )


def _reads_per_user_and_table(audit_log: DataFrame) -> DataFrame:
    return (
        events.table_reads(audit_log)
        .filter(size(split("table_full_name", r"\.")) == 3)
        .groupBy("user_email", "table_full_name")
        .agg(
            count_distinct("event_id").alias("read_count"),
            F.max("event_time").alias("last_read_at"),
        )
    )


def _with_scopes(reads: DataFrame) -> DataFrame:
    name_parts = split("table_full_name", r"\.")
    return with_enclosing_scopes(reads, *(get(name_parts, i) for i in range(3)))


def _match_reads_to_grants(
    reads: DataFrame, grants: DataFrame, members: DataFrame
) -> DataFrame:
    """Match each read to every `grantee` (the user or their groups) with a grant on its `scope`.

    Most users have few groups, so reads are normally joined to memberships first. For users in
    very many groups, it is cheaper to join to the grants on `scope` first.
    """
    grants = grants.select("grantee", "scope")
    groups = directory.transitive_memberships(members).select(
        "user_email", "group_name"
    )
    grantees = grants.select("grantee").distinct()
    groups = materialize_if_needed(
        matching(groups.toDF("user_email", "grantee"), grantees, "grantee")
    )

    candidates = reads.withColumn("grantee", col("user_email"))
    in_many_groups = (
        None if is_small_input(reads, groups) else find_hot_keys(groups, "user_email")
    )
    if in_many_groups is not None:
        scope_matches = skew_join(reads.filter(in_many_groups), grants, "scope")
        candidates = candidates.unionByName(
            skew_join(scope_matches, groups, groups.columns, "left_semi")
        )
        reads = reads.filter(~in_many_groups)
    candidates = candidates.unionByName(skew_join(reads, groups, "user_email"))
    return skew_join(candidates, grants, grants.columns, "left_semi")
