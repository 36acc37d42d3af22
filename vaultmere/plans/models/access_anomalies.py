"""Detect days on which a user's data access deviates from their own and their team's baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    element_at,
    greatest,
    isnotnull,
    lit,
    log1p,
    min_by,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from vaultmere.functions.utc import utc_date, utc_hour
from vaultmere.operators.joins import skew_join
from vaultmere.operators.ranking import with_global_row_number
from vaultmere.plans.audit import events
from vaultmere.plans.governance.directory import direct_memberships
from vaultmere.sources.scratch import materialize

SIGNALS = (
    "event_count",
    "night_event_count",
    "denied_count",
    "table_count",
    "unfamiliar_table_count",
    "pii_request_count",
)
"""Counts computed per user and day. Higher values are more suspicious."""

_NIGHT_END_HOUR = 6
_PRIOR_DAYS = 3
_MIN_STDDEV = 0.5


def assign_teams(members: DataFrame) -> DataFrame:
    """Assign each user a `team`: the smallest group they are a direct member of."""
    memberships = direct_memberships(members)
    with_size_df = skew_join(
        memberships, memberships.groupBy("group_name").count(), "group_name"
    )
    team = min_by("group_name", struct("count", "group_name"))
    return with_size_df.groupBy("user_email").agg(team.alias("team"))


def compute_daily_signals(
    audit_log: DataFrame, members: DataFrame, pii_tables: DataFrame
) -> DataFrame:
    """Compute the `SIGNALS` per user and UTC day. A user without a team forms a team of one.

    A table is unfamiliar if the team's requests for it all come from one user on one day.
    """
    table_name = when(events.is_catalog_action(events.READ_TABLE), col("object_name"))
    user_events = events.flatten(audit_log).filter(isnotnull("user_email"))
    daily_access = (
        events.deduplicate_events(
            user_events,
            "user_email",
            "status_code",
            table_name.alias("table_full_name"),
        )
        .groupBy(
            "user_email",
            utc_date("event_time").alias("activity_date"),
            "table_full_name",
        )
        .agg(
            count("*").alias("event_count"),
            count_if(utc_hour("event_time") < _NIGHT_END_HOUR).alias(
                "night_event_count"
            ),
            count_if(events.has_status(events.DENIED)).alias("denied_count"),
        )
    )
    daily_access = skew_join(
        daily_access, assign_teams(members), "user_email", "left", keys_like=user_events
    )
    daily_access = materialize(
        daily_access.withColumn("team", coalesce("team", "user_email"))
    )

    user_day_counts = daily_access.dropna().groupBy("team", "table_full_name").count()
    pii_flags = pii_tables.withColumn("has_pii", lit(True))
    table_stats = skew_join(user_day_counts, pii_flags, "table_full_name", "left")
    return (
        skew_join(daily_access, table_stats, ["team", "table_full_name"], "left")
        .groupBy("user_email", "activity_date", "team")
        .agg(
            *(F.sum(name).alias(name) for name in SIGNALS[:3]),
            count("table_full_name").alias("table_count"),
            count_if(col("count") == 1).alias("unfamiliar_table_count"),
            F.sum(when(col("has_pii"), col("event_count"))).alias("pii_request_count"),
        )
        .fillna(0)
    )


def rank_days(signals: DataFrame) -> DataFrame:
    """Add `anomaly_score`, its top contributor `main_signal`, and `risk_rank` (1 is highest risk).

    Signals are log-transformed. A day's baseline is the mean of the user's other days, shrunk
    towards their teammates' mean, which is in turn shrunk towards the global mean. The score is
    the L2 norm of the positive deviations from the baseline, measured in standard deviations.
    """
    signals_df = materialize(signals)
    log_signals = {name: log1p(name) for name in SIGNALS}
    global_stats = signals_df.agg(
        *(struct(avg(v), stddev_pop(v)) for v in log_signals.values())
    ).first()
    team_sums = signals_df.groupBy("team").agg(
        count("*").alias("_team_days"),
        *(
            F.sum(log_signal).alias(f"_team_{name}")
            for name, log_signal in log_signals.items()
        ),
    )

    # Each window partition has one row per day, regardless of the user's event volume.
    user_window = Window.partitionBy("user_email")
    user_days = count("*").over(user_window)

    def positive_z_score(name: str, mean: float | None, stddev: float | None) -> Column:
        log_signal = log_signals[name]
        user_sum = F.sum(log_signals[name]).over(user_window)
        team_sum = col(f"_team_{name}")
        team_days = col("_team_days")
        peer_mean = _shrunk_mean(team_sum - user_sum, team_days - user_days, lit(mean))
        baseline = _shrunk_mean(user_sum - log_signal, user_days - 1, peer_mean)
        return greatest(log_signal - baseline, lit(0.0)) / max(
            stddev or 0.0, _MIN_STDDEV
        )

    z_scores = array(
        *(positive_z_score(name, *stats) for name, stats in zip(SIGNALS, global_stats))
    )
    score = F.round(sqrt(sum(col("_excesses")[i] ** 2 for i in range(len(SIGNALS)))), 6)
    main_signal_pos = array_position("_excesses", array_max("_excesses")).cast("int")
    scored_df = (
        skew_join(signals_df, team_sums, "team")
        .withColumn("_excesses", z_scores)
        .select(
            *signals_df.columns,
            score.alias("anomaly_score"),
            when(score > 0, element_at(lit([*SIGNALS]), main_signal_pos)).alias(
                "main_signal"
            ),
        )
    )
    sort_order = desc("anomaly_score"), "user_email", "activity_date"
    return with_global_row_number(scored_df, "risk_rank", *sort_order)


def _shrunk_mean(total: Column, day_count: Column, prior_mean: Column) -> Column:
    return (total + prior_mean * _PRIOR_DAYS) / (day_count + _PRIOR_DAYS)
