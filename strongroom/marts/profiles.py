"""User profile marts: current state, point-in-time snapshots and subscription changes.

Loads never end-date satellite rows, so `valid_to` and `is_active` carry no information. The effective row is
the one with the latest `valid_from`, with ties broken by the highest `hash_diff`.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.times import timestamp_literal, week_start
from strongroom.operators.keys import first_per_key, last_per_key
from strongroom.operators.ordering import SkewAwareWindow, previous_value
from strongroom.plans.events import event_text, event_time
from strongroom.plans.model import SAT_USER_PROFILE
from strongroom.plans.rules import filter_events_for_table
from strongroom.sources.scratch import materialize

# The order in which a hub key's satellite rows take effect.
EFFECTIVE_ORDER = ("valid_from", "hash_diff")


def get_latest_profiles(profiles: DataFrame) -> DataFrame:
    """Return each user's latest profile and profile count. A null `valid_from` sorts earliest."""
    latest_profile = F.max_by(
        F.struct(*SAT_USER_PROFILE.attribute_names, "valid_from"),
        F.struct(*EFFECTIVE_ORDER),
    )
    return (
        profiles.groupBy("user_hk")
        .agg(latest_profile.alias("latest"), F.count("*").alias("profile_count"))
        .select("user_hk", "latest.*", "profile_count")
    )


def build_user_dimension(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per hub user, with their latest profile if one exists."""
    hub_users = users.select(
        "user_hk", "user_id", F.col("load_dts").alias("first_loaded")
    )
    return hub_users.join(get_latest_profiles(profiles), "user_hk", "left").fillna(
        {"profile_count": 0}
    )


def build_point_in_time_table(
    users: DataFrame,
    profiles: DataFrame,
    start_date: date,
    end_date: date,
    step_days: int = 7,
) -> DataFrame:
    """Map each hub user and snapshot date to the key of the satellite row effective at the start of that day.

    Rows are first reduced to one per user and snapshot, which bounds each user's array by the snapshot count.
    """
    first_effective_date = F.date_add(
        (F.col("valid_from") - F.lit(timedelta.resolution)).cast("date"), 1
    )
    snapshot_index = F.greatest(
        F.ceil(F.datediff(first_effective_date, F.lit(start_date)) / step_days),
        F.lit(0),
    )
    changes = (
        profiles.filter(
            F.col("valid_from")
            <= timestamp_literal(datetime.combine(end_date, time.min))
        )
        .groupBy(
            "user_hk",
            F.date_add(
                F.lit(start_date), (snapshot_index * step_days).cast("int")
            ).alias("since"),
        )
        .agg(F.max(F.struct(*EFFECTIVE_ORDER)).alias("row"))
        .groupBy("user_hk")
        .agg(F.collect_list(F.struct("since", "row")).alias("changes"))
    )
    snapshot_dates = F.sequence(
        F.lit(start_date), F.lit(end_date), F.lit(timedelta(days=step_days))
    )
    effective_row = F.array_max(
        F.filter("changes", lambda change: change["since"] <= F.col("snapshot_date"))
    )["row"]
    return (
        users.join(changes, "user_hk", "left")
        .withColumn("snapshot_date", F.explode(snapshot_dates))
        .withColumn("row", effective_row)
        .select("user_hk", "snapshot_date", "row.hash_diff", "row.valid_from")
    )


def count_daily_subscribers(
    profiles: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count users per subscription level at the end of each day from `start_date` through `end_date`.

    A user's last profile of a day stays effective until the day of their next change. Users with the same level
    and date range are aggregated before the range is exploded into days.
    """
    dated_profiles = profiles.filter(
        F.col("valid_from") <= timestamp_literal(datetime.combine(end_date, time.max))
    ).select(
        "user_hk",
        F.greatest(F.col("valid_from").cast("date"), F.lit(start_date)).alias("since"),
        "subscription_level",
        *EFFECTIVE_ORDER,
    )
    next_change = F.lead("since").over(Window.partitionBy("user_hk").orderBy("since"))
    return (
        last_per_key(dated_profiles, ["user_hk", "since"], EFFECTIVE_ORDER)
        .withColumn("until", F.coalesce(F.date_sub(next_change, 1), F.lit(end_date)))
        .groupBy("subscription_level", "since", "until")
        .agg(F.count("*").alias("users"))
        .withColumn("snapshot_date", F.explode(F.sequence("since", "until")))
        .groupBy("snapshot_date", "subscription_level")
        .agg(F.sum("users").alias("users"))
        .withColumn(
            "share",
            F.col("users") / F.sum("users").over(Window.partitionBy("snapshot_date")),
        )
    )


def count_weekly_transitions(staged_events: DataFrame) -> DataFrame:
    """Count weekly transitions between subscription levels.

    Uses staged events because the satellite does not record reversions to an earlier profile.
    """
    updates = filter_events_for_table(staged_events, SAT_USER_PROFILE).select(
        "id",
        *map(event_text, ("event_id", "user_id")),
        event_text("subscription_level").alias("to_level"),
        event_time().alias("event_dts"),
        F.when(event_text("event_id").isNull(), F.col("id")).alias("id_if_unnamed"),
    )
    deduplicated = first_per_key(
        updates.dropna(subset=["to_level", "event_dts"]),
        ["event_id", "id_if_unnamed"],
        ["id"],
    )
    level_history = materialize(
        deduplicated.drop("event_id", "id_if_unnamed"), "levels"
    )
    return (
        SkewAwareWindow.of(level_history, ["user_id"], ["event_dts", "id"])
        .scan(level_history, from_level=previous_value("to_level"))
        .filter("from_level != to_level")
        .groupBy(
            week_start(F.col("event_dts")).alias("week_start"), "from_level", "to_level"
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("user_id").alias("users"),
        )
    )
