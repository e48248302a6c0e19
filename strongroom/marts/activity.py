"""User activity marts. Window functions run on pre-aggregated days, weeks or half-hours, never on raw events."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.conversions import to_number
from strongroom.functions.times import week_start
from strongroom.marts.facts import is_purchase, with_business_key
from strongroom.operators.sessions import (
    SESSION_GAP,
    aggregate_event_spans,
    merge_spans,
)
from strongroom.operators.stacking import union_with_label
from strongroom.plans.events import ACTION, LOGIN
from strongroom.plans.model import HUB_PLATFORM

_ROLLING_DAYS = (1, 7, 28)


def union_user_events(logins: DataFrame, actions: DataFrame) -> DataFrame:
    """Union logins and actions, labeled by `event_type`, dropping rows with a null user or timestamp."""
    events_by_type = {
        LOGIN: logins.select("user_hk", "event_dts"),
        ACTION: actions.select("user_hk", "event_dts", "action_type"),
    }
    return union_with_label("event_type", events_by_type).dropna(
        subset=["user_hk", "event_dts"]
    )


def summarize_user_activity(
    users: DataFrame, platforms: DataFrame, logins: DataFrame, actions: DataFrame
) -> DataFrame:
    """Return one row per hub user with their logins, actions, purchases, active days and most-used platform."""
    platform_sort_key = F.when(
        F.col("platform_hk").isNotNull(), F.struct(-F.col("logins"), "platform_hk")
    )
    login_totals = (
        logins.groupBy("user_hk", "platform_hk")
        .agg(F.count("*").alias("logins"))
        .groupBy("user_hk")
        .agg(
            F.sum("logins").alias("logins"),
            F.min_by("platform_hk", platform_sort_key).alias("platform_hk"),
        )
    )
    action_totals = actions.groupBy("user_hk").agg(
        F.count("*").alias("actions"),
        F.count_distinct("content_hk").alias("contents"),
        F.count_if(is_purchase()).alias("purchases"),
        F.sum(F.when(is_purchase(), to_number(F.col("action_value")))).alias(
            "purchase_value"
        ),
    )
    activity_stats = (
        union_user_events(logins, actions)
        .groupBy("user_hk")
        .agg(
            F.count_distinct(F.col("event_dts").cast("date")).alias("active_days"),
            F.max("event_dts").alias("last_seen"),
        )
    )
    summary = users
    for user_metrics in (login_totals, action_totals, activity_stats):
        summary = summary.join(user_metrics, "user_hk", "left")
    metric_cols = [
        "logins",
        "actions",
        "contents",
        "purchases",
        "purchase_value",
        "active_days",
    ]
    return (
        with_business_key(summary, HUB_PLATFORM, platforms, keys_like=logins)
        .select(
            "user_hk",
            "user_id",
            *metric_cols,
            "last_seen",
            F.col("platform_name").alias("main_platform"),
        )
        .fillna(0, metric_cols)
    )


def compute_rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact 1-, 7- and 28-day active user counts, plus new users, for each date with activity.

    Each active day opens an interval that ends at the user's next active day. A user's intervals never overlap,
    so distinct counts reduce to sums. Identical intervals are aggregated before being exploded into dates.
    """
    user_window = Window.partitionBy("user_hk").orderBy("day")
    interval_days = F.least(
        F.datediff(F.lead("day").over(user_window), "day"), F.lit(max(_ROLLING_DAYS))
    )
    counts_by_age = (
        events.select("user_hk", F.col("event_dts").cast("date").alias("day"))
        .distinct()
        .select(
            "day",
            interval_days.alias("stands_for"),
            F.lag("day").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("day", "stands_for")
        .agg(F.count("*").alias("users"), F.count_if("is_first").alias("new_users"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("stands_for") - 1)))
    )
    rolling_aggs = [
        F.sum(F.when(F.col("age") < days, F.col("users"))).alias(f"users_{days}d")
        for days in _ROLLING_DAYS
    ]
    return (
        counts_by_age.groupBy(F.date_add("day", "age").alias("event_date"))
        .agg(
            *rolling_aggs,
            F.sum(F.when(F.col("age") == 0, F.col("new_users"))).alias("new_users"),
        )
        .dropna(subset=["new_users"])
    )


def sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each user's events, starting a new session after inactivity longer than `gap`."""
    count_aggs = {
        "logins": F.count_if(F.col("event_type") == LOGIN),
        "actions": F.count_if(F.col("event_type") == ACTION),
        "purchases": F.count_if(is_purchase()),
    }
    spans = aggregate_event_spans(events, "user_hk", "event_dts", gap, **count_aggs)
    return merge_spans(
        spans, "user_hk", gap, **{name: F.sum(name) for name in count_aggs}
    )


def compute_cohort_retention(logins: DataFrame) -> DataFrame:
    """Compute weekly login retention, with cohorts defined by the week of each user's first login."""
    active_weeks = (
        logins.dropna(subset=["user_hk", "event_dts"])
        .groupBy("user_hk")
        .agg(F.collect_set(week_start(F.col("event_dts"))).alias("weeks"))
        .select(
            F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")
        )
    )
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    return (
        active_weeks.groupBy("cohort_week", week_no)
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
        .select("cohort_week", "week_no", "cohort_users", "active_users", "retention")
    )
