"""Fact tables: link rows enriched with business keys and attributes as of the event time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.conversions import to_number
from strongroom.marts.profiles import EFFECTIVE_ORDER
from strongroom.operators.lookup import lookup, lookup_all
from strongroom.operators.temporal import as_of_join
from strongroom.plans.feeds import Hub
from strongroom.plans.model import (
    HUB_CONTENT,
    HUB_PLATFORM,
    HUB_USER,
    SAT_PLATFORM,
    SAT_USER_PROFILE,
)


def is_purchase() -> Column:
    return F.col("action_type") == "purchase"


def with_business_key(
    df: DataFrame, hub: Hub, hub_df: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Add a hub's business key by joining on its hash key. Unmatched rows get null."""
    return lookup(
        df,
        hub_df.select(hub.hash_column, hub.business_key.name),
        hub.hash_column,
        keys_like=keys_like,
    )


def build_action_facts(
    actions: DataFrame, profiles: DataFrame, users: DataFrame, contents: DataFrame
) -> DataFrame:
    """Enrich each action with its business keys and the user's profile as of the event time."""
    facts = _with_profile(
        actions.select(
            "action_hk", "user_hk", "content_hk", "action_type", "event_dts"
        ),
        profiles,
    )
    return _with_user_and_content(facts, users, contents, actions).select(
        "action_hk",
        "user_hk",
        "user_id",
        "content_id",
        "action_type",
        "event_dts",
        "version.subscription_level",
        "version.city",
        F.col("version.valid_from").alias("profile_from"),
    )


def build_action_cube(actions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build a cube of actions, users and value by action type and the user's subscription level and city at event time.

    The cube expands each input row into eight grouping sets, so actions are pre-aggregated by user and dimensions.
    """
    dimensions = ["action_type", "subscription_level", "city"]
    value = to_number(F.col("action_value")).alias("value")
    action_values = actions.select(
        "action_hk", "user_hk", "action_type", "event_dts", value
    )
    user_totals = (
        _with_profile(action_values, profiles)
        .groupBy("action_type", "version.subscription_level", "version.city", "user_hk")
        .agg(F.count("*").alias("actions"), F.sum("value").alias("value"))
    )
    return (
        user_totals.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("actions").alias("actions"),
            F.count_distinct("user_hk").alias("users"),
            F.coalesce(F.sum("value"), F.lit(0.0)).alias("value_sum"),
        )
        .select("rolled_up", *dimensions, "actions", "users", "value_sum")
    )


def attribute_actions_to_logins(
    actions: DataFrame, logins: DataFrame, platforms: DataFrame
) -> DataFrame:
    """Join each action to the user's latest login as of the event time, including that login's platform."""
    enriched_logins = with_business_key(logins, HUB_PLATFORM, platforms).select(
        "user_hk", F.col("event_dts").alias("login_dts"), "login_hk", "platform_name"
    )
    facts = actions.select("action_hk", "user_hk", "event_dts")
    login_order = ("login_dts", "login_hk")
    joined = as_of_join(
        facts,
        enriched_logins,
        "user_hk",
        time="event_dts",
        fact_id="action_hk",
        since=login_order,
    )
    return joined.select(
        *facts.columns, "version.login_hk", "version.login_dts", "version.platform_name"
    )


def count_logins_per_release(
    logins: DataFrame, releases: DataFrame, platforms: DataFrame
) -> DataFrame:
    """Count daily logins and distinct users by platform version at login time."""
    joined = as_of_join(
        logins.dropna(subset=["platform_hk", "event_dts"]).select(
            "login_hk", "user_hk", "platform_hk", "event_dts"
        ),
        releases.select("platform_hk", *EFFECTIVE_ORDER, *SAT_PLATFORM.attribute_names),
        "platform_hk",
        time="event_dts",
        fact_id="login_hk",
        since=EFFECTIVE_ORDER,
    )
    event_date = F.col("event_dts").cast("date").alias("event_date")
    group_cols = [
        event_date,
        "platform_hk",
        "version.current_version",
        "version.is_stable",
    ]
    daily_counts = joined.groupBy(*group_cols).agg(
        F.count("*").alias("logins"), F.count_distinct("user_hk").alias("users")
    )
    return with_business_key(
        daily_counts, HUB_PLATFORM, platforms, keys_like=logins
    ).select(
        "event_date",
        "platform_hk",
        "current_version",
        "is_stable",
        "platform_name",
        "logins",
        "users",
    )


def build_user_content_bridge(
    actions: DataFrame, users: DataFrame, contents: DataFrame
) -> DataFrame:
    """Aggregate actions into a bridge table with one row per user-content pair."""
    pairs = (
        actions.dropna(subset=["user_hk", "content_hk"])
        .groupBy("user_hk", "content_hk")
        .agg(
            F.count("*").alias("actions"),
            F.count_if(is_purchase()).alias("purchases"),
            F.min("event_dts").alias("first_dts"),
            F.max("event_dts").alias("last_dts"),
            F.max_by("action_type", F.struct("event_dts", "action_hk")).alias(
                "last_action_type"
            ),
        )
    )
    enriched_pairs = _with_user_and_content(pairs, users, contents, actions)
    return enriched_pairs.select(
        *pairs.columns[:2], "user_id", "content_id", *pairs.columns[2:]
    )


def _with_profile(actions: DataFrame, profiles: DataFrame) -> DataFrame:
    versions = profiles.select(
        "user_hk", *EFFECTIVE_ORDER, *SAT_USER_PROFILE.attribute_names
    )
    return as_of_join(
        actions,
        versions,
        "user_hk",
        time="event_dts",
        fact_id="action_hk",
        since=EFFECTIVE_ORDER,
    )


def _with_user_and_content(
    df: DataFrame, users: DataFrame, contents: DataFrame, actions: DataFrame
) -> DataFrame:
    hubs = ((HUB_USER, users), (HUB_CONTENT, contents))
    lookup_tables = {
        hub.hash_column: hub_df.select(hub.hash_column, hub.business_key.name)
        for hub, hub_df in hubs
    }
    return lookup_all(df, lookup_tables, keys_like=actions)
