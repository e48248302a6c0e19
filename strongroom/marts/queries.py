"""Entry points that build marts and reports from the tables in a data directory.

Queries that materialize a table write it to `output_dir`, or to scratch space if none is given.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from strongroom.marts import activity, content, estimates, facts, profiles
from strongroom.operators.bloom import build_filter, probe_filter
from strongroom.plans.layouts import STG_EVENTS
from strongroom.plans.model import (
    HUB_CONTENT,
    HUB_PLATFORM,
    HUB_USER,
    LINK_ACTION,
    LINK_LOGIN,
    LINKS,
    SAT_PLATFORM,
    SAT_USER_PROFILE,
)
from strongroom.sources.inputs import (
    read_for_parsing,
    read_table,
    read_tables,
    read_vault,
)
from strongroom.sources.scratch import materialize
from strongroom.sources.stage import pending

FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2024, 3, 10)
LAST_MONDAY = date(2024, 3, 11)


def current_user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the user hub and its satellite into one current row per user."""
    return profiles.build_user_dimension(
        *read_tables(spark, data_dir, HUB_USER, SAT_USER_PROFILE)
    )


def profile_point_in_time(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_MONDAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Materialize and return a weekly point-in-time table mapping each user to their effective satellite row."""
    users, satellite = read_tables(spark, data_dir, HUB_USER, SAT_USER_PROFILE)
    return materialize(
        profiles.build_point_in_time_table(users, satellite, start_date, end_date),
        "profile_point_in_time",
        output_dir,
    )


def subscribers_daily(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
) -> DataFrame:
    """Count users per subscription level at the end of each day."""
    return profiles.count_daily_subscribers(
        read_table(spark, data_dir, SAT_USER_PROFILE), start_date, end_date
    )


def subscription_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly subscription level transitions, including reversions that the satellite does not record."""
    return profiles.count_weekly_transitions(
        read_for_parsing(spark, data_dir, STG_EVENTS)
    )


def actions_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the action fact table, with business keys and the user's profile as of each action."""
    return facts.build_action_facts(
        *read_tables(
            spark, data_dir, LINK_ACTION, SAT_USER_PROFILE, HUB_USER, HUB_CONTENT
        )
    )


def action_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate actions, users and value over every combination of action type, subscription level and city."""
    return facts.build_action_cube(
        *read_tables(spark, data_dir, LINK_ACTION, SAT_USER_PROFILE)
    )


def actions_with_login_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each action to the platform of the user's latest login, since actions do not record a platform."""
    return facts.attribute_actions_to_logins(
        *read_tables(spark, data_dir, LINK_ACTION, LINK_LOGIN, HUB_PLATFORM)
    )


def logins_by_platform_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily logins and distinct users by platform version at login time."""
    return facts.count_logins_per_release(
        *read_tables(spark, data_dir, LINK_LOGIN, SAT_PLATFORM, HUB_PLATFORM)
    )


def user_content_bridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize and return the bridge table between users and the content they interacted with."""
    bridge = facts.build_user_content_bridge(
        *read_tables(spark, data_dir, LINK_ACTION, HUB_USER, HUB_CONTENT)
    )
    return materialize(bridge, "user_content_bridge", output_dir)


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's logins, actions, purchases and main platform in one row."""
    return activity.summarize_user_activity(
        *read_tables(spark, data_dir, HUB_USER, HUB_PLATFORM, *LINKS)
    )


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active user counts."""
    return activity.compute_rolling_active_users(_read_user_events(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's logins and actions, splitting on gaps longer than 30 minutes."""
    return activity.sessions(_read_user_events(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute login retention for weekly user cohorts."""
    return activity.compute_cohort_retention(read_table(spark, data_dir, LINK_LOGIN))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who viewed, clicked and purchased each content item, in that order."""
    return content.build_conversion_funnel(read_table(spark, data_dir, LINK_ACTION))


def top_content_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten content items per day and action type."""
    return content.rank_daily_top_content(
        *read_tables(spark, data_dir, LINK_ACTION, HUB_CONTENT)
    )


def content_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of content items with at least two common buyers."""
    return content.find_co_purchases(read_table(spark, data_dir, LINK_ACTION))


def content_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score content by PageRank centrality in the item transition graph."""
    return content.compute_centrality(read_table(spark, data_dir, LINK_ACTION))


def purchase_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users and content into the connected components of the purchase graph."""
    return content.find_purchase_communities(read_table(spark, data_dir, LINK_ACTION))


def approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize daily HyperLogLog sketches and use them to estimate daily, weekly and monthly active users."""
    sketches = materialize(
        estimates.daily_user_sketches(_read_user_events(spark, data_dir)),
        "daily_user_sketches",
        output_dir,
    )
    return estimates.estimate_active_users(sketches)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the latency between event time and vault load time."""
    return estimates.estimate_delay_quantiles(read_vault(spark, data_dir, *LINKS))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which users and content items account for at least 1% of the action link's rows."""
    return estimates.find_heavy_hitters(
        read_table(spark, data_dir, LINK_ACTION), ["user_hk", "content_hk"]
    )


def approx_known_action_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize a Bloom filter of the action link's keys and flag pending actions that may be duplicates."""
    actions = read_table(spark, data_dir, LINK_ACTION)
    bloom_filter = materialize(
        build_filter(actions, LINK_ACTION.key), "known_actions", output_dir
    )
    pending_keys = estimates.count_staged_link_keys(
        pending(read_for_parsing(spark, data_dir, STG_EVENTS)), LINK_ACTION
    )
    return probe_filter(pending_keys, LINK_ACTION.key, bloom_filter)


def _read_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.union_user_events(
        *read_tables(spark, data_dir, LINK_LOGIN, LINK_ACTION)
    )
