"""Data Vault model for user events: three hubs, two transactional links and two satellites."""

from datetime import timedelta

from strongroom.plans.events import ACTION, LOGIN, PLATFORM_UPDATE, PROFILE_UPDATE
from strongroom.plans.feeds import Hub, Link, Satellite
from strongroom.plans.layouts import Field, number_field

# Table names, column names and length limits match the stored vault's schema.
HUB_USER = Hub("hub_user", "user_hk", number_field("user_id"))
HUB_CONTENT = Hub("hub_content", "content_hk", number_field("content_id"))
HUB_PLATFORM = Hub(
    "hub_platform",
    "platform_hk",
    Field("platform_name", max_length=50, json_key="platform"),
)

LINK_LOGIN = Link("t_link_user_login", "login_hk", LOGIN, hubs=(HUB_USER, HUB_PLATFORM))
LINK_ACTION = Link(
    "t_link_user_action",
    "action_hk",
    ACTION,
    hubs=(HUB_USER, HUB_CONTENT),
    facts=(Field("action_type", max_length=50), Field("action_value")),
)

SAT_USER_PROFILE = Satellite(
    "sat_user_profile",
    PROFILE_UPDATE,
    HUB_USER,
    attributes=(
        Field("subscription_level", max_length=20),
        Field("city", max_length=50),
    ),
)
SAT_PLATFORM = Satellite(
    "sat_platform",
    PLATFORM_UPDATE,
    HUB_PLATFORM,
    attributes=(
        Field("current_version", max_length=20, json_key="version"),
        Field("is_stable", "boolean"),
    ),
    needs_time=True,
    needs_hub_row=True,
)

HUBS = (HUB_USER, HUB_CONTENT, HUB_PLATFORM)
LINKS = (LINK_LOGIN, LINK_ACTION)
SATELLITES = (SAT_USER_PROFILE, SAT_PLATFORM)
ALL_TABLES = (*HUBS, *LINKS, *SATELLITES)

# Target tables of the regular load. An event is *loadable* if it passes validation for all of them.
REGULAR_TABLES = (*HUBS, *LINKS, SAT_USER_PROFILE)
LOAD_INTERVAL = timedelta(minutes=5)
