"""Event field definitions, and the accessors that plans use on rows parsed by `with_parsed_event`.

Column expressions are immutable and take many JVM calls to build, so frequently used ones are cached.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.conversions import convert, to_time
from strongroom.functions.json_text import LISTED_KEYS, with_object_fields
from strongroom.plans.layouts import APP_EVENTS, Field

LOGIN = "LOGIN"
ACTION = "ACTION"
PROFILE_UPDATE = "PROFILE_UPDATE"
PLATFORM_UPDATE = "PLATFORM_UPDATE"

# Columns for each event type, in addition to the event ID, type and timestamp.
EVENT_FIELDS_BY_TYPE = {
    LOGIN: ("user_id", "platform"),
    ACTION: ("user_id", "content_id", "action_type", "action_value"),
    PROFILE_UPDATE: ("user_id", "subscription_level", "city"),
    PLATFORM_UPDATE: ("platform", "platform_version", "is_stable"),
}

# Actions a user can perform on a content item.
ACTION_TYPES = ("view", "click", "like", "purchase")

EVENT_KEYS = tuple(field.source for field in APP_EVENTS.fields)


def with_parsed_event(
    df: DataFrame, json_col: str = "payload", keys: tuple[str, ...] = EVENT_KEYS
) -> DataFrame:
    """Parse `keys` from `json_col` into an `event` struct, which is null if the value is not a JSON object."""
    return with_object_fields(df, json_col, keys, "event")


def select_event_fields(keys: tuple[str, ...]) -> Column:
    """Project the `event` struct to a subset of its keys for storage."""
    return F.struct(*map(event_text, (*keys, LISTED_KEYS))).alias("event")


@cache
def event_text(key: str) -> Column:
    """Return a top-level key's value as a string, or null if the key is missing or its value is JSON null."""
    return F.col(f"event.`{key}`")


@cache
def has_key(key: str) -> Column:
    """Check whether the event has the top-level key, even if its value is JSON null. The result is never null."""
    return event_text(key).isNotNull() | F.array_contains(
        event_text(LISTED_KEYS), key
    ).eqNullSafe(True)


@cache
def event_value(field: Field) -> Column:
    """Return the event's value for `field`, converted to the field's data type and aliased to its name."""
    return convert(event_text(field.source), field.data_type).alias(field.name)


@cache
def event_time() -> Column:
    """Return the event time, or null if `timestamp` is missing or invalid."""
    return to_time(event_text("timestamp"))
