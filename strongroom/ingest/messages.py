"""Encode, decode and validate topic messages for staging."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.json_text import is_json_value
from strongroom.functions.times import format_utc_iso
from strongroom.plans.events import (
    EVENT_KEYS,
    event_text,
    event_time,
    has_key,
    with_parsed_event,
)
from strongroom.plans.layouts import APP_EVENTS, EVENT_TYPE, POSITION_COLUMNS
from strongroom.plans.model import HUBS, REGULAR_TABLES
from strongroom.plans.rules import is_loadable, required_event_keys

# The only message keys that staging needs to parse.
ENVELOPE_KEYS = ("event_type", "timestamp")


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each typed event as a UTF-8 JSON `message`, omitting null columns. Events are not validated."""
    fields = [
        (
            format_utc_iso(F.col(field.name)) if field.is_time else F.col(field.name)
        ).alias(field.source)
        for field in APP_EVENTS.fields
    ]
    return events.select(
        F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
        .cast("binary")
        .alias("message")
    )


def decode(messages: DataFrame, keys: tuple[str, ...] = EVENT_KEYS) -> DataFrame:
    """Add the decoded `payload` string (null for invalid UTF-8) and its parsed `event`."""
    text = F.col("message").cast("string")
    return with_parsed_event(
        messages.withColumn("payload", F.try_validate_utf8(text)), keys=keys
    )


def validate_messages(
    messages: DataFrame, keys: tuple[str, ...] = ENVELOPE_KEYS
) -> DataFrame:
    """Decode messages and add `event_type`, `event_dts` and a rejection `reason` (null for valid messages)."""
    derived_columns = {
        "event_type": event_text("event_type"),
        "event_dts": event_time(),
        "reason": _rejection_reason(),
    }
    return decode(messages, keys).withColumns(derived_columns)


def stageable(messages: DataFrame, keys: tuple[str, ...] = EVENT_KEYS) -> DataFrame:
    """Return the parsed messages that pass staging validation."""
    return validate_messages(messages, keys).filter("reason IS NULL").drop("reason")


def filter_loadable_messages(messages: DataFrame) -> DataFrame:
    """Return the parsed messages that pass validation for both staging and the regular load."""
    keys = tuple(dict.fromkeys((*ENVELOPE_KEYS, *required_event_keys(*REGULAR_TABLES))))
    return stageable(messages, keys).filter(is_loadable())


def extract_message_fields(messages: DataFrame) -> DataFrame:
    """Extract every declared field as a raw string, with a presence flag for each hub business key."""
    column_names = {field.source: field.name for field in APP_EVENTS.fields} | {
        "timestamp": "timestamp_text"
    }
    return decode(messages).select(
        *POSITION_COLUMNS,
        F.col("event").isNotNull().alias("is_object"),
        *(event_text(key).alias(name) for key, name in column_names.items()),
        *(hub.takes().alias(f"has_{hub.business_key.source}") for hub in HUBS),
    )


@cache
def _rejection_reason() -> Column:
    payload = F.col("payload")
    return (
        F.when(F.col("message").isNull() | (F.length("message") == 0), "empty")
        .when(payload.isNull(), "not_utf8")
        .when(
            F.col("event").isNull(),
            F.when(is_json_value(payload), "not_object").otherwise("not_json"),
        )
        .when(~has_key("event_type"), "no_event_type")
        .when(~has_key("timestamp"), "no_timestamp")
        .when(
            F.length(event_text("event_type")) > EVENT_TYPE.max_length,
            "long_event_type",
        )
        .when(
            event_text("timestamp").isNotNull() & event_time().isNull(), "bad_timestamp"
        )
    )
