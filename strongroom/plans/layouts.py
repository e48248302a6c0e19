"""Table specifications: columns, length limits and keys of the source, staging and operational tables."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from strongroom.functions.hashing import HASH_LENGTH

_SPARK_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "boolean": BooleanType(),
    "timestamp_ntz": TimestampNTZType(),
    "binary": BinaryType(),
}


@dataclass(frozen=True)
class Field:
    """A column definition. `json_key` is the source key in the event, if it differs from `name`."""

    name: str
    data_type: str = "string"
    max_length: int | None = None
    json_key: str | None = None

    @property
    def source(self) -> str:
        return self.json_key or self.name

    @property
    def is_time(self) -> bool:
        return self.data_type == "timestamp_ntz"


@dataclass(frozen=True)
class Layout:
    """A table's name, ordered columns and primary key."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(field.name, _SPARK_TYPES[field.data_type])
                for field in self.fields
            ]
        )

    def without(self, *names: str) -> Self:
        return replace(
            self,
            fields=tuple(field for field in self.fields if field.name not in names),
        )


def hash_field(name: str) -> Field:
    return Field(name, max_length=HASH_LENGTH)


def time_field(name: str) -> Field:
    return Field(name, "timestamp_ntz")


def number_field(name: str) -> Field:
    return Field(name, "bigint")


EVENT_TYPE = Field("event_type", max_length=50)

# Columns that uniquely identify a message within its topic, and the sort key for arrival order.
POSITION_COLUMNS = ("src_partition", "src_offset")
ARRIVAL_ORDER = ("broker_ts", *POSITION_COLUMNS)
POSITION_FIELDS = tuple(number_field(name) for name in POSITION_COLUMNS)

APP_EVENTS = Layout(
    "app_events",
    (
        Field("event_id"),
        Field("event_type"),
        Field("event_ts", "timestamp_ntz", json_key="timestamp"),
        number_field("user_id"),
        Field("platform"),
        number_field("content_id"),
        Field("action_type"),
        Field("action_value"),
        Field("subscription_level"),
        Field("city"),
        Field("platform_version", json_key="version"),
        Field("is_stable", "boolean"),
    ),
)

TOPIC_MESSAGES = Layout(
    "topic_messages",
    (*POSITION_FIELDS, time_field("broker_ts"), Field("message", "binary")),
    POSITION_COLUMNS,
)

CONSUMER_OFFSETS = Layout(
    "consumer_offsets",
    (
        Field("group_id"),
        number_field("src_partition"),
        number_field("next_offset"),
        time_field("committed_at"),
    ),
)

STG_EVENTS = Layout(
    "stg_events",
    (
        number_field("id"),
        EVENT_TYPE,
        Field("payload"),
        time_field("event_dts"),
        time_field("load_dts"),
        Field("is_processed", "boolean"),
    ),
    ("id",),
)

# The staging table as the library stores it, with each row's source partition and offset for lineage.
TRACED_STG_EVENTS = Layout(
    STG_EVENTS.name, (*STG_EVENTS.fields, *POSITION_FIELDS), STG_EVENTS.key
)

DEAD_LETTERS = Layout(
    "dead_letters", (*TOPIC_MESSAGES.fields, Field("file_name"), Field("reason"))
)

MESSAGE_REPAIRS = Layout(
    "message_repairs",
    (number_field("repair_id"), *POSITION_FIELDS, Field("message", "binary")),
    ("repair_id",),
)

QUARANTINE = Layout(
    "quarantine",
    (
        number_field("id"),
        EVENT_TYPE,
        Field("payload"),
        Field("reason"),
        time_field("quarantined_at"),
    ),
    ("id",),
)

LOAD_RUNS = Layout(
    "load_runs",
    (
        time_field("tick_dts"),
        Field("status"),
        *map(number_field, ("attempts", "taken_rows", "quarantined")),
    ),
    ("tick_dts",),
)
