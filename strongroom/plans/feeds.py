"""Declarative definitions of Data Vault hubs, links and satellites.

Each definition determines the table's schema, its source events, the mapping from event to candidate row and
the validation rules. Expressions here read the `event_type` and `event` columns of a parsed staging row.
Hub keys are hashed from the event rather than looked up, so building candidate rows requires no joins.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.conversions import convert
from strongroom.functions.hashing import hash_diff, hash_key
from strongroom.functions.times import OPEN_END, timestamp_literal, utc_now
from strongroom.plans.events import event_text, event_time, event_value, has_key
from strongroom.plans.layouts import Field, Layout, hash_field, time_field

# Matches the record source that the scheduled load has always written.
DEFAULT_RECORD_SOURCE = "airflow_etl"

_REC_SRC = Field("rec_src", max_length=50)
_AUDIT_FIELDS = (time_field("load_dts"), _REC_SRC)
_TIMESTAMP = time_field("timestamp")
_CAST_ERRORS_BY_TYPE = {
    "bigint": "not_integer",
    "boolean": "not_boolean",
    "timestamp_ntz": "bad_timestamp",
}


@dataclass(frozen=True)
class Stamp:
    """Audit column values shared by all rows of a load."""

    load_time: datetime = field(default_factory=utc_now)
    record_source: str = DEFAULT_RECORD_SOURCE

    def __post_init__(self) -> None:
        if len(self.record_source) > _REC_SRC.max_length:
            raise ValueError(
                f"A record source has at most {_REC_SRC.max_length} characters"
            )


class ValidationRule(NamedTuple):
    """A check that reports the error code `problem` for the event field `field_name` when `broken` is true."""

    field_name: str
    problem: str
    broken: Column


class VaultTable(ABC):
    """An insert-only table loaded from events."""

    name: str
    hubs: tuple["Hub", ...]
    precedence: ClassVar[tuple[str, ...]] = ("id",)

    @property
    @abstractmethod
    def layout(self) -> Layout: ...

    @property
    @abstractmethod
    def event_keys(self) -> tuple[str, ...]:
        """The JSON keys that this table reads from an event."""

    @abstractmethod
    def takes(self) -> Column:
        """Return a predicate that matches this table's source events."""

    @abstractmethod
    def values(self) -> list[Column]:
        """Return the columns derived from the event, key columns first."""

    @abstractmethod
    def rules(self) -> list[ValidationRule]:
        """Return the validation rules for this table's source events."""

    @property
    def key(self) -> list[str]:
        return list(self.layout.key)

    def row_key(self) -> Column:
        """Concatenate a stored row's key columns into a single string."""
        return F.concat_ws(":", *self.key)

    def offered_key(self) -> Column:
        """Return the `row_key` of an event's candidate row."""
        return F.concat_ws(":", *self.values()[: len(self.key)])

    def stamps(self, stamp: Stamp) -> dict[str, Column]:
        """Return the metadata columns set at load time."""
        return {
            "load_dts": timestamp_literal(stamp.load_time),
            "rec_src": F.lit(stamp.record_source),
        }

    def offers(self, events_df: DataFrame) -> DataFrame:
        """Build candidate rows from `events_df`. Only the first row per key, by `precedence`, should be stored."""
        return events_df.filter(self.takes()).select(*self.values(), *self.precedence)


@dataclass(frozen=True)
class Hub(VaultTable):
    """A hub with one row per distinct raw business key string, loaded from any event that contains the key."""

    name: str
    hash_column: str
    business_key: Field

    hubs = ()
    # The raw key determines the whole row, so deduplication needs no ordering.
    precedence = ()

    @property
    def layout(self) -> Layout:
        fields = (hash_field(self.hash_column), self.business_key, *_AUDIT_FIELDS)
        return Layout(self.name, fields, (self.hash_column,))

    @property
    def event_keys(self) -> tuple[str, ...]:
        return (self.business_key.source,)

    def hash(self) -> Column:
        """Compute the hub hash key from the event's business key."""
        return hash_key(event_text(self.business_key.source)).alias(self.hash_column)

    def takes(self) -> Column:
        return has_key(self.business_key.source)

    def values(self) -> list[Column]:
        return [self.hash(), event_value(self.business_key)]

    def rules(self) -> list[ValidationRule]:
        key = self.business_key.source
        return [
            ValidationRule(key, "null_value", event_text(key).isNull()),
            *_build_value_rules(self.business_key),
        ]

    def offers(self, events_df: DataFrame) -> DataFrame:
        raw_keys_df = events_df.filter(self.takes()).select(
            event_text(self.business_key.source).alias("spelling")
        )
        return raw_keys_df.distinct().select(
            hash_key(F.col("spelling")).alias(self.hash_column),
            convert(F.col("spelling"), self.business_key.data_type).alias(
                self.business_key.name
            ),
        )


@dataclass(frozen=True)
class Link(VaultTable):
    """A link with one immutable row per event of a given type, keyed by event ID. Hub keys are nullable."""

    name: str
    hash_column: str
    event_type: str
    hubs: tuple[Hub, ...]
    facts: tuple[Field, ...] = ()

    time_column = "event_dts"

    @property
    def layout(self) -> Layout:
        hash_fields = [hash_field(table.hash_column) for table in (self, *self.hubs)]
        fields = (
            *hash_fields,
            *self.facts,
            time_field(self.time_column),
            *_AUDIT_FIELDS,
        )
        return Layout(self.name, fields, (self.hash_column,))

    @property
    def event_keys(self) -> tuple[str, ...]:
        fields = (*(hub.business_key for hub in self.hubs), *self.facts)
        return ("event_id", "timestamp", *(field.source for field in fields))

    def hash(self) -> Column:
        """Compute the link hash key from the event ID."""
        return hash_key(event_text("event_id")).alias(self.hash_column)

    def takes(self) -> Column:
        return F.col("event_type") == self.event_type

    def values(self) -> list[Column]:
        return [
            self.hash(),
            *(hub.hash() for hub in self.hubs),
            *map(event_value, self.facts),
            event_time().alias(self.time_column),
        ]

    def rules(self) -> list[ValidationRule]:
        return [
            ValidationRule("event_id", "missing", event_text("event_id").isNull()),
            *_build_value_rules(_TIMESTAMP, *self.facts),
        ]


@dataclass(frozen=True)
class Satellite(VaultTable):
    """A satellite with one open-ended row per hub key and distinct attribute set. Loads never end-date rows.

    `needs_time` makes `valid_from` mandatory, and `needs_hub_row` makes the hub key a foreign key.
    """

    name: str
    event_type: str
    hub: Hub
    attributes: tuple[Field, ...]
    needs_time: bool = False
    needs_hub_row: bool = False

    time_column = "valid_from"

    @property
    def hubs(self) -> tuple[Hub, ...]:
        return (self.hub,)

    @property
    def attribute_names(self) -> list[str]:
        return [attribute.name for attribute in self.attributes]

    @property
    def layout(self) -> Layout:
        key = (self.hub.hash_column, "hash_diff")
        validity_fields = (
            time_field(self.time_column),
            time_field("valid_to"),
            Field("is_active", "boolean"),
        )
        return Layout(
            self.name, (*map(hash_field, key), *self.attributes, *validity_fields), key
        )

    @property
    def event_keys(self) -> tuple[str, ...]:
        return (
            "timestamp",
            *self.hub.event_keys,
            *(attribute.source for attribute in self.attributes),
        )

    def takes(self) -> Column:
        return F.col("event_type") == self.event_type

    def values(self) -> list[Column]:
        return [
            self.hub.hash(),
            hash_diff(
                *(event_text(attribute.source) for attribute in self.attributes)
            ).alias("hash_diff"),
            *map(event_value, self.attributes),
            event_time().alias(self.time_column),
        ]

    def rules(self) -> list[ValidationRule]:
        rules = [
            ValidationRule(self.hub.business_key.source, "missing", ~self.hub.takes())
        ]
        if self.needs_time:
            rules.append(
                ValidationRule("timestamp", "missing", event_text("timestamp").isNull())
            )
        return rules + _build_value_rules(_TIMESTAMP, *self.attributes)

    def stamps(self, stamp: Stamp) -> dict[str, Column]:
        return {"valid_to": timestamp_literal(OPEN_END), "is_active": F.lit(True)}


def group_by_load_order(tables: Sequence[VaultTable]) -> list[list[VaultTable]]:
    """Group tables into hubs, then links, then satellites, so that readers never see a row before its hub row."""
    return [
        [table for table in tables if isinstance(table, table_type)]
        for table_type in (Hub, Link, Satellite)
    ]


def _build_value_rules(*fields: Field) -> list[ValidationRule]:
    """Build data type and maximum length checks for the non-null values of `fields`."""
    rules = []
    for column in fields:
        raw_value = event_text(column.source)
        if column.max_length is not None:
            rules.append(
                ValidationRule(
                    column.source, "too_long", F.length(raw_value) > column.max_length
                )
            )
        if column.data_type != "string":
            cast_failed = (
                raw_value.isNotNull() & convert(raw_value, column.data_type).isNull()
            )
            rules.append(
                ValidationRule(
                    column.source, _CAST_ERRORS_BY_TYPE[column.data_type], cast_failed
                )
            )
    return rules
