"""Builders for synthetic test events, messages and tables."""

import hashlib
import json
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strongroom.plans.layouts import (
    APP_EVENTS,
    CONSUMER_OFFSETS,
    MESSAGE_REPAIRS,
    STG_EVENTS,
    TOPIC_MESSAGES,
)
from strongroom.plans.model import ALL_TABLES

VAULT_TABLE_SPECS = tuple(table.layout for table in ALL_TABLES)
INPUT_TABLE_SPECS = (
    APP_EVENTS,
    TOPIC_MESSAGES,
    CONSUMER_OFFSETS,
    STG_EVENTS,
    *VAULT_TABLE_SPECS,
    MESSAGE_REPAIRS,
)
START = datetime(2024, 1, 1, 10)


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def md5(value: object) -> str:
    return hashlib.md5(str(value).encode()).hexdigest()


def event(
    event_id: str | None, event_type: str, minutes: float = 0, /, **fields: object
) -> dict:
    return {
        "event_id": event_id,
        "event_type": event_type,
        "timestamp": f"{at(minutes).isoformat()}+00:00",
        **fields,
    }


def login(event_id: str, minutes: float = 0, /, **fields: object) -> dict:
    return event(
        event_id, "LOGIN", minutes, **{"user_id": 7, "platform": "Slate", **fields}
    )


def action(event_id: str, minutes: float = 0, /, **fields: object) -> dict:
    defaults = {
        "user_id": 7,
        "content_id": 1000,
        "action_type": "click",
        "action_value": "0.25",
    }
    return event(event_id, "ACTION", minutes, **{**defaults, **fields})


def profile(
    event_id: str | None, minutes: float, level: str | None, /, **fields: object
) -> dict:
    defaults = {"user_id": 7, "subscription_level": level, "city": "Oslo"}
    return event(event_id, "PROFILE_UPDATE", minutes, **{**defaults, **fields})


def platform_update(
    event_id: str, minutes: float, version: str, /, **fields: object
) -> dict:
    defaults = {"platform": "Kiosk", "version": version, "is_stable": True}
    return event(event_id, "PLATFORM_UPDATE", minutes, **{**defaults, **fields})


def without_key(fields: dict, key: str) -> dict:
    return {name: value for name, value in fields.items() if name != key}


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame via Arrow to avoid starting Python workers in tests."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_stage_df(
    spark: SparkSession,
    events: Iterable[dict],
    first_id: int = 1,
    processed: bool = False,
) -> DataFrame:
    rows = (
        (
            row_id,
            payload.get("event_type"),
            json.dumps(payload),
            None,
            at(row_id),
            processed,
        )
        for row_id, payload in enumerate(events, first_id)
    )
    return make_df(spark, STG_EVENTS.schema, rows)


def make_messages_df(
    spark: SparkSession, events: Iterable[dict | bytes | None], first_offset: int = 0
) -> DataFrame:
    """Create a DataFrame of topic messages in the given arrival order, alternating between two partitions."""
    rows = (
        (
            offset % 2,
            offset,
            at(offset),
            json.dumps(payload).encode() if isinstance(payload, dict) else payload,
        )
        for offset, payload in enumerate(events, first_offset)
    )
    return make_df(spark, TOPIC_MESSAGES.schema, rows)


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Convert rows to a multiset, rounding doubles to ten significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or "*").collect()
    return Counter(
        tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the file scan's output row count. The plan must not contain shuffles."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for spec in INPUT_TABLE_SPECS:
        connection.read_parquet(f"{data_dir}/{spec.name}.parquet").create_view(
            spec.name
        )
    return connection
