"""Views over the stage: typed events, backlog, schema drift and lateness."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.json_text import parse_object_entries
from strongroom.functions.times import seconds_between
from strongroom.operators.lookup import lookup
from strongroom.operators.ordering import SkewAwareWindow, running_max
from strongroom.operators.ranks import exact_median
from strongroom.plans.events import (
    EVENT_FIELDS_BY_TYPE,
    event_text,
    event_time,
    event_value,
    with_parsed_event,
)
from strongroom.plans.layouts import APP_EVENTS
from strongroom.plans.model import LOAD_INTERVAL


def parse_typed_events(stage: DataFrame, event_type: str) -> DataFrame:
    """Parse staged events of `event_type` into typed columns. Values that can't be cast become null."""
    fields_by_name = {field.name: field for field in APP_EVENTS.fields}
    fields = [fields_by_name[name] for name in EVENT_FIELDS_BY_TYPE[event_type]]
    keys = ("event_id", "timestamp", *(field.source for field in fields))
    return with_parsed_event(
        stage.filter(F.col("event_type") == event_type), keys=keys
    ).select(
        "id",
        event_text("event_id"),
        event_time().alias("event_dts"),
        *map(event_value, fields)
    )


def summarize_backlog(stage: DataFrame) -> DataFrame:
    """Return a single-row summary of pending stage rows without reading payloads."""
    is_pending = ~F.col("is_processed")
    return stage.agg(
        (F.count_if(is_pending) > 0).alias("has_pending"),
        F.count_if(is_pending).alias("pending_rows"),
        F.min(F.when(is_pending, F.col("id"))).alias("first_id"),
        F.max(F.when(is_pending, F.col("id"))).alias("last_id"),
        F.min(F.when(is_pending, F.col("load_dts"))).alias("oldest_load_dts"),
        F.count_if(F.col("is_processed").isNull()).alias("unflagged_rows"),
    )


def profile_payload_keys(stage: DataFrame) -> DataFrame:
    """Count occurrences of each top-level key and JSON type per event type, including undeclared keys."""
    events = stage.withColumn("type", F.struct("event_type"))
    key_stats = (
        events.select("type", "id", F.inline(parse_object_entries(F.col("payload"))))
        .groupBy("type", "key_name", "json_type")
        .agg(
            F.count("*").alias("row_count"),
            F.min("id").alias("first_id"),
            F.max("string_length").alias("max_length"),
        )
    )
    totals = events.groupBy("type").agg(F.count("*").alias("type_rows"))
    share = (F.col("row_count") / F.col("type_rows")).alias("share")
    return lookup(key_stats, totals, "type", keys_like=events).select(
        "type.event_type",
        "key_name",
        "json_type",
        "row_count",
        "first_id",
        share,
        "max_length",
    )


def compute_daily_lateness(
    stage: DataFrame, late_threshold: timedelta = LOAD_INTERVAL
) -> DataFrame:
    """Compute ingestion latency and out-of-order event counts per load date and event type."""
    delays = stage.dropna(subset=["event_dts", "load_dts"]).select(
        "id",
        "event_dts",
        F.struct(F.col("load_dts").cast("date").alias("load_date"), "event_type").alias(
            "group"
        ),
        seconds_between(F.col("event_dts"), F.col("load_dts")).alias("delay"),
    )
    daily_stats = (
        SkewAwareWindow.of(delays, [], ["id"])
        .scan(delays, latest_so_far=running_max("event_dts"))
        .groupBy("group")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("delay") < 0).alias("early_rows"),
            F.count_if(F.col("delay") > late_threshold.total_seconds()).alias(
                "late_rows"
            ),
            F.count_if(F.col("event_dts") < F.col("latest_so_far")).alias(
                "out_of_order_rows"
            ),
            F.max("delay").alias("max_delay"),
        )
    )
    return daily_stats.join(exact_median(delays, "group", "delay"), "group").select(
        "group.*",
        "row_count",
        "early_rows",
        "late_rows",
        "out_of_order_rows",
        F.col("median").alias("median_delay"),
        "max_delay",
    )
