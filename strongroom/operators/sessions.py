"""Sessionization: group each key's events into sessions, splitting wherever inactivity exceeds a gap.

Events in the same gap-sized time bucket always belong to the same session, so they are first pre-aggregated into
a *span*. With a 30-minute gap, a key has at most 48 spans per day regardless of its event count, so the window
that merges spans is safe even for hot keys. An existing session is also a span, so new events are merged into
existing sessions in the same way.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.times import time_bucket

SESSION_GAP = timedelta(minutes=30)


def aggregate_event_spans(
    events: DataFrame, key: str, time: str, gap: timedelta, **measures: Column
) -> DataFrame:
    """Aggregate events into one span per key and time bucket, with `session_start`, `session_end` and `measures`."""
    return (
        events.groupBy(key, time_bucket(F.col(time), gap).alias("_stretch"))
        .agg(
            F.min(time).alias("session_start"),
            F.max(time).alias("session_end"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .drop("_stretch")
    )


def merge_spans(
    spans: DataFrame, key: str, gap: timedelta, **measures: Column
) -> DataFrame:
    """Merge spans that overlap or are at most `gap` apart into sessions. `session_no` starts at 1 for each key."""
    window = Window.partitionBy(key).orderBy("session_start")
    session_expiry = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(gap)
    new_session_flag = F.when(F.col("session_start") <= session_expiry, 0).otherwise(1)
    return (
        spans.withColumn("_opens", new_session_flag)
        .withColumn("session_no", F.sum("_opens").over(window))
        .groupBy(key, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
    )
