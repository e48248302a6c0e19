"""Incremental sessionization and login conversion that handle out-of-order logins and actions."""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.hashing import hash_key
from strongroom.functions.times import time_bucket
from strongroom.ingest.messages import filter_loadable_messages
from strongroom.operators.lookup import lookup
from strongroom.operators.sessions import (
    SESSION_GAP,
    aggregate_event_spans,
    merge_spans,
)
from strongroom.operators.temporal import count_following_events
from strongroom.plans.events import ACTION, LOGIN, event_text
from strongroom.plans.layouts import (
    ARRIVAL_ORDER,
    EVENT_TYPE,
    Field,
    Layout,
    hash_field,
    number_field,
    time_field,
)
from strongroom.plans.model import HUB_USER
from strongroom.sources.scratch import materialize
from strongroom.sources.state import (
    DayPartitionedTable,
    UpsertTable,
    epoch_day,
    get_count_and_day_filter,
)
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming.job import StreamJob

_EVENTS = Layout(
    "events",
    (
        EVENT_TYPE,
        hash_field("event_hk"),
        hash_field("user_hk"),
        time_field("event_dts"),
        Field("is_purchase", "boolean"),
    ),
    ("event_type", "event_hk"),
)


class _JourneyJob(StreamJob):
    """Base job that logs logins and actions, deduplicated by first arrival, and upserts the affected result rows."""

    layout: Layout

    def __init__(self, warehouse: Warehouse, span: timedelta = SESSION_GAP):
        super().__init__(warehouse)
        self.span = span
        self.events = DayPartitionedTable(
            self.spark, f"{self.path}/events", _EVENTS, epoch_day("event_dts")
        )
        self.result = UpsertTable(
            self.spark,
            f"{self.path}/{self.layout.name}",
            self.layout,
            day=self.result_day(),
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        events = filter_loadable_messages(messages).filter(
            F.col("event_type").isin(LOGIN, ACTION)
        )
        return events.filter(HUB_USER.takes() & F.col("event_dts").isNotNull()).select(
            "event_type",
            hash_key(event_text("event_id")).alias("event_hk"),
            HUB_USER.hash(),
            "event_dts",
            (~_is_login() & event_text("action_type").eqNullSafe("purchase")).alias(
                "is_purchase"
            ),
            *ARRIVAL_ORDER,
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        self.events.append_absent(batch_df, ARRIVAL_ORDER)
        self.result.follow(self.events, self.changes_for)
        self.events.fold()

    def read(self) -> DataFrame:
        return self.result.read()

    @abstractmethod
    def result_day(self) -> Column:
        """Return the expression that assigns a result row to one or more day partitions."""

    @abstractmethod
    def changes_for(self, new_events: DataFrame) -> DataFrame:
        """Compute the changes to the result table caused by newly logged events."""


class UserSessions(_JourneyJob):
    """User sessions, split at inactivity gaps longer than `span`. A late event may extend one or merge two."""

    name = "user_sessions"
    layout = Layout(
        "sessions",
        (
            hash_field("user_hk"),
            time_field("session_start"),
            time_field("session_end"),
            number_field("logins"),
            number_field("actions"),
        ),
        ("user_hk", "session_start"),
    )

    def result_day(self) -> Column:
        """Assign a session to every day it spans.

        Sessions only grow, so a change is written to every partition that holds an earlier version.
        """
        return F.explode(
            F.sequence(epoch_day("session_start"), epoch_day("session_end"))
        )

    def changes_for(self, new_events: DataFrame) -> DataFrame:
        spans = aggregate_event_spans(
            new_events,
            "user_hk",
            "event_dts",
            self.span,
            logins=F.count_if(_is_login()),
            actions=F.count_if(~_is_login()),
        )
        existing_df = self._sessions_within_reach(new_events)
        merged_df = merge_spans(
            spans.unionByName(
                existing_df.withColumn("stored_start", F.col("session_start")),
                allowMissingColumns=True,
            ),
            "user_hk",
            self.span,
            logins=F.sum("logins"),
            actions=F.sum("actions"),
            stored_starts=F.collect_list("stored_start"),
            is_changed=F.bool_or(F.col("stored_start").isNull()),
        )
        # A changed session replaces the existing sessions merged into it; those with a different start get tombstones.
        return (
            merged_df.filter("is_changed")
            .withColumn(
                "start",
                F.explode(F.array_union(F.array("session_start"), "stored_starts")),
            )
            .withColumns(
                {
                    "is_deleted": F.col("start") != F.col("session_start"),
                    "session_start": F.col("start"),
                }
            )
        )

    def _sessions_within_reach(self, new_events: DataFrame) -> DataFrame:
        event_count, day_filter = get_count_and_day_filter(
            new_events, "event_dts", self.span
        )
        users = new_events.select("user_hk").distinct()
        return self.result.read(
            day_filter,
            lambda df: lookup(
                df, users, "user_hk", "left_semi", table_rows=event_count
            ),
        )


class LoginConversions(_JourneyJob):
    """Counts the user's purchases within `span` after each login, regardless of arrival order."""

    name = "login_conversions"
    layout = Layout(
        "conversions",
        (
            hash_field("login_hk"),
            hash_field("user_hk"),
            time_field("login_dts"),
            number_field("purchases"),
            time_field("first_purchase_dts"),
        ),
        ("login_hk",),
    )

    def result_day(self) -> Column:
        return epoch_day("login_dts")

    def changes_for(self, new_events: DataFrame) -> DataFrame:
        """Recompute conversions for the logins close in time to a new login or purchase.

        With time buckets of length `span`, an event can affect logins in its own bucket and the previous one.
        Recomputing those logins requires purchases up to and including the next bucket.
        """
        is_relevant = _is_login() | F.col("is_purchase")
        bucket = time_bucket(F.col("event_dts"), self.span)
        relevant_events = new_events.filter(is_relevant)
        nearby_buckets = (
            relevant_events.withColumn("shift", F.explode(F.lit([-1, 0, 1])))
            .groupBy("user_hk", (bucket + F.col("shift")).alias("stretch"))
            .agg((F.min("shift") <= 0).alias("is_recounted"))
        )
        event_count, day_filter = get_count_and_day_filter(
            relevant_events, "event_dts", 2 * self.span
        )
        log_df = (
            self.events.read_days(day_filter)
            .filter(is_relevant)
            .select(*_EVENTS.columns, bucket.alias("stretch"))
        )
        nearby_events = lookup(
            log_df,
            nearby_buckets,
            ["user_hk", "stretch"],
            "inner",
            table_rows=3 * event_count,
        )
        nearby_events = materialize(
            nearby_events.filter("is_purchase OR is_recounted"), "conversions"
        )
        conversions = count_following_events(
            nearby_events.filter(_is_login()),
            nearby_events.filter("is_purchase"),
            "user_hk",
            time="event_dts",
            anchor_id="event_hk",
            within=self.span,
        )
        return conversions.toDF(*self.layout.columns)


def _is_login() -> Column:
    return F.col("event_type") == LOGIN
