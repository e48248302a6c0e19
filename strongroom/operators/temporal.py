"""Temporal joins implemented as a single ordered pass over both inputs instead of a pairwise comparison."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.operators.ordering import (
    SkewAwareWindow,
    running_max,
    running_sum,
    reverse_running_min,
)

# Number of tiebreaker values, so that even rows with the same key and timestamp can be split across slices.
_TURNS = 1 << 20
# Up to this many versions in total, comparing each fact with every version of its key is cheaper than a shuffle.
_MAX_BROADCAST_VERSIONS = 256


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    *,
    time: str,
    fact_id: str,
    since: Sequence[str]
) -> DataFrame:
    """Add a `version` struct to each fact, holding the row of `versions` in effect for its key at its `time`.

    `since` lists the effective-from column, followed by tiebreaker columns where the greatest value takes precedence.
    `version` is null if no version was in effect yet. Null keys and timestamps never match.
    """
    attribute_cols = [
        name for name in versions.columns if name != key and name not in since
    ]
    version_starts = versions.dropna(subset=[key, since[0]]).select(
        key,
        F.col(since[0]).alias(time),
        F.lit(-1).alias("_turn"),
        F.struct(*since, *attribute_cols).alias("_begun"),
    )
    if versions.count() <= _MAX_BROADCAST_VERSIONS:
        return _join_intervals(facts, version_starts, key, time)
    probe_df = facts.withColumn("_turn", F.pmod(F.hash(fact_id), F.lit(_TURNS)))
    timeline = probe_df.unionByName(version_starts, allowMissingColumns=True)
    filled_df = SkewAwareWindow.of(timeline, [key], [time, "_turn"]).scan(
        timeline, version=running_max("_begun")
    )
    return filled_df.filter(F.col("_begun").isNull()).select(*facts.columns, "version")


def _join_intervals(
    facts: DataFrame, version_starts: DataFrame, key: str, time: str
) -> DataFrame:
    """Broadcast a small set of versions as validity intervals to avoid shuffling the facts."""
    valid_to = F.lead(time).over(Window.partitionBy(key).orderBy("_begun"))
    intervals = version_starts.select(key, time, valid_to, "_begun").toDF(
        "_key", "_from", "_until", "version"
    )
    has_started = (F.col(key) == F.col("_key")) & (F.col("_from") <= F.col(time))
    not_ended = F.col("_until").isNull() | (F.col(time) < F.col("_until"))
    return facts.join(F.broadcast(intervals), has_started & not_ended, "left").select(
        *facts.columns, "version"
    )


def count_following_events(
    anchors: DataFrame,
    events: DataFrame,
    key: str,
    *,
    time: str,
    anchor_id: str,
    within: timedelta
) -> DataFrame:
    """For each anchor, count the `events` with the same key from its `time` to `time + within`, inclusive.

    Returns the anchor's ID, key and time, plus `matches` and `first_match`, the time of the earliest matching event.
    Each anchor reads a running event count at both ends of its interval, so the cost does not grow with the
    number of matches. Anchor IDs must be unique, and keys and timestamps must not be null.
    """
    tiebreaker = F.pmod(F.hash(anchor_id), F.lit(_TURNS)) + 1
    interval_bounds = F.array(
        F.struct(F.col(time).alias("_at"), (-tiebreaker).alias("_turn")),
        F.struct((F.col(time) + F.lit(within)).alias("_at"), tiebreaker.alias("_turn")),
    )
    timeline = anchors.select(anchor_id, key, F.inline(interval_bounds)).unionByName(
        events.select(key, F.col(time).alias("_at"), F.lit(0).alias("_turn")),
        allowMissingColumns=True,
    )
    is_event = F.col("_turn") == 0
    cumulative_df = SkewAwareWindow.of(timeline, [key], ["_at", "_turn"]).scan(
        timeline,
        seen=running_sum(is_event.cast("bigint")),
        upcoming=reverse_running_min(F.when(is_event, F.col("_at"))),
    )
    match_count = F.max("seen") - F.min("seen")
    return (
        cumulative_df.filter(~is_event)
        .groupBy(anchor_id, key)
        .agg(
            F.min("_at").alias(time),
            match_count.alias("matches"),
            F.when(match_count > 0, F.min("upcoming")).alias("first_match"),
        )
    )
