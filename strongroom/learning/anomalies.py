"""Detect outages, traffic spikes and replay storms in hourly event arrivals.

A *series* is an (event type, platform) pair. Its baseline is estimated only from days close to its typical daily
total (`is_ordinary`), so even a long incident doesn't distort it. The expected count is the median per hour of day,
computed separately for weekdays and weekends, and noise is estimated by the median absolute deviation (MAD). Counts
are compared after an Anscombe transform, which gives a steady source a standard deviation of about 1 at any volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.hashing import hash_key
from strongroom.functions.times import hour_start
from strongroom.operators.keys import first_per_key
from strongroom.operators.stacking import union_with_label
from strongroom.plans.events import (
    ACTION,
    EVENT_FIELDS_BY_TYPE,
    LOGIN,
    event_text,
    with_parsed_event,
)
from strongroom.plans.model import HUB_PLATFORM
from strongroom.sources.scratch import materialize

_OTHER_TYPE = "OTHER"
_SERIES_KEY = ("event_type", "platform_hk")
# Ratio of the MAD to the standard deviation for a normal distribution.
_MAD_SCALE_FACTOR = 0.6745
# Minimum number of baseline days and typical daily events for a series to count as established.
_ESTABLISHED_DAYS, _ESTABLISHED_EVENTS = 7, 5


def count_hourly_arrivals(
    stage: DataFrame, logins: DataFrame, actions: DataFrame
) -> DataFrame:
    """Count first arrivals (`events`) and staged duplicates (`replays`) per series and hour with traffic.

    The link tables retain more history than the stage. An event present in both is counted once.
    """
    staged = with_parsed_event(
        stage, keys=("event_id", *HUB_PLATFORM.event_keys)
    ).select(
        F.when(F.col("event_type").isin(*EVENT_FIELDS_BY_TYPE), F.col("event_type"))
        .otherwise(_OTHER_TYPE)
        .alias("event_type"),
        F.coalesce(hash_key(event_text("event_id")), F.col("id").cast("string")).alias(
            "event_hk"
        ),
        HUB_PLATFORM.hash(),
        "load_dts",
        F.lit(1).alias("staged"),
    )
    links_by_type = {
        LOGIN: logins.selectExpr(
            "login_hk AS event_hk", "platform_hk", "load_dts", "0 AS staged"
        ),
        ACTION: actions.selectExpr("action_hk AS event_hk", "load_dts", "0 AS staged"),
    }
    arrivals = (
        materialize(staged, "sightings")
        .unionByName(union_with_label("event_type", links_by_type))
        .dropna(subset=["load_dts"])
    )
    first_arrivals = first_per_key(
        arrivals, ["event_type", "event_hk"], ["load_dts", "staged", "platform_hk"]
    )
    # Count every staged row as a replay, then subtract those that are an event's first arrival.
    increments = arrivals.selectExpr(
        *_SERIES_KEY, "load_dts", "0 AS events", "staged AS replays"
    ).unionByName(
        first_arrivals.selectExpr(
            *_SERIES_KEY, "load_dts", "1 AS events", "-staged AS replays"
        )
    )
    return increments.groupBy(
        *_SERIES_KEY, hour_start(F.col("load_dts")).alias("hour_start")
    ).agg(
        F.sum("events").alias("events"),
        F.sum("replays").alias("replays"),
        (F.max("replays") > 0).alias("in_stage"),
    )


def flag_anomalies(
    arrivals: DataFrame, z_threshold: float = 4.0, ratio_threshold: float = 2.0
) -> DataFrame:
    """Return expected counts, deviation scores and a `verdict` for every series and hour.

    An hour is anomalous if it differs from the baseline by `z_threshold` standard deviations and by a factor of
    `ratio_threshold`. Consecutive empty hours are also tested together, to detect outages in low-volume series
    where no single hour is significant.
    """
    hourly = _with_daily_baseline(
        _fill_missing_hours(materialize(arrivals, "arrivals")), ratio_threshold
    )
    series_window = Window.partitionBy(*_SERIES_KEY)
    seasonal_window = Window.partitionBy(
        *_SERIES_KEY, _is_weekend(), F.hour("hour_start")
    )

    def mask_outlier_days(value: Column) -> Column:
        return F.when(F.col("is_ordinary"), value)

    for metric in ("events", "replays"):
        expected = F.coalesce(
            F.median(mask_outlier_days(F.col(metric))).over(seasonal_window), F.lit(0.0)
        )
        residual = _anscombe_transform(F.col(metric)) - _anscombe_transform(
            F.col(f"expected_{metric}")
        )
        sigma = F.greatest(
            F.median(mask_outlier_days(F.abs(residual))).over(series_window)
            / _MAD_SCALE_FACTOR,
            F.lit(1.0),
        )
        hourly = hourly.withColumn(f"expected_{metric}", expected).withColumn(
            f"{metric}_deviation", residual / sigma
        )

    is_empty = F.col("events") == 0
    baseline_days = F.count_if("is_ordinary").over(series_window) / 24
    is_established = (baseline_days >= _ESTABLISHED_DAYS) & (
        F.col("usual_day") >= _ESTABLISHED_EVENTS
    )
    rate = F.when(
        is_established, F.avg(mask_outlier_days(F.col("events"))).over(seasonal_window)
    )
    hourly = hourly.withColumns(
        {
            "rate": rate,
            "silence": F.count_if(~is_empty).over(series_window.orderBy("hour_start")),
        }
    )
    expected_in_gap = F.sum(F.when(is_empty, F.col("rate"))).over(
        Window.partitionBy(*_SERIES_KEY, "silence")
    )

    def is_spike(metric: str) -> Column:
        return (F.col(f"{metric}_deviation") >= z_threshold) & (
            F.col(metric) >= ratio_threshold * F.col(f"expected_{metric}")
        )

    is_drop = (F.col("events_deviation") <= -z_threshold) & (
        ratio_threshold * F.col("events") <= F.col("expected_events")
    )
    # A Poisson count with mean n has a standard deviation of sqrt(n).
    is_outage = is_drop | (is_empty & (F.sqrt(expected_in_gap) >= z_threshold))
    verdict = (
        F.when(is_spike("replays"), "replay_storm")
        .when(is_spike("events"), "flood")
        .when(is_outage, "outage")
    )
    return hourly.withColumn("verdict", verdict.otherwise("normal")).drop(
        "usual_day", "is_ordinary", "rate", "silence"
    )


def _is_weekend() -> Column:
    return F.weekday("hour_start") >= 5


def _with_daily_baseline(hourly: DataFrame, ratio_threshold: float) -> DataFrame:
    """Add `usual_day`, the upper quartile of nonzero daily totals, and `is_ordinary`, which flags days close to it."""
    daily_total = F.col("day_total")
    baseline = F.col("usual_day")
    day_window = Window.partitionBy(*_SERIES_KEY, F.col("hour_start").cast("date"))
    upper_quartile = F.percentile(F.nullif(daily_total, F.lit(0)), 0.75).over(
        Window.partitionBy(*_SERIES_KEY, _is_weekend())
    )
    return (
        hourly.repartition(*_SERIES_KEY)
        .withColumn("day_total", F.sum("events").over(day_window))
        .withColumn("usual_day", upper_quartile)
        .withColumn(
            "is_ordinary",
            daily_total.between(
                baseline / ratio_threshold**2, baseline * ratio_threshold
            ),
        )
        .drop("day_total")
    )


def _fill_missing_hours(arrivals: DataFrame) -> DataFrame:
    """Zero-fill missing hours up to the latest hour across all series, so that a series that stops can be detected.

    Only the stage retains replays, so replay counts are null before its first hour.
    """
    one_hour = F.lit(timedelta(hours=1))
    next_hour = F.lead("hour_start").over(
        Window.partitionBy(*_SERIES_KEY).orderBy("hour_start")
    )
    bounds = {
        "until": F.coalesce(
            next_hour - one_hour, arrivals.agg(F.max("hour_start")).scalar()
        ),
        "stage_start": arrivals.filter("in_stage").agg(F.min("hour_start")).scalar(),
    }
    return (
        arrivals.withColumns(bounds)
        .withColumn("hour", F.explode(F.sequence("hour_start", "until", one_hour)))
        .selectExpr(
            *_SERIES_KEY,
            "hour AS hour_start",
            "if(hour = hour_start, events, 0) AS events",
            "if(hour >= stage_start, if(hour = hour_start, replays, 0), NULL) AS replays",
        )
    )


def _anscombe_transform(count: Column) -> Column:
    return 2 * F.sqrt(count + 3 / 8)
