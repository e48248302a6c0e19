"""Approximate aggregations using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.times import seconds_between, week_start
from strongroom.operators.stacking import union_with_label
from strongroom.plans.events import event_text, with_parsed_event
from strongroom.plans.feeds import Link

# 2^14 registers: 8 KB per daily sketch and a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Enough counters to keep each key's count error below 0.1% of the total row count.
_MAX_TRACKED_KEYS = 3_000
# Pre-merge sketches in this many groups so that no single task has to merge every partition's sketch.
_MERGE_GROUPS = 256


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and a HyperLogLog sketch of users for each day."""
    return events.groupBy(F.col("event_dts").cast("date").alias("day")).agg(
        F.count("*").alias("link_rows"),
        F.hll_sketch_agg("user_hk", _HLL_LOG_REGISTERS).alias("sketch"),
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per day, week and month by merging the daily sketches."""
    period_starts = {
        "day": F.col("day"),
        "week": F.trunc("day", "week"),
        "month": F.trunc("day", "month"),
    }
    periods = F.array(
        *(
            F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
            for grain, start in period_starts.items()
        )
    )
    return (
        sketches.select(F.inline(periods), "link_rows", "sketch")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("link_rows").alias("link_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users_estimate"),
        )
    )


def estimate_delay_quantiles(links: dict[Link, DataFrame]) -> DataFrame:
    """Estimate percentiles of event-to-load latency, in seconds, per link and load week."""
    timestamps = union_with_label(
        "link_table",
        {link.name: df.select("event_dts", "load_dts") for link, df in links.items()},
    )
    delay = seconds_between(F.col("event_dts"), F.col("load_dts"))
    return (
        timestamps.dropna()
        .groupBy("link_table", week_start(F.col("load_dts")).alias("load_week"))
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx(delay, [0.5, 0.95, 0.99], _QUANTILE_ACCURACY).alias(
                "at"
            ),
        )
        .selectExpr(
            "link_table",
            "load_week",
            "row_count",
            "at[0] AS p50",
            "at[1] AS p95",
            "at[2] AS p99",
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: list[str], min_share: float = 0.01
) -> DataFrame:
    """Find values that make up at least `min_share` of a column's non-null rows, using a frequent-items sketch.

    The threshold is lowered to 75% of `min_share` to allow for sketch error.
    """
    threshold = 0.75 * min_share
    return (
        df.unpivot([], columns, "key_column", "hash_key")
        .dropna()
        .groupBy("key_column", F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)))
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(hash_key, {_MAX_TRACKED_KEYS}) AS sketch"),
        )
        .groupBy("key_column")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_KEYS}) AS sketch"),
        )
        .selectExpr(
            "key_column",
            "total_rows",
            f"inline(approx_top_k_estimate(sketch, {_MAX_TRACKED_KEYS}))",
        )
        .filter(F.col("count") >= threshold * F.col("total_rows"))
        .selectExpr(
            "key_column", "item AS hash_key", "count AS rows_estimate", "total_rows"
        )
    )


def count_staged_link_keys(staged_events: DataFrame, link: Link) -> DataFrame:
    """Count staged rows per link hash key, without applying validation rules."""
    events = with_parsed_event(
        staged_events.filter(link.takes()), keys=("event_id",)
    ).filter(event_text("event_id").isNotNull())
    return events.groupBy(link.hash()).agg(F.count("*").alias("stage_rows"))
