"""Skew detection: find hot keys with more rows than a single task should process.

Detection uses a small sample, which only affects how rows are distributed across tasks. Every row is still
processed, and results do not depend on the sample.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Minimum number of rows per slice when splitting a hot key.
MIN_SLICE_ROWS_SETTING = "spark.strongroom.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 10_000

# Slices are hash-partitioned, so several per task balance the load. Above `_MANY_SLICES` tasks, use one per task.
_SLICES_PER_TASK = 4
_MANY_SLICES = 4096
_SAMPLES_PER_SLICE = 20


def task_count(spark: SparkSession) -> int:
    """Return the number of shuffle tasks: the larger of the shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def key_hash(key: Sequence[str]) -> Column:
    """Hash any number of key columns to one bigint. A collision only causes another key to be treated as hot."""
    return F.xxhash64(*key) if key else F.lit(0).cast("bigint")


def sample_for_skew(df: DataFrame) -> tuple[DataFrame, int] | None:
    """Return a sample of `df` and the number of sampled rows per slice, or None if all rows fit in one slice.

    The sample size scales with the task count, not the row count.
    """
    spark = df.sparkSession
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS))
    )
    row_count = df.count()
    if row_count <= min_slice_rows:
        return None
    num_tasks = task_count(spark)
    slice_rows = max(
        min_slice_rows,
        row_count // min(_SLICES_PER_TASK * num_tasks, max(num_tasks, _MANY_SLICES)),
    )
    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
    return df.sample(samples_per_slice / slice_rows, seed=0), samples_per_slice


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> dict[int, int]:
    """Return a mapping from `key_hash` to required slice count for each key that exceeds one slice."""
    skew_sample = sample_for_skew(df.select(key_hash(key).alias("code")))
    if skew_sample is None:
        return {}
    sample_df, samples_per_slice = skew_sample
    hot_key_counts = (
        sample_df.groupBy("code")
        .agg(F.count("*").alias("sampled"))
        .filter(F.col("sampled") > samples_per_slice)
    )
    return {
        row.code: row.sampled // samples_per_slice + 1
        for row in hot_key_counts.collect()
    }
