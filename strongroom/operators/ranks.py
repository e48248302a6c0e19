"""Exact rank statistics for groups too large to process in a single task, as Spark's `median` would."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.operators.ordering import SkewAwareWindow, following, running_sum, total


def exact_median(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the exact `median` of a non-null column per key, averaging the two middle values for an even count.

    Rows are first aggregated into value counts. A distinct value is a middle value if at most half of the rows
    fall on either side of it.
    """
    value_counts = df.groupBy(key, value_col).agg(F.count("*").alias("copies"))
    cumulative_df = SkewAwareWindow.of(df, [key], [value_col]).scan(
        value_counts, up_to=running_sum("copies"), size=total("copies")
    )
    middle_df = cumulative_df.filter(
        "2 * (up_to - copies) <= size AND 2 * up_to >= size"
    )
    return middle_df.groupBy(key).agg(F.avg(value_col).alias("median"))


def first_available_ranks(
    used_ranks: DataFrame, key: list[str], num_ranks: int
) -> DataFrame:
    """Return the lowest `num_ranks` ranks per key, starting at 1, that are not among its distinct `place` values.

    The n-th free rank is n plus the number of used ranks below it, so it can be computed from the gap containing it.
    """
    gaps = SkewAwareWindow.of(used_ranks, key, ["place"]).scan(
        used_ranks, so_far=running_sum(F.lit(1)), next_place=following("place")
    )
    n, used_count = F.col("n"), F.col("so_far")
    free_below = F.col("place") - used_count
    free_below_next = F.coalesce(F.col("next_place") - used_count - 1, F.lit(num_ranks))
    in_next_gap = (n > free_below) & (n <= free_below_next)
    in_leading_gap = (used_count == 1) & (n <= free_below)
    return (
        gaps.filter((used_count == 1) | (free_below < num_ranks))
        .withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(num_ranks))))
        .filter(in_next_gap | in_leading_gap)
        .select(
            *key, F.when(in_leading_gap, n).otherwise(n + used_count).alias("place")
        )
    )
