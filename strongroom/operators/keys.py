"""Primary key enforcement: deduplication by key and detection of keys that already exist."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.operators.bloom import (
    equivalent_row_count,
    required_blocks,
    build_filter,
    probe_filter,
)
from strongroom.operators.lookup import fits_broadcast, max_broadcast_rows
from strongroom.operators.stacking import union_all
from strongroom.sources.scratch import materialize

# Beyond this many scans of the existing keys, shuffling them once is cheaper.
_MOST_SCANS = 16


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order` (nulls first), using partial aggregation before the shuffle."""
    return _select_row_per_key(rows, key, order, F.min_by)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order` (nulls first)."""
    return _select_row_per_key(rows, key, order, F.max_by)


def prefilter_existing_keys(
    existing_df: DataFrame, incoming_df: DataFrame, key: Sequence[str], at_most: int
) -> DataFrame:
    """Prefilter the unique keys of a large `existing_df` for an anti-join with up to `at_most` incoming rows.

    The existing table grows without bound, and it is the only side that an anti-join can broadcast. Instead, the
    incoming keys are broadcast to find their matches, or a Bloom filter of them if only that fits. The existing
    keys are then scanned but not shuffled. If the filter is also too large, it is built and probed one hash bucket
    at a time, which supports 250 million incoming rows at the default limit. Matching keys are never dropped.
    """
    key = list(key)
    existing_keys = existing_df.select(key)
    if fits_broadcast(existing_df.sparkSession, at_most):
        return F.broadcast(
            existing_keys.join(F.broadcast(incoming_df.select(key)), key, "left_semi")
        )
    broadcast_limit = max_broadcast_rows(existing_df.sparkSession)
    filter_rows = equivalent_row_count(required_blocks(at_most))
    if filter_rows > _MOST_SCANS * broadcast_limit:
        return existing_keys
    num_buckets = -(-filter_rows // broadcast_limit)
    num_blocks = required_blocks(at_most // num_buckets)

    def probe_bucket(bucket: int) -> DataFrame:
        in_bucket = F.pmod(F.hash(*key), F.lit(num_buckets)) == bucket
        bloom_df = build_filter(incoming_df.filter(in_bucket), key, num_blocks)
        return (
            probe_filter(existing_keys.filter(in_bucket), key, bloom_df, num_blocks)
            .filter("maybe_stored")
            .select(key)
        )

    return (
        probe_bucket(0)
        if num_buckets == 1
        else union_all(
            [materialize(probe_bucket(i), "matches") for i in range(num_buckets)]
        )
    )


def _select_row_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in key]
    selected_row = agg_func(F.struct(*value_cols), F.struct(*order)).alias("_picked")
    return rows.groupBy(*key).agg(selected_row).select(*key, "_picked.*")
