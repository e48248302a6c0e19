"""Exact co-occurrence counts for item pairs with at least two common owners, without self-joining the largest baskets.

Owners are ranked by basket size, and each item's top-ranked owner is stored in the `patron` column. Each item is
pruned from its top owner's basket. Among a pair's common owners, only the highest-ranked can be the top owner
of either item. A pair with two common owners therefore remains in at least one pruned basket, and the one owner
that may be missing from its count is recovered with a lookup.

Pruning empties the largest basket and reduces the second largest to its intersection with the first, in which
every pair is a result. In general, the n-th largest basket yields at most about n candidate pairs per result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.operators.lookup import lookup
from strongroom.operators.skew import task_count
from strongroom.sources.scratch import materialize

# Pruned baskets are split into blocks of about this many items, and each task joins two blocks at a time.
_ITEMS_PER_BLOCK = 256


def count_cooccurrences(
    owner_items: DataFrame, block_items: int = _ITEMS_PER_BLOCK
) -> DataFrame:
    """Return pairs `item_a` < `item_b` with `common` and per-item owner counts from distinct (`owner`, `item`) rows."""
    owner_items = materialize(owner_items, "holdings")
    with_size_df = lookup(
        owner_items,
        owner_items.groupBy("owner").agg(F.count("*").alias("size")),
        "owner",
    )
    item_stats = with_size_df.groupBy("item").agg(
        F.count("*").alias("owners"), F.max(F.struct("size", "owner")).alias("patron")
    )
    item_stats = materialize(item_stats.filter("owners > 1"), "items")
    pruned_df = lookup(owner_items, item_stats, "item", "inner").filter(
        "owner != patron.owner"
    )
    pruned_df = materialize(
        pruned_df.select("owner", F.struct("item", "owners", "patron").alias("held")),
        "trimmed",
    )
    pair_counts = (
        _generate_pairs_by_block(pruned_df, block_items)
        .groupBy(*_flatten_pair_side("a"), *_flatten_pair_side("b"))
        .agg(F.count("*").alias("common"))
    )

    # Only the lower-ranked top owner can own both items. If the higher-ranked one did, they would be top for both.
    a_ranks_lower = F.expr(
        "struct(size_a AS size, patron_a AS owner) <= struct(size_b AS size, patron_b AS owner)"
    )
    join_keys = {
        "owner": F.when(a_ranks_lower, F.col("patron_a")).otherwise(F.col("patron_b")),
        "item": F.when(a_ranks_lower, F.col("item_b")).otherwise(F.col("item_a")),
    }
    # An (owner, item) key is probed once per item of that owner. Adaptive query execution handles the resulting skew.
    joined_df = pair_counts.withColumns(join_keys).join(
        owner_items.withColumn("owns_both", F.lit(1)), list(join_keys), "left"
    )
    return joined_df.selectExpr(
        "item_a",
        "item_b",
        "common + coalesce(owns_both, 0) AS common",
        "owners_a",
        "owners_b",
    ).filter("common > 1")


def _flatten_pair_side(side: str) -> list[Column]:
    fields = {
        "item": "item",
        "owners": "owners",
        "size": "patron.size",
        "patron": "patron.owner",
    }
    return [
        F.col(f"{side}.{field}").alias(f"{name}_{side}")
        for name, field in fields.items()
    ]


def _generate_pairs_by_block(baskets: DataFrame, block_items: int) -> DataFrame:
    """Generate all pairs `a` < `b` of each owner's `held` items, joining each pair of a basket's blocks once."""
    block_counts = baskets.groupBy("owner").agg(
        F.ceil(F.count("*") / block_items).alias("blocks")
    )
    blocked_df = lookup(baskets, block_counts, "owner").withColumn(
        "block", F.pmod(F.xxhash64("held.item"), F.col("blocks"))
    )
    join_keys = ["owner", "low", "high"]
    left_df = blocked_df.selectExpr(
        "owner", "block", "explode(sequence(block, blocks - 1))", "held"
    ).toDF(*join_keys, "left")
    right_df = blocked_df.selectExpr(
        "owner", "explode(sequence(0L, block))", "block", "held"
    ).toDF(*join_keys, "right")
    # The join's output is far larger than its input, so partitions must not be coalesced based on input size.
    joined_df = left_df.repartition(task_count(baskets.sparkSession), *join_keys).join(
        right_df.hint("shuffle_hash"), join_keys
    )
    pairs = joined_df.filter("low < high OR left.item < right.item")
    return pairs.select(
        F.least("left", "right").alias("a"), F.greatest("left", "right").alias("b")
    )
