"""Recommendations using cluster-based collaborative filtering.

Users are initially grouped by their most-used item. Label propagation then alternately assigns items and users to the
group with the highest modularity gain (Barber and Clark, 2009), so the data determines the number of groups.
An item's score for a group is the share of its members who used it, smoothed towards the share of all users.
Every step is linear in the number of (user, item) pairs: users are never cross joined with items.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.operators.lookup import lookup
from strongroom.operators.ordering import SkewAwareWindow, running_sum
from strongroom.operators.ranks import first_available_ranks
from strongroom.sources.scratch import materialize

# Key of the global popularity ranking, the fallback when a group's own ranking has too few candidates.
_GLOBAL_GROUP = ""


def recommend(
    actions: DataFrame,
    top_k: int = 10,
    num_iterations: int = 1,
    prior_weight: float = 10.0,
) -> DataFrame:
    """Return the `top_k` unseen items for each user, with their `rank_no` and `score`."""
    usage = materialize(
        actions.groupBy("user_hk", "content_hk").agg(F.count("*").alias("uses")),
        "usage",
    )
    num_pairs, num_users, total_uses = usage.agg(
        F.count("*"), F.count_distinct("user_hk"), F.sum("uses")
    ).first()
    groups = _cluster_users(usage, num_pairs, total_uses, num_iterations)
    seen_items = lookup(usage, groups, "user_hk", table_rows=num_users).select(
        "user_hk",
        "content_hk",
        F.explode(F.array("group", F.lit(_GLOBAL_GROUP))).alias("list"),
    )
    rankings = _rank_items_by_group(
        seen_items, usage, num_pairs, prior_per_user=prior_weight / max(num_users, 1)
    )

    seen_ranks = lookup(
        seen_items, rankings, ["list", "content_hk"], table_rows=2 * num_pairs
    ).select("user_hk", "list", "place")
    unseen_ranks = first_available_ranks(
        materialize(seen_ranks, "places"), ["user_hk", "list"], top_k
    )
    top_items = _select_top_candidates(
        lookup(
            unseen_ranks, rankings, ["list", "place"], "inner", table_rows=2 * num_pairs
        ),
        top_k,
    )

    group_sizes = lookup(
        groups,
        groups.groupBy("group").agg(F.count("*").alias("members")),
        "group",
        table_rows=num_users,
    )
    score = F.col("support") / (F.col("members") + prior_weight)
    return top_items.join(group_sizes, "user_hk").select(
        "user_hk", "rank_no", "content_hk", score.alias("score")
    )


def _cluster_users(
    usage: DataFrame, num_pairs: int, total_uses: int, num_iterations: int
) -> DataFrame:
    """Assign each user a `group` by label propagation, using item hash keys as labels."""

    def propagate_labels(
        groups: DataFrame, source_key: str, target_key: str
    ) -> DataFrame:
        edges = (
            lookup(usage, groups, source_key, table_rows=num_pairs)
            .groupBy(target_key, "group")
            .agg(F.sum("uses").alias("uses"))
        )
        with_totals = edges = materialize(edges, "ties")
        for key in (target_key, "group"):
            totals = edges.groupBy(key).agg(F.sum("uses").alias(f"{key}_uses"))
            with_totals = lookup(
                with_totals, totals, key, table_rows=num_pairs, keys_like=edges
            )
        modularity_gain = F.col("uses") - F.col(f"{target_key}_uses") * (
            F.col("group_uses") / F.lit(total_uses)
        )
        return with_totals.groupBy(target_key).agg(
            F.max_by("group", F.struct(modularity_gain, "group")).alias("group")
        )

    groups = usage.groupBy("user_hk").agg(
        F.max_by("content_hk", F.struct("uses", "content_hk")).alias("group")
    )
    for _ in range(num_iterations):
        groups = propagate_labels(
            propagate_labels(groups, "user_hk", "content_hk"), "content_hk", "user_hk"
        )
    return materialize(groups, "groups")


def _rank_items_by_group(
    seen_items: DataFrame, usage: DataFrame, num_pairs: int, prior_per_user: float
) -> DataFrame:
    """Rank each group's items by descending `support`, storing the 1-based rank in `place`.

    Support is the number of group members who used the item, plus `prior_per_user` for each of its users overall.
    """
    priors = usage.groupBy("content_hk").agg(
        (F.count("*") * prior_per_user).alias("prior")
    )
    user_counts = seen_items.groupBy("list", "content_hk").agg(
        F.count_if(F.col("list") != _GLOBAL_GROUP).alias("fans")
    )
    item_support = lookup(
        user_counts, priors, "content_hk", table_rows=num_pairs, keys_like=usage
    ).selectExpr("list", "content_hk", "fans + prior AS support")
    with_sort_key = materialize(item_support, "lists").withColumn(
        "lack", -F.col("support")
    )
    ranked = SkewAwareWindow.of(with_sort_key, ["list"], ["lack", "content_hk"]).scan(
        with_sort_key, place=running_sum(F.lit(1))
    )
    return materialize(ranked.select(*item_support.columns, "place"), "lists")


def _select_top_candidates(candidates: DataFrame, top_k: int) -> DataFrame:
    """Merge each user's `top_k` group and global candidates. The result is the exact top k of all unseen items."""
    rank_window = Window.partitionBy("user_hk").orderBy(F.desc("support"), "content_hk")
    return (
        candidates.repartition("user_hk")
        .groupBy("user_hk", "content_hk")
        .agg(F.max("support").alias("support"))
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_k)
    )
