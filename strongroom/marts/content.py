"""Content performance metrics and item-to-item relationships derived from user actions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.marts.facts import is_purchase
from strongroom.operators.graph import connected_components, page_rank
from strongroom.operators.lookup import lookup
from strongroom.operators.ordering import SkewAwareWindow, previous_value
from strongroom.operators.pairs import count_cooccurrences
from strongroom.operators.sessions import SESSION_GAP
from strongroom.plans.events import ACTION_TYPES
from strongroom.sources.scratch import materialize

_USER_CONTENT_KEY = ["user_hk", "content_hk"]
# A node ID is a type prefix plus a hash key. Users sort first, so a component's minimum node is a user.
_USER_MARK, _CONTENT_MARK = "0", "1"


def build_conversion_funnel(actions: DataFrame) -> DataFrame:
    """Count the users who viewed, clicked and purchased each item, in that order.

    A user reaches the click step if their last click is at or after their first view, and the purchase step if
    any click falls between their first view and last purchase. That check only runs for users with both a click
    and a purchase at or after their first view.
    """

    def action_timestamp(action_type: str) -> Column:
        return F.when(F.col("action_type") == action_type, F.col("event_dts"))

    funnel_events = actions.dropna(subset=[*_USER_CONTENT_KEY, "event_dts"]).filter(
        F.col("action_type").isin("view", "click", "purchase")
    )
    journeys = funnel_events.groupBy(*_USER_CONTENT_KEY).agg(
        F.min(action_timestamp("view")).alias("first_view"),
        F.max(action_timestamp("click")).alias("last_click"),
        F.max(action_timestamp("purchase")).alias("last_purchase"),
    )
    viewer_journeys = materialize(journeys.dropna(subset=["first_view"]), "journeys")
    clicks = funnel_events.filter("action_type = 'click'").select(
        "action_hk", *_USER_CONTENT_KEY, "event_dts"
    )
    buyer_counts = (
        lookup(
            clicks,
            viewer_journeys.filter(
                "first_view <= last_click AND first_view <= last_purchase"
            ),
            _USER_CONTENT_KEY,
            "inner",
        )
        .filter("event_dts BETWEEN first_view AND last_purchase")
        .groupBy("content_hk")
        .agg(F.count_distinct("user_hk").alias("buyers"))
    )
    return (
        viewer_journeys.groupBy("content_hk")
        .agg(
            F.count("*").alias("viewers"),
            F.count_if(F.expr("first_view <= last_click")).alias("clickers"),
        )
        .join(buyer_counts, "content_hk", "left")
        .fillna({"buyers": 0})
        .withColumn("conversion", F.col("buyers") / F.col("viewers"))
    )


def rank_daily_top_content(
    actions: DataFrame, contents: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top `top_n` items per day and action type, ranked by users, then actions, then hash key."""
    rank_window = Window.partitionBy("event_date", "action_type").orderBy(
        F.desc("users"), F.desc("actions"), "content_hk"
    )
    return (
        actions.dropna(subset=["content_hk", "event_dts"])
        .filter(F.col("action_type").isin(*ACTION_TYPES))
        .groupBy(
            F.col("event_dts").cast("date").alias("event_date"),
            "action_type",
            "content_hk",
        )
        .agg(F.count_distinct("user_hk").alias("users"), F.count("*").alias("actions"))
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .join(contents, "content_hk", "left")
        .select(
            "event_date",
            "action_type",
            "rank_no",
            "content_hk",
            "content_id",
            "users",
            "actions",
        )
    )


def find_co_purchases(actions: DataFrame) -> DataFrame:
    """Return item pairs with at least two common buyers, and the Jaccard similarity of their buyer sets."""
    return count_cooccurrences(
        _get_distinct_purchases(actions).toDF("owner", "item")
    ).selectExpr(
        "item_a AS content_a",
        "item_b AS content_b",
        "common AS common_buyers",
        "owners_a AS buyers_a",
        "owners_b AS buyers_b",
        "common / (owners_a + owners_b - common) AS jaccard",
    )


def filter_complete_actions(actions: DataFrame) -> DataFrame:
    """Return actions with a non-null user, item and timestamp."""
    return actions.dropna(subset=[*_USER_CONTENT_KEY, "event_dts"]).select(
        *_USER_CONTENT_KEY, "event_dts", "action_hk"
    )


def count_item_transitions(
    actions: DataFrame, max_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Build weighted edges from each user's consecutive actions on different items, at most `max_gap` apart."""
    lagged_actions = SkewAwareWindow.of(
        actions, ["user_hk"], ["event_dts", "action_hk"]
    ).scan(
        actions,
        source=previous_value("content_hk"),
        left_at=previous_value("event_dts"),
    )
    return (
        lagged_actions.filter(
            (F.col("source") != F.col("content_hk"))
            & (F.col("event_dts") - F.col("left_at") <= F.lit(max_gap))
        )
        .groupBy("source", F.col("content_hk").alias("target"))
        .agg(F.count("*").alias("weight"))
    )


def compute_centrality(actions: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each item's weighted in-degree and PageRank in the item transition graph."""
    complete_actions = filter_complete_actions(actions)
    ranks = page_rank(
        complete_actions.select(F.col("content_hk").alias("node")).distinct(),
        count_item_transitions(complete_actions),
        iterations,
    )
    return ranks.withColumnRenamed("node", "content_hk")


def find_purchase_communities(actions: DataFrame) -> DataFrame:
    """Label each user and item in the purchase graph with its connected component's minimum user key and size."""
    edges = _get_distinct_purchases(actions).select(
        F.concat(F.lit(_USER_MARK), "user_hk").alias("source"),
        F.concat(F.lit(_CONTENT_MARK), "content_hk").alias("target"),
    )
    nodes = connected_components(edges).select(
        F.when(F.col("node").startswith(_USER_MARK), "user")
        .otherwise("content")
        .alias("node_type"),
        F.substr("node", F.lit(2)).alias("node_hk"),
        F.substr("component", F.lit(2)).alias("component_hk"),
    )
    component_sizes = nodes.groupBy("component_hk").agg(
        F.count_if(F.col("node_type") == "user").alias("component_users"),
        F.count_if(F.col("node_type") == "content").alias("component_contents"),
    )
    return lookup(nodes, component_sizes, "component_hk").select(
        *nodes.columns, "component_users", "component_contents"
    )


def _get_distinct_purchases(actions: DataFrame) -> DataFrame:
    return (
        actions.filter(is_purchase())
        .dropna(subset=_USER_CONTENT_KEY)
        .select(*_USER_CONTENT_KEY)
        .distinct()
    )
