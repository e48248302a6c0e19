"""Graph algorithms on edge tables. Lineage is truncated by materializing tables, and joins on hub nodes are salted."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.operators.lookup import fits_broadcast, lookup, salted_join
from strongroom.operators.skew import find_hot_keys
from strongroom.operators.stacking import union_all
from strongroom.session import run_concurrently
from strongroom.sources.scratch import materialize

_STEPS_PER_TABLE = 5


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Return each `node`'s `in_weight` and PageRank `score` after exactly `iterations` updates from uniform scores.

    `edges` has `source`, `target` and `weight` columns. Dangling nodes distribute their score uniformly.

    Each update is linear: it propagates scores along the edges and then adds a constant to every node. The
    result is therefore a weighted sum of mass vectors, where vector k is a unit mass on every node propagated k
    times. Propagation needs no global aggregate between steps, so several steps can run in one job. The weights
    are computed at the end.
    """
    spark = edges.sparkSession
    indexed_nodes = nodes.withColumn("number", F.monotonically_increasing_id())
    nodes, edges = run_concurrently(
        spark, lambda df: materialize(df, "graph"), (indexed_nodes, edges)
    )
    node_count = nodes.count()
    mass_df = _propagate_mass(
        nodes,
        _build_transition_edges(nodes, edges, node_count, damping),
        node_count,
        iterations,
    )

    mass_by_step = dict(mass_df.groupBy("step").sum("mass").collect())
    step_weights = F.lit(_compute_step_weights(mass_by_step, node_count, iterations))
    scores = mass_df.groupBy("number").agg(
        F.sum(F.col("mass") * F.get(step_weights, "step")).alias("score")
    )
    in_weights = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("in_weight")
    )
    scored_nodes = nodes.join(scores, "number").join(in_weights, "node", "left")
    return scored_nodes.select("node", "in_weight", "score").fillna({"in_weight": 0})


def _build_transition_edges(
    nodes: DataFrame, edges: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Return each edge's damped transition probability (`share`), keyed by numeric node IDs for faster joins."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    source_nodes = out_weights.join(nodes.toDF("source", "number"), "source")
    with_source_df = lookup(edges, source_nodes, "source", table_rows=node_count)
    indexed_edges = lookup(
        with_source_df,
        nodes.toDF("target", "receiver"),
        "target",
        table_rows=node_count,
        keys_like=edges,
    )
    transition_prob = damping * F.col("weight") / F.col("outgoing")
    return materialize(
        indexed_edges.select("number", "receiver", transition_prob.alias("share")),
        "shares",
    )


def _propagate_mass(
    nodes: DataFrame, transitions: DataFrame, node_count: int, num_steps: int
) -> DataFrame:
    """Return the `mass` on each node `number` after each `step`, starting from a unit mass on every node."""
    hot_keys = (
        None
        if fits_broadcast(transitions.sparkSession, node_count)
        else find_hot_keys(transitions, ["number"])
    )
    # Each step's output is both materialized and fed into the next step. Catalyst would infer this filter only
    # for the latter, which would prevent the two from reusing the same shuffle.
    transitions = transitions.filter("receiver IS NOT NULL")
    mass_df = nodes.select("number", F.lit(1.0).alias("mass"))
    completed_dfs = [mass_df.withColumn("step", F.lit(0))]
    pending_dfs = []
    for step in range(1, num_steps + 1):
        if hot_keys is None:
            joined_df = transitions.join(F.broadcast(mass_df), "number")
        else:
            joined_df = salted_join(transitions, mass_df, ["number"], "inner", hot_keys)
        mass_df = joined_df.groupBy(F.col("receiver").alias("number")).agg(
            F.expr("sum(mass * share) AS mass")
        )
        pending_dfs.append(mass_df.withColumn("step", F.lit(step)))
        if len(pending_dfs) == _STEPS_PER_TABLE or step == num_steps:
            completed_dfs.append(materialize(union_all(pending_dfs), "walks"))
            mass_df = completed_dfs[-1].filter(F.col("step") == step).drop("step")
            pending_dfs = []
    return union_all(completed_dfs)


def _compute_step_weights(
    mass_by_step: dict[int, float], node_count: int, iterations: int
) -> list[float]:
    """Return each step k's weight: the per-node constant added k updates before the end so the scores sum to 1."""
    teleport_terms: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            term * mass_by_step.get(step, 0.0)
            for step, term in enumerate(reversed(teleport_terms), start=1)
        )
        teleport_terms.append((1 - propagated_mass) / max(node_count, 1))
    return teleport_terms[::-1]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has a (`source`, `target`) edge to another node with its `component`'s minimum node.

    Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    It rewires edges, without increasing their number, until each component is a star centered on its minimum
    node. It converges in few iterations, even on long chains.
    """
    oriented_edges = edges.select(
        F.greatest("source", "target").alias("high"),
        F.least("source", "target").alias("low"),
    )
    links = materialize(oriented_edges.filter("high != low"), "stars")
    max_nodes = links.count()
    unchanged_steps = 0
    for star_operation in cycle((_small_star, _large_star)):
        updated_links = (
            star_operation(links, max_nodes)
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )
        links = materialize(updated_links, "stars")
        unchanged_steps = unchanged_steps + 1 if links.filter("moved").isEmpty() else 0
        if unchanged_steps == 2:
            break
    root_nodes = links.select(
        F.col("low").alias("node"), F.col("low").alias("component")
    ).distinct()
    return links.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    ).unionByName(root_nodes)


def _large_star(links: DataFrame, max_nodes: int) -> DataFrame:
    """Connect each node's larger neighbors to its minimum neighbor."""
    min_neighbors = links.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return lookup(links, min_neighbors, "low", table_rows=max_nodes).selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(links: DataFrame, max_nodes: int) -> DataFrame:
    """Connect each node and its other smaller neighbors to its minimum neighbor."""
    min_neighbors = links.groupBy("high").agg(F.min("low").alias("lowest"))
    return lookup(links, min_neighbors, "high", table_rows=max_nodes).selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low", "low != lowest AS moved"
    )
