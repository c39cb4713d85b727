"""Iterative graph algorithms implemented with joins and aggregations.

No step builds adjacency lists, so high-degree nodes are not a bottleneck: sums and minima are
partially aggregated before the shuffle, and adaptive query execution splits skewed joins. Lineage
is truncated by checkpointing to shared storage, so losing an executor recomputes only a few steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from loglens.operators.joins import fits_broadcast, skew_join_summary, with_group_totals
from loglens.session import materialize, scratch_tables

_STEPS_PER_CHECKPOINT = 5


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``.

    ``edges`` has columns ``source``, ``target`` and ``weight``. Dangling nodes (those without
    outgoing edges) distribute their score evenly across all nodes.
    """
    transitions = with_group_totals(edges, ["source"], leaving=F.sum("weight")).select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("leaving")).alias("share"),
    )
    # Zero-weight self-loops keep nodes without incoming edges in each iteration's result.
    self_loops = nodes.select("node", "node", F.lit(0.0))
    transitions = materialize(transitions.union(self_loops))
    contributions = materialize(nodes.select("node", F.lit(0.0).alias("received")))
    num_nodes = contributions.count()
    if num_nodes == 0:
        return contributions.withColumnRenamed("received", "score")

    # A score is the incoming contributions plus a uniform base score that makes all scores sum to 1.
    base_score = 1 / num_nodes
    can_broadcast = fits_broadcast(contributions)
    for _ in range(iterations):
        observation = Observation()
        scores = contributions.select("node", F.col("received") + base_score).toDF(
            "source", "score"
        )
        contributions = materialize(
            transitions.join(F.broadcast(scores) if can_broadcast else scores, "source")
            .groupBy(F.col("target").alias("node"))
            .agg(F.sum(F.col("score") * F.col("share")).alias("received"))
            .observe(observation, F.sum("received").alias("total"))
        )
        base_score = (1 - observation.get["total"]) / num_nodes
    return contributions.select("node", (F.col("received") + base_score).alias("score"))


def reach_probability(transitions: DataFrame, max_steps: int) -> DataFrame:
    """Compute the ``probability`` of reaching a goal from each ``node`` within ``max_steps``.

    ``transitions`` has columns ``source``, ``target`` and ``chance``, where a null target marks a
    goal state. Nodes that cannot reach a goal are omitted.
    """
    transitions = materialize(transitions)
    non_goal = transitions.filter(F.col("target").isNotNull())
    direct = transitions.filter(F.col("target").isNull()).select("source", "chance")
    probs = direct
    can_broadcast = fits_broadcast(transitions.groupBy("source").sum("chance"))
    for step in range(2, max_steps + 1):
        previous = probs.toDF("target", "then")
        indirect = skew_join_summary(
            non_goal, F.broadcast(previous) if can_broadcast else previous, ["target"]
        ).select("source", (F.col("chance") * F.col("then")).alias("chance"))
        probs = (
            direct.unionByName(indirect)
            .groupBy("source")
            .agg(F.sum("chance").alias("chance"))
        )
        if step % _STEPS_PER_CHECKPOINT == 0 and step < max_steps:
            probs = materialize(probs)
    return probs.select(
        F.col("source").alias("node"),
        F.least("chance", F.lit(1.0)).alias("probability"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with the minimum node ID in its ``component``.

    The minimum node itself is omitted. Alternates the large-star and small-star steps of Kiveris
    et al. (2014), which flatten even a long chain in a logarithmic number of iterations and never
    increase the edge count.
    """
    oriented_edges = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    with scratch_tables(edges.sparkSession) as store:
        edges = store(oriented_edges.filter("high != low").distinct())
        while not _is_star_forest(edges):
            edges = store(_small_star(_large_star(edges)))
        return materialize(edges.toDF("node", "component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    parents = edges.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("least"))
    with_parent = skew_join_summary(edges, parents, ["low"], "left")
    return with_parent.select(
        "high", F.coalesce("least", "low").alias("low")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    child = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    with_parent = with_group_totals(edges, ["high"], least=F.min("low"))
    return with_parent.select(child, "least").toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    edge_nodes = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    unconverged = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        edge_nodes.groupBy("node")
        .agg(unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
