"""Tiling and connected component labelling shared by both near-duplicate operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.joins import broadcast_if_small, skew_join_summary
from loglens.session import materialize


def replicate_to_tiles(
    members: DataFrame, is_active: Column, weight: Column, block_size: int
) -> DataFrame:
    """Replicate each ``group``'s members into tiles that pair every active member with all others.

    Members are hash-partitioned by ``node`` into blocks with a total weight of about
    ``block_size``, with active members in the lowest-numbered blocks. A tile is a pair of blocks,
    ``low`` and ``high``, where ``low`` is active. Each task therefore holds at most two blocks at a
    time regardless of group size, and no pair is compared twice.
    """
    members = members.withColumn("active", is_active)
    active_weight = F.when(F.col("active"), weight).otherwise(0)
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum(active_weight) / block_size).alias("active_blocks"),
        F.ceil(F.sum(weight - active_weight) / block_size).alias("other_blocks"),
    )
    joined = members.join(
        broadcast_if_small(materialize(block_counts.filter("active_blocks > 0"))),
        "group",
    )
    num_active = F.col("active_blocks")
    num_other = F.col("other_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(F.col("active"), F.pmod(node_hash, num_active)).otherwise(
        num_active + F.pmod(node_hash, num_other)
    )
    num_replicas = F.when(F.col("active"), num_active + num_other).otherwise(num_active)
    return (
        joined.withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_replicas - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("active", "active_blocks", "other_blocks", "partner")
    )


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``, defaulting to the node itself if unmatched."""
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def with_component_id(df: DataFrame) -> DataFrame:
    """Add ``component_id``: the minimum ``id`` per ``component``, defaulting to the row's id."""
    linked = df.filter(F.col("component").isNotNull())
    min_ids = linked.groupBy("component").agg(F.min("id").alias("component_id"))
    joined = skew_join_summary(df, min_ids, ["component"], "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "id"))
