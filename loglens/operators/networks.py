"""Graph analyses of traffic: user-host links, item view sequences and page transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import endpoints
from loglens.operators import graphs
from loglens.operators.enrich import (
    filter_checkouts,
    deduplicate_requests,
    filter_page_requests,
)
from loglens.operators.joins import skew_join_summary, with_group_totals
from loglens.operators.sessions import with_previous_request
from loglens.session import materialize


def identity_groups(logs: DataFrame) -> DataFrame:
    """Group users who are transitively connected through shared checkout hosts."""
    checkouts = filter_checkouts(logs).select(
        "host", endpoints.user_id().alias("user_id")
    )
    host_users = materialize(checkouts.dropna().distinct())
    # Linking a host's users to its minimum user ID gives the same components as linking all pairs.
    edges = with_group_totals(host_users, ["host"], first_user=F.min("user_id")).drop(
        "host"
    )
    components = graphs.connected_components(edges.toDF("a", "b")).toDF(
        "user_id", "component"
    )
    users = materialize(
        edges.groupBy("user_id")
        .agg(F.count_if(F.col("user_id") == F.col("first_user")).alias("hosts"))
        .join(components, "user_id", "left")
        .select(
            "user_id", F.coalesce("component", "user_id").alias("group_id"), "hosts"
        )
    )
    group_sizes = {"group_users": F.count("*"), "group_hosts": F.sum("hosts")}
    return with_group_totals(users, ["group_id"], **group_sizes).drop("hosts")


def _count_transitions(requests: DataFrame, node_col: str) -> DataFrame:
    """Count ``source`` to ``target`` transitions as ``weight``; source is null at session start."""
    transitions = with_previous_request(requests, node_col).select(
        F.col(f"previous.{node_col}").alias("source"), F.col(node_col).alias("target")
    )
    return materialize(
        transitions.groupBy("source", "target").agg(F.count("*").alias("weight"))
    )


def rank_viewed_items(logs: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each viewed item's PageRank ``score`` from transitions between consecutive views."""
    views = deduplicate_requests(
        logs.filter(endpoints.is_view()),
        "host",
        "event_time",
        endpoints.item_id().alias("item_id"),
    )
    transitions = _count_transitions(views.dropna(subset="item_id"), "item_id")
    items = transitions.select(F.col("target").alias("node")).distinct()
    edges = transitions.filter(F.col("source") != F.col("target"))
    return graphs.page_rank(items, edges, iterations).withColumnRenamed(
        "node", "item_id"
    )


def checkout_reach(logs: DataFrame, horizon: int = 10) -> DataFrame:
    """Compute each endpoint's checkout ``probability`` within the next ``horizon`` requests."""
    # All checkouts map to one goal state, so their user and item IDs need not be shuffled.
    state = F.when(endpoints.is_checkout(), endpoints.CHECKOUT_MARKER).otherwise(
        F.col("endpoint")
    )
    requests = deduplicate_requests(
        filter_page_requests(logs), "host", "event_time", state.alias("place")
    )
    transitions = _count_transitions(requests, "place")
    pages = (
        transitions.filter(~endpoints.is_checkout("target"))
        .groupBy(F.col("target").alias("endpoint"))
        .agg(F.sum("weight").alias("requests"))
    )
    page_or_goal = F.when(~endpoints.is_checkout("target"), F.col("target"))
    transition_probs = skew_join_summary(
        transitions, pages.withColumnRenamed("endpoint", "source"), ["source"]
    ).select(
        "source",
        page_or_goal.alias("target"),
        F.try_divide("weight", "requests").alias("chance"),
    )
    reach_probs = graphs.reach_probability(transition_probs, horizon).withColumnRenamed(
        "node", "endpoint"
    )
    return pages.join(reach_probs, "endpoint", "left").fillna(0.0, "probability")
