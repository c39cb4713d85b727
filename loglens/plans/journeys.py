"""Clickstream analysis jobs: visitor sessions, funnels and navigation paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import networks, patterns, sessions
from loglens.sources.agent_rules import read_rules
from loglens.sources.datasets import read_requests


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each host's requests, splitting on inactivity gaps of over 30 minutes."""
    return sessions.summarize_sessions(read_requests(spark, data_dir))


def visitors_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrent sessions per minute, including those idle between requests."""
    return sessions.concurrent_sessions(read_requests(spark, data_dir))


def search_to_checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions at each stage of the search-view-checkout funnel per day and browser."""
    return sessions.purchase_funnel(
        read_requests(spark, data_dir), read_rules(spark, data_dir)
    )


def path_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and mean duration of transitions between paths."""
    return sessions.transition_matrix(read_requests(spark, data_dir))


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the dashboard's 404 responses back to the pages that led to them."""
    return sessions.find_broken_links(read_requests(spark, data_dir))


def frequent_visit_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequential patterns of two to four paths that occur in at least 2% of sessions."""
    return patterns.frequent_sequences(read_requests(spark, data_dir))


def checkout_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching checkout within ten requests from each page."""
    return networks.checkout_reach(read_requests(spark, data_dir))
