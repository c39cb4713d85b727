"""Request filtering by type and row-level enrichment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import agents, endpoints
from loglens.functions.agents import AgentRule
from loglens.operators.joins import broadcast_if_small
from loglens.session import materialize


def deduplicate_requests(requests: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate requests, returning ``request_id`` and ``columns``.

    Rows with the same ID are exact duplicates, so only the selected columns need to be compared and
    shuffled. Duplicates within a partition are removed before the shuffle.
    """
    return requests.select("request_id", *columns).distinct()


def filter_searches(logs: DataFrame) -> DataFrame:
    """Return search requests, regardless of HTTP method or response code."""
    return logs.filter(endpoints.is_search())


def filter_checkouts(logs: DataFrame) -> DataFrame:
    """Return checkout requests, regardless of HTTP method or response code."""
    return logs.filter(endpoints.is_checkout())


def filter_page_requests(logs: DataFrame) -> DataFrame:
    """Return requests with a non-null endpoint."""
    return logs.filter(F.col("endpoint").isNotNull())


def with_keyword(logs: DataFrame) -> DataFrame:
    """Add the search ``keyword`` column."""
    return logs.withColumn("keyword", endpoints.keyword())


def extract_keyword_searches(logs: DataFrame) -> DataFrame:
    """Return search requests with their ``keyword``, dropping those without one."""
    return with_keyword(filter_searches(logs)).filter(F.col("keyword").isNotNull())


def with_query_param(
    logs: DataFrame, name: str = "itemId", column: str = "param"
) -> DataFrame:
    """Add the URL parameter ``name`` as ``column``."""
    return logs.withColumn(column, endpoints.extract_parameter(name))


def extract_purchases(logs: DataFrame) -> DataFrame:
    """Return checkouts with their ``user_id`` and ``item_id``, dropping those missing either."""
    checkouts = filter_checkouts(logs).withColumns(
        {"user_id": endpoints.user_id(), "item_id": endpoints.item_id()}
    )
    return checkouts.dropna(subset=["user_id", "item_id"])


def with_browser(logs: DataFrame, rules: Sequence[AgentRule]) -> DataFrame:
    """Add the ``browser`` family of ``user_agent``."""
    return logs.withColumn("browser", agents.family(rules, agents.BROWSER))


def with_os(logs: DataFrame, rules: Sequence[AgentRule]) -> DataFrame:
    """Add the ``os`` family of ``user_agent``."""
    return logs.withColumn("os", agents.family(rules, agents.OS))


def count_hits_by_agent(logs: DataFrame) -> DataFrame:
    """Count ``hits`` per distinct ``user_agent`` so that rules are evaluated once per agent."""
    return logs.groupBy(agents.agent_or_empty().alias("user_agent")).agg(
        F.count("*").alias("hits")
    )


def classify_agents(logs: DataFrame, rules: Sequence[AgentRule]) -> DataFrame:
    """Return each distinct ``user_agent`` with its ``browser``, ``os`` and ``hits``."""
    classified = with_os(with_browser(count_hits_by_agent(logs), rules), rules)
    return classified.select("user_agent", "browser", "os", "hits")


def with_families(df: DataFrame, rules: Sequence[AgentRule]) -> DataFrame:
    """Add ``browser`` and ``os``, evaluating rules once per distinct user agent (batch only)."""
    families = classify_agents(df, rules).drop("hits").toDF("_agent", "browser", "os")
    lookup = broadcast_if_small(materialize(families))
    return df.join(lookup, agents.agent_or_empty() == F.col("_agent")).drop("_agent")


def count_family_changes(
    logs: DataFrame, old_rules: Sequence[AgentRule], new_rules: Sequence[AgentRule]
) -> DataFrame:
    """Count ``hits`` and distinct ``agents`` for each pair of old and new families."""
    family_pairs = [
        F.struct(
            F.lit(kind).alias("rule_kind"),
            agents.family(old_rules, kind).alias("old_family"),
            agents.family(new_rules, kind).alias("new_family"),
        )
        for kind in (agents.BROWSER, agents.OS)
    ]
    return (
        count_hits_by_agent(logs)
        .select(F.inline(F.array(*family_pairs)), "hits")
        .groupBy("rule_kind", "old_family", "new_family")
        .agg(F.sum("hits").alias("hits"), F.count("*").alias("agents"))
    )
