"""Request enrichment jobs: URL parsing and user agent classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.functions import endpoints
from loglens.operators import enrich, ingest_audits
from loglens.session import new_work_dir
from loglens.sources import agent_rules
from loglens.sources.agent_rules import (
    built_in_rules,
    read_rule_file,
    read_rules,
    rules_from_table,
)
from loglens.sources.datasets import read_requests, read_table
from loglens.sources.exports import write_report

# Sample rules used when no rule file is given. Family names come from regex capture groups.
_PROPOSED_RULES = [
    ("browser", "([a-z]+)(?:bot/|-spider)", "$1 crawler"),
    ("browser", "^(fetchling|pullkit)/", "$1"),
    ("os", "Windows NT ([0-9.]+)", "Windows $1"),
    ("os", "(FreeBSD|OpenBSD)", "$1"),
]


def extract_query_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag searches and checkouts, and extract each request's path, keyword and parameters."""
    requests = enrich.deduplicate_requests(
        read_requests(spark, data_dir), "endpoint"
    ).withColumns(
        {
            "path": endpoints.path(),
            "is_search": endpoints.is_search(),
            "is_checkout": endpoints.is_checkout(),
        }
    )
    return (
        enrich.with_keyword(requests)
        .transform(enrich.with_query_param, "name", "search_name")
        .transform(enrich.with_query_param, "itemId", "item_id")
        .transform(enrich.with_query_param, "userId", "user_id")
        .drop("endpoint")
    )


def classify_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct user agent by browser and OS using the ``agent_rules`` table."""
    return enrich.classify_agents(
        read_requests(spark, data_dir), read_rules(spark, data_dir)
    )


def full_agent_families(
    spark: SparkSession, data_dir: str, rule_file: str | None = None
) -> DataFrame:
    """Classify each distinct user agent using a community rule file or the built-in rules."""
    rules = read_rule_file(spark, rule_file) if rule_file else built_in_rules()
    return enrich.classify_agents(read_requests(spark, data_dir), rules)


def apply_agent_rule_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule_file: str | None = None,
) -> DataFrame:
    """Report how much traffic a rule file would reclassify compared with the rule table.

    If ``rule_file`` is omitted, one is generated from the proposed rules followed by the table's
    rules. Valid rules are saved to ``rules.yaml`` for the counting jobs, and invalid patterns are
    listed in ``report.json``.
    """
    target_dir = output_dir or new_work_dir(spark, "rules")
    rule_table = read_table(spark, data_dir, "agent_rules")
    if rule_file is None:
        rule_file = f"{target_dir}/proposed.yaml"
        current_rules = rule_table.orderBy("rule_id").drop("rule_id").dropna().collect()
        agent_rules.write_rule_file(spark, rule_file, _PROPOSED_RULES + current_rules)
    valid_rules, invalid_rules = agent_rules.load_rule_file(spark, rule_file)
    entries = [(rule.kind, rule.pattern, rule.family) for rule in valid_rules]
    agent_rules.write_rule_file(spark, f"{target_dir}/rules.yaml", entries)
    write_report(
        spark,
        target_dir,
        {"invalid_patterns": [rule.pattern for rule in invalid_rules]},
    )
    return enrich.count_family_changes(
        read_requests(spark, data_dir), rules_from_table(rule_table), valid_rules
    )


def agent_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and first matches per user agent rule to find unused or shadowed rules."""
    rule_table = read_table(spark, data_dir, "agent_rules")
    requests = read_requests(spark, data_dir)
    return ingest_audits.rule_coverage(
        requests, rule_table, rules_from_table(rule_table)
    )
