"""Classify user agents into families using an ordered list of regex rules."""

from __future__ import annotations

import json
import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

BROWSER = "browser"
OS = "os"
UNKNOWN_FAMILY = "Other"

# Maximum number of rules per kind compiled into generated code. The rest are evaluated from an
# array literal, which is slower per rule but keeps the query plan small for any number of rules.
MAX_COMPILED_RULES = 100
_RULE_LIST_SCHEMA = "array<struct<hints array<string>, pattern string, family string, templated boolean>>"

# Regex syntax that literal extraction cannot safely analyse: flags, lookarounds, quoting, numeric
# escapes, and character classes that are nested or start with a closing bracket.
_UNSUPPORTED_SYNTAX = re.compile(
    r"\(\?(?!:)|\\(?![dDsSwWbB])\w|\[[^\]]*\[|\[\^?\]|\\\]"
)


@dataclass(frozen=True)
class AgentRule:
    """A rule mapping a regex, matched anywhere in the user agent, to a family.

    If ``templated`` is set, ``$1`` in the family is replaced by the first capture group, and an
    empty result falls back to ``Other``.
    """

    rule_id: int
    kind: str
    pattern: str
    family: str
    templated: bool = False


def extract_required_literals(pattern: str) -> list[str]:
    """Return literals such that every match contains at least one, or an empty list if unknown."""
    if _UNSUPPORTED_SYNTAX.search(pattern):
        return []
    simplified = re.sub(r"\\.|\[[^\]]*\]", ".", pattern, flags=re.DOTALL)
    num_replaced = 1
    while num_replaced:
        simplified, num_replaced = re.subn(r"\([^()]*\)", ".", simplified)
    simplified = re.sub(r"[^|]?(?:[?*+]|\{[^}]*\})+", ".", simplified)
    literals = [
        max(re.split(r"[.^$]", branch), key=len) for branch in simplified.split("|")
    ]
    return literals if all(literals) else []


def agent_or_empty(agent: str = "user_agent") -> Column:
    """Return the user agent for rule matching, replacing null with an empty string."""
    return F.coalesce(agent, F.lit(""))


def matches(agent: Column, pattern: str) -> Column:
    """Return whether ``pattern`` matches anywhere in ``agent``.

    A substring prefilter runs first where the pattern allows it. Most rules do not match most
    user agents, and a substring search rejects them several times faster than the regex.
    """
    prefilters = [
        agent.contains(literal) for literal in extract_required_literals(pattern)
    ]
    regex_match = agent.rlike(pattern)
    return reduce(operator.or_, prefilters) & regex_match if prefilters else regex_match


def _expand_template(agent: Column, pattern: Column, template: Column) -> Column:
    # Append an empty group so that group 1 exists even if the pattern has no capture groups.
    group = F.call_function(
        "regexp_extract", agent, F.concat(pattern, F.lit("()")), F.lit(1)
    )
    name = F.replace(template, F.lit("$1"), group)
    return F.when(name == "", UNKNOWN_FAMILY).otherwise(name)


def _family_name(agent: Column, rule: AgentRule) -> Column:
    if rule.templated and ("$1" in rule.family or not rule.family):
        return _expand_template(agent, F.lit(rule.pattern), F.lit(rule.family))
    return F.lit(rule.family)


def _match_first_rule(agent: Column, rules: Sequence[AgentRule]) -> Column:
    def apply_rule(acc: Column, rule: Column) -> Column:
        prefilter = F.exists(rule["hints"], lambda hint: agent.contains(hint))
        expanded = F.when(
            rule["templated"], _expand_template(agent, rule["pattern"], rule["family"])
        )
        name = expanded.otherwise(rule["family"])
        return F.coalesce(
            acc, F.when(prefilter & F.rlike(agent, rule["pattern"]), name)
        )

    records = [
        vars(rule) | {"hints": extract_required_literals(rule.pattern) or [""]}
        for rule in rules
    ]
    initial = F.lit(None).cast("string")
    return F.aggregate(
        F.from_json(F.lit(json.dumps(records)), _RULE_LIST_SCHEMA), initial, apply_rule
    )


def family(rules: Sequence[AgentRule], kind: str, agent: str = "user_agent") -> Column:
    """Return the family from the matching rule of ``kind`` with the lowest id, or ``Other``."""
    text = agent_or_empty(agent)
    sorted_rules = sorted(
        (rule for rule in rules if rule.kind == kind), key=lambda rule: rule.rule_id
    )
    compiled = sorted_rules[:MAX_COMPILED_RULES]
    remaining = sorted_rules[MAX_COMPILED_RULES:]
    candidates = [
        F.when(matches(text, rule.pattern), _family_name(text, rule))
        for rule in compiled
    ]
    if remaining:
        candidates.append(_match_first_rule(text, remaining))
    return F.coalesce(*candidates, F.lit(UNKNOWN_FAMILY))
