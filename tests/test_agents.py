"""Test user agent rules and the resulting browser and OS families."""

from __future__ import annotations

import json
import random
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from loglens.functions.agents import extract_required_literals
from loglens.operators.enrich import classify_agents
from loglens.plans.requests import apply_agent_rule_file, full_agent_families
from loglens.sources import agent_rules
from tests import awkward_data
from tests.examples import make_request
from tests.support import assert_same_rows, make_df, run_duckdb_query

WEBKIT = "AppleWebKit/537.36 (KHTML, like Gecko)"
IPHONE = f"Mozilla/5.0 (iPhone; CPU iPhone OS 14_0 like Mac OS X) {WEBKIT}"
WINDOWS = f"Mozilla/5.0 (Windows NT 10.0; Win64; x64) {WEBKIT} Chrome/86.0.4240.75 Safari/537.36"
ANDROID = (
    f"Mozilla/5.0 (Linux; Android 10) {WEBKIT} Chrome/86.0.4240.75 Mobile Safari/537.36"
)
EXPECTED_FAMILIES = {
    "Mozilla/5.0 (X11; Linux x86_64; rv:81.0) Gecko/20100101 Firefox/81.0": (
        "Firefox",
        "Linux",
    ),
    "Mozilla/5.0 (X11; Ubuntu; Linux x86_64) Gecko/20100101 Firefox/81.0": (
        "Firefox",
        "Ubuntu",
    ),
    "Mozilla/5.0 (Android 9; Mobile; rv:68.0) Firefox/68.0": (
        "Firefox Mobile",
        "Android",
    ),
    "Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15) Version/14.0 Safari/605": (
        "Safari",
        "Mac OS X",
    ),
    "Mozilla/5.0 (compatible; MSIE 9.0; Windows NT 6.1; Trident/5.0)": (
        "IE",
        "Windows",
    ),
    "Opera/9.80 (X11; Linux i686) Presto/2.12.388 Version/12.16": ("Opera", "Linux"),
    WINDOWS: ("Chrome", "Windows"),
    f"{WINDOWS} Edg/86.0.622.38": ("Edge", "Windows"),
    ANDROID: ("Chrome Mobile", "Android"),
    f"{ANDROID} OPR/60.0": ("Opera Mobile", "Android"),
    f"{IPHONE} Version/14.0 Mobile/15E148 Safari/604.1": ("Mobile Safari", "iOS"),
    f"{IPHONE} CriOS/86.0 Mobile/15E148 Safari/604.1": ("Chrome Mobile iOS", "iOS"),
    f"{IPHONE} FxiOS/29.0 Mobile/15E148 Safari/605.1": ("Firefox iOS", "iOS"),
    "Mozilla/5.0 (compatible; Examplebot/2.1; +http://bot.example)": (
        "Examplebot",
        "Other",
    ),
    "curl/7.68.0": ("curl", "Other"),
    "-": ("Other", "Other"),
    "": ("Other", "Other"),
}


def classify(spark, agents, rules):
    logs_df = make_df(spark, [(agent,) for agent in agents], "user_agent string")
    return {
        row.user_agent: (row.browser, row.os)
        for row in classify_agents(logs_df, rules).collect()
    }


def test_built_in_rules_classify_common_agents(spark):
    assert (
        classify(spark, [*EXPECTED_FAMILIES, None], agent_rules.built_in_rules())
        == EXPECTED_FAMILIES
    )


@pytest.mark.parametrize("datasets", ["recorded", "awkward"])
def test_built_in_families_match_brute_force(spark, request, datasets):
    def find_first_match(agent, kind):
        for rule in agent_rules.built_in_rules():
            if rule.kind == kind and (
                match := re.search(rule.pattern, agent, re.ASCII)
            ):
                return match.expand(rule.family.replace("$1", r"\1"))
        return "Other"

    data_dir = request.getfixturevalue(datasets)
    query = "SELECT coalesce(user_agent, ''), count(*) FROM web_requests GROUP BY 1"
    agent_counts = run_duckdb_query(data_dir, query)
    assert_same_rows(
        full_agent_families(spark, data_dir).collect(),
        [
            (a, find_first_match(a, "browser"), find_first_match(a, "os"), n)
            for a, n in agent_counts.fetchall()
        ],
    )


def test_community_rules_derive_families_from_capture_groups(spark):
    document = {
        "user_agent_parsers": [
            {"regex": r"(Fox)/(\d+) Mobile", "family_replacement": "$1 Mobile"},
            {"regex": r"(Fox|Owl)/(\d+)"},
        ],
        "os_parsers": [{"regex": "Win(?:dows|32)", "os_replacement": "Windows"}],
    }
    rules = agent_rules.rules_from_document(document)
    assert classify(spark, ["Fox/1 Mobile", "Owl/2 (Win32)"], rules) == {
        "Fox/1 Mobile": ("Fox Mobile", "Other"),
        "Owl/2 (Win32)": ("Owl", "Windows"),
    }


def test_supports_large_rule_tables(spark):
    rules_df = spark.range(5100).selectExpr(
        "id AS rule_id",
        "'os' AS rule_kind",
        "'=' || id || ';' AS agent_pattern",
        "'X' || id AS family_name",
    )
    rules = agent_rules.rules_from_table(rules_df)
    agents_df = make_df(spark, [("=5099;",), ("=5100;",)], "user_agent string")
    assert sorted(row.os for row in classify_agents(agents_df, rules).collect()) == [
        "Other",
        "X5099",
    ]


def test_custom_rule_file_end_to_end(spark, tmp_path):
    # The rules and user agents are synthetic.
    (tmp_path / "own.yaml").write_text(textwrap.dedent(r"""
            user_agent_parsers:
              # A comment.
              - regex: '(broken'
              - regex: '(owl''s #\d)/' # Another.
                regex_flag: 'i'
              - regex: "Fox\\b"
                family_replacement: Red $1Fox
              - regex: 'Nameless'

            os_parsers:
              - regex: 'Nest (\d+)'
                os_replacement: 'Nest $1'
            device_parsers:
              - regex: '.'
            """))
    rows = [
        make_request(0, agent=agent)
        for agent in ("OWL's #1/2 Nest 7", "Fox", "Nameless")
    ]
    data_dir = awkward_data.write_datasets(tmp_path / "data", {"web_requests": rows})
    apply_agent_rule_file(spark, data_dir, str(tmp_path), f"{tmp_path}/own.yaml")
    assert json.loads((tmp_path / "report.json").read_text()) == {
        "invalid_patterns": ["(broken"]
    }
    for name in ("own.yaml", "rules.yaml"):
        families_df = full_agent_families(spark, data_dir, f"{tmp_path}/{name}").select(
            "browser", "os"
        )
        expected = [("OWL's #1", "Nest 7"), ("Other", "Other"), ("Red Fox", "Other")]
        assert sorted(families_df.collect()) == expected


@pytest.mark.parametrize(
    ("pattern", "texts"),
    [
        ("Trident/|MSIE [0-9]", ["Trident/", "MSIE "]),
        ("Edge?/[0-9]", ["Edg"]),
        (r"(iPad|iPod).*Safari/\d", ["Safari/"]),
        ("abc|", []),
        ("(?i)abc", []),
        (r"\Qa|b\E", []),
        (r"\x41bc", []),
    ],
)
def test_extracts_required_literals(pattern, texts):
    assert extract_required_literals(pattern) == texts


def test_substring_prefilter_has_no_false_negatives(spark):
    rng = random.Random(5)
    fragments = [
        *"aaaabbbb|||()[]^$.*+?\\",
        "(?:",
        "(?i)",
        "{0,2}",
        "[ab]",
        "[^a]",
        "(a|b)",
        r"\w",
    ]
    patterns = {
        "".join(rng.choices(fragments, k=rng.randint(1, 7))) for _ in range(6000)
    }
    texts = [
        "".join(rng.choices("aaabbbAB]|.(", k=rng.randint(0, 5))) for _ in range(150)
    ]
    patterns_df = make_df(spark, [(pattern,) for pattern in patterns], "pattern string")
    compiled = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), "pattern"
    )
    matches_col = F.filter(
        F.lit(texts), lambda text: F.regexp_like(text, F.col("pattern"))
    )
    n_prefiltered = 0
    for pattern, matches in patterns_df.select(
        "pattern", F.when(compiled.isNotNull(), matches_col)
    ).collect():
        if matches and (literals := extract_required_literals(pattern)):
            n_prefiltered += 1
            assert all(
                any(literal in match for literal in literals) for match in matches
            ), pattern
    assert n_prefiltered > 200
