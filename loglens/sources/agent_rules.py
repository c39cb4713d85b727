"""Load user-agent rules from a table, a uap-core rule file or the built-in list."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.agents import BROWSER, OS, AgentRule
from loglens.sources import filesystem
from loglens.sources.datasets import read_table

_LOG = logging.getLogger(__name__)

# Bot name suffixes, and families whose name is the same as their user-agent token.
_BOT_KEYWORDS = "bot Bot spider Spider crawler Crawler".split()
_SELF_NAMED_BROWSERS = (
    "Vivaldi Brave Electron SeaMonkey Thunderbird Konqueror PhantomJS".split()
)
_SELF_NAMED_SYSTEMS = "Ubuntu Fedora Debian FreeBSD OpenBSD NetBSD".split()

# Built-in patterns with the standard family names, most specific first: nearly every browser's
# user agent also contains Safari or Chrome, Android's contains Linux, and iOS's contains Mac OS X.
_BROWSER_PATTERNS = (
    *[
        (rf"([\w-]{{0,40}}){word}(?:[/ ]v?\d|[;)]|$)", f"$1{word}")
        for word in _BOT_KEYWORDS
    ],
    (r"^(curl|Wget|okhttp|Java|Go-http-client|Apache-HttpClient)/", "$1"),
    (r"^python-requests/", "Python Requests"),
    (r"FBAV/|FB_IAB/", "Facebook"),
    (r"Instagram \d", "Instagram"),
    (r"EdgA/|EdgiOS/|Windows Phone .*Edge/", "Edge Mobile"),
    (r"Edge?/\d", "Edge"),
    (r"Opera Mini/|OPiOS/", "Opera Mini"),
    (r"Opera Mobi|Mobile Safari.*OPR/", "Opera Mobile"),
    (r"Opera[/ ]\d|OPR/\d", "Opera"),
    (r"SamsungBrowser/", "Samsung Internet"),
    (r"YaBrowser/", "Yandex Browser"),
    (r"UCBrowser/", "UC Browser"),
    (r"Silk/\d", "Amazon Silk"),
    *[(rf"{name}/\d", name) for name in _SELF_NAMED_BROWSERS],
    (r"FxiOS/", "Firefox iOS"),
    (r"CriOS/", "Chrome Mobile iOS"),
    (r"(?:Mobile|Tablet);.*Firefox/", "Firefox Mobile"),
    (r"Firefox/\d", "Firefox"),
    (r"HeadlessChrome", "HeadlessChrome"),
    (r"Chromium/\d", "Chromium"),
    (r"; wv\).*Chrome/|Version/.+Chrome/", "Chrome Mobile WebView"),
    (r"Chrome/[\d.]+ Mobile", "Chrome Mobile"),
    (r"Chrome/\d", "Chrome"),
    (r"IEMobile", "IE Mobile"),
    (r"MSIE \d|Trident/\d", "IE"),
    (r"iP(?:hone|ad|od).*Version/.*Safari", "Mobile Safari"),
    (r"iP(?:hone|ad|od).*AppleWebKit", "Mobile Safari UI/WKWebView"),
    (r"Android \d.*Version/", "Android"),
    (r"Safari/\d", "Safari"),
)
_OS_PATTERNS = (
    (r"Windows Phone", "Windows Phone"),
    (r"KAIOS/", "KaiOS"),
    (r"Tizen", "Tizen"),
    (r"Android", "Android"),
    (r"iP(?:hone|ad|od)", "iOS"),
    (r"Windows", "Windows"),
    (r"Mac OS X", "Mac OS X"),
    (r"CrOS ", "Chrome OS"),
    (r"BlackBerry|BB10", "BlackBerry OS"),
    *[(name, name) for name in _SELF_NAMED_SYSTEMS],
    (r"SunOS", "Solaris"),
    (r"Linux", "Linux"),
)

# Rule kind, section name and family name field for each section of a uap-core ``regexes.yaml``.
_RULE_FILE_SECTIONS = (
    (BROWSER, "user_agent_parsers", "family_replacement"),
    (OS, "os_parsers", "os_replacement"),
)
# Matches one rule file line: a section header, or a field with a quoted or unquoted value.
_RULE_FILE_LINE = re.compile(
    r"""\s*(?P<opens>-\s+)?(?P<name>\w+):\s*"""
    r"""(?:'(?P<single>(?:[^']|'')*)'|(?P<double>"(?:[^"\\]|\\.)*")|(?P<plain>.*?))"""
    r"\s*(?:(?<=\s)#.*)?"
)

RuleDocument = Mapping[str, Sequence[Mapping[str, str]]]


def _is_valid_regex(pattern: Column | str) -> Column:
    return F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    ).isNotNull()


def rules_from_table(rules_df: DataFrame) -> list[AgentRule]:
    """Collect the rules in a rule table, skipping patterns that Spark cannot compile.

    Rules are hand-written configuration and become part of the query plan.
    """
    return [
        AgentRule(row.rule_id, row.rule_kind, row.agent_pattern, row.family_name)
        for row in rules_df.filter(_is_valid_regex("agent_pattern")).collect()
    ]


def read_rules(spark: SparkSession, data_dir: str) -> list[AgentRule]:
    """Read the valid rules from the ``agent_rules`` dataset."""
    return rules_from_table(read_table(spark, data_dir, "agent_rules"))


def rules_from_document(document: RuleDocument) -> list[AgentRule]:
    """Build rules from a parsed ``regexes.yaml``; family defaults to the first capture group."""

    def build_pattern(entry: Mapping[str, str]) -> str:
        return ("(?i)" if entry.get("regex_flag") == "i" else "") + entry["regex"]

    return _build_numbered_rules(
        [
            (kind, build_pattern(entry), entry.get(family_field, "$1"))
            for kind, section, family_field in _RULE_FILE_SECTIONS
            for entry in document.get(section, ())
        ]
    )


def load_rule_file(
    spark: SparkSession, path: str
) -> tuple[list[AgentRule], list[AgentRule]]:
    """Parse a uap-core ``regexes.yaml`` into valid rules and rules that fail to compile."""
    document: dict[str, list[dict[str, str]]] = {}
    entries: list[dict[str, str]] = []
    for line in filesystem.read_text(spark, path).split("\n"):
        if re.fullmatch(r"\s*(#.*|---)?\s*", line):
            continue
        if not (match := _RULE_FILE_LINE.fullmatch(line)):
            raise ValueError(f"{path} is not laid out as a rule file: {line!r}")
        if line[0].isalpha():
            entries = document.setdefault(match["name"], [])
            continue
        if match["opens"] or not entries:
            entries.append({})
        value = (
            match["plain"]
            if match["single"] is None
            else match["single"].replace("''", "'")
        )
        entries[-1][match["name"]] = (
            json.loads(match["double"]) if match["double"] else value
        )
    rules = rules_from_document(document)
    patterns = [(rule.rule_id, rule.pattern) for rule in rules]
    patterns_df = spark.createDataFrame(
        patterns, "rule_id bigint, pattern string"
    ).coalesce(1)
    invalid_ids = {
        row.rule_id for row in patterns_df.filter(~_is_valid_regex("pattern")).collect()
    }
    valid_rules = [rule for rule in rules if rule.rule_id not in invalid_ids]
    return valid_rules, [rule for rule in rules if rule.rule_id in invalid_ids]


def read_rule_file(spark: SparkSession, path: str) -> list[AgentRule]:
    """Read the valid rules from a uap-core ``regexes.yaml`` and log the invalid ones."""
    valid_rules, invalid_rules = load_rule_file(spark, path)
    for rule in invalid_rules:
        _LOG.warning(
            "%s: %r is no regular expression, and matches nothing", path, rule.pattern
        )
    return valid_rules


def write_rule_file(
    spark: SparkSession, path: str, entries: Sequence[Sequence[str]]
) -> None:
    """Write ``(kind, pattern, family)`` entries, in order, as a uap-core rule file."""
    lines = []
    for kind, section, family_field in _RULE_FILE_SECTIONS:
        lines.append(f"{section}:")
        for _, pattern, family in (entry for entry in entries if entry[0] == kind):
            lines.append(f"  - regex: {json.dumps(pattern)}")
            if family != "$1":
                lines.append(f"    {family_field}: {json.dumps(family)}")
    filesystem.write_text(spark, path, "\n".join(lines) + "\n")


def built_in_rules() -> list[AgentRule]:
    """Return default rules for common browsers, tools and OSes, for sites without their own."""
    return _build_numbered_rules(
        [(BROWSER, *entry) for entry in _BROWSER_PATTERNS]
        + [(OS, *entry) for entry in _OS_PATTERNS]
    )


def _build_numbered_rules(entries: Sequence[tuple[str, str, str]]) -> list[AgentRule]:
    return [
        AgentRule(rule_id, kind, pattern, family, templated=True)
        for rule_id, (kind, pattern, family) in enumerate(entries, start=1)
    ]
