"""DuckDB SQL reference queries for :mod:`loglens.plans.requests`."""

from loglens.plans.shared_sql import DEDUPLICATED_REQUESTS, family, url_parameter_sql

_AGENTS = """(
    SELECT coalesce(user_agent, '') AS user_agent, count(*) AS hits FROM web_requests GROUP BY 1
)"""

EXTRACT_QUERY_PARAMS = f"""
SELECT request_id, path, is_search, is_checkout, keyword, {url_parameter_sql("name")} AS search_name,
    item_id, user_id
FROM {DEDUPLICATED_REQUESTS}
"""

CLASSIFY_USER_AGENTS = f"""
SELECT user_agent, {family("browser")} AS browser, {family("os")} AS os, hits FROM {_AGENTS}
"""

AGENT_RULE_COVERAGE = f"""
WITH matches AS (
    SELECT rule_id, hits, rule_id = min(rule_id) OVER (PARTITION BY user_agent, rule_kind) AS wins
    FROM {_AGENTS} JOIN agent_rules ON try(regexp_matches(user_agent, agent_pattern))
),
usage AS (
    SELECT rule_id, rule_kind, family_name, coalesce(sum(hits), 0)::BIGINT AS "matched",
        coalesce(sum(hits) FILTER (wins), 0)::BIGINT AS won, count(*) FILTER (wins) AS won_agents
    FROM agent_rules LEFT JOIN matches USING (rule_id) GROUP BY ALL
)
SELECT *,
    CASE WHEN "matched" = 0 THEN 'unused' WHEN won = 0 THEN 'shadowed' ELSE 'active' END AS status
FROM usage
"""

APPLY_AGENT_RULE_FILE = f"""
WITH listed AS (
    SELECT rule_kind, (1, rule_id) AS turn, agent_pattern, family_name FROM agent_rules
    UNION ALL VALUES
        ('browser', (0, 1), '([a-z]+)(?:bot/|-spider)', '$1 crawler'),
        ('browser', (0, 2), '^(fetchling|pullkit)/', '$1'),
        ('os', (0, 1), 'Windows NT ([0-9.]+)', 'Windows $1'),
        ('os', (0, 2), '(FreeBSD|OpenBSD)', '$1')
),
known AS (
    SELECT user_agent, hits, unnest(['browser', 'os']) AS kind,
        unnest([{family("browser")}, {family("os")}]) AS old_family
    FROM {_AGENTS}
)
SELECT kind AS rule_kind, old_family, coalesce(nullif(named, ''), 'Other') AS new_family,
    sum(hits)::BIGINT AS hits, count(*) AS agents
FROM (
    SELECT *, (
        SELECT arg_min(
            replace(family_name, '$1', try(regexp_extract(user_agent, agent_pattern, 1))), turn)
        FROM listed WHERE rule_kind = kind AND try(regexp_matches(user_agent, agent_pattern))
    ) AS named
    FROM known
)
GROUP BY ALL
"""
