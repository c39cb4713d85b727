"""DuckDB SQL reference queries for :mod:`loglens.plans.dashboard`."""

from loglens.plans.shared_sql import (
    AS_OF,
    CHARTED_CODES,
    CHARTED_KEYWORDS,
    FEED_NAMES,
    percentage_sql,
    poll_snapshots_sql,
)

_LATEST = f"""(
    SELECT *, stamped_at >= as_of - INTERVAL 60 SECOND AS fresh
    FROM (SELECT *, {AS_OF} AS as_of FROM stored_counters)
    WHERE stamped_at > as_of - INTERVAL 3600 SECOND AND (metric <> 'orders' OR counter_key = '0')
    QUALIFY stamped_at = max(stamped_at) OVER (PARTITION BY metric, counter_key)
)"""
_WATCHED_COUNTERS = (
    "(SELECT * FROM stored_counters SEMI JOIN watch_list USING (metric, counter_key))"
)
_ORDERS = (
    "(SELECT * FROM stored_counters WHERE metric = 'orders' AND counter_key = '0')"
)


def _latest_counts_sql(metric: str, key_expr: str) -> str:
    return (
        f"SELECT {key_expr}, stamped_at, hits FROM {_LATEST} WHERE metric = '{metric}'"
    )


def _stacked_panel_sql(metric: str, charted_keys: str, key_expr: str) -> str:
    predicate = f"metric = '{metric}' AND counter_key IN {charted_keys}"
    counters = f"(SELECT * FROM stored_counters WHERE {predicate})"
    return f"""
SELECT as_of, {key_expr}, shown AS hits,
    sum(shown) OVER (PARTITION BY as_of ORDER BY list_position({charted_keys}, counter_key))::BIGINT
        AS stack_top,
    sum(shown) OVER (PARTITION BY as_of)::BIGINT AS stack_total
FROM (SELECT *, CASE WHEN fresh THEN hits ELSE 0 END AS shown FROM {poll_snapshots_sql(counters)})
"""


def _pie_panel_sql(metric: str, alias: str) -> str:
    return f"""
SELECT as_of, counter_key AS {alias}, hits, {percentage_sql("sum(hits) OVER ()")} AS pct
FROM {_LATEST} WHERE metric = '{metric}' AND fresh
"""


SERVE_DASHBOARD_FEED = f"""
SELECT feed, counter_key, as_of, stamped_at, hits
FROM {_LATEST} JOIN {FEED_NAMES} USING (metric)
"""

LATEST_REQUESTS = f"""
{_latest_counts_sql("requests", "counter_key::INTEGER AS response_code")}
    AND regexp_full_match(counter_key, '0|[1-9][0-9]{{0,8}}')
"""
LATEST_SEARCHES = _latest_counts_sql("searches", "counter_key AS keyword")
LATEST_ORDERS = _latest_counts_sql("orders", "counter_key::INTEGER AS id")
LATEST_COUNTRIES = _latest_counts_sql("countries", "counter_key AS country_code")
LATEST_OS = _latest_counts_sql("os", "counter_key AS os")
LATEST_BROWSERS = _latest_counts_sql("browsers", "counter_key AS browser")

REQUESTS_PANEL = _stacked_panel_sql(
    "requests", CHARTED_CODES, "counter_key::INTEGER AS response_code"
)
SEARCHES_PANEL = _stacked_panel_sql(
    "searches", CHARTED_KEYWORDS, "counter_key AS keyword"
)
ORDERS_PANEL = (
    f"SELECT as_of, stamped_at, hits FROM {poll_snapshots_sql(_ORDERS)} WHERE fresh"
)
OS_PANEL = _pie_panel_sql("os", "os")
BROWSERS_PANEL = _pie_panel_sql("browsers", "browser")

COUNTRIES_PANEL = f"""
SELECT as_of, country_code, map_label, hits
FROM {_LATEST} JOIN map_regions ON metric = 'countries' AND counter_key = country_code
WHERE fresh
"""

WORLD_MAP_LAYER = f"""
SELECT country_code, map_label, area_name, stamped_at, hits,
    CASE WHEN fresh IS NULL THEN 'none' WHEN fresh THEN 'fresh' ELSE 'stale' END AS status
FROM map_regions LEFT JOIN {_LATEST} ON metric = 'countries' AND counter_key = country_code
"""

POLL_HISTORY = f"""
SELECT as_of, series_id, metric, counter_key, stamped_at, shown AS hits,
    sum(shown) OVER (PARTITION BY as_of, metric ORDER BY series_id)::BIGINT AS stack_top,
    sum(shown) OVER (PARTITION BY as_of, metric)::BIGINT AS stack_total
FROM (SELECT *, CASE WHEN fresh THEN hits ELSE 0 END AS shown FROM {poll_snapshots_sql(_WATCHED_COUNTERS)})
JOIN watch_list USING (metric, counter_key)
"""

SHARE_HISTORY = f"""
SELECT as_of, metric, counter_key, hits,
    {percentage_sql("sum(hits) OVER (PARTITION BY as_of, metric)")} AS pct
FROM {poll_snapshots_sql("(SELECT * FROM stored_counters)")} WHERE fresh
"""

POLL_ANSWERS_LOCAL_TIME = """
SELECT poll_id, series_id,
    timezone(zones.name, timezone('UTC', polled_at)) AS local_polled_at, stamped_at,
    CASE WHEN stamped_at >= polled_at - INTERVAL 60 SECOND THEN hits ELSE 0 END AS hits
FROM dashboard_polls
JOIN watch_list USING (metric)
JOIN stored_counters USING (metric, counter_key)
LEFT JOIN (SELECT name FROM pg_timezone_names() WHERE name = 'UTC' OR name LIKE '%/%') zones
    ON zones.name = reader_zone AND zones.name NOT LIKE 'SystemV/%'
WHERE stamped_at <= polled_at AND stamped_at > polled_at - INTERVAL 3600 SECOND
QUALIFY stamped_at = max(stamped_at) OVER (PARTITION BY poll_id, series_id)
"""

ZOOM_WATCHED_SERIES = """
SELECT series_id, metric, counter_key, stamped_at, hits
FROM (SELECT *, date_trunc('minute', max(stamped_at) OVER ()) AS newest FROM stored_counters)
JOIN watch_list USING (metric, counter_key)
WHERE stamped_at BETWEEN newest - INTERVAL 90 MINUTE AND newest - INTERVAL 30 MINUTE
"""
