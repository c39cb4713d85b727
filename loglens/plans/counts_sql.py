"""DuckDB SQL reference queries for :mod:`loglens.plans.counts`."""

from loglens.plans.shared_sql import IS_CHECKOUT, KEYWORD, family, explode_metrics_sql


def _per_minute_counts_sql(key_expr: str, alias: str) -> str:
    return f"""
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, {alias}, count(*) AS hits
FROM (SELECT date_trunc('minute', event_time) AS window_start, {key_expr} AS {alias} FROM web_requests)
WHERE {alias} IS NOT NULL GROUP BY ALL
"""


def _all_counts_sql(time_column: str) -> str:
    return f"""
SELECT metric, counter_key, stamped_at, count(*) AS hits
FROM {explode_metrics_sql("web_requests", time_column)} GROUP BY ALL
"""


REQUEST_COUNTS = _per_minute_counts_sql("response_code", "response_code")
COUNTRY_COUNTS = _per_minute_counts_sql("country_code", "country_code")
SEARCH_COUNTS = _per_minute_counts_sql(KEYWORD, "keyword")
BROWSER_COUNTS = _per_minute_counts_sql(family("browser"), "browser")
OS_COUNTS = _per_minute_counts_sql(family("os"), "os")
ALL_COUNTS = _all_counts_sql("event_time")
ARRIVAL_TIME_COUNTS = _all_counts_sql("arrived_at")

ORDER_COUNTS = f"""
WITH checkouts AS (
    SELECT date_trunc('minute', event_time) AS placed FROM web_requests WHERE {IS_CHECKOUT}
),
every_minute AS (
    SELECT unnest(generate_series(
        (SELECT min(placed) FROM checkouts), (SELECT max(event_time) FROM web_requests),
        INTERVAL 1 MINUTE)) AS window_start
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, count(placed) AS hits
FROM every_minute LEFT JOIN checkouts ON placed = window_start GROUP BY ALL
"""

SLIDING_REQUEST_COUNTS = """
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, country_code, response_code,
    count(*) AS hits
FROM (
    SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start
    FROM web_requests WHERE country_code IS NOT NULL AND response_code IS NOT NULL
)
GROUP BY ALL
"""

ARRIVAL_VS_EVENT_COUNTS = """
WITH timed AS (
    SELECT response_code, date_trunc('minute', event_time) AS happened,
        date_trunc('minute', arrived_at) AS arrived
    FROM web_requests WHERE response_code IS NOT NULL
),
sightings AS (
    SELECT *, happened AS window_start, 'event' AS clock FROM timed
    UNION ALL SELECT *, arrived, 'arrival' FROM timed
)
SELECT window_start, response_code, count(*) FILTER (clock = 'event') AS by_event,
    count(*) FILTER (clock = 'arrival') AS by_arrival,
    count(*) FILTER (clock = 'event' AND happened = arrived) AS by_both,
    by_arrival - by_event AS drift
FROM sightings GROUP BY window_start, response_code
"""
