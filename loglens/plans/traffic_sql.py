"""DuckDB SQL equivalents of the jobs in :mod:`loglens.plans.traffic`."""

from loglens.plans.shared_sql import (
    IS_SERVER_ERROR,
    DEDUPLICATED_PAGE_REQUESTS,
    DEDUPLICATED_REQUESTS,
    family,
)

TRAFFIC_CUBE = f"""
SELECT "day", country AS country_code, browser, os, count(*) AS requests,
    count(DISTINCT host) AS visitors, count(*) FILTER (is_checkout) AS checkouts,
    coalesce(sum(content_size), 0)::BIGINT AS total_bytes
FROM (
    SELECT *, event_time::DATE AS "day", coalesce(country_code, '-') AS country,
        {family("browser")} AS browser, {family("os")} AS os
    FROM {DEDUPLICATED_REQUESTS}
)
GROUP BY "day", CUBE (country, browser, os)
"""

UNIQUE_VISITORS_BY_COUNTRY = f"""
SELECT hour_start, country_code, map_label, sum(sent)::BIGINT AS requests, count(*) AS visitors,
    first(host ORDER BY sent DESC, host) AS top_host, max(sent) AS top_host_requests
FROM (
    SELECT date_trunc('hour', event_time) AS hour_start, country_code, host, count(*) AS sent
    FROM {DEDUPLICATED_REQUESTS} WHERE country_code IS NOT NULL GROUP BY ALL
)
LEFT JOIN map_regions USING (country_code) GROUP BY ALL
"""

RETURNING_VISITORS = """
WITH visits AS (
    SELECT host, event_time::DATE AS seen,
        min(event_time::DATE) OVER (PARTITION BY host) AS cohort_day
    FROM web_requests
),
cohorts AS (SELECT cohort_day, count(DISTINCT host) AS cohort_size FROM visits GROUP BY ALL),
ages AS (
    SELECT *, unnest(range((SELECT max(seen) FROM visits) - cohort_day + 1))::INTEGER AS days_later
    FROM cohorts
)
SELECT ages.cohort_day, days_later, cohort_size, count(DISTINCT host) AS active,
    count(DISTINCT host) / cohort_size AS retention
FROM ages LEFT JOIN visits
    ON visits.cohort_day = ages.cohort_day AND seen = ages.cohort_day + days_later
GROUP BY ages.cohort_day, days_later, cohort_size
"""

HEAVY_HITTER_HOSTS = """
SELECT host, count(*) AS hits FROM web_requests
GROUP BY host HAVING 1000 * count(*) > (SELECT count(*) FROM web_requests)
"""

PATH_HEALTH = f"""
SELECT date_trunc('hour', event_time) AS hour_start, path, count(*) AS requests,
    count(*) FILTER (response_code BETWEEN 400 AND 499) AS client_errors,
    count(*) FILTER ({IS_SERVER_ERROR}) AS server_errors,
    (client_errors + server_errors) / nullif(count(response_code), 0) AS error_rate,
    coalesce(sum(content_size), 0)::BIGINT AS total_bytes
FROM {DEDUPLICATED_PAGE_REQUESTS} GROUP BY hour_start, path
"""

ERROR_INCIDENTS = f"""
WITH requests AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS bucket, {IS_SERVER_ERROR} AS failed
    FROM {DEDUPLICATED_REQUESTS}
),
bad AS (
    SELECT bucket, bucket - to_minutes(5 * row_number() OVER (ORDER BY bucket)) AS incident
    FROM requests GROUP BY bucket HAVING count(*) >= 5 AND 5 * count(*) FILTER (failed) >= count(*)
)
SELECT min(bucket) AS started_at, max(bucket) + INTERVAL 5 MINUTE AS ended_at,
    count(*) AS requests, count(*) FILTER (failed) AS errors,
    count(DISTINCT host) FILTER (failed) AS hosts_hit,
    count(*) FILTER (failed AND is_checkout) AS failed_checkouts
FROM requests JOIN bad USING (bucket) GROUP BY incident
"""

LOGIN_FAILURE_BURSTS = f"""
SELECT host, count(*) AS failures, max(burst) AS peak_burst,
    first(event_time ORDER BY burst DESC, event_time) AS peak_at
FROM (
    SELECT host, event_time, count(*) OVER (
        PARTITION BY host ORDER BY event_time RANGE INTERVAL 600 SECOND PRECEDING) AS burst
    FROM {DEDUPLICATED_REQUESTS} WHERE is_login AND response_code IN (401, 403)
)
GROUP BY host HAVING max(burst) >= 5
"""
