"""DuckDB SQL queries that reproduce the final results of :mod:`loglens.plans.streams`."""

from loglens.plans.shared_sql import (
    CHARTED_CODES,
    CHARTED_KEYWORDS,
    FEED_NAMES,
    IS_LATE,
    IS_SERVER_ERROR,
    KEYWORD,
    DEDUPLICATED_REQUESTS,
    VALID_MESSAGES,
    VALID_WRITES,
    percentage_sql,
    poll_snapshots_sql,
    sessions,
    explode_metrics_sql,
)

CONSUME_ACCESS_LOG = f"""
SELECT metric, counter_key, stamped_at, count(*) AS hits
FROM {explode_metrics_sql(VALID_MESSAGES, "arrived_at")} GROUP BY ALL
"""

CONSUME_BY_EVENT_TIME = f"""
SELECT metric, counter_key, stamped_at, count(*) AS hits
FROM {explode_metrics_sql(VALID_MESSAGES, "event_time")} WHERE NOT {IS_LATE} GROUP BY ALL
"""

RESUME_CONSUMER_AFTER_STOP = f"""
SELECT metric, counter_key, stamped_at, count(*) AS hits,
    count(*) FILTER (2 * msg_offset::HUGEINT <= ends) AS hits_at_stop
FROM {explode_metrics_sql(VALID_MESSAGES, "arrived_at")}
JOIN (
    SELECT topic_partition, min(msg_offset)::HUGEINT + max(msg_offset) AS ends
    FROM log_messages GROUP BY ALL
) USING (topic_partition)
GROUP BY ALL
"""

LOG_TO_DASHBOARD = f"""
SELECT as_of, metric, counter_key, CASE WHEN fresh THEN hits ELSE 0 END AS hits,
    CASE WHEN metric IN ('os', 'browsers')
         THEN {percentage_sql("sum(hits) OVER (PARTITION BY as_of, metric)")} END AS pct
FROM {poll_snapshots_sql(f"({CONSUME_ACCESS_LOG})")}
WHERE CASE metric
    WHEN 'requests' THEN counter_key IN {CHARTED_CODES}
    WHEN 'searches' THEN counter_key IN {CHARTED_KEYWORDS}
    WHEN 'countries' THEN fresh AND counter_key IN (SELECT country_code FROM map_regions)
    ELSE fresh END
"""

STREAM_DASHBOARD_FEED = f"""
SELECT feed, counter_key, stamped_at, hits
FROM ({CONSUME_ACCESS_LOG}) JOIN {FEED_NAMES} USING (metric)
QUALIFY stamped_at = max(stamped_at) OVER (PARTITION BY metric, counter_key)
    AND stamped_at > max(stamped_at) OVER () + INTERVAL 1 SECOND - INTERVAL 3600 SECOND
"""

STREAM_LAND_RECORDS = f"""
SELECT DISTINCT topic_partition, msg_offset, arrived_at, event_time, country_code, host,
    http_method, endpoint, response_code, content_size, user_agent
FROM {VALID_MESSAGES}
"""

STREAM_LATEST_COUNTERS = f"""
SELECT metric, counter_key, stamped_at, hits
FROM (SELECT * FROM stored_counters UNION ALL BY NAME SELECT * FROM {VALID_WRITES})
QUALIFY 1 = row_number() OVER (
    PARTITION BY metric, counter_key
    ORDER BY stamped_at DESC, written_at DESC NULLS LAST, hits DESC)
"""

STREAM_TOP_KEYWORDS = f"""
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY hits DESC, keyword)::INTEGER
        AS "position",
    keyword, hits
FROM (
    SELECT time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start, {KEYWORD} AS keyword,
        count(*) AS hits
    FROM web_requests WHERE keyword IS NOT NULL GROUP BY ALL
)
QUALIFY "position" <= 8
"""

STREAM_ERROR_ALERTS = f"""
SELECT window_start, area AS area_name, count(*) AS requests,
    count(*) FILTER ({IS_SERVER_ERROR}) AS errors, errors / requests AS error_rate
FROM (
    SELECT response_code, coalesce(area_name, 'unknown') AS area,
        date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start
    FROM web_requests LEFT JOIN map_regions USING (country_code)
)
GROUP BY window_start, area HAVING requests >= 10 AND 5 * errors >= requests
"""

STREAM_SILENT_COUNTRIES = """
SELECT country_code, arrived_at AS last_seen,
    lead(arrived_at) OVER (PARTITION BY country_code ORDER BY arrived_at) AS resumed_at
FROM web_requests WHERE country_code IS NOT NULL
QUALIFY coalesce(resumed_at, (SELECT max(arrived_at) FROM web_requests))
    > last_seen + INTERVAL 900 SECOND
"""

STREAM_VISITOR_SESSIONS = f"""
SELECT host, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS requests, count(*) FILTER (is_checkout) AS checkouts
FROM {sessions(DEDUPLICATED_REQUESTS)} GROUP BY host, session
"""

STREAM_CHECKOUT_VIEWS = f"""
WITH requests AS {DEDUPLICATED_REQUESTS}
SELECT checkout.request_id, checkout.host, checkout.event_time, checkout.item_id,
    count(seen.request_id) AS "views", min(seen.event_time) AS first_view_at
FROM requests checkout LEFT JOIN requests seen
    ON seen.is_view AND seen.host = checkout.host AND seen.item_id = checkout.item_id
    AND seen.event_time BETWEEN checkout.event_time - INTERVAL 600 SECOND AND checkout.event_time
WHERE checkout.is_checkout GROUP BY ALL
"""

STREAM_NEW_VISITORS = f"""
SELECT window_start, count(*) AS new_visitors,
    sum(count(*)) OVER (ORDER BY window_start)::BIGINT AS total_visitors
FROM (
    SELECT date_trunc('minute', min(arrived_at)) AS window_start FROM {VALID_MESSAGES} GROUP BY host
)
GROUP BY window_start
"""

SERVE_LIVE_PANELS = f"""
WITH versions AS (
    SELECT *, CASE metric WHEN 'requests' THEN list_position({CHARTED_CODES}, counter_key)
        WHEN 'searches' THEN list_position({CHARTED_KEYWORDS}, counter_key) END AS place
    FROM (
        SELECT *, TIMESTAMP '-infinity' AS written_at FROM stored_counters
        UNION ALL BY NAME SELECT * EXCLUDE (write_id) FROM {VALID_WRITES}
    )
    WHERE place IS NOT NULL OR metric IN ('os', 'browsers')
        OR metric = 'orders' AND counter_key = '0'
        OR metric = 'countries' AND counter_key IN (SELECT country_code FROM map_regions)
),
newest AS (
    SELECT *, stamped_at >= polled_at - INTERVAL 60 SECOND AS fresh
    FROM dashboard_polls JOIN versions USING (metric)
    WHERE greatest(stamped_at, written_at) <= polled_at AND stamped_at > polled_at - INTERVAL 1 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY poll_id, counter_key ORDER BY stamped_at DESC, written_at DESC, hits DESC) = 1
),
shown AS (
    SELECT * REPLACE (if(fresh, hits, 0) AS hits) FROM newest WHERE fresh OR place IS NOT NULL
)
SELECT poll_id, metric, counter_key, stamped_at, hits,
    if(place IS NULL, NULL, sum(hits) OVER (by_poll ORDER BY place))::BIGINT AS stack_top,
    if(metric IN ('os', 'browsers'), {percentage_sql("sum(hits) OVER by_poll")}, NULL) AS pct
FROM shown WINDOW by_poll AS (PARTITION BY poll_id)
"""
