"""DuckDB SQL reference queries for :mod:`loglens.plans.journeys`."""

from loglens.plans.shared_sql import (
    IS_SUCCESS,
    DEDUPLICATED_PAGE_REQUESTS,
    DEDUPLICATED_REQUESTS,
    family,
    sessions,
)

_STEPS = f"""(
    SELECT *, lead(endpoint) OVER in_session AS next_endpoint,
        lead(path) OVER in_session AS next_path,
        (lead(epoch_us(event_time)) OVER in_session - epoch_us(event_time)) / 1e6 AS pause
    FROM {sessions(DEDUPLICATED_PAGE_REQUESTS)}
    WINDOW in_session AS (PARTITION BY host, session ORDER BY turn)
)"""

VISITOR_SESSIONS = f"""
SELECT host, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS requests, count(*) FILTER (is_search) AS searches,
    count(*) FILTER (is_checkout) AS checkouts, first(path ORDER BY turn) AS entry_path,
    last(path ORDER BY turn) AS exit_path, coalesce(sum(content_size), 0)::BIGINT AS total_bytes
FROM {sessions(DEDUPLICATED_REQUESTS)} GROUP BY host, session
"""

VISITORS_ONLINE = f"""
WITH presence AS (
    SELECT date_trunc('minute', session_start) AS opened,
        date_trunc('minute', session_end) AS closed,
        unnest(generate_series(opened, closed, INTERVAL 1 MINUTE)) AS window_start
    FROM ({VISITOR_SESSIONS})
),
every_minute AS (
    SELECT unnest(generate_series(min(opened), max(closed), INTERVAL 1 MINUTE)) AS window_start
    FROM presence
)
SELECT window_start, count(*) FILTER (opened = window_start) AS started,
    count(*) FILTER (closed = window_start) AS ended, count(opened) AS online
FROM every_minute LEFT JOIN presence USING (window_start) GROUP BY ALL
"""

BROKEN_LINKS = f"""
SELECT from_path, path AS missing_path, count(*) AS requests, count(DISTINCT host) AS visitors,
    max(event_time) AS last_seen
FROM (
    SELECT *, lag(path) OVER (PARTITION BY host, session ORDER BY turn) AS from_path
    FROM {sessions(DEDUPLICATED_PAGE_REQUESTS)}
)
WHERE response_code = 404 GROUP BY ALL
"""

SEARCH_TO_CHECKOUT_FUNNEL = f"""
WITH searched AS (
    SELECT *, min(turn) FILTER (is_search) OVER (PARTITION BY host, session) AS search_turn
    FROM {sessions(DEDUPLICATED_REQUESTS)}
),
viewed AS (
    SELECT *, min(turn) FILTER (is_view AND turn > search_turn) OVER (PARTITION BY host, session)
        AS view_turn
    FROM searched
),
visits AS (
    SELECT min(event_time)::DATE AS "day", first(user_agent ORDER BY turn) AS user_agent,
        search_turn, view_turn, bool_or(is_checkout AND turn > view_turn) AS ordered,
        bool_or(is_checkout AND turn > view_turn AND {IS_SUCCESS}) AS paid
    FROM viewed GROUP BY host, session, search_turn, view_turn
)
SELECT "day", browser, count(*) AS sessions, count(search_turn) AS searched,
    count(view_turn) AS viewed, count(*) FILTER (ordered) AS checked_out,
    count(*) FILTER (paid) AS completed
FROM (SELECT *, {family("browser")} AS browser FROM visits) GROUP BY ALL
"""

PATH_TRANSITIONS = f"""
SELECT path AS from_path, next_path AS to_path, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY path) AS probability, avg(pause) AS mean_seconds
FROM {_STEPS} WHERE next_path IS NOT NULL GROUP BY path, next_path
"""

_LONGER_PATTERNS = "".join(f""",
held_{length + 1} AS MATERIALIZED (
    SELECT host, session, list_append(pattern, path) AS pattern, min(turn) AS reached,
        count(*) OVER (PARTITION BY list_append(pattern, path)) AS sessions
    FROM held_{length} JOIN steps USING (host, session) WHERE turn > reached
    GROUP BY host, session, held_{length}.pattern, path
    QUALIFY 50 * count(*) OVER (PARTITION BY held_{length}.pattern, path)
        >= (SELECT count(*) FROM held_0)
)""" for length in range(4))

FREQUENT_VISIT_PATTERNS = f"""
WITH steps AS MATERIALIZED {sessions(DEDUPLICATED_PAGE_REQUESTS)},
held_0 AS MATERIALIZED (
    SELECT DISTINCT host, session, []::VARCHAR[] AS pattern, 0 AS reached FROM steps
){_LONGER_PATTERNS}
SELECT DISTINCT pattern[1] AS step_1, pattern[2] AS step_2, pattern[3] AS step_3,
    pattern[4] AS step_4, sessions, sessions / (SELECT count(*) FROM held_0) AS support
FROM (FROM held_2 UNION ALL FROM held_3 UNION ALL FROM held_4)
"""

_REACH_ITERATIONS = "".join(f""",
reach_{iteration + 1} AS MATERIALIZED (
    SELECT steps.endpoint, count(*) AS requests, avg(CASE
        WHEN contains(next_endpoint, '/store/checkout') THEN 1 ELSE coalesce(probability, 0) END
    ) AS probability
    FROM steps LEFT JOIN reach_{iteration} onward ON onward.endpoint = next_endpoint
    GROUP BY steps.endpoint
)""" for iteration in range(10))

CHECKOUT_REACH_PROBABILITY = f"""
WITH steps AS MATERIALIZED (SELECT endpoint, next_endpoint FROM {_STEPS} WHERE NOT is_checkout),
reach_0 AS (SELECT DISTINCT endpoint, 0::DOUBLE AS probability FROM steps){_REACH_ITERATIONS}
SELECT * FROM reach_10
"""
