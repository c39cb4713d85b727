"""DuckDB SQL equivalents of the jobs in :mod:`loglens.plans.shop`."""

from loglens.plans.shared_sql import (
    IS_SUCCESS,
    KEYWORD,
    DEDUPLICATED_REQUESTS,
    family,
    url_parameter_sql,
)

_PURCHASES = f"""(
    SELECT * FROM {DEDUPLICATED_REQUESTS} WHERE is_checkout AND user_id IS NOT NULL AND item_id IS NOT NULL
)"""

CLEAN_SEARCH_TERMS = f"""
SELECT term, count(*) AS searches, count(DISTINCT host) AS visitors,
    count(DISTINCT spelling) AS spellings
FROM (
    SELECT host, {url_parameter_sql("name")} AS spelling, replace(spelling, '+', ' ') AS spaced,
        CASE WHEN regexp_full_match(spaced, '([^%]|%[0-9A-Fa-f]{{2}})*')
             THEN try(url_decode(spaced)) END AS decoded,
        lower(regexp_replace(
            replace(coalesce(decoded, spaced), chr(304), 'i' || chr(775)),
            '(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g')) AS folded,
        trim(regexp_replace(folded, ' +', ' ', 'g'), ' ') AS term
    FROM {DEDUPLICATED_REQUESTS} WHERE is_search
)
WHERE term <> '' GROUP BY term
"""

TRENDING_KEYWORDS = f"""
WITH hourly AS (
    SELECT date_trunc('hour', event_time) AS hour_start, {KEYWORD} AS keyword, count(*) AS hits
    FROM web_requests WHERE keyword IS NOT NULL GROUP BY ALL
),
changes AS (
    SELECT hourly.*, coalesce(earlier.hits, 0) AS previous_hits,
        hourly.hits - previous_hits AS rise
    FROM hourly LEFT JOIN hourly earlier ON earlier.keyword = hourly.keyword
        AND earlier.hour_start = hourly.hour_start - INTERVAL 1 HOUR
)
SELECT hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY rise DESC, hits DESC, keyword)::INTEGER
        AS "position",
    keyword, hits, previous_hits, rise
FROM changes WHERE rise > 0 QUALIFY "position" <= 10
"""

KEYWORD_ATTRIBUTION = f"""
WITH requests AS (
    SELECT *, row_number() OVER (ORDER BY event_time, request_id) AS turn FROM {DEDUPLICATED_REQUESTS}
),
searches AS (SELECT * FROM requests WHERE keyword IS NOT NULL),
credits AS (
    SELECT searches.request_id, count(*) AS credited
    FROM (SELECT * FROM requests WHERE is_checkout) checkouts
    ASOF JOIN searches ON searches.host = checkouts.host AND checkouts.turn > searches.turn
    WHERE checkouts.event_time <= searches.event_time + INTERVAL 1800 SECOND GROUP BY ALL
)
SELECT keyword, count(*) AS searches, coalesce(sum(credited), 0)::BIGINT AS checkouts,
    count(credited) AS converting_searches
FROM searches LEFT JOIN credits USING (request_id) GROUP BY keyword
"""

ITEM_CONVERSION = f"""
SELECT item_id, count(*) FILTER (is_view) AS "views", count(*) FILTER (is_checkout) AS checkouts,
    count(*) FILTER (is_checkout AND {IS_SUCCESS}) AS completed,
    count(DISTINCT user_id) FILTER (is_checkout AND {IS_SUCCESS}) AS buyers,
    completed / nullif("views", 0) AS "conversion"
FROM {DEDUPLICATED_REQUESTS} WHERE (is_view OR is_checkout) AND item_id IS NOT NULL GROUP BY item_id
"""

REPEATED_CHECKOUTS = f"""
SELECT request_id, user_id, item_id, lag(request_id) OVER by_order AS previous_request_id,
    (epoch_us(event_time) - lag(epoch_us(event_time)) OVER by_order) / 1e6 AS gap_seconds,
    {IS_SUCCESS} AND lag({IS_SUCCESS}) OVER by_order AS double_order
FROM {_PURCHASES}
WINDOW by_order AS (PARTITION BY user_id, item_id ORDER BY event_time, request_id)
QUALIFY gap_seconds <= 60
"""

ITEMS_BOUGHT_TOGETHER = f"""
WITH bought AS (
    SELECT user_id, item_id, count(*) OVER (PARTITION BY item_id) AS buyers
    FROM (SELECT DISTINCT user_id, item_id FROM {_PURCHASES})
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS buyers_both, a.buyers AS buyers_a,
    b.buyers AS buyers_b,
    count(*) * (SELECT count(DISTINCT user_id) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.buyers, b.buyers HAVING count(*) >= 2
"""

_RANK_ITERATIONS = "".join(f""",
scores_{iteration + 1} AS MATERIALIZED (
    SELECT items.item_id, 0.15 / size + 0.85 * (coalesce(sum(part * score), 0) + (
        SELECT coalesce(sum(score), 0) FROM scores_{iteration}
        WHERE item_id NOT IN (SELECT origin FROM links)) / size) AS score
    FROM items LEFT JOIN links USING (item_id)
    LEFT JOIN scores_{iteration} earlier ON earlier.item_id = origin
    GROUP BY items.item_id, size
)""" for iteration in range(20))

ITEM_BROWSE_RANK = f"""
WITH viewed AS (
    SELECT item_id, lag(item_id) OVER by_host AS origin,
        event_time <= lag(event_time) OVER by_host + INTERVAL 1800 SECOND AS soon
    FROM {DEDUPLICATED_REQUESTS} WHERE is_view AND item_id IS NOT NULL
    WINDOW by_host AS (PARTITION BY host ORDER BY event_time, request_id)
),
items AS MATERIALIZED (SELECT item_id, count(*) OVER () AS size FROM viewed GROUP BY item_id),
links AS MATERIALIZED (
    SELECT origin, item_id, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS part
    FROM viewed WHERE soon AND origin <> item_id GROUP BY origin, item_id
),
scores_0 AS (SELECT item_id, 1 / size AS score FROM items){_RANK_ITERATIONS}
SELECT * FROM scores_20
"""

SHOPPER_IDENTITY_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT user_id, host FROM {DEDUPLICATED_REQUESTS} WHERE is_checkout AND user_id IS NOT NULL
),
grouped (user_id, group_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM links
    UNION ALL
    SELECT theirs.user_id, min(changed.group_id)
    FROM grouped changed
    JOIN links mine ON mine.user_id = changed.user_id
    JOIN links theirs ON theirs.host = mine.host
    JOIN recurring.grouped known ON known.user_id = theirs.user_id
    WHERE changed.group_id < known.group_id GROUP BY theirs.user_id
),
sizes AS (
    SELECT group_id, count(DISTINCT user_id) AS group_users, count(DISTINCT host) AS group_hosts
    FROM grouped JOIN links USING (user_id) GROUP BY group_id
)
SELECT user_id, group_id, group_users, group_hosts FROM grouped JOIN sizes USING (group_id)
"""

CORRECT_SEARCH_TYPOS = f"""
WITH RECURSIVE terms AS MATERIALIZED ({CLEAN_SEARCH_TERMS}),
corrections AS MATERIALIZED (
    SELECT a, first(b ORDER BY often DESC, b) AS b
    FROM (SELECT term AS a, searches FROM terms)
    JOIN (SELECT term AS b, searches AS often FROM terms) ON often >= 20 * searches
    WHERE CASE WHEN abs(length(a) - length(b)) <= 1 THEN list_bool_or([
        a[:i - 1] = b[:i - 1] AND (
            a[i + 1:] IN (b[i:], b[i + 1:]) OR a[i:] IN (b[i + 1:], b[i + 1] || b[i] || b[i + 2:]))
        FOR i IN range(1, length(a) + 2)
    ]) END
    GROUP BY a
),
chains AS (
    SELECT term, searches, term AS meant_term FROM terms
    UNION ALL SELECT term, searches, b FROM chains JOIN corrections ON meant_term = a
)
SELECT *, (sum(searches) OVER (PARTITION BY meant_term))::BIGINT AS meant_searches
FROM chains WHERE meant_term NOT IN (SELECT a FROM corrections)
"""

SHOPPER_PROFILE_HISTORY = f"""
WITH shown AS (
    SELECT user_id, event_time, request_id, country_code, {family("browser")} AS browser,
        {family("os")} AS os
    FROM {DEDUPLICATED_REQUESTS} WHERE is_checkout AND user_id IS NOT NULL
),
marked AS (
    SELECT *, (country_code, browser, os) IS DISTINCT FROM lag((country_code, browser, os))
        OVER (PARTITION BY user_id ORDER BY event_time, request_id) AS changed
    FROM shown
)
SELECT user_id, version, country_code, browser, os, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY user_id ORDER BY version) AS valid_to,
    count(*) AS checkouts
FROM (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY user_id ORDER BY event_time, request_id))::INT
        AS version
    FROM marked
)
GROUP BY user_id, version, country_code, browser, os
"""
