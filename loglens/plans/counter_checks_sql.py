"""DuckDB SQL reference queries for :mod:`loglens.plans.counter_checks`."""

from loglens.plans.shared_sql import CHARTED_CODES, CHARTED_KEYWORDS


def _total(metric: str) -> str:
    return f"coalesce(sum(hits) FILTER (counts AND metric = '{metric}'), 0)::BIGINT"


COUNTER_CONSISTENCY_AUDIT = f"""
SELECT minute_end, {_total("requests")} AS requests_hits, {_total("countries")} AS countries_hits,
    {_total("browsers")} AS browsers_hits, {_total("os")} AS os_hits,
    count(*) FILTER (NOT counts) AS superseded_rows,
    requests_hits = countries_hits AND countries_hits = browsers_hits AND browsers_hits = os_hits
        AS consistent
FROM (
    SELECT *, date_trunc('minute', stamped_at) AS minute_end,
        stamped_at = max(stamped_at) OVER (PARTITION BY metric, counter_key, minute_end) AS counts
    FROM stored_counters WHERE metric IN ('requests', 'countries', 'browsers', 'os')
)
GROUP BY minute_end
"""

COUNTER_OUTAGES = """
SELECT *, (epoch_us(next_stamp) - epoch_us(last_stamp)) / 1e6 AS gap_seconds,
    gap_seconds > 3600 AS went_blank
FROM (
    SELECT metric, stamped_at AS last_stamp,
        lead(stamped_at) OVER (PARTITION BY metric ORDER BY stamped_at) AS next_stamp
    FROM stored_counters
)
WHERE gap_seconds > 90
"""

COUNTERS_MISSED_BY_POLLS = """
WITH due AS (
    SELECT *, CASE WHEN stamped_at <= poll THEN poll ELSE poll + INTERVAL 1 MINUTE END AS next_poll
    FROM (
        SELECT *, date_trunc('minute', stamped_at) + INTERVAL 1 SECOND AS poll FROM stored_counters
    )
)
SELECT metric, counter_key, due.stamped_at, due.hits, next_poll,
    arg_max(later.hits, later.stamped_at) AS shown_hits
FROM due JOIN stored_counters later USING (metric, counter_key)
WHERE later.stamped_at > due.stamped_at AND later.stamped_at <= next_poll
GROUP BY ALL
"""

UNCHARTED_KEYS = f"""
SELECT metric, counter_key, sum(hits)::BIGINT AS hits, max(stamped_at) AS last_stamp,
    sum(hits) / nullif(any_value(total), 0) AS "share"
FROM (SELECT *, sum(hits) OVER (PARTITION BY metric) AS total FROM stored_counters)
WHERE (metric = 'requests' AND counter_key NOT IN {CHARTED_CODES})
    OR (metric = 'searches' AND counter_key NOT IN {CHARTED_KEYWORDS})
    OR (metric = 'countries' AND counter_key NOT IN (SELECT country_code FROM map_regions))
GROUP BY metric, counter_key
"""

COUNTER_SPIKES = """
SELECT metric, counter_key, spike.stamped_at, spike.hits, count(*) AS baseline_rows,
    avg(earlier.hits) AS baseline_mean
FROM stored_counters spike JOIN stored_counters earlier USING (metric, counter_key)
WHERE spike.hits >= 10 AND earlier.stamped_at < spike.stamped_at
    AND earlier.stamped_at > spike.stamped_at - INTERVAL 3600 SECOND
GROUP BY ALL
HAVING count(*) >= 10 AND spike.hits::HUGEINT * count(*) >= 3 * sum(earlier.hits)
"""

SMOOTHED_COUNTER_BASELINE = """
SELECT *, lag(level) OVER (PARTITION BY metric, counter_key ORDER BY stamped_at) AS expected
FROM (
    SELECT *, list_reduce(
        list(hits::DOUBLE) OVER (PARTITION BY metric, counter_key ORDER BY stamped_at),
        lambda so_far, newest: 0.2 * newest + 0.8 * so_far) AS level
    FROM stored_counters
)
"""
